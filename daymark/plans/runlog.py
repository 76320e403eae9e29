"""The failure log: one queryable row per failed load step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daymark.feeds import Feed
from daymark.plans.warehouse import Warehouse, append_failure_log


def failure_record(feed: Feed, function_name: str, error: BaseException | str, now: dt.datetime | None = None) -> dict:
    """The log row for a failed step of a feed's load, from one clock reading."""
    now = now or dt.datetime.now()
    return {
        "notebookName": feed.job_name,
        "functionName": function_name,
        "source": feed.label,
        "target": feed.table,
        "eventDate": now.date(),
        "eventTime": now.strftime("%H:%M:%S"),
        "remarks": str(error),
    }


def log_failures(spark: SparkSession, wh: Warehouse, records: Sequence[dict]) -> DataFrame:
    """Append failure rows to the warehouse's log table; returns the appended rows."""
    return append_failure_log(spark, wh, list(records))
