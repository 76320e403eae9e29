"""Days on which a campaign's traffic broke down or surged against its usual level for the weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.plans.metrics import metric_sessions

WEEKS = 8


def middle(values: Column) -> Column:
    """The median of an array with ``WEEKS`` values, an even number."""
    in_order = F.sort_array(values)
    return (in_order[WEEKS // 2 - 1] + in_order[WEEKS // 2]) / 2.0


def traffic_anomalies(session_feed: DataFrame, limit: float = 4.0) -> DataFrame:
    """Sessions per day and channel judged against the same weekday of the eight weeks before.

    The usual level is the median of those days and the usual spread their median distance
    from it, so single bad days don't move them. ``score`` is the distance from the usual level
    in units of the spread, with a floor for small counts; beyond ``limit`` the day is a ``surge``
    or an ``outage``. Days without sessions count zero from a channel's first day on. Later
    sessions never change a day's row, as only earlier weeks are looked at.
    """
    channel = ["utm_source", "utm_campaign"]
    counts = metric_sessions(session_feed).groupBy("day", *channel).agg(F.count("*").alias("sessions"))
    last = counts.agg(F.max("day").alias("last_day"))
    series = (
        counts.groupBy(*channel).agg(F.min("day").alias("first_day"), F.map_from_entries(F.collect_list(F.struct("day", "sessions"))).alias("by_day"))
        .crossJoin(last)
        .select(*channel, "by_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
        .select(*channel, "day", F.coalesce(F.element_at("by_day", F.col("day")), F.lit(0)).cast("bigint").alias("sessions"))
    )
    weeks_before = Window.partitionBy(*channel, F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    judged = series.withColumn("usual", F.collect_list("sessions").over(weeks_before)).where(F.size("usual") == WEEKS)
    judged = judged.withColumn("expected", middle(F.col("usual")))
    spread = middle(F.transform("usual", lambda n: F.abs(n - F.col("expected"))))
    unit = F.greatest(1.4826 * spread, F.sqrt("expected"), F.lit(1.0))
    scored = judged.withColumn("score", (F.col("sessions") - F.col("expected")) / unit)
    verdict = F.when(F.col("score") > limit, "surge").when(F.col("score") < -limit, "outage").otherwise("normal")
    return scored.select("day", *channel, "sessions", "expected", "score", verdict.alias("verdict"))
