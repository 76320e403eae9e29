"""Daily headline figures kept right while late and corrected rows arrive.

A delivered version of a session or order counts from its file on and stops counting with
the next file that holds the same id. So each landing date adds some rows to some days and
takes others away, and running totals of these changes are the figures known at any date.
Visitors are counted through the sessions that refer to them: one is gone when the last of
a day's sessions is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.columns import date_lit
from daymark.operators.dedupe import order_latest_order, session_latest_order
from daymark.plans import warehouse as W
from daymark.plans.metrics import MONEY

FIGURES = ["sessions", "users", "orders", "revenue"]


def version_changes(feed: DataFrame, key: str, latest_first: Sequence[Column]) -> DataFrame:
    """When versions of rows begin and cease to count: ``landed`` (the file's date), ``sign`` (1 or -1), ``day``.

    Of an id's rows in one file only the best under ``latest_first`` counts. Versions without
    ``created_at`` belong to no day.
    """
    newer = F.lag("file_date").over(Window.partitionBy(key).orderBy(*latest_first))
    versions = (
        feed.where(F.col(key).isNotNull()).withColumn("until", newer)
        .where("(until is null or until <> file_date) and created_at is not null")
    )
    ends = F.array(F.struct(F.col("file_date").alias("landed"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("landed"), F.lit(-1).alias("sign")))
    return (
        versions.select("*", F.to_date("created_at").alias("day"), F.explode(ends).alias("end"))
        .select("*", "end.landed", "end.sign").where("landed is not null")
    )


def kpi_changes(session_feed: DataFrame, order_feed: DataFrame, since=None) -> DataFrame:
    """The days whose headline figures each landing date changed, with the figures before and after.

    With ``since`` only landing dates from then on are reported, and only the days they
    touch are totalled.
    """
    sessions = version_changes(session_feed, "website_session_id", session_latest_order())
    orders = version_changes(order_feed, "order_id", order_latest_order())
    visits = sessions.groupBy("landed", "day", "user_id").agg(F.sum("sign").alias("n")).where("n <> 0")
    sold = orders.groupBy("landed", "day").agg(
        F.sum("sign").alias("orders"), F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("revenue"))
    if since is not None:
        recent = [changes.where(F.col("landed") >= date_lit(since)).select("day") for changes in (visits, sold)]
        touched = recent[0].unionByName(recent[1]).distinct()
        visits, sold = visits.join(touched, "day", "left_semi"), sold.join(touched, "day", "left_semi")

    refers = F.sum("n").over(Window.partitionBy("day", "user_id").orderBy("landed"))
    appears = (refers > 0).cast("int") - (refers - F.col("n") > 0).cast("int")
    zero = F.lit(0).cast(MONEY)
    visited = visits.select(
        "landed", "day", F.col("n").alias("sessions"), F.when(F.col("user_id").isNotNull(), appears).otherwise(0).alias("users"),
        F.lit(0).alias("orders"), zero.alias("revenue"))
    bought = sold.select(
        "landed", "day", F.lit(0).alias("sessions"), F.lit(0).alias("users"), "orders", F.coalesce("revenue", zero).alias("revenue"))
    changes = visited.unionByName(bought).groupBy("landed", "day").agg(*(F.sum(c).alias(c) for c in FIGURES))
    changes = changes.where(" or ".join(f"{c} <> 0" for c in FIGURES))

    known = {c: F.sum(c).over(Window.partitionBy("day").orderBy("landed")) for c in FIGURES}
    kinds = dict.fromkeys(FIGURES, "bigint") | {"revenue": MONEY}
    rows = changes.select(
        F.col("landed").alias("file_date"), "day", *(known[c].cast(kinds[c]).alias(c) for c in FIGURES),
        *((known[c] - F.col(c)).cast(kinds[c]).alias(f"{c}_before") for c in FIGURES))
    return rows if since is None else rows.where(F.col("file_date") >= date_lit(since))


def publish_changed_days(spark: SparkSession, name: str, changes: DataFrame) -> list:
    """Puts the last known figures of the changed days into the table ``name``; other days keep their files.

    The table is created at the first call and has a partition for each day; days that have
    lost all their rows leave it. Returns the days that were replaced.
    """
    last = changes.groupBy("day").agg(F.max_by(F.struct(*FIGURES), "file_date").alias("now")).select("now.*", "day")
    W.create_table(spark, name, last.schema, "day")
    days = [r.day for r in changes.select("day").distinct().collect()]
    W.replace_partitions(spark, last.where("sessions > 0 or orders > 0"), name, days)
    return days
