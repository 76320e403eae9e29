"""Erasing visitors who have not been seen for long, from landing files and tables alike."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.feeds import ORDERS, SESSIONS
from daymark.functions.columns import date_lit, null_safe_in
from daymark.plans import warehouse as W

FEEDS = (SESSIONS, ORDERS)


def inactive_visitors(landed: list[DataFrame], since) -> DataFrame:
    """``user_id`` of visitors whom no row delivered from ``since`` on names."""
    seen = [rows.where("user_id is not null").groupBy("user_id").agg(F.max("file_date").alias("last")) for rows in landed]
    last = reduce(DataFrame.unionByName, seen).groupBy("user_id").agg(F.max("last").alias("last"))
    return last.where(F.col("last") < date_lit(since)).select("user_id")


def sessions_to_erase(landed: list[DataFrame], visitors: DataFrame) -> DataFrame:
    """``website_session_id`` of the visitors' sessions that also stand in rows naming nobody."""
    nameless = reduce(DataFrame.unionByName, [rows.where("user_id is null").select("website_session_id") for rows in landed])
    named = reduce(DataFrame.unionByName, [rows.where("user_id is not null").select("user_id", "website_session_id") for rows in landed])
    return (
        named.join(nameless.distinct(), "website_session_id", "left_semi")
        .join(visitors, "user_id", "left_semi").select("website_session_id").distinct()
    )


def marked(rows: DataFrame, visitors: DataFrame, sessions: DataFrame) -> DataFrame:
    """``rows`` with ``erased``: they name one of the visitors, or nobody but one of the visitors' sessions.

    Rows meet the visitors or the sessions, never both, so each is moved once.
    """
    parts = [
        rows.where(which).join(keys.withColumn("found", F.lit(True)), keys.columns, "left")
        .select(*(F.col(f"`{c}`") for c in rows.columns), F.col("found").isNotNull().alias("erased"))
        for which, keys in (("user_id is not null", visitors), ("user_id is null", sessions))]
    return parts[0].unionByName(parts[1])


def erase_inactive_visitors(spark: SparkSession, wh: W.Warehouse, landing: dict[str, str], since) -> DataFrame:
    """Erases the rows of visitors unseen since a day, in the landing tables and in the facts of ``wh``.

    ``landing`` names, by the feed's label, a table with the feed's files, one partition for
    each ``file_date``. A row goes if it names such a visitor, or if it names nobody but its
    session stands in a row that does. Only partitions that lose rows are rewritten. So a later
    backfill brings nobody back, and erasing again with the same day erases nothing.

    Returns, per store (``landing`` or ``table``), feed and ``file_date``, the rows before and those erased.
    """
    W.checkpoint_root(spark)
    landed = {feed.label: spark.table(landing[feed.label]) for feed in FEEDS}
    visitors = inactive_visitors(list(landed.values()), since).checkpoint()
    sessions = sessions_to_erase(list(landed.values()), visitors).checkpoint()
    counts = []
    for store, names in (("landing", landing), ("table", {feed.label: wh.table(feed.table) for feed in FEEDS})):
        for feed in FEEDS:
            name = names[feed.label]
            part = W.partition_columns(spark, name)[0]
            found = marked(spark.table(name), visitors, sessions).groupBy(part, "file_date").agg(
                F.count("*").alias("rows_before"), F.count_if("erased").alias("rows_erased")).checkpoint()
            counts.append(found.groupBy("file_date").agg(
                F.sum("rows_before").alias("rows_before"), F.sum("rows_erased").alias("rows_erased"),
            ).select(F.lit(store).alias("store"), F.lit(feed.folder).alias("feed"), "file_date", "rows_before", "rows_erased"))
            losing = [r[0] for r in found.where("rows_erased > 0").select(part).distinct().collect()]
            if losing:
                scope = spark.table(name).where(null_safe_in(part, losing))
                W.replace_partitions(spark, marked(scope, visitors, sessions).where("not erased").drop("erased"), name, losing)
    return reduce(DataFrame.unionByName, counts)
