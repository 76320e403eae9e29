"""Results kept current while landing files arrive.

Every micro-batch writes whole partitions that it alone decides: counts are totals from
the checkpointed state, all other rows lie in a partition of the batch that found them. A
batch replayed after a failure writes the same partitions again, so restarts never lose or
repeat rows, and late rows count however late they arrive.

What must be remembered of every session id lies in Spark's state store. For more ids than
executors can hold in memory, use its RocksDB provider (see the README). Joining orders to
sessions keeps no such state: both lie in tables by day, and a batch reads the days around
its own rows.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.feeds import ORDERS, SESSIONS, Feed
from daymark.plans import warehouse as W
from daymark.streaming.files import landing_stream, run_all_available, run_available

GROUP = ["day", "utm_source", "utm_campaign"]


def _store_batch(spark: SparkSession, name: str, rows: DataFrame, batch_id: int, *by: str) -> None:
    """Write a batch's rows to partitions of its own, within those of the columns ``by``."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    W.create_table(spark, name, rows.schema, [*by, "batch_id"])
    W.overwrite_partitions(spark, rows, name)


def event_time(col: str) -> F.Column:
    """A zone-aware copy of a wall-clock time, for watermarks (which need TIMESTAMP).

    Only state eviction uses it; grouping keeps the wall-clock value.
    """
    return F.col(col).cast("timestamp")


def _with_id_and_time(spark: SparkSession, feed: Feed, root: str, file_format: str) -> DataFrame:
    rows = landing_stream(spark, feed, root, file_format)
    for column in (*feed.key, "website_session_id", feed.time_column):
        rows = rows.where(F.col(column).isNotNull())
    return rows


def stream_campaign_traffic(
    spark: SparkSession,
    wh: W.Warehouse,
    landing_root: str,
    checkpoint: str,
    file_format: str = "parquet",
    watermark: str | None = None,
) -> None:
    """Keep rows and distinct sessions per day, source and campaign current as files arrive.

    Two queries run together over the same files: one counts rows, the other the first row
    of each session in a group. Each passes on the new totals of the groups that a batch
    changed, and only the days of those groups are rewritten in ``campaign_traffic_current``.

    Without ``watermark`` the sessions seen are remembered for ever. With it they are
    forgotten after that time, and one delivered again later counts twice.
    """
    rows = _with_id_and_time(spark, SESSIONS, landing_root, file_format).withColumn("day", F.to_date("created_at"))
    keys = [*GROUP, "website_session_id"]
    if watermark:
        rows = rows.withColumn("event_time", event_time("created_at")).withWatermark("event_time", watermark)
        firsts = rows.dropDuplicatesWithinWatermark(keys)
    else:
        firsts = rows.dropDuplicates(keys)
    name = wh.table("campaign_traffic_current")
    W.create_table(spark, name, StructType.fromDDL(
        "utm_source string, utm_campaign string, rows bigint, sessions bigint, day date"), "day")
    one_at_a_time = threading.Lock()

    def merge(totals: DataFrame, _batch_id: int) -> None:
        totals = totals.persist()
        try:
            days = W.partition_values(totals, "day")
            if days:
                with one_at_a_time:
                    _raise_totals(spark, name, totals, days)
        finally:
            totals.unpersist()

    def totals(counted: DataFrame, column: str):
        grouped = counted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias(column))
        return grouped.writeStream.outputMode("update").foreachBatch(merge)

    run_all_available([
        (totals(rows, "rows"), f"{checkpoint}/rows"),
        (totals(firsts, "sessions"), f"{checkpoint}/sessions"),
    ])
    W.refresh(spark, name)


def _raise_totals(spark: SparkSession, name: str, totals: DataFrame, days: set[dt.date]) -> None:
    """Totals only grow, so the greatest one of a group is the latest."""
    W.refresh(spark, name)
    stored = spark.table(name).where(F.col("day").isin(*days))
    merged = stored.unionByName(totals, allowMissingColumns=True).groupBy(*GROUP).agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rows", "sessions")))
    W.overwrite_partitions(spark, merged, name)


def campaign_traffic_result(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """The current counts per day, source and campaign."""
    return spark.table(wh.table("campaign_traffic_current")).select(*GROUP, "rows", "sessions")


def _micros_desc(col: str) -> F.Column:
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")
    return F.coalesce(-micros, F.lit(9223372036854775807))


SESSION_VALUE_COLUMNS = [
    "utm_source", "utm_campaign", "utm_content", "device_type", "http_referer", "user_id", "is_repeat_session",
]


def stream_session_dedupe(
    spark: SparkSession,
    wh: W.Warehouse,
    landing_root: str,
    checkpoint: str,
    file_format: str = "parquet",
) -> None:
    """Emit each session id once, as first delivered.

    Of an id's rows in a micro-batch, the best one of its earliest file counts (latest
    time, then smallest values, NULL lowest), unless an earlier micro-batch had the id.
    The state holds each id's first row and the times of the first and last batch that had
    it; an id is new while the two are the same. A batch keeps its time when it is replayed.
    """
    rows = landing_stream(spark, SESSIONS, landing_root, file_format).where(F.col("website_session_id").isNotNull())
    first = F.struct(
        "arrived", "file_date", _micros_desc("created_at").alias("rank_time"), *SESSION_VALUE_COLUMNS, "created_at")
    fresh = (
        rows.withColumn("arrived", F.current_timestamp())
        .groupBy("website_session_id").agg(F.min(first).alias("first"), F.max("arrived").alias("last_arrived"))
        .where(F.col("first.arrived") == F.col("last_arrived"))
        .select("website_session_id", *(f"first.{c}" for c in (
            "created_at", "user_id", "is_repeat_session", *SESSION_VALUE_COLUMNS[:5], "file_date")))
    )
    name = wh.table("sessions_first_seen")

    def emit(batch: DataFrame, batch_id: int) -> None:
        _store_batch(spark, name, batch, batch_id)

    run_available(fresh.writeStream.outputMode("update").foreachBatch(emit), checkpoint)
    W.refresh(spark, name)


def first_seen_sessions(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Every session as first delivered, from the stream's output table."""
    return spark.table(wh.table("sessions_first_seen")).drop("batch_id")


def stream_order_session_join(
    spark: SparkSession,
    wh: W.Warehouse,
    landing_root: str,
    checkpoint: str,
    file_format: str = "parquet",
    within: dt.timedelta = dt.timedelta(hours=2),
) -> None:
    """Match each order to its session's start, if that lies at most ``within`` before it.

    New rows of both feeds are added to the tables ``joined_sessions`` and ``joined_orders``,
    and matched with all rows there of the days around them. So a late order finds its
    session, a late session its orders, and no state grows in the executors. Rows delivered
    again are left out, so each match is found once.
    """
    sides = {
        "session": (SESSIONS, ["website_session_id", "created_at", "utm_source", "utm_campaign"]),
        "order": (ORDERS, ["order_id", "website_session_id", "created_at", "amount"]),
    }
    streams = [
        _with_id_and_time(spark, feed, landing_root, file_format).select(
            F.to_date("created_at").alias("day"), F.struct(*columns).alias(side))
        for side, (feed, columns) in sides.items()
    ]
    reach = range(-within.days - 1, within.days + 2)

    def match(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            days = W.partition_values(batch, "day")
            near = {day + dt.timedelta(days=n) for day in days for n in reach}
            sessions, orders = (
                _add_new(spark, wh.table(f"joined_{side}s"), batch.where(F.col(side).isNotNull()).select("day", f"{side}.*"),
                         batch_id, days).where(F.col("day").isin(*near))
                for side in sides
            )
            new = F.col("batch_id") == batch_id
            found = _matches(orders.where(new), sessions, within).union(
                _matches(orders.where(~new), sessions.where(new), within))
            _store_batch(spark, wh.table("order_session_matches"), found, batch_id)
        finally:
            batch.unpersist()

    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    run_available(both.writeStream.foreachBatch(match), checkpoint)
    W.refresh(spark, wh.table("order_session_matches"))


def _add_new(spark: SparkSession, name: str, rows: DataFrame, batch_id: int, days: set[dt.date]) -> DataFrame:
    """Add the rows that no earlier batch had to a table by day; returns it up to this batch."""
    if W.table_exists(spark, name):
        earlier = spark.table(name).where(F.col("day").isin(*days) & (F.col("batch_id") < batch_id))
        rows = rows.subtract(earlier.select(*rows.columns))
    else:
        rows = rows.distinct()
    _store_batch(spark, name, rows, batch_id, "day")
    return spark.table(name).where(F.col("batch_id") <= batch_id)


def _matches(orders: DataFrame, sessions: DataFrame, within: dt.timedelta) -> DataFrame:
    start, placed = F.col("s.created_at"), F.col("o.created_at")
    same = F.col("o.website_session_id") == F.col("s.website_session_id")
    return orders.alias("o").join(sessions.alias("s"), same & placed.between(start, start + F.lit(within))).select(
        "order_id", "o.website_session_id", placed.alias("order_created_at"), start.alias("session_created_at"),
        "utm_source", "utm_campaign", "amount",
    )


def order_session_matches(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """The distinct order-to-session matches found by the stream so far."""
    return spark.table(wh.table("order_session_matches")).drop("batch_id")
