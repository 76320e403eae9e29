"""Feed-monitoring and data-quality reports.

These read the landed feeds as delivered (repeats and resends included) and say what
the loaders will do with them, so a bad delivery is visible before it skews metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.feeds import SESSION_SCHEMA
from daymark.operators.dedupe import latest_orders, latest_sessions

SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]
TAG_COLUMNS = ["utm_source", "utm_campaign", "utm_content", "device_type"]


def feed_quality_profile(session_feed: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct sessions, null counts, exact repeats, off-day rows.

    Rows are first grouped on all their columns (combined map-side), so exact repeats
    are counted without a second pass.
    """
    cols = SESSION_COLUMNS + ["file_date"]
    grouped = session_feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return grouped.groupBy("file_date").agg(
        F.sum(n).cast("long").alias("rows"),
        F.count_distinct("website_session_id").alias("distinct_sessions"),
        rows_where(F.col("website_session_id").isNull()).alias("null_ids"),
        rows_where(F.col("created_at").isNull()).alias("null_times"),
        rows_where(F.col("created_at").isNotNull() & (F.to_date("created_at") != F.col("file_date"))).alias("off_day"),
        F.sum(n - 1).cast("long").alias("exact_repeats"),
        rows_where(F.col("user_id").isNull()).alias("null_users"),
        rows_where(F.col("device_type").isNull()).alias("null_devices"),
        rows_where(F.col("utm_source").isNull()).alias("untagged"),
    )


def load_reconciliation(feed_rows: DataFrame, key: str = "website_session_id", time: str = "created_at") -> DataFrame:
    """Per landing day: rows landed, loaded and rejected by first reason, and rows lost to it.

    Works for any fact feed: ``key`` and ``time`` name its id and event-time columns.
    ``arrived_elsewhere`` counts keyed rows of other files whose time falls on the day,
    which the day's load does not receive.
    """
    k, t = F.col(key), F.col(time)
    per_file = feed_rows.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("landed"),
        F.sum((k.isNotNull() & t.isNotNull() & (F.to_date(t) == F.col("file_date"))).cast("long")).alias("loaded"),
        F.sum(k.isNull().cast("long")).alias("null_key"),
        F.sum((k.isNotNull() & t.isNull()).cast("long")).alias("null_time"),
        F.sum((k.isNotNull() & t.isNotNull() & (F.to_date(t) != F.col("file_date"))).cast("long")).alias("off_day"),
    )
    elsewhere = (
        feed_rows.where(k.isNotNull() & t.isNotNull() & (F.to_date(t) != F.col("file_date")))
        .groupBy(F.to_date(t).alias("file_date"))
        .agg(F.count(F.lit(1)).alias("arrived_elsewhere"))
    )
    return per_file.join(elsewhere, "file_date", "left").select(
        "file_date", "landed", "loaded", "null_key", "null_time", "off_day",
        F.coalesce("arrived_elsewhere", F.lit(0)).cast("long").alias("arrived_elsewhere"),
    )


def late_arrival_report(
    feed_rows: DataFrame, key: str = "website_session_id", time: str = "created_at", distinct_name: str = "sessions"
) -> DataFrame:
    """Rows per event day and arrival lag (file day minus event day), with the day's share."""
    rows = (
        feed_rows.where(F.col(time).isNotNull())
        .withColumn("event_day", F.to_date(time))
        .withColumn("lag_days", F.datediff("file_date", "event_day").cast("int"))
        .groupBy("event_day", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias(distinct_name))
    )
    day_total = F.sum("rows").over(Window.partitionBy("event_day"))
    return rows.withColumn("share", F.col("rows") / day_total)


def late_session_report(session_feed: DataFrame) -> DataFrame:
    """How late session rows arrive, per event day and lag."""
    return late_arrival_report(session_feed)


def late_order_report(order_feed: DataFrame) -> DataFrame:
    """How late order rows arrive, per event day and lag."""
    return late_arrival_report(order_feed, "order_id", "created_at", "orders")


def duplicate_session_report(session_feed: DataFrame) -> DataFrame:
    """Session ids delivered more than once: rows, files, first and last file, versions."""
    keyed = session_feed.where(F.col("website_session_id").isNotNull())
    # Distinct counts write every row once for each of them, so only repeated ids get that far.
    repeated = keyed.groupBy("website_session_id").count().where("count >= 2").select("website_session_id")
    return (
        keyed.join(repeated, "website_session_id", "left_semi")
        .groupBy("website_session_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("file_date").alias("files"),
            F.min("file_date").alias("first_file"),
            F.max("file_date").alias("last_file"),
            F.count_distinct(F.struct(*SESSION_COLUMNS)).alias("versions"),
        )
    )


def orphan_orders(order_feed: DataFrame, session_feed: DataFrame) -> DataFrame:
    """Orders whose session id is missing, or matches no session row of any file."""
    orders = latest_orders(order_feed)
    known = session_feed.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
    cols = ["order_id", "website_session_id", "created_at", "amount", "file_date"]
    null_session = orders.where(F.col("website_session_id").isNull()).select(*cols, F.lit("null_session").alias("reason"))
    unknown = (
        orders.where(F.col("website_session_id").isNotNull())
        .join(known, "website_session_id", "left_anti")
        .select(*cols, F.lit("unknown_session").alias("reason"))
    )
    return null_session.unionByName(unknown)


def unknown_product_orders(order_feed: DataFrame, product_dim: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Orders naming a product found neither in the initial dimension nor in any product file."""
    known = (
        product_dim.select("product_Id")
        .unionByName(product_feed.where(F.col("product_Id").isNotNull()).select("product_Id"))
        .distinct()
    )
    return (
        latest_orders(order_feed)
        .join(known, "product_Id", "left_anti")
        .select("order_id", "product_Id", "created_at", "amount")
    )


def recompute_repeat_flags(session_feed: DataFrame) -> DataFrame:
    """Sessions whose stored repeat flag is missing or disagrees with the visitor's history.

    A session is a repeat unless it is the visitor's first (earliest start, then
    smallest id). The first session per visitor is found with a partial aggregate,
    then matched back by session id, so no task ever holds one visitor's sessions.
    """
    sessions = latest_sessions(session_feed).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    firsts = sessions.groupBy("user_id").agg(
        F.min_by("website_session_id", F.struct("created_at", "website_session_id")).alias("website_session_id")
    ).select("website_session_id", F.lit(0).alias("expected"))
    checked = sessions.join(firsts, "website_session_id", "left").withColumn(
        "expected", F.coalesce(F.col("expected"), F.lit(1)).cast("int")
    )
    return checked.where(
        F.col("is_repeat_session").isNull() | (F.col("is_repeat_session") != F.col("expected"))
    ).select(
        "website_session_id", "user_id", "created_at", F.col("is_repeat_session").alias("stored"), "expected"
    )


def distinct_utm_values(session_feed: DataFrame) -> DataFrame:
    """Distinct values of each tag column with their row counts, NULL included."""
    combos = session_feed.groupBy(*TAG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    stacked = combos.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TAG_COLUMNS])
        ).alias("kv"),
        "n",
    )
    return stacked.groupBy(F.col("kv.column_name").alias("column_name"), F.col("kv.value").alias("value")).agg(
        F.sum("n").cast("long").alias("rows")
    )


def product_row_status(product_feed: DataFrame) -> DataFrame:
    """Every product file row with its status: loaded, superseded or null_key.

    Exactly one row per key and file is loaded: the one with the latest creation date,
    then the greatest name, then the greatest price (NULL lowest); among identical best
    rows any one. The best
    row of each key and file is found with a partial aggregate and matched back by a
    row id, so a key with very many rows in one file never sits in one task.
    """
    rows = product_feed.withColumn("__rid", F.monotonically_increasing_id())
    ranking = ["created_at", "product_name"] + (["list_price"] if "list_price" in product_feed.columns else [])
    best = (
        rows.where(F.col("product_Id").isNotNull())
        .groupBy("product_Id", "file_date")
        .agg(F.max_by("__rid", F.struct(*ranking)).alias("__rid"))
        .select("__rid", F.lit(True).alias("__best"))
    )
    marked = rows.join(best, "__rid", "left")
    status = (
        F.when(F.col("product_Id").isNull(), "null_key")
        .when(F.col("__best").isNotNull(), "loaded")
        .otherwise("superseded")
    )
    return (
        marked.withColumn("status", status)
        .withColumn("reason", F.when(F.col("status") != "loaded", F.col("status")))
        .select(*product_feed.columns, "status", "reason")
    )


def product_changes(product_feed: DataFrame, product_dim: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Each product file's surviving row per key with what it did to the dimension.

    ``change`` is ``inserted`` (key new to the dimension), ``updated`` (creation date,
    name or price differs from the value before, NULLs equal to each other) or
    ``unchanged``; the ``previous_*`` columns hold the values before the file. The value
    before a file is the key's surviving row in its latest earlier file, else its row in
    the initial dimension (price NULL), found by one window per key instead of replaying
    the files in order.
    """
    status = status if status is not None else product_row_status(product_feed)
    has_price = "list_price" in product_feed.columns
    price = F.col("list_price") if has_price else F.lit(None).cast("decimal(10,2)")
    survivors = status.where(F.col("status") == "loaded").select(
        "product_Id", "file_date", "created_at", "product_name", price.alias("list_price"), F.lit(1).alias("is_file")
    )
    initial = product_dim.select(
        "product_Id",
        F.lit(None).cast("date").alias("file_date"),
        "created_at",
        "product_name",
        F.lit(None).cast("decimal(10,2)").alias("list_price"),
        F.lit(0).alias("is_file"),
    )
    w = Window.partitionBy("product_Id").orderBy(F.col("is_file"), F.col("file_date"))
    prev = survivors.unionByName(initial).select(
        "*",
        F.lag("is_file").over(w).alias("p_exists"),
        F.lag("created_at").over(w).alias("previous_created_at"),
        F.lag("product_name").over(w).alias("previous_name"),
        F.lag("list_price").over(w).alias("previous_price"),
    ).where(F.col("is_file") == 1)
    same = (
        F.col("created_at").eqNullSafe(F.col("previous_created_at"))
        & F.col("product_name").eqNullSafe(F.col("previous_name"))
        & F.col("list_price").eqNullSafe(F.col("previous_price"))
    )
    change = F.when(F.col("p_exists").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    return prev.select(
        "file_date", "product_Id", change.alias("change"),
        "previous_created_at", "created_at", "previous_name", "product_name", "previous_price", "list_price",
    )


def product_merge_counts(product_feed: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per product file applied in date order: rows rejected, superseded, inserted, updated, unchanged."""
    status = product_row_status(product_feed)
    kind = F.col("change")
    changes = product_changes(product_feed, product_dim, status).groupBy("file_date").agg(
        F.sum((kind == "inserted").cast("long")).alias("inserted"),
        F.sum((kind == "updated").cast("long")).alias("updated"),
        F.sum((kind == "unchanged").cast("long")).alias("unchanged"),
    )
    per_file = status.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("status") == "null_key").cast("long")).alias("rejected"),
        F.sum((F.col("status") == "superseded").cast("long")).alias("superseded"),
    )
    return per_file.join(changes, "file_date", "left").select(
        "file_date", "rows", "rejected", "superseded",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
    )
