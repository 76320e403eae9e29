"""Daily loads: facts replace whole days, the dimension is upserted by key.

Fact loads (sessions, orders)
    A day's file is split into accepted rows and rejects. By default (``by="event_date"``)
    a row is accepted when it has a key and its time falls on the file's day; the load
    then replaces every row of the fact whose time falls on that day. With
    ``by="file_date"`` every keyed row is accepted and the load replaces the rows that
    the same file delivered before, in whatever months they lie. Either way a rerun
    leaves the table as it was, and rejects are handed back instead of silently
    duplicating or vanishing.

    A first load of a day is a plain append. A reload rewrites only the months that
    hold the day, in one partition overwrite, and drops months that end empty.

Dimension load (products)
    Keyless rows are rejected, one row per key survives (latest ``created_at``, then the
    greatest name), and the survivors are upserted: matched products take every source
    value, new ones are inserted, others keep their values and ``ingestion_date``. New
    source columns are added to the table first. Files without a price column leave stored
    prices as they are, alone or together with files that have one.

Every step that fails appends one row to the failure log and re-raises.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.feeds import HAS_PRICE, PRODUCT_PRICE, PRODUCTS, SESSIONS, Feed
from daymark.functions.columns import (
    as_date,
    days_between,
    ingestion_time,
    month_of,
    null_safe_in,
    on_any_day,
    year_month,
)
from daymark.operators.changes import keep_unless
from daymark.operators.dedupe import IS_LATEST, latest_sessions, product_in_file_order, product_survivors
from daymark.operators.merge import merge_schema, merge_upsert
from daymark.plans import warehouse as W
from daymark.plans.runlog import failure_record, log_failures
from daymark.sources.landing import MissingLandingFile
from daymark.sources.raw_lines import HeaderMismatch


@dataclass
class LoadResult:
    """What a load did: the target, the days it covered and its rejected rows."""

    table: str
    days: list[dt.date]
    rejects: DataFrame | None = None
    failures: DataFrame | None = None


# ---------------------------------------------------------------- facts

def split_fact_batch(feed: Feed, batch: DataFrame, by: str = "event_date") -> tuple[DataFrame, DataFrame]:
    """Tag each row with the first reason it cannot be loaded; return (accepted, rejects).

    ``batch`` carries ``file_date``. Reasons: ``null_key``, then (event-date loads only)
    ``null_time`` and ``off_day``.
    """
    key = F.col(feed.key[0])
    t = F.col(feed.time_column)
    if by == "event_date":
        reason = (
            F.when(key.isNull(), "null_key")
            .when(t.isNull(), "null_time")
            .when(F.to_date(t) != F.col("file_date"), "off_day")
        )
    elif by == "file_date":
        reason = F.when(key.isNull(), "null_key")
    else:
        raise ValueError(f"unknown load rule {by!r}")
    tagged = batch.withColumn("reject_reason", reason)
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejects


def fact_rows(feed: Feed, accepted: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """The file's columns as stored plus ``year_month``, ``file_date`` and ``ingestion_date``."""
    return accepted.select(
        *feed.columns,
        year_month(feed.time_column).alias("year_month"),
        F.col("file_date").cast("date").alias("file_date"),
        ingestion_time(clock).alias("ingestion_date"),
    )


def replace_fact_days(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    days: Sequence,
    time_column: str = "created_at",
    by: str = "event_date",
) -> None:
    """Make the fact hold ``rows`` in place of what it held for ``days``.

    ``event_date``: rows whose time falls on one of the days are replaced.
    ``file_date``: rows delivered by the files of those days are replaced.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return
    table = spark.table(name)
    if by == "event_date":
        months = sorted({month_of(d) for d in days})
        replaced = on_any_day(time_column, days)
        existing = table.where(F.col("year_month").isin(months))
        if not existing.where(replaced).limit(1).collect():
            W.append(spark, rows, name)
            return
        kept = keep_unless(existing, replaced)
        present = _filled_partitions(rows, kept, months)
        W.replace_partitions(spark, kept.unionByName(rows.select(*kept.columns)), name, months, present=present)
        return
    replaced = F.col("file_date").isin([F.lit(d.isoformat()).cast("date") for d in days])
    held = [r[0] for r in table.where(replaced).select("year_month").distinct().collect()]
    if not held:
        W.append(spark, rows, name)
        return
    incoming = W.partition_values(rows, "year_month")
    affected = set(held) | incoming
    kept = keep_unless(table.where(null_safe_in("year_month", affected)), replaced)
    present = _filled_partitions(rows, kept, affected, incoming)
    W.replace_partitions(spark, kept.unionByName(rows.select(*kept.columns)), name, affected, present=present)


def _filled_partitions(rows: DataFrame, kept: DataFrame, affected, incoming: set | None = None) -> set:
    """Affected months that will hold rows: those the batch fills, plus those where kept rows remain.

    Only the batch (one day) is scanned in full; a month the batch does not fill is
    probed for a single kept row, so a reload never reads a whole month twice.
    """
    present = set(incoming) if incoming is not None else W.partition_values(rows, "year_month")
    for m in set(affected) - present:
        probe = kept.where(F.col("year_month").isNull() if m is None else F.col("year_month") == m)
        if probe.limit(1).collect():
            present.add(m)
    return present


def _log_and_raise(spark, wh, feed, function_name, exc):
    log_failures(spark, wh, [failure_record(feed, function_name, exc)])
    raise exc


def load_fact_day(
    spark: SparkSession,
    wh: W.Warehouse,
    feed: Feed,
    landing,
    day,
    *,
    by: str = "event_date",
    clock: dt.datetime | None = None,
) -> LoadResult:
    """Load one day's file of a fact feed, replacing that day (or that file's rows)."""
    name = wh.table(feed.table)
    day = as_date(day)
    try:
        batch = landing.day(day)
    except (MissingLandingFile, HeaderMismatch) as exc:
        _log_and_raise(spark, wh, feed, "read_file", exc)
    try:
        accepted, rejects = split_fact_batch(feed, batch, by)
        replace_fact_days(spark, name, fact_rows(feed, accepted, clock), [day], feed.time_column, by)
    except Exception as exc:
        _log_and_raise(spark, wh, feed, "write_transformed_data", exc)
    return LoadResult(name, [day], rejects)


def backfill_fact(
    spark: SparkSession,
    wh: W.Warehouse,
    feed: Feed,
    landing,
    start=None,
    end=None,
    *,
    by: str = "event_date",
    clock: dt.datetime | None = None,
) -> LoadResult:
    """Load every day of ``[start, end]`` in one job, as daily loads in date order would.

    Each day's rows can only come from that day's file, so replacing all present days
    at once equals replacing them one after another. Days without a file add nothing
    and are logged as failures, one row each, in a single append.
    """
    name = wh.table(feed.table)
    if start is None or end is None:
        lo, hi = landing.bounds()
        start, end = start or lo, end or hi
    present = landing.present_days(start, end)
    have = set(present)
    now = dt.datetime.now()
    missing = [d for d in days_between(start, end) if d not in have]
    failures = log_failures(
        spark,
        wh,
        [
            failure_record(feed, "read_file", MissingLandingFile(f"landing file not found: {landing.path_for(d)}"), now)
            for d in missing
        ],
    )
    batch = landing.days(present)
    accepted, rejects = split_fact_batch(feed, batch, by)
    replace_fact_days(spark, name, fact_rows(feed, accepted, clock), present, feed.time_column, by)
    return LoadResult(name, present, rejects, failures)


def check_requested_days(
    spark: SparkSession,
    wh: W.Warehouse,
    feed: Feed,
    landing,
    days: Sequence,
    *,
    raise_on_missing: bool = False,
) -> DataFrame:
    """Log one failure per requested day that has no landing file; returns the log rows.

    This is what a daily load of each requested day leaves in the log, without
    touching any target: a missing file fails before anything is written. With
    ``raise_on_missing`` the error is raised after logging, as a daily load does.
    """
    ds = sorted({as_date(d) for d in days})
    have = set(landing.present_days(ds[0], ds[-1])) if ds else set()
    now = dt.datetime.now()
    missing = [d for d in ds if d not in have]
    logged = log_failures(
        spark,
        wh,
        [
            failure_record(feed, "read_file", MissingLandingFile(f"landing file not found: {landing.path_for(d)}"), now)
            for d in missing
        ],
    )
    if raise_on_missing and missing:
        raise MissingLandingFile(
            f"{len(missing)} landing files not found, first {landing.path_for(missing[0])}"
        )
    return logged


# ---------------------------------------------------------------- dimension

def with_latest_price(batch: DataFrame) -> DataFrame:
    """Each product's newest price among the files that have a price column, on all its rows."""
    price = PRODUCT_PRICE.name
    order = (F.col("file_date").desc_nulls_last(), *product_in_file_order(with_price=True))
    whole = Window.partitionBy("product_Id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    told = batch.withColumn("told", F.first(F.when(F.col(HAS_PRICE), F.struct(price)), ignorenulls=True).over(whole))
    return told.withColumns({price: F.col(f"told.{price}"), HAS_PRICE: F.col("told").isNotNull()}).drop("told")


def keep_stored_price(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows that no file gave a price take the stored one."""
    price = PRODUCT_PRICE.name
    stored = target.select(*keys, F.col(price).alias("stored_price"))
    known = F.when(F.col(HAS_PRICE), F.col(price)).otherwise(F.col("stored_price"))
    return source.join(stored, list(keys), "left").withColumn(price, known).drop("stored_price", HAS_PRICE)


def dimension_source(batch: DataFrame, clock: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(survivors stamped with the load time, rejected keyless rows)."""
    rejects = batch.where(F.col("product_Id").isNull())
    if HAS_PRICE in batch.columns:
        batch = with_latest_price(batch.where(F.col("product_Id").isNotNull()))
    survivors = product_survivors(batch).drop("file_date").withColumn("ingestion_date", ingestion_time(clock))
    return survivors, rejects


def dimension_after(initial: DataFrame, product_rows: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """The product dimension after applying ``product_rows`` (with ``file_date``) in date order.

    The same result the table loads leave behind, as a DataFrame, for reports that only
    need the current names.
    """
    source, _ = dimension_source(product_rows, clock)
    return merge_upsert(initial, source, ["product_Id"])


def upsert_dimension(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    keys: Sequence[str] = ("product_Id",),
) -> None:
    """Type-1 upsert of unique-key ``source`` rows into the table ``name``.

    Source-only columns are added to the table first. An unpartitioned table is
    rewritten from a checkpoint; a partitioned one rewrites only the partitions that
    hold matched rows or receive rows, and drops those that end empty (an update can
    move a row to another partition).
    """
    W.add_columns(spark, name, merge_schema(spark.table(name), source.drop(HAS_PRICE)))
    target = spark.table(name)
    if HAS_PRICE in source.columns:
        source = keep_stored_price(target, source, keys)
    parts = W.partition_columns(spark, name)
    if not parts:
        W.overwrite_table(spark, merge_upsert(target, source, list(keys)), name)
        return
    col = parts[0]
    src_keys = source.select(*keys).distinct()
    moved = [r[0] for r in target.join(src_keys, list(keys), "left_semi").select(col).distinct().collect()]
    incoming = [r[0] for r in source.select(col).distinct().collect()]
    affected = set(moved) | set(incoming)
    scope = target.where(null_safe_in(col, affected))
    W.replace_partitions(spark, merge_upsert(scope, source, list(keys)), name, affected)


def load_products_day(
    spark: SparkSession,
    wh: W.Warehouse,
    landing,
    day,
    *,
    clock: dt.datetime | None = None,
) -> LoadResult:
    """Apply one day's product file to the type-1 product dimension."""
    name = wh.table(PRODUCTS.table)
    day = as_date(day)
    try:
        batch = landing.day(day)
    except (MissingLandingFile, HeaderMismatch) as exc:
        _log_and_raise(spark, wh, PRODUCTS, "read_file", exc)
    try:
        source, rejects = dimension_source(batch, clock)
        upsert_dimension(spark, name, source)
    except Exception as exc:
        _log_and_raise(spark, wh, PRODUCTS, "merge_data", exc)
    return LoadResult(name, [day], rejects)


def backfill_products(
    spark: SparkSession,
    wh: W.Warehouse,
    landing,
    start=None,
    end=None,
    *,
    clock: dt.datetime | None = None,
) -> LoadResult:
    """Apply every product file of ``[start, end]`` in date order, in one upsert.

    Each daily upsert overwrites every value of the keys it touches, so applying the
    files in order leaves each key with its best row from the newest file holding it.
    """
    name = wh.table(PRODUCTS.table)
    if start is None or end is None:
        lo, hi = landing.bounds()
        start, end = start or lo, end or hi
    present = landing.present_days(start, end)
    batch = landing.days(present)
    source, rejects = dimension_source(batch, clock)
    upsert_dimension(spark, name, source)
    return LoadResult(name, present, rejects)


def seed_dimension(spark: SparkSession, wh: W.Warehouse, initial: DataFrame) -> str:
    """Fill an empty product table with the dimension as it stood before loading."""
    name = wh.table(PRODUCTS.table)
    W.add_columns(spark, name, merge_schema(spark.table(name), initial))
    W.append(spark, initial, name)
    return name


# ---------------------------------------------------------------- row-level changes on facts

def purge_rows(spark: SparkSession, name: str, predicate) -> set:
    """Delete rows matching ``predicate`` from a partitioned table.

    Only partitions holding matching rows are rewritten; partitions left without rows
    are dropped. Returns the partitions that were rewritten or dropped.
    """
    col = W.partition_columns(spark, name)[0]
    table = spark.table(name)
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    hit = [r[0] for r in table.where(pred).select(col).distinct().collect()]
    if not hit:
        return set()
    kept = keep_unless(table.where(null_safe_in(col, hit)), pred)
    W.replace_partitions(spark, kept, name, hit)
    return set(hit)


def update_latest_sessions(spark: SparkSession, name: str, delivered: DataFrame) -> None:
    """Brings ``name``, a table of each session's latest version, up to date with ``delivered``.

    ``delivered`` has the session columns and ``file_date``, for one file or many, in any
    order of delivery; the table is created at the first call. Only months that hold or
    receive a delivered session are rewritten. Session metrics accept the table in place of
    the feed and then skip their own search for the latest versions.
    """
    delivered = delivered.select(*SESSIONS.columns, "file_date")
    month = year_month("created_at").alias("year_month")
    marked = delivered.select("*", F.lit(True).alias(IS_LATEST), month)
    W.create_table(spark, name, marked.schema, "year_month")
    known = spark.table(name).join(delivered.select("website_session_id").distinct(), "website_session_id", "left_semi")
    W.checkpoint_root(spark)
    newest = latest_sessions(known.select(*delivered.columns).unionByName(delivered)).checkpoint()
    upsert_dimension(spark, name, newest.select("*", F.lit(True).alias(IS_LATEST), month), ["website_session_id"])
