"""Loading only new landing files, as restartable streams.

Each micro-batch holds whole files. The batch function loads them exactly as the
daily loaders load a day: facts replace the days of the files in the batch with all
files that lie in those days' folders, the dimension is upserted with the files applied in date order. Both operations are
idempotent, so a micro-batch that is replayed after a failure leaves the same table,
and rejected rows are kept per file date in a table of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daymark.feeds import PRODUCTS, Feed
from daymark.plans import loaders as L
from daymark.plans import warehouse as W
from daymark.sources.landing import column_names, read_product_files
from daymark.streaming.files import batch_files, landing_stream, run_available, whole_folders


def _rejects_table(spark: SparkSession, wh: W.Warehouse, feed: Feed, sample: DataFrame) -> str:
    name = wh.table(f"{feed.table}_rejects")
    if not W.table_exists(spark, name):
        W.create_table(spark, name, sample.schema, "file_date")
    return name


def ingest_new_fact_files(
    spark: SparkSession,
    wh: W.Warehouse,
    feed: Feed,
    landing_root: str,
    checkpoint: str,
    *,
    by: str = "event_date",
    file_format: str = "parquet",
    clock: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every landing file not loaded before into the feed's fact table, then stop."""
    name = wh.table(feed.table)

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        if not files:
            return
        landed = whole_folders(spark, feed, files, file_format)
        days = [r[0] for r in landed.select("file_date").distinct().collect() if r[0] is not None]
        if not days:
            return
        accepted, rejects = L.split_fact_batch(feed, landed, by)
        L.replace_fact_days(spark, name, L.fact_rows(feed, accepted, clock), days, feed.time_column, by)
        rej = rejects.select(*feed.columns, "reject_reason", "file_date")
        W.overwrite_partitions(spark, rej, _rejects_table(spark, wh, feed, rej))

    # Only the names of new files are needed: their folders are read as a whole.
    stream = landing_stream(spark, feed, landing_root, file_format, max_files_per_trigger).select("file")
    run_available(stream.writeStream.foreachBatch(load), checkpoint)


def ingest_new_product_files(
    spark: SparkSession,
    wh: W.Warehouse,
    landing_root: str,
    checkpoint: str,
    *,
    file_format: str = "parquet",
    clock: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert every product file not applied before into the dimension, in file date order.

    Files without a price column leave stored prices as they are.
    """
    name = wh.table(PRODUCTS.table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        if files:
            rows = read_product_files(spark, column_names(spark, files, file_format), file_format)
            source, _ = L.dimension_source(rows, clock)
            L.upsert_dimension(spark, name, source)

    stream = landing_stream(spark, PRODUCTS, landing_root, file_format, max_files_per_trigger).select("file")
    run_available(stream.writeStream.foreachBatch(apply), checkpoint)


def rejected_rows(spark: SparkSession, wh: W.Warehouse, feed: Feed) -> DataFrame:
    """Rows the stream refused to load, with their reason and file date."""
    return spark.table(wh.table(f"{feed.table}_rejects"))
