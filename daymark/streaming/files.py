"""Landing folders read as restartable file streams.

A stream lists ``<root>/<feed folder>/*/`` and takes each new file once; which files
were taken is kept in the query's checkpoint, so a restart resumes where the last
run stopped and never takes a file twice. ``file_date`` is read from the file's dated
folder (``yyyy-mm-dd`` or ``file_date=yyyy-mm-dd``).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.feeds import PRODUCT_PRICE, PRODUCTS, Feed
from daymark.sources.files import CSV_OPTIONS, csv_schema, folder_date, read_typed, typed_value


def stream_schema(feed: Feed, with_price: bool = True) -> StructType:
    fields = list(feed.schema.fields)
    if feed is PRODUCTS and with_price:
        fields.append(PRODUCT_PRICE)
    return StructType(fields)


def landing_stream(
    spark: SparkSession,
    feed: Feed,
    root: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """The feed's landing files as a stream of rows with ``file_date`` and ``file``, the file's path."""
    schema = schema or stream_schema(feed)
    reader = spark.readStream.format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS).option("header", True).schema(csv_schema(schema))
    else:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(f"{root.rstrip('/')}/{feed.folder}/*/")
    if file_format == "csv":
        df = df.select(*(typed_value(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema.fields), "_metadata")
    return _dated(df)


def _dated(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return df.withColumns({
        "file_date": folder_date(path),
        "file": path,
    }).drop("_metadata")


def batch_files(batch: DataFrame) -> list[str]:
    """The files of a micro-batch."""
    return sorted(unquote(r[0]) for r in batch.select("file").distinct().collect())


def whole_folders(spark: SparkSession, feed: Feed, files: list[str], file_format: str) -> DataFrame:
    """All files that now lie in the folders of a micro-batch's ``files``, with ``file_date``.

    A day's files may come in several micro-batches; whoever replaces a day needs all of them.
    """
    folders = sorted({file.rsplit("/", 1)[0] for file in files})
    rows = read_typed(spark, folders, stream_schema(feed), header=True, file_format=file_format)
    return _dated(rows).drop("file")


def run_available(writer, checkpoint: str) -> None:
    """Process every file available now, then stop; progress goes to ``checkpoint``."""
    run_all_available([(writer, checkpoint)])


def run_all_available(writers) -> None:
    """Start several (writer, checkpoint) queries together, each over the files available now,
    and wait for all of them."""
    queries = [w.option("checkpointLocation", ck).trigger(availableNow=True).start() for w, ck in writers]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception():
            raise q.exception()
