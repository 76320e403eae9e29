"""Reading files with a declared schema, and exposing folders as SQL views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

# How landing files write values: two quotes inside a quoted field stand for one.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def csv_schema(schema: StructType) -> StructType:
    """The schema to parse CSV with: decimals as text, since the parser takes commas out of them."""
    return StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, DecimalType) else f.dataType) for f in schema.fields
    ])


def typed_value(value: Column, field: StructField) -> Column:
    """A value parsed by :func:`csv_schema` as its declared type; amounts such as ``12,50`` are NULL."""
    if isinstance(field.dataType, DecimalType):
        return F.when(value.rlike(PLAIN_NUMBER), value.try_cast(field.dataType))
    return value


def folder_date(path: Column) -> Column:
    """The date that ends the name of a file's folder, such as ``2024-03-01`` or ``file_date=2024-03-01``.

    It is taken from every row's path, so it is cut out by position: a search by pattern takes longer than reading the row.
    """
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.to_date(F.substring(folder, -10, 10))


def read_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    header: bool = False,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read any file format with a given schema.

    CSV cells that do not parse as their declared type become NULL, short rows are
    padded with NULLs and long rows are cut (permissive mode); a missing path fails at
    load time. Timestamps keep microseconds.
    """
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS).option("header", header)
    reader = reader.options(**options)
    if schema is None:
        return reader.load(path)
    if file_format != "csv":
        return reader.schema(schema).load(path)
    rows = reader.schema(csv_schema(schema)).load(path)
    return rows.withColumns({
        f.name: typed_value(F.col(f"`{f.name}`"), f) for f in schema.fields if isinstance(f.dataType, DecimalType)})


def register_views(
    spark: SparkSession,
    views: Mapping[str, str | list[str]],
    file_format: str = "csv",
    **options,
) -> dict[str, DataFrame]:
    """Expose each name -> path pair as a temporary SQL view, read with its header.

    No schema is declared, so CSV columns are strings named by the header. Registering
    again replaces the views.
    """
    frames = {}
    for name, path in views.items():
        reader = spark.read.format(file_format).option("header", True)
        if file_format == "csv":
            reader = reader.option("escape", CSV_OPTIONS["escape"])
        df = reader.options(**options).load(path)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def view_file_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per registered view: how many files it reads, empty ones included, and their data rows."""
    parts = [
        df.agg(
            F.lit(name).alias("view_name"),
            F.lit(len(df.inputFiles())).cast("long").alias("files"),
            F.count(F.lit(1)).alias("data_rows"),
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_landing_files(df: DataFrame, root: str, folder: str, file_format: str = "csv") -> str:
    """Write rows with a ``file_date`` as one file per day under ``<root>/<folder>/file_date=<day>/``.

    CSV keeps microseconds and surrounding blanks, so reading the files back with the
    declared schema gives the same rows.
    """
    path = f"{root.rstrip('/')}/{folder}"
    writer = df.repartition(F.col("file_date")).write.mode("append").partitionBy("file_date").format(file_format)
    if file_format == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", CSV_OPTIONS["escape"])
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)
    return path
