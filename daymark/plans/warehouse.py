"""Catalog tables and the only module that writes them.

Tables are managed Parquet tables. Parquet has no transaction log, so the writers
follow a few rules that keep a single writer safe:

* Partitioned tables carry ``partitionOverwriteMode 'dynamic'`` as a **table** option;
  ``insertInto(overwrite=True)`` ignores the writer option and would wipe every other
  partition without it. A partition overwrite checks the option before writing.
* Every insert selects the table's columns by name and casts to the table's types, so
  column order in a DataFrame never decides where a value lands.
* A dynamic overwrite never clears a partition that receives no rows, so partitions
  that must end empty are dropped after the write, null partition included.
* An unpartitioned table that feeds its own overwrite is first checkpointed to the
  session's checkpoint directory, so the write never reads files it is replacing.

Readers get no snapshot isolation and a crash during a write can leave a table
incomplete; a catalog with row-level operations can take over behind the same
functions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, DateType

from daymark.feeds import ORDERS, PRODUCTS, SESSIONS, Feed, table_schema

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Warehouse:
    """A database (namespace) with an optional storage location."""

    database: str
    location: str | None = None

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one set on the
    context). Without one, a session on a single machine gets a folder under its SQL
    warehouse directory; on a cluster that may be a local disk, so it is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a fresh folder under the checkpoint root and read from there.

    Parquet files take a fraction of a checkpoint's room, and later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_warehouse(spark: SparkSession, prefix: str = "daymark") -> Warehouse:
    """A fresh database with its own location under the checkpoint root."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    return Warehouse(name, scratch_path(spark, name) + ".db")


# ---------------------------------------------------------------- definitions

def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, wh: Warehouse) -> None:
    """Create the database at its location if absent."""
    location = f" LOCATION '{wh.location}'" if wh.location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}`{location}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Create a Parquet table if absent; partitioned tables overwrite dynamically."""
    parts = ""
    options = ""
    if partition_by:
        columns = [partition_by] if isinstance(partition_by, str) else partition_by
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in columns)})"
        options = " OPTIONS ('partitionOverwriteMode' 'dynamic')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING parquet{options}{parts}"
    )


LOG_SCHEMA = StructType(
    [
        StructField("notebookName", StringType(), False),
        StructField("functionName", StringType(), False),
        StructField("source", StringType(), True),
        StructField("target", StringType(), True),
        StructField("eventDate", DateType(), False),
        StructField("eventTime", StringType(), False),
        StructField("remarks", StringType(), True),
    ]
)

LOG_TABLE = "logs"


def create_feed_table(spark: SparkSession, wh: Warehouse, feed: Feed, partition_by: str | None = None) -> str:
    """Create a feed's target table (partitioned as the feed declares) if absent."""
    name = wh.table(feed.table)
    create_table(spark, name, table_schema(feed), partition_by or feed.partition_column)
    return name


def create_tables(spark: SparkSession, wh: Warehouse, products_partition: str | None = None) -> None:
    """The product dimension, the two month-partitioned facts and the failure log."""
    create_feed_table(spark, wh, PRODUCTS, products_partition)
    create_feed_table(spark, wh, SESSIONS)
    create_feed_table(spark, wh, ORDERS)
    create_table(spark, wh.table(LOG_TABLE), LOG_SCHEMA)


def prepare_warehouse(spark: SparkSession, wh: Warehouse, products_partition: str | None = None) -> Warehouse:
    """Set up the database and its tables; a rerun keeps their data."""
    create_database(spark, wh)
    create_tables(spark, wh, products_partition)
    return wh


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a (qualified) table exists in the catalog."""
    db, tbl = _split(name)
    return spark.catalog.tableExists(f"`{db}`.`{tbl}`" if db else f"`{tbl}`")


def _split(name: str) -> tuple[str | None, str]:
    parts = [p.strip("`") for p in re.split(r"\.(?=(?:[^`]*`[^`]*`)*[^`]*$)", name)]
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition column names of a table."""
    db, tbl = _split(name)
    qualified = f"`{db}`.`{tbl}`" if db else f"`{tbl}`"
    return [c.name for c in spark.catalog.listColumns(qualified) if c.isPartition]


def _has_dynamic_overwrite(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    props = {r[0].lower(): str(r[1]).lower() for r in rows}
    if props.get("option.partitionoverwritemode") == "dynamic":
        return True
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in detail:
        if r[0] and r[0].strip().lower() == "storage properties":
            return "partitionoverwritemode=dynamic" in str(r[1]).lower()
    return False


# ---------------------------------------------------------------- writes

def refresh(spark: SparkSession, name: str) -> None:
    """Drop cached file listings of a table in this session.

    A write issued from another session (a streaming micro-batch runs in a clone of
    the session that started it) only refreshes that session's cache.
    """
    spark.catalog.refreshTable(name)


def align_to_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns by name, in table order, cast to the table's types.

    Columns the table has and the frame lacks become NULL; extra columns are an error
    (add them with :func:`add_columns` first).
    """
    schema = spark.table(name).schema
    have = {c.lower(): c for c in df.columns}
    extra = [c for c in df.columns if c.lower() not in {f.name.lower() for f in schema.fields}]
    if extra:
        raise ValueError(f"columns {extra} are not in table {name}")
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        expr = F.col(f"`{src}`") if src else F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_columns(spark: SparkSession, name: str, columns: Sequence[tuple[str, str]]) -> None:
    """Add columns to a table; existing rows read NULL in them."""
    if columns:
        ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl})")
        refresh(spark, name)


def _spread(df: DataFrame, spark: SparkSession, name: str, max_files: int | None) -> DataFrame:
    parts = partition_columns(spark, name)
    if max_files:
        return df.coalesce(max_files)
    if parts:
        # Hash by partition value so each partition is written by few tasks, and let
        # adaptive execution split a large partition into files of the advisory size.
        return df.hint("rebalance", *parts)
    return df


def append(spark: SparkSession, df: DataFrame, name: str, max_files: int | None = None) -> None:
    """Append rows by name; creates nothing (see :func:`create_table`)."""
    aligned = align_to_table(spark, df, name)
    _spread(aligned, spark, name, max_files).write.insertInto(name)
    refresh(spark, name)


def write_or_create(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: str | None = None,
    max_files: int | None = None,
) -> bool:
    """Append to ``name``, creating it from the frame's schema first if it is missing.

    Returns True when the table was created. A created table is partitioned by
    ``partition_by`` (moved to the end of its columns) and overwrites dynamically.
    """
    created = not table_exists(spark, name)
    if created:
        schema = df.schema
        if partition_by:
            schema = StructType([f for f in schema.fields if f.name != partition_by] + [schema[partition_by]])
        create_table(spark, name, schema, partition_by)
    append(spark, df, name, max_files)
    return created


def _partition_value(raw: str) -> int | str | None:
    value = raw.split("=", 1)[1]
    if value == NULL_PARTITION:
        return None
    try:
        return int(value)
    except ValueError:
        return value


def list_partitions(spark: SparkSession, name: str) -> list:
    """Values of a single-column partitioned table's partitions (NULL as None)."""
    rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return [_partition_value(r[0]) for r in rows]


def drop_partitions(spark: SparkSession, name: str, values: Iterable) -> None:
    """Drop partitions, the NULL one included; missing ones are ignored."""
    parts = partition_columns(spark, name)
    if len(parts) != 1:
        raise ValueError(f"{name} must have exactly one partition column")
    col = parts[0]
    for v in values:
        if v is None:
            spec = f"`{col}` = NULL"
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            spec = f"`{col}` = {v}"
        else:
            spec = f"`{col}` = '{v}'"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")
    refresh(spark, name)


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    max_files: int | None = None,
) -> None:
    """Replace only the partitions present in ``df``.

    Refuses tables without the dynamic-overwrite table option, which would otherwise
    lose every partition absent from ``df``.
    """
    if not partition_columns(spark, name):
        raise ValueError(f"{name} must be partitioned")
    if not _has_dynamic_overwrite(spark, name):
        raise ValueError(f"{name} lacks the table option partitionOverwriteMode=dynamic")
    aligned = align_to_table(spark, df, name)
    _spread(aligned, spark, name, max_files).write.insertInto(name, overwrite=True)
    refresh(spark, name)


def partition_values(df: DataFrame, col: str) -> set:
    """Distinct values of a partition column in ``df``; only the columns it depends on are read."""
    return {r[0] for r in df.select(col).distinct().collect()}


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    affected: Iterable,
    max_files: int | None = None,
    present: set | None = None,
) -> set:
    """Make ``affected`` partitions hold exactly ``df``'s rows; others are untouched.

    ``df`` may only hold rows of affected partitions. Which affected partitions end
    empty is worked out before writing (a dynamic overwrite leaves a partition that
    receives no rows as it was); those are dropped after the write. Callers that
    already know which partitions ``df`` fills pass them as ``present``.
    """
    affected = set(affected)
    col = partition_columns(spark, name)[0]
    if present is None:
        present = partition_values(df, col)
    stray = present - affected
    if stray:
        raise ValueError(f"rows for partitions {sorted(stray, key=str)} outside {sorted(affected, key=str)}")
    if present:
        overwrite_partitions(spark, df, name, max_files)
    drop_partitions(spark, name, [v for v in affected if v not in present])
    return present


def overwrite_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace an unpartitioned table's contents, safely even when ``df`` reads it."""
    staged = align_to_table(spark, df, name)
    checkpoint_root(spark)
    staged = staged.checkpoint(eager=True)
    staged.write.insertInto(name, overwrite=True)
    refresh(spark, name)


def compact_partitions(spark: SparkSession, name: str, max_files: int = 10) -> None:
    """Rewrite every partition into at most ``max_files`` files; rows are unchanged.

    Rows are hashed on their content into ``max_files`` buckets per partition, so the
    spread is deterministic and a retried task writes the same rows.
    """
    parts = partition_columns(spark, name)
    if len(parts) != 1:
        raise ValueError(f"{name} must have exactly one partition column")
    col = parts[0]
    values = list_partitions(spark, name)
    if not values:
        return
    if not _has_dynamic_overwrite(spark, name):
        raise ValueError(f"{name} lacks the table option partitionOverwriteMode=dynamic")
    df = spark.table(name)
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(max_files))
    # Each (partition, bucket) pair lands in exactly one task, so a partition is
    # written by at most ``max_files`` tasks, one file each.
    spread = df.repartition(len(values) * max_files, F.col(col), bucket)
    align_to_table(spark, spread, name).write.insertInto(name, overwrite=True)
    refresh(spark, name)


def append_failure_log(spark: SparkSession, wh: Warehouse, rows: Sequence[dict]) -> DataFrame:
    """Append failure records to the log table and return them as a DataFrame."""
    name = wh.table(LOG_TABLE)
    if not table_exists(spark, name):
        create_table(spark, name, LOG_SCHEMA)
    df = spark.createDataFrame([tuple(r[f.name] for f in LOG_SCHEMA.fields) for r in rows], LOG_SCHEMA)
    if rows:
        append(spark, df, name)
    return df
