"""Row-level merges expressed as joins.

Parquet tables have no MERGE, so an upsert is computed as a new version of the
affected data and written back by :mod:`daymark.plans.warehouse`.

* :func:`merge_upsert` is the fast path for unique keys: keep target rows whose key is
  absent from the source (a left anti join, broadcast when the batch is small) and add
  every source row.
* :func:`merge_on_condition` accepts any SQL condition over the aliases ``tgt`` and
  ``src``. It is a full outer join with a presence marker on each side, so a source
  NULL overwrites a target value (``coalesce`` would not), duplicate target rows are
  each updated and one-sided columns survive. A condition without an equality is
  planned as a nested-loop join, which costs the product of both sides. Where it demands
  that a target value lies between two source values, pass ``within``: both sides are then
  dealt into buckets of that range and joined on the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeCardinalityError(ValueError):
    """Two or more source rows matched the same target row."""


@dataclass(frozen=True)
class Within:
    """The target's ``point`` lies between the source's ``low`` and ``high``, ends included.

    ``width`` is the size of a bucket, in days for dates, in seconds for times. A source row is
    copied into each bucket that it touches, so a width near the usual distance from
    ``low`` to ``high`` serves best.
    """

    point: str
    low: str
    high: str
    width: float


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert for unique keys.

    Matched target rows take every source value, NULLs included; unmatched source rows
    are inserted; other target rows stay. Source-only columns are added, NULL on target
    rows. Target-only columns keep their values, on matched rows too, and are NULL on
    inserted rows.
    """
    own = [c for c in target.columns if c not in source.columns]
    if own:
        source = source.join(target.select(*keys, *own).dropDuplicates(list(keys)), list(keys), "left")
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(source, allowMissingColumns=True)
    columns = list(target.columns) + [c for c in source.columns if c not in target.columns]
    return merged.select(*columns)


def _marked(target: DataFrame, source: DataFrame):
    t = target.withColumn("__tgt_row", F.monotonically_increasing_id()).alias("tgt")
    s = source.withColumn("__src_row", F.monotonically_increasing_id()).alias("src")
    return t, s


def _bucket(df: DataFrame, column: str, width: float) -> Column:
    kind, value = dict(df.dtypes)[column], F.col(f"`{column}`")
    if kind == "date":
        value = F.unix_date(value)
    elif kind.startswith("timestamp"):
        start = f"{'TIMESTAMP_NTZ' if kind == 'timestamp_ntz' else 'TIMESTAMP'}'1970-01-01 00:00:00'"
        value = F.expr(f"timestampdiff(SECOND, {start}, `{column}`)")
    return F.floor(value.cast("double") / width)


def _pairs(t: DataFrame, s: DataFrame, condition: str, within: Within | None) -> DataFrame:
    """Rows of both sides that match, under the aliases ``tgt`` and ``src``."""
    if within is None:
        return t.join(s, F.expr(condition), "inner")
    low, high = (_bucket(s, c, within.width) for c in (within.low, within.high))
    dealt = t.withColumn("__bucket", _bucket(t, within.point, within.width)).alias("tgt")
    # A target row stands in one bucket, so no pair is found twice.
    spread = s.withColumn("__bucket", F.explode(F.when(low <= high, F.sequence(low, high)))).alias("src")
    inside = f"tgt.`{within.point}` BETWEEN src.`{within.low}` AND src.`{within.high}`"
    return dealt.join(spread, F.expr(f"tgt.__bucket = src.__bucket AND {inside} AND ({condition})"), "inner")


def _require_one_match(pairs: DataFrame, condition: str) -> None:
    """Raise when two source rows match one target row; runs before anything is written."""
    clash = (
        pairs.groupBy(F.col("tgt.__tgt_row"))
        .agg(F.count_distinct(F.col("src.__src_row")).alias("n"))
        .where("n > 1")
        .limit(1)
        .collect()
    )
    if clash:
        raise MergeCardinalityError(
            "merge condition matched one target row with several source rows: " + condition
        )


def merge_on_condition(
    target: DataFrame,
    source: DataFrame,
    condition: str,
    *,
    check_cardinality: bool = True,
    within: Within | None = None,
) -> DataFrame:
    """Update-all / insert-all merge under an arbitrary condition.

    Result columns are the target's followed by source-only columns. A matched row
    takes each source value where the source has the column and keeps its own value
    for target-only columns; an inserted row holds NULL in target-only columns.
    ``within`` adds a range to the condition and joins by its buckets.
    """
    t, s = _marked(target, source)
    if within is not None:
        from daymark.plans.warehouse import checkpoint_root

        checkpoint_root(target.sparkSession)
        t, s = t.checkpoint().alias("tgt"), s.checkpoint().alias("src")  # row numbers must not change between joins
    pairs = _pairs(t, s, condition, within)
    if check_cardinality:
        _require_one_match(pairs, condition)
    if within is None:
        joined = t.join(s, F.expr(condition), "full")
    else:
        numbers = pairs.select(F.col("tgt.__tgt_row").alias("__t"), F.col("src.__src_row").alias("__s"))
        joined = (
            t.join(numbers, F.col("tgt.__tgt_row") == F.col("__t"), "left")
            .join(s, F.col("__s") == F.col("src.__src_row"), "full")
        )
    src_present = F.col("src.__src_row").isNotNull()
    out = []
    for c in target.columns:
        if c in source.columns:
            out.append(F.when(src_present, F.col(f"src.`{c}`")).otherwise(F.col(f"tgt.`{c}`")).alias(c))
        else:
            out.append(F.col(f"tgt.`{c}`").alias(c))
    for c in source.columns:
        if c not in target.columns:
            out.append(F.col(f"src.`{c}`").alias(c))
    return joined.select(*out)


def merge_schema(target: DataFrame, source: DataFrame) -> list[tuple[str, str]]:
    """Source-only columns that a schema-evolving merge adds to the target: (name, SQL type)."""
    have = {c.lower() for c in target.columns}
    return [(f.name, f.dataType.simpleString()) for f in source.schema.fields if f.name.lower() not in have]
