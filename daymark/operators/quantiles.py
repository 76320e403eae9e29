"""Exact percentiles that never hold one group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of the rows would land in one task's memory. Here
the work is spread instead:

1. Values are counted per (group, value), combined map-side.
2. The counts are range-partitioned on (group, value), so a heavy group spans many
   tasks, each holding a contiguous slice of its sorted values. The result is
   checkpointed, which fixes the slice boundaries for the steps that follow.
3. Per slice, its size; per group, each slice's offset (a window over at most one row
   per group and task).
4. Within each slice a running count gives every value its position range in the
   group; the values at ``floor`` and ``ceil`` of ``p * (n - 1)`` are picked and
   interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    slices: int | None = None,
) -> DataFrame:
    """Per group: ``n`` (non-null values), their ``mean`` and each named percentile, interpolated at p*(n-1)."""
    from daymark.plans.warehouse import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(groups)
    counts = (
        df.where(F.col(value).isNotNull())
        .select(*g, F.col(value).cast("double").alias("v"))
        .groupBy(*g, "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranged = counts.repartitionByRange(slices, *[F.col(c) for c in g], F.col("v"))
    ranged = ranged.withColumn("slice", F.spark_partition_id()).checkpoint(eager=True)

    sizes = ranged.groupBy(*g, "slice").agg(F.sum("c").alias("slice_n"), F.sum(F.col("v") * F.col("c")).alias("slice_sum"))
    by_group = Window.partitionBy(*g)
    offsets = sizes.select(
        *g,
        "slice",
        (F.sum("slice_n").over(by_group.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slice_n")).alias("offset"),
        F.sum("slice_n").over(by_group).alias("n"),
        F.sum("slice_sum").over(by_group).alias("total"),
    )
    within = Window.partitionBy(*g, "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumn("cum", F.sum("c").over(within))
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in g] + [F.col("r.slice") == F.col("o.slice")]
    placed = running.alias("r").join(offsets.alias("o"), keys, "inner").select(
        *[F.col(f"r.{c}").alias(c) for c in g],
        F.col("r.v").alias("v"),
        (F.col("o.offset") + F.col("r.cum") - F.col("r.c")).alias("first_pos"),
        (F.col("o.offset") + F.col("r.cum")).alias("end_pos"),
        F.col("o.n").alias("n"),
        F.col("o.total").alias("total"),
    )
    aggs = [F.max("n").alias("n"), (F.max("total") / F.max("n")).alias("mean")]
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("first_pos") <= idx) & (idx < F.col("end_pos"))
            aggs.append(F.max(F.when(hit, F.col("v"))).alias(f"{name}__{side}"))
    picked = placed.groupBy(*g).agg(*aggs)
    out = [*g, "n", "mean"]
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return picked.select(*out)
