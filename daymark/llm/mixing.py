"""Interleaving the documents of several sources at target weights."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction
from math import gcd, lcm
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tempered_weights(docs: DataFrame, exponent: float = 0.5, shares: int = 100_000) -> dict[str | None, int]:
    """Weights in proportion to a power of each source's characters; below 1 it favours small sources.

    They are whole numbers, of which all sources together get about ``shares`` and each at
    least one. Brings one number per source to the driver.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars")).collect()
    powers = {row["source"]: max(row["chars"] or 0, 1) ** exponent for row in sizes}
    total = sum(powers.values())
    return {source: max(1, round(shares * power / total)) for source, power in powers.items()}


def source_key(source: str | None) -> str:
    """A name that tells a null source from an empty one."""
    return "" if source is None else f"s{source}"


class Stretch(NamedTuple):
    """Blocks of a source whose slots repeat: block ``first + i`` of it has the slot
    ``begin + i // len(slots) * period + slots[i % len(slots)]``."""

    source: str | None
    first: int
    blocks: int
    begin: int
    period: int
    slots: np.ndarray


def fair_slots(parts: list[int], left: list[int]) -> list[np.ndarray]:
    """The slots of each source's blocks, up to the end of a period or of a source.

    A source's block ``i`` may not begin before the slot at which its share of all slots
    has reached ``i`` blocks, and must be placed before it reaches ``i + 1``. Of the blocks
    that may begin, the one with the earliest deadline goes first, which meets all
    deadlines: at every slot each source is within one block of its share. After as many
    slots as there are ``parts`` in all, each source has had its part and everything repeats.
    """
    total, done = sum(parts), [0] * len(parts)
    placed = [array("q") for _ in parts]
    releases, ready = [(0, k) for k in range(len(parts))], []
    for slot in range(total):
        while releases and releases[0][0] <= slot:
            _, k = heapq.heappop(releases)
            heapq.heappush(ready, (-(-(done[k] + 1) * total // parts[k]), k))
        _, k = heapq.heappop(ready)
        placed[k].append(slot)
        done[k] += 1
        if done[k] == left[k]:
            break
        heapq.heappush(releases, (done[k] * total // parts[k], k))
    return [np.array(each, dtype=np.int64) for each in placed]


def schedule(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> list[Stretch]:
    """A proportionate-fair schedule of all blocks.

    Shares are exact fractions, so no rounding adds up however long the schedule is. When a
    source has placed all its ``blocks``, the others share the slots from there on anew.
    Only one period is worked out each time: as many slots as the weights have parts, where
    they are whole numbers or have a small common denominator.
    """
    if any(not 0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    names = sorted((s for s in weights if blocks.get(s)), key=lambda s: (s is None, s or ""))
    done, begin, found = dict.fromkeys(names, 0), 0, []
    while names:
        parts = [int(exact[s] * scale) for s in names]
        whole = gcd(*parts)
        left = [blocks[s] - done[s] for s in names]
        slots = fair_slots([part // whole for part in parts], left)
        period = sum(map(len, slots))
        length = min(
            (n - 1) // len(own) * period + int(own[(n - 1) % len(own)]) + 1
            for n, own in zip(left, slots, strict=True) if len(own))
        for source, own in zip(names, slots, strict=True):
            placed = length // period * len(own) + int(np.searchsorted(own, length % period))
            if placed:
                found.append(Stretch(source, done[source], placed, begin, period, own))
                done[source] += placed
        begin += length
        names = [s for s in names if done[s] < blocks[s]]
    return found


def mix(
    docs: DataFrame, weights: Mapping[str | None, float], block_chars: int = 32_768, part_slots: int = 1000,
    bucket_docs: int = 5_000,
) -> DataFrame:
    """Orders all documents so that every stretch holds the sources in proportion to ``weights``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all columns are kept, and ``mix_slot``,
    ``mix_start`` are added (an input column of those names is replaced). Each source's
    documents are shuffled by a hash of their id and laid end to end in blocks of
    ``block_chars`` characters; a document belongs to the block in which it begins. Until the
    first source runs out, each is within one block of its weight, besides what a block's
    last document reaches over its end; then the others go on in proportion. No document
    is dropped or repeated.

    The driver schedules one period of the weights for each source that runs out, and sends
    its slots to the executors, ``part_slots`` in a row: with whole weights that add up to
    100,000, at most 0.8 MB a source, however long the texts are. Weights without a small
    common denominator have no short period, and every block gets a slot on the driver.

    ``weights`` must name every source; a null source is one of its own. Null and empty texts
    take no room. The rows come sorted by slot.
    """
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    sizes = docs.groupBy("source").agg(F.sum(chars).alias("chars"), F.count("*").alias("docs")).collect()
    unnamed = [row["source"] for row in sizes if row["source"] not in weights]
    if unnamed:
        raise ValueError(f"sources without a weight: {unnamed[:10]}")
    stretches = schedule(weights, {row["source"]: row["chars"] // block_chars + 1 for row in sizes})
    parts = [
        (source_key(x.source), x.first, start // part_slots, x.slots[start:start + part_slots])
        for x in stretches for start in range(0, len(x.slots), part_slots)
    ]
    slots = F.broadcast(docs.sparkSession.createDataFrame(pa.table({
        "mix_key": pa.array([p[0] for p in parts], pa.string()),
        "mix_first": pa.array([p[1] for p in parts], pa.int64()),
        "mix_part": pa.array([p[2] for p in parts], pa.int64()),
        "mix_slots": pa.array([p[3] for p in parts], pa.list_(pa.int64())),
    })))
    repeats = F.broadcast(docs.sparkSession.createDataFrame(
        [(source_key(x.source), x.first, x.begin, x.period, len(x.slots)) for x in stretches],
        "mix_key string, first bigint, begin bigint, period bigint, size bigint",
    ).groupBy("mix_key").agg(F.sort_array(F.collect_list(F.struct("first", "begin", "period", "size"))).alias("mix_stretches")))
    buckets = 1 + sum(row["docs"] for row in sizes) // bucket_docs
    order = F.xxhash64(F.col("doc_id"))
    rows = docs.drop("mix_slot", "mix_start").withColumns({
        "mix_chars": chars,
        "mix_bucket": F.pmod(order, F.lit(buckets)),
        "mix_key": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")),
    })
    sums = (
        rows.groupBy("mix_key", "mix_bucket").agg(F.sum("mix_chars").alias("mix_sum"))
        .select("mix_key", "mix_bucket", F.coalesce(F.sum("mix_sum").over(
            Window.partitionBy("mix_key").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("mix_base"))
    )
    within = (
        Window.partitionBy("mix_key", "mix_bucket").orderBy(order, "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.join(sums, ["mix_key", "mix_bucket"]).withColumn(
        "mix_start", F.col("mix_base") + F.coalesce(F.sum("mix_chars").over(within), F.lit(0)))
    return (
        placed.join(repeats, "mix_key")
        .withColumn("mix_block", F.expr(f"mix_start div {block_chars}"))
        .withColumn("mix_stretch", F.expr("element_at(filter(mix_stretches, x -> x.first <= mix_block), -1)"))
        .withColumn("mix_first", F.col("mix_stretch.first"))
        .withColumn("mix_place", F.expr("(mix_block - mix_first) % mix_stretch.size"))
        .withColumn("mix_part", F.expr(f"mix_place div {part_slots}"))
        .join(slots, ["mix_key", "mix_first", "mix_part"])
        .withColumn("mix_slot", F.expr(
            "mix_stretch.begin + (mix_block - mix_first) div mix_stretch.size * mix_stretch.period"
            f" + mix_slots[cast(mix_place % {part_slots} as int)]"))
        .select(*(c for c in docs.columns if c not in ("mix_slot", "mix_start")), "mix_slot", "mix_start")
        .orderBy("mix_slot", "mix_start", "doc_id")
    )
