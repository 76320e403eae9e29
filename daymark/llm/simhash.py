"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daymark.llm.components import connected_components
from daymark.llm.runs import local_roots, materialise, run_starts, whole_runs

SEED = 42
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Nodes joined under one node of the next level of the index.
FAN_OUT = 8
#: Fingerprints looked up in the index at a time, and hashes counted at a time.
BLOCK = 4096


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        octets = hashes[start:start + BLOCK].astype(">u8").view(np.uint8)
        ones += np.unpackbits(octets).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """A text's 64-bit SimHash as a bigint.

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle is one shingle; an empty or null text gets 0.
    """

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_text(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray order, where neighbours differ by one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """A hierarchy over codes in Gray order, grouped by run.

    Each node keeps the bits that all codes below it share. A search adds up the
    differences from the shared bits on its way down, counting each bit once, and leaves
    a whole group as soon as the sum is too high.
    """

    def __init__(self, codes: np.ndarray, runs: np.ndarray):
        starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.r_[starts, len(codes)]))
        self.codes = codes
        everything = np.arange(len(codes))
        self.levels = [(codes, np.full(len(codes), ALL_BITS), everything, everything)]
        heads = [everything]
        span = 1
        while len(heads[-1]) > len(starts):
            span *= FAN_OUT
            head = np.flatnonzero(place % span == 0)
            last = np.r_[head[1:], len(codes)] - 1
            differing = np.bitwise_or.reduceat(codes ^ np.repeat(codes[head], last - head + 1), head)
            first_child = np.searchsorted(heads[-1], head)
            self.levels.append((codes[head] & ~differing, ~differing, first_child, last))
            heads.append(head)
        self.root = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(codes)]))

    def later_within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's position and a later one of its run within ``distance`` bits."""
        node, away = self.root[queries], np.zeros(len(queries), dtype=np.int64)
        for depth in range(len(self.levels) - 1, 0, -1):
            _, mask, first_child, _ = self.levels[depth]
            pattern, below, _, last = self.levels[depth - 1]
            end = np.r_[first_child[1:], len(pattern)]
            children = end[node] - first_child[node]
            queries, away, known = (np.repeat(x, children) for x in (queries, away, mask[node]))
            offset = np.arange(len(queries)) - np.repeat(np.cumsum(children) - children, children)
            node = np.repeat(first_child[node], children) + offset
            away = away + np.bitwise_count((self.codes[queries] ^ pattern[node]) & below[node] & ~known)
            near = (away <= distance) & (last[node] > queries)
            queries, node, away = queries[near], node[near], away[near]
        return queries, node


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Edges that connect distinct fingerprints within ``distance`` bits of each other.

    The bits are cut into ``distance + 2`` blocks. Two such fingerprints agree in two
    whole blocks at least, so each is sent to one group for every pair of blocks, where
    the agreed bits are the top of a :class:`GrayIndex`. A group returns one edge for
    each fingerprint that has a link, not all pairs; the components are the same.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = fingerprints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "bits"))

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(batches, ["mask", "bits"]):
            starts = run_starts(frame, ["mask", "bits"])
            sizes = np.diff(np.r_[starts, len(frame)])
            shared = np.repeat(sizes > 1, sizes)
            if not shared.any():
                continue
            codes = frame["fingerprint"].to_numpy()[shared].view(np.uint64)
            runs = np.repeat(np.arange(len(starts)), sizes)[shared]
            order = np.lexsort((gray_rank(codes), runs))
            codes, runs = codes[order], runs[order]
            index, roots = GrayIndex(codes, runs), np.arange(len(codes))
            for start in range(0, len(codes), BLOCK):
                pairs = index.later_within(np.arange(start, min(start + BLOCK, len(codes))), distance)
                roots = local_roots(roots, *pairs)
            moved = roots != np.arange(len(codes))
            yield pd.DataFrame({"left": codes[roots[moved]].view(np.int64), "right": codes[moved].view(np.int64)})

    return (
        groups.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
        .mapInPandas(link, "left bigint, right bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, also: tuple[str, ...] = ()) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; of other columns only those named in ``also`` are
    kept. Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint),
    ``component_id``, the smallest id in the group (null if it has none), and ``component``, its
    smallest fingerprint, which tells groups apart where ids repeat. Null and empty texts
    share fingerprint 0 and link like any other. Equal fingerprints are brought together
    before any comparison, so a text copied many times costs as much as one.
    """
    prints = materialise(docs.select("doc_id", *also, fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    grouped = materialise(
        distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
        .select("fingerprint", "component", "first")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    renamed = grouped.join(names, "component").select("fingerprint", "component", "smallest")
    labels = materialise(
        distinct.join(renamed, "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"),
                F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id"))
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", *also)
