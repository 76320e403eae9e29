"""Near-duplicate embeddings by random hyperplanes, exact cosines and linked groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.components import connected_components
from daymark.llm.runs import local_roots, materialise, run_starts, whole_runs

BUCKET = ["label", "width", "table", "code", "first_part", "second_part"]
#: Rows compared with the rest of their bucket at a time.
BLOCK = 1024


@lru_cache(maxsize=8)
def hyperplanes(width: int, count: int) -> np.ndarray:
    """The same random directions in every task."""
    return np.random.default_rng([width, count]).standard_normal((width, count))


def sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Per vector and table, the sides of the table's hyperplanes on which it lies, as one number."""
    sides = vectors @ hyperplanes(vectors.shape[1], tables * bits) > 0
    return (sides.reshape(len(vectors), tables, bits) << np.arange(bits)).sum(axis=2, dtype=np.int32)


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.98, tables: int = 16, bits: int = 12, part_rows: int = 4000,
) -> DataFrame:
    """Links vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of float or double) and ``label``;
    other columns are ignored. Returns one row per row of ``vectors``: ``vec_id``,
    ``n_links`` (other vectors linked to it directly), ``component_id`` (the smallest id
    that links reach, itself included) and ``kept`` (whether that is its own). A vector
    without label, that is null, empty or zero, or that holds null or non-finite
    components, links with nothing.

    Candidates agree in all ``bits`` hyperplane sides of one of the ``tables``; each is
    then verified with its exact cosine. A pair at a cosine of 0.98 is missed with a
    probability of (1 - 0.936^bits)^tables, under 0.0001 for the defaults; closer pairs are
    safer. Equal vectors are brought together first. A bucket of more than ``part_rows``
    vectors is dealt out in parts, and every two parts are compared in a task of their
    own, so that no task holds more than two parts.
    """
    usable = F.expr(
        "label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.select("*", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            widths = batch["embedding"].map(len)
            for _, part in batch.groupby(widths):
                matrix = np.stack(part["embedding"].to_numpy())
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                yield part.assign(codes=list(sign_codes(matrix, tables, bits)))

    coded = materialise(distinct.mapInPandas(
        hashed, f"label {dict(vectors.dtypes)['label']}, embedding array<double>, first bigint, copies bigint, codes array<int>"))
    placed = coded.select(
        "*", F.size("embedding").alias("width"), F.posexplode("codes").alias("table", "code"))
    bucket = BUCKET[:4]
    large = (
        placed.groupBy(*bucket).count().where(F.col("count") > part_rows)
        .select(*bucket, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("first"), parts).cast("int")
    dealt = (
        placed.join(large, bucket, "left")
        .select("*", own.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("*", F.least("part", "other").alias("first_part"), F.greatest("part", "other").alias("second_part"))
    )

    def verified(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(batches, BUCKET):
            starts = run_starts(frame, BUCKET)
            ends = np.r_[starts[1:], len(frame)]
            found = [compare(frame.iloc[a:b]) for a, b in zip(starts, ends, strict=True) if b - a > 1]
            if found:
                yield pd.concat(found, ignore_index=True)

    def compare(run: pd.DataFrame) -> pd.DataFrame:
        """Links within a bucket, leaving out pairs that share an earlier table's bucket."""
        matrix = np.stack(run["embedding"].to_numpy())
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
        codes = np.stack(run["codes"].to_numpy())[:, : run["table"].iloc[0]]
        part, copies, ids = (run[c].to_numpy() for c in ("part", "copies", "first"))
        across = run["first_part"].iloc[0] != run["second_part"].iloc[0]
        links, roots = np.zeros(len(run), dtype=np.int64), np.arange(len(run))
        for start in range(0, len(run), BLOCK):
            i, j = np.nonzero(matrix[start:start + BLOCK] @ matrix[start:].T >= cosine)
            i, j = (i + start)[j > i], (j + start)[j > i]
            new = (part[i] != part[j]) if across else np.ones(len(i), dtype=bool)
            for table in range(codes.shape[1]):
                new &= codes[i, table] != codes[j, table]
            i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            roots = local_roots(roots, i, j)
        linked = links > 0
        return pd.DataFrame({"node": ids[linked], "links": links[linked], "root": ids[roots[linked]]})

    links = materialise(
        dealt.select(*BUCKET, "first", "embedding", "copies", "codes", "part")
        .repartition(*BUCKET).sortWithinPartitions(*BUCKET)
        .mapInPandas(verified, "node bigint, links bigint, root bigint")
    )
    components = connected_components(links.select(F.col("node").alias("left"), F.col("root").alias("right")))
    labels = materialise(
        coded.select("label", "embedding", "first", "copies")
        .join(links.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "label", "embedding", F.lit(True).alias("usable"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labels, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
