"""Toxicity scores from an online logistic regression over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Mixed into the hash of a pair of neighbours and of a pair around a skipped word.
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PUNCTUATION = "\"'`.,;:!?()[]{}<>|*&#%_-–—…«»„“”‚‘’¡¿"
#: Words whose hashes a worker remembers at most.
REMEMBERED = 500_000


class WordHashes(dict):
    """Hashes of words, lower-cased and without outer punctuation, kept for the next text."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.lower().strip(PUNCTUATION)
        self[word] = value = xxhash.xxh64_intdigest(plain.encode("utf-8", "surrogatepass"))
        return value


_hashes = WordHashes()


def features(text: str | None, bits: int) -> np.ndarray:
    """The distinct hashed words, neighbouring pairs and pairs with one word between them."""
    words = (text or "").split()
    single = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    pairs = (single[:-1] * PAIR) ^ single[1:]
    skips = (single[:-2] * SKIP) ^ single[2:]
    return np.unique((np.concatenate([single, pairs * PAIR, skips * SKIP]) >> np.uint64(64 - bits)).astype(np.int32))


def train(examples: Iterable[tuple[np.ndarray, int]], bits: int, alpha: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over examples in order; returns the coordinates with a weight and the weights.

    Each coordinate has its own learning rate, which falls with the squared gradients it
    has seen, and L1 keeps those at zero that don't earn their place. The last coordinate
    is the intercept, which has no L1.
    """
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        push = np.sign(z[at]) * penalty[at] - z[at]
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, push / ((1 + np.sqrt(n[at])) / alpha + l2))

    for at, label in examples:
        at = np.append(at, size - 1)
        w = weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        rate = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha
        z[at] += gradient - rate * w
        n[at] += gradient * gradient
    w = weights(np.arange(size))
    kept = np.flatnonzero(w)
    return kept, w[kept]


def fit(
    docs: DataFrame, labels: DataFrame, bits: int = 20, max_examples: int = 20_000, passes: int = 5,
    alpha: float = 0.5, l1: float = 8.0, l2: float = 0.0,
) -> np.ndarray:
    """Learns weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Learns from at most ``max_examples`` labelled documents, chosen by a hash of their id;
    rows with a null id or label are left out. Their features are computed where the texts
    are, and one task goes over them ``passes`` times. Returns all weights, the intercept
    last; without examples every weight is 0.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["features"] = [features(t, bits) for t in batch.pop("text")]
            yield batch

    def learned(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        order = rows.sort_values(["mix", "doc_id"]).index.to_numpy()
        found, toxic = rows["features"].to_numpy(), rows["toxic"].to_numpy()
        at, weight = train(((found[i], toxic[i]) for _ in range(passes) for i in order), bits, alpha, l1, l2)
        yield pd.DataFrame({"at": at, "weight": weight})

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_examples rows of two numbers
    model = (
        examples.select("doc_id", F.xxhash64("doc_id").alias("mix"), F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInPandas(hashed, "doc_id bigint, mix bigint, toxic int, features array<int>")
        .repartition(1).mapInPandas(learned, "at int, weight double").toPandas()
    )
    weights = np.zeros((1 << bits) + 1)
    weights[model["at"].to_numpy(dtype=int)] = model["weight"]
    return weights


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability, by ``weights`` from :func:`fit`, that a whole text is toxic; null and empty texts get the base rate."""
    kept = np.flatnonzero(weights)
    values, size, bits = weights[kept], len(weights), (len(weights) - 1).bit_length() - 1

    @F.pandas_udf(DoubleType())
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(size)
        dense[kept] = values
        for texts in batches:
            sums = np.array([dense[features(t, bits)].sum() for t in texts], dtype=float) + dense[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return probability(text)
