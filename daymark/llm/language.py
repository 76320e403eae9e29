"""Language identification by the nearest centroid of character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents turned into vectors at a time.
BLOCK = 256
#: Examples of similar length that set the least cosine for texts of their length.
ALIKE = 200
#: Texts of fewer n-grams say less about their language, so less likeness is asked of them.
FEW_NGRAMS = 32
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Centroids (unit rows), their languages, n-gram weights, and the least cosines that count as near.

    ``least`` has one cosine for each power of two of a text's n-grams.
    """

    languages: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def near(self, counts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether rows from :func:`vectors` with these cosines are near enough for their length."""
        return cosines >= np.interp(lengths(counts), np.arange(len(self.least)), self.least)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_ngrams(text: str | None, size: int) -> np.ndarray:
    """Hashed counts of a text's letter pairs and triples, with all else as single spaces between words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = ((points >= 97) & (points <= 122)) | (points > 0xBF)
    space = ~letters
    keep = letters | np.r_[True, letters[:-1]] if len(points) else letters
    line = np.where(space, np.uint32(32), points)[keep]
    line = np.concatenate([np.uint32([32]), line, np.uint32([32])])
    pairs = line[:-1] * FACTORS[0] + line[1:] * FACTORS[1]
    triples = pairs[:-1] * FACTORS[2] + line[2:] * FACTORS[0]
    shift = np.uint32(33 - size.bit_length())
    mixed = np.concatenate([pairs, triples]) * FACTORS[2] >> shift
    return np.bincount(mixed.astype(np.int64), minlength=size)


def vectors(texts: Iterable[str | None], size: int) -> np.ndarray:
    """Rows of dampened n-gram counts."""
    return np.sqrt(np.stack([count_ngrams(t, size) for t in texts]).astype(np.float32))


def lengths(counts: np.ndarray) -> np.ndarray:
    """The binary logarithm of each row's number of n-grams."""
    return np.log2(np.maximum((counts * counts).sum(axis=1), 1))


def least_cosines(long: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Half the first percentile of the cosines of texts of similar length, by powers of two."""
    found = np.array([
        np.percentile(cosines[np.argsort(np.abs(long - power), kind="stable")[:ALIKE]], 1) / 2 for power in range(32)])
    return found * np.sqrt(np.minimum(2.0 ** np.arange(32) / FEW_NGRAMS, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def cluster(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Up to ``count`` centroids of unit rows, by k-means under cosine."""
    chosen = [0]
    while len(chosen) < min(count, len(rows)):
        nearest = (rows @ rows[chosen].T).max(axis=1)
        if nearest.min() > 0.9999:
            break
        chosen.append(int(nearest.argmin()))
    centres = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.stack([rows[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def train(counts: np.ndarray, languages: np.ndarray, centroids: int) -> LanguageModel:
    """Weighs the n-grams of rows from :func:`vectors` and clusters the rows of each language."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    rows = unit(counts * weights)
    names, centres = [], []
    for name in np.unique(languages):
        found = cluster(rows[languages == name], centroids)
        names += [name] * len(found)
        centres.append(found)
    centres = np.concatenate(centres)
    own = np.array(names)[None, :] == languages[:, None]
    near = np.where(own, rows @ centres.T, -1).max(axis=1)
    return LanguageModel(np.array(names), centres, weights, least_cosines(lengths(counts), near))


def fit(docs: DataFrame, size: int = 4096, centroids: int = 4, max_examples: int = 4000) -> LanguageModel:
    """Learns from the texts and languages of ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from at most ``max_examples`` documents with a language and a letter, dealt
    evenly over the languages and chosen by a hash of their id. Their n-grams are counted
    where the texts are; one task clusters each language's vectors into up to ``centroids``
    centroids. ``size``, a power of two, is the number of n-gram slots. A document is near
    its language while its cosine to the nearest centroid is at least half of what 99% of
    the examples of similar length reach, so single odd examples do not set the limit.
    """
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("mix", "doc_id"))
    spoken = docs.where("lang is not null and text rlike '[a-zA-Z\\u00c0-\\uffff]'")
    enough = spoken.groupBy("lang").agg((F.lit(2.0 * max_examples) / F.count("*")).alias("share"))
    chosen = (
        spoken.select("doc_id", "lang", F.xxhash64("doc_id").alias("mix"))
        .join(F.broadcast(enough), "lang").where(F.pmod("mix", F.lit(1 << 30)) < F.col("share") * (1 << 30))  # two numbers per language
        .withColumn("turn", turn).where(F.col("turn") <= max_examples)
        .orderBy("turn", "mix", "lang").limit(max_examples).select("doc_id", "mix").distinct()
    )

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                yield part.assign(row=list(vectors(part["text"], size))).drop(columns="text")

    def learned(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values(["mix", "doc_id", "content"])
        model = train(np.stack(rows["row"]), rows["lang"].to_numpy(), centroids)
        yield pd.DataFrame({
            "lang": [*model.languages, None], "row": [*model.centroids, model.weights], "least": [model.least] * (len(model.languages) + 1)})

    found = (
        docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("content")).where("lang is not null")
        .join(F.broadcast(chosen), "doc_id")  # max_examples rows of two numbers
        .mapInPandas(counted, "doc_id bigint, lang string, content bigint, mix bigint, row array<float>")
        .limit(max_examples)  # an id may stand on many rows
        .repartition(1).mapInPandas(learned, "lang string, row array<float>, least array<double>").toPandas()
    )
    if found.empty:
        return LanguageModel(np.array([], dtype=object), np.zeros((0, size), np.float32), np.ones(size, np.float32), np.zeros(1))
    rows, centre = np.stack(found["row"]), found["lang"].notna().to_numpy()
    return LanguageModel(found["lang"].to_numpy()[centre], rows[centre], rows[~centre][0], np.array(found["least"][0]))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``near`` for a whole text.

    ``lang`` is the language of the nearest centroid and ``score`` the cosine to it, from 0
    to 1. ``near`` is false for texts too far from every centroid to be called by any of
    the learned languages. Null texts and texts without a letter get ``und``, 0 and false.
    """
    @F.pandas_udf("lang string, score double, near boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        names, scores, near = np.full(len(texts), "und", dtype=object), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        known = np.flatnonzero([has_letter(t) for t in texts]) if len(model.languages) else []
        for start in range(0, len(known), BLOCK):
            part = known[start:start + BLOCK]
            counts = vectors(texts.iloc[part], len(model.weights))
            cosines = unit(counts * model.weights) @ model.centroids.T
            names[part], scores[part] = model.languages[cosines.argmax(axis=1)], np.clip(cosines.max(axis=1), 0, 1)
            near[part] = model.near(counts, scores[part])
        return pd.DataFrame({"lang": names, "score": scores, "near": near})

    return nearest(text)
