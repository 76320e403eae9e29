"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from daymark.llm import spelling

WORDS = "word string, n bigint"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return found


@pytest.mark.parametrize("part_words", [10_000, 7])
def test_variants_equal_brute_force(spark, part_words):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))): rng.choice([3, 3, 6, 12, 24, 50]) for _ in range(500)}
    counts |= {"x" * 5000: 9, "x" * 4999: 4, "y" + "x" * 4999: 20, "alone": 8}
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), WORDS), part_words=part_words).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_variants(counts)


def test_words_are_whole_runs_of_letters(spark):
    # Made up: nulls, an empty and a long text, repeated rows, capitals beyond ASCII and clashing column names.
    texts = [None, "", "Straße straße STRAßE", "x1strasse", "Élan élans élans", "élans", "élans", "ocean-liner " * 30_000, "four Åland"]
    docs = spark.createDataFrame([(i, t, "word") for i, t in enumerate(texts)], "n bigint, text string, word string")
    counts = {r.word: r.n for r in spelling.count_words(docs, shortest=5, least=2).collect()}
    assert counts == {"straße": 3, "élans": 4, "ocean": 30_000, "liner": 30_000}
    every = {r.word: r.n for r in spelling.count_words(docs, shortest=1, least=1).collect()}
    assert every == Counter("x strasse straße straße straße Élan élans élans élans élans four Åland".split()) | Counter(
        {"ocean": 30_000, "liner": 30_000})


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.variants(spelling.count_words(docs)).collect() == []
