"""Near-duplicate search: SimHash, embeddings and components, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daymark.llm import embeddings, simhash
from daymark.llm.components import connected_components

DOCS = "doc_id bigint, text string, fingerprint string"


def smallest_reachable(nodes, linked):
    """Brute force: the smallest node that each one reaches."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 60)]
    edges = [*chain, *star, (7, 20), (5, 5), (60, 3), (3, 59), (None, 4)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    want = smallest_reachable({n for e in real for n in e}, real)
    assert got == want


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "left bigint, right bigint")).collect() == []


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "One", "one two", "A b C d e f", "ÀB ÀB ÀB ÀB", "x " * 9000, "no break here it is",
])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint_text(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_equal_brute_force(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 1 << 63, 40)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for b in base for _ in range(12)]
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in flips})
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint bigint")
    edges = [(r.left, r.right) for r in simhash.linked_fingerprints(frame, distance).collect()]
    mask = (1 << 64) - 1
    close = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:] if ((a ^ b) & mask).bit_count() <= distance]
    assert len(close) > 50
    assert smallest_reachable(codes, edges) == smallest_reachable(codes, close)


def test_simhash_groups_odd_rows(spark):
    # Made up: copies, a null, an empty text, repeated rows and a clashing column name.
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, "x"), (3, long.upper(), None), (9, None, "y"), (8, "", "y"), (8, "", "y"), (1, "all alone here", "z")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("part_rows", [4000, 15])
def test_embedding_links_equal_brute_force(spark, part_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 24))
    rows = np.repeat(centres, 15, axis=0) + rng.standard_normal((180, 24)) * 0.09
    rows[40:44] = rows[40]
    vectors = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [None, *[1.0] * 23], 1), (904, [float("nan")] * 24, 1),
           (905, vectors[2][1], None), (906, [x * 3 for x in vectors[2][1]], 0), (907, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>, label int").withColumn("links", F.lit("x"))
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame, part_rows=part_rows).collect()}
    usable = {i: (np.float32(v).astype(float), label) for i, v, label in [*vectors, odd[6]]}
    unit = {i: (v / np.linalg.norm(v), label) for i, (v, label) in usable.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    assert len(linked) > 300
    want = smallest_reachable(range(908), linked)
    for i, row in got.items():
        assert row.n_links == sum(i in pair for pair in linked)
        assert row.component_id == want[i]
        assert row.kept == (row.component_id == i)
    assert len(got) == len(vectors) + len(odd)


def test_no_embeddings(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embeddings.near_duplicates(empty).collect() == []
