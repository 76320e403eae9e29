"""The queries over whole tables, against plain Python on small invented rows."""

from __future__ import annotations

import hashlib
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daymark.llm import queries, simhash

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made up: texts of a few words, some null, empty, copied or insulting, and random vectors.
    rng = random.Random(12)
    words = "river stone lamp winter carpet seven quick letter window corner".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(120)]
    texts += [None, "", texts[0], texts[0].upper()] + [f"{t} you grobblet {t}" for t in texts[:40]]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(3 * i, t, "en", "a", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int("grobblet" in (t or ""))) for i, t, *_ in docs]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(i, np.random.default_rng(i % 50).normal(0, 0.2, 64).astype("f4").tolist(), 0) for i in range(70)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}


def encoded(docs, end_id):
    encoder = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json"))
    return {i: np.array([*encoder.encode(t, add_special_tokens=False).ids, end_id], "<u4") for i, t in sorted(docs.items())}


def test_stored_tokens(spark, folder, docs):
    want, start = {}, 0
    for doc, ids in encoded(docs, 2).items():
        want[doc] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in queries.stored_tokens(spark, folder).collect()} == want


def test_packed_pieces(spark, folder, docs):
    ids = encoded(docs, 0)
    rows = queries.packed_pieces(spark, folder).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())


def test_vector_clusters(spark, folder):
    rows = queries.vector_clusters(spark, folder).collect()
    assert len(rows) == 70
    per_cluster = {c: sum(r.distance for r in rows if r.cluster == c) for c in {r.cluster for r in rows}}
    assert all((r.cluster_inertia, r.inertia) == (per_cluster[r.cluster], sum(per_cluster.values())) for r in rows)
    points = {r.vec_id: np.floor(np.array(r.embedding) * 1024).astype(int) for r in queries.table(spark, folder, "embeddings").collect()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    places = np.stack([points[i] for i in first])
    every = np.stack([points[i] for i in sorted(points)])
    for _ in range(10):
        nearest = ((every[:, None] - places[None]) ** 2).sum(axis=2).argmin(axis=1)
        places = np.stack([every[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else p for c, p in enumerate(places)])
    names = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    nearest = ((every[:, None] - places[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert {r.vec_id: (r.cluster, r.centroid_sha256) for r in rows} == {i: (c, names[c]) for i, c in enumerate(nearest.tolist())}


def test_simhash_groups(spark, folder, docs):
    rows = {r.doc_id: r for r in queries.simhash_groups(spark, folder).collect()}
    prints = {i: simhash.fingerprint_text(t, 3) for i, t in docs.items()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in rows.values())
    same = [i for i, t in docs.items() if t.lower() == docs[0].lower()]
    assert len(same) == 3 and {rows[i].component_id for i in same} == {0}


def test_toxic_documents(spark, folder, docs):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.predicted == int("grobblet" in docs[r.doc_id])


def test_no_vectors_no_clusters(spark, folder, tmp_path):
    queries.table(spark, folder, "embeddings").where(F.lit(False)).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_clusters(spark, str(tmp_path)).collect() == []
