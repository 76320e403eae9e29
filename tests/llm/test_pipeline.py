"""Stages of the corpus pipeline on small invented tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_sequences_follow_the_mix(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["sun", "rain", "wind"]) for _ in range(rng.randrange(2000, 4000))), "ab"[i % 9 == 0]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").toPandas()
    place = {doc: i for i, doc in enumerate(mixed["doc_id"])}
    # Later files are larger, and a scan begins with the largest.
    for part, (start, end) in enumerate([(0, 50), (50, 200), (200, 600)]):
        spark.createDataFrame(mixed[start:end]).coalesce(1).write.parquet(f"{tmp_path}/mixed/part={part}")
    read = spark.read.parquet(f"{tmp_path}/mixed").drop("part")
    pieces = corpus_pipeline.pack_sequences(spark, read, "").select("doc_id", "sequence_id").toPandas()
    assert set(pieces["doc_id"]) == set(place)
    ranks = pieces["doc_id"].map(place).groupby(pieces["sequence_id"] // (1 << 40)).agg(["min", "max"])
    assert len(ranks) > 1
    assert (ranks["min"].to_numpy()[1:] > ranks["max"].to_numpy()[:-1]).all()


def plain_docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "a", None if t is None else len(t)) for i, t in rows], DOCS)


@pytest.mark.parametrize("step", [1, -1])
def test_one_document_of_each_group_stays(spark, step):
    # Made up: copies with repeated and null ids, null and empty texts, and texts that stand alone.
    tale = " ".join(f"word{i}" for i in range(400))
    rows = [(1, tale), (1, tale), (None, tale), (5, tale.upper()), (8, None), (7, ""), (None, "quite alone here"), (None, "and alone there too"),
            (None, "and alone there too"), (1, "another text of the same id")][::step]
    kept = corpus_pipeline.keep_one_of_each(spark, plain_docs(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([
        (1, tale), (7, ""), (0, "quite alone here"), (0, "and alone there too"), (1, "another text of the same id")])
    assert corpus_pipeline.keep_one_of_each(spark, plain_docs(spark, []), "").collect() == []


def test_toxic_and_unknown_documents_go(spark, tmp_path):
    # Made up: insults of one invented word, labels for half of the rows, and texts in no learned language.
    rng = random.Random(3)
    words = "the river house garden little morning bread water street window evening letter".split()
    fine = [(i, " ".join(rng.choices(words, k=30))) for i in range(300)]
    rude = [(i, " ".join([*rng.choices(words, k=15), "you", "grobblet", *rng.choices(words, k=15)])) for i in range(300, 400)]
    docs = plain_docs(spark, [*fine, *rude, (900, None), (901, "")])
    labels = [(i, 1, int(i >= 300)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_harmless(spark, docs, str(tmp_path)).collect()}
    assert {i for i, _ in fine} | {900, 901} == kept
    spoken = docs.withColumn("lang", docs.source).unionByName(plain_docs(spark, [(950, "12 34 !"), (951, "Καλημέρα σε όλους τους φίλους μας")]))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, spoken, "").collect()}
    assert kept == {i for i, _ in [*fine, *rude]}
