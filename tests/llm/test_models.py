"""Learned scores: held-out accuracy on invented texts, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm import language, toxicity

#: Made up for the test: neutral words, and harmless stand-ins for insults.
WORDS = "the river bridge house stone walks under over green lamp paper seven slow road window".split()
INSULTS = "gribbler snotfig wazzock".split()


def documents(spark, count):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(count):
        words = list(rng.choice(WORDS, rng.integers(5, 60)))
        toxic = i % 4 == 0
        if toxic:
            words[int(rng.integers(len(words)))] = str(rng.choice(INSULTS)) + "!"
            words.append(str(rng.choice(INSULTS)))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    docs = documents(spark, 800)
    labels = docs.select("doc_id", "toxic", F.lit("label").alias("text"))
    weights = toxicity.fit(docs.drop("toxic"), labels.where("doc_id % 5 > 0"))
    unpenalised = toxicity.fit(docs.drop("toxic"), labels.where("doc_id % 5 > 0"), l1=0.0)
    assert 0 < np.count_nonzero(weights) < np.count_nonzero(unpenalised) / 2
    scored = docs.withColumn("score", toxicity.score(F.col("text"), weights)).where("doc_id % 5 = 0").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["toxic"] == 1)).mean() > 0.97


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, 200)
    labels = docs.select("doc_id", "toxic").unionByName(
        spark.createDataFrame([(3, None), (None, 1), (4, 1), (4, 1), (99999, 1)], "doc_id bigint, toxic int"))
    weights = toxicity.fit(docs, labels)
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("stone " * 100_000,)], "text string")
    scores = [r.score for r in odd.select(toxicity.score(F.col("text"), weights).alias("score")).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert all(0 <= s <= 1 for s in scores)
    nothing = toxicity.fit(docs.limit(0), labels)
    assert not nothing.any()
    assert docs.limit(0).select(toxicity.score(F.col("text"), weights)).collect() == []


#: Invented from common words, enough to tell the languages apart.
SENTENCES = {
    "en": "the water was cold and they went with their friends through the night which would be long".split(),
    "de": "das wasser war kalt und sie gingen mit ihren freunden durch die nacht welche lang sein würde".split(),
    "fr": "l'eau était froide et ils allaient avec leurs amis dans la nuit qui serait très longue".split(),
}


@pytest.fixture(scope="module")
def spoken(spark):
    rng = np.random.default_rng(2)
    names = sorted(SENTENCES)
    rows = [(i, " ".join(rng.choice(SENTENCES[names[i % 3]], rng.integers(6, 40))), names[i % 3]) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").cache()


def test_languages_are_identified_on_held_out_rows(spoken):
    model = language.fit(spoken.where("doc_id % 4 > 0"))
    assert len(model.languages) > 3
    found = spoken.where("doc_id % 4 = 0").withColumn("found", language.identify(F.col("text"), model)).toPandas()
    assert (found["found"].map(lambda f: f["lang"]) == found["lang"]).mean() > 0.97
    assert found["found"].map(lambda f: f["near"]).all()


def test_language_of_odd_rows(spark, spoken):
    model = language.fit(spoken.unionByName(spark.createDataFrame(
        [(1000, None, "en"), (1001, "", "de"), (1002, "the water was cold", None)], spoken.schema)), max_examples=90)
    texts = [None, "", "12 % 34", "Ωμέγα και άλφα", "the water was cold and long " * 20_000]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(language.identify(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang for r in got[:3]] == ["und"] * 3
    assert [r.f.near for r in got] == [False, False, False, False, True]
    assert got[4].f.lang == "en"
    assert all(0 <= r.f.score <= 1 for r in got)
    empty = language.fit(spoken.limit(0))
    assert spoken.limit(1).select(language.identify(F.col("text"), empty).alias("f")).first().f.lang == "und"


def test_unlearned_languages_and_random_letters_are_far(spark, spoken):
    # Made up: two odd examples, like none of their language.
    odd = spark.createDataFrame([(2000, "zq.", "en"), (2001, "Xk vv.", "de")], spoken.schema)
    model = language.fit(spoken.where("doc_id % 4 > 0").unionByName(odd), centroids=1)
    rng = np.random.default_rng(3)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    far = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
        " ".join("".join(rng.choice(letters, rng.integers(3, 10))) for _ in range(60)),
    ]
    near = ["the water", "würde", "dans la nuit", "they went with their friends"]
    got = spark.createDataFrame([(t,) for t in far + near], "text string").select(
        "text", language.identify(F.col("text"), model).alias("f")).collect()
    assert {r.text: r.f.near for r in got} == dict.fromkeys(far, False) | dict.fromkeys(near, True)
