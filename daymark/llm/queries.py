"""Each operator over its whole table, with the settings used in production.

Every function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns the operator's full result.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import clustering, embeddings, extraction, language, mixing, packing, simhash, token_counts, token_files, toxicity
from daymark.plans.warehouse import scratch_path

#: From this probability on a document counts as toxic.
TOXIC = 0.3
#: What :func:`vector_clusters` returns.
CLUSTERS = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, from which no model learns."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens by the unigram vocabulary, and its characters."""
    text = F.col("text")
    return table(spark, folder, "documents").select(
        "doc_id", token_counts.count_tokens(text, tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
        F.coalesce(F.length(text), F.lit(0)).cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: the text of its article and that text's length."""
    pages = table(spark, folder, "pages").select("page_id", "url", extraction.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic, and whether that is enough to reject it."""
    docs = table(spark, folder, "documents")
    weights = toxicity_weights(docs, table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by the nearest centroid, the cosine to it, and whether it is near."""
    docs = table(spark, folder, "documents")
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        language.identify(F.col("text"), language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.near")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that holds sources in proportion to the square root of their size."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, mixing.tempered_weights(docs)).select("doc_id", "source", "mix_slot", "mix_start")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: where it lies in the training sequences, and a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many near-duplicates it has, and the smallest id that they reach."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its token ids begin in the written files, how many they are, and their checksum."""
    path = scratch_path(spark, "token-ids")
    token_files.write(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster of eight, how far it is from the centroid, and sums of these distances."""
    points = clustering.whole_points(table(spark, folder, "embeddings"))
    first = clustering.drawn(points, count=8, seed=3)
    if not len(first):
        return spark.createDataFrame([], CLUSTERS)
    assigned, centroids = clustering.cluster(spark, points, first)
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    named = spark.createDataFrame(
        [(c, ",".join(map(str, place))) for c, place in enumerate(centroids.tolist())], "cluster int, components string")
    per_cluster = sums.join(named, "cluster").crossJoin(total).select(
        "cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
