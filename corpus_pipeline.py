"""From raw documents to packed training sequences, in stages that are written one after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.llm import language, mixing, packing, simhash, toxicity
from daymark.llm.queries import TOXIC, language_model, table, tokenizer, toxicity_weights
from daymark.plans.warehouse import scratch_path


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are probably toxic.

    Null and empty texts stay, repeated rows are judged alike, and an empty table stays empty.
    """
    weights = toxicity_weights(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.score(F.col("text"), weights) < TOXIC)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, null and empty ones too, or far from every learned language.

    Repeated rows are judged alike, and an empty table stays empty.
    """
    return docs.where(language.identify(F.col("text"), language_model(docs))["near"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the smallest id, null ones last.

    Of repeated rows one stays, whether their id is repeated or null. Null and empty texts
    form a group.
    """
    marked = docs.withColumn("content", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(marked, shingle_words=3, distance=2, also=("content",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content"))["content"]
    kept = groups.groupBy("component").agg(first.alias("content")).select("content").distinct()
    row = F.row_number().over(Window.partitionBy("content").orderBy("doc_id"))
    return marked.join(kept, "content", "left_semi").withColumn("row", row).where("row = 1").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that every stretch holds the sources at their target weights.

    ``mix_slot`` and ``mix_start`` keep the order, which files alone lose when they are read again.
    """
    return mixing.mix(docs, mixing.tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1024 tokens, a row per piece.

    Sequences are numbered in the order of the mix.
    """
    order = ["mix_slot", "mix_start", "doc_id"]
    mixed = docs.select("text", *order).repartitionByRange(*order).sortWithinPartitions(*order)
    return packing.pack(mixed, tokenizer("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", keep_harmless),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each reads what the one before it wrote."""
    docs = table(spark, folder, "documents")
    for position, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{position}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
