"""From raw documents to token ids: each stage works on all that the one before kept.

Low-quality documents, near-duplicates and documents that leak benchmark items
go; secrets are masked; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import materialize
from zonelake.llm import bpe, contamination, quality, secrets, simhash
from zonelake.sources.inputs import raw_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return contamination.keep_uncontaminated(docs, contamination.split_items(raw_table(spark, root, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    masked = secrets.mask_secrets(docs, secrets.new_ledger(spark))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Document id, language, source, number of tokens and token ids."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encoded(F.col("text"), bpe.tokenizer_file()).alias("e"))
    ids = F.when(F.col("e.n_tokens") > 0, F.split("e.ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return encoded.select("doc_id", "lang", "source", "e.n_tokens", ids.alias("ids"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``; each stage's result is stored before the next reads it."""
    docs = raw_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
