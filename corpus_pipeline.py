"""From raw documents to token ids: five stages, each stored before the next one reads it.

Documents that fail the quality rules go; one document of each group of near
duplicates stays; later copies of repeated word sequences and benchmark
passages are cut out of the texts; what remains is encoded.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.llm import chunked_bpe, decontamination, jaccard_join, quality_rules, substring_dedup
from civicpulse.llm.encoding import tokenizer_path
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import scan_table


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents table, with the length of the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base and the standard quality policy. Null texts fail."""
    entries = quality_rules.ledger(docs)
    return entries.where(quality_rules.passes(quality_rules.BASE) & quality_rules.passes(quality_rules.STANDARD)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id. Null and blank texts all stay."""
    return jaccard_join.remove_near_duplicates(docs)


def repeated_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; of word sequences that occur more than once, one copy stays. Null and empty texts stay as they are."""
    return _measured(substring_dedup.remove_repeated_sequences(docs, keep_first=True), docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark table. Null and empty texts stay as they are."""
    items = scan_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    return _measured(decontamination.find_passages(docs, items, mask=""), docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; none for null and empty texts."""
    return chunked_bpe.encode_texts(docs, tokenizer_path(), decode=False).drop("decoded", "text")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated sequences", repeated_sequences),
    ("benchmark passages", benchmark_passages),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each one keeps is stored in the shared folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
