"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, folder), where folder holds the corpus's other tables, and returns what
it keeps, with the columns of docs. The last one returns the packed pieces.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from stepflow.llm.benchmark_leaks import benchmark_passages
from stepflow.llm.fuzzy_lines import without_repeated_lines
from stepflow.llm.near_duplicates import near_duplicates
from stepflow.llm.packing import pack_documents
from stepflow.llm.scratch import stored
from stepflow.llm.tokens import tokenizer_file
from stepflow.llm.toxicity import toxicity_scores, train_severity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the rows whose id is rejected; rows with a NULL id stay."""
    return docs.join(rejected.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely free of toxic language than not."""
    scores = toxicity_scores(docs, train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return _without(docs, scores.where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur before in the corpus; those of which nothing is left go."""
    left = without_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None
    return (left if changed is None else left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(docs, Path(tokenizer_file("byte_bpe_50k.json")).read_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
