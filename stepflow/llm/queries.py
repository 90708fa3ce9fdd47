"""The operators of this package as queries over a folder of Parquet tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from stepflow.llm.benchmark_leaks import benchmark_report
from stepflow.llm.byte_bpe import decode_texts, encode_texts
from stepflow.llm.fuzzy_lines import without_repeated_lines
from stepflow.llm.language_id import predict_languages, train_languages
from stepflow.llm.licenses import known_licenses, license_scan
from stepflow.llm.near_duplicates import near_duplicates
from stepflow.llm.packing import pack_documents
from stepflow.llm.phrases import collocations
from stepflow.llm.repeated_spans import without_repeated_spans
from stepflow.llm.repetition import repetition_rules
from stepflow.llm.scratch import new_folder, stored
from stepflow.llm.token_alignment import TokenizerPair, describe_groups, link_statistics, linkable_pairs
from stepflow.llm.token_files import read_token_files, write_token_files
from stepflow.llm.tokens import tokenizer_file
from stepflow.llm.toxicity import toxicity_scores, train_severity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether a document repeats itself too much."""
    return repetition_rules(table(spark, folder, "documents"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    cut = without_repeated_spans(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = table(spark, folder, "documents")
    return toxicity_scores(docs, train_severity(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), Path(tokenizer_file("byte_bpe_50k.json")).read_text())


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, and the licences that their lines name."""
    return license_scan(table(spark, folder, "documents"), known_licenses(spark))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return benchmark_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because they occur before in the corpus, and what is left."""
    left = without_repeated_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_removed_lines", F.length("text").alias("n_chars_left"), F.sha2("text", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and describe each from what the files hold."""
    target = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), target, Path(tokenizer_file("word_bpe_49k.json")).read_text())
    return read_token_files(spark, target).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; every fourth one, by a checksum of its id, is kept out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, train_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its token pairs are."""
    a, b = Path(tokenizer_file("byte_bpe_50k.json")).read_text(), Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    pair = TokenizerPair(a, b)
    pairs, n_b = linkable_pairs(pair.a_bytes, pair.b_bytes), len(pair.b_bytes)
    described = stored(describe_groups(table(spark, folder, "documents"), a, b, pairs), "alignment")
    return link_statistics(described, pairs, n_b)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as byte-level BPE ids, decode them, and describe both."""
    ranks = Path(tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()
    decoded = decode_texts(encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most strongly associated."""
    return collocations(table(spark, folder, "documents"))
