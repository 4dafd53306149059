"""Ready jobs over a folder of tables, ``(spark, folder) -> DataFrame``, with production parameters.

``folder`` holds ``documents.parquet`` and, for some jobs, ``labels.parquet``
and ``benchmark.parquet``. The tokenizer file lies in the folder that the
environment variable ``TOKENIZER_DIR`` names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import (
    compression_rules, language_codes, near_copies, packing, permuted_shards, personal_data, phrase_graph,
    positional_index, quality_gam, repeated_passages, token_files,
)
from adloom.sources.tables import table_scan

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _held_out() -> Column:
    """A fixed fifth of the documents, by ``doc_id``, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    docs = table_scan(spark, folder, "documents")
    return personal_data.personal_spans(docs, personal_data.train(docs))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over 16 shards."""
    return permuted_shards.shard_places(table_scan(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' ids as equal-length sequences and report each document from the files."""
    docs = table_scan(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file(tokenizer_path)))


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place all documents in as few sequences of 4096 ids as best-fit packing finds."""
    return packing.pack_documents(table_scan(spark, folder, "documents"), tokenizer_file(tokenizer_path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = table_scan(spark, folder, "documents")
    found = language_codes.predict(docs, language_codes.train(docs.where(~_held_out() & F.col("doc_id").isNotNull())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document, by five-word shingles."""
    return near_copies.near_copy_groups(table_scan(spark, folder, "documents"))


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_passages.removal_digests(table_scan(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = table_scan(spark, folder, "documents"), table_scan(spark, folder, "labels")
    model = quality_gam.train(docs.select("doc_id", "text"), labels.where(~_held_out()))
    return quality_gam.score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, in runs of ten."""
    return positional_index.benchmark_matches(
        table_scan(spark, folder, "documents"), table_scan(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the compression rules for every document."""
    return compression_rules.compression_verdicts(table_scan(spark, folder, "documents"))


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return phrase_graph.collocations(table_scan(spark, folder, "documents", ["text", "lang"]))
