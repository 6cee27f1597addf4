"""Corpus jobs over the tables of a folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import (byte_pairs, contamination, phrases, quality_model, quality_rules, repeated_lines, sharding,
                           similar_sets, token_counts, token_files, toxicity, vector_codes)
from promolake.llm.texts import read_documents, tokenizer_bytes
from promolake.session import new_work_dir


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read_documents(spark, folder)).drop("text")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.encode_texts(read_documents(spark, folder), tokenizer_bytes("byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards, and its shard if there were one more."""
    return sharding.place_documents(read_documents(spark, folder), 24)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over a context of 4,096 tokens."""
    return token_counts.count_tokens(read_documents(spark, folder), tokenizer_bytes("piece_bpe_32k.model"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document in the token files written for the corpus."""
    return token_files.document_digests(
        read_documents(spark, folder), tokenizer_bytes("byte_bpe_50k.json"), tokenizer_bytes("byte_bpe_50k.tiktoken"),
        new_work_dir(spark, "token-files"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in benchmark items."""
    return contamination.contamination(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return toxicity.score_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document, from the labels outside the held-out fold."""
    return quality_model.score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the smallest document that near copies lead to."""
    return similar_sets.similar_texts(read_documents(spark, folder))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight hex pairs for every usable embedding, with its error."""
    return vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that later documents repeat."""
    docs = read_documents(spark, folder)
    cleaned = repeated_lines.clean_documents(repeated_lines.add_documents(None, docs), docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
