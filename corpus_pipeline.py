"""From raw documents to token ids: filter, deduplicate, clean of test items, encode.

Each stage takes the documents that the stage before it left and is written
as Parquet, so that a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import byte_pairs, contamination, quality_rules, repeats, similar_sets
from promolake.llm.texts import settled, tokenizer_bytes


ROW = "__row"  # names a row from the first stage on: ids of documents may be null or repeated


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number each; they are written first, as a second read could number them otherwise."""
    return docs if ROW in docs.columns else settled(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and number the others."""
    kept = quality_rules.apply_rules(docs.select(F.struct("*").alias("row"), "text")).where("kept").select("row.*")
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; one without an id only if none has any."""
    docs = numbered(docs)
    groups = similar_sets.similar_texts(docs, ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several places out of every text; null texts become empty."""
    docs = numbered(docs)
    cut = repeats.cut_repeats(docs, ROW, whole_characters=True).select(ROW, F.col("kept").cast("string").alias("text"))
    cut = cut.join(docs.drop("text"), ROW)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    docs = numbered(docs)
    found = contamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), ROW)
    return docs.join(found.where("contaminated").select(ROW), ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, with digests of the ids and of the text decoded from them."""
    return byte_pairs.encode_texts(docs, tokenizer_bytes("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("test items", drop_test_items),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; gives the result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder), "corpus-stage")
    return docs
