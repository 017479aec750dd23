"""Corpus preparation from raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import packing, queries
from creditmart.llm.line_dedup import drop_shared_lines
from creditmart.llm.mixing import mix
from creditmart.llm.quality_rules import judge
from creditmart.llm.simhash import near_duplicates
from creditmart.llm.text import filled, hash_pair
from creditmart.session import new_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge(docs).where("kept").select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that 10 or more of them share; ``n_chars`` follows the text."""
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return drop_shared_lines(docs, min_docs=10).select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; of repeated rows, one.

    Rows are told apart by id and text, so every group keeps exactly one whether ids are missing or
    repeated.  Rows without an id stay only if no document of their group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *(h.alias(f"h{i}") for i, h in enumerate(hash_pair(filled("text")))))
    rows = docs.select(F.struct("*").alias("doc"), "text", key.alias("key"))
    first = near_duplicates(rows, key="key", words=3, distance=2).select(F.col("component_id").alias("key")).distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, one row each time."""
    taken = mix(docs, weights=(3, 1, 2), share=1.5, epochs=2)
    return taken.select(F.explode(F.array_repeat("doc", F.col("repeats").cast("int"))).alias("doc")).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``sequence_id, ids``: training sequences of at most 4096 tokens that hold every token of every document.

    Pieces are stored as columns, so that planning reads their lengths without their ids.
    """
    folder = new_folder(spark, "pieces")
    # Two bytes hold each id of this vocabulary, so half as much is stored and shuffled.
    packing.token_pieces(docs, queries.tokenizer("word_bpe_49k.json"), size=4096, end_id=1, width=2).write.parquet(folder)
    # Ordered by their ids too, pieces without a document id are ranked in many groups.
    return packing.sequences(packing.pack(spark.read.parquet(folder), size=4096, order=("doc_id", "piece", "ids")), width=2)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
