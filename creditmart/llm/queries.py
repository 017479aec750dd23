"""Corpus queries over a data folder: each applies an operator to its whole table and returns a digest of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    classifier,
    code_search,
    fill_middle,
    line_dedup,
    mixing,
    near_vectors,
    packing,
    quality_rules,
    secret_ledger,
    secrets,
    simhash,
    token_counts,
    whitening,
)
from creditmart.session import cut_lineage, new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in 10 documents or more, dropped from every document."""
    cleaned = line_dedup.drop_shared_lines(table(spark, data_dir, "documents"), min_docs=10)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles are linked at two bits or fewer."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and which exceed a context of 4096."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"), limit=4096)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens, with a checksum in place of their ids."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), size=4096, end_id=1)
    return packing.pack(cut_lineage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), size=4096)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and keys in each document, from a ledger that starts empty."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.findings(docs, secrets.scan_new(docs))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = ("assign", "access", "hex")
    counts = (F.size(of(k)).cast("long").alias(f"n_{k}") for k in base)
    return found.select("file.doc_id", *counts, F.sha2(secrets.written(of(*base)), 256).alias("base_sha256"), secrets.written("spans").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken in a mix of one and a half times the corpus, no source more than twice."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, epochs=2)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by rules that vote."""
    return quality_rules.judge(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept", "quality"
    )


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from labels outside a fixed fifth of the ids."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")

    def fold(ids: Column) -> Column:
        return F.crc32(ids.cast("string").cast("binary")) % 5

    model = classifier.fit(docs, labels.where(fold(F.col("doc_id")) != 0), "quality")
    scored = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest codes of every twentieth embedding among all embeddings, in bits that differ."""
    codes = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding"), 64).alias("code"))
    return code_search.nearest(codes, codes.where("id % 20 = 0"), k=10, bits=64)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading components of each embedding, scaled to unit variance; one row for each component."""
    rows = table(spark, data_dir, "embeddings")
    found = whitening.whiten(rows, whitening.whole_numbers(rows["embedding"], scale=64, offset=1_000_000), count=16)
    each = found.select("row.vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "x"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "x.whitened", "x.explained", "identity_error")


def gapped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle text: its form, sizes and checksums of the result and of the text restored from it."""
    made = fill_middle.fill_middle(table(spark, data_dir, "documents"), seed=7, percent=100, suffix_first=50)
    back = F.sha2(fill_middle.restored("output", "form"), 256)
    return made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), back.alias("restored_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_vectors.similar_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def new_secrets(spark: SparkSession, data_dir: str, since: str = "2024-06-15") -> DataFrame:
    """Secrets that documents got on or after ``since`` (UTC); versions saved before only fill the ledger."""
    versions, ledger = table(spark, data_dir, "document_versions"), new_folder(spark, "secret-ledger")
    earlier = F.col("saved_at") < F.lit(f"{since} 00:00:00+00:00").cast("timestamp")
    secret_ledger.report_new(versions.where(earlier), ledger)
    return secret_ledger.report_new(versions.where(~earlier), ledger)
