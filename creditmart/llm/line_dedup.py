"""Dropping lines that many documents share (menus, licence lines, boilerplate).

Normalised lines are exploded and hashed, the documents of each hash counted, and hashes
in ``min_docs`` documents or more lose all their lines.  Only hashes and positions are
shuffled by line; each text moves once, to meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.text import filled, hash_pair, normal_line
from creditmart.session import cut_lineage


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``n_lines``, ``n_dropped`` and ``kept`` (the text left).

    Every row counts as a document, repeated rows too.  A null or empty text is one empty
    line.  Lines of white space only are never dropped.  Input columns stay inside ``doc``,
    so their names cannot clash.
    """
    rows = docs.select(F.struct("*").alias("doc"), docs[key].alias("id"), filled(docs[text]).alias("text"))
    # The positions to drop follow from the text alone; the id keeps copies of a text apart.
    r1, r2 = hash_pair("text", "id")
    rows = rows.select("doc", "text", r1.alias("r1"), r2.alias("r2"))
    keys = F.transform(F.split("text", "\n"), normal_line)

    def hashed(lines: DataFrame, *columns: str) -> DataFrame:
        h1, h2 = hash_pair("line")
        return lines.where("line <> ''").select(*columns, h1.alias("h1"), h2.alias("h2"))

    # Stored first: a join of stored rows can split the positions of a very common line among tasks.
    shared = cut_lineage(
        hashed(rows.select(F.explode(F.array_distinct(keys)).alias("line")))
        .groupBy("h1", "h2")
        .count()
        .where(F.col("count") >= min_docs)
        .select("h1", "h2")
    )
    dropped = (
        hashed(rows.select("r1", "r2", F.posexplode(keys).alias("pos", "line")), "r1", "r2", "pos")
        .join(shared, ["h1", "h2"])
        .groupBy("r1", "r2")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    lines = F.split("text", "\n")
    lost = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
    return (
        rows.join(dropped, ["r1", "r2"], "left")
        .select("doc", lines.alias("lines"), F.size(lost).alias("n_dropped"), left.alias("left"))
        .select(
            "doc",
            F.size("lines").cast("long").alias("n_lines"),
            F.col("n_dropped").cast("long").alias("n_dropped"),
            F.array_join(F.transform("left", lambda i: F.col("lines")[i]), "\n").alias("kept"),
        )
    )
