"""WARC records and fixity audits of archive replicas.

Each replica's records are hashed, then ordered ranges of offsets, then ranges of ranges up
to one root for each archive.  Where roots agree, an archive is sound.  An audit descends only
into ranges whose hashes differ and so finds the damaged records after a few small comparisons.
Records that only moved, because one before them was lost or changed its length, are matched by their hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.session import cut_lineage

RANGE = 1 << 16  # bytes of offsets that a lowest node covers
FANOUT = 16


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """``archive, offset, page_id, record`` of pages (``page_id, url, html``) as WARC/1.0 resource records.

    Consecutive ids share an archive.  Null pages have an empty block; rows without an id go
    to one archive of their own.
    """
    block = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(block, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), block, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    archive = F.floor(F.col("page_id") / per_archive)
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return pages.select(archive.alias("archive"), "page_id", record.alias("record")).select(
        "archive", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "page_id", "record"
    )


def leaves(records: DataFrame) -> DataFrame:
    """``archive, at, digest`` of each record, ``at`` being its offset; a null record is hashed as empty."""
    return records.select("archive", F.col("offset").alias("at"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))


def at_offsets(records: DataFrame) -> DataFrame:
    """The lowest nodes: one for each offset, with a digest that doesn't depend on the offset."""
    digests = F.array_join(F.array_sort(F.collect_list("digest")), ",")
    return leaves(records).groupBy("archive", "at").agg(F.sha2(digests, 256).alias("digest"))


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes over ranges of ``width`` nodes or bytes, each hashing its children in order."""
    children = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"], c["digest"])), ",")
    return nodes.groupBy("archive", F.floor(F.col("at") / width).alias("at")).agg(F.sha2(joined, 256).alias("digest"))


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """``archive, at, left, right`` where digests differ or one side has none."""
    same = F.col("l.archive").eqNullSafe(F.col("r.archive")) & (F.col("l.at") == F.col("r.at"))
    return (
        left.alias("l").join(right.alias("r"), same, "full")
        .where(~F.col("l.digest").eqNullSafe(F.col("r.digest")))
        .select(*(F.coalesce(f"l.{c}", f"r.{c}").alias(c) for c in ("archive", "at")), F.col("l.digest").alias("left"), F.col("r.digest").alias("right"))
    )


def unmatched(found: DataFrame, side: str, other: str) -> DataFrame:
    """``archive, at`` of one side's differing records without an equal one on the other side; copies are matched one by one."""
    there = found.where(F.col(other).isNotNull()).groupBy("archive", F.col(other).alias("digest")).agg(F.count("*").alias("n"))
    here = found.where(F.col(side).isNotNull()).select("archive", "at", F.col(side).alias("digest"))
    here = here.withColumn("k", F.row_number().over(Window.partitionBy("archive", "digest").orderBy("at")))
    same = F.col("h.archive").eqNullSafe(F.col("t.archive")) & (F.col("h.digest") == F.col("t.digest")) & (F.col("k") <= F.col("n"))
    return here.alias("h").join(there.alias("t"), same, "left_anti").select("archive", "at")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, state`` of every record that differs: ``changed``, ``missing`` from the replica or ``extra`` in it.

    Both sides have ``archive, offset, record``; several records at one offset are compared as one.  A record is changed
    if the replica has another one at its offset; a changed record that also moved is missing and extra.
    """
    sides = []
    for records in (primary, replica):
        levels = [cut_lineage(at_offsets(records))]
        sides.append([*levels, cut_lineage(parents(levels[0], RANGE))])
    height, top = 1, max((side[1].agg(F.max("at")).first()[0] or 0) for side in sides)
    while top:
        top, height = top // FANOUT, height + 1
        for side in sides:
            side.append(parents(side[-1], FANOUT))
    found = differing(sides[0][height], sides[1][height])
    for level in range(height - 1, -1, -1):
        width = RANGE if level == 0 else FANOUT
        # Nodes are a fraction of the records; only children of differing nodes are compared.
        inside = [
            side[level].alias("c").join(found.alias("f"), F.col("c.archive").eqNullSafe(F.col("f.archive")) & (F.floor(F.col("c.at") / width) == F.col("f.at")), "left_semi")
            for side in sides
        ]
        found = cut_lineage(differing(*inside))
    lost, new = unmatched(found, "left", "right").alias("l"), unmatched(found, "right", "left").alias("r")
    same = F.col("l.archive").eqNullSafe(F.col("r.archive")) & (F.col("l.at") == F.col("r.at"))
    state = F.when(F.col("r.at").isNull(), "missing").when(F.col("l.at").isNull(), "extra").otherwise("changed")
    return lost.join(new, same, "full").select(*(F.coalesce(f"l.{c}", f"r.{c}").alias(name) for c, name in (("archive", "archive"), ("at", "offset"))), state.alias("state"))
