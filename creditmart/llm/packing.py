"""Packing documents into training sequences of a fixed number of tokens.

The plan is made over a histogram: all pieces of one length are alike, so best-fit runs over
lengths and counts, longest first, and its size depends on the sequence length alone, not
on the number of documents.  Each piece then takes the planned slot of its rank among the
pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.word_ids import WordEncoder, release_memory

# Pieces of one length are ranked in this many groups at a time, as one length may hold a third of all pieces.
RANK_GROUPS = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = 4096, end_id: int = 1, width: int = 4) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every row's tokens, cut only where they exceed ``size``.

    ``ids`` are little-endian unsigned integers of ``width`` bytes; two suffice for vocabularies up to 65,536.  Every
    document ends with ``end_id``, so a null or empty text has one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()  # of earlier tasks
        words, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*batch.columns):
                ids = np.frombuffer(words.encode(text.as_py()) + end, "<u4").astype(f"<u{width}")
                for piece, at in enumerate(range(0, len(ids), size)):
                    rows.append((doc_id, piece, at, min(size, len(ids) - at), ids[at : at + size].tobytes()))
                held += ids.nbytes
                if held > 1 << 22:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)
        del words
        release_memory()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows) if rows else [[]] * 5)), schema)

    schema = pa.schema({"doc_id": pa.string(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
    texts = docs.select(docs[key].cast("string").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    found = texts.mapInArrow(cut, "doc_id string, piece int, start long, length long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[key].dataType))


def best_fit(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots ``(length, first_rank, end_rank, first_sequence, each, offset)`` from pieces per length.

    Pieces of the length with these ranks go to sequences from ``first_sequence`` on, ``each``
    to a sequence, from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, count)
    free: list[int] = []  # the keys of room that have runs, in order
    slots, sequences = [], 0

    def put(left: int, first: int, count: int) -> None:
        if left and count:
            if not room[left]:
                insort(free, left)
            room[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, todo = 0, histogram[length]
        while todo:
            if (k := bisect_left(free, length)) < len(free):
                left = free[k]
                first, count = room[left].pop()
                if not room[left]:
                    free.pop(k)
            else:
                left, first, count = size, sequences, -(-todo // (size // length))
                sequences += count
            each = min(left // length, todo)
            used = min(count, todo // each)
            slots.append((length, rank, rank + used * each, first, each, size - left))
            put(left - each * length, first, used)
            put(left, first + used, count - used)
            rank, todo = rank + used * each, todo - used * each
    return slots


def pack(pieces: DataFrame, size: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: each sequence is filled without gaps from 0.

    ``pieces`` has a column ``length`` from 1 to ``size`` and is read three times, so store it
    first if it is costly.  Only its histogram, at most ``size`` rows, reaches the driver.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"
    slots = F.broadcast(spark.createDataFrame(best_fit(histogram, size), schema))
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "rank_group").count().select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(*order))
    ranked = grouped.withColumn("within", within).join(starts, ["length", "rank_group"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    place = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(slots, "length")
        .where("rank >= first_rank and rank < end_rank")
        .select(
            *(ranked[c] for c in pieces.columns),
            (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("each") * ranked["length"]).alias("offset"),
        )
    )


def widened(ids: pa.Array) -> pa.Array:
    """Arrays of 16-bit numbers as 32-bit ones."""
    bounds = np.frombuffer(ids.buffers()[1], "<i4")[ids.offset : ids.offset + len(ids) + 1]
    numbers = np.frombuffer(ids.buffers()[2] or b"", "<u2")[bounds[0] // 2 : bounds[-1] // 2].astype("<u4")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(2 * (bounds - bounds[0])), pa.py_buffer(numbers)])


def sequences(packed: DataFrame, width: int = 4) -> DataFrame:
    """``sequence_id, ids``, of four bytes each, from packed pieces that still have their ids; a sequence's pieces are at most ``size``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    found = packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
    return found.withColumn("ids", F.arrow_udf(widened, "binary")("ids")) if width == 2 else found
