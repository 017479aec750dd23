"""Fill-in-the-middle training texts.

A text is cut twice between its lines into prefix, middle and suffix, and the middle moves to the
end, behind markers, so that a model learns to fill gaps.  Batches of texts are
rearranged as Arrow columns: lines are flattened with the number of their text, filtered by part and joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.text import filled

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
SLICE = 1 << 23  # characters of text that are rearranged at once, or a single text


def joined(lines: pa.Array, part: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each text, its lines in this part as one string; ``counts`` has their number for each text."""
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, lines.filter(pa.array(part))), "")


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: pa.Array) -> pa.StructArray:
    """Texts cut at two of their line bounds, which the draws choose evenly among all."""
    found = pc.split_pattern(texts, "\n")
    size, parent = pc.list_value_length(found).to_numpy(), pc.list_parent_indices(found).to_numpy()
    ends = np.cumsum(size)
    at = np.arange(len(parent)) - (ends - size)[parent]
    lines = pc.list_flatten(found)
    # What follows the last line feed is a line only if it isn't empty.
    n = size - pc.equal(lines.take(pa.array(ends - 1)), "").to_numpy(zero_copy_only=False)
    last = pa.array(at == (size - 1)[parent])
    lines = pc.binary_join_element_wise(lines, pc.if_else(last, "", "\n"), "")
    a, b = np.minimum(first % (n + 1), second % (n + 1)), np.maximum(first % (n + 1), second % (n + 1))
    prefix = joined(lines, at < a[parent], a)
    middle = joined(lines, (at >= a[parent]) & (at < b[parent]), b - a)
    suffix = joined(lines, at >= b[parent], size - b)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), psm, spm))
    chars = (pc.if_else(plain, None, pc.utf8_length(part)).cast(pa.int64()) for part in (prefix, middle))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *chars, output], ["n", "prefix_chars", "middle_chars", "output"])


def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    """``rearrange`` over a whole batch, a slice at a time."""
    first, second = first.to_numpy(), second.to_numpy()
    # Slices end where the texts so far fill another one.
    block = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE
    bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    parts = [rearrange(texts[a:b], first[a:b], second[a:b], form[a:b]) for a, b in zip(bounds, bounds[1:]) if b > a]
    return pa.concat_arrays(parts) if parts else rearrange(texts, first, second, form)


def fill_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every row as ``doc`` (its columns) with ``form``, ``n`` lines, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these as ``spm``
    and the others as ``psm``.  Empty and null texts, and those that hold a marker, stay as they are:
    ``plain``.  Seed and key alone decide, so reruns agree and rows with one key are treated alike, as are those without.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = filled(docs[text])
    plain = (whole == "") | whole.rlike(MARKER) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    new = F.arrow_udf(rearranged, "n long, prefix_chars long, middle_chars long, output string")
    rows = docs.select(F.struct("*").alias("doc"), form.alias("form"), new(whole, draws[0], draws[1], form).alias("new"))
    return rows.select("doc", "form", "new.*")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output was made from."""
    output, form = (c if isinstance(c, Column) else F.col(c) for c in (output, form))
    part = F.split(output, MARKER)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
