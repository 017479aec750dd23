"""Column helpers shared by the text operators.

White space is the six ASCII characters ``[\\x20\\x09-\\x0D]`` and lower-casing touches
A-Z only, so that results do not depend on a Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def filled(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))


def normal_line(line: Column) -> Column:
    """A line as it is compared: stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def hash_pair(*columns: str | Column) -> list[Column]:
    """Two independent 64-bit hashes, 128 bits together, so that chance collisions never matter."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]
