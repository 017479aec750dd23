"""Column helpers that parse dirty text feeds into typed values.

All of them are built-in Spark SQL expressions (regular expressions, safe
casts), so they run inside whole-stage code generation and behave the same with
ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal such as "12", "-3.5", "2.3834698E7".
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Placeholder wrapped in double underscores, e.g. "__10000__".
WRAPPED_PLACEHOLDER = r"^__.*__$"
# First signed decimal in the text, e.g. "12.5" in "12.5_".
FIRST_NUMBER = r"(-?[0-9]+[.]?[0-9]*)"
# Separator between the loan types of a list such as "A, B, and C".
LOAN_LIST_SEPARATOR = r",\s*(?:and\s+)?|\s+and\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_digits(c) -> Column:
    """First run of digits 0-9 as an integer; the sign is dropped ("-500" gives 500).

    NULL when there is no digit or the digits overflow a 32-bit integer.
    """
    # An empty match casts to NULL.
    return F.regexp_extract(_col(c).cast("string"), r"([0-9]+)", 1).try_cast("int")


def null_outside(c, low, high) -> Column:
    """Keep values inside the inclusive range [low, high]; others become NULL."""
    c = _col(c)
    return F.when(c.between(F.lit(low), F.lit(high)), c)


def parse_number(c) -> Column:
    """Parse a number out of dirty text as a double.

    Trimmed text that is a plain or exponent decimal is that number; otherwise a
    value wrapped in double underscores is NULL; otherwise the first signed
    decimal in the text, or NULL when there is none.
    """
    text = _col(c).cast("string")
    trimmed = F.trim(text)
    return (
        F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
        .when(text.rlike(WRAPPED_PLACEHOLDER), F.lit(None).cast("double"))
        # An empty match casts to NULL.
        .otherwise(F.regexp_extract(text, FIRST_NUMBER, 1).try_cast("double"))
    )


def truncate_to_int(c) -> Column:
    """Truncate a double toward zero into a 32-bit integer; NULL when it does not fit."""
    return _col(c).try_cast("int")


def replace_placeholder(c, pattern: str | None = None, equals: str | None = None, value: str = "Unknown") -> Column:
    """Replace values matching ``pattern`` (a regex) or equal to ``equals`` by ``value``; NULL stays NULL."""
    c = _col(c)
    cond = c.rlike(pattern) if pattern is not None else (c == F.lit(equals))
    return F.when(cond, F.lit(value)).otherwise(c)


def count_list_items(c, separator: str = LOAN_LIST_SEPARATOR) -> Column:
    """Number of items in a list such as "A, B, and C"; NULL or blank text gives 0."""
    c = _col(c)
    return (
        F.when(c.isNull() | (F.trim(c) == ""), F.lit(0))
        .otherwise(F.size(F.split(c, separator)))
        .cast("int")
    )


def duration_years(c) -> Column:
    """'N Years and M Months' as N + M/12 years; NULL when either part is missing."""
    c = _col(c)
    years = F.regexp_extract(c, r"([0-9]+) Years", 1).try_cast("int")
    months = F.regexp_extract(c, r"and ([0-9]+) Months", 1).try_cast("int")
    return years + months / F.lit(12.0)
