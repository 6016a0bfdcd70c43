"""Word splitting shared by the operators that stay in Spark's own expressions.

Words are runs of characters other than space and tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def whole(column: str = "text") -> Column:
    """The text, empty when null."""
    return F.coalesce(F.col(column), F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text that is not null; none for a text without words."""
    return F.filter(F.split(text, GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def once(column: Column) -> Column:
    """The column, kept from being copied into every filter and expression that uses it.

    Spark moves filters below the columns they read by copying those columns' expressions, inside
    element-wise functions even once per element. It never does so for values tied to their row.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)
