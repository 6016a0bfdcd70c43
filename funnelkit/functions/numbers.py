"""Lenient number parsing, rounding and number display as Spark Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading white space, then the longest leading decimal number (sign allowed).
NUMBER_PREFIX = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))"
# A value that is wholly a decimal number.
WHOLE_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Read text as a number the way a lenient database cast does.

    Leading white space is skipped and the longest leading decimal number is
    taken: '12abc' is 12, '1,5' is 1, ' 7.25' is 7.25. Text without a leading
    number ('n/a', '') is 0. NULL stays NULL.
    """
    c = _col(c)
    head = F.regexp_extract(c, NUMBER_PREFIX, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(head == "", F.lit(0.0))
        .otherwise(head.try_cast("double"))
    )


def is_clean_number(c) -> Column:
    """True when the text is NULL or, after trimming spaces, wholly a decimal number."""
    c = _col(c)
    return c.isNull() | F.trim(c).rlike(WHOLE_NUMBER)


def round_half_even(c, scale: int = 0) -> Column:
    """Round a double to `scale` places, ties to even (database ROUND on doubles)."""
    m = 10.0 ** scale
    c = _col(c)
    return F.rint(c) if scale == 0 else F.rint(c * m) / m


def round_half_up(c, scale: int = 0) -> Column:
    """Round a double to `scale` places, ties away from zero for positives (toFixed)."""
    m = 10.0 ** scale
    return F.floor(_col(c) * m + 0.5).cast("double") / m


def number_text(c) -> Column:
    """A number as display text: whole values without a decimal part, others with up to ten places, never an exponent."""
    c = _col(c)
    whole = F.floor(c).cast("bigint").cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c == F.floor(c), whole
    ).otherwise(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""))


def attainment(actual, target) -> Column:
    """Core actual as a percentage of a rounded target, to 1 place (half even).

    0 when the target or the actual is 0; NULL when there is no target.
    """
    a, t = _col(actual), _col(target)
    return (
        F.when((t == 0) | (a == 0), F.lit(0.0))
        .when(t.isNull(), F.lit(None).cast("double"))
        .otherwise(round_half_even(a / t * 100.0, 1))
    )


def headline_ratio(num, den, scale: int = 1) -> Column:
    """num / den * 100 rounded half up; 0 for 0/0 and NULL for a zero divisor alone."""
    n, d = _col(num), _col(den)
    return (
        F.when((d == 0) & (n == 0), F.lit(0.0))
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(round_half_up(n / d * 100.0, scale))
    )


def percent_text(num, den) -> Column:
    """num / den as percent text with one decimal ('50.0%'); '0%' for a zero divisor."""
    n, d = _col(num), _col(den)
    value = round_half_up(n / d * 100.0, 1)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit("0%")).otherwise(
        F.concat(F.format_string("%.1f", value), F.lit("%"))
    )
