"""Display helpers: medal markers, leaderboard lines, value bands and row kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.numbers import number_text

# Places 1, 2 and 3 get medals; every other place gets a bullet.
MEDALS = {1: "\U0001F947", 2: "\U0001F948", 3: "\U0001F949"}
BULLET = "\U0001F539"

# Band thresholds for displayed percentages: below 50 low, below 100 mid, else high.
LOW_BELOW = 50.0
MID_BELOW = 100.0

HIGHLIGHT_NAME = "NATIONAL"
DIVIDER_WORDS = ("BRANCH", "WOK")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def podium_marker(position) -> Column:
    p = _col(position)
    out = F.when(p == 1, F.lit(MEDALS[1]))
    for place in (2, 3):
        out = out.when(p == place, F.lit(MEDALS[place]))
    return out.otherwise(F.lit(BULLET))


def leaderboard_line(marker, name, target, actual, pct) -> Column:
    """'<marker> <name> (<target> | <actual> | <pct>%)'; a NULL name prints as 'null'."""
    return F.concat(
        _col(marker), F.lit(" "), F.coalesce(_col(name), F.lit("null")), F.lit(" ("),
        F.coalesce(number_text(target), F.lit("0")), F.lit(" | "),
        F.coalesce(_col(actual).cast("string"), F.lit("0")), F.lit(" | "),
        F.coalesce(number_text(pct), F.lit("0")), F.lit("%)"),
    )


def status_band(text) -> Column:
    """Band a displayed value.

    A value ending in '%' is 'low' below 50, 'mid' below 100, else 'high'. A
    value without '%' that reads as the number 0 is 'low'. Anything else,
    blanks included, has no band.
    """
    v = _col(text)
    pct = F.regexp_replace(v, "%$", "").try_cast("double")
    plain = v.try_cast("double")
    return (
        F.when(v.endswith("%") & (pct < LOW_BELOW), F.lit("low"))
        .when(v.endswith("%") & (pct < MID_BELOW), F.lit("mid"))
        .when(v.endswith("%") & (pct >= MID_BELOW), F.lit("high"))
        .when(~v.endswith("%") & (F.trim(v) != "") & (plain == 0), F.lit("low"))
    )


def row_kind(territory) -> Column:
    """'highlight' for the national row, 'divider' for section rows, else 'plain'."""
    t = _col(territory)
    divider = t.contains(DIVIDER_WORDS[0]) | t.contains(DIVIDER_WORDS[1])
    return (
        F.when(t == HIGHLIGHT_NAME, F.lit("highlight"))
        .when(divider, F.lit("divider"))
        .otherwise(F.lit("plain"))
    )
