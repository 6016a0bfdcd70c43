"""Product classes and key normalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CORE = "core"
ALT = "alt"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alt_match(name, patterns) -> Column:
    """True when the name contains any pattern, ignoring case; NULL for a NULL name."""
    low = F.lower(_col(name))
    return reduce(lambda a, b: a | b, [low.contains(p.lower()) for p in patterns])


def product_class(name, patterns) -> Column:
    """'alt' when the name matches an alt pattern, 'core' when it matches none, NULL for NULL."""
    m = alt_match(name, patterns)
    return F.when(m, F.lit(ALT)).when(~m, F.lit(CORE))


def normalize_key(c) -> Column:
    """Collapse runs of Unicode white space (no-break space included), trim, upper-case."""
    spaced = F.regexp_replace(_col(c), r"\p{IsWhite_Space}+", " ")
    return F.upper(F.trim(spaced))


def strip_key(c) -> Column:
    """Trim white space (no-break space included) from both ends and upper-case."""
    return F.upper(F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
