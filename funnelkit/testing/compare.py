"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets (order ignored); doubles are compared after
rounding to a few places so that harmless last-digit noise does not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ["order_detail", "order_milestones", "order_changes", "territory_ref", "site_targets"]


def duckdb_rows(sql: str, root: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_df, sql: str, root: str, places: int = 6) -> str:
    """'' when equal, else a short description of the first differences."""
    cols, expected = duckdb_rows(sql, root)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    exp = normalized(expected, places)
    if got == exp:
        return ""
    missing = list((exp - got).elements())[:5]
    extra = list((got - exp).elements())[:5]
    return f"{sum((exp - got).values())} rows only in sql, e.g. {missing}; " \
           f"{sum((got - exp).values())} rows only in spark, e.g. {extra}"
