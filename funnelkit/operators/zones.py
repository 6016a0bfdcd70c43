"""Bring timestamps recorded in another zone into business time before cutting days.

A source that writes UTC (or any other zone) wall time would put late-evening
business orders on the next calendar day. Converting the stored wall time to
the business zone first makes every day boundary a business-day boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.clock import business_time
from funnelkit.operators.history import daily_funnel_history
from funnelkit.spec import MILESTONE_TS
from funnelkit.streaming import events as ev_ops

BUSINESS_ZONE = "+07:00"


def to_business_time(df: DataFrame, ts_cols: list[str], from_zone: str,
                     business_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Convert the wall-time columns `ts_cols` from `from_zone` to the business zone."""
    return df.withColumns({c: business_time(F.col(c), from_zone, business_zone) for c in ts_cols})


def business_day_counts(events: DataFrame, from_zone: str, spec,
                        business_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Milestone events recorded in `from_zone`, counted per business day and site group."""
    shifted = to_business_time(events, ["event_ts", "ingest_ts"], from_zone, business_zone)
    return ev_ops.day_counts(shifted.dropDuplicates(["event_id"]), spec)


def business_order_counts(orders: DataFrame, from_zone: str, spec, business_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Milestones of orders whose times were recorded in `from_zone`, counted per business day and site group."""
    return daily_funnel_history(to_business_time(orders, list(MILESTONE_TS.values()), from_zone, business_zone), spec)
