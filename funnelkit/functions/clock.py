"""Report clock: which day a run reports, its target month and day type.

A run is identified by `as_of`, the host wall clock at which it runs. The run at
the closing time (08:15 by default) reports the previous day; every other run
reports its own day. Nothing here reads the system clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.spec import DEFAULT_SPEC, ReportSpec

WEEKEND = "weekend"
WEEKDAYS = "weekdays"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_closing(as_of, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """True when the clock reads exactly the closing time (hour and minute)."""
    a = _col(as_of)
    return (F.hour(a) == spec.closing_hour) & (F.minute(a) == spec.closing_minute)


def report_date(as_of, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """The day a run reports: yesterday on the closing run, else today."""
    a = _col(as_of)
    return F.when(is_closing(a, spec), F.date_sub(F.to_date(a), 1)).otherwise(F.to_date(a))


def period_key(day) -> Column:
    """Target month of a report day as 'yyyyMM'."""
    return F.date_format(_col(day), "yyyyMM")


def day_type(day) -> Column:
    """'weekend' on Saturday and Sunday, else 'weekdays' (no holiday calendar)."""
    return F.when(F.dayofweek(_col(day)).isin(1, 7), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAYS))


def label_time(as_of, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """The clock time an intraday title shows: as_of minus the label shift."""
    return _col(as_of) - F.make_dt_interval(F.lit(0), F.lit(spec.label_shift_hours))


def report_bounds(as_of, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Label bounds of a run: start of the as_of day, the label time, end of the as_of day.

    They only label a report; no count is filtered by them.
    """
    a = _col(as_of)
    start = F.to_date(a).cast("timestamp_ntz")
    end = start + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))
    return F.struct(start.alias("start"), label_time(a, spec).alias("label"), end.alias("end"))


def business_time(ts, from_zone: str, business_zone: str = "+07:00") -> Column:
    """Wall time recorded in `from_zone`, shifted to the business zone.

    Works on TIMESTAMP_NTZ columns and leaves the session time zone alone, so
    calendar days can be cut in business time whatever zone a source wrote.
    """
    return F.convert_timezone(F.lit(from_zone), F.lit(business_zone), _col(ts))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-time TIMESTAMP_NTZ literal, independent of the Python and session time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day: dt.date) -> Column:
    """Midnight of a day as a TIMESTAMP_NTZ literal, for range predicates that reach the scan."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def on_day(ts, day: dt.date) -> Column:
    """ts falls on calendar day `day` (stored wall time), as a pushable range."""
    t = _col(ts)
    return (t >= day_start(day)) & (t < day_start(day + dt.timedelta(days=1)))


def as_date(day) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportClock:
    """Run parameters resolved from one as_of; the same rules as the Column functions."""

    as_of: dt.datetime
    report_date: dt.date
    period: str
    day_type: str
    closing: bool
    label: dt.datetime

    @classmethod
    def at(cls, as_of, spec: ReportSpec = DEFAULT_SPEC) -> "ReportClock":
        a = as_timestamp(as_of)
        closing = a.hour == spec.closing_hour and a.minute == spec.closing_minute
        day = a.date() - dt.timedelta(days=1) if closing else a.date()
        return cls(
            as_of=a,
            report_date=day,
            period=day.strftime("%Y%m"),
            day_type=WEEKEND if day.weekday() >= 5 else WEEKDAYS,
            closing=closing,
            label=a - dt.timedelta(hours=spec.label_shift_hours),
        )

    @classmethod
    def for_day(cls, day, spec: ReportSpec = DEFAULT_SPEC) -> "ReportClock":
        """The closing run that reports `day`: the next morning at the closing time."""
        d = as_date(day) + dt.timedelta(days=1)
        return cls.at(dt.datetime(d.year, d.month, d.day, spec.closing_hour, spec.closing_minute), spec)
