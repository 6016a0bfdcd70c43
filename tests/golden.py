"""A small hand-checked order set, made up for the tests (names, sites and times are invented)."""

import datetime as dt

from funnelkit.sources.tables import ORDER_DETAIL, SITE_TARGETS, TERRITORY_REF

DAY = dt.date(2024, 1, 15)


def _t(day, hms):
    if day is None:
        return None
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, day, h, m, s)


# order_id, service_id, region, order_type, branch, wok, site, product, io, re, ps
ORDERS = [
    (1, "v1", "EAST", "NEW SALES", "B1", "A1", "S1", "Fiber", (15, "00:00:00"), (15, "09:00:00"), (15, "23:59:59")),
    (2, "v1", "EAST-ALT", "NEW SALES", "B1", "A1", "S1", "ORBIT Star", (15, "10:00:00"), (15, "11:00:00"), None),
    (3, "v2", "EAST", "NEW SALES", "B1", "A1", "S1", None, (15, "12:00:00"), None, None),
    (4, "v3", "EAST", "NEW SALES", "B1", "A2", "S3", "Fiber", (14, "23:59:59"), (15, "08:00:00"), (15, "09:00:00")),
    (5, None, "EAST", "NEW SALES", "B1", "A2", "S3", "Fiber", (15, "13:00:00"), None, (16, "00:00:00")),
    (6, None, "EAST", "NEW SALES", "B2", "A3", "S4", "Eznet", (15, "14:00:00"), None, None),
    (7, "v4", "EAST", "NEW SALES", "B2", "A5", "S7", "Fiber", (15, "15:00:00"), None, None),
    (8, "v5", "EAST", "MODIFY", "B1", "A1", "S1", "Fiber", (15, "16:00:00"), None, None),
    (9, "v6", "WEST", "NEW SALES", "B9", "A9", "S9", "Fiber", (15, "17:00:00"), None, None),
]

TERRITORY = [
    ("EAST", "B1", "A1", "S1"), ("EAST", "B1", "A1", "S1"), ("EAST", "B1", "A1", "S2"),
    ("EAST", "B1", "A2", "S3"), ("EAST", "B2", "A3", "S4"), ("EAST", "B3", "A4", "S5"),
    ("WEST", "B9", "A9", "S9"),
]

TARGETS = [
    ("S1", "202401", "weekdays", "1.5", "2", "1"), ("S2", "202401", "weekdays", "1", "2", "1"),
    ("S3", "202401", "weekdays", "16", "4", "2"), ("S4", "202401", "weekdays", "5", "5", "0"),
    ("S5", "202401", "weekdays", "3", "3", "3"), ("S7", "202401", "weekdays", "9", "9", "9"),
    ("S1", "202401", "weekend", "99", "99", "99"), ("S1", "202312", "weekdays", "99", "99", "99"),
]


def order_rows():
    names = [f.name for f in ORDER_DETAIL.fields]
    out = []
    for oid, svc, region, otype, branch, wok, site, product, io, re, ps in ORDERS:
        io_ts, re_ts, ps_ts = (_t(*x) if x else None for x in (io, re, ps))
        row = dict.fromkeys(names)
        row.update(order_id=oid, service_id=svc, region=region, order_type=otype, branch=branch, wok=wok,
                   sto_co=site, product_commercial_name=product, io_ts=io_ts, re_ts=re_ts, ps_ts=ps_ts,
                   last_update=ps_ts or re_ts or io_ts, event_date=io_ts.date(),
                   load_ts=dt.datetime(2024, 1, 16, 6, 0, 0), order_duration="12 hours")
        out.append(tuple(row[n] for n in names))
    return out


def frames(spark):
    orders = spark.createDataFrame(order_rows(), ORDER_DETAIL)
    dim = spark.createDataFrame(TERRITORY, TERRITORY_REF)
    targets = spark.createDataFrame(TARGETS, SITE_TARGETS)
    return orders, dim, targets


def write_tables(spark, folder):
    """Write the golden tables as a table folder, for jobs that read paths."""
    orders, dim, targets = frames(spark)
    orders.write.parquet(f"{folder}/order_detail.parquet")
    dim.write.parquet(f"{folder}/territory_ref.parquet")
    targets.write.parquet(f"{folder}/site_targets.parquet")
    return folder
