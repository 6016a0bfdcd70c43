"""Households against a plain union-find, on the test folders and on made-up orders."""

import re
from collections import defaultdict

import pytest

from funnelkit.operators.households import connected, household_links
from funnelkit.sources.tables import scan_orders

COLUMNS = "order_id long, service_id string, no_handphone string, list_sn_ont string, order_id_prev long, order_id_next long, io_ts timestamp_ntz"


def plain(rows):
    """What household_links returns, by joining sets one order at a time."""
    orders = {r["order_id"]: r for r in rows}
    up = {i: i for i in orders}

    def root(i):
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    seen = {}
    for i, r in orders.items():
        keys = [("s", (r["service_id"] or "").strip(" ").lower()), ("p", re.sub("[^0-9]", "", r["no_handphone"] or ""))]
        keys += [("d", x.strip(" ").lower()) for x in (r["list_sn_ont"] or "").split(",")]
        near = [seen.setdefault(k, i) for k in keys if k[1].strip()]
        for j in near + [r["order_id_prev"], r["order_id_next"]]:
            if j in orders:
                a, b = sorted((root(i), root(j)))
                up[b] = a
    members = defaultdict(list)
    for i in orders:
        members[root(i)].append(i)
    placed = {h: sorted(m, key=lambda i: (orders[i]["io_ts"] is None, str(orders[i]["io_ts"]), i)) for h, m in members.items()}
    return {(i, h, len(m), n) for h, m in placed.items() for n, i in enumerate(m, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_union_find(spark, data_dir, folder):
    orders = scan_orders(spark, f"{data_dir}/{folder}")
    got = [tuple(r) for r in household_links(orders).collect()]
    assert len(set(got)) == len(got) and set(got) == plain(orders.collect())


def test_one_phone_and_blank_values(spark):
    """Made-up orders: 2,000 share a phone number, and others hold values that link nothing."""
    rows = [(i, None, "+62 (0)1", None, None, None, None) for i in range(2000)]
    rows += [(3000, " ", "none", " , ", 9999, None, None), (3001, "  ", "", ",", 9999, 3001, None), (3002, " Ab", None, "x, Y", None, None, None),
             (3003, "aB ", None, None, None, None, None), (3004, None, None, "y", None, 5, None), (3005, None, None, None, None, None, None)]
    orders = spark.createDataFrame(rows + rows[-3:], COLUMNS)
    assert {tuple(r) for r in household_links(orders).collect()} == plain([r.asDict() for r in orders.collect()])


def test_long_chain_and_no_links(spark):
    chain = spark.range(300).selectExpr("id * 7 % 301 + 1 AS x", "(id + 1) * 7 % 301 + 1 AS y").selectExpr("greatest(x, y) AS a", "least(x, y) AS b")
    assert {r.root for r in connected(chain).collect()} == {1}
    assert connected(chain.limit(0)).isEmpty()
