"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter

from orderlake.functions.names import product_key_of
from orderlake.plans import batch, estimates, products, reports


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {r.product_name: r.n_customers_approx for r in estimates.approx_distinct_customers_by_product(spark, sf001).collect()}
    exact = {r.product_name: r.n_customers for r in reports.distinct_customers_by_product(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errs = []
    for k, e in exact.items():
        if e == 0:
            assert approx[k] == 0
            continue
        errs.append(abs(approx[k] - e) / e)
        assert errs[-1] <= 0.2
    assert sum(errs) / len(errs) <= 0.05


def test_price_quantiles_rank_bounds(spark, sf001):
    silver = batch.silver_from_root(spark, sf001).select("product_name", "price").collect()
    by = {}
    for r in silver:
        p = r.price
        if p is None or math.isnan(p) or abs(p) >= 1e16:
            continue
        by.setdefault(r.product_name, []).append(float(f"{round(float(repr(p)) + 0.0, 10):.10f}"))
    got = {r.product_name: r for r in estimates.approx_price_quantiles_by_product(spark, sf001).collect()}
    for name, prices in by.items():
        prices = sorted(round(x, 2) for x in prices)
        n = len(prices)
        row = got[name]
        assert row.n_priced == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            tol = max(1, int(0.01 * n))
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(prices) if abs(x - v) < 0.005]
            assert ranks and any(abs(rk - target) <= tol for rk in ranks), (name, q, v)


def test_heavy_customers_match_brute_force(spark, sf001):
    ids = [r.customer_id for r in batch.silver_from_root(spark, sf001).select("customer_id").collect() if r.customer_id is not None]
    n = len(ids)
    counts = Counter(ids)
    got = {r.customer_id: r.est_rows for r in estimates.approx_heavy_customers(spark, sf001).collect()}
    for cid, c in counts.items():
        if c > 0.01 * n:
            assert cid in got and abs(got[cid] - c) <= 0.001 * n
        if c <= 0.009 * n:
            assert cid not in got


def test_product_key_laws():
    assert product_key_of("  Quartz   Wall Clock ") == "quartz wall clock"
    assert product_key_of("Café Crème") == product_key_of("Café Crème")
    assert product_key_of("Lamp - extra") != product_key_of("Lamp")
    assert product_key_of(None) is None


def test_normalized_revenue_matches_brute_force(spark, sf001):
    silver = batch.silver_from_root(spark, sf001).select("product_name", "order_uuid").collect()
    expect_orders = Counter()
    spellings = {}
    for r in silver:
        k = product_key_of(r.product_name)
        if r.order_uuid is not None:
            expect_orders[k] += 1
        if r.product_name is not None:
            spellings.setdefault(k, set()).add(r.product_name)
    got = {r.product_key: (r.total_orders, r.n_spellings) for r in products.normalized_product_revenue(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items() if v[0]} == {k: v for k, v in expect_orders.items() if v}
    assert {k: v[1] for k, v in got.items() if k is not None} == {k: len(v) for k, v in spellings.items() if k is not None}
