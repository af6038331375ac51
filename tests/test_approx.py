"""Approximate jobs are within their stated error of the exact answers."""

import math
import os

import pytest

from rillet.jobs import approx
from tests.oracle import duck


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_deals_within_five_percent(spark, root):
    exact = dict(duck(root).sql(
        "SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE), count(DISTINCT deal_id) "
        "FROM trade_events GROUP BY 1").fetchall())
    got = {r["day"]: r["deals"] for r in approx.approx_distinct_deals_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_quantile_ranks_within_one_percent(spark, root):
    con = duck(root)
    for r in approx.approx_amount_quantiles_by_ccy(spark, root).collect():
        cond = "upper(ccy) IS NULL" if r["ccy_norm"] is None else f"upper(ccy) = '{r['ccy_norm']}'"
        values = sorted(v for (v,) in con.sql(
            f"SELECT amount FROM trade_events WHERE amount IS NOT NULL AND {cond}").fetchall())
        n = len(values)
        assert r["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (name, r[name])
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["ccy_norm"], name)


def test_heavy_accounts_include_every_heavy_account(spark, root):
    con = duck(root)
    got = {(r["day"], r["account"]) for r in approx.approx_heavy_accounts_daily(spark, root).collect()}
    heavy = set(con.sql(approx.APPROX_HEAVY_ACCOUNTS_DAILY_SQL).fetchall() and
                [(d, a) for d, a, *_ in con.sql(approx.APPROX_HEAVY_ACCOUNTS_DAILY_SQL).fetchall()])
    assert heavy <= got
