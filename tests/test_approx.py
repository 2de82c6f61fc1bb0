"""Approximate jobs against exact counts computed by DuckDB, within their stated errors."""

from redeemkit.plans import approx
from tests.compare import duck


def _check_reach(spark, data_dir):
    got = {r.merchant_id: (r.receivers, r.redeemers) for r in approx.approx_merchant_reach(spark, data_dir).collect()}
    _, rows = duck(data_dir, approx.APPROX_MERCHANT_REACH_EXACT_SQL)
    assert len(got) == len(rows)
    checked, off = 0, 0
    for m, r, d in rows:
        for exact, est in zip((r, d), got[m]):
            checked += 1
            if exact < 100:
                assert est == exact, (m, exact, est)
            elif abs(est - exact) > 0.05 * exact:
                off += 1
    assert off <= 0.05 * checked


def test_merchant_reach(spark, sf001):
    _check_reach(spark, sf001)


def test_merchant_reach_odd_rows(spark, odd):
    _check_reach(spark, odd)


def test_daily_active_users(spark, sf001):
    got = {r.day: r for r in approx.approx_daily_active_users(spark, sf001).collect()}
    _, rows = duck(sf001, approx.APPROX_DAILY_ACTIVE_USERS_EXACT_SQL)
    assert len(got) == len(rows)
    off = 0
    for day, a, b, c in rows:
        g = got[day]
        off += sum(abs(v - e) > 0.02 * e for e, v in ((a, g.offline_users), (b, g.online_users), (c, g.all_users)))
    assert off <= 0.05 * 3 * len(rows)


def test_merchant_distance_median(spark, odd):
    got = {r.merchant_id: r for r in approx.approx_merchant_distance_median(spark, odd).collect()}
    _, rows = duck(odd, approx.APPROX_MERCHANT_DISTANCE_EXACT_SQL)
    assert len(got) == len(rows)
    for m, n, lo, hi, dist in rows:
        g = got[m]
        assert g.redeemed == n and lo <= g.median_distance <= hi
        ranks = [i + 1 for i, v in enumerate(dist) if v == g.median_distance]
        assert any(abs(rk - (n + 1) / 2) <= max(1.0, 0.01 * n) for rk in ranks)
