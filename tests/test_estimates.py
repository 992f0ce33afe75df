"""Approximate jobs against exact answers at a small scale, within their stated tolerances."""

from __future__ import annotations

import pytest

from tarmac.operators.sketches import frequent_items
from tarmac.plans import estimates
from tests.conftest import duck

_TOKENS = "unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> ''))"


def test_approx_distinct_words(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = estimates.approx_distinct_words(spark, sf).first()
    exact, n = duck(sf).sql(f"SELECT count(DISTINCT w), count(*) FROM (SELECT {_TOKENS} AS w FROM corpus_lines)").fetchall()[0]
    assert got.n_tokens == n
    assert abs(got.approx_distinct - exact) <= 0.05 * exact


def test_approx_distinct_routes(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = {(r.carrier, r.year): (r.approx_routes, r.n_flights) for r in estimates.approx_distinct_routes(spark, sf).collect()}
    want = {(c, y): (r, n) for c, y, r, n in duck(sf).sql(estimates.APPROX_DISTINCT_ROUTES_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (r, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - r) <= 0.05 * r


def test_approx_delay_quantiles_within_rank_tolerance(spark, data_root):
    sf = f"{data_root}/sf0.01"
    con = duck(sf)
    vals: dict = {}
    for c, d in con.sql("SELECT carrier, arr_delay_minutes FROM ontime WHERE carrier IS NOT NULL AND "
                        "arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0").fetchall():
        vals.setdefault(c, []).append(d)
    for r in estimates.approx_delay_quantiles(spark, sf).collect():
        s = sorted(vals[r.carrier])
        n = len(s)
        assert r.n_flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-int(q * n * 1000) // 1000)  # ceil(q * n)
            slack = max(1, int(0.01 * n))
            window = s[max(0, target - 1 - slack): target + slack]
            assert v in window


def test_frequent_items_are_exact(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [(f"x{i}",) for i in range(120)]
    df = spark.createDataFrame(rows, "w string").repartition(5)
    got = {r.item: r["count"] for r in frequent_items(df, "w", 0.1).collect()}
    assert got == {"a": 50, "b": 30}
    with pytest.raises(ValueError):
        frequent_items(df, "w", 0.0)


def test_two_leg_estimate_is_close_with_full_sample(spark, data_root):
    sf = f"{data_root}/sf0.01"
    full = estimates.two_leg_avg_delay_estimate(spark, sf, fraction=1.0).first()
    from tarmac.plans.two_leg import ontime_two_leg_avg_delay
    exact = ontime_two_leg_avg_delay(spark, sf).first()
    assert full.avg_delay == pytest.approx(exact.avg_delay)
    assert full.est_n_itineraries == pytest.approx(exact.n_itineraries)
    assert full.avg_delay_stderr == 0.0 and full.est_n_itineraries_stderr == 0.0


def test_two_leg_estimate_reports_standard_errors(spark, data_root):
    sf = f"{data_root}/sf0.1"
    est = estimates.two_leg_avg_delay_estimate(spark, sf).first()
    from tarmac.plans.two_leg import ontime_two_leg_avg_delay
    exact = ontime_two_leg_avg_delay(spark, sf).first()
    assert est.n_sampled_pairs >= 100
    assert 0 < est.avg_delay_stderr < abs(est.avg_delay) and 0 < est.est_n_itineraries_stderr < est.est_n_itineraries
    # a fixed seed, so this is one draw: both estimates lie within four standard errors of the exact values
    assert abs(est.avg_delay - exact.avg_delay) <= 4 * est.avg_delay_stderr
    assert abs(est.est_n_itineraries - exact.n_itineraries) <= 4 * est.est_n_itineraries_stderr
