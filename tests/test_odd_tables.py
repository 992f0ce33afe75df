"""Jobs without a SQL statement of their result, run on the table copy with nulls, repeated rows
and repeated keys, and checked against the laws their results must obey there."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import estimates, models, network
from tarmac.plans.two_leg import ontime_two_leg_avg_delay
from tests.conftest import duck

_TOKENS = "unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> ''))"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_approx_distinct_words_on_odd_rows(spark, odd):
    got = estimates.approx_distinct_words(spark, odd).first()
    exact, n = duck(odd).sql(f"SELECT count(DISTINCT w), count(*) FROM (SELECT {_TOKENS} AS w FROM corpus_lines)").fetchall()[0]
    assert got.n_tokens == n
    assert abs(got.approx_distinct - exact) <= 0.05 * exact


def test_approx_distinct_routes_on_odd_rows(spark, odd):
    got = {(r.carrier, r.year): (r.approx_routes, r.n_flights)
           for r in estimates.approx_distinct_routes(spark, odd).collect()}
    want = {(c, y): (r, n) for c, y, r, n in duck(odd).sql(estimates.APPROX_DISTINCT_ROUTES_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (r, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - r) <= 0.05 * r


def test_approx_delay_quantiles_are_ordered_carrier_values(spark, odd):
    vals: dict = {}
    for c, d in duck(odd).sql("SELECT carrier, arr_delay_minutes FROM ontime WHERE carrier IS NOT NULL AND "
                              "arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0").fetchall():
        vals.setdefault(c, set()).add(d)
    got = estimates.approx_delay_quantiles(spark, odd).collect()
    assert {r.carrier for r in got} == set(vals)
    for r in got:
        assert {r.p50, r.p90, r.p99} <= vals[r.carrier]
        assert r.p50 <= r.p90 <= r.p99


def test_two_leg_estimate_with_full_sample_is_exact_on_odd_rows(spark, odd):
    full = estimates.two_leg_avg_delay_estimate(spark, odd, fraction=1.0).first()
    exact = ontime_two_leg_avg_delay(spark, odd).first()
    assert full.est_n_itineraries == pytest.approx(exact.n_itineraries)
    if exact.n_itineraries:
        assert full.avg_delay == pytest.approx(exact.avg_delay)


def test_models_score_every_later_flight_once(spark, odd):
    rows = models.model_rows(spark, odd)
    later = {r.ingest_seq for r in rows.where(F.col("flight_date") >= models.SPLIT_DATE).select("ingest_seq").collect()}
    assert later

    probs = models.delay_classifier(spark, odd).collect()
    assert len(probs) == len(later) and {r.ingest_seq for r in probs} == later
    assert all(0.0 <= r.p_delayed <= 1.0 for r in probs)

    preds = models.delay_regression(spark, odd).collect()
    assert len(preds) == len(later) and {r.ingest_seq for r in preds} == later
    assert all(r.predicted_delay >= 0.0 for r in preds)


def test_drivers_on_odd_rows(spark, odd):
    rep = models.delay_drivers(spark, odd).collect()
    n_rows = models.model_rows(spark, odd).count()
    assert set(models.CATEGORICAL) | set(models.NUMERIC) <= {r.factor for r in rep}
    for r in rep:
        assert math.isclose(r.odds_ratio, math.exp(r.coefficient), rel_tol=1e-9)
        assert r.n_flights > 0 and 0.0 <= r.delay_rate <= 1.0
        if r.factor in models.NUMERIC:
            assert r.level == "per unit" and r.n_flights == n_rows
    levels = [(r.factor, r.level) for r in rep]
    assert len(levels) == len(set(levels))


def test_route_pagerank_matches_linear_solve(spark, odd):
    w = duck(odd).sql("SELECT origin, dest, count(*) FROM ontime WHERE origin IS NOT NULL AND dest IS NOT NULL "
                      "AND cancelled = 0 AND diverted = 0 GROUP BY ALL").fetchall()
    nodes = sorted({a for a, _, _ in w} | {b for _, b, _ in w})
    ix = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, c in w:
        m[ix[b], ix[a]] += c
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    got = {r.airport: r.rank for r in network.route_pagerank(spark, odd).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert got[x] == pytest.approx(exact[ix[x]], rel=1e-3)
