"""Approximate queries stay within their stated error bounds of the exact answers,
computed here by brute force over the same tables."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwatch import read_tables, resolve_params
from lotwatch.plans import pricing, soldout
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bundle(request, spark):
    t = read_tables(spark, data_dir(request.param))
    return t, resolve_params(t.run_log)


def test_distinct_children_within_five_percent(bundle):
    t, p = bundle
    exact = {r.place_id: r.children for r in pricing.updated_children_by_airport(t, p).collect()}
    approx = {r.place_id: r.children_approx
              for r in pricing.approx_updated_children_by_airport(t, p).collect()}
    assert set(approx) == set(exact)
    for place, n in exact.items():
        assert abs(approx[place] - n) <= 0.05 * n, place


def test_quantiles_fall_within_one_percent_of_rank(bundle):
    t, p = bundle
    rows = (soldout.coming_utilization(t, p).join(soldout.distinct_airports(t), "parent_id")
            .select("place_id", "booked", "capacity").collect())
    values = defaultdict(list)
    for r in rows:
        known = r.booked is not None and r.capacity is not None
        full = max(r.booked, r.capacity) if known else 0
        values[r.place_id].append(100 * r.booked / full if full else 0.0)
    out = {r.place_id: r for r in soldout.approx_utilization_quantiles(t, p).collect()}
    assert set(out) == set(values)
    for place, vs in values.items():
        vs.sort()
        n = len(vs)
        assert out[place].child_days == n
        for q, got in ((0.5, out[place].p50), (0.9, out[place].p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (place, q, got)
            target = q * n
            best = min(abs(rank - target) for rank in ranks)
            assert best <= max(0.01 * n, 1), (place, q, got, best, n)


def test_heavy_repricers_meet_their_bounds(bundle):
    t, p = bundle
    changes = pricing.distinct_changes(t.schedule_price)
    n_total = changes.count()
    counts = {r.schedule_id: r.n for r in changes.groupBy("schedule_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    out = {r.schedule_id: r.changes_approx for r in pricing.approx_heavy_repricers(t).collect()}
    must = {s for s, n in counts.items() if n >= 0.01 * n_total}
    assert must <= set(out)
    for s, approx in out.items():
        assert counts[s] >= 0.009 * n_total, s
        assert math.fabs(approx - counts[s]) <= 0.001 * n_total, s
