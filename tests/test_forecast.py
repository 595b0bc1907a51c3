"""Sold-out risk: the scores equal a brute-force count over the history, the child-days
follow the sold-out reports' rules, and on held-out past days the per-child model beats
predicting the all-children rate."""

import random

import pytest
from pyspark.sql import functions as F

from lotwatch import read_tables, resolve_params
from lotwatch.params import AlertParams
from lotwatch.plans import forecast
from tests.conftest import data_dir
from tests.tables import tables


def brute_force_risk(history, child, bucket, prior_days):
    reached = [s for c, b, s in history if c == child and b >= bucket]
    everyone = [s for c, b, s in history if b >= bucket]
    prior = sum(everyone) / len(everyone) if everyone else 0.0
    return len(reached), sum(reached), (sum(reached) + prior_days * prior) / (len(reached) + prior_days)


def test_scores_match_brute_force(spark):
    rng = random.Random(7)
    history = [(rng.randint(1, 6), rng.randint(0, 10), False) for _ in range(300)]
    history = [(c, b, b >= 9 and rng.random() < 0.8) for c, b, _ in history]
    history += [(7, 10, True)] * 3  # a child that only ever sold out
    days = [(c, b) for c in range(1, 9) for b in range(0, 11)]
    h = spark.createDataFrame(history, "child_id long, bucket int, sold boolean")
    d = spark.createDataFrame(days, "child_id long, bucket int")
    got = {(r.child_id, r.bucket): (r.history_reached, r.history_soldout, r.risk)
           for r in forecast.score(d, h, prior_days=5.0).collect()}
    assert len(got) == len(days)
    for c, b in days:
        reached, sold, risk = brute_force_risk(history, c, b, 5.0)
        assert got[(c, b)][:2] == (reached, sold), (c, b)
        assert got[(c, b)][2] == pytest.approx(risk), (c, b)


def test_child_days_follow_the_report_rules(spark):
    t = tables(
        spark,
        listing=[(1, None, "P", "Active", 45, "2026-01-01 00:00:00"),
                 (2, None, "Q", "in-active", 45, "2026-01-01 00:00:00"),
                 (11, 1, "yes-mode", "Active", 45, None),
                 (12, 1, "mixed-mode", "Active", 45, None),
                 (13, 1, "no attribute", "Active", 45, None),
                 (21, 2, "inactive parent", "Active", 45, None)],
        listing_attr=[(11, 38, "YES "), (12, 38, "yes"), (12, 38, "No"), (21, 38, "No")],
        schedule=[(101, 11, None, None), (102, 12, None, None), (103, 13, None, None),
                  (201, 21, None, None)],
        availability=[(101, "2026-01-10", "08:00:00", 10, 2, 8),
                      (101, "2026-01-10", "09:00:00", 10, 9, 1),
                      (101, "2026-01-10", "23:59:00", 10, 10, 0),
                      (102, "2026-01-10", "08:00:00", 10, 2, 8),
                      (102, "2026-01-10", "09:00:00", 10, 9, 1),
                      (102, "2026-01-11", "09:00:00", 1, 1, 0),
                      (102, "2026-01-12", "09:00:00", 0, 3, 0),
                      (103, "2026-01-10", "09:00:00", 10, 10, 0),
                      (201, "2026-01-10", "09:00:00", 10, 10, 0)],
    )
    p = AlertParams(run_time="2026-01-20 15:25:00", last_run="2026-01-20 11:25:00")
    rows = sorted((r.child_id, str(r.slot_date), r.booked, r.bucket, r.sold)
                  for r in forecast.child_days(t, p).collect())
    assert rows == [
        (11, "2026-01-10", 2, 2, False),   # all flags yes: the emptiest slot
        (12, "2026-01-10", 9, 9, True),    # conflicting flags: the fullest slot
        (12, "2026-01-12", 3, 10, True),   # overbooked at capacity 0 reads 100%
    ]


@pytest.fixture(scope="module")
def sf001(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    return t, resolve_params(t.run_log)


def test_held_out_days_beat_the_all_children_rate(sf001):
    t, p = sf001
    r = forecast.soldout_risk_backtest(t, p).first()
    assert r.days > 1000
    assert r.brier < r.baseline_brier
    assert r.accuracy >= r.baseline_accuracy


def test_forecast_covers_every_coming_unsold_day(sf001):
    t, p = sf001
    out = forecast.soldout_risk_forecast(t, p)
    coming = forecast.child_days(t, p, start=p.today_date).filter(~F.col("sold"))
    assert out.count() == coming.count()
    bad = out.filter((F.col("risk") < 0) | (F.col("risk") > 1) | (F.col("lead_days") < 0)
                     | (F.col("utilization") >= p.threshold_pct))
    assert bad.count() == 0


def test_outlook_adds_up_the_forecast_per_airport(sf001):
    t, p = sf001
    from collections import defaultdict
    from lotwatch.plans.soldout import distinct_airports

    places = defaultdict(set)
    for r in distinct_airports(t).collect():
        places[r.parent_id].add(r.place_id)
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for r in forecast.child_days(t, p, start=p.today_date).filter(F.col("sold")).collect():
        for place in places[r.parent_id]:
            w = want[(place, r.slot_date)]
            w[0] += 1
            w[1] += 1
            w[3] += 1.0
    for r in forecast.soldout_risk_forecast(t, p).collect():
        for place in places[r.parent_id]:
            w = want[(place, r.slot_date)]
            w[0] += 1
            w[2] += int(r.at_risk)
            w[3] += r.risk
    got = {(r.place_id, r.slot_date): r for r in forecast.soldout_outlook_by_airport(t, p).collect()}
    assert set(got) == set(want)
    for key, (children, sold, at_risk, expected) in want.items():
        r = got[key]
        assert (r.children, r.soldout_children, r.at_risk_children) == (children, sold, at_risk)
        assert r.expected_soldout == pytest.approx(expected)
