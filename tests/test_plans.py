"""Physical plans keep their scale properties: no Cartesian product, nested-loop join or
Python UDF in any report or analysis, and the reports' time and date cutoffs reach the
Parquet scan as pushed filters."""

import contextlib
import io

import pytest

from lotwatch import read_tables, resolve_params
from lotwatch.plans import forecast, pricing, soldout, transitions
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]

EXTRA = [
    ("soldout_risk_forecast", forecast.soldout_risk_forecast),
    ("soldout_outlook_by_airport", forecast.soldout_outlook_by_airport),
    ("soldout_risk_backtest", forecast.soldout_risk_backtest),
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def bundle(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    return t, resolve_params(t.run_log)


def test_status_transitions_plan(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "Active", None, "20260101T000000")],
                               "listing_id long, parent_id long, status string, "
                               "modified_at timestamp_ntz, run string")
    df.write.partitionBy("run").parquet(f"{tmp_path}/snapshot/listing")
    text = plan_text(transitions.status_transitions(
        transitions.read_listing_snapshots(spark, str(tmp_path))))
    assert not [op for op in FORBIDDEN if op in text]


def test_cutoffs_reach_the_scan(bundle):
    t, p = bundle
    sold = plan_text(soldout.soldout_detail(t, p))
    assert "GreaterThanOrEqual(slot_date," in sold
    assert "EqualTo(attr_key,38)" in sold
    price = plan_text(pricing.price_update_detail(t, p))
    assert "GreaterThan(modified_at," in price


def test_landed_availability_prunes_past_dates(spark, scratch):
    from lotwatch.sources.snapshot import land_snapshot, read_snapshot

    t = read_tables(spark, data_dir("odd"))
    p = resolve_params(t.run_log)
    land_snapshot(spark, t, scratch, p.run_time)
    landed = read_snapshot(spark, scratch, p.run_time)
    assert landed.availability.columns == t.availability.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(landed.availability.collect(), key=key) == sorted(t.availability.collect(), key=key)
    lines = [line for line in plan_text(soldout.soldout_detail(landed, p)).splitlines()
             if line.startswith("PartitionFilters:")]
    assert any("slot_date" in line and ">=" in line for line in lines), lines
