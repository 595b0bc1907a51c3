"""A report written as Spark SQL with bound parameters returns the same rows as the
DataFrame plan, and a run time is bound as a value, never spliced into the text."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lotwatch import jobs, read_tables, resolve_params
from lotwatch.plans import pricing
from lotwatch.sources.sql import (PRICE_UPDATE_DETAIL_SPARK_SQL, SWITCHED_OFF_REPRICING_SQL,
                                  parameterized_report, run_args)
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_over_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_text_matches_dataframe_plan(spark, folder):
    t = read_tables(spark, data_dir(folder))
    p = resolve_params(t.run_log)
    got = parameterized_report(spark, PRICE_UPDATE_DETAIL_SPARK_SQL, run_args(p), tables=t)
    want = pricing.price_update_detail(t, p)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_markers_are_values_not_text(spark):
    # A made-up run time with a quote in it: bound as a value it is an invalid timestamp,
    # never part of the statement.
    out = parameterized_report(spark, "SELECT :last_run AS v", {"last_run": "x' OR '1'='1"})
    assert out.first().v == "x' OR '1'='1"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_switched_off_repricing(spark, folder):
    assert_same_rows(jobs.parameterized_report(spark, data_dir(folder)), duck_over_folder(data_dir(folder)),
                     SWITCHED_OFF_REPRICING_SQL)
    found = [{r.listing_id for r in jobs.parameterized_report(spark, data_dir(folder), lookback=hours).collect()}
             for hours in (0, 12, 48, 24 * 365)]
    assert all(a <= b for a, b in zip(found, found[1:])) and len(found[0]) < len(found[-1])


def test_own_text_takes_typed_values(spark):
    text = "SELECT typeof(:last_run) AS t, :last_run AS at, :lookback + 1 AS hours FROM place LIMIT 1"
    row = jobs.parameterized_report(spark, data_dir("sf0.001"), text, lookback=3).first()
    last_run = resolve_params(read_tables(spark, data_dir("sf0.001")).run_log).last_run
    assert (row.t, row.at, row.hours) == ("timestamp_ntz", dt.datetime.fromisoformat(last_run), 4)


@pytest.mark.parametrize("text", [
    "SELECT", "SELECT nothing FROM listing", "SELECT :unknown FROM listing", "SELECT * FROM no_such_table",
    "SELECT CAST(name AS INT) FROM listing WHERE name IS NOT NULL"])
def test_failing_reports_raise(spark, text):
    with pytest.raises(PySparkException):
        jobs.parameterized_report(spark, data_dir("sf0.001"), text).collect()
