"""Listing history: hand-worked periods, the law that every snapshot can be read back from them,
and the reference SQL; status transitions over the same kept copies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch import jobs
from lotwatch.plans import history
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_over_folder, rows_of
from tests.tables import frame

RUNS = [f"2026-01-{d:02} 15:25:00" for d in range(10, 15)]
AT = [dt.datetime.fromisoformat(r) for r in RUNS]


def test_periods_worked_out_by_hand(spark):
    row = lambda i, run, status, parent=9, edited="2026-01-01 00:00:00", name="n": (
        i, RUNS[run], parent, name, status, 45, edited)
    snapshots = frame(spark, "listing_snapshot", [
        row(1, 0, "Active"), row(1, 1, "Active", edited="2026-01-11 00:00:00"),  # an edit alone is no change
        row(1, 2, "active"), row(1, 3, "Active"), row(1, 4, "Active"),           # a new spelling is one
        row(2, 0, None, None), row(2, 1, None, None), row(2, 3, None, None),     # misses a snapshot, then goes
        row(3, 4, "Draft", edited="2026-01-13 00:00:00"), row(3, 4, "Active"),   # the later edit counts
        row(4, 4, "A", name=None), row(4, 4, "B", name="a"), row(4, 4, "B", name=None), row(4, 4, "B", name="a"),
    ])
    assert rows_of(history.listing_history(snapshots)) == sorted([
        (1, AT[0], AT[2], 9, "n", "Active", 45), (1, AT[2], AT[3], 9, "n", "active", 45),
        (1, AT[3], None, 9, "n", "Active", 45),
        (2, AT[0], AT[2], None, "n", None, 45), (2, AT[3], AT[4], None, "n", None, 45),
        (3, AT[4], None, 9, "n", "Draft", 45), (4, AT[4], None, 9, "a", "B", 45)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_every_snapshot_back(spark, folder):
    snapshots = read_table(spark, data_dir(folder), "listing_snapshot")
    periods = jobs.listing_history(spark, data_dir(folder))
    assert_same_rows(periods, duck_over_folder(data_dir(folder)), history.LISTING_HISTORY_SQL)
    runs = snapshots.select("snapshot_at").distinct()
    holds = ((F.col("valid_from") <= F.col("snapshot_at"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("snapshot_at"))))
    columns = ["listing_id", "snapshot_at", *history.STATE]
    read_back = periods.join(F.broadcast(runs), holds).select(*columns)
    assert rows_of(read_back) == rows_of(history.one_state_per_snapshot(snapshots).select(*columns))


def test_transitions_over_kept_snapshots(spark):
    found = jobs.listing_status_transitions(spark, data_dir("sf0.001"))
    same = F.lower(F.rtrim("old_status")).eqNullSafe(F.lower(F.rtrim("new_status")))
    assert found.filter(F.col("change").isin("deactivated", "reactivated", "changed")).count() > 0
    assert found.filter(same & F.col("change").isin("deactivated", "reactivated", "changed")).count() == 0
    assert found.groupBy("listing_id", "to_snapshot").count().filter("count > 1").count() == 0


def test_no_snapshots_have_no_history(spark):
    assert history.listing_history(frame(spark, "listing_snapshot", [])).count() == 0
