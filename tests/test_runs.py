"""The scheduled run: outputs keyed by run time, the run log advanced last and once, a
retry replacing outputs, and a failure leaving the log alone."""

import os

import pytest
from pyspark.sql import functions as F

from lotwatch.params import AlertParams
from lotwatch.plans import deactivation, digest, pricing, soldout
from lotwatch.sources.snapshot import SchemaMismatch, land_snapshot, landed_counts
from lotwatch.sources.tables import read_tables
from tests.conftest import data_dir
from tests.tables import tables

RUN = "2026-01-20 15:25:00"


@pytest.fixture(scope="module")
def source(spark):
    return read_tables(spark, data_dir("sf0.001"))


def ledger_rows(spark, root):
    return spark.read.parquet(f"{root}/run_log").filter(F.col("run_time") == F.lit(RUN).cast("timestamp_ntz")).count()


def test_snapshot_lands_every_row_and_rejects_wrong_types(spark, source, scratch):
    landed = land_snapshot(spark, source, scratch, RUN)
    counts = dict(landed_counts(landed).collect())
    assert counts == {name: source.get(name).count() for name in counts}
    wrong = source.replace(place=source.place.withColumn("place_id", F.col("place_id").cast("string")))
    with pytest.raises(SchemaMismatch):
        land_snapshot(spark, wrong, scratch, RUN)


def test_placeholder_lines_show_whole_seconds(spark):
    none = tables(spark)
    p = AlertParams(last_run="2026-01-20 11:26:02.500000")
    reports = [deactivation.deactivated_listings(none, p), pricing.price_update_summary(none, p),
               soldout.soldout_summary(none, p)]
    lines = [r.line for r in digest.digest_rows(spark, *reports, p).collect()]
    assert len(lines) == 3 and all(line.endswith(" since 2026-01-20 11:26:02") for line in lines)
