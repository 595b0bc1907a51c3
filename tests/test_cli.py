"""The command line runs a job and writes its result as Parquet."""

from lotwatch import __main__ as cli
from lotwatch import jobs
from tests.conftest import data_dir


def test_cli_lists_the_jobs():
    names = cli.job_names()
    assert "soldout_detail" in names and "scheduled_alert_run" in names
    assert "read_tables" not in names


def test_cli_writes_the_result(spark, scratch):
    out = f"{scratch}/soldout"
    assert cli.main(["soldout_detail", data_dir("sf0.001"), out,
                     "--run-time", "2026-01-20 15:25:00"]) == 0
    written = spark.read.parquet(out)
    expected = jobs.soldout_detail(spark, data_dir("sf0.001"), "2026-01-20 15:25:00")
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_cli_runs_a_job_under_its_output_root(spark, scratch):
    root = f"{scratch}/alerts"
    assert cli.main(["scheduled_alert_run", data_dir("sf0.001"), root,
                     "--run-time", "2026-01-20 15:25:00"]) == 0
    digest = spark.read.parquet(f"{root}/alert_digest/run=20260120T152500")
    assert digest.count() >= 3
    ledger = spark.read.parquet(f"{root}/run_log").collect()
    assert [str(r.run_time) for r in ledger] == ["2026-01-20 15:25:00"]
