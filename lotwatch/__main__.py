"""Run one job from the command line, for schedulers and ``spark-submit``:

    python -m lotwatch soldout_detail /data/catalogue /data/out/soldout
    spark-submit --py-files lotwatch.zip lotwatch/__main__.py scheduled_alert_run
        /data/catalogue /data/alerts --run-time "2026-01-20 15:25:00"   (one line)

The job reads the catalogue tables under ``source_dir`` and its result is written as
Parquet to ``output`` (replacing it). ``scheduled_alert_run`` and
``source_snapshot_load`` take ``output`` as their output root instead and write their
own tables there. The session comes from the cluster's configuration; the shared
folder for checkpoints is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lotwatch import jobs

# Jobs that write a set of tables under an output root rather than returning one result.
ROOTED = {"scheduled_alert_run", "source_snapshot_load"}


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="Parquet folder for the result (or output root)")
    parser.add_argument("--run-time", help="local wall time of the run, yyyy-MM-dd HH:mm:ss")
    parser.add_argument("--land-sources", action="store_true",
                        help="scheduled_alert_run: land the sources first and read that copy")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lotwatch-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.run_time and "run_time" in inspect.signature(fn).parameters:
        kwargs["run_time"] = args.run_time
    if args.land_sources:
        kwargs["land_sources"] = True
    if args.job in ROOTED:
        kwargs["output_root"] = args.output
        fn(spark, args.source_dir, **kwargs).show(truncate=False)
    else:
        fn(spark, args.source_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
