"""Shared pieces of the DuckDB reference SQL kept beside each plan.

The reference SQL runs over the nine tables registered as views under their own names
and binds the default run time; it states what a plan returns, independently of Spark.
"""

from lotwatch.params import DEFAULT_RUN_TIME

# The run window: the watermark is the latest logged run before run_time. The
# deactivation cutoff is read as Los Angeles wall time and converted to UTC; the price
# cutoff is compared unconverted, as the alerts always have.
RUN_WINDOW = """
  params AS (
    SELECT TIMESTAMP '{run_time}' AS run_time,
           coalesce((SELECT max(run_time) FROM run_log
                     WHERE run_time < TIMESTAMP '{run_time}'), TIMESTAMP '{run_time}') AS last_run),
  cut AS (
    SELECT ((last_run - INTERVAL 2 HOUR) AT TIME ZONE 'America/Los_Angeles')
             AT TIME ZONE 'UTC' AS deact_cutoff,
           last_run - INTERVAL 12 HOUR AS price_cutoff,
           ((last_run - INTERVAL 12 HOUR) AT TIME ZONE 'America/Los_Angeles')
             AT TIME ZONE 'UTC' AS price_cutoff_utc,
           last_run, run_time, CAST(run_time AS DATE) AS today FROM params)"""


def bind_run(sql: str, run_time: str = DEFAULT_RUN_TIME) -> str:
    return sql.replace("{run_time}", run_time)


def with_run_window(body: str, *ctes: str) -> str:
    """``WITH params, cut[, ctes...] body`` bound to the default run time."""
    parts = [RUN_WINDOW] + [f"\n  {c}" for c in ctes]
    return bind_run("WITH" + ",".join(parts) + "\n" + body)
