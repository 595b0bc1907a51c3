"""Run parameters of the alert reports.

Times are zone-less wall times held as strings and cast to ``timestamp_ntz`` inside
Spark, so results never depend on the session time zone. ``run_time`` and ``last_run``
are local wall times of the alert job; ``modified_at`` columns of the catalogue are UTC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RUN_TIME = "2026-01-20 15:25:00"


def ts_lit(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


@dataclass(frozen=True)
class AlertParams:
    """Everything a report needs besides the tables.

    ``last_run`` is the watermark: the previous successful run, or ``run_time`` itself on
    the first run. ``today`` drives the sold-out reports and defaults to the date of
    ``run_time``.
    """

    run_time: str = DEFAULT_RUN_TIME
    last_run: str = DEFAULT_RUN_TIME
    today: str | None = None
    local_tz: str = "America/Los_Angeles"
    price_lookback_hours: int = 12
    inactive_lookback_hours: int = 2
    service_id: int = 45
    mode_attr_key: int = 38
    excluded_slot_end: str = "23:59:00"
    excluded_capacity: int = 1
    threshold_pct: int = 90
    horizon_days: int = 10
    inactive_status: str = "in-active"
    active_status: str = "active"
    yes_flag: str = "yes"

    @property
    def today_date(self) -> str:
        return self.today or self.run_time[:10]

    def with_run(self, run_time: str, last_run: str) -> "AlertParams":
        return replace(self, run_time=run_time, last_run=last_run, today=None)


def _as_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)


def last_run_before(run_log: DataFrame, run_time: str) -> DataFrame:
    """One-row DataFrame ``(last_run)``: the latest logged run strictly before
    ``run_time``, or ``run_time`` when the log holds none."""
    rt = ts_lit(run_time)
    return (run_log.filter(F.col("run_time") < rt)
            .agg(F.coalesce(F.max("run_time"), rt).alias("last_run")))


def resolve_params(run_log: DataFrame, run_time: str = DEFAULT_RUN_TIME,
                   base: AlertParams | None = None, **overrides) -> AlertParams:
    """Resolve the watermark once per run.

    The run log holds one row per run, so this is a single scalar aggregate; fixing it
    as a literal lets every time cutoff reach the Parquet scan as a pushed filter.
    """
    run_time = _as_text(run_time)
    row = last_run_before(run_log, run_time).first()
    last_run = _as_text(row["last_run"])
    params = base or AlertParams()
    return replace(params, run_time=run_time, last_run=last_run, **overrides)
