"""Reports written as Spark SQL text with named parameter markers.

The watermark and lookback are bound as typed parameters (``:last_run``), never pasted
into the text, so a run time cannot change the statement. The nine tables are visible
to the statement as temporary views under their own names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.params import AlertParams
from lotwatch.sources.tables import TABLE_NAMES, Tables

# The price update detail as Spark SQL: every scheduled price touched after
# last_run - lookback, beside the base price and the parent's airports.
PRICE_UPDATE_DETAIL_SPARK_SQL = """
SELECT pl.place_code, pl.place_name, c.listing_id AS child_id,
       concat(p.name, ' -  ', c.name) AS label, s.starts_at, s.ends_at, lp.base_price,
       sp.price AS new_price, convert_timezone('UTC', :local_tz, sp.modified_at) AS updated_at
FROM schedule_price sp
JOIN schedule s ON s.schedule_id = sp.schedule_id
JOIN listing c ON c.listing_id = s.listing_id
JOIN listing p ON p.listing_id = c.parent_id
JOIN listing_price lp ON lp.listing_id = c.listing_id
JOIN listing_place b ON b.listing_id = p.listing_id
JOIN place pl ON pl.place_id = b.place_id
WHERE sp.modified_at > CAST(:last_run AS TIMESTAMP_NTZ) - make_dt_interval(0, :lookback_hours)
ORDER BY pl.place_code NULLS FIRST
"""

# Price changes on listings that are switched off, which nobody can book at the new price.
SWITCHED_OFF_REPRICING = """
SELECT l.listing_id, l.status, count(DISTINCT struct(sp.schedule_id, sp.price, sp.modified_at)) AS changes,
       max(sp.modified_at) AS last_change
FROM schedule_price sp
JOIN schedule s ON s.schedule_id = sp.schedule_id
JOIN listing l ON l.listing_id = s.listing_id
WHERE lower(rtrim(l.status)) = 'in-active'
  AND sp.modified_at > :last_run - make_dt_interval(0, :lookback)
GROUP BY l.listing_id, l.status
"""

# The same report in DuckDB SQL, bound to the default run.
SWITCHED_OFF_REPRICING_SQL = """
WITH cut AS (SELECT max(run_time) - INTERVAL 12 HOUR AS t FROM run_log
             WHERE run_time < TIMESTAMP '2026-01-20 15:25:00'),
  changes AS (SELECT DISTINCT sp.* FROM schedule_price sp, cut WHERE sp.modified_at > cut.t)
SELECT l.listing_id, l.status, count(DISTINCT (c.schedule_id, c.price, c.modified_at)) AS changes,
       max(c.modified_at) AS last_change
FROM listing l JOIN schedule s ON s.listing_id = l.listing_id
JOIN changes c ON c.schedule_id = s.schedule_id
WHERE lower(rtrim(l.status)) = 'in-active'
GROUP BY l.listing_id, l.status"""


def register_views(t: Tables) -> None:
    """Expose the bundle's tables as temporary views named after the tables."""
    for name in TABLE_NAMES:
        t.get(name).createOrReplaceTempView(name)


def run_args(p: AlertParams) -> dict:
    """The run's parameters as values for named markers."""
    return {"last_run": p.last_run, "run_time": p.run_time, "today": p.today_date,
            "local_tz": p.local_tz, "lookback_hours": p.price_lookback_hours,
            "inactive_lookback_hours": p.inactive_lookback_hours}


def parameterized_report(spark: SparkSession, sql: str, args: dict,
                         tables: Tables | None = None) -> DataFrame:
    """Run ``sql`` with its named markers bound to ``args``; given ``tables``, register
    them as views first. Markers not used by the statement are dropped from ``args``."""
    if tables is not None:
        register_views(tables)
    used = {k: v for k, v in args.items() if f":{k}" in sql}
    return spark.sql(sql, args=used)


def run_report(spark: SparkSession, t: Tables, report: str, p: AlertParams, lookback: int) -> DataFrame:
    """An analyst's ``report`` text over the tables. It may refer to ``:last_run``, a zone-less
    timestamp, and ``:lookback``, whole hours. Both are bound as typed values, so neither can change
    the statement. A text that does not parse, names an unknown column or marker, or fails while it
    runs raises; it never passes for a report without rows."""
    last_run = F.expr(f"TIMESTAMP_NTZ '{dt.datetime.fromisoformat(p.last_run)}'")
    return parameterized_report(spark, report, {"last_run": last_run, "lookback": int(lookback)}, t)
