"""Sold-out reports: child-days at least 90% used, and the analyses built on the daily
roll-up of slot availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import (ascii_label, is_status, listing_label, pick_by_flag,
                                utilization_denominator, utilization_pct)
from lotwatch.operators.aggregates import (merge_slot_extremes, one_row_per_key,
                                           ordered_distinct_list, slot_extremes)
from lotwatch.operators.filters import date_horizon, exclude_value, utilization_threshold
from lotwatch.operators.joins import (attribute_lookup_join, bounded_broadcast, deal_rows,
                                      place_bridge_join, rollup_enrich_join,
                                      schedule_availability_join)
from lotwatch.operators.ordering import sort_report
from lotwatch.params import AlertParams, date_lit
from lotwatch.sources.tables import Tables

DETAIL_COLUMNS = ["place_code", "place_name", "parent_id", "child_id", "label", "capacity",
                  "booked", "available", "soldout_date", "utilization"]
SUMMARY_COLUMNS = ["place_code", "place_name", "parent_id", "child_id", "label",
                   "soldout_dates"]


def bookable_slots(availability: DataFrame, p: AlertParams | None = None,
                   today: str | None = None, days: int | None = None) -> DataFrame:
    """Slots that count: dated, not the whole-day ``23:59:00`` slot (NULL ends drop),
    optionally restricted to ``today`` .. ``today + days``. The date range reaches the
    Parquet scan as a pushed filter."""
    excluded = p.excluded_slot_end if p else "23:59:00"
    slots = exclude_value(availability.filter(F.col("slot_date").isNotNull()), "slot_end", excluded)
    if today is not None:
        slots = date_horizon(slots, "slot_date", today, days)
    return slots


def daily_availability(t: Tables, p: AlertParams | None = None, today: str | None = None,
                       days: int | None = None) -> DataFrame:
    """One row per child listing and date across all its schedules: max capacity, max
    and min booked, max and min available (NULLs skipped) and the slot row count.

    Slots are reduced per schedule and date first, with map-side partial aggregation,
    so a sensor-fed schedule with thousands of rows a day reaches the schedule join as
    one row per day; the second level merges the schedules of each listing."""
    slots = bookable_slots(t.availability, p, today, days)
    per_schedule = slot_extremes(slots, ["schedule_id", "slot_date"], count_rows=True)
    owned = schedule_availability_join(per_schedule, t.schedule)
    return merge_slot_extremes(owned, ["listing_id", "slot_date"], count_rows=True)


def soldout_children(t: Tables, p: AlertParams) -> DataFrame:
    """The dimension the sold-out reports join to: each child of an ``active`` parent,
    per booking-mode attribute row and per airport of the parent (fan-out kept)."""
    children = t.listing.select(F.col("listing_id").alias("child_id"), "parent_id",
                                F.col("name").alias("c_name"))
    parents = (t.listing.filter(is_status("status", p.active_status))
               .select(F.col("listing_id").alias("parent_id"), F.col("name").alias("p_name")))
    pairs = children.join(parents, "parent_id", "inner")
    flagged = attribute_lookup_join(pairs, t.listing_attr, p.mode_attr_key, on="child_id",
                                    value_name="mode_flag")
    located = place_bridge_join(flagged, t.listing_place, t.place, key="parent_id")
    return located.select("place_id", "place_code", "place_name", "parent_id", "child_id",
                          listing_label("p_name", "c_name").alias("label"), "mode_flag")


def soldout_rows(t: Tables, p: AlertParams, days: int | None = None) -> DataFrame:
    """Sold-out child-days from ``today`` (to ``today + days`` when given), with the
    airport id kept; the shared body of the detail, summary and per-airport counts."""
    return soldout_from_daily(daily_availability(t, p, today=p.today_date, days=days), t, p)


def soldout_from_daily(daily: DataFrame, t: Tables, p: AlertParams,
                       children: DataFrame | None = None) -> DataFrame:
    """The sold-out rows of already rolled-up child-days (``daily_availability`` rows).
    ``children`` is :func:`soldout_children`, when the caller holds it already."""
    dims = children if children is not None else soldout_children(t, p)
    rows = rollup_enrich_join(daily, dims, "listing_id", "child_id")
    yes = is_status("mode_flag", p.yes_flag)
    rows = rows.select("place_id", "place_code", "place_name", "parent_id", "child_id", "label",
                       "capacity",
                       pick_by_flag(yes, "min_booked", "max_booked").alias("booked"),
                       pick_by_flag(yes, "max_available", "min_available").alias("available"),
                       F.col("slot_date").alias("soldout_date"))
    rows = exclude_value(rows, "capacity", p.excluded_capacity)
    rows = utilization_threshold(rows, "booked", "capacity", p.threshold_pct)
    return rows.withColumn("utilization", utilization_pct("booked", "capacity"))


def soldout_detail(t: Tables, p: AlertParams) -> DataFrame:
    """Child-days from today on at least 90% used, with the parent's airports, ordered by
    airport code, parent and date."""
    return sort_report(soldout_rows(t, p).select(*DETAIL_COLUMNS),
                       "place_code", "parent_id", "soldout_date", "child_id", "place_name")


def summary_from_rows(rows: DataFrame, p: AlertParams) -> DataFrame:
    """One row per parent with its distinct sold-out dates in the horizon, from detail
    rows (computed here or persisted earlier in the run)."""
    start = date_lit(p.today_date)
    in_horizon = rows.filter(F.col("soldout_date").between(start, F.date_add(start, p.horizon_days)))
    labelled = in_horizon.withColumn("label", ascii_label("label"))
    out = one_row_per_key(
        labelled, ["parent_id"], ["place_code", "place_name", "child_id", "label"],
        [ordered_distinct_list(F.date_format("soldout_date", "yyyy-MM-dd")).alias("soldout_dates")])
    return sort_report(out.select(*SUMMARY_COLUMNS), "place_code", "parent_id")


def soldout_summary(t: Tables, p: AlertParams) -> DataFrame:
    """One row per parent with its sold-out dates over the next ten days."""
    return summary_from_rows(soldout_rows(t, p, days=p.horizon_days), p)


def soldout_summary_by_child(t: Tables, p: AlertParams) -> DataFrame:
    """The ten-day summary at child grain: no child's dates merge into another's."""
    rows = soldout_rows(t, p, days=p.horizon_days)
    out = one_row_per_key(
        rows, ["parent_id", "child_id"], ["place_code", "place_name"],
        [F.first(ascii_label("label")).alias("label"),
         ordered_distinct_list(F.date_format("soldout_date", "yyyy-MM-dd")).alias("soldout_dates")])
    return sort_report(out.select(*SUMMARY_COLUMNS), "place_code", "parent_id", "child_id")


def soldout_by_airport_day(t: Tables, p: AlertParams) -> DataFrame:
    """Distinct sold-out children and parents per airport and coming date."""
    return (soldout_rows(t, p).groupBy("place_id", "soldout_date")
            .agg(F.countDistinct("child_id").alias("children"),
                 F.countDistinct("parent_id").alias("parents")))


def soldout_days(t: Tables, p: AlertParams) -> DataFrame:
    """``(child_id, parent_id, soldout_date)``: each child-day with any sold-out row."""
    return soldout_rows(t, p).select("child_id", "parent_id", "soldout_date").distinct()


def soldout_streaks(t: Tables, p: AlertParams) -> DataFrame:
    """Maximal runs of consecutive sold-out dates per child (gaps and islands). A child's
    window holds at most one row per calendar date, so it stays small."""
    days = soldout_days(t, p)
    w = Window.partitionBy("child_id").orderBy("soldout_date")
    islands = days.withColumn("__island", F.date_sub("soldout_date", F.row_number().over(w)))
    runs = (islands.groupBy("child_id", "__island")
            .agg(F.min("soldout_date").alias("first_date"), F.max("soldout_date").alias("last_date"),
                 F.first("parent_id").alias("parent_id")))
    return runs.select("child_id", "first_date", "parent_id", "last_date",
                       (F.datediff("last_date", "first_date") + 1).alias("days"))


def _children_with_parent(t: Tables) -> DataFrame:
    """``(listing_id, parent_id)`` of listings whose parent exists."""
    return (t.listing.select("listing_id", "parent_id")
            .join(t.listing.select(F.col("listing_id").alias("parent_id")), "parent_id", "left_semi"))


def coming_utilization(t: Tables, p: AlertParams) -> DataFrame:
    """Coming child-days of children with an existing parent, at the fullest slot:
    ``(listing_id, parent_id, slot_date, booked, capacity, utilization)``."""
    daily = daily_availability(t, p, today=p.today_date).join(_children_with_parent(t), "listing_id")
    return daily.select("listing_id", "parent_id", "slot_date", "capacity",
                        F.col("max_booked").alias("booked"),
                        utilization_pct("max_booked", "capacity").alias("utilization"))


def utilization_histogram(t: Tables, p: AlertParams) -> DataFrame:
    """Coming child-days per ten-point utilization bucket (100% is bucket 10). The bucket
    is ``floor(10 * booked / d)``, computed exactly in decimals."""
    rows = coming_utilization(t, p)
    d = utilization_denominator("booked", "capacity")
    tenths = F.try_divide(F.col("booked").cast("decimal(20,0)") * F.lit(10), d.cast("decimal(20,0)"))
    bucket = F.coalesce(F.floor(tenths), F.lit(0)).cast("int")
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("child_days"))


def distinct_airports(t: Tables) -> DataFrame:
    """``(parent_id, place_id)``: each parent's distinct existing airports."""
    places = bounded_broadcast(t.place.select("place_id"))
    return (t.listing_place.select(F.col("listing_id").alias("parent_id"), "place_id").distinct()
            .join(places, "place_id", "inner"))


def approx_utilization_quantiles(t: Tables, p: AlertParams, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of coming child-day utilization per airport
    (relative rank error ``1 / accuracy``), with the exact count of values."""
    rows = coming_utilization(t, p).join(distinct_airports(t), "parent_id")
    exact = F.try_divide(F.col("booked") * F.lit(100.0), utilization_denominator("booked", "capacity"))
    q = F.percentile_approx(F.coalesce(exact, F.lit(0.0)), [0.5, 0.9], accuracy)
    out = rows.groupBy("place_id").agg(F.count(F.lit(1)).alias("child_days"), q.alias("__q"))
    return out.select("place_id", "child_days", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"))


def airport_capacity_by_date(t: Tables, p: AlertParams) -> DataFrame:
    """Total capacity and bookings of all children per airport and coming date."""
    daily = daily_availability(t, p, today=p.today_date).join(_children_with_parent(t), "listing_id")
    rows = daily.join(distinct_airports(t), "parent_id")
    return (rows.groupBy("place_id", "slot_date")
            .agg(F.count(F.lit(1)).alias("children"), F.sum("capacity").alias("capacity"),
                 F.sum("max_booked").alias("booked")))


def is_soldout(booked: str, capacity: str, p: AlertParams) -> Column:
    """Whether a child-day is used up to the threshold: false for the excluded capacity and where either
    count is NULL or there is nothing to book."""
    full = utilization_denominator(booked, capacity).cast("long")
    return F.coalesce((F.col(capacity) != p.excluded_capacity) & (full > 0)
                      & (F.col(booked).cast("long") * 100 >= full * p.threshold_pct), F.lit(False))


def parent_soldout_share(t: Tables, p: AlertParams) -> DataFrame:
    """Share of an active parent's children sold out on each coming date."""
    parents = (t.listing.filter(is_status("status", p.active_status))
               .select(F.col("listing_id").alias("parent_id")))
    daily = (daily_availability(t, p, today=p.today_date)
             .join(t.listing.select("listing_id", "parent_id"), "listing_id")
             .join(parents, "parent_id", "left_semi"))
    # A child is sold out if any of its booking-mode rows makes it so, and only with an airport.
    yes = F.coalesce(is_status("mode_flag", p.yes_flag), F.lit(False))
    modes = (soldout_children(t, p).groupBy(F.col("child_id").alias("listing_id"))
             .agg(F.some(yes).alias("some_yes"), F.some(~yes).alias("some_other")))
    sold = ((F.col("some_yes") & is_soldout("min_booked", "capacity", p))
            | (F.col("some_other") & is_soldout("max_booked", "capacity", p)))
    rows = daily.join(modes, "listing_id", "left").withColumn("__sold", F.when(sold, 1))
    out = (rows.groupBy("parent_id", "slot_date")
           .agg(F.count(F.lit(1)).alias("children"),
                F.count("__sold").alias("soldout")))
    return out.withColumn("share", F.col("soldout").cast("double") / F.col("children").cast("double"))


def children_without_availability(t: Tables, p: AlertParams) -> DataFrame:
    """Live parking children (service 45, child and parent ``active``) with no bookable
    slot from today through today + 10 days; slots with NULL counts still count."""
    children = t.listing.filter(is_status("status", p.active_status)
                                & (F.col("service_id") == F.lit(p.service_id)))
    parents = (t.listing.filter(is_status("status", p.active_status))
               .select(F.col("listing_id").alias("parent_id")))
    candidates = (children.select(F.col("listing_id").alias("child_id"), "parent_id")
                  .join(parents, "parent_id", "left_semi"))
    slots = bookable_slots(t.availability, p, p.today_date, p.horizon_days).select("schedule_id").distinct()
    offered = (t.schedule.join(slots, "schedule_id", "left_semi")
               .select(F.col("listing_id").alias("child_id")))
    return candidates.join(offered, "child_id", "left_anti").select("child_id", "parent_id")


def daily_capacity_conflicts(t: Tables, p: AlertParams | None = None) -> DataFrame:
    """Child-days whose slots or schedules disagree on capacity."""
    slots = bookable_slots(t.availability, p)
    per_schedule = (slots.groupBy("schedule_id", "slot_date")
                    .agg(F.min("capacity").alias("min_capacity"),
                         F.max("capacity").alias("max_capacity")))
    per_schedule = deal_rows(per_schedule, t.availability, "schedule_id")
    owned = schedule_availability_join(per_schedule, t.schedule)
    out = (owned.groupBy("listing_id", "slot_date")
           .agg(F.min("min_capacity").alias("min_capacity"),
                F.max("max_capacity").alias("max_capacity"),
                F.count(F.lit(1)).alias("schedules")))
    return out.filter(F.col("min_capacity") < F.col("max_capacity"))


# DuckDB reference SQL, bound to today 2026-01-20.
_DAILY_SQL = """daily AS (
    SELECT s.listing_id, a.slot_date, max(a.capacity) AS capacity, max(a.booked) AS max_booked,
           min(a.booked) AS min_booked, max(a.available) AS max_available,
           min(a.available) AS min_available, count(*) AS slot_rows
    FROM availability a JOIN schedule s ON s.schedule_id = a.schedule_id
    WHERE a.slot_end <> '23:59:00' AND a.slot_date IS NOT NULL AND s.listing_id IS NOT NULL
    GROUP BY s.listing_id, a.slot_date)"""

_ROWS_SQL = """rows AS (
    SELECT pl.place_id, pl.place_code, pl.place_name, p.listing_id AS parent_id,
           c.listing_id AS child_id, p.name || ' -  ' || c.name AS label, d.capacity,
           CASE WHEN lower(rtrim(la.attr_value)) = 'yes' THEN d.min_booked ELSE d.max_booked END
             AS booked,
           CASE WHEN lower(rtrim(la.attr_value)) = 'yes' THEN d.max_available
                ELSE d.min_available END AS available,
           d.slot_date AS soldout_date
    FROM daily d JOIN listing c ON c.listing_id = d.listing_id
    JOIN listing p ON p.listing_id = c.parent_id
    JOIN listing_attr la ON la.listing_id = c.listing_id AND la.attr_key = 38
    JOIN listing_place b ON b.listing_id = p.listing_id
    JOIN place pl ON pl.place_id = b.place_id
    WHERE lower(rtrim(p.status)) = 'active' AND d.slot_date >= DATE '2026-01-20'),
  denominated AS (
    SELECT *, CAST(CASE WHEN capacity < booked THEN booked ELSE capacity END AS BIGINT) AS d
    FROM rows),
  sold AS (
    SELECT place_id, place_code, place_name, parent_id, child_id, label, capacity, booked,
           available, soldout_date,
           CAST(CAST((2000000 * CAST(booked AS BIGINT) + d) // (2 * d) AS DECIMAL(18,0))
                * 0.0001 AS DECIMAL(9,4)) AS utilization
    FROM denominated
    WHERE capacity <> 1 AND d > 0 AND 100 * CAST(booked AS BIGINT) >= 90 * d)"""

_ASCII = "regexp_replace({0}, '[^\\x00-\\x7F]', '?', 'g')"

DAILY_AVAILABILITY_SQL = f"WITH {_DAILY_SQL}\nSELECT * FROM daily"

SOLDOUT_DETAIL_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL}
SELECT place_code, place_name, parent_id, child_id, label, capacity, booked, available,
       soldout_date, utilization
FROM sold ORDER BY place_code, parent_id, soldout_date"""

SOLDOUT_SUMMARY_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL},
  horizon AS (SELECT *, {_ASCII.format('label')} AS ascii FROM sold
              WHERE soldout_date <= DATE '2026-01-20' + INTERVAL 10 DAY),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY place_code NULLS FIRST,
                 place_name NULLS FIRST, child_id NULLS FIRST, ascii NULLS FIRST) AS rn FROM horizon),
  dates AS (SELECT parent_id, string_agg(DISTINCT strftime(soldout_date, '%Y-%m-%d'), ', '
                 ORDER BY strftime(soldout_date, '%Y-%m-%d')) AS soldout_dates
            FROM horizon GROUP BY parent_id)
SELECT r.place_code, r.place_name, r.parent_id, r.child_id, r.ascii AS label, d.soldout_dates
FROM ranked r JOIN dates d ON d.parent_id = r.parent_id WHERE r.rn = 1
ORDER BY r.place_code, r.parent_id"""

SOLDOUT_SUMMARY_BY_CHILD_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL},
  horizon AS (SELECT * FROM sold WHERE soldout_date <= DATE '2026-01-20' + INTERVAL 10 DAY),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY parent_id, child_id
                 ORDER BY place_code NULLS FIRST, place_name NULLS FIRST) AS rn FROM horizon),
  dates AS (SELECT parent_id, child_id, string_agg(DISTINCT strftime(soldout_date, '%Y-%m-%d'),
                 ', ' ORDER BY strftime(soldout_date, '%Y-%m-%d')) AS soldout_dates
            FROM horizon GROUP BY parent_id, child_id)
SELECT r.place_code, r.place_name, r.parent_id, r.child_id, {_ASCII.format('r.label')} AS label,
       d.soldout_dates
FROM ranked r JOIN dates d ON d.parent_id = r.parent_id AND d.child_id = r.child_id
WHERE r.rn = 1 ORDER BY r.place_code, r.parent_id, r.child_id"""

SOLDOUT_BY_AIRPORT_DAY_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL}
SELECT place_id, soldout_date, count(DISTINCT child_id) AS children,
       count(DISTINCT parent_id) AS parents
FROM sold GROUP BY place_id, soldout_date"""

SOLDOUT_STREAKS_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL},
  days AS (SELECT DISTINCT child_id, parent_id, soldout_date FROM sold),
  islands AS (SELECT *, soldout_date - CAST(row_number() OVER (PARTITION BY child_id
                  ORDER BY soldout_date) AS INTEGER) AS island FROM days)
SELECT child_id, min(soldout_date) AS first_date, any_value(parent_id) AS parent_id,
       max(soldout_date) AS last_date,
       CAST(date_diff('day', min(soldout_date), max(soldout_date)) + 1 AS INTEGER) AS days
FROM islands GROUP BY child_id, island"""

_COMING_SQL = """coming AS (
    SELECT d.*, c.parent_id, d.max_booked AS booked,
           CAST(CASE WHEN d.capacity < d.max_booked THEN d.max_booked ELSE d.capacity END
                AS BIGINT) AS den
    FROM daily d JOIN listing c ON c.listing_id = d.listing_id
    WHERE d.slot_date >= DATE '2026-01-20'
      AND EXISTS (SELECT 1 FROM listing p WHERE p.listing_id = c.parent_id))"""

UTILIZATION_HISTOGRAM_SQL = f"""WITH {_DAILY_SQL}, {_COMING_SQL}
SELECT CAST(coalesce(CASE WHEN den <> 0 THEN floor(CAST(booked AS DOUBLE) * 10 / den) END, 0)
            AS INTEGER) AS bucket, count(*) AS child_days
FROM coming GROUP BY 1"""

_AIRPORTS_SQL = """airports AS (
    SELECT DISTINCT b.listing_id AS parent_id, b.place_id
    FROM listing_place b JOIN place pl ON pl.place_id = b.place_id)"""

AIRPORT_CAPACITY_BY_DATE_SQL = f"""WITH {_DAILY_SQL}, {_COMING_SQL}, {_AIRPORTS_SQL}
SELECT a.place_id, c.slot_date, count(*) AS children, sum(c.capacity) AS capacity,
       sum(c.max_booked) AS booked
FROM coming c JOIN airports a ON a.parent_id = c.parent_id
GROUP BY a.place_id, c.slot_date"""

PARENT_SOLDOUT_SHARE_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL},
  base AS (
    SELECT c.parent_id, d.listing_id, d.slot_date FROM daily d
    JOIN listing c ON c.listing_id = d.listing_id
    JOIN listing p ON p.listing_id = c.parent_id
    WHERE lower(rtrim(p.status)) = 'active' AND d.slot_date >= DATE '2026-01-20'),
  soldset AS (SELECT DISTINCT child_id, soldout_date FROM sold)
SELECT b.parent_id, b.slot_date, count(*) AS children, count(s.child_id) AS soldout,
       CAST(count(s.child_id) AS DOUBLE) / count(*) AS share
FROM base b LEFT JOIN soldset s ON s.child_id = b.listing_id AND s.soldout_date = b.slot_date
GROUP BY b.parent_id, b.slot_date"""

CHILDREN_WITHOUT_AVAILABILITY_SQL = """
SELECT c.listing_id AS child_id, c.parent_id
FROM listing c JOIN listing p ON p.listing_id = c.parent_id
WHERE c.service_id = 45 AND lower(rtrim(c.status)) = 'active'
  AND lower(rtrim(p.status)) = 'active'
  AND NOT EXISTS (
    SELECT 1 FROM schedule s JOIN availability a ON a.schedule_id = s.schedule_id
    WHERE s.listing_id = c.listing_id AND a.slot_end <> '23:59:00'
      AND a.slot_date BETWEEN DATE '2026-01-20' AND DATE '2026-01-30')"""

DAILY_CAPACITY_CONFLICTS_SQL = """
SELECT s.listing_id, a.slot_date, min(a.capacity) AS min_capacity,
       max(a.capacity) AS max_capacity, count(DISTINCT a.schedule_id) AS schedules
FROM availability a JOIN schedule s ON s.schedule_id = a.schedule_id
WHERE a.slot_end <> '23:59:00' AND a.slot_date IS NOT NULL AND s.listing_id IS NOT NULL
GROUP BY s.listing_id, a.slot_date HAVING min(a.capacity) < max(a.capacity)"""
