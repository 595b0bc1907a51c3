"""What bookings are worth, how they build up ahead of a date, and alerts on days that turn sold
out, from slot counts as they stand and as earlier runs saw them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import convert_zone, is_status, listing_label, utilization_pct
from lotwatch.operators.joins import schedule_availability_join
from lotwatch.params import AlertParams, date_lit
from lotwatch.plans.pricing import distinct_changes
from lotwatch.plans.soldout import bookable_slots, distinct_airports, is_soldout
from lotwatch.sources.tables import Tables

ALERT_COLUMNS = ["child_id", "slot_date", "seen_on", "alert", "parent_id", "label", "utilization"]


def child_airports(t: Tables) -> DataFrame:
    """``(listing_id, place_id)``: each listing's distinct existing airports, those of its existing
    parent."""
    pairs = (t.listing.select("listing_id", "parent_id").distinct()
             .join(t.listing.select(F.col("listing_id").alias("parent_id")), "parent_id", "left_semi"))
    return pairs.join(distinct_airports(t), "parent_id").select("listing_id", "place_id").distinct()


# ------------------------------------------------------------------- booked value

def price_in_force(days: DataFrame, schedule_price: DataFrame, local_tz: str) -> DataFrame:
    """``days`` (``schedule_id``, ``slot_date``, one row each) with ``price``: that of the latest
    change made before the day began in ``local_tz``, the greatest price of several at that moment,
    NULL without any.

    Changes are first reduced to the last one of each schedule and local day. That shuffles on both,
    so a schedule repriced all day long is spread over many tasks, and the window that carries the
    price forward holds at most one change and one slot day per date."""
    local_day = F.to_date(convert_zone("modified_at", "UTC", local_tz))
    changes = (distinct_changes(schedule_price).withColumn("slot_date", F.date_add(local_day, 1))
               .groupBy("schedule_id", "slot_date").agg(F.max(F.struct("modified_at", "price")).alias("change")))
    both = days.withColumn("is_day", F.lit(True)).join(changes, ["schedule_id", "slot_date"], "full")
    so_far = Window.partitionBy("schedule_id").orderBy("slot_date")
    priced = both.withColumn("price", F.last("change", ignorenulls=True).over(so_far)["price"])
    return priced.filter("is_day").select(*days.columns, "price")


def booked_value_by_airport_month(t: Tables, p: AlertParams) -> DataFrame:
    """Per airport and month: booked spaces, their worth at the price in force on each day, and the
    booked spaces of days without a price.

    A schedule-day counts its fullest slot, at every distinct airport of its listing's parent. Days are
    summed per schedule and month before the airports are joined."""
    days = (bookable_slots(t.availability, p).filter(F.col("booked").isNotNull())
            .groupBy("schedule_id", "slot_date").agg(F.max("booked").cast("long").alias("booked")))
    priced = price_in_force(days, t.schedule_price, p.local_tz)
    has_price = F.col("price").isNotNull()
    worth = F.when(has_price, F.col("booked").cast("decimal(20,0)") * F.col("price"))
    monthly = (priced.groupBy("schedule_id", F.trunc("slot_date", "month").alias("month"))
               .agg(F.sum("booked").alias("booked"), F.sum(worth).alias("value"),
                    F.sum(F.when(~has_price, F.col("booked"))).alias("unpriced")))
    airports = (t.schedule.select("schedule_id", "listing_id").join(child_airports(t), "listing_id")
                .select("schedule_id", "place_id").distinct())
    return (monthly.join(airports, "schedule_id").groupBy("place_id", "month")
            .agg(F.sum("booked").alias("booked"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("value"),
                 F.coalesce(F.sum("unpriced"), F.lit(0)).alias("unpriced")))


# ------------------------------------------------------------------- booking pace

def listing_days(slots: DataFrame, schedule: DataFrame, *keys: str) -> DataFrame:
    """Per listing and ``keys``: the greatest capacity and the fullest and emptiest slot's bookings.
    Slots are reduced per schedule first, so a sensor-fed schedule joins with one row per day."""
    extremes = lambda capacity, most, least: [F.max(capacity).alias("capacity"), F.max(most).alias("max_booked"),
                                              F.min(least).alias("min_booked")]
    per_schedule = slots.groupBy("schedule_id", *keys).agg(*extremes("capacity", "booked", "booked"))
    owned = schedule_availability_join(per_schedule, schedule)
    return owned.groupBy("listing_id", *keys).agg(*extremes("capacity", "max_booked", "min_booked"))


def booking_pace_outlook(t: Tables, pace: DataFrame, p: AlertParams) -> DataFrame:
    """Each airport's bookings of the coming days, projected to the day itself.

    ``usual_share`` is how full the airport's past child-days were the same number of days ahead: the
    bookings then seen over those in the end. ``projected`` is the bookings held now over that share,
    not limited by capacity; both are NULL where there is nothing to go by."""
    today = date_lit(p.today_date)
    now = (listing_days(bookable_slots(t.availability, p), t.schedule, "slot_date")
           .filter(F.col("max_booked").isNotNull()).select("listing_id", "slot_date", "max_booked"))
    past = F.col("slot_date") < today
    seen = (listing_days(bookable_slots(pace, p).filter(past), t.schedule, "seen_on", "slot_date")
            .filter(F.col("max_booked").isNotNull())
            .select("listing_id", "slot_date", F.datediff("slot_date", "seen_on").alias("days_ahead"),
                    F.col("max_booked").alias("then_booked")))
    sums = lambda **columns: [F.sum(c).alias(name) for name, c in columns.items()]
    shares = (seen.join(now.filter(past), ["listing_id", "slot_date"])
              .groupBy("listing_id", "days_ahead").agg(*sums(then_booked="then_booked", finally_booked="max_booked"))
              .join(child_airports(t), "listing_id")
              .groupBy("place_id", "days_ahead").agg(*sums(then_booked="then_booked", finally_booked="finally_booked"))
              .select("place_id", "days_ahead", F.try_divide(
                  F.col("then_booked").cast("double"), F.col("finally_booked").cast("double")).alias("usual_share")))
    coming = now.filter(F.col("slot_date").between(F.date_add(today, 1), F.date_add(today, p.horizon_days)))
    held = (coming.join(child_airports(t), "listing_id").groupBy("place_id", "slot_date")
            .agg(F.sum("max_booked").alias("booked")).withColumn("days_ahead", F.datediff("slot_date", today)))
    return held.join(shares, ["place_id", "days_ahead"], "left").select(
        "place_id", "slot_date", "days_ahead", "booked", "usual_share",
        F.try_divide(F.col("booked").cast("double"), F.col("usual_share")).alias("projected"))


# ------------------------------------------------------------------- alerts once

def alert_children(t: Tables, p: AlertParams) -> DataFrame:
    """Children of an active parent that have the booking-mode attribute: one row each, with
    ``all_yes`` where every such attribute row says yes."""
    modes = (t.listing_attr.filter(F.col("attr_key") == p.mode_attr_key).groupBy("listing_id")
             .agg(F.every(F.coalesce(is_status("attr_value", p.yes_flag), F.lit(False))).alias("all_yes")))
    parents = (t.listing.filter(is_status("status", p.active_status))
               .select(F.col("listing_id").alias("parent_id"), F.col("name").alias("p_name")))
    return (t.listing.select("listing_id", "parent_id", F.col("name").alias("c_name")).join(parents, "parent_id")
            .select("listing_id", "parent_id", listing_label("p_name", "c_name").alias("label")).distinct()
            .join(modes, "listing_id"))


def soldout_alerts_once(t: Tables, pace: DataFrame, p: AlertParams) -> DataFrame:
    """One alert when a child-day turns sold out and one when it frees up again.

    Every evening's counts in ``pace`` before today, and today's of the coming days, are sightings of a
    child-day. One alerts if it is sold out and the one before was not or is missing (``sold out``), or
    the other way round (``freed``). A child-day has few sightings, so its window stays small."""
    today = date_lit(p.today_date)
    earlier = bookable_slots(pace, p).filter(F.col("seen_on") < today)
    current = bookable_slots(t.availability, p, p.today_date).withColumn("seen_on", today)
    columns = ["schedule_id", "seen_on", "slot_date", "capacity", "booked"]
    seen = listing_days(earlier.select(*columns).unionByName(current.select(*columns)), t.schedule,
                        "seen_on", "slot_date").join(alert_children(t, p), "listing_id")
    seen = seen.withColumn("booked", F.when(F.col("all_yes"), F.col("min_booked")).otherwise(F.col("max_booked")))
    seen = seen.withColumn("soldout", is_soldout("booked", "capacity", p))
    before = F.lag("soldout", 1, False).over(Window.partitionBy("listing_id", "slot_date").orderBy("seen_on"))
    return (seen.withColumn("before", before).filter(F.col("soldout") != F.col("before"))
            .withColumn("alert", F.when(F.col("soldout"), "sold out").otherwise("freed"))
            .withColumn("utilization", utilization_pct("booked", "capacity"))
            .withColumnRenamed("listing_id", "child_id").select(*ALERT_COLUMNS))


# DuckDB reference SQL, bound to today 2026-01-20.
_AIRPORTS_SQL = """airports AS (
    SELECT DISTINCT c.listing_id, b.place_id
    FROM listing c JOIN listing p ON p.listing_id = c.parent_id
    JOIN listing_place b ON b.listing_id = p.listing_id JOIN place pl ON pl.place_id = b.place_id)"""

BOOKED_VALUE_BY_AIRPORT_MONTH_SQL = f"""
WITH {_AIRPORTS_SQL},
  days AS (
    SELECT schedule_id, slot_date, max(booked) AS booked FROM availability
    WHERE slot_date IS NOT NULL AND slot_end <> '23:59:00' AND booked IS NOT NULL GROUP BY ALL),
  changes AS (
    SELECT *, (modified_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS made_at
    FROM (SELECT DISTINCT schedule_id, price, modified_at FROM schedule_price WHERE modified_at IS NOT NULL)),
  latest AS (
    SELECT d.schedule_id, d.slot_date, c.price, row_number() OVER (
             PARTITION BY d.schedule_id, d.slot_date ORDER BY c.modified_at DESC, c.price DESC NULLS LAST) AS rn
    FROM days d JOIN changes c ON c.schedule_id = d.schedule_id AND c.made_at < d.slot_date),
  priced AS (
    SELECT d.*, l.price FROM days d
    LEFT JOIN latest l ON l.schedule_id = d.schedule_id AND l.slot_date = d.slot_date AND l.rn = 1)
SELECT a.place_id, CAST(date_trunc('month', p.slot_date) AS DATE) AS month,
       CAST(sum(p.booked) AS BIGINT) AS booked,
       CAST(coalesce(sum(p.booked * p.price), 0) AS DECIMAL(38,2)) AS value,
       CAST(coalesce(sum(p.booked) FILTER (p.price IS NULL), 0) AS BIGINT) AS unpriced
FROM priced p JOIN (SELECT DISTINCT schedule_id, listing_id FROM schedule) s ON s.schedule_id = p.schedule_id
JOIN airports a ON a.listing_id = s.listing_id
GROUP BY 1, 2"""

BOOKING_PACE_OUTLOOK_SQL = f"""
WITH {_AIRPORTS_SQL},
  now AS (
    SELECT s.listing_id, a.slot_date, max(a.booked) AS booked
    FROM availability a JOIN schedule s ON s.schedule_id = a.schedule_id
    WHERE a.slot_end <> '23:59:00' GROUP BY ALL HAVING max(a.booked) IS NOT NULL),
  seen AS (
    SELECT s.listing_id, a.slot_date, a.slot_date - a.seen_on AS days_ahead, max(a.booked) AS booked
    FROM availability_pace a JOIN schedule s ON s.schedule_id = a.schedule_id
    WHERE a.slot_end <> '23:59:00' AND a.slot_date < DATE '2026-01-20'
    GROUP BY ALL HAVING max(a.booked) IS NOT NULL),
  shares AS (
    SELECT p.place_id, s.days_ahead, CASE WHEN sum(n.booked) <> 0 THEN
             CAST(sum(s.booked) AS DOUBLE) / CAST(sum(n.booked) AS DOUBLE) END AS usual_share
    FROM seen s JOIN now n ON n.listing_id = s.listing_id AND n.slot_date = s.slot_date
    JOIN airports p ON p.listing_id = s.listing_id GROUP BY ALL),
  held AS (
    SELECT p.place_id, n.slot_date, CAST(n.slot_date - DATE '2026-01-20' AS INTEGER) AS days_ahead,
           CAST(sum(n.booked) AS BIGINT) AS booked
    FROM now n JOIN airports p ON p.listing_id = n.listing_id
    WHERE n.slot_date BETWEEN DATE '2026-01-21' AND DATE '2026-01-30' GROUP BY ALL)
SELECT h.place_id, h.slot_date, h.days_ahead, h.booked, s.usual_share,
       CASE WHEN s.usual_share <> 0 THEN h.booked / s.usual_share END AS projected
FROM held h LEFT JOIN shares s ON s.place_id = h.place_id AND s.days_ahead = h.days_ahead"""

SOLDOUT_ALERTS_ONCE_SQL = """
WITH slots AS (
    SELECT schedule_id, seen_on, slot_date, slot_end, capacity, booked FROM availability_pace
    WHERE seen_on < DATE '2026-01-20'
    UNION ALL
    SELECT schedule_id, DATE '2026-01-20', slot_date, slot_end, capacity, booked FROM availability
    WHERE slot_date >= DATE '2026-01-20'),
  modes AS (
    SELECT listing_id, bool_and(coalesce(lower(rtrim(attr_value)) = 'yes', FALSE)) AS all_yes
    FROM listing_attr WHERE attr_key = 38 GROUP BY listing_id),
  seen AS (
    SELECT c.listing_id AS child_id, a.slot_date, a.seen_on, p.listing_id AS parent_id,
           p.name || ' -  ' || c.name AS label, max(a.capacity) AS capacity,
           CASE WHEN m.all_yes THEN min(a.booked) ELSE max(a.booked) END AS booked
    FROM slots a JOIN schedule s ON s.schedule_id = a.schedule_id
    JOIN listing c ON c.listing_id = s.listing_id JOIN listing p ON p.listing_id = c.parent_id
    JOIN modes m ON m.listing_id = c.listing_id
    WHERE a.slot_end <> '23:59:00' AND lower(rtrim(p.status)) = 'active'
    GROUP BY c.listing_id, a.slot_date, a.seen_on, p.listing_id, p.name, c.name, m.all_yes),
  tested AS (
    SELECT *, CAST(CASE WHEN capacity < booked THEN booked ELSE capacity END AS BIGINT) AS d FROM seen),
  sold AS (SELECT *, coalesce(capacity <> 1 AND d > 0 AND 100 * CAST(booked AS BIGINT) >= 90 * d, FALSE) AS soldout
           FROM tested),
  changed AS (
    SELECT *, lag(soldout, 1, FALSE) OVER (PARTITION BY child_id, slot_date ORDER BY seen_on) AS before FROM sold)
SELECT child_id, slot_date, seen_on, CASE WHEN soldout THEN 'sold out' ELSE 'freed' END AS alert, parent_id, label,
       CAST(coalesce(CASE WHEN d <> 0 THEN CAST((2000000 * CAST(booked AS BIGINT) + d) // (2 * d) AS DECIMAL(18,0)) END, 0)
            * 0.0001 AS DECIMAL(9,4)) AS utilization
FROM changed WHERE soldout <> before"""
