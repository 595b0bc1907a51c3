"""What customers can still book: an offer calendar, alternatives for sold-out days, and where each
offer's price stands at its airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import is_status, listing_label
from lotwatch.operators.joins import deal_rows, parent_child_join, schedule_availability_join
from lotwatch.params import AlertParams
from lotwatch.plans.bookings import _AIRPORTS_SQL, child_airports
from lotwatch.plans.pricing import _CHANGES_SQL, latest_schedule_price
from lotwatch.plans.soldout import _DAILY_SQL, _ROWS_SQL, bookable_slots, soldout_rows
from lotwatch.sources.tables import Tables

CHOICES = 3


def child_days(t: Tables, p: AlertParams) -> DataFrame:
    """Per listing and coming date: the most and least spaces of its slots, and the lowest current
    price of the schedules behind them. Slots are reduced per schedule before any join."""
    slots = (bookable_slots(t.availability, p, p.today_date).groupBy("schedule_id", "slot_date")
             .agg(F.max("available").alias("most"), F.min("available").alias("least")))
    prices = latest_schedule_price(t).select("schedule_id", "price")
    slots = deal_rows(slots, t.availability, "schedule_id")
    owned = schedule_availability_join(slots, t.schedule).join(prices, "schedule_id", "left")
    return owned.groupBy("listing_id", "slot_date").agg(
        F.max("most").alias("most"), F.min("least").alias("least"), F.min("price").alias("price"))


def offer_calendar(t: Tables, p: AlertParams, days: DataFrame | None = None) -> DataFrame:
    """The free spaces and price of every live child on every coming date it has room.

    A child counts its slot with the most room if it has the booking-mode attribute and all its rows
    say yes, otherwise the slot with the least. ``days`` is :func:`child_days`, when the caller holds
    it already."""
    live = t.listing.filter(is_status("status", p.active_status))
    pairs = parent_child_join(t.listing, ["name"], ["name"], parents=live,
                              children=live.filter(F.col("service_id") == p.service_id))
    modes = (t.listing_attr.filter(F.col("attr_key") == p.mode_attr_key).groupBy("listing_id")
             .agg(F.every(F.coalesce(is_status("attr_value", p.yes_flag), F.lit(False))).alias("all_yes")))
    children = pairs.select(F.col("c_listing_id").alias("listing_id"), F.col("c_parent_id").alias("parent_id"),
                            listing_label("p_name", "c_name").alias("label")).distinct()
    rows = ((days if days is not None else child_days(t, p)).join(children, "listing_id")
            .join(modes, "listing_id", "left"))
    rows = rows.withColumn("free", F.when(F.col("all_yes"), F.col("most")).otherwise(F.col("least")))
    return rows.filter(F.col("free") > 0).select(F.col("listing_id").alias("child_id"), "slot_date", "parent_id",
                                                 "label", "free", "price")


def at_airports(rows: DataFrame, t: Tables) -> DataFrame:
    """Rows of children repeated for each distinct airport of their parent."""
    return rows.join(child_airports(t).withColumnRenamed("listing_id", "child_id"), "child_id")


def soldout_alternatives(t: Tables, p: AlertParams, choices: int = CHOICES) -> DataFrame:
    """For every sold-out child-day of the horizon and airport, the ``choices`` offers there on that date
    whose price is closest to its own, the lower price first, then the lower id.

    Offers and sold-out child-days are sorted by price together. The best choices are then among the
    few offers just below and just above, so no sold-out day is paired with every offer."""
    days = child_days(t, p)
    sold = soldout_rows(t, p).select("child_id", F.col("soldout_date").alias("slot_date")).distinct()
    offers = (offer_calendar(t, p, days).filter(F.col("price").isNotNull())
              .join(sold, ["child_id", "slot_date"], "left_anti").select("child_id", "slot_date", "price", "free"))
    own = days.select(F.col("listing_id").alias("child_id"), "slot_date", "price")
    last_day = F.date_add(F.lit(p.today_date).cast("date"), p.horizon_days)
    wanted = (sold.filter(F.col("slot_date") <= last_day).join(own, ["child_id", "slot_date"], "left")
              .withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(12,2)"))))
    rows = (at_airports(offers.withColumn("is_offer", F.lit(True)), t)
            .unionByName(at_airports(wanted.withColumn("is_offer", F.lit(False)), t), allowMissingColumns=True))
    rows = deal_rows(rows, t.availability, "place_id", "slot_date")
    offer = F.struct("price", "child_id", "free")
    market = Window.partitionBy("place_id", "slot_date")
    # Each offer with those before it in the order, and then the last such list before each sold-out day.
    upward = market.orderBy("price", F.desc("is_offer"), F.desc("child_id"))
    downward = market.orderBy(F.desc("price"), "is_offer", F.desc("child_id"))
    found = rows
    for name, order in (("below", upward), ("above", downward)):
        number = F.sum(F.col("is_offer").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        near = F.collect_list(F.when(F.col("is_offer"), offer)).over(
            market.orderBy(F.col(f"{name}_no")).rangeBetween(1 - choices, 0))
        found = found.withColumn(f"{name}_no", number).withColumn(name, near)
    distance = F.transform(F.concat("below", "above"), lambda o: F.struct(
        F.abs(o["price"] - F.col("price")).alias("distance"), o["price"].alias("price"),
        o["child_id"].alias("alternative_id"), o["free"].alias("free")))
    best = F.slice(F.array_sort(F.array_distinct(distance)), 1, choices)
    return (found.filter(~F.col("is_offer")).select("child_id", "slot_date", "place_id", F.posexplode(best))
            .select("child_id", "slot_date", "place_id", (F.col("pos") + 1).alias("choice"),
                    "col.alternative_id", "col.price", "col.free"))


def airport_price_position(t: Tables, p: AlertParams) -> DataFrame:
    """Each priced offer among all of its airport and date: how many there are, how many cost less, and
    the median price, the mean of the middle two if their number is even."""
    offers = at_airports(offer_calendar(t, p).filter(F.col("price").isNotNull()), t)
    market = Window.partitionBy("place_id", "slot_date")
    rising = market.orderBy("price")
    rows = offers.select("place_id", "slot_date", "child_id", "price", F.count("*").over(market).alias("offers"),
                         (F.rank().over(rising) - 1).cast("long").alias("cheaper"), F.row_number().over(rising).alias("no"))
    at = lambda place: F.max(F.when(F.col("no") == F.floor(place), F.col("price"))).over(market)
    middle = at((F.col("offers") + 1) / 2) + at(F.col("offers") / 2 + 1)
    return rows.withColumn("median_price", (middle / 2).cast("decimal(13,3)")).drop("no")


# DuckDB reference SQL, bound to today 2026-01-20.
_OFFERS_SQL = f"""{_CHANGES_SQL},
  latest AS (
    SELECT schedule_id, price FROM (
      SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY modified_at DESC, price DESC NULLS LAST) AS rn
      FROM changes) WHERE rn = 1),
  days AS (
    SELECT s.listing_id, a.slot_date, max(a.available) AS most, min(a.available) AS least, min(l.price) AS price
    FROM availability a JOIN schedule s ON s.schedule_id = a.schedule_id
    LEFT JOIN latest l ON l.schedule_id = a.schedule_id
    WHERE a.slot_date >= DATE '2026-01-20' AND a.slot_end <> '23:59:00' GROUP BY ALL),
  modes AS (
    SELECT listing_id, bool_and(coalesce(lower(rtrim(attr_value)) = 'yes', FALSE)) AS all_yes
    FROM listing_attr WHERE attr_key = 38 GROUP BY listing_id),
  offers AS (
    SELECT DISTINCT c.listing_id AS child_id, d.slot_date, p.listing_id AS parent_id,
           p.name || ' -  ' || c.name AS label, CASE WHEN m.all_yes THEN d.most ELSE d.least END AS free, d.price
    FROM days d JOIN listing c ON c.listing_id = d.listing_id JOIN listing p ON p.listing_id = c.parent_id
    LEFT JOIN modes m ON m.listing_id = c.listing_id
    WHERE c.service_id = 45 AND lower(rtrim(c.status)) = 'active' AND lower(rtrim(p.status)) = 'active'
      AND CASE WHEN m.all_yes THEN d.most ELSE d.least END > 0)"""

OFFER_CALENDAR_SQL = f"WITH {_OFFERS_SQL}\nSELECT * FROM offers"

SOLDOUT_ALTERNATIVES_SQL = f"""WITH {_DAILY_SQL}, {_ROWS_SQL}, {_OFFERS_SQL}, {_AIRPORTS_SQL},
  taken AS (SELECT DISTINCT child_id, soldout_date AS slot_date FROM sold),
  ranked AS (
    SELECT t.child_id, t.slot_date, a.place_id, o.child_id AS alternative_id, o.price, o.free, row_number() OVER (
             PARTITION BY t.child_id, t.slot_date, a.place_id
             ORDER BY abs(o.price - coalesce(d.price, 0)), o.price, o.child_id) AS choice
    FROM taken t LEFT JOIN days d ON d.listing_id = t.child_id AND d.slot_date = t.slot_date
    JOIN airports a ON a.listing_id = t.child_id
    JOIN airports b ON b.place_id = a.place_id
    JOIN offers o ON o.child_id = b.listing_id AND o.slot_date = t.slot_date
    WHERE t.slot_date <= DATE '2026-01-30' AND o.price IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM taken x WHERE x.child_id = o.child_id AND x.slot_date = o.slot_date))
SELECT child_id, slot_date, place_id, choice, alternative_id, price, free FROM ranked WHERE choice <= 3"""

AIRPORT_PRICE_POSITION_SQL = f"""WITH {_OFFERS_SQL}, {_AIRPORTS_SQL},
  market AS (SELECT a.place_id, o.slot_date, o.child_id, o.price
             FROM offers o JOIN airports a ON a.listing_id = o.child_id WHERE o.price IS NOT NULL),
  sizes AS (SELECT place_id, slot_date, count(*) AS offers, list_sort(list(price)) AS prices FROM market GROUP BY ALL)
SELECT m.place_id, m.slot_date, m.child_id, m.price, s.offers,
       (SELECT count(*) FROM market x
        WHERE x.place_id = m.place_id AND x.slot_date = m.slot_date AND x.price < m.price) AS cheaper,
       CAST((CAST(s.prices[(s.offers + 1) // 2] AS DECIMAL(20,3)) + s.prices[s.offers // 2 + 1]) * 0.5
            AS DECIMAL(13,3)) AS median_price
FROM market m JOIN sizes s ON s.place_id = m.place_id AND s.slot_date = m.slot_date"""
