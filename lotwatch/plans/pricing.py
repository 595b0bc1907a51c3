"""Scheduled-price reports and analyses of the price-change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import ascii_label, convert_zone, listing_label
from lotwatch.operators.aggregates import one_row_per_key
from lotwatch.operators.filters import cutoff
from lotwatch.operators.joins import bounded_broadcast, place_bridge_join, price_chain_join
from lotwatch.operators.ordering import sort_report
from lotwatch.operators.windows import previous_in_order
from lotwatch.params import AlertParams
from lotwatch.plans.sqltext import with_run_window
from lotwatch.session import materialize
from lotwatch.sources.tables import Tables

DETAIL_COLUMNS = ["place_code", "place_name", "child_id", "label", "starts_at", "ends_at",
                  "base_price", "new_price", "updated_at"]
SUMMARY_COLUMNS = ["place_code", "place_name", "child_id", "label"]


def price_cutoff(p: AlertParams, utc: bool = False):
    """``last_run`` minus the price lookback. By default it is compared unconverted with
    the UTC ``modified_at``, as the price alerts always have; ``utc=True`` converts it
    from local time first, giving a true 12-hour window."""
    return cutoff(p.last_run, p.price_lookback_hours, tz=p.local_tz if utc else None)


def recent_price_changes(schedule_price: DataFrame, p: AlertParams,
                         utc: bool = False) -> DataFrame:
    """Rows of the feed modified strictly after the price cutoff, repeats kept."""
    return (schedule_price.filter(F.col("modified_at") > price_cutoff(p, utc))
            .select("schedule_id", F.col("price").alias("new_price"), "modified_at"))


def distinct_changes(schedule_price: DataFrame) -> DataFrame:
    """A change is a distinct ``(schedule_id, price, modified_at)`` with a time. The
    dedupe shuffles on all three columns, so a hot schedule spreads over many tasks."""
    return (schedule_price.filter(F.col("modified_at").isNotNull())
            .select("schedule_id", "price", "modified_at").distinct())


def price_update_matches(t: Tables, changes: DataFrame) -> DataFrame:
    """Every match of a change with its schedule, child, parent, base price row and
    airport of the parent; missing matches drop the change, repeats multiply it."""
    m = price_chain_join(changes, t.schedule, t.listing, t.listing_price)
    return place_bridge_join(m, t.listing_place, t.place, key="c_parent_id")


def schedule_context(t: Tables) -> DataFrame:
    """Every schedule's matches (child, parent, each base price row, each airport of the
    parent), keyed by ``schedule_id``: what a price change of that schedule joins to.
    Schedules without a full match are absent."""
    return price_update_matches(t, t.schedule.select("schedule_id"))


def _detail(t: Tables, p: AlertParams, changes: DataFrame) -> DataFrame:
    m = price_update_matches(t, changes)
    out = m.select("place_code", "place_name", F.col("c_listing_id").alias("child_id"),
                   listing_label("p_name", "c_name").alias("label"), "starts_at", "ends_at",
                   "base_price", "new_price",
                   convert_zone("modified_at", "UTC", p.local_tz).alias("updated_at"))
    return sort_report(out, "place_code", "child_id", "updated_at")


def price_update_detail(t: Tables, p: AlertParams) -> DataFrame:
    """Every scheduled price touched after the price cutoff, beside the child's base price
    and the parent's airports, ordered by airport code."""
    return _detail(t, p, recent_price_changes(t.schedule_price, p))


def price_update_detail_utc_cutoff(t: Tables, p: AlertParams) -> DataFrame:
    """The price update detail with its cutoff converted from local time to UTC."""
    return _detail(t, p, recent_price_changes(t.schedule_price, p, utc=True))


def updated_children(t: Tables, changes: DataFrame) -> DataFrame:
    """``(c_listing_id, c_parent_id, c_name, p_name)`` of children having at least one
    full match: a change on one of their schedules, a base price and an existing parent.
    Semi-joins keep the price feed's fan-out out of the plan."""
    changed_schedules = changes.select("schedule_id").distinct()
    changed_listings = (t.schedule.join(changed_schedules, "schedule_id", "left_semi")
                        .select(F.col("listing_id").alias("c_listing_id")))
    priced = t.listing_price.select(F.col("listing_id").alias("c_listing_id"))
    children = (t.listing.select(F.col("listing_id").alias("c_listing_id"),
                                 F.col("parent_id").alias("c_parent_id"),
                                 F.col("name").alias("c_name"))
                .join(changed_listings, "c_listing_id", "left_semi")
                .join(priced, "c_listing_id", "left_semi"))
    parents = t.listing.select(F.col("listing_id").alias("c_parent_id"),
                               F.col("name").alias("p_name"))
    return children.join(parents, "c_parent_id", "inner")


def parent_airports(t: Tables) -> DataFrame:
    """``(lp_parent_id, place_id, place_code, place_name)`` for bridge rows naming an
    existing place, repeats kept."""
    places = bounded_broadcast(t.place.select("place_id", "place_code", "place_name"))
    return (t.listing_place.select(F.col("listing_id").alias("lp_parent_id"), "place_id")
            .join(places, "place_id", "inner"))


def price_update_summary(t: Tables, p: AlertParams) -> DataFrame:
    """One row per child with a recent price update and the least of its parent's
    airports, with an ASCII label, ordered by airport code."""
    children = updated_children(t, recent_price_changes(t.schedule_price, p))
    least_place = one_row_per_key(parent_airports(t), ["lp_parent_id"],
                                  ["place_code", "place_name"])
    out = (children.join(least_place, F.col("c_parent_id") == F.col("lp_parent_id"), "inner")
           .select("place_code", "place_name", F.col("c_listing_id").alias("child_id"),
                   ascii_label(listing_label("p_name", "c_name")).alias("label")))
    return sort_report(out, "place_code", "child_id")


def summary_from_detail(detail: DataFrame) -> DataFrame:
    """The summary derived from already computed detail rows (shared work in a run)."""
    out = one_row_per_key(detail, ["child_id"], ["place_code", "place_name", "label"])
    return sort_report(out.select("place_code", "place_name", "child_id",
                                  ascii_label("label").alias("label")), "place_code", "child_id")


def updated_children_by_airport(t: Tables, p: AlertParams) -> DataFrame:
    """Distinct children with a recent price update, and the detail rows they make, per
    airport.

    The detail's fan-out is counted, not materialised: a child's rows at a place number
    (its recent changes) x (its base price rows) x (its parent's bridge rows to the
    place), so each factor is aggregated on its own key before the joins."""
    changes = recent_price_changes(t.schedule_price, p)
    per_schedule = changes.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n_changes"))
    per_child = (t.schedule.select("schedule_id", "listing_id").join(per_schedule, "schedule_id")
                 .groupBy("listing_id").agg(F.sum("n_changes").alias("n_changes")))
    prices = t.listing_price.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_prices"))
    children = (t.listing.select("listing_id", "parent_id")
                .join(t.listing.select(F.col("listing_id").alias("parent_id")), "parent_id")
                .join(per_child, "listing_id").join(prices, "listing_id"))
    bridge = (parent_airports(t).groupBy("lp_parent_id", "place_id")
              .agg(F.count(F.lit(1)).alias("n_bridge")))
    rows = children.join(bridge, F.col("parent_id") == F.col("lp_parent_id"))
    return (rows.groupBy("place_id")
            .agg(F.count(F.lit(1)).alias("children"),
                 F.sum(F.col("n_changes") * F.col("n_prices") * F.col("n_bridge"))
                 .cast("long").alias("updates")))


def approx_updated_children_by_airport(t: Tables, p: AlertParams,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct updated children per airport: HyperLogLog sketches merge
    map-side, so no exact ``(place, child)`` dedupe is shuffled."""
    children = updated_children(t, recent_price_changes(t.schedule_price, p))
    rows = children.join(parent_airports(t), F.col("c_parent_id") == F.col("lp_parent_id"))
    return (rows.groupBy("place_id")
            .agg(F.approx_count_distinct("c_listing_id", rsd).cast("double")
                 .alias("children_approx")))


def latest_schedule_price(t: Tables) -> DataFrame:
    """Current price per schedule: the row at its latest time, the greatest non-NULL
    price among ties; ``changes`` counts distinct ``(price, modified_at)`` pairs."""
    changes = distinct_changes(t.schedule_price)
    latest = (changes.groupBy("schedule_id")
              .agg(F.max(F.struct("modified_at", "price")).alias("__latest"),
                   F.count(F.lit(1)).alias("changes")))
    return latest.select("schedule_id", F.col("__latest.price").alias("price"),
                         F.col("__latest.modified_at").alias("modified_at"), "changes")


def price_change_deltas(t: Tables) -> DataFrame:
    """Each change beside the one before it on the same schedule (by time, then price
    with NULLs first) and the size of the move."""
    changes = distinct_changes(t.schedule_price).withColumn(
        "__day", F.to_date("modified_at"))
    out = previous_in_order(changes, "schedule_id", ["modified_at", "price"],
                            ["modified_at", "price"], bucket="__day")
    return out.select("schedule_id", "modified_at", "price",
                      F.col("previous_modified_at").alias("previous_at"),
                      F.col("previous_price").alias("previous_price"),
                      (F.col("price") - F.col("previous_price")).alias("delta"))


def frequent_repricing(t: Tables, p: AlertParams, min_changes: int = 3) -> DataFrame:
    """Schedules with at least ``min_changes`` distinct changes after the price cutoff."""
    changes = (t.schedule_price.filter(F.col("modified_at") > price_cutoff(p))
               .select("schedule_id", "price", "modified_at").distinct())
    per_schedule = (changes.groupBy("schedule_id")
                    .agg(F.count(F.lit(1)).alias("changes"), F.min("price").alias("min_price"),
                         F.max("price").alias("max_price"),
                         F.min("modified_at").alias("first_at"),
                         F.max("modified_at").alias("last_at"))
                    .filter(F.col("changes") >= min_changes))
    owners = t.schedule.select("schedule_id", "listing_id")
    return per_schedule.join(owners, "schedule_id", "left").select(
        "schedule_id", "listing_id", "changes", "min_price", "max_price", "first_at", "last_at")


def price_vs_base_gap(t: Tables) -> DataFrame:
    """Current price of each schedule against its listing's single base price."""
    current = latest_schedule_price(t).filter(F.col("price").isNotNull())
    owners = t.schedule.select("schedule_id", "listing_id").filter(F.col("listing_id").isNotNull())
    base = (t.listing_price.groupBy("listing_id")
            .agg(F.countDistinct("base_price").alias("__n"), F.max("base_price").alias("base_price"))
            .filter(F.col("__n") == 1).drop("__n"))
    rows = current.join(owners, "schedule_id").join(base, "listing_id")
    gap = F.col("price") - F.col("base_price")
    pct = F.when(F.col("base_price") != 0,
                 gap.cast("double") * F.lit(100.0) / F.col("base_price").cast("double"))
    return rows.select("schedule_id", "listing_id", "base_price", "price", gap.alias("gap"),
                       pct.alias("gap_pct"))


def price_changes_by_airport_day(t: Tables, p: AlertParams) -> DataFrame:
    """Daily volume of distinct price changes per airport, by local calendar day.

    Changes are counted per schedule and day before any join, so a hot schedule becomes
    one row per day ahead of the dimension joins."""
    changes = distinct_changes(t.schedule_price).withColumn(
        "change_date", F.to_date(convert_zone("modified_at", "UTC", p.local_tz)))
    per_schedule_day = (changes.groupBy("schedule_id", "change_date")
                        .agg(F.count(F.lit(1)).alias("n_changes")))
    owners = t.schedule.select("schedule_id", "listing_id")
    children = (t.listing.select("listing_id", "parent_id")
                .join(t.listing.select(F.col("listing_id").alias("parent_id")), "parent_id"))
    bridge = parent_airports(t).select("lp_parent_id", "place_id").distinct()
    rows = (per_schedule_day.join(owners, "schedule_id").join(children, "listing_id")
            .join(bridge, F.col("parent_id") == F.col("lp_parent_id")))
    return (rows.groupBy("place_id", "change_date")
            .agg(F.sum("n_changes").alias("changes"),
                 F.countDistinct("schedule_id").alias("schedules"),
                 F.countDistinct("listing_id").alias("children")))


def duplicate_price_changes(t: Tables) -> DataFrame:
    """Feed rows delivered more than once, NULLs equal to NULLs."""
    return (t.schedule_price.groupBy("schedule_id", "price", "modified_at")
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2))


def approx_heavy_repricers(t: Tables, share: float = 0.01) -> DataFrame:
    """Schedules holding at least ``share`` of all distinct changes. One pass over the feed
    counts the distinct changes of every schedule; their total is the sum of those counts."""
    changes = (t.schedule_price.filter(F.col("modified_at").isNotNull())
               .select("schedule_id", "price", "modified_at").distinct())
    counts = materialize(changes.groupBy("schedule_id").agg(
        F.count(F.lit(1)).cast("double").alias("changes_approx")))
    total = counts.agg(F.coalesce(F.sum("changes_approx"), F.lit(0.0))).first()[0]
    return counts.filter(F.col("changes_approx") >= share * total)


_MATCHES_SQL = """
  matches AS (
    SELECT pl.place_id, pl.place_code, pl.place_name, c.listing_id AS child_id,
           p.name || ' -  ' || c.name AS label, s.starts_at, s.ends_at, lp.base_price,
           sp.price AS new_price,
           (sp.modified_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS updated_at
    FROM schedule_price sp CROSS JOIN cut
    JOIN schedule s ON s.schedule_id = sp.schedule_id
    JOIN listing c ON c.listing_id = s.listing_id
    JOIN listing p ON p.listing_id = c.parent_id
    JOIN listing_price lp ON lp.listing_id = c.listing_id
    JOIN listing_place b ON b.listing_id = p.listing_id
    JOIN place pl ON pl.place_id = b.place_id
    WHERE sp.modified_at > cut.{cutoff})"""

_DETAIL_SELECT = """
SELECT place_code, place_name, child_id, label, starts_at, ends_at, base_price, new_price,
       updated_at FROM matches ORDER BY place_code"""

PRICE_UPDATE_DETAIL_SQL = with_run_window(
    _DETAIL_SELECT, _MATCHES_SQL.strip().replace("{cutoff}", "price_cutoff"))

PRICE_UPDATE_DETAIL_UTC_CUTOFF_SQL = with_run_window(
    _DETAIL_SELECT, _MATCHES_SQL.strip().replace("{cutoff}", "price_cutoff_utc"))

_ASCII = "regexp_replace({0}, '[^\\x00-\\x7F]', '?', 'g')"

PRICE_UPDATE_SUMMARY_SQL = with_run_window(f"""
SELECT place_code, place_name, child_id, {_ASCII.format('label')} AS label
FROM (SELECT *, row_number() OVER (PARTITION BY child_id
                ORDER BY place_code NULLS FIRST, place_name NULLS FIRST) AS rn FROM matches)
WHERE rn = 1 ORDER BY place_code""", _MATCHES_SQL.strip().replace("{cutoff}", "price_cutoff"))

UPDATED_CHILDREN_BY_AIRPORT_SQL = with_run_window("""
SELECT place_id, count(DISTINCT child_id) AS children, count(*) AS updates
FROM matches GROUP BY place_id""", _MATCHES_SQL.strip().replace("{cutoff}", "price_cutoff"))

APPROX_UPDATED_CHILDREN_BY_AIRPORT_SQL = with_run_window("""
SELECT place_id, CAST(count(DISTINCT child_id) AS DOUBLE) AS children_approx
FROM matches GROUP BY place_id""", _MATCHES_SQL.strip().replace("{cutoff}", "price_cutoff"))

_CHANGES_SQL = """changes AS (SELECT DISTINCT schedule_id, price, modified_at
                FROM schedule_price WHERE modified_at IS NOT NULL)"""

LATEST_SCHEDULE_PRICE_SQL = f"""
WITH {_CHANGES_SQL}
SELECT schedule_id, price, modified_at, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY schedule_id
                               ORDER BY modified_at DESC, price DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY schedule_id) AS changes
  FROM changes) WHERE rn = 1"""

PRICE_CHANGE_DELTAS_SQL = f"""
WITH {_CHANGES_SQL},
  ordered AS (
    SELECT schedule_id, modified_at, price,
           lag(modified_at) OVER w AS previous_at, lag(price) OVER w AS previous_price
    FROM changes
    WINDOW w AS (PARTITION BY schedule_id ORDER BY modified_at, price NULLS FIRST))
SELECT schedule_id, modified_at, price, previous_at, previous_price,
       CAST(price - previous_price AS DECIMAL(13,2)) AS delta FROM ordered"""

FREQUENT_REPRICING_SQL = with_run_window("""
SELECT d.schedule_id, s.listing_id, count(*) AS changes, min(d.price) AS min_price,
       max(d.price) AS max_price, min(d.modified_at) AS first_at, max(d.modified_at) AS last_at
FROM (SELECT DISTINCT schedule_id, price, modified_at FROM schedule_price CROSS JOIN cut
      WHERE modified_at > cut.price_cutoff) d
LEFT JOIN schedule s ON s.schedule_id = d.schedule_id
GROUP BY d.schedule_id, s.listing_id HAVING count(*) >= 3""")

PRICE_VS_BASE_GAP_SQL = f"""
WITH {_CHANGES_SQL},
  latest AS (
    SELECT schedule_id, price FROM (
      SELECT *, row_number() OVER (PARTITION BY schedule_id
                                   ORDER BY modified_at DESC, price DESC NULLS LAST) AS rn
      FROM changes) WHERE rn = 1),
  base AS (
    SELECT listing_id, max(base_price) AS base_price FROM listing_price
    GROUP BY listing_id HAVING count(DISTINCT base_price) = 1)
SELECT l.schedule_id, s.listing_id, b.base_price, l.price,
       CAST(l.price - b.base_price AS DECIMAL(13,2)) AS gap,
       CASE WHEN b.base_price <> 0 THEN CAST(l.price - b.base_price AS DOUBLE) * 100.0
                                        / CAST(b.base_price AS DOUBLE) END AS gap_pct
FROM latest l JOIN schedule s ON s.schedule_id = l.schedule_id
JOIN base b ON b.listing_id = s.listing_id
WHERE l.price IS NOT NULL"""

PRICE_CHANGES_BY_AIRPORT_DAY_SQL = f"""
WITH {_CHANGES_SQL}
SELECT b.place_id,
       CAST((ch.modified_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
         AS change_date,
       count(*) AS changes, count(DISTINCT ch.schedule_id) AS schedules,
       count(DISTINCT c.listing_id) AS children
FROM changes ch JOIN schedule s ON s.schedule_id = ch.schedule_id
JOIN listing c ON c.listing_id = s.listing_id
JOIN listing p ON p.listing_id = c.parent_id
JOIN (SELECT DISTINCT listing_id, place_id FROM listing_place) b ON b.listing_id = p.listing_id
JOIN place pl ON pl.place_id = b.place_id
GROUP BY 1, 2"""

DUPLICATE_PRICE_CHANGES_SQL = """
SELECT schedule_id, price, modified_at, count(*) AS copies FROM schedule_price
GROUP BY schedule_id, price, modified_at HAVING count(*) >= 2"""

