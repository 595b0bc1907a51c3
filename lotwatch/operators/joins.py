"""Joins of the catalogue. All are inner equi-joins unless named otherwise; adaptive
execution chooses broadcast or sort-merge at run time and splits skewed partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast by an explicit hint. Beyond it the join falls back to a
# shuffle join (and adaptive execution may still broadcast on measured sizes).
BROADCAST_MAX_ROWS = 1_000_000
ROWS_PER_TASK = 1_000_000
FEW_TASKS = 16


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that the side holds at most ``max_rows`` rows.
    The check reads at most ``max_rows + 1`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_join(feed: DataFrame, lookup: DataFrame, key: str, spread_by: list[str],
                max_rows: int = BROADCAST_MAX_ROWS, salts: int = 16) -> DataFrame:
    """Inner join of a feed, in which one key may hold a large share of the rows, to its lookup.

    A lookup of at most ``max_rows`` rows is broadcast, so the feed is not shuffled. A larger one is
    repeated ``salts`` times, and the feed's rows take one of the copies by a hash of ``spread_by``,
    so the rows of one key are joined in up to ``salts`` tasks, whether or not adaptive execution
    splits the partitions of the query at hand."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return feed.join(F.broadcast(lookup), key)
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return feed.withColumn("__salt", salt).join(copies, [key, "__salt"]).drop("__salt")


def deal_rows(df: DataFrame, source: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``keys`` over one task for every ``rows`` rows of ``source``, the table it was made
    from, so that a task's memory does not grow with the table.

    Adaptive execution sizes tasks by compressed bytes, and rows of a few bytes each would fill a
    task's memory. Tables of less than ``FEW_TASKS`` tasks are left to it."""
    tasks = source.count() // rows + 1
    return df if tasks < FEW_TASKS else df.repartition(tasks, *keys)


def parent_child_join(listing: DataFrame, child_cols: list[str], parent_cols: list[str],
                      children: DataFrame | None = None,
                      parents: DataFrame | None = None) -> DataFrame:
    """Pair each child ``c`` with the listing ``p`` its ``parent_id`` names.

    Output columns are ``c_<col>`` and ``p_<col>``. Pre-filtered ``children`` or
    ``parents`` can be passed so the filtered side is small and the full side is scanned
    once. A self-parented listing pairs with itself; a dangling parent drops the child.
    """
    c = (children if children is not None else listing).select(
        *[F.col(x).alias(f"c_{x}") for x in dict.fromkeys(["listing_id", "parent_id", *child_cols])])
    p = (parents if parents is not None else listing).select(
        *[F.col(x).alias(f"p_{x}") for x in dict.fromkeys(["listing_id", *parent_cols])])
    return c.join(p, F.col("c_parent_id") == F.col("p_listing_id"), "inner")


def price_chain_join(changes: DataFrame, schedule: DataFrame, listing: DataFrame,
                     listing_price: DataFrame) -> DataFrame:
    """Attach each price change to its schedule, the schedule's child ``c``, the child's
    parent ``p`` and every base price row of ``c``.

    The filtered change feed drives every join, so each dimension is probed only for the
    keys it needs. Fan-out is kept: repeated rows on any side multiply the result."""
    m = changes.join(schedule.select("schedule_id", "starts_at", "ends_at",
                                     F.col("listing_id").alias("c_listing_id")),
                     "schedule_id", "inner")
    m = m.join(listing.select(F.col("listing_id").alias("c_listing_id"),
                              F.col("parent_id").alias("c_parent_id"),
                              F.col("name").alias("c_name")), "c_listing_id", "inner")
    m = m.join(listing.select(F.col("listing_id").alias("c_parent_id"),
                              F.col("name").alias("p_name")), "c_parent_id", "inner")
    prices = listing_price.select(F.col("listing_id").alias("c_listing_id"), "base_price")
    return m.join(prices, "c_listing_id", "inner")


def place_bridge_join(df: DataFrame, listing_place: DataFrame, place: DataFrame,
                      key: str, distinct_bridge: bool = False) -> DataFrame:
    """Many-to-many lookup from ``df[key]`` (a parent listing) to its airports. Bridge rows
    naming a missing place drop; ``distinct_bridge`` counts repeated bridge rows once."""
    bridge = listing_place.select(F.col("listing_id").alias("lp_parent_id"), "place_id")
    if distinct_bridge:
        bridge = bridge.distinct()
    places = bounded_broadcast(place.select("place_id", "place_code", "place_name"))
    airports = bridge.join(places, "place_id", "inner")
    return df.join(airports, F.col(key) == F.col("lp_parent_id"), "inner").drop("lp_parent_id")


def schedule_availability_join(slots: DataFrame, schedule: DataFrame) -> DataFrame:
    """Give each slot (or slot aggregate) the listing of its schedule; unknown schedules
    and schedules without a listing drop."""
    owners = schedule.select("schedule_id", "listing_id").filter(F.col("listing_id").isNotNull())
    return slots.join(owners, "schedule_id", "inner")


def attribute_lookup_join(df: DataFrame, listing_attr: DataFrame, key: int, on: str,
                          value_name: str = "attr_value") -> DataFrame:
    """One attribute as a column: a missing attribute drops the row, a repeated one
    multiplies it."""
    attrs = (listing_attr.filter(F.col("attr_key") == F.lit(key))
             .select(F.col("listing_id").alias("la_listing_id"),
                     F.col("attr_value").alias(value_name)))
    return df.join(attrs, F.col(on) == F.col("la_listing_id"), "inner").drop("la_listing_id")


def rollup_enrich_join(rollup: DataFrame, dimension: DataFrame, rollup_key: str,
                       dim_key: str) -> DataFrame:
    """Join an aggregated table back to its dimension rows (inner). Aggregating first and
    joining after keeps the join input at one row per key and date instead of one per
    slot; Catalyst does not push aggregates below joins, so the order is explicit."""
    return rollup.join(dimension, F.col(rollup_key) == F.col(dim_key), "inner")


def existence_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Keep rows of ``df`` with at least one match in ``other``, without fan-out."""
    keys = other.select(F.col(right_key).alias("__exists_key"))
    return df.join(keys, F.col(left_key) == F.col("__exists_key"), "left_semi")
