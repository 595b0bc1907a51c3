"""Catalogue dimensions and coverage: the parent-child hierarchy, airports of children,
the attribute bag pivoted wide, status census, airport inventory and chain walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import ascii_label, is_status, listing_label, normalized
from lotwatch.operators.graph import bipartite_components, chain_roots
from lotwatch.operators.joins import bounded_broadcast, parent_child_join
from lotwatch.params import AlertParams
from lotwatch.sources.tables import Tables

PIVOT_KEYS = (38, 39, 40, 41, 42)


def listing_hierarchy(t: Tables) -> DataFrame:
    """Each child with its existing parent, both labels and normalised statuses."""
    pairs = parent_child_join(t.listing, ["name", "status", "service_id"], ["name", "status"])
    label = listing_label("p_name", "c_name")
    return pairs.select(F.col("c_listing_id").alias("child_id"),
                        F.col("p_listing_id").alias("parent_id"), label.alias("label"),
                        ascii_label(label).alias("ascii_label"),
                        normalized("c_status").alias("child_status"),
                        normalized("p_status").alias("parent_status"),
                        F.col("c_service_id").alias("child_service"))


def _valid_bridge(t: Tables) -> DataFrame:
    """Distinct ``(parent_id, place_id)`` bridge rows naming an existing place."""
    places = bounded_broadcast(t.place.select("place_id", "place_code", "place_name"))
    return (t.listing_place.select(F.col("listing_id").alias("parent_id"), "place_id").distinct()
            .join(places, "place_id", "inner"))


def listing_airports(t: Tables) -> DataFrame:
    """Every child mapped to the existing airports of its parent, once per airport."""
    children = (t.listing.select(F.col("listing_id").alias("child_id"), "parent_id")
                .join(t.listing.select(F.col("listing_id").alias("parent_id")), "parent_id",
                      "left_semi"))
    return children.join(_valid_bridge(t), "parent_id").select(
        "child_id", "parent_id", "place_id", "place_code", "place_name")


def listing_attr_pivot(t: Tables, keys: tuple[int, ...] = PIVOT_KEYS) -> DataFrame:
    """One wide row per listing: the least non-NULL value of each attribute key, and the
    number of rows seen for those keys. Conditional aggregation in one hash aggregate,
    so no pivot-value discovery pass is needed."""
    value_cols = [F.min(F.when(F.col("attr_key") == k, F.col("attr_value"))).alias(f"attr_{k}")
                  for k in keys]
    key_rows = F.count(F.when(F.col("attr_key").isin(*keys), F.lit(1))).alias("key_rows")
    return t.listing_attr.groupBy("listing_id").agg(*value_cols, key_rows)


def status_census(t: Tables) -> DataFrame:
    """Listings per normalised status, service and role, with the spellings seen."""
    return (t.listing.groupBy(normalized("status").alias("status_norm"), "service_id",
                              F.col("parent_id").isNull().alias("is_parent"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.array_sort(F.collect_set("status")).alias("spellings")))


def airport_inventory(t: Tables, p: AlertParams) -> DataFrame:
    """Parents, children and live children serving each airport; every airport listed."""
    parents = t.listing.filter(F.col("parent_id").isNull()).select(
        F.col("listing_id").alias("parent_id"), F.col("status").alias("p_status"))
    live = (is_status("status", p.active_status) & (F.col("service_id") == F.lit(p.service_id))
            & is_status("p_status", p.active_status))
    per_parent = (t.listing.select("parent_id", "status", "service_id").join(parents, "parent_id")
                  .groupBy("parent_id")
                  .agg(F.count(F.lit(1)).alias("n_children"),
                       F.count(F.when(live, F.lit(1))).alias("n_live")))
    bridge = (t.listing_place.select(F.col("listing_id").alias("parent_id"), "place_id").distinct()
              .join(parents.select("parent_id"), "parent_id"))
    per_place = (bridge.join(per_parent, "parent_id", "left")
                 .groupBy("place_id")
                 .agg(F.count(F.lit(1)).alias("parents"),
                      F.coalesce(F.sum("n_children"), F.lit(0)).alias("children"),
                      F.coalesce(F.sum("n_live"), F.lit(0)).alias("live_children")))
    out = t.place.join(per_place, "place_id", "left")
    return out.select("place_id", "place_code", "place_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("parents", "children", "live_children")])


def listing_root_ancestor(t: Tables) -> DataFrame:
    """Every listing resolved to the top of its parent chain, however deep, flagging
    chains that loop or break."""
    return chain_roots(t.listing.select("listing_id", "parent_id"))


def airport_operator_groups(t: Tables) -> DataFrame:
    """Airports linked through shared parent locations, grouped into networks."""
    places = t.place.select("place_id")
    edges = (t.listing_place.select("listing_id", "place_id")
             .join(t.listing.select("listing_id"), "listing_id", "left_semi")
             .join(places, "place_id", "left_semi"))
    labels = bipartite_components(edges, "listing_id", "place_id")
    grouped = places.join(labels, "place_id", "left").select(
        "place_id", F.coalesce("label", "place_id").alias("group_id"))
    listing_groups = (edges.join(labels, "place_id").select("listing_id", "label").distinct()
                      .groupBy(F.col("label").alias("group_id"))
                      .agg(F.count(F.lit(1)).alias("group_listings")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_places"))
    return (grouped.join(sizes, "group_id").join(listing_groups, "group_id", "left")
            .select("place_id", "group_id", "group_places",
                    F.coalesce("group_listings", F.lit(0)).cast("long").alias("group_listings")))


LISTING_HIERARCHY_SQL = """
SELECT c.listing_id AS child_id, p.listing_id AS parent_id, p.name || ' -  ' || c.name AS label,
       regexp_replace(p.name || ' -  ' || c.name, '[^\\x00-\\x7F]', '?', 'g') AS ascii_label,
       lower(rtrim(c.status)) AS child_status, lower(rtrim(p.status)) AS parent_status,
       c.service_id AS child_service
FROM listing c JOIN listing p ON p.listing_id = c.parent_id"""

LISTING_AIRPORTS_SQL = """
SELECT DISTINCT c.listing_id AS child_id, c.parent_id, pl.place_id, pl.place_code, pl.place_name
FROM listing c JOIN listing p ON p.listing_id = c.parent_id
JOIN listing_place b ON b.listing_id = p.listing_id
JOIN place pl ON pl.place_id = b.place_id"""

LISTING_ATTR_PIVOT_SQL = """
SELECT listing_id,
       min(CASE WHEN attr_key = 38 THEN attr_value END) AS attr_38,
       min(CASE WHEN attr_key = 39 THEN attr_value END) AS attr_39,
       min(CASE WHEN attr_key = 40 THEN attr_value END) AS attr_40,
       min(CASE WHEN attr_key = 41 THEN attr_value END) AS attr_41,
       min(CASE WHEN attr_key = 42 THEN attr_value END) AS attr_42,
       count(CASE WHEN attr_key IN (38, 39, 40, 41, 42) THEN 1 END) AS key_rows
FROM listing_attr GROUP BY listing_id"""

STATUS_CENSUS_SQL = """
SELECT lower(rtrim(status)) AS status_norm, service_id, parent_id IS NULL AS is_parent,
       count(*) AS listings,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                []::VARCHAR[]) AS spellings
FROM listing GROUP BY 1, 2, 3"""

AIRPORT_INVENTORY_SQL = """
WITH parents AS (SELECT listing_id, status FROM listing WHERE parent_id IS NULL),
  served AS (SELECT DISTINCT b.place_id, b.listing_id FROM listing_place b
             JOIN parents p ON p.listing_id = b.listing_id),
  kids AS (SELECT c.parent_id, count(*) AS n,
                  count(CASE WHEN lower(rtrim(c.status)) = 'active' AND c.service_id = 45
                              AND lower(rtrim(p.status)) = 'active' THEN 1 END) AS live
           FROM listing c JOIN parents p ON p.listing_id = c.parent_id GROUP BY c.parent_id)
SELECT pl.place_id, pl.place_code, pl.place_name, count(s.listing_id) AS parents,
       CAST(coalesce(sum(k.n), 0) AS BIGINT) AS children,
       CAST(coalesce(sum(k.live), 0) AS BIGINT) AS live_children
FROM place pl LEFT JOIN served s ON s.place_id = pl.place_id
LEFT JOIN kids k ON k.parent_id = s.listing_id
GROUP BY pl.place_id, pl.place_code, pl.place_name"""

LISTING_ROOT_ANCESTOR_SQL = """
WITH RECURSIVE walk(start_id, cur, depth, path) AS (
    SELECT listing_id, listing_id, 0, [listing_id] FROM listing
    UNION ALL
    SELECT w.start_id, l.parent_id, w.depth + 1, list_append(w.path, l.parent_id)
    FROM walk w JOIN listing l ON l.listing_id = w.cur
    JOIN listing x ON x.listing_id = l.parent_id
    WHERE NOT list_contains(w.path, l.parent_id)),
  last AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth,
                  arg_max(path, depth) AS path FROM walk GROUP BY start_id),
  ended AS (
    SELECT s.start_id, s.cur, s.depth, s.path, l.parent_id,
           CASE WHEN l.parent_id IS NULL THEN 'root'
                WHEN NOT EXISTS (SELECT 1 FROM listing x WHERE x.listing_id = l.parent_id)
                  THEN 'missing' ELSE 'cycle' END AS ends
    FROM last s JOIN listing l ON l.listing_id = s.cur)
SELECT start_id AS listing_id,
       CASE WHEN ends = 'cycle'
            THEN list_min(list_slice(path, list_position(path, parent_id), len(path)))
            ELSE cur END AS root_id,
       CASE WHEN ends = 'cycle' THEN NULL ELSE CAST(depth AS INTEGER) END AS depth, ends
FROM ended"""
