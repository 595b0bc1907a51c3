"""Deactivation reports: child listings switched off directly or through their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import is_status, listing_label, normalized
from lotwatch.operators.filters import cutoff
from lotwatch.operators.joins import parent_child_join, place_bridge_join
from lotwatch.operators.ordering import sort_report, union_distinct
from lotwatch.params import AlertParams
from lotwatch.plans.sqltext import with_run_window
from lotwatch.sources.tables import Tables

COLUMNS = ["parent_id", "child_id", "label", "status", "deactivated_at"]


def deactivation_cutoff(p: AlertParams):
    """``last_run`` minus the deactivation lookback, read as local time, in UTC."""
    return cutoff(p.last_run, p.inactive_lookback_hours, tz=p.local_tz)


def _off_in_service(listing: DataFrame, p: AlertParams, recent: bool) -> DataFrame:
    off = listing.filter(is_status("status", p.inactive_status)
                         & (F.col("service_id") == F.lit(p.service_id)))
    if recent:
        off = off.filter(F.col("modified_at") > deactivation_cutoff(p))
    return off


def _deactivations(t: Tables, p: AlertParams, recent: bool) -> DataFrame:
    cols = ["name", "status", "service_id", "modified_at"]
    # Child branch: the child itself was switched off; its parent is still on.
    child_rows = (parent_child_join(t.listing, cols, cols,
                                    children=_off_in_service(t.listing, p, recent))
                  .filter(normalized("p_status") != F.lit(p.inactive_status))
                  .select(F.col("p_listing_id").alias("parent_id"),
                          F.col("c_listing_id").alias("child_id"),
                          listing_label("p_name", "c_name").alias("label"),
                          F.col("c_status").alias("status"),
                          F.col("c_modified_at").alias("deactivated_at")))
    # Parent branch: the parent was switched off; every child goes with it.
    parent_rows = (parent_child_join(t.listing, [], cols,
                                     parents=_off_in_service(t.listing, p, recent))
                   .select(F.col("p_listing_id").alias("parent_id"),
                           F.col("c_listing_id").alias("child_id"),
                           F.col("p_name").alias("label"),
                           F.col("p_status").alias("status"),
                           F.col("p_modified_at").alias("deactivated_at")))
    return union_distinct(child_rows, parent_rows)


def deactivated_listings(t: Tables, p: AlertParams) -> DataFrame:
    """Children switched off after ``last_run - 2h`` (local, converted to UTC), directly
    or through their parent, ordered by parent."""
    return sort_report(_deactivations(t, p, recent=True), "parent_id", "child_id")


def deactivated_listings_full(t: Tables, p: AlertParams) -> DataFrame:
    """Every child currently off, directly or through its parent: the same rules with no
    time cutoff, for a full reconciliation."""
    return sort_report(_deactivations(t, p, recent=False), "parent_id", "child_id")


def deactivations_by_airport(t: Tables, p: AlertParams) -> DataFrame:
    """Recently deactivated children and their parents counted per airport of the parent."""
    rows = place_bridge_join(_deactivations(t, p, recent=True), t.listing_place, t.place,
                             key="parent_id", distinct_bridge=True)
    return (rows.groupBy("place_id")
            .agg(F.first("place_code").alias("place_code"),
                 F.first("place_name").alias("place_name"),
                 F.countDistinct("child_id").alias("children"),
                 F.countDistinct("parent_id").alias("parents")))


def listing_changes_since(t: Tables, p: AlertParams) -> DataFrame:
    """Every listing edited after the deactivation cutoff, unchanged, for downstream
    copies of the catalogue."""
    return t.listing.filter(F.col("modified_at") > deactivation_cutoff(p))


_BRANCHES_SQL = """
  SELECT p.listing_id AS parent_id, c.listing_id AS child_id, p.name || ' -  ' || c.name AS label,
         c.status, c.modified_at AS deactivated_at
  FROM listing c JOIN listing p ON c.parent_id = p.listing_id CROSS JOIN cut
  WHERE lower(rtrim(c.status)) = 'in-active' AND lower(rtrim(p.status)) <> 'in-active'
    AND c.service_id = 45 AND ({child_time})
  UNION
  SELECT p.listing_id, c.listing_id, p.name, p.status, p.modified_at
  FROM listing c JOIN listing p ON c.parent_id = p.listing_id CROSS JOIN cut
  WHERE lower(rtrim(p.status)) = 'in-active' AND p.service_id = 45 AND ({parent_time})"""

_RECENT = _BRANCHES_SQL.format(child_time="c.modified_at > cut.deact_cutoff",
                               parent_time="p.modified_at > cut.deact_cutoff")

DEACTIVATED_LISTINGS_SQL = with_run_window(_RECENT + "\nORDER BY parent_id, child_id")

DEACTIVATED_LISTINGS_FULL_SQL = with_run_window(
    _BRANCHES_SQL.format(child_time="TRUE", parent_time="TRUE") + "\nORDER BY parent_id, child_id")

DEACTIVATIONS_BY_AIRPORT_SQL = with_run_window("""
SELECT pl.place_id, pl.place_code, pl.place_name,
       count(DISTINCT r.child_id) AS children, count(DISTINCT r.parent_id) AS parents
FROM rows r JOIN (SELECT DISTINCT listing_id, place_id FROM listing_place) b
       ON b.listing_id = r.parent_id
     JOIN place pl ON pl.place_id = b.place_id
GROUP BY pl.place_id, pl.place_code, pl.place_name""", "rows AS (" + _RECENT + ")")

LISTING_CHANGES_SINCE_SQL = with_run_window(
    "SELECT l.* FROM listing l CROSS JOIN cut WHERE l.modified_at > cut.deact_cutoff")
