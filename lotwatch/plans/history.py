"""The catalogue over time: every state a listing has held across the landed snapshots, and what past
alerts were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import convert_zone, hours_before, is_status, normalized
from lotwatch.operators.joins import bounded_broadcast
from lotwatch.params import AlertParams

STATE = ["parent_id", "name", "status", "service_id"]
HISTORY_COLUMNS = ["listing_id", "valid_from", "valid_to", *STATE]


def snapshot_runs(snapshots: DataFrame) -> DataFrame:
    """``(snapshot_at, run_no, next_at)``: the snapshots numbered in time order, with the one after.
    There is one row for each alert run, so all of them fit one small window."""
    order = Window.orderBy("snapshot_at")
    return snapshots.select("snapshot_at").distinct().select(
        "snapshot_at", F.row_number().over(order).alias("run_no"), F.lead("snapshot_at").over(order).alias("next_at"))


def one_state_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each listing once per snapshot. Of several rows, the one edited last counts, then the greatest
    status, parent, name and service, NULL lowest."""
    fields = ["modified_at", "status", "parent_id", "name", "service_id"]
    latest = snapshots.groupBy("listing_id", "snapshot_at").agg(F.max(F.struct(*fields)).alias("row"))
    return latest.select("listing_id", "snapshot_at", "row.*")


def listing_history(snapshots: DataFrame) -> DataFrame:
    """One row for each unbroken run of successive snapshots in which a listing held the same state.

    ``valid_from`` is the run's first snapshot and ``valid_to`` the first one after it, NULL if the run
    reaches the newest. A listing that misses a snapshot starts a new run when it returns. Edits that
    leave the state as it was (``modified_at`` alone) start none. A window holds one listing's
    snapshots, one row per alert run."""
    rows = one_state_per_snapshot(snapshots).join(bounded_broadcast(snapshot_runs(snapshots)), "snapshot_at")
    rows = rows.withColumn("state", F.struct(*STATE))
    own = Window.partitionBy("listing_id").orderBy("run_no")
    goes_on = ((F.lag("run_no").over(own) == F.col("run_no") - 1)
               & F.lag("state").over(own).eqNullSafe(F.col("state")))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    rows = rows.withColumn("starts", starts).withColumn("period", F.sum("starts").over(own))
    periods = rows.groupBy("listing_id", "period").agg(
        F.min("snapshot_at").alias("valid_from"), F.max_by("next_at", "run_no").alias("valid_to"),
        F.first("state").alias("state"))
    return periods.select("listing_id", "valid_from", "valid_to", "state.*")


LISTING_HISTORY_SQL = """
WITH runs AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS run_no,
                     lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
              FROM (SELECT DISTINCT snapshot_at FROM listing_snapshot)),
  ranked AS (
    SELECT s.*, r.run_no, r.next_at, row_number() OVER (
             PARTITION BY s.listing_id, s.snapshot_at
             ORDER BY s.modified_at DESC NULLS LAST, s.status DESC NULLS LAST, s.parent_id DESC NULLS LAST,
                      s.name DESC NULLS LAST, s.service_id DESC NULLS LAST) AS rn
    FROM listing_snapshot s JOIN runs r ON r.snapshot_at = s.snapshot_at),
  islands AS (
    SELECT *, run_no - row_number() OVER (
             PARTITION BY listing_id, parent_id, name, status, service_id ORDER BY run_no) AS island
    FROM ranked WHERE rn = 1)
SELECT listing_id, min(snapshot_at) AS valid_from, arg_max_null(next_at, run_no) AS valid_to,
       parent_id, name, status, service_id
FROM islands GROUP BY listing_id, parent_id, name, status, service_id, island"""


def deactivation_alert_audit(snapshots: DataFrame, p: AlertParams) -> DataFrame:
    """What each past run's deactivation alert was worth, against the catalogue of its time.

    Every snapshot but the first is a run, the one before it its last run. A child is off as in the
    full deactivation report. ``new`` was alerted and on before, ``repeat`` was alerted and off before,
    and ``missed`` went off without an alert."""
    rows = one_state_per_snapshot(snapshots)
    child = rows.select("snapshot_at", "parent_id", *[F.col(c).alias(f"c_{c}") for c in (
        "listing_id", "status", "service_id", "modified_at")])
    parent = rows.select("snapshot_at", F.col("listing_id").alias("parent_id"), *[F.col(c).alias(f"p_{c}") for c in (
        "status", "service_id", "modified_at")])
    pairs = child.join(parent, ["snapshot_at", "parent_id"])
    off = lambda side: is_status(f"{side}_status", p.inactive_status) & (F.col(f"{side}_service_id") == p.service_id)
    by_parent = off("p")
    by_child = off("c") & (normalized("p_status") != p.inactive_status)
    value = lambda name: F.when(by_parent, F.col(f"p_{name}")).otherwise(F.col(f"c_{name}"))
    runs = snapshot_runs(snapshots).withColumn("last_run", F.lag("snapshot_at").over(Window.orderBy("snapshot_at")))
    gone = pairs.filter(by_parent | by_child).select(
        "snapshot_at", F.col("c_listing_id").alias("child_id"), "parent_id", value("status").alias("status"),
        value("modified_at").alias("off_at")).join(bounded_broadcast(runs), "snapshot_at")
    cutoff = convert_zone(hours_before("last_run", p.inactive_lookback_hours), p.local_tz, "UTC")
    alerted = F.coalesce(F.col("off_at") > cutoff, F.lit(False))
    own = Window.partitionBy("child_id").orderBy("run_no")
    before = F.coalesce(F.lag("run_no").over(own) == F.col("run_no") - 1, F.lit(False))
    verdict = F.when(alerted & before, "repeat").when(alerted, "new").when(~before, "missed")
    return (gone.withColumn("verdict", verdict).filter(F.col("last_run").isNotNull() & F.col("verdict").isNotNull())
            .select(F.col("snapshot_at").alias("run_time"), "child_id", "verdict", "parent_id", "status"))


DEACTIVATION_ALERT_AUDIT_SQL = """
WITH runs AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS last_run
              FROM (SELECT DISTINCT snapshot_at FROM listing_snapshot)),
  listing AS (
    SELECT * FROM listing_snapshot QUALIFY row_number() OVER (
      PARTITION BY listing_id, snapshot_at
      ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST, parent_id DESC NULLS LAST,
               name DESC NULLS LAST, service_id DESC NULLS LAST) = 1),
  gone AS (
    SELECT c.snapshot_at, c.listing_id AS child_id, p.listing_id AS parent_id, c.status, c.modified_at AS off_at
    FROM listing c JOIN listing p ON p.listing_id = c.parent_id AND p.snapshot_at = c.snapshot_at
    WHERE lower(rtrim(c.status)) = 'in-active' AND lower(rtrim(p.status)) <> 'in-active' AND c.service_id = 45
    UNION
    SELECT c.snapshot_at, c.listing_id, p.listing_id, p.status, p.modified_at
    FROM listing c JOIN listing p ON p.listing_id = c.parent_id AND p.snapshot_at = c.snapshot_at
    WHERE lower(rtrim(p.status)) = 'in-active' AND p.service_id = 45),
  judged AS (
    SELECT g.*, r.last_run,
           coalesce(g.off_at > ((r.last_run - INTERVAL 2 HOUR) AT TIME ZONE 'America/Los_Angeles')
                                 AT TIME ZONE 'UTC', FALSE) AS alerted,
           EXISTS (SELECT 1 FROM gone b WHERE b.child_id = g.child_id AND b.snapshot_at = r.last_run) AS before
    FROM gone g JOIN runs r ON r.snapshot_at = g.snapshot_at)
SELECT snapshot_at AS run_time, child_id,
       CASE WHEN alerted AND before THEN 'repeat' WHEN alerted THEN 'new' ELSE 'missed' END AS verdict,
       parent_id, status
FROM judged WHERE last_run IS NOT NULL AND (alerted OR NOT before)"""
