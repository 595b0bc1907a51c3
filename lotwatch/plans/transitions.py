"""Status transitions of listings between successive landed snapshots of the catalogue.

The deactivation report flags any edit to an inactive listing after the cutoff, so one
switch-off alerts again on every later edit. Comparing landed copies instead reports a
change once, in the first snapshot that shows it. A re-spelling (``In-Active`` to
``in-active ``) is no change; NULL is a status of its own.

Snapshots are the landing's ``<root>/snapshot/listing/run=<yyyyMMddTHHmmss>`` folders,
one per run. Each listing's history is a window over its own rows (one per snapshot), so
a partition never holds more than one listing's snapshots; the ordered list of snapshot
times is one row per landing and is broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import normalized
from lotwatch.operators.joins import bounded_broadcast
from lotwatch.sources.sinks import run_token

TRANSITION_COLUMNS = ["listing_id", "parent_id", "from_snapshot", "to_snapshot", "old_status",
                      "new_status", "change", "modified_at"]


def read_listing_snapshots(spark: SparkSession, landing_root: str,
                           since: str | None = None) -> DataFrame:
    """The landed copies of ``listing`` under ``landing_root``, with their run as a
    ``snapshot_time`` (``timestamp_ntz``, local wall time of the run). With ``since``
    (a run time), only runs at or after it are read: the filter is on the run folder
    name, so the other copies are never listed for reading. Pass the previous run to
    compare just the last two snapshots."""
    df = (spark.read.option("basePath", f"{landing_root.rstrip('/')}/snapshot/listing")
          .parquet(f"{landing_root.rstrip('/')}/snapshot/listing/run=*"))
    run = F.col("run").cast("string")
    if since is not None:
        # Run folder names sort as their times do (yyyyMMddTHHmmss).
        df = df.filter(run >= F.lit(run_token(since)))
    return df.withColumn("snapshot_time",
                         F.to_timestamp_ntz(run, F.lit("yyyyMMdd'T'HHmmss"))).drop("run")


def status_transitions(snapshots: DataFrame, inactive: str = "in-active",
                       active: str = "active") -> DataFrame:
    """True changes between consecutive snapshots (``snapshot_time, listing_id,
    parent_id, status, modified_at``).

    ``change`` is ``deactivated`` (to ``inactive``), ``reactivated`` (from ``inactive``
    to ``active``), ``changed`` (any other status change), ``added`` (absent from the
    previous snapshot) or ``removed`` (absent from the next one). The first snapshot is
    the baseline: its listings are not reported as added."""
    times = snapshots.select("snapshot_time").distinct()
    order = Window.orderBy("snapshot_time")
    # One row per landed snapshot: the whole run history fits one small window.
    runs = bounded_broadcast(times.select(
        "snapshot_time",
        F.lag("snapshot_time").over(order).alias("run_before"),
        F.lead("snapshot_time").over(order).alias("run_after")))

    own = Window.partitionBy("listing_id").orderBy("snapshot_time")
    rows = snapshots.select(
        "listing_id", "parent_id", "status", "modified_at", "snapshot_time",
        F.lag("snapshot_time").over(own).alias("seen_before"),
        F.lag("status").over(own).alias("status_before"),
        F.lead("snapshot_time").over(own).alias("seen_after")).join(runs, "snapshot_time")

    new_state, old_state = normalized("status"), normalized("status_before")
    consecutive = F.col("seen_before").eqNullSafe(F.col("run_before"))
    kind = (F.when(F.col("run_before").isNull(), F.lit(None))
            .when(~consecutive, F.lit("added"))
            .when(new_state.eqNullSafe(old_state), F.lit(None))
            .when(new_state.eqNullSafe(F.lit(inactive)), F.lit("deactivated"))
            .when(old_state.eqNullSafe(F.lit(inactive)) & new_state.eqNullSafe(F.lit(active)),
                  F.lit("reactivated"))
            .otherwise(F.lit("changed")))
    changes = rows.select(
        "listing_id", "parent_id",
        F.when(consecutive, F.col("run_before")).alias("from_snapshot"),
        F.col("snapshot_time").alias("to_snapshot"),
        F.when(consecutive, F.col("status_before")).alias("old_status"),
        F.col("status").alias("new_status"), kind.alias("change"), "modified_at")

    gone = rows.filter(F.col("run_after").isNotNull()
                       & ~F.col("seen_after").eqNullSafe(F.col("run_after")))
    removals = gone.select(
        "listing_id", "parent_id", F.col("snapshot_time").alias("from_snapshot"),
        F.col("run_after").alias("to_snapshot"), F.col("status").alias("old_status"),
        F.lit(None).cast("string").alias("new_status"), F.lit("removed").alias("change"),
        "modified_at")
    return (changes.filter(F.col("change").isNotNull()).select(*TRANSITION_COLUMNS)
            .unionByName(removals.select(*TRANSITION_COLUMNS)))
