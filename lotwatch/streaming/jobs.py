"""The streaming jobs: price alerts emitted once per change, the sold-out detail kept
current while availability arrives, hourly change counts and a current-price table.

Streams that keep a table hold their running values in the query's state store (a
streaming aggregation in update mode): each micro-batch emits the full current values of
just the keys it changed, and ``foreachBatch`` replaces those rows in a table
partitioned by day or hash bucket, then recomputes the outputs of the touched
partitions. Replacing full values makes a replayed batch idempotent, and a batch costs
the partitions it touches, not the stream's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import convert_zone, listing_label
from lotwatch.operators.aggregates import merge_slot_extremes, slot_extremes
from lotwatch.operators.joins import BROADCAST_MAX_ROWS, schedule_availability_join, spread_join
from lotwatch.params import AlertParams
from lotwatch.plans import pricing, soldout
from lotwatch.sources.tables import Tables
from lotwatch.session import materialize, staged
from lotwatch.streaming.common import (VersionedRows, path_exists, read_stream, read_written,
                                       replace_partitions, run_available)

CHANGE_KEY = ["schedule_id", "price", "modified_at"]


def new_changes(feed: DataFrame) -> DataFrame:
    """Distinct changes with a time, each emitted once however late or often it arrives.
    The dedupe state keeps every change key (use the RocksDB state store at scale)."""
    return feed.filter(F.col("modified_at").isNotNull()).dropDuplicates(CHANGE_KEY)


# ------------------------------------------------------------------- price alerts

def price_update_stream(spark: SparkSession, feed_path: str, t: Tables, p: AlertParams,
                        output_path: str, checkpoint: str, available_now: bool = True,
                        broadcast_rows: int = BROADCAST_MAX_ROWS):
    """Price update detail rows for every change of the feed, exactly once: each new
    distinct change is joined to the static catalogue (schedule, child, parent, base
    prices, airports) and appended to the output table.

    The catalogue side is joined once, when the query starts, into one table keyed by
    schedule and materialized in the shared folder; each micro-batch then makes a
    single join on ``schedule_id`` instead of re-reading five tables. Up to ``broadcast_rows``
    it is sent to every task, beyond that the join is salted, so a schedule that is repriced
    all day is never joined in one task. A restart picks up catalogue changes."""
    context = materialize(pricing.schedule_context(t))
    changes = new_changes(read_stream(spark, "schedule_price", feed_path)).select(
        "schedule_id", F.col("price").alias("new_price"), "modified_at")
    alerts = spread_join(changes, context, "schedule_id", ["modified_at", "new_price"], broadcast_rows).select(
        "place_code", "place_name", F.col("c_listing_id").alias("child_id"),
        listing_label("p_name", "c_name").alias("label"), "starts_at", "ends_at",
        "base_price", "new_price",
        convert_zone("modified_at", "UTC", p.local_tz).alias("updated_at"))
    writer = alerts.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return run_available(writer, checkpoint, available_now)


# ------------------------------------------------------------------- hourly counts

def _hour(column: str):
    """A zone-less timestamp cut to its hour; date_trunc would pass through the session's zone."""
    return F.concat(F.substring(F.col(column).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def price_change_rate_stream(spark: SparkSession, feed_path: str, output_root: str,
                             checkpoint: str, available_now: bool = True):
    """Hourly (UTC) counts of distinct changes and distinct schedules, kept current per
    window.

    The count per window and schedule is a streaming aggregation held in the query's
    state store, so each micro-batch emits (update mode) the current count of just the
    pairs it changed. Those rows replace the stored pairs in a table partitioned by
    day, and the windows of the touched days are recounted from it; a replayed batch
    writes the same values again."""
    root = output_root.rstrip("/")
    pairs_path, table_path = f"{root}/pairs", f"{root}/table"
    changes = new_changes(read_stream(spark, "schedule_price", feed_path))
    pairs = (changes.groupBy(_hour("modified_at").alias("window_start"), "schedule_id")
             .agg(F.count(F.lit(1)).alias("n")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("window_day", F.to_date("window_start"))
        # Touched days: a small set per batch (late changes add a few old days).
        touched = [r[0] for r in batch.select("window_day").distinct().collect()]
        if not touched:
            return
        merged = batch
        if path_exists(spark, pairs_path):
            kept = (spark.read.parquet(pairs_path).filter(F.col("window_day").isin(touched))
                    .join(batch.select("window_start", "schedule_id"),
                          ["window_start", "schedule_id"], "left_anti"))
            merged = kept.unionByName(batch)
        with staged(merged, "price-change-pairs") as merged:
            replace_partitions(merged, pairs_path, "window_day")
            counts = (merged.groupBy("window_day", "window_start")
                      .agg(F.sum("n").cast("long").alias("changes"),
                           F.count(F.lit(1)).alias("schedules")))
            replace_partitions(counts, table_path, "window_day")

    writer = pairs.writeStream.outputMode("update").foreachBatch(per_batch)
    return run_available(writer, checkpoint, available_now)


def read_change_rates(spark: SparkSession, output_root: str) -> DataFrame:
    table = read_written(spark, f"{output_root.rstrip('/')}/table",
                         "window_start timestamp_ntz, changes long, schedules long, window_day date")
    return table.select("window_start",
                        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "changes", "schedules")


# ------------------------------------------------------------------- current prices

LATEST_SCHEMA = ("schedule_id long, latest struct<modified_at: timestamp_ntz, price: decimal(12,2)>, "
                 "changes long")


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Both fields of a schedule only grow, so its current row holds the largest of each."""
    return rows.groupBy("schedule_id").agg(F.max("latest").alias("latest"), F.max("changes").alias("changes"))


def latest_price_stream(spark: SparkSession, feed_path: str, output_root: str,
                        checkpoint: str, available_now: bool = True, merge_every: int = 32):
    """Current price per schedule, upserted from each batch of new changes: the later
    time wins, then the greater non-NULL price; ``changes`` counts distinct changes.

    The current value per schedule is a streaming aggregation, kept in the query's state
    store, so each micro-batch emits (update mode) the full current row of just the
    schedules it changed. Only those rows are written; every ``merge_every`` batches they
    are merged into a new copy of the table (see :class:`VersionedRows`)."""
    table = VersionedRows(spark, f"{output_root.rstrip('/')}/table", LATEST_SCHEMA, _latest_rows, merge_every)
    changes = new_changes(read_stream(spark, "schedule_price", feed_path))
    current = (changes.groupBy("schedule_id")
               .agg(F.max(F.struct("modified_at", "price")).alias("latest"),
                    F.count(F.lit(1)).alias("changes")))
    writer = current.writeStream.outputMode("update").foreachBatch(table.add)
    return run_available(writer, checkpoint, available_now)


def read_latest_prices(spark: SparkSession, output_root: str) -> DataFrame:
    table = VersionedRows(spark, f"{output_root.rstrip('/')}/table", LATEST_SCHEMA, _latest_rows).read()
    return table.select("schedule_id", F.col("latest.price").alias("price"),
                        F.col("latest.modified_at").alias("modified_at"), "changes")


# ------------------------------------------------------------------- sold-out detail

def soldout_stream(spark: SparkSession, availability_path: str, t: Tables, p: AlertParams,
                   output_root: str, checkpoint: str, available_now: bool = True):
    """The sold-out detail kept current while availability rows arrive.

    The slot extremes per schedule and date (max capacity, min and max booked and
    available) are a streaming aggregation held in the query's state store, so each
    micro-batch emits (update mode) the full current extremes of just the schedule-days
    it changed, however often a sensor re-reports a slot. Those rows replace the stored
    ones in a table partitioned by date, and the sold-out rows of the touched dates are
    rebuilt from it. Every rebuilt date also gets a marker row (``present`` false), so a
    date whose rows all dropped out is still replaced. A replayed batch writes the same
    values again."""
    root = output_root.rstrip("/")
    extremes_path, table_path = f"{root}/extremes", f"{root}/table"
    slots = soldout.bookable_slots(read_stream(spark, "availability", availability_path), p,
                                   p.today_date)
    current = slot_extremes(slots, ["schedule_id", "slot_date"])
    # The catalogue side is derived once per query start (and materialized in the shared
    # folder), not again in every batch's rebuild.
    owners = materialize(t.schedule.select("schedule_id", "listing_id"))
    children = materialize(soldout.soldout_children(t, p))

    def rebuild(extremes: DataFrame, touched) -> DataFrame:
        daily = merge_slot_extremes(schedule_availability_join(extremes, owners),
                                    ["listing_id", "slot_date"])
        rows = (soldout.soldout_from_daily(daily, t, p, children).select(*soldout.DETAIL_COLUMNS)
                .withColumn("present", F.lit(True)))
        markers = spark.createDataFrame([(d,) for d in touched], "soldout_date date")
        for name, field in zip(soldout.DETAIL_COLUMNS, rows.schema.fields):
            if name != "soldout_date":
                markers = markers.withColumn(name, F.lit(None).cast(field.dataType))
        markers = markers.select(*soldout.DETAIL_COLUMNS).withColumn("present", F.lit(False))
        return rows.unionByName(markers).withColumn("slot_date", F.col("soldout_date"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Touched dates: a bounded set (the coming dates of the calendar).
        touched = [r[0] for r in batch.select("slot_date").distinct().collect()]
        if not touched:
            return
        merged = batch
        if path_exists(spark, extremes_path):
            kept = (spark.read.parquet(extremes_path).filter(F.col("slot_date").isin(touched))
                    .join(batch.select("schedule_id", "slot_date"),
                          ["schedule_id", "slot_date"], "left_anti"))
            merged = kept.unionByName(batch)
        with staged(merged, "slot-extremes") as merged:
            replace_partitions(merged, extremes_path, "slot_date")
            replace_partitions(rebuild(merged, touched), table_path, "slot_date")

    writer = current.writeStream.outputMode("update").foreachBatch(per_batch)
    return run_available(writer, checkpoint, available_now)


def read_soldout_table(spark: SparkSession, output_root: str) -> DataFrame:
    table = read_written(
        spark, f"{output_root.rstrip('/')}/table",
        "place_code string, place_name string, parent_id long, child_id long, label string, "
        "capacity int, booked int, available int, soldout_date date, utilization decimal(9,4), "
        "present boolean")
    return table.filter(F.col("present")).select(*soldout.DETAIL_COLUMNS)




def _stream_sql():
    from lotwatch.plans.pricing import _MATCHES_SQL
    from lotwatch.plans.sqltext import with_run_window

    deduped = ("(SELECT DISTINCT schedule_id, price, modified_at FROM schedule_price "
               "WHERE modified_at IS NOT NULL) sp")
    matches = (_MATCHES_SQL.strip().replace("FROM schedule_price sp", "FROM " + deduped)
               .replace("sp.modified_at > cut.{cutoff}", "TRUE"))
    return with_run_window("""
SELECT place_code, place_name, child_id, label, starts_at, ends_at, base_price, new_price,
       updated_at FROM matches""", matches)


# DuckDB reference SQL of the final tables the streams converge to.
PRICE_UPDATE_STREAM_SQL = _stream_sql()

PRICE_CHANGE_RATE_STREAM_SQL = """
WITH changes AS (SELECT DISTINCT schedule_id, price, modified_at FROM schedule_price
                 WHERE modified_at IS NOT NULL)
SELECT date_trunc('hour', modified_at) AS window_start,
       date_trunc('hour', modified_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS changes, count(DISTINCT schedule_id) AS schedules
FROM changes GROUP BY 1, 2"""
