"""Runnable jobs: one function per report or analysis, taking a Spark session and the
folder holding the catalogue's Parquet tables (``<source_dir>/<table>.parquet``).

Each job resolves the run window from the run log (default run time
2026-01-20 15:25:00, local), builds its plan and returns the result DataFrame. Jobs that
write tables, exports or streaming state do so in a new folder under the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.params import DEFAULT_RUN_TIME, AlertParams, resolve_params
from lotwatch.plans import (bookings, catalogue, deactivation, digest, forecast, history, offers,
                            pricing, quality, runs, soldout, transitions)
from lotwatch.session import fresh_dir
from lotwatch.sources import sinks, snapshot, sql
from lotwatch.sources.tables import Tables, read_table, read_tables, table_path
from lotwatch.streaming import jobs as streams


def _load(spark: SparkSession, source_dir: str, run_time: str) -> tuple[Tables, AlertParams]:
    t = read_tables(spark, source_dir)
    return t, resolve_params(t.run_log, run_time)


# ---------------------------------------------------------------- alert reports

def deactivated_listings(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return deactivation.deactivated_listings(t, p)


def deactivated_listings_full(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return deactivation.deactivated_listings_full(t, p)


def deactivations_by_airport(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return deactivation.deactivations_by_airport(t, p)


def listing_changes_since(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    path = sinks.run_path(fresh_dir(spark, "listing_changes"), "listing_changes", run_time)
    sinks.write_table(deactivation.listing_changes_since(t, p), path, key=["listing_id"])
    return spark.read.parquet(path)


def price_update_detail(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.price_update_detail(t, p)


def price_update_detail_utc_cutoff(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.price_update_detail_utc_cutoff(t, p)


def price_update_summary(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.price_update_summary(t, p)


def updated_children_by_airport(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.updated_children_by_airport(t, p)


def approx_updated_children_by_airport(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.approx_updated_children_by_airport(t, p)


def soldout_detail(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.soldout_detail(t, p)


def soldout_summary(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.soldout_summary(t, p)


def soldout_summary_by_child(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.soldout_summary_by_child(t, p)


def parameterized_report(spark, source_dir, report=sql.SWITCHED_OFF_REPRICING, lookback=12,
                         run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """An analyst's own report text, by default the price changes on switched-off listings."""
    t, p = _load(spark, source_dir, run_time)
    return sql.run_report(spark, t, report, p, lookback)


def soldout_alerts_once(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return bookings.soldout_alerts_once(t, read_table(spark, source_dir, "availability_pace"), p)


# ---------------------------------------------------------------- outputs and runs

def alert_digest(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    root = fresh_dir(spark, "alert_digest")
    rows = digest.digest_rows(spark, deactivation.deactivated_listings(t, p),
                              pricing.price_update_summary(t, p),
                              soldout.soldout_summary(t, p), p,
                              stage_path=sinks.run_path(root, "digest_lines", run_time))
    sinks.write_table(rows, sinks.run_path(root, "alert_digest", run_time))
    return runs.read_digest(spark, root, run_time)


def soldout_export(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    path = sinks.run_path(fresh_dir(spark, "soldout_export"), "soldout_export", run_time)
    sinks.export_csv(soldout.soldout_detail(t, p), path, sinks.SOLDOUT_LABELS,
                     p.last_run, p.run_time)
    return sinks.read_csv_export(spark, path, sinks.SOLDOUT_LABELS)


def price_update_export(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    path = sinks.run_path(fresh_dir(spark, "price_update_export"), "price_update_export",
                          run_time)
    sinks.export_csv(pricing.price_update_detail(t, p), path, sinks.PRICE_UPDATE_LABELS,
                     p.last_run, p.run_time)
    return sinks.read_csv_export(spark, path, sinks.PRICE_UPDATE_LABELS)


def scheduled_alert_run(spark, source_dir, run_time=DEFAULT_RUN_TIME,
                        output_root: str | None = None, land_sources: bool = False) -> DataFrame:
    t = read_tables(spark, source_dir, declared=not land_sources)
    root = output_root or fresh_dir(spark, "alert_run")
    return runs.scheduled_alert_run(spark, t, root, run_time, land_sources=land_sources)


def source_snapshot_load(spark, source_dir, run_time=DEFAULT_RUN_TIME,
                         output_root: str | None = None) -> DataFrame:
    t = read_tables(spark, source_dir, declared=False)
    landed = snapshot.land_snapshot(spark, t, output_root or fresh_dir(spark, "snapshot"),
                                    run_time)
    return snapshot.landed_counts(landed)


def alert_backfill(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return runs.alert_backfill(t, p)


def price_alert_replay(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return runs.price_alert_replay(t, p)


# ---------------------------------------------------------------- streaming

def price_update_stream(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    root = fresh_dir(spark, "price_update_stream")
    streams.price_update_stream(spark, table_path(source_dir, "schedule_price"), t, p,
                                f"{root}/alerts", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def soldout_stream(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    root = fresh_dir(spark, "soldout_stream")
    streams.soldout_stream(spark, table_path(source_dir, "availability"), t, p,
                           f"{root}/out", f"{root}/checkpoint")
    return streams.read_soldout_table(spark, f"{root}/out")


def price_change_rate_stream(spark, source_dir) -> DataFrame:
    root = fresh_dir(spark, "price_change_rate_stream")
    streams.price_change_rate_stream(spark, table_path(source_dir, "schedule_price"),
                                     f"{root}/out", f"{root}/checkpoint")
    return streams.read_change_rates(spark, f"{root}/out")


def latest_price_stream(spark, source_dir) -> DataFrame:
    root = fresh_dir(spark, "latest_price_stream")
    streams.latest_price_stream(spark, table_path(source_dir, "schedule_price"),
                                f"{root}/out", f"{root}/checkpoint")
    return streams.read_latest_prices(spark, f"{root}/out")


def listing_status_transitions(spark, source_dir) -> DataFrame:
    """Status changes between the successive copies of ``listing`` that the alert runs kept."""
    snaps = history.one_state_per_snapshot(read_table(spark, source_dir, "listing_snapshot"))
    return transitions.status_transitions(snaps.withColumnRenamed("snapshot_at", "snapshot_time"))


def landed_status_transitions(spark, landing_root, since: str | None = None) -> DataFrame:
    """Status changes between the successive snapshots landed under ``landing_root``
    (the ``output_root`` of :func:`source_snapshot_load`), from the run ``since`` on."""
    snaps = transitions.read_listing_snapshots(spark, landing_root, since)
    return transitions.status_transitions(snaps)


# ---------------------------------------------------------------- pricing analyses

def latest_schedule_price(spark, source_dir) -> DataFrame:
    t = read_tables(spark, source_dir)
    path = f"{fresh_dir(spark, 'latest_schedule_price')}/table"
    sinks.write_table(pricing.latest_schedule_price(t), path, key=["schedule_id"])
    return spark.read.parquet(path)


def price_change_deltas(spark, source_dir) -> DataFrame:
    return pricing.price_change_deltas(read_tables(spark, source_dir))


def frequent_repricing(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.frequent_repricing(t, p)


def price_vs_base_gap(spark, source_dir) -> DataFrame:
    return pricing.price_vs_base_gap(read_tables(spark, source_dir))


def price_changes_by_airport_day(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return pricing.price_changes_by_airport_day(t, p)


def duplicate_price_changes(spark, source_dir) -> DataFrame:
    return pricing.duplicate_price_changes(read_tables(spark, source_dir))


def approx_heavy_repricers(spark, source_dir) -> DataFrame:
    return pricing.approx_heavy_repricers(read_tables(spark, source_dir))


# ---------------------------------------------------------------- sold-out analyses

def daily_availability(spark, source_dir) -> DataFrame:
    t = read_tables(spark, source_dir)
    path = f"{fresh_dir(spark, 'daily_availability')}/table"
    daily = soldout.daily_availability(t)
    sinks.write_table(daily, path, partition_by=["slot_date"])
    return spark.read.schema(daily.schema).parquet(path).select(
        "listing_id", "slot_date", "capacity", "max_booked", "min_booked", "max_available",
        "min_available", "slot_rows")


def soldout_by_airport_day(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.soldout_by_airport_day(t, p)


def soldout_streaks(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.soldout_streaks(t, p)


def utilization_histogram(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.utilization_histogram(t, p)


def approx_utilization_quantiles(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.approx_utilization_quantiles(t, p)


def airport_capacity_by_date(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.airport_capacity_by_date(t, p)


def parent_soldout_share(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.parent_soldout_share(t, p)


def children_without_availability(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return soldout.children_without_availability(t, p)


def daily_capacity_conflicts(spark, source_dir) -> DataFrame:
    return soldout.daily_capacity_conflicts(read_tables(spark, source_dir))


def soldout_risk_forecast(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return forecast.soldout_risk_forecast(t, p)


def soldout_outlook_by_airport(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return forecast.soldout_outlook_by_airport(t, p)


def soldout_risk_backtest(spark, source_dir, run_time=DEFAULT_RUN_TIME,
                          split: str | None = None) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return forecast.soldout_risk_backtest(t, p, split)


def booked_value_by_airport_month(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return bookings.booked_value_by_airport_month(t, p)


def booking_pace_outlook(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return bookings.booking_pace_outlook(t, read_table(spark, source_dir, "availability_pace"), p)


# ---------------------------------------------------------------- offers

def offer_calendar(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    path, calendar = f"{fresh_dir(spark, 'offer_calendar')}/table", offers.offer_calendar(t, p)
    sinks.write_table(calendar, path, key=["slot_date", "child_id"])
    return spark.read.schema(calendar.schema).parquet(path)


def soldout_alternatives(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return offers.soldout_alternatives(t, p)


def airport_price_position(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return offers.airport_price_position(t, p)


# ---------------------------------------------------------------- catalogue

def deactivation_alert_audit(spark, source_dir) -> DataFrame:
    return history.deactivation_alert_audit(read_table(spark, source_dir, "listing_snapshot"), AlertParams())


def listing_history(spark, source_dir) -> DataFrame:
    path = f"{fresh_dir(spark, 'listing_history')}/table"
    periods = history.listing_history(read_table(spark, source_dir, "listing_snapshot"))
    sinks.write_table(periods, path, key=["listing_id"])
    return spark.read.schema(periods.schema).parquet(path)


def listing_hierarchy(spark, source_dir) -> DataFrame:
    return catalogue.listing_hierarchy(read_tables(spark, source_dir))


def listing_airports(spark, source_dir) -> DataFrame:
    return catalogue.listing_airports(read_tables(spark, source_dir))


def listing_attr_pivot(spark, source_dir) -> DataFrame:
    return catalogue.listing_attr_pivot(read_tables(spark, source_dir))


def status_census(spark, source_dir) -> DataFrame:
    return catalogue.status_census(read_tables(spark, source_dir))


def airport_inventory(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    t, p = _load(spark, source_dir, run_time)
    return catalogue.airport_inventory(t, p)


def listing_root_ancestor(spark, source_dir) -> DataFrame:
    return catalogue.listing_root_ancestor(read_tables(spark, source_dir))


def airport_operator_groups(spark, source_dir) -> DataFrame:
    return catalogue.airport_operator_groups(read_tables(spark, source_dir))


# ---------------------------------------------------------------- data quality

def hierarchy_anomalies(spark, source_dir) -> DataFrame:
    return quality.hierarchy_anomalies(read_tables(spark, source_dir))


def parents_without_airport(spark, source_dir) -> DataFrame:
    return quality.parents_without_airport(read_tables(spark, source_dir))


def dangling_references(spark, source_dir) -> DataFrame:
    return quality.dangling_references(read_tables(spark, source_dir))


def conflicting_mode_flags(spark, source_dir, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return quality.conflicting_mode_flags(read_tables(spark, source_dir), AlertParams())


def duplicate_base_prices(spark, source_dir) -> DataFrame:
    return quality.duplicate_base_prices(read_tables(spark, source_dir))


def availability_quarantine(spark, source_dir) -> DataFrame:
    root = fresh_dir(spark, "availability_quarantine")
    return quality.split_availability(read_tables(spark, source_dir), f"{root}/clean",
                                      f"{root}/quarantine")


def invalid_schedules(spark, source_dir) -> DataFrame:
    return quality.invalid_schedules(read_tables(spark, source_dir))


def overlapping_schedules(spark, source_dir) -> DataFrame:
    return quality.overlapping_schedules(read_tables(spark, source_dir))


def place_code_issues(spark, source_dir) -> DataFrame:
    return quality.place_code_issues(read_tables(spark, source_dir))


def run_log_audit(spark, source_dir) -> DataFrame:
    return quality.run_log_audit(read_tables(spark, source_dir))
