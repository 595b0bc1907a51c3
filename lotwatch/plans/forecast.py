"""Sold-out risk: which coming child-days will reach the sold-out threshold before their
date arrives.

The estimate is empirical and per child. Every past child-day ends with a final
utilization; a coming day that already holds ``u`` percent will finish at ``u`` or
above. So its risk is the share of the child's past days that, having reached at least
the ten-point bucket of ``u``, went on to sell out:

    risk = (sold_c + k * prior(b)) / (reached_c(b) + k)

``reached_c(b)`` counts the child's past days in bucket ``b`` or above, ``sold_c`` those
that sold out, and ``prior(b)`` is the same ratio over all children, with ``k`` pseudo
days shrinking children with little history towards it.

Everything is a grouped aggregate or an equi-join on ``(child, bucket)``: per child at
most eleven histogram rows, and the all-children prior is eleven rows, so the only
broadcast has a fixed size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import is_status, utilization_denominator, utilization_pct
from lotwatch.params import AlertParams, date_lit
from lotwatch.plans.soldout import daily_availability, distinct_airports
from lotwatch.sources.tables import Tables

FORECAST_COLUMNS = ["parent_id", "child_id", "slot_date", "lead_days", "capacity", "booked",
                    "utilization", "bucket", "history_reached", "history_soldout", "risk",
                    "at_risk"]


def _bucket(booked: str, capacity: str):
    """Ten-point utilization bucket ``floor(10 * booked / d)`` in integers: 0..9, and 10
    for a full day; 0 when ``d`` is NULL or 0."""
    b = F.col(booked).cast("long")
    d = utilization_denominator(F.col(booked), F.col(capacity)).cast("long")
    return F.coalesce(F.when(d > 0, F.floor(b * 10 / d)), F.lit(0)).cast("int")


def _sold(booked: str, capacity: str, pct: int):
    b = F.col(booked).cast("long")
    d = utilization_denominator(F.col(booked), F.col(capacity)).cast("long")
    return F.coalesce((d > 0) & (b * 100 >= d * pct), F.lit(False))


def child_days(t: Tables, p: AlertParams, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """One row per child-day in ``[start, end)`` of the sold-out reports' population:
    children of an ``active`` parent that carry the booking-mode attribute, capacity-1
    days left out. Booked counts follow the booking-mode rule (emptiest slot for
    ``yes``, else fullest); a child whose attribute rows disagree uses the fullest slot,
    as the sold-out detail reports the day if any of its rows qualifies.

    Columns: ``parent_id, child_id, slot_date, capacity, booked, bucket, sold``."""
    daily = daily_availability(t, p)
    if start is not None:
        daily = daily.filter(F.col("slot_date") >= date_lit(start))
    if end is not None:
        daily = daily.filter(F.col("slot_date") < date_lit(end))
    parents = (t.listing.filter(is_status("status", p.active_status))
               .select(F.col("listing_id").alias("parent_id")))
    children = (t.listing.select(F.col("listing_id").alias("child_id"), "parent_id")
                .join(parents, "parent_id", "left_semi"))
    modes = (t.listing_attr.filter(F.col("attr_key") == F.lit(p.mode_attr_key))
             .groupBy(F.col("listing_id").alias("child_id"))
             .agg(F.min(F.coalesce(is_status("attr_value", p.yes_flag), F.lit(False)))
                  .alias("all_yes")))
    dims = children.join(modes, "child_id")
    rows = (daily.join(dims, F.col("listing_id") == F.col("child_id"))
            .filter(F.col("capacity") != F.lit(p.excluded_capacity))
            .select("parent_id", "child_id", "slot_date", "capacity",
                    F.when(F.col("all_yes"), F.col("min_booked"))
                    .otherwise(F.col("max_booked")).alias("booked")))
    return rows.select("*", _bucket("booked", "capacity").alias("bucket"),
                       _sold("booked", "capacity", p.threshold_pct).alias("sold"))


def _cumulative(hist: DataFrame, keys: list[str]) -> DataFrame:
    """From ``(*keys, bucket, days, sold_days)`` to ``(*keys, bucket, reached, sold)``:
    per bucket ``b``, the days and sold days at ``b`` or above. Each histogram row is
    spread over the buckets at or below it (at most eleven), then summed."""
    spread = hist.select(*keys, F.explode(F.sequence(F.lit(0), F.col("bucket"))).alias("b"),
                         "days", "sold_days")
    return (spread.groupBy(*keys, F.col("b").alias("bucket"))
            .agg(F.sum("days").alias("reached"), F.sum("sold_days").alias("sold")))


def _histogram(history: DataFrame, keys: list[str]) -> DataFrame:
    return (history.groupBy(*keys, "bucket")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(F.col("sold"), 1)).alias("sold_days")))


def reach_curves(history: DataFrame) -> DataFrame:
    """Per child and bucket ``b``: ``reached``, its past days at bucket ``b`` or above,
    and ``sold``, those of them that sold out. Buckets above the child's highest seen
    bucket have no row (nothing reached them)."""
    return _cumulative(_histogram(history, ["child_id"]), ["child_id"])


def prior_curve(history: DataFrame) -> DataFrame:
    """All children together: ``(bucket, prior)``, the share of past days at bucket ``b``
    or above that sold out. At most eleven rows."""
    curve = _cumulative(_histogram(history, []), [])
    return curve.select("bucket", F.coalesce(F.try_divide(F.col("sold").cast("double"),
                                                          F.col("reached").cast("double")),
                                             F.lit(0.0)).alias("prior"))


def _risk(reached, sold, prior_rate, prior_days: float):
    """Shrunk share: ``(sold + k * prior) / (reached + k)``."""
    return ((sold.cast("double") + F.lit(prior_days) * prior_rate)
            / (reached.cast("double") + F.lit(prior_days)))


def score(days: DataFrame, history: DataFrame, prior_days: float = 5.0,
          cutoff: float = 0.5) -> DataFrame:
    """Attach ``history_reached``, ``history_soldout``, ``prior``, ``risk`` and ``at_risk``
    to child-days (``child_id``, ``bucket``), learned from the child-days of ``history``."""
    curves = reach_curves(history).select("child_id", "bucket",
                                          F.col("reached").alias("__reached"),
                                          F.col("sold").alias("__sold"))
    # At most eleven rows (one per bucket), so the broadcast has a fixed bound.
    prior = F.broadcast(prior_curve(history))
    out = days.join(curves, ["child_id", "bucket"], "left").join(prior, "bucket", "left")
    reached = F.coalesce(F.col("__reached"), F.lit(0)).cast("long")
    sold = F.coalesce(F.col("__sold"), F.lit(0)).cast("long")
    prior_rate = F.coalesce(F.col("prior"), F.lit(0.0))
    risk = _risk(reached, sold, prior_rate, prior_days)
    return (out.select(*days.columns, reached.alias("history_reached"),
                       sold.alias("history_soldout"), prior_rate.alias("prior"),
                       risk.alias("risk"))
            .withColumn("at_risk", F.col("risk") >= F.lit(cutoff)))


def soldout_risk_forecast(t: Tables, p: AlertParams, prior_days: float = 5.0,
                          cutoff: float = 0.5) -> DataFrame:
    """Coming child-days (from ``today``) not yet sold out, with their risk of selling out
    before the date, learned from the child's days before ``today``."""
    today = p.today_date
    history = child_days(t, p, end=today)
    coming = child_days(t, p, start=today).filter(~F.col("sold"))
    scored = score(coming, history, prior_days, cutoff)
    out = scored.select(
        "*", F.datediff("slot_date", date_lit(today)).alias("lead_days"),
        utilization_pct("booked", "capacity").alias("utilization"))
    return out.select(*FORECAST_COLUMNS)


def soldout_risk_backtest(t: Tables, p: AlertParams, split: str | None = None,
                          prior_days: float = 5.0, cutoff: float = 0.5,
                          held_out_days: int = 14) -> DataFrame:
    """Held-out check of the model: learn from child-days before ``split`` (default
    ``held_out_days`` before ``today``), predict the days from ``split`` to ``today``
    (already past, so their outcome is known) without looking at their bookings
    (bucket 0), and compare with predicting the all-children sold-out rate. One row:
    ``days, brier, baseline_brier, accuracy, baseline_accuracy``."""
    if split is None:
        today = dt.date.fromisoformat(p.today_date)
        split = (today - dt.timedelta(days=held_out_days)).isoformat()
    history = child_days(t, p, end=split)
    held = child_days(t, p, start=split, end=p.today_date)
    # Blind to the held-out bookings every day sits at bucket 0, where the prior is the
    # all-children sold-out rate of the history: the baseline that ignores the child.
    # It is one number, read once.
    prior = prior_curve(history).filter(F.col("bucket") == 0).first()
    base_rate = F.lit(prior["prior"] if prior else 0.0)
    curves = (reach_curves(history).filter(F.col("bucket") == 0)
              .select("child_id", F.col("reached").alias("__reached"),
                      F.col("sold").alias("__sold")))
    reached = F.coalesce(F.col("__reached"), F.lit(0))
    sold_before = F.coalesce(F.col("__sold"), F.lit(0))
    scored = (held.join(curves, "child_id", "left")
              .select("sold", base_rate.alias("base_rate"),
                      _risk(reached, sold_before, base_rate, prior_days).alias("risk"))
              .withColumn("at_risk", F.col("risk") >= F.lit(cutoff)))
    y = F.col("sold").cast("double")
    return (scored
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg((F.col("risk") - y) * (F.col("risk") - y)).alias("brier"),
                 F.avg((F.col("base_rate") - y) * (F.col("base_rate") - y)).alias("baseline_brier"),
                 F.avg((F.col("at_risk") == F.col("sold")).cast("double")).alias("accuracy"),
                 F.avg(((F.col("base_rate") >= F.lit(cutoff)) == F.col("sold")).cast("double"))
                 .alias("baseline_accuracy")))


def soldout_outlook_by_airport(t: Tables, p: AlertParams, prior_days: float = 5.0,
                               cutoff: float = 0.5) -> DataFrame:
    """Per airport and coming date: the children counted, those already sold out, those
    at risk of selling out, and the expected number sold out by the date (the sold-out
    children plus the risks of the others). Each child-day counts once at every distinct
    existing airport of its parent."""
    today = p.today_date
    history = child_days(t, p, end=today)
    coming = child_days(t, p, start=today)
    scored = score(coming.filter(~F.col("sold")), history, prior_days, cutoff)
    sold = coming.filter(F.col("sold")).select(
        "parent_id", "child_id", "slot_date", "sold", F.lit(1.0).alias("risk"),
        F.lit(False).alias("at_risk"))
    days = scored.select("parent_id", "child_id", "slot_date", "sold", "risk",
                         "at_risk").unionByName(sold)
    rows = days.join(distinct_airports(t), "parent_id")
    return (rows.groupBy("place_id", "slot_date")
            .agg(F.count(F.lit(1)).alias("children"),
                 F.count(F.when(F.col("sold"), 1)).alias("soldout_children"),
                 F.count(F.when(F.col("at_risk"), 1)).alias("at_risk_children"),
                 F.sum("risk").alias("expected_soldout")))
