"""Aggregations: slot extremes, one row per key and ordered distinct lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_extremes(df: DataFrame, keys: list[str], capacity: str = "capacity",
                  booked: str = "booked", available: str = "available",
                  count_rows: bool = False) -> DataFrame:
    """Per key: max capacity, max and min booked, max and min available, NULLs skipped.

    The five aggregates are decomposable, so the same function can run first per
    schedule and date (a map-side combine that shrinks a hot schedule to one row per day)
    and then again over the partial results."""
    aggs = [F.max(capacity).alias("capacity"), F.max(booked).alias("max_booked"),
            F.min(booked).alias("min_booked"), F.max(available).alias("max_available"),
            F.min(available).alias("min_available")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("slot_rows"))
    return df.groupBy(*keys).agg(*aggs)


def merge_slot_extremes(df: DataFrame, keys: list[str], count_rows: bool = False) -> DataFrame:
    """Second level of :func:`slot_extremes` over already aggregated rows."""
    aggs = [F.max("capacity").alias("capacity"), F.max("max_booked").alias("max_booked"),
            F.min("min_booked").alias("min_booked"),
            F.max("max_available").alias("max_available"),
            F.min("min_available").alias("min_available")]
    if count_rows:
        aggs.append(F.sum("slot_rows").alias("slot_rows"))
    return df.groupBy(*keys).agg(*aggs)


def one_row_per_key(df: DataFrame, keys: list[str], cols: list[str],
                    extra_aggs: list | None = None) -> DataFrame:
    """One row per key carrying the least ``cols`` tuple, compared field by field with
    NULLs first, so all fields come from one real row."""
    pick = F.min(F.struct(*[F.col(c) for c in cols])).alias("__least")
    out = df.groupBy(*keys).agg(pick, *(extra_aggs or []))
    return out.select(*keys, *[F.col(f"__least.{c}").alias(c) for c in cols],
                      *[c for c in out.columns if c not in keys and c != "__least"])


def ordered_distinct_list(values, sep: str = ", "):
    """Aggregate expression: the distinct values as text, ascending, joined by ``sep``.
    For ISO dates text order is date order."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)
