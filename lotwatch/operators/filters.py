"""Row filters. Time and date filters compare a column with a literal so that Catalyst
pushes them into the Parquet scan; status tests normalise case and trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import convert_zone, horizon_bounds, hours_before, is_status
from lotwatch.params import ts_lit


def project_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Pick, rename and compute columns in one projection: ``{output: source}`` where the
    source is a column name or a Column expression; ``"*"`` keeps every column first."""
    cols = []
    for out, source in mapping.items():
        if out == "*":
            cols.append(F.col("*"))
        else:
            cols.append((F.col(source) if isinstance(source, str) else source).alias(out))
    return df.select(*cols)


def status_filter(df: DataFrame, col: str, value: str, negate: bool = False) -> DataFrame:
    """Keep rows whose status equals (or, negated, differs from) ``value`` ignoring case
    and trailing spaces. NULL fails both tests."""
    test = is_status(col, value)
    return df.filter(~test if negate else test)


def code_filter(df: DataFrame, col: str, code: int) -> DataFrame:
    return df.filter(F.col(col) == F.lit(code))


def cutoff(last_run: str, hours: int, tz: str | None = None, to_tz: str = "UTC") -> Column:
    """``last_run - hours``; read as a wall time of ``tz`` and converted to ``to_tz`` when
    ``tz`` is given. Constant-folded into a single literal by Catalyst."""
    c = hours_before(ts_lit(last_run), hours)
    return convert_zone(c, tz, to_tz) if tz else c


def changed_since(df: DataFrame, col: str, last_run: str, hours: int,
                  tz: str | None = None) -> DataFrame:
    """Rows modified strictly after the cutoff, with no upper bound; NULL never qualifies."""
    return df.filter(F.col(col) > cutoff(last_run, hours, tz))


def date_horizon(df: DataFrame, col: str, today: str, days: int | None = None) -> DataFrame:
    """Inclusive forward date range from ``today``; open-ended without ``days``."""
    start, end = horizon_bounds(today, days)
    if end is None:
        return df.filter(F.col(col) >= start)
    return df.filter(F.col(col).between(start, end))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows equal to ``value``; NULLs are dropped too."""
    return df.filter(F.col(col) != F.lit(value))


def utilization_threshold(df: DataFrame, booked: str, capacity: str, pct: int) -> DataFrame:
    """Keep rows at least ``pct`` percent used, tested exactly in integers:
    ``100 * booked >= pct * d`` with ``d > 0`` (``d`` as in ``utilization_denominator``)."""
    b = F.col(booked).cast("long")
    c = F.col(capacity).cast("long")
    d = F.when(c < b, b).otherwise(c)
    return df.filter((d > 0) & (b * 100 >= d * pct))
