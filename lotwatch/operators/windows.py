"""Ordered per-key window operators that stay balanced when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: list[str], value_cols: list[str],
                      bucket: str, prefix: str = "previous_") -> DataFrame:
    """Attach the row just before each row in ``order`` within ``key``.

    A window partitioned by ``key`` alone would sort a hot key in one task. Instead the
    rows are windowed per ``(key, bucket)`` (``bucket`` must be monotone in ``order``,
    e.g. the day of a timestamp), and the first row of a bucket takes the last row of the
    key's previous bucket, found from one summary row per bucket.
    """
    ordered = F.struct(*[F.col(o) for o in order])
    carried = F.struct(*[F.col(c) for c in value_cols])
    inner = Window.partitionBy(key, bucket).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    with_prev = df.withColumn("__prev", F.lag(carried).over(inner))
    last_per_bucket = (df.groupBy(key, bucket)
                       .agg(F.max(F.struct(ordered.alias("o"), carried.alias("v"))).alias("__last")))
    across = Window.partitionBy(key).orderBy(bucket)
    prev_bucket = (last_per_bucket
                   .withColumn("__prev_bucket", F.lag(F.col("__last.v")).over(across))
                   .select(key, bucket, "__prev_bucket"))
    joined = with_prev.join(prev_bucket, [key, bucket], "inner")
    prev = F.coalesce(F.col("__prev"), F.col("__prev_bucket"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in value_cols])
