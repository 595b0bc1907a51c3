"""Session helpers: recommended settings fill only what the session leaves unset, a
materialized frame keeps its rows after the cache is released, and long rows reach Python
operators in small batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwatch.session import RECOMMENDED_CONF, apply_recommended_conf, batch_bytes, materialize


def test_recommended_settings_keep_explicit_choices(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    spark.conf.set(key, "64m")
    try:
        applied = apply_recommended_conf(spark)
        assert key not in applied
        assert spark.conf.get(key) == "64m"
        for k, v in applied.items():
            assert spark.conf.get(k) == v
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_materialize_keeps_rows(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    out = materialize(df)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    assert not out.storageLevel.useMemory


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("a"), 2000).alias("text"))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with batch_bytes(spark, "100k"):
        got = [r.n for r in rows.mapInArrow(sizes, "n long").collect()]
    assert sum(got) >= 4_000_000 and max(got) < 150_000
    with pytest.raises(ValueError), batch_bytes(spark, "100k"):
        raise ValueError
    assert spark.conf.get(key) == before
