"""The conditions that split a table into parallel reads, tried on tables of their own: no database."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotwatch.sources.jdbc import HeavyKey, even_cuts, key_ranges


def test_even_cuts():
    assert even_cuts(1, 10, 5) == [3, 5, 7, 9]
    assert even_cuts(1, 2, 5) == [2] and even_cuts(4, 4, 5) == []


@pytest.mark.parametrize("has_heavy", [True, False])
def test_every_row_is_read_once_and_heavy_keys_in_parts(spark, has_heavy):
    rng = random.Random(1)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(60))
    rows = [(rng.randrange(3, 400), day()) for _ in range(900)] + [(None, day()), (9, None)]
    rows += [(77, day()) for _ in range(1000)] + [(77, None), (78, None)] if has_heavy else []
    heavy = [HeavyKey(77, 1001, dt.date(2026, 1, 1), dt.date(2026, 3, 1)), HeavyKey(78, 1, None, None)]
    conditions = key_ranges("k", 3, 399, 8, heavy if has_heavy else [], "d", 200)
    df = spark.createDataFrame(rows, "k long, d date")
    met = [F.expr(c).cast("int") for c in conditions]
    assert df.filter(sum(F.coalesce(m, F.lit(0)) for m in met) != 1).count() == 0
    sizes = df.agg(*[F.coalesce(F.sum(m), F.lit(0)) for m in met]).first()
    assert len(sizes) == (8 + 6 + 1 if has_heavy else 8) and max(sizes) < 300
