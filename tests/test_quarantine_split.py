"""Splitting availability writes every input row to exactly one of the two tables: clean
rows unchanged with their six columns, suspect rows with their reasons."""

from collections import Counter

from lotwatch import read_tables
from lotwatch.plans import quality
from tests.conftest import data_dir


def test_split_keeps_every_row_once(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    quarantined = quality.split_availability(t, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.columns == quality.AVAILABILITY_COLUMNS
    assert quarantined.columns == quality.AVAILABILITY_COLUMNS + ["reasons"]
    assert quarantined.filter("size(reasons) = 0").count() == 0
    key = lambda r: tuple(str(v) for v in r)
    both = Counter(map(key, clean.collect())) + Counter(
        map(key, quarantined.select(*quality.AVAILABILITY_COLUMNS).collect()))
    assert both == Counter(map(key, t.availability.collect()))
