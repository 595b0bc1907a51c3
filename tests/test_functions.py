"""Column functions: labels, ASCII folding, status tests, utilization, text rendering."""

import html
from decimal import Decimal

from pyspark.sql import functions as F

from lotwatch.functions import (ascii_label, convert_zone, format_line, format_rows,
                                horizon_bounds, html_escape, is_status, listing_label,
                                utilization_pct)
from lotwatch.params import ts_lit


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_label_is_null_when_a_part_is_null(spark):
    assert one(spark, listing_label(F.lit("P"), F.lit("C"))) == "P -  C"
    assert one(spark, listing_label(F.lit("P"), F.lit(None).cast("string"))) is None


def test_ascii_label_replaces_each_code_point(spark):
    # Made-up name mixing accents, CJK and an emoji outside the basic plane.
    assert one(spark, ascii_label(F.lit("Café 東京 \U0001F697!"))) == "Caf? ?? ?!"


def test_status_ignores_case_and_trailing_spaces_only(spark):
    assert one(spark, is_status(F.lit("In-Active  "), "in-active")) is True
    assert one(spark, is_status(F.lit(" in-active"), "in-active")) is False
    assert one(spark, is_status(F.lit(None).cast("string"), "in-active")) is None


def test_utilization_cases(spark):
    def u(booked, capacity):
        return one(spark, utilization_pct(F.lit(booked).cast("int"), F.lit(capacity).cast("int")))
    assert u(9, 10) == Decimal("90.0000")
    assert u(41, 45) == Decimal("91.1111")
    assert u(2, 3) == Decimal("66.6667")
    assert u(12, 10) == Decimal("100.0000")
    assert u(3, 0) == Decimal("100.0000")
    assert u(0, 0) == Decimal("0.0000")
    assert u(None, 10) == Decimal("0.0000")
    assert u(5, None) == Decimal("0.0000")


def test_zone_conversion_is_independent_of_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = one(spark, convert_zone(ts_lit("2026-01-19 23:26:02"), "America/Los_Angeles", "UTC"))
            assert str(got) == "2026-01-20 07:26:02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_format_line_keeps_every_separator_and_escapes(spark):
    df = spark.createDataFrame(
        [(None, 'Tom\'s "<b>lot</b>" & co', Decimal("5.50"))],
        "a bigint, b string, c decimal(12,2)")
    line = df.select(html_escape(format_line(df)).alias("line")).first()["line"]
    assert "<" not in line and '"' not in line
    assert html.unescape(line) == 'None, Tom\'s "<b>lot</b>" & co, 5.50'


def test_format_rows_as_cells(spark):
    df = spark.createDataFrame([(None, "<b>x</b>", Decimal("1.00"))],
                               "a bigint, b string, c decimal(12,2)")
    cells = df.select(format_rows(df, "cells").alias("v")).first()["v"]
    assert cells == ["None", "&lt;b&gt;x&lt;/b&gt;", "1.00"]
    line = df.select(format_rows(df).alias("v")).first()["v"]
    assert line == "None, <b>x</b>, 1.00"


def test_horizon_bounds_are_inclusive_dates(spark):
    start, end = horizon_bounds("2026-01-20", 10)
    assert str(one(spark, start)) == "2026-01-20" and str(one(spark, end)) == "2026-01-30"
    start, end = horizon_bounds(ts_lit("2026-01-20 23:59:00"))
    assert str(one(spark, start)) == "2026-01-20" and end is None
