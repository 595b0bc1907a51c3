"""The five alert reports on a hand-made catalogue whose expected rows were worked out
by hand: cutoffs hit exactly, mixed-case statuses, non-ASCII names, the whole-day slot,
capacity 1, a zero denominator, overbooking and a missing attribute."""

import datetime as dt
from decimal import Decimal

import pytest

from lotwatch.params import AlertParams
from lotwatch.plans import deactivation, pricing, soldout
from tests.tables import tables

D = Decimal


@pytest.fixture(scope="module")
def fixture(spark):
    t = tables(
        spark,
        listing=[
            (1, None, "Alpha", "Active", 45, "2018-01-01 00:00:00"),
            (11, 1, "Café", "Active", 45, "2018-01-01 00:00:00"),
            (12, 1, "Valet", "In-Active", 45, "2018-04-13 16:25:01"),
            (13, 1, "Roof", "in-active", 45, "2018-04-13 16:25:00"),
            (14, 1, "Bus", "in-active", 46, "2018-04-13 18:00:00"),
            (2, None, "Beta", "in-active", 45, "2018-04-13 17:00:00"),
            (21, 2, "Self", "Active", 45, "2018-01-01 00:00:00"),
            (22, 2, "Covered", "in-active", 45, "2018-04-13 18:00:00"),
            (3, None, "Gamma", "in-active", 45, "2018-04-13 17:00:00"),
            (4, None, "Delta", "in-active", 45, "2018-01-01 00:00:00"),
            (41, 4, "Self", "in-active", 45, "2018-04-13 18:00:00"),
        ],
        place=[(1, "SFO", "San Francisco"), (2, "OAK", "Oakland")],
        listing_place=[(1, 1), (1, 2), (2, 1)],
        listing_price=[(11, "10.00"), (21, "8.00")],
        schedule=[(101, 11, "2018-04-01 00:00:00", "2018-05-01 00:00:00"),
                  (102, 12, "2018-04-01 00:00:00", "2018-05-01 00:00:00"),
                  (103, 13, "2018-04-01 00:00:00", "2018-05-01 00:00:00"),
                  (201, 21, "2018-04-01 00:00:00", "2018-05-01 00:00:00")],
        schedule_price=[(101, "12.50", "2018-04-13 01:00:00"),
                        (101, "11.00", "2018-04-12 23:25:00"),
                        (102, "20.00", "2018-04-13 20:00:00"),
                        (201, "8.00", "2018-04-13 20:00:00")],
        listing_attr=[(11, 38, "No"), (12, 38, "yes"), (13, 39, "Yes"), (21, 38, "No")],
        availability=[
            (101, "2018-04-12", "12:00:00", 10, 10, 0),
            (101, "2018-04-13", "12:00:00", 10, 9, 1),
            (101, "2018-04-13", "18:00:00", 10, 2, 8),
            (101, "2018-04-14", "23:59:00", 10, 10, 0),
            (101, "2018-04-15", "12:00:00", 1, 1, 0),
            (101, "2018-04-16", "12:00:00", 0, 0, 0),
            (101, "2018-04-24", "12:00:00", 10, 12, -2),
            (102, "2018-04-13", "12:00:00", 10, 10, 0),
            (102, "2018-04-13", "18:00:00", 10, 2, 8),
            (102, "2018-04-23", "12:00:00", 45, 41, 4),
            (103, "2018-04-13", "12:00:00", 10, 10, 0),
            (201, "2018-04-13", "12:00:00", 10, 10, 0),
        ],
        run_log=[("2018-04-13 11:25:00",)],
    )
    p = AlertParams(run_time="2018-04-13 15:25:00", last_run="2018-04-13 11:25:00")
    return t, p


def ts(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


def test_deactivated_listings(fixture):
    t, p = fixture
    rows = [tuple(r) for r in deactivation.deactivated_listings(t, p).collect()]
    assert rows == [
        (1, 12, "Alpha -  Valet", "In-Active", ts("2018-04-13 16:25:01")),
        (2, 21, "Beta", "in-active", ts("2018-04-13 17:00:00")),
        (2, 22, "Beta", "in-active", ts("2018-04-13 17:00:00")),
    ]


def test_price_update_detail(fixture):
    t, p = fixture
    rows = [tuple(r) for r in pricing.price_update_detail(t, p).collect()]
    start, end = ts("2018-04-01 00:00:00"), ts("2018-05-01 00:00:00")
    assert rows == [
        ("OAK", "Oakland", 11, "Alpha -  Café", start, end, D("10.00"), D("12.50"), ts("2018-04-12 18:00:00")),
        ("SFO", "San Francisco", 11, "Alpha -  Café", start, end, D("10.00"), D("12.50"), ts("2018-04-12 18:00:00")),
        ("SFO", "San Francisco", 21, "Beta -  Self", start, end, D("8.00"), D("8.00"), ts("2018-04-13 13:00:00")),
    ]


def test_price_update_summary(fixture):
    t, p = fixture
    rows = [tuple(r) for r in pricing.price_update_summary(t, p).collect()]
    assert rows == [("OAK", "Oakland", 11, "Alpha -  Caf?"), ("SFO", "San Francisco", 21, "Beta -  Self")]


def test_soldout_detail(fixture):
    t, p = fixture
    rows = [tuple(r) for r in soldout.soldout_detail(t, p).collect()]
    expected = []
    for code, name in [("OAK", "Oakland"), ("SFO", "San Francisco")]:
        expected += [
            (code, name, 1, 11, "Alpha -  Café", 10, 9, 1, day("2018-04-13"), D("90.0000")),
            (code, name, 1, 12, "Alpha -  Valet", 45, 41, 4, day("2018-04-23"), D("91.1111")),
            (code, name, 1, 11, "Alpha -  Café", 10, 12, -2, day("2018-04-24"), D("100.0000")),
        ]
    assert rows == expected


def test_soldout_summary(fixture):
    t, p = fixture
    rows = [tuple(r) for r in soldout.soldout_summary(t, p).collect()]
    assert rows == [("OAK", "Oakland", 1, 11, "Alpha -  Caf?", "2018-04-13, 2018-04-23")]


def test_summaries_from_details_agree(fixture):
    t, p = fixture
    from_detail = pricing.summary_from_detail(pricing.price_update_detail(t, p))
    assert from_detail.collect() == pricing.price_update_summary(t, p).collect()
    from_rows = soldout.summary_from_rows(soldout.soldout_detail(t, p), p)
    assert from_rows.collect() == soldout.soldout_summary(t, p).collect()


def test_empty_inputs_give_empty_reports(spark):
    t = tables(spark)
    p = AlertParams()
    for plan in (deactivation.deactivated_listings, pricing.price_update_detail,
                 pricing.price_update_summary, soldout.soldout_detail, soldout.soldout_summary):
        assert plan(t, p).count() == 0
