"""The offer calendar and what is built on it: hand-worked cases and the reference SQL."""

import datetime as dt
from decimal import Decimal as D

import pytest

from lotwatch import jobs
from lotwatch.params import AlertParams
from lotwatch.plans import history, offers
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_over_folder, rows_of
from tests.tables import tables

P = AlertParams(run_time="2026-01-20 15:25:00", last_run="2026-01-20 11:25:00")
DAY = dt.date(2026, 1, 21)


@pytest.fixture(scope="module")
def market(spark):
    """One airport on one day: child 10 sold out at 20.00, others with room at prices around it."""
    prices = {10: "20.00", 11: "18.00", 12: "22.00", 13: "22.00", 14: "18.00", 15: "30.00", 16: None, 17: "20.00"}
    return tables(
        spark, place=[(7, "SFO", "San Francisco")], listing_place=[(1, 7), (1, 7)],
        listing=[(1, None, "Lot", "active ", 45, None)] + [
            (c, 1, f"n{c}", "Active", 45 if c != 17 else 46, None) for c in prices],
        listing_attr=[(10, 38, "no"), (12, 38, "Yes")],
        schedule=[(100 + c, c, None, None) for c in prices],
        schedule_price=[(100 + c, v, "2026-01-01 00:00:00") for c, v in prices.items()],
        availability=[(100 + c, str(DAY), "12:00:00", 10, 10 if c == 10 else 4, 0 if c == 10 else 6) for c in prices]
        + [(112, str(DAY), "13:00:00", 10, 1, 9), (111, str(DAY), "13:00:00", 10, 1, 9)])


def test_offers_worked_out_by_hand(market):
    got = {r.child_id: (r.free, r.price) for r in offers.offer_calendar(market, P).collect()}
    assert got == {11: (6, D(18)), 12: (9, D(22)), 13: (6, D(22)), 14: (6, D(18)), 15: (6, D(30)), 16: (6, None)}


def test_closest_alternatives_first(market):
    assert rows_of(offers.soldout_alternatives(market, P)) == [
        (10, DAY, 7, 1, 11, D(18), 6), (10, DAY, 7, 2, 14, D(18), 6), (10, DAY, 7, 3, 12, D(22), 9)]


def test_price_positions_worked_out_by_hand(market):
    got = {r.child_id: (r.offers, r.cheaper, r.median_price) for r in offers.airport_price_position(market, P).collect()}
    assert got == {11: (5, 0, D(22)), 14: (5, 0, D(22)), 12: (5, 2, D(22)), 13: (5, 2, D(22)), 15: (5, 4, D(22))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (jobs.offer_calendar, offers.OFFER_CALENDAR_SQL), (jobs.soldout_alternatives, offers.SOLDOUT_ALTERNATIVES_SQL),
    (jobs.airport_price_position, offers.AIRPORT_PRICE_POSITION_SQL),
    (jobs.deactivation_alert_audit, history.DEACTIVATION_ALERT_AUDIT_SQL)],
    ids=["calendar", "alternatives", "position", "audit"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duck_over_folder(data_dir(folder)), sql)
