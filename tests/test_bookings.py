"""Booked value, booking pace and alerts sent once: hand-worked cases and the reference SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from lotwatch import jobs
from lotwatch.params import AlertParams
from lotwatch.plans import bookings
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_over_folder, rows_of
from tests.tables import frame, tables

P = AlertParams(run_time="2026-01-20 15:25:00", last_run="2026-01-20 11:25:00")
DAY = dt.date.fromisoformat


@pytest.fixture(scope="module")
def catalogue():
    return dict(
        listing=[(1, None, "Alpha", "Active", 45, None), (11, 1, "Roof", "Active", 45, None),
                 (12, 1, "Hall", "Active", 45, None), (2, None, "Beta", "in-active", 45, None),
                 (21, 2, "Yard", "Active", 45, None), (31, 3, "Orphan", "Active", 45, None)],
        place=[(7, "SFO", "San Francisco"), (8, "OAK", "Oakland")],
        listing_place=[(1, 7), (1, 7), (1, 8), (1, 99), (2, 8)],
        schedule=[(101, 11, None, None), (102, 12, None, None), (201, 21, None, None), (301, 31, None, None)],
        listing_attr=[(11, 38, "No"), (12, 38, "yes"), (12, 38, "YES "), (21, 38, "No")])


def test_price_in_force_worked_out_by_hand(spark, catalogue):
    t = tables(spark, **catalogue, availability=[
        (101, "2026-01-10", "12:00:00", 9, 2, 0), (101, "2026-01-11", "12:00:00", 9, 3, 0),
        (101, "2026-01-11", "13:00:00", 9, 1, 0), (101, "2026-01-11", "23:59:00", 9, 9, 0),
        (101, "2026-01-12", "12:00:00", 9, 4, 0), (101, "2026-01-13", "12:00:00", 9, None, 0),
        (101, "2026-02-01", "12:00:00", 9, 5, 0), (201, "2026-01-11", "12:00:00", 9, 6, 0),
        (301, "2026-01-11", "12:00:00", 9, 7, 0)],
        schedule_price=[
            (101, "10.00", "2026-01-11 07:59:59"),  # 23:59:59 on the 10th in Los Angeles: from the 11th on
            (101, "20.00", "2026-01-11 08:00:00"), (101, None, "2026-01-11 08:00:00"),  # midnight: from the 12th
            (101, "30.00", "2026-01-15 00:00:00"), (101, None, "2026-01-16 00:00:00")])  # no price since
    january, february = DAY("2026-01-01"), DAY("2026-02-01")
    worth = Decimal(3 * 10 + 4 * 20)
    assert rows_of(bookings.booked_value_by_airport_month(t, P)) == [
        (7, january, 9, worth, 2), (7, february, 5, Decimal(0), 5),
        (8, january, 15, worth, 8), (8, february, 5, Decimal(0), 5)]


def test_pace_worked_out_by_hand(spark, catalogue):
    t = tables(spark, **catalogue, availability=[
        (101, "2026-01-10", "12:00:00", 99, 40, 0), (102, "2026-01-10", "12:00:00", 99, 10, 0),
        (102, "2026-01-11", "12:00:00", 99, None, 0), (201, "2026-01-10", "12:00:00", 99, 0, 0),
        (101, "2026-01-21", "12:00:00", 99, 12, 0), (101, "2026-01-22", "12:00:00", 99, 5, 0),
        (201, "2026-01-21", "12:00:00", 99, 3, 0), (101, "2026-01-31", "12:00:00", 99, 3, 0)])
    pace = frame(spark, "availability_pace", [
        (101, "2026-01-09", "2026-01-10", "12:00:00", 99, 20), (102, "2026-01-09", "2026-01-10", "12:00:00", 99, 4),
        (102, "2026-01-10", "2026-01-11", "12:00:00", 99, 9), (101, "2026-01-08", "2026-01-10", "12:00:00", 99, 0),
        (201, "2026-01-09", "2026-01-10", "12:00:00", 99, 1), (101, "2026-01-16", "2026-01-17", "12:00:00", 99, 1)])
    first, second = DAY("2026-01-21"), DAY("2026-01-22")
    assert rows_of(bookings.booking_pace_outlook(t, pace, P)) == [
        (7, first, 1, 12, 0.48, 25.0), (7, second, 2, 5, 0.0, None),
        (8, first, 1, 15, 0.5, 30.0), (8, second, 2, 5, 0.0, None)]


def test_alerts_worked_out_by_hand(spark, catalogue):
    t = tables(spark, **catalogue, availability=[
        (101, "2026-01-21", "12:00:00", 10, 9, 1), (101, "2026-01-22", "12:00:00", 10, 10, 0),
        (102, "2026-01-21", "12:00:00", 10, 10, 0), (102, "2026-01-21", "13:00:00", 10, 8, 2),
        (201, "2026-01-21", "12:00:00", 10, 10, 0), (101, "2026-01-19", "12:00:00", 10, 10, 0)])
    pace = frame(spark, "availability_pace", [
        (101, "2026-01-09", "2026-01-21", "12:00:00", 10, 9), (101, "2026-01-16", "2026-01-21", "12:00:00", 10, 8),
        (101, "2026-01-02", "2026-01-21", "12:00:00", 1, 1), (101, "2026-01-16", "2026-01-22", "12:00:00", 10, 9),
        (102, "2026-01-16", "2026-01-21", "12:00:00", 10, 9), (101, "2026-01-20", "2026-01-22", "12:00:00", 10, 0)])
    roof, hall = (1, "Alpha -  Roof"), (1, "Alpha -  Hall")
    assert rows_of(bookings.soldout_alerts_once(t, pace, P)) == sorted([
        (11, DAY("2026-01-21"), DAY("2026-01-09"), "sold out", *roof, Decimal(90)),
        (11, DAY("2026-01-21"), DAY("2026-01-16"), "freed", *roof, Decimal(80)),
        (11, DAY("2026-01-21"), DAY("2026-01-20"), "sold out", *roof, Decimal(90)),
        (11, DAY("2026-01-22"), DAY("2026-01-16"), "sold out", *roof, Decimal(90)),
        (12, DAY("2026-01-21"), DAY("2026-01-16"), "sold out", *hall, Decimal(90)),
        (12, DAY("2026-01-21"), DAY("2026-01-20"), "freed", *hall, Decimal(80))])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.booked_value_by_airport_month, bookings.BOOKED_VALUE_BY_AIRPORT_MONTH_SQL),
    (jobs.booking_pace_outlook, bookings.BOOKING_PACE_OUTLOOK_SQL),
    (jobs.soldout_alerts_once, bookings.SOLDOUT_ALERTS_ONCE_SQL)], ids=["value", "pace", "alerts"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duck_over_folder(data_dir(folder)), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_soldout_day_was_alerted_last(spark, folder):
    last = {}
    for r in jobs.soldout_alerts_once(spark, data_dir(folder)).orderBy("seen_on").collect():
        last[r.child_id, r.slot_date] = r.alert
    detail = jobs.soldout_detail(spark, data_dir(folder)).select("child_id", "soldout_date").distinct().collect()
    assert detail and all(last.get((r.child_id, r.soldout_date)) == "sold out" for r in detail)
