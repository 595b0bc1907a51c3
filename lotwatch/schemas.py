"""Declared schemas of the nine source tables and of the two tables kept of earlier runs."""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, nullable) for name, typ, nullable in fields])


PLACE = _schema(("place_id", LongType(), False), ("place_code", StringType(), True),
                ("place_name", StringType(), True))
LISTING = _schema(("listing_id", LongType(), False), ("parent_id", LongType(), True),
                  ("name", StringType(), True), ("status", StringType(), True),
                  ("service_id", IntegerType(), True),
                  ("modified_at", TimestampNTZType(), True))
LISTING_PRICE = _schema(("listing_id", LongType(), False), ("base_price", MONEY, True))
SCHEDULE = _schema(("schedule_id", LongType(), False), ("listing_id", LongType(), True),
                   ("starts_at", TimestampNTZType(), True),
                   ("ends_at", TimestampNTZType(), True))
SCHEDULE_PRICE = _schema(("schedule_id", LongType(), False), ("price", MONEY, True),
                         ("modified_at", TimestampNTZType(), True))
AVAILABILITY = _schema(("schedule_id", LongType(), False), ("slot_date", DateType(), True),
                       ("slot_end", StringType(), True), ("capacity", IntegerType(), True),
                       ("booked", IntegerType(), True), ("available", IntegerType(), True))
LISTING_ATTR = _schema(("listing_id", LongType(), False), ("attr_key", IntegerType(), False),
                       ("attr_value", StringType(), True))
LISTING_PLACE = _schema(("listing_id", LongType(), False), ("place_id", LongType(), False))
RUN_LOG = _schema(("run_time", TimestampNTZType(), False))

TABLE_SCHEMAS = {
    "listing": LISTING,
    "listing_price": LISTING_PRICE,
    "schedule": SCHEDULE,
    "schedule_price": SCHEDULE_PRICE,
    "availability": AVAILABILITY,
    "listing_attr": LISTING_ATTR,
    "listing_place": LISTING_PLACE,
    "place": PLACE,
    "run_log": RUN_LOG,
}

AVAILABILITY_PACE = _schema(("schedule_id", LongType(), False), ("seen_on", DateType(), False),
                            ("slot_date", DateType(), False), ("slot_end", StringType(), True),
                            ("capacity", IntegerType(), True), ("booked", IntegerType(), True))
LISTING_SNAPSHOT = _schema(("listing_id", LongType(), False),
                           ("snapshot_at", TimestampNTZType(), False), *[
                               (f.name, f.dataType, True) for f in LISTING.fields[1:]])

# What earlier runs saw: slot counts some days ahead, and copies of the listings.
HISTORY_SCHEMAS = {
    "availability_pace": AVAILABILITY_PACE,
    "listing_snapshot": LISTING_SNAPSHOT,
}
