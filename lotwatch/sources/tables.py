"""The bundle of catalogue tables a report run reads.

Tables are read lazily: only the columns and rows a report touches are scanned, and
Catalyst pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotwatch.schemas import HISTORY_SCHEMAS, TABLE_SCHEMAS

TABLE_NAMES = tuple(TABLE_SCHEMAS)


@dataclass
class Tables:
    """Named DataFrames of the catalogue. Build with :func:`read_tables` or by passing
    DataFrames directly (tests, JDBC sources, landed snapshots)."""

    listing: DataFrame
    listing_price: DataFrame
    schedule: DataFrame
    schedule_price: DataFrame
    availability: DataFrame
    listing_attr: DataFrame
    listing_place: DataFrame
    place: DataFrame
    run_log: DataFrame
    extra: dict = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: frames.get(name, self.get(name)) for name in TABLE_NAMES}
        return Tables(**values)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """One table. With ``declared`` the reader takes the table's declared schema instead
    of inferring one from the files' footers, which saves a listing-and-footer pass per
    table when the plan is built; a file holding a column with another type then fails
    at scan time. :func:`lotwatch.sources.snapshot.check_schema` checks inferred
    schemas instead."""
    schema = TABLE_SCHEMAS.get(name) or HISTORY_SCHEMAS[name]
    reader = spark.read.schema(schema) if declared else spark.read
    return reader.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, declared: bool = True) -> Tables:
    """Read the nine tables stored as ``<base>/<name>.parquet``."""
    return Tables(**{name: read_table(spark, base, name, declared) for name in TABLE_NAMES})
