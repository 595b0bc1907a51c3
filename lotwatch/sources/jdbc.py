"""Relational source: the catalogue lives in a database reachable over JDBC.

Large tables are read in parallel ranges of a numeric key, so no single task pulls a
whole table; small ones are read in one query. In the two feeds one key can hold a tenth of all
rows: such keys are read on their own, in ranges of a date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotwatch.schemas import TABLE_SCHEMAS
from lotwatch.sources.tables import TABLE_NAMES, Tables

# Numeric column used to split each table into parallel JDBC range reads.
PARTITION_COLUMNS = {
    "listing": "listing_id",
    "listing_price": "listing_id",
    "schedule": "schedule_id",
    "schedule_price": "schedule_id",
    "availability": "schedule_id",
    "listing_attr": "listing_id",
    "listing_place": "listing_id",
}


# Tables in which one key may hold a large share of the rows, with the column that splits such a key.
HEAVY_KEY_COLUMNS = {"schedule_price": "modified_at", "availability": "slot_date"}


@dataclass(frozen=True)
class HeavyKey:
    """A key with more rows than a range should have, and the dates its rows span."""

    key: int
    rows: int
    first: dt.date | None
    last: dt.date | None


def even_cuts(low: int, high: int, parts: int) -> list[int]:
    """The inner bounds of at most ``parts`` even ranges of the whole numbers from ``low`` to ``high``."""
    parts = max(1, min(parts, high - low + 1))
    return [low + (high - low + 1) * i // parts for i in range(1, parts)]


def ranges(column: str, cuts: Sequence) -> list[str]:
    """SQL conditions of which every value of ``column`` meets exactly one; NULL meets the first."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"({column} < {cuts[0]} OR {column} IS NULL)", *inner, f"{column} >= {cuts[-1]}"]


def key_ranges(key: str, low: int, high: int, parts: int, heavy: Sequence[HeavyKey], date_column: str,
               rows_per_part: int) -> list[str]:
    """Conditions that deal the rows of a table out to parallel reads, each row to exactly one: even
    ranges of ``key`` without the ``heavy`` keys, and each of those in ranges of ``date_column`` of about
    ``rows_per_part`` rows, if its rows are spread evenly over their dates."""
    conditions = ranges(key, even_cuts(low, high, parts))
    if heavy:
        listed = ", ".join(str(h.key) for h in heavy)
        conditions = [f"({c}) AND ({key} IS NULL OR {key} NOT IN ({listed}))" for c in conditions]
    for h in heavy:
        cuts = []
        if h.first is not None:
            days = even_cuts(h.first.toordinal(), h.last.toordinal(), -(-h.rows // max(rows_per_part, 1)))
            cuts = [f"DATE '{dt.date.fromordinal(day)}'" for day in days]
        conditions += [f"{key} = {h.key} AND {c}" for c in ranges(date_column, cuts)]
    return conditions


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings; ``table_names`` maps our table names to the database's."""

    url: str
    properties: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10000

    def dbtable(self, name: str) -> str:
        return self.table_names.get(name, name)


def scan_table(spark: SparkSession, source: JdbcSource, name: str) -> DataFrame:
    """Read one table with its declared columns.

    A partitioned table is split on its key: the database gives the key's bounds and the keys that
    hold more than a partition's share, and Spark reads the ranges in parallel.
    """
    columns = ", ".join(TABLE_SCHEMAS[name].fieldNames())
    query = f"(SELECT {columns} FROM {source.dbtable(name)}) src"
    key = PARTITION_COLUMNS.get(name)
    if key is None:
        return _reader(spark, source).option("dbtable", query).load()
    ask = lambda text: _reader(spark, source).option("query", text).load()
    bounds = ask(f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {source.dbtable(name)}").first()
    if bounds is None or bounds["lo"] is None:
        return _reader(spark, source).option("dbtable", query).load()
    share, heavy, date_column = int(bounds["n"]) // source.num_partitions + 1, [], HEAVY_KEY_COLUMNS.get(name)
    if date_column:
        # Fewer keys than partitions can hold more than a partition's share of the rows.
        found = ask(f"SELECT {key} AS k, COUNT(*) AS n, MIN({date_column}) AS lo, MAX({date_column}) AS hi "
                    f"FROM {source.dbtable(name)} GROUP BY {key} HAVING COUNT(*) > {share}")
        day = lambda value: value.date() if isinstance(value, dt.datetime) else value
        heavy = [HeavyKey(int(r["k"]), int(r["n"]), day(r["lo"]), day(r["hi"])) for r in found.collect()]
    conditions = key_ranges(key, int(bounds["lo"]), int(bounds["hi"]), source.num_partitions, heavy,
                            date_column or key, share)
    properties = {"fetchsize": str(source.fetch_size), "preferTimestampNTZ": "true",
                  **{k: str(v) for k, v in source.properties.items()}}
    return spark.read.jdbc(source.url, query, predicates=conditions, properties=properties)


def _reader(spark: SparkSession, source: JdbcSource):
    """A new JDBC reader with the connection options. Each read takes its own: a reader
    keeps every option set on it, and ``query`` and ``dbtable`` exclude each other."""
    reader = (spark.read.format("jdbc").option("url", source.url)
              .option("fetchsize", source.fetch_size).option("preferTimestampNTZ", "true"))
    for k, value in source.properties.items():
        reader = reader.option(k, value)
    return reader


def read_jdbc_tables(spark: SparkSession, source: JdbcSource) -> Tables:
    return Tables(**{name: scan_table(spark, source, name) for name in TABLE_NAMES})
