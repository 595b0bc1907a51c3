"""Land each source table once per run with its declared schema, so every report of the
run reads one consistent copy instead of a live, changing source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.schemas import TABLE_SCHEMAS
from lotwatch.sources.sinks import run_path
from lotwatch.sources.tables import TABLE_NAMES, Tables


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns, failing (never casting or filling) on a missing
    column or a different type."""
    declared = TABLE_SCHEMAS[name]
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        found = actual.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(f"{field.name} is {found.dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(actual[f.name].name).alias(f.name) for f in declared.fields])


# Folder partitioning of landed tables: the sold-out reports read availability from
# today on, so a date-partitioned copy lets the scan skip every past date's folder.
LANDING_PARTITIONS = {"availability": "slot_date"}


def _read_landed(spark: SparkSession, name: str, path: str) -> DataFrame:
    return (spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
            .select(*TABLE_SCHEMAS[name].fieldNames()))


def land_snapshot(spark: SparkSession, source: Tables, output_root: str,
                  run_time: str) -> Tables:
    """Write every table as checked, unchanged (no row dropped, deduplicated or trimmed),
    under the run's folder, replacing an earlier landing of the same run. Returns the
    landed tables, in their declared column order."""
    landed = {}
    for name in TABLE_NAMES:
        df = check_schema(name, source.get(name))
        path = run_path(output_root, f"snapshot/{name}", run_time)
        part = LANDING_PARTITIONS.get(name)
        if part:
            # One folder per date, its rows clustered into few files; a heavy date is split.
            df.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        landed[name] = _read_landed(spark, name, path)
    return Tables(**landed)


def landed_counts(landed: Tables) -> DataFrame:
    """``(table_name, row_count)`` of a landing, one row per table."""
    parts = [landed.get(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_snapshot(spark: SparkSession, output_root: str, run_time: str) -> Tables:
    return Tables(**{name: _read_landed(spark, name,
                                        run_path(output_root, f"snapshot/{name}", run_time))
                     for name in TABLE_NAMES})
