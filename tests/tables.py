"""Build small catalogue tables from text rows, cast to the declared schemas."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lotwatch.schemas import HISTORY_SCHEMAS, TABLE_SCHEMAS
from lotwatch.sources.tables import TABLE_NAMES, Tables


def frame(spark, name: str, rows: list[tuple]):
    """Rows given as text (or None) in the declared column order."""
    schema = TABLE_SCHEMAS.get(name) or HISTORY_SCHEMAS[name]
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    df = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                               text)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tables(spark, **rows) -> Tables:
    """A table bundle; tables not given are empty."""
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in TABLE_NAMES})
