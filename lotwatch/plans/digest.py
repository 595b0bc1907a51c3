"""The alert digest: the deactivation, price summary and sold-out summary reports stacked
into one table of display lines, with a placeholder line for an empty section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import format_line, html_escape
from lotwatch.params import AlertParams

# Section number, title and the line shown when the section has no rows.
SECTIONS = [
    (1, "Deactivated Lots Report", "There are no deactivated lots since {}"),
    (2, "Pricing Updates Summary", "There are no Price Updates since {}"),
    (3, "Soldout Lots 10 day Summary", "There are no soldout lots since {}"),
]

# Columns giving each section its report order: (text key, parent key, child key).
SECTION_ORDER = {
    1: (None, "parent_id", "child_id"),
    2: ("place_code", None, "child_id"),
    3: ("place_code", "parent_id", None),
}

DIGEST_COLUMNS = ["section_no", "title", "line", "is_placeholder"]
ORDER_COLUMNS = ["order_text", "order_parent", "order_child"]


def _section_lines(section_no: int, title: str, report: DataFrame) -> DataFrame:
    text_key, parent_key, child_key = SECTION_ORDER[section_no]

    def key(name, typ):
        return (F.col(name) if name else F.lit(None)).cast(typ)

    return report.select(F.lit(section_no).alias("section_no"), F.lit(title).alias("title"),
                         html_escape(format_line(report)).alias("line"),
                         F.lit(False).alias("is_placeholder"),
                         key(text_key, "string").alias("order_text"),
                         key(parent_key, "long").alias("order_parent"),
                         key(child_key, "long").alias("order_child"))


def digest_rows(spark: SparkSession, deactivated: DataFrame, price_summary: DataFrame,
                soldout_summary: DataFrame, p: AlertParams,
                stage_path: str | None = None) -> DataFrame:
    """All digest lines with their ordering columns (unsorted).

    The lines are read twice (as lines, and to find the empty sections). Given a
    ``stage_path`` they are written there once and read back, so reports computed from
    the source tables run once; without it (reports already written as tables) both
    reads go to the inputs."""
    reports = {1: deactivated, 2: price_summary, 3: soldout_summary}
    lines = None
    for section_no, title, _ in SECTIONS:
        part = _section_lines(section_no, title, reports[section_no])
        lines = part if lines is None else lines.unionByName(part)
    if stage_path is not None:
        lines.write.mode("overwrite").parquet(stage_path)
        lines = spark.read.parquet(stage_path)
    sections = spark.createDataFrame(
        [(n, title, empty.format(p.last_run[:19])) for n, title, empty in SECTIONS],
        "section_no int, title string, line string")
    present = lines.select("section_no").distinct()
    placeholders = (sections.join(present, "section_no", "left_anti")
                    .select("section_no", "title", "line", F.lit(True).alias("is_placeholder"),
                            *[F.lit(None).cast(t).alias(c) for c, t in
                              zip(ORDER_COLUMNS, ["string", "long", "long"])]))
    return lines.unionByName(placeholders)


def order_digest(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("section_no"), *[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS])


def alert_digest(spark: SparkSession, deactivated: DataFrame, price_summary: DataFrame,
                 soldout_summary: DataFrame, p: AlertParams) -> DataFrame:
    """``(section_no, title, line, is_placeholder)`` in section and report order. Fields
    are rendered as text (NULL as ``None``), joined by ``', '`` and HTML-escaped."""
    return order_digest(digest_rows(spark, deactivated, price_summary, soldout_summary, p)) \
        .select(*DIGEST_COLUMNS)


def _digest_sql() -> str:
    from lotwatch.plans.deactivation import DEACTIVATED_LISTINGS_SQL
    from lotwatch.plans.pricing import PRICE_UPDATE_SUMMARY_SQL
    from lotwatch.plans.soldout import SOLDOUT_SUMMARY_SQL
    from lotwatch.plans.sqltext import with_run_window

    def esc(x: str) -> str:
        out = x
        for char, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                             ("''", "&#x27;")]:
            out = f"replace({out}, '{char}', '{entity}')"
        return out

    def line(cols: list[str]) -> str:
        return esc("concat_ws(', ', " + ", ".join(
            f"coalesce(CAST({c} AS VARCHAR), 'None')" for c in cols) + ")")

    r1 = line(["parent_id", "child_id", "label", "status",
               "strftime(deactivated_at, '%Y-%m-%d %H:%M:%S')"])
    r3 = line(["place_code", "place_name", "child_id", "label"])
    r5 = line(["place_code", "place_name", "parent_id", "child_id", "label", "soldout_dates"])
    body = f"""
SELECT 1 AS section_no, 'Deactivated Lots Report' AS title, {r1} AS line, FALSE AS is_placeholder
FROM ({DEACTIVATED_LISTINGS_SQL})
UNION ALL
SELECT 2, 'Pricing Updates Summary', {r3}, FALSE FROM ({PRICE_UPDATE_SUMMARY_SQL})
UNION ALL
SELECT 3, 'Soldout Lots 10 day Summary', {r5}, FALSE FROM ({SOLDOUT_SUMMARY_SQL})
UNION ALL
SELECT s.section_no, s.title, s.empty || strftime(cut.last_run, '%Y-%m-%d %H:%M:%S'), TRUE
FROM (VALUES (1, 'Deactivated Lots Report', 'There are no deactivated lots since ',
              (SELECT count(*) FROM ({DEACTIVATED_LISTINGS_SQL}))),
             (2, 'Pricing Updates Summary', 'There are no Price Updates since ',
              (SELECT count(*) FROM ({PRICE_UPDATE_SUMMARY_SQL}))),
             (3, 'Soldout Lots 10 day Summary', 'There are no soldout lots since ',
              (SELECT count(*) FROM ({SOLDOUT_SUMMARY_SQL})))) s(section_no, title, empty, n)
CROSS JOIN cut WHERE s.n = 0"""
    return with_run_window(body)


ALERT_DIGEST_SQL = _digest_sql()
