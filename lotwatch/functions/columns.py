"""Scalar column functions: labels, status tests, time arithmetic, utilization and text
rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType, TimestampType

# Separator between a parent's and a child's name in a listing label: a space, a dash and
# two spaces, as the alert e-mails have always shown it.
LABEL_SEPARATOR = " -  "

# Any code point outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_label(parent_name, child_name) -> Column:
    """``parent -  child``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(parent_name), F.lit(LABEL_SEPARATOR), _col(child_name))


def ascii_label(label) -> Column:
    """Each code point above U+007F becomes one ``?``."""
    return F.regexp_replace(_col(label), NON_ASCII, "?")


def normalized(status) -> Column:
    """Status or flag compared case-insensitively and without trailing spaces."""
    return F.lower(F.rtrim(_col(status)))


def is_status(status, value: str) -> Column:
    """True when the normalised value equals ``value``; NULL (so filtered out) for NULL."""
    return normalized(status) == F.lit(value.lower())


def hours_before(ts, hours: int) -> Column:
    """Wall-clock subtraction of whole hours."""
    return _col(ts) - F.make_dt_interval(hours=F.lit(hours))


def convert_zone(ts, src: str, dst: str) -> Column:
    """Re-read a zone-less wall time of zone ``src`` as a wall time of zone ``dst``."""
    return F.convert_timezone(F.lit(src), F.lit(dst), _col(ts))


def horizon_bounds(today, days: int | None = None) -> tuple[Column, Column | None]:
    """``(start, end)`` dates of an inclusive forward horizon: the date of ``today`` (a
    date, timestamp or ``yyyy-MM-dd`` text) and ``days`` later; ``end`` is None for an
    open-ended horizon."""
    start = F.to_date(F.lit(today) if isinstance(today, str) else _col(today))
    return start, (F.date_add(start, days) if days is not None else None)


def pick_by_flag(flag_is_yes: Column, if_yes, otherwise) -> Column:
    """``if_yes`` where the flag holds; ``otherwise`` for every other value, NULL included."""
    return F.when(flag_is_yes, _col(if_yes)).otherwise(_col(otherwise))


def null_default(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def utilization_denominator(booked, capacity) -> Column:
    """``booked`` when it exceeds capacity, else capacity: overbooking reads as 100%.
    Unlike ``greatest`` this keeps NULL capacity NULL."""
    return F.when(_col(capacity) < _col(booked), _col(booked)).otherwise(_col(capacity))


def utilization_pct(booked, capacity) -> Column:
    """``100 * booked / d`` rounded half-up to four places as ``decimal(9,4)``; 0 when
    NULL or when ``d`` is 0."""
    d = utilization_denominator(booked, capacity)
    ratio = F.try_divide(_col(booked).cast("decimal(20,0)") * F.lit(100), d.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, 4), F.lit(0)).cast(DecimalType(9, 4))


def text_of(c, data_type: DataType | None = None) -> Column:
    """Render one field as text: timestamps ``yyyy-MM-dd HH:mm:ss``, dates ``yyyy-MM-dd``,
    decimals at their scale, NULL as ``None``."""
    c = _col(c)
    if isinstance(data_type, TimestampNTZType):
        text = F.substring(c.cast("string"), 1, 19)  # date_format would pass through the session's zone
    elif isinstance(data_type, TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def format_line(df, columns: list[str] | None = None, sep: str = ", ") -> Column:
    """All fields of a row as one ``sep``-joined line, every separator kept."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    return F.concat_ws(sep, *[text_of(name, fields[name]) for name in names])


def format_rows(df, style: str = "line", columns: list[str] | None = None,
                sep: str = ", ") -> Column:
    """Each row rendered for display. ``line``: one ``sep``-joined text line; ``cells``:
    an array of HTML-escaped cell texts, one per column. NULL prints as ``None``."""
    if style == "line":
        return format_line(df, columns, sep)
    if style == "cells":
        fields = {f.name: f.dataType for f in df.schema.fields}
        return F.array(*[html_escape(text_of(n, fields[n])) for n in (columns or list(fields))])
    raise ValueError(f"unknown style {style!r}: use 'line' or 'cells'")


# Characters escaped for HTML, ampersand first so entities are not escaped twice.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(c) -> Column:
    out = _col(c)
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out
