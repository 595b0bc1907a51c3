"""Column expressions over text that run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII blanks.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, without empty strings."""
    return F.array_remove(F.split(text, BLANK_PATTERN), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once. An expression that a lambda refers to
    from outside is evaluated for each element; bound as a lambda's own variable it is not."""
    return F.element_at(F.transform(F.array(value), body), 1)
