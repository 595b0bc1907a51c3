"""Fill-in-the-middle transformation: a text is cut into a prefix, a middle and a suffix, and
written with the middle last, so that a model learns to complete gaps.

Cuts are counted in lines or in characters, while a text is held as UTF-8 bytes. A sparse index
converts between the two: it records only the characters of more than one byte, by their position
and their excess bytes. Stretches of ASCII need no entries and convert by plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
UNITS = ("lines", "characters")
NEWLINE = 10


@dataclass(frozen=True)
class WideCharacters:
    """The characters of more than one byte in UTF-8 ``data``: where each begins, in bytes and in
    characters, and the excess bytes of all before it (one value more, for the end)."""

    at_byte: np.ndarray
    at_character: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "WideCharacters":
        at = np.flatnonzero(data >= 0xC0)
        lead = data[at]
        excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        return cls(at, at - excess[:-1], excess)

    def characters(self, cut: np.ndarray) -> np.ndarray:
        """The number of characters before each byte position between two characters."""
        return cut - self.excess[np.searchsorted(self.at_byte, cut)]

    def bytes(self, cut: np.ndarray) -> np.ndarray:
        """The number of bytes before each character position."""
        return cut + self.excess[np.searchsorted(self.at_character, cut)]


def cut_positions(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str,
                  wide: WideCharacters) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and the byte positions of its two cuts: each draw modulo
    one more than the units, the smaller first."""
    start, end = bounds[:-1], bounds[1:]
    if unit == "characters":
        first = wide.characters(start)
        n = wide.characters(end) - first
        units = np.sort(draws % (n + 1), axis=0)
        return n, wide.bytes(first + units)
    breaks = np.flatnonzero(data == NEWLINE) + 1
    before, after = np.searchsorted(breaks, start, "right"), np.searchsorted(breaks, end, "right")
    filled = end > start
    open_end = filled & (data[np.maximum(end, 1) - 1] != NEWLINE) if len(data) else filled
    n = after - before + open_end
    units = np.sort(draws % (n + 1), axis=0)
    line_end = np.append(breaks, 0)[np.minimum(before + units - 1, len(breaks))]
    return n, np.where(units == 0, start, np.where(units > after - before, end, line_end))


def draw(seed: str, id_col: str, part: int) -> Column:
    """The given 32 bits of a hash of the row's id, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: str = "7", unit: str = "lines", rate: int = 100, spm_rate: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with its text ready for training in ``output``, and ``form``, ``n`` (the text's
    units), ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are transformed, the others stay ``plain``. Of those transformed,
    ``spm_rate`` percent have the suffix first (``spm``), the others the prefix (``psm``). A line
    ends after its line feed. Cuts and forms are drawn from ``seed`` and the id: rows that share an
    id share the draws, and rows without one count as having an empty id.

    A NULL or empty text, and one that holds a marker already, stays plain; its lengths are NULL. So
    :func:`restore` gives every text back exactly. Repeated rows stay, an empty table gives an
    empty result, and other columns are not read.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}: use one of {UNITS}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *[
        draw(seed, id_col, i).alias(f"h{i + 1}") for i in range(4)])
    rows = rows.select("id", "text", "h1", "h2", F.when(
        (F.col("text") == "") | marked | (F.col("h3") % 100 >= rate), PLAIN).when(
        F.col("h4") % 100 < spm_rate, SPM).otherwise(PSM).alias("form"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch, data, bounds in chunks(batches, "text"):
            wide = WideCharacters.of(data)
            draws = np.stack([np.asarray(batch.column("h1")), np.asarray(batch.column("h2"))])
            n, cuts = cut_positions(data, bounds, draws, unit, wide)
            forms = batch.column("form").to_pylist()
            raw, out = memoryview(np.ascontiguousarray(data)), []
            for form, start, one, two, end in zip(forms, bounds.tolist(), *cuts.tolist(), bounds[1:].tolist()):
                if form == PLAIN:
                    out.append(bytes(raw[start:end]))
                elif form == PSM:
                    out.append(b"".join((p, raw[start:one], s, raw[two:end], m, raw[one:two])))
                else:
                    out.append(b"".join((s, raw[two:end], p, raw[start:one], m, raw[one:two])))
            plain = np.array([form == PLAIN for form in forms], bool)
            characters = wide.characters(np.stack([bounds[:-1], *cuts]))
            sizes = [pa.array(size, mask=plain) for size in np.diff(characters, axis=0)]
            yield pa.record_batch([batch.column("id"), pa.array(n.astype(np.int64)), batch.column("form"), *sizes,
                                   pa.array(out, pa.binary()).view(pa.string())],
                                  names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"id {id_type}, n long, form string, prefix_chars long, "
                                      "middle_chars long, output string").withColumnRenamed("id", id_col)


def restore(output: str = "output", form: str = "form") -> Column:
    """The text that a transformed ``output`` of this ``form`` was made from."""
    o = F.col(output)
    until = lambda text, mark: F.substring_index(text, mark, 1)
    after = lambda mark: F.substring_index(o, mark, -1)
    first = lambda mark: F.substring(until(o, mark), 4, 2**31 - 1)  # behind the mark that opens the output
    return (F.when(F.col(form) == PSM, F.concat(first(SUFFIX), after(MIDDLE), until(after(SUFFIX), MIDDLE)))
            .when(F.col(form) == SPM, F.concat(until(after(PREFIX), MIDDLE), after(MIDDLE), first(PREFIX)))
            .otherwise(o))


def document_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document transformed, cut at lines, with digests of its output and of the text
    restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(), 256).alias("restored_sha256"))
