"""Removing passages that occur more than once anywhere in a corpus, to the byte.

A passage is any string of ``length`` bytes. Each such string has an anchor: the least hashed
32-byte string in it. Equal strings have equal anchors, so only strings that meet at an anchor
need comparing, and one anchor serves about 85 strings that start next to each other, a
stretch. Where a whole stretch occurs elsewhere, all its strings do; the few other stretches,
at the edges of repeated passages, are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import byte_codes, chunks, column_bytes, mix
from lotwatch.session import store

LENGTH = 200
ANCHOR = 32
CHUNK = 1 << 20
PLACE_BITS = np.uint64((1 << 31) - 1)


def string_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length``-byte string and of every anchor-sized string of ``data``,
    built by doubling."""
    part, size, power = byte_codes(data), 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    whole, done, anchors = None, 0, None
    while True:
        if size == ANCHOR:
            anchors = mix(part)
        if length & size:
            whole = part if whole is None else (
                whole[:max(len(part) - done, 0)] * power + part[done:])
            done += size
        if 2 * size > length:
            return mix(whole), anchors
        part = part[:max(len(part) - size, 0)] * power + part[size:]
        size, power = 2 * size, power * power


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` values in a row."""
    size = 1
    while 2 * size <= reach:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (reach - size)], values[reach - size:])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of all texts: hash of the anchor, hash of the stretch's bytes, and the first
    and last start of its strings in ``data``."""
    none = np.zeros(0, np.int64)
    count = len(data) - length + 1
    if count <= 0:
        return none.view(np.uint64), none.view(np.uint64), none, none
    whole, anchors = string_hashes(data, length)
    keyed = (anchors & ~PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    place = (least_in_reach(keyed, length - ANCHOR + 1) & PLACE_BITS).astype(np.int64)
    inside = np.zeros(count + 1, np.int64)
    long_enough = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][long_enough], 1)
    np.add.at(inside, bounds[1:][long_enough] - length + 1, -1)
    place[np.cumsum(inside[:-1]) == 0] = -1
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], count) - 1
    first, last = first[place[first] >= 0], last[place[first] >= 0]
    at = place[first]
    shape = ((at - first) * length + last - first).astype(np.uint64)
    return anchors[at], mix(mix(whole[first] + shape) + whole[last]), first, last


def _find(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text", CHUNK):
            anchor, stretch, first, last = stretches(data, bounds, length)
            text = np.searchsorted(bounds, first, "right") - 1
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                 batch.column("ref").take(pa.array(text)),
                 pa.array((first - bounds[text]).astype(np.int32)),
                 pa.array((last - bounds[text]).astype(np.int32))],
                names=["anchor", "stretch", "ref", "first", "last"])
    return find


def _cut_out(length: int):
    """Take the bytes of the wanted stretches from their texts."""
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text", CHUNK):
            wanted = batch.column("wanted")
            row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().fill_null(0))
            flat = wanted.flatten()
            first, last = np.array(flat.field("first")), np.array(flat.field("last"))
            at = bounds[row]
            raw = data.tobytes()
            yield pa.record_batch(
                [flat.field("anchor"), flat.field("copies"), batch.column("ref").take(pa.array(row)),
                 flat.field("first"),
                 pa.array([raw[a:b] for a, b in zip(at + first, at + last + length)], pa.binary())],
                names=["anchor", "copies", "ref", "first", "bytes"])
    return cut_out


def _compare(length: int):
    """Find the strings that two stretches of one anchor share. Rows come sorted by anchor."""
    def shared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, bounds = column_bytes(table.column("bytes").chunk(0))
        whole, _ = string_hashes(data, length)
        count = np.diff(bounds) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        _, which, times = np.unique(whole[bounds[row] + offset], return_inverse=True, return_counts=True)
        once = np.array(table.column("copies")) == 1
        hit = (times[which] > 1) & once[row]
        edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
        # A run of hits that passes from one row to the next is two runs.
        turn = np.flatnonzero(np.concatenate([[False], (row[1:] != row[:-1]) & hit[1:] & hit[:-1]])) \
            if len(row) else np.zeros(0, np.int64)
        first = np.sort(np.concatenate([np.flatnonzero(edge == 1), turn]))
        last = np.sort(np.concatenate([np.flatnonzero(edge == -1), turn])) - 1
        start = np.array(table.column("first"))[row[first]]
        ref = table.column("ref").combine_chunks().take(pa.array(row[first]))
        return pa.record_batch([ref if isinstance(ref, pa.Array) else ref.chunk(0),
                                pa.array((start + offset[first]).astype(np.int32)),
                                pa.array((start + offset[last]).astype(np.int32))],
                               names=["ref", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 2000):
                batch = whole_batch.slice(at, 2000)
                anchor = np.array(batch.column("anchor"))
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if held and (cut or held[-1].column("anchor")[0].as_py() != anchor[0]):
                    yield shared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held = []
                elif cut:
                    yield shared(pa.Table.from_batches([batch.slice(0, cut)]))
                held.append(batch.slice(cut))
        if held:
            yield shared(pa.Table.from_batches(held))
    return compare


def whole_characters(kept: bytes) -> str:
    """The kept bytes as text. Removal may cut a character in two; its loose bytes are dropped."""
    return kept.decode("utf-8", "ignore")


def _remove(length: int, as_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text", CHUNK):
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0))
            flat = spans.flatten()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, bounds[row] + np.array(flat.field("first"), np.int64), 1)
            np.add.at(change, bounds[row] + np.array(flat.field("last"), np.int64) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = bounds[:-1][bounds[:-1] < len(data)]
            begins[inner] = gone[inner]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
            kept = data[~gone].tobytes()
            ends = np.concatenate([[0], np.cumsum(total(~gone))])
            parts = [kept[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.record_batch(
                [batch.column("row"), pa.array(np.diff(bounds)), pa.array(total(gone)),
                 pa.array(total(begins)),
                 pa.array(map(whole_characters, parts), pa.string()) if as_text else pa.array(parts, pa.binary()),
                 pa.array([hashlib.sha256(p).hexdigest() for p in parts])],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
    return remove


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """For ``(ref, text)`` rows, every stretch of starts of repeated strings: ``(ref, first,
    last)``, in bytes from the text's start. Rows that share a ref must have equal texts. Other
    columns are carried along, so a caller's own join of ``texts`` on ref reuses their shuffle."""
    found = texts.select("ref", "text").mapInArrow(_find(length),
                             "anchor long, stretch long, ref long, first int, last int")
    shared = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"),
                                          F.max("stretch").alias("b"))
              .filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")))
    found = store(found.join(shared, "anchor"), "stretches")
    differ = found.filter("differ")
    kinds = differ.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("ref", "first", "last")).alias("one"))
    wanted = kinds.groupBy(F.col("one.ref").alias("ref")).agg(F.collect_list(F.struct(
        "anchor", "copies", "one.first", "one.last")).alias("wanted"))
    edges = (texts.join(wanted, "ref")
             .mapInArrow(_cut_out(length), "anchor long, copies long, ref long, first int, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(length), "ref long, first int, last int"))
    copied = differ.join(kinds.filter("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    where = ["ref", "first", "last"]
    return found.filter("NOT differ").select(where).union(copied.select(where)).union(edges)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Cut every byte out of the texts that lies in a string of ``length`` bytes found at another
    place too, in the same text or another.

    Returns one row for each row of ``docs`` with its columns and ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (the remaining bytes, joined) and
    ``kept_sha256``; columns of ``docs`` with these names are replaced. Strings are judged on the
    input, so all occurrences go, overlapping ones included. Shorter, empty and NULL texts lose
    nothing; repeated rows lose all that is long enough. ``kept`` may begin or end within a
    character; with ``as_text`` it is a string, without the loose bytes of such characters.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    named = docs.drop(*new)
    texts = named.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("ref"),
        F.struct(*[F.col(f"`{c}`") for c in named.columns if c != text_col]).alias("row"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    spans = (repeated_spans(texts, length).groupBy("ref")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    row_type = texts.schema["row"].dataType.simpleString()
    cut = texts.join(spans, "ref", "left").select("row", "text", "spans").mapInArrow(
        _remove(length, as_text), f"row {row_type}, n_bytes long, n_removed long, n_spans long, "
                                  f"kept {'string' if as_text else 'binary'}, kept_sha256 string")
    return cut.select("row.*", *new)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What of every document is repeated elsewhere, and a digest of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("kept")
