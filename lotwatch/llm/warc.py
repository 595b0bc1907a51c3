"""Web pages as WARC 1.1 archives, written and read as a table of chunks.

A payload longer than a chunk becomes several segments of one record (WARC's own way of
splitting records), each a row of record id and chunk number. No task ever holds a whole
long payload as one value: the writer cuts it inside the JVM, and the reader takes the
archive piece by piece and carries the payload's length and digest along.

Archives are gzip files that Spark's text sink writes: its line separator is the blank line
that ends a WARC record. A payload equal to that of another page is stored once, and the
other pages' records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.native import text_or_empty
from lotwatch.session import fresh_dir

CHUNK_CHARS = 256 * 1024
CRLF = "\r\n"
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, declared_digest string, n_chunks int")


def payload_digest(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a string's UTF-8 bytes. Five hex digits make four
    base32 digits."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), 5 * i + 1, 5), 16, 32),
                               4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_types(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                 min_revisit_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload_digest`` and ``refers_to``: of the pages with equal payloads of
    at least ``min_revisit_bytes`` bytes, the smallest id is stored and the others refer to it.
    Only ids and digests are shuffled to find the copies."""
    with_digest = pages.withColumn("payload_digest", payload_digest(text_or_empty(payload_col)))
    first = (with_digest.filter(F.octet_length(text_or_empty(payload_col)) >= min_revisit_bytes)
             .groupBy("payload_digest")
             .agg(F.min(id_col).alias("__first"), F.count(F.lit(1)).alias("__copies"))
             .filter("__copies > 1").drop("__copies"))
    return (with_digest.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("__first").eqNullSafe(F.col(id_col)), F.col("__first")))
            .drop("__first"))


def _uuid(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                    F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)), F.lit(">"))


def _lines(*lines: Column) -> Column:
    """Header lines, each ended; a NULL line is left out."""
    return F.concat(*[F.coalesce(F.concat(line, F.lit(CRLF)), F.lit("")) for line in lines])


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def chunk_table(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                url_col: str = "url", chunk_chars: int = CHUNK_CHARS,
                captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """The records to write as ``(record_id, chunk, record)`` rows: ``record`` is the text of one
    WARC record, the segment ``chunk`` (from 1) of the payload. Takes what
    :func:`record_types` returns."""
    payload = text_or_empty(payload_col)
    revisit = F.col("refers_to").isNotNull()
    n_chunks = F.when(revisit, 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.length(payload) / chunk_chars))).cast("int")
    rows = pages.select(
        _uuid(F.lit("page"), F.coalesce(F.col(id_col).cast("string"), F.lit("none")),
              F.coalesce(F.col(url_col), F.lit(""))).alias("record_id"),
        F.col(id_col).cast("string").alias("id"), F.regexp_replace(url_col, r"[\r\n]", " ").alias("url"),
        F.when(revisit, F.lit("")).otherwise(payload).alias("payload"),
        F.octet_length(payload).alias("size"), "payload_digest", "refers_to", n_chunks.alias("n_chunks"))
    # All parts are cut in one pass, and the rows of the parts no longer hold the payload.
    parts = F.when(F.col("n_chunks") == 1, F.array("payload")).otherwise(
        F.regexp_extract_all("payload", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
    rows = rows.select("*", F.posexplode(parts).alias("chunk", "part")).drop("payload").withColumn(
        "chunk", F.col("chunk") + 1)
    head = F.when(F.col("chunk") == 1, F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("size").cast("string"), F.lit(BREAK))).otherwise(F.lit(""))
    rows = rows.withColumn("block", F.concat(head, F.col("part")))
    first, split = F.col("chunk") == 1, F.col("n_chunks") > 1
    record = F.concat(_lines(
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit")
              .otherwise("response")),
        _line("WARC-Record-ID", F.when(first, F.col("record_id")).otherwise(
            _uuid(F.col("record_id"), F.col("chunk").cast("string")))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.col("url")),
        F.when(first, _line("X-Page-ID", F.col("id"))),
        F.when(first, _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest")))),
        _line("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.when(F.col("refers_to").isNotNull(), _line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.when(split, _line("WARC-Segment-Number", F.col("chunk").cast("string"))),
        F.when(split & ~first, _line("WARC-Segment-Origin-ID", F.col("record_id"))),
        F.when(split & (F.col("chunk") == F.col("n_chunks")),
               _line("WARC-Segment-Total-Length", F.col("size").cast("string"))),
        F.when(first, _line("Content-Type", F.lit("application/http; msgtype=response"))),
        _line("Content-Length", F.octet_length("block").cast("string"))), F.lit(CRLF), F.col("block"))
    return rows.select("record_id", "chunk", record.alias("record"))


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write the records as gzip-compressed WARC files. The chunks of a payload come from one
    row, so they stand in order in one file."""
    (chunks.select("record").write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the archive's pieces, which are cut at every blank line, and return a row for each
    payload. Only the piece at hand and the running digest are held."""
    rows: list[tuple] = []
    page, digest, size, chunks = None, hashlib.sha1(), 0, 0
    block, tail, in_http = 0, 0, False  # bytes that the record at hand and its end still lack

    def finished() -> list[tuple]:
        if page is None:
            return []
        stored = page["type"] == "response"
        code = base64.b32encode(digest.digest()).decode() if stored else page["digest"]
        return [(page["id"], page["url"], page["type"], page["refers_to"],
                 size if stored else page["size"], code, page["digest"], chunks)]

    for batch in batches:
        for scalar in batch.column(0):
            data = scalar.as_py() + BREAK.encode()
            if in_http:
                page["size"] = int(_fields(data)["Content-Length"])
                in_http, block = False, block - len(data)
                continue
            part = data[:block]
            digest.update(part)
            size, block = size + len(part), block - len(part)
            # A payload that ends with a line break moves the cuts: its record's end and the
            # next record's first lines then share a piece.
            at = len(part) + min(tail, len(data) - len(part))
            tail -= at - len(part)
            header = data[at:].strip()
            if not header:
                continue
            field = _fields(header)
            if field["WARC-Type"] != "continuation":
                rows += finished()
                page = {"id": _number(field.get("X-Page-ID")), "url": field.get("WARC-Target-URI"),
                        "type": field["WARC-Type"], "refers_to": _number(field.get("X-Refers-To-Page-ID")),
                        "digest": field["WARC-Payload-Digest"].removeprefix("sha1:"), "size": 0}
                digest, size, chunks, in_http = hashlib.sha1(), 0, 0, True
            chunks, block, tail = chunks + 1, int(field["Content-Length"]), len(BREAK)
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows = []
    rows += finished()
    yield _batch(rows)


def _fields(header: bytes) -> dict[str, str]:
    """The named fields of a header."""
    return dict(line.split(": ", 1) for line in header.decode().split(CRLF) if ": " in line)


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("declared_digest", pa.string()), ("n_chunks", pa.int32())]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                           names=[name for name, _ in kinds])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives, its payload's length and digest computed from the
    stored bytes (a revisit has no payload and gives what its headers state).
    ``declared_digest`` is the digest that the writer stated."""
    pieces = (spark.read.option("lineSep", BREAK).text(path)
              .select(F.col("value").cast("binary").alias("value")))
    return pieces.mapInArrow(_records, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", payload_col: str = "html",
                  url_col: str = "url", min_revisit_bytes: int = 0,
                  chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Write ``pages`` to WARC archives under ``path`` and read them back.

    A NULL payload is archived as empty. Rows that repeat a page id are records of their own;
    those with the smallest id of their payload are responses. An empty table writes an empty
    archive and returns no rows."""
    slim = pages.select(F.col(id_col).alias("page_id"), F.col(payload_col).alias("html"),
                        F.col(url_col).alias("url"))
    types = record_types(slim, min_revisit_bytes=min_revisit_bytes)
    write_archives(chunk_table(types, chunk_chars=chunk_chars), path)
    return read_archives(pages.sparkSession, path)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and report each record as the archives hold it."""
    records = archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url", "n_chunks")
