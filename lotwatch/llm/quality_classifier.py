"""A quality classifier for graded ratings: ordinal regression with cumulative links.

One score per text, the sum of weights of its hashed words and word shapes, is held against
ordered thresholds. The chance that a text's grade is above a threshold is the logistic of the
difference, which gives the expected grade and the chance of the highest grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import LOWER, chunks, span_hashes, word_spans

SLOTS = 1 << 14
SAMPLE_ROWS = 8000
KIND = np.zeros(256, np.uint8)  # small letter or longer character 0, capital 1, digit 2, sign 3
KIND[:128] = 3
KIND[48:58], KIND[65:91], KIND[97:123] = 2, 1, 0


def hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every text's words, of the shapes of their last four bytes and of words that repeat
    the one before, and the text of each."""
    starts, ends, before = word_spans(data, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
    words = span_hashes(LOWER[data], starts, ends)
    shapes = span_hashes(KIND[data], np.maximum(starts, ends - 4), ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1])) + 1
    slots = np.concatenate([words % np.uint64(SLOTS // 2), SLOTS // 2 + shapes % np.uint64(1024),
                            np.full(len(again), SLOTS - 1, np.uint64)]).astype(np.int64)
    return slots, np.concatenate([text, text, text[again]])


def text_scores(weights: np.ndarray, slots: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    size = np.maximum(np.bincount(text, minlength=n), 1)
    return np.bincount(text, weights[slots], n) / np.sqrt(size)


def fit(slots: np.ndarray, text: np.ndarray, grades: np.ndarray, n_grades: int,
        rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """The weights and the rising thresholds, by gradient steps scaled to each weight."""
    n = len(grades)
    share = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(0.01, 0.99)
    cuts, weights = np.log((1 - share) / share), np.zeros(SLOTS)
    scale, squares = np.sqrt(np.maximum(np.bincount(text, minlength=n), 1)), np.full(SLOTS, 1e-8)
    above = grades[:, None] >= np.arange(1, n_grades)
    for _ in range(rounds):
        score = text_scores(weights, slots, text, n)
        error = above - 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        slope = np.bincount(slots, (error.sum(1) / scale)[text], SLOTS) / n - 1e-5 * weights
        squares += slope ** 2
        weights += 0.1 * slope / np.sqrt(squares)
        cuts = np.sort(cuts - 0.5 * error.mean(0))
    return weights, cuts


def grade_texts(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id",
                text_col: str = "text", grade_col: str = "grade", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each row's id, ``expected_grade`` (0 to ``n_grades`` - 1) and ``top_probability``, the chance
    of the highest grade.

    Learns from at most about ``sample_rows`` rated texts, drawn by a hash of the id; their hashed
    words go to the driver. Rows without a rating are only scored. NULL and empty texts have no
    words and get what the thresholds alone say.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rated = ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    part = min(1.0, sample_rows / max(rated.count(), 1))
    rated = rated.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(part * 1_000_000))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text"):
            slots, text = hashed(data, bounds)
            order = np.argsort(text, kind="stable")
            at = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("grade"), pa.ListArray.from_arrays(
                at, pa.array(slots[order].astype(np.int32)))], names=["grade", "slots"])

    sample = (rows.join(F.broadcast(rated), "id").select("text", "grade")
              .mapInArrow(describe, "grade int, slots array<int>").toArrow())
    lengths = np.array(sample.column("slots").combine_chunks().value_lengths(), np.int64)
    slots = np.concatenate([np.array(c.flatten()) for c in sample.column("slots").chunks] or [np.zeros(0)])
    weights, cuts = np.zeros(SLOTS), np.zeros(n_grades - 1)
    if len(lengths):
        weights, cuts = fit(slots.astype(np.int64), np.repeat(np.arange(len(lengths)), lengths),
                            np.array(sample.column("grade")), n_grades)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text"):
            score = text_scores(weights, *hashed(data, bounds), batch.num_rows)
            above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
            yield pa.record_batch([batch.column("id"), pa.array(above.sum(1)), pa.array(above[:, -1])],
                                  names=[id_col, "expected_grade", "top_probability"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(grade, f"{id_col} {id_type}, expected_grade double, top_probability double")


def rating(quality: Column, toxic: Column) -> Column:
    """A document's grade from its two labels: 0 for junk, 1 for sound but toxic text, 2 for good."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of every document, and whether it is worth keeping: likelier sound text
    than junk."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    graded = grade_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.select(
        "doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade")), 3)
    return graded.withColumn("kept", F.col("expected_grade") >= 1.0)
