"""Toxicity scores by gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities: words of a lexicon, second-person words near them, capitals,
punctuation, and words that hide letters behind digits or signs. The lexicon is a list of common
insults and the words and word stems that labelled texts show to be toxic. A stem catches the
inflected and compound forms that are each too rare to be learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import LOWER, chunks, column_bytes, span_hashes, word_spans
from lotwatch.session import materialize

INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "clown", "pathetic", "worthless",
           "disgusting", "imbecile", "fool", "jerk", "freak", "creep", "dummkopf", "trottel", "abschaum",
           "connard", "ordure", "imbécile", "idiota", "estúpido", "basura", "escoria")
YOU = ("you", "your", "you're", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "toi", "te", "vous",
       "votre", "tú", "ti", "usted", "ustedes", "vosotros")
NEAR_WORDS = 5
SAMPLE_ROWS = 40_000
STEM_BYTES = 5
STEM = np.uint64(0x5DEECE66D)  # keeps the hash of a stem apart from that of an equal word
FEATURES = ("lexicon", "lexicon_words", "near_you", "capitals", "punctuation", "obfuscated")
PLAIN = np.zeros(256, bool)  # bytes that words consist of: letters, and bytes of longer characters
PLAIN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
EDGE = np.zeros(256, bool)  # signs that may stand around a word
EDGE[list(b".,;:!?\"'()#*%&$|")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DISGUISE = LOWER.copy()
DISGUISE[list(b"013457@$!")] = list(b"oieastasi")


def bare_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word spans without the sign before and the five signs after them, if any is left."""
    starts, ends, before = word_spans(data, bounds)
    starts = starts + (EDGE[data[starts]] & (ends - starts > 1)) if len(starts) else starts
    for _ in range(5):
        ends = ends - (EDGE[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    return starts, ends, before


def word_keys(words: tuple[str, ...]) -> np.ndarray:
    data, bounds = column_bytes(pa.array(words, pa.string()))
    return np.sort(span_hashes(LOWER[data], bounds[:-1], bounds[1:]))


def stems(lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of the words' first bytes."""
    return span_hashes(lower, starts, np.minimum(ends, starts + STEM_BYTES)) ^ STEM


def _within(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(words), bool)
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def features(data: np.ndarray, bounds: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """A row of features for each text."""
    starts, ends, before = bare_words(data, bounds)
    count = np.diff(before)
    text = np.repeat(np.arange(len(count)), count)
    per_text = lambda flags: np.bincount(text, flags, len(count))
    lower = LOWER[data]
    words = span_hashes(lower, starts, ends)
    plain = _within(words, lexicon) | _within(stems(lower, starts, ends), lexicon)
    total = np.concatenate([[0], np.cumsum(~PLAIN[data])])
    odd = total[ends] - total[starts]
    hidden = (odd > 0) & (odd < ends - starts) & _within(span_hashes(DISGUISE[data], starts, ends), lexicon)
    toxic = plain | hidden
    you = np.concatenate([[0], np.cumsum(_within(words, word_keys(YOU)))])
    place = np.arange(len(starts))
    near = you[np.minimum(place + NEAR_WORDS + 1, before[1:][text])] > you[
        np.maximum(place - NEAR_WORDS, before[:-1][text])]
    signs = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds])
    total, size = np.maximum(count, 1), np.maximum(np.diff(bounds), 1)
    return np.stack([per_text(toxic) / total, per_text(toxic), per_text(toxic & near) / total,
                     signs(UPPER) / size, signs(EDGE) / size, per_text(hidden) / total], axis=1)


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in chunks(batches, "text"):
        starts, ends, before = bare_words(data, bounds)
        text = np.repeat(np.arange(batch.num_rows), np.diff(before))
        lower = LOWER[data]
        keys = np.concatenate([span_hashes(lower, starts, ends), stems(lower, starts, ends)])
        pairs = np.unique(np.stack([keys, np.tile(text, 2).astype(np.uint64)], 1), axis=0)
        toxic = np.array(batch.column("label"))[pairs[:, 1].astype(np.int64)]
        words, which, n = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n), pa.array(
            np.bincount(which, toxic, len(words)).astype(np.int64))], names=["word", "n", "toxic"])


def learn_lexicon(labelled: DataFrame, least_texts: int = 3, least_share: float = 0.7) -> np.ndarray:
    """Words and stems found in at least ``least_texts`` toxic texts that make up at least ``least_share``
    of all that hold them. The sample of labelled texts bounds their number."""
    found = (labelled.select("text", "label").mapInArrow(_labelled_words, "word long, n long, toxic long")
             .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .filter((F.col("toxic") >= least_texts) & (F.col("toxic") >= least_share * F.col("n")))
             .select("word").collect())
    return np.array([r["word"] for r in found], np.int64).view(np.uint64)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each row's id and ``score``, the probability that its text is toxic.

    Learns from the labelled rows of ``docs`` that are ``usable``: a half for the lexicon, the rest
    for the trees and their calibration. Of more than ``sample_rows`` labels, about that many are drawn
    by a hash of the id and sent to the tasks, so texts are never shuffled to meet their labels. Rows
    that share an id share its label, and each is learned from. Only texts enter the features; NULL and empty texts have
    all features 0. Rows without a label or an id are not learned from. If the labels hold only one
    class, every score is that class's share.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(usable, F.lit(False)).alias("usable"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = min(1.0, sample_rows / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = (rows.filter("usable").join(F.broadcast(known), "id")
                .withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(8))))
    lexicon = np.union1d(word_keys(INSULTS), learn_lexicon(labelled.filter("part < 4")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text"):
            rest = [c for c in batch.schema.names if c != "text"]
            values = pa.array(features(data, bounds, lexicon).ravel())
            yield pa.record_batch([*(batch.column(c) for c in rest), pa.FixedSizeListArray.from_arrays(
                values, len(FEATURES)).cast(pa.list_(pa.float64()))], names=[*rest, "dense"])

    def described(frame: DataFrame, kept: str) -> DataFrame:
        return (frame.mapInArrow(describe, f"{kept}, dense array<double>")
                .withColumn("features", array_to_vector("dense")).drop("dense"))

    id_type = rows.schema["id"].dataType.simpleString()
    learned = materialize(described(labelled.filter("part >= 4").select("label", "part", "text"),
                                    "label double, part long"))
    fitting, calibrating = learned.filter("part < 7"), learned.filter("part = 7")
    wanted = described(rows.select("id", "text"), f"id {id_type}")
    share, classes = fitting.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count_distinct("label")).first()
    if classes < 2 or calibrating.isEmpty():
        return wanted.select(F.col("id").alias(id_col), F.lit(float(share)).alias("score"))
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=12, seed=1).fit(fitting)
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(
        trees.transform(calibrating).select("label", raw.alias("raw")))
    scored = trees.transform(wanted).select(F.col("id").alias(id_col), raw.alias("raw"))
    return curve.transform(scored).select(id_col, F.least(F.greatest(
        "prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
