"""Mining the phrases of each language: runs of words that occur together far more often than
their parts do elsewhere.

A phrase's score compares its count with the counts of its two parts, at the cut where it is
weakest. The search grows phrases word by word, best first. A phrase of count ``a`` that begins with
a word of count ``f`` can score no more than ``SCALE * a / (f + a)``, and neither can anything that
begins with that phrase, so this bound tells which phrases are worth growing. Each round picks a
score for every language, counts the extensions of all phrases whose bound reaches it, and is final
for the languages in which enough phrases at or above that score survive; for the others the next
round picks a lower score.

Counting reads the corpus once for each length. A table of fixed greatest size tells the tasks which
runs of words can matter. It may let others through, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import LOWER, chunks, column_bytes, mix, span_hashes
from lotwatch.session import store

MAX_WORDS = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

MAX_SLOTS = 1 << 25
BLOCK = 1 << 14
SCORE_STEP = 100
SALTS = 64

BREAK = np.zeros(256, bool)  # characters that no phrase crosses
BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
GAP = BREAK.copy()
GAP[list(b" \t")] = True

# What the table knows of a phrase: whether it is frequent, and whether phrases one word longer
# that begin (GROW) or end (LEAD) with it are to be counted.
FREQUENT, GROW, LEAD = 1, 2, 4


class Words:
    """The words of a slice of texts, each text ending with a line feed: ``flat`` holds them in
    lower case with one space after each, beginning at ``starts`` (one value more, for the end)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: pa.Array) -> None:
        gap = GAP[data]
        keep = ~gap
        keep[1:] |= ~gap[:-1]
        self.flat = LOWER[data[keep]]
        after = gap[keep]
        self.flat[after] = 32
        self.starts = np.concatenate([[0], np.flatnonzero(after) + 1])
        ends = np.flatnonzero(keep & gap)
        self.piece = np.searchsorted(np.flatnonzero(BREAK[data]), ends)
        coded = languages.dictionary_encode()
        self.languages = coded.dictionary
        self.language = np.asarray(coded.indices)[np.searchsorted(bounds, ends, "right") - 1]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def runs(self, n: int) -> np.ndarray:
        """Where ``n`` words in a row lie within one piece."""
        if len(self) < n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[:len(self) - n + 1] == self.piece[n - 1:])

    def hashes(self, at: np.ndarray, n: int) -> np.ndarray:
        """A hash of each run of ``n`` words at ``at``, with its language."""
        own = string_hashes(self.languages)
        return mix(span_hashes(self.flat, self.starts[at], self.starts[at + n] - 1) ^ own[self.language[at]])

    def distinct(self, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct run of ``n`` words among ``at``, and how many there are."""
        words = pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.starts), pa.py_buffer(self.flat)).dictionary_encode()
        word, known = np.asarray(words.indices).astype(np.int64), len(words.dictionary)
        code = self.language[at].astype(np.int64)
        for i in range(n):
            pairs = pa.array(code * known + word[at + i]).dictionary_encode()
            code = np.asarray(pairs.indices).astype(np.int64)
        place = np.zeros(len(pairs.dictionary), np.int64)
        place[code] = at
        return place, np.bincount(code, minlength=len(place))

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        """The runs of ``n`` words at ``at`` as strings, words joined by a space."""
        size = self.starts[at + n] - 1 - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(size)])
        source = np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], size)
        return pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(offsets), pa.py_buffer(self.flat[source])).cast(pa.string())


def string_hashes(column: pa.Array) -> np.ndarray:
    """A hash of each string; empty ones have that of no bytes."""
    data, bounds = column_bytes(column)
    out = np.zeros(len(column), np.uint64)
    filled = np.diff(bounds) > 0
    out[filled] = span_hashes(data, bounds[:-1][filled], bounds[1:][filled])
    return out


def flag_table(phrases: DataFrame) -> np.ndarray:
    """The ``flags`` of all phrases in a table of bytes, found by hash. Phrases may share a place,
    which then has the flags of all. Each group of rows packs one block of it."""
    slots, wanted = BLOCK, 16 * phrases.count()
    while slots < min(wanted, MAX_SLOTS):
        slots *= 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = string_hashes(batch.column("lang"))
            slot = (mix(string_hashes(batch.column("phrase")) ^ own) % np.uint64(slots)).astype(np.int64)
            yield pa.record_batch([pa.array(slot // BLOCK), pa.array(slot % BLOCK), batch.column("flags")],
                                  names=["block", "place", "flags"])

    def pack(rows: pa.Table) -> pa.Table:
        packed = np.zeros(BLOCK, np.uint8)
        packed[np.asarray(rows.column("place"))] = np.asarray(rows.column("flags"))
        return pa.table({"block": rows.column("block")[:1], "packed": pa.array([packed.tobytes()], pa.binary())})

    placed = (phrases.select("lang", "phrase", F.col("flags").cast("int").alias("flags"))
              .mapInArrow(place, "block long, place long, flags int")
              .groupBy("block", "place").agg(F.bit_or("flags").alias("flags")))
    table = np.zeros(slots, np.uint8)
    for block, packed in placed.groupBy("block").applyInArrow(pack, "block long, packed binary").collect():
        table[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(packed, np.uint8)
    return table


def grown(table: np.ndarray, complete: bool):
    """Chooses the runs whose first or last words call for it. With ``complete``, the table holds
    every frequent phrase one word shorter, so both must be in it."""
    def choose(words: Words, at: np.ndarray, n: int) -> np.ndarray:
        flags = lambda place: table[words.hashes(place, n - 1) % np.uint64(len(table))]
        first, last = flags(at), flags(at + 1)
        wanted = (first & GROW | last & LEAD) > 0
        return wanted & ((first & last & FREQUENT) > 0) if complete else wanted
    return choose


def listed(table: np.ndarray):
    """Chooses the runs that are in the table themselves."""
    return lambda words, at, n: table[words.hashes(at, n) % np.uint64(len(table))] > 0


def count_phrases(texts: DataFrame, n: int, choose=None) -> DataFrame:
    """``(lang, phrase, a)``: how often each phrase of ``n`` words occurs in all texts. ``choose``
    leaves out phrases; those it lets through are counted in full."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text"):
            words = Words(data, bounds, batch.column("lang"))
            at = words.runs(n)
            if choose is not None and len(at):
                at = at[choose(words, at, n)]
            if len(at):
                at, a = words.distinct(at, n)
                yield pa.record_batch([pc.take(words.languages, pa.array(words.language[at])),
                                       words.phrases(at, n), pa.array(a)], names=["lang", "phrase", "a"])

    return (texts.mapInArrow(count, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def exact_share(a: Column, whole: Column) -> Column:
    """``SCALE * a / whole`` without its fraction, in decimals that hold any product of counts."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE), whole.cast("decimal(20,0)"))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` at the cut where a phrase scores least, the first of several,
    and ``bound``, the most that anything beginning with the phrase can score. ``counts`` must hold
    all parts of the phrases."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (phrases.withColumn("words", words)
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    at_cut = F.struct(exact_share(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")
    return (cuts.groupBy("lang", "phrase", "a")
            .agg(F.min(at_cut).alias("cut"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score",
                    exact_share(F.col("a"), F.col("first") + F.col("a")).alias("bound")))


def inner_parts(phrases: DataFrame) -> DataFrame:
    """Each phrase's two parts of one word less, with its count."""
    both = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))
    return phrases.select("lang", F.explode(both).alias("phrase"), F.col("a").alias("longer"))


def score_reached(scored: DataFrame, rank: int) -> DataFrame:
    """``(lang, least)``: a score that about ``rank`` phrases of each language reach, 0 if it has
    fewer. Scores are counted in steps, so a language has few rows here."""
    steps = scored.groupBy("lang", F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(F.count("*").alias("n"))
    above = Window.partitionBy("lang").orderBy(F.desc("step"))
    return (steps.withColumn("reach", F.sum("n").over(above)).groupBy("lang")
            .agg((F.coalesce(F.max(F.when(F.col("reach") >= rank, F.col("step"))), F.lit(0)) * SCORE_STEP).alias("least")))


def mine_phrases(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the language's words ``n``,
    and ``score``. Equal scores go by count, then by the phrase's bytes.

    Phrases occur ``least_count`` times or more. One goes if a longer phrase holds it and has
    ``covered_percent`` of its count or more. A-Z count as lower case, and phrases do not cross
    ``.,;:!?`` or line breaks. A NULL text is empty, a NULL language ``und``. Repeated rows count
    each time, texts are read whole, an empty table gives an empty result, and other columns are
    not read.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.concat(F.coalesce(text_col, F.lit("")), F.lit("\n")).alias("text"))
    frequent = F.col("a") >= least_count
    all_words = store(count_phrases(texts, 1), "words")
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = all_words.filter(frequent)
    table = flag_table(words.withColumn("flags", F.lit(FREQUENT | GROW | LEAD)))
    # Counts are stored before they are joined, so that no join plan reads the corpus twice.
    pairs = store(count_phrases(texts, 2, grown(table, True)).filter(frequent), "pair-counts")
    pairs = store(score_phrases(pairs, words), "pairs")
    known = words.unionByName(pairs.select("lang", "phrase", "a"))

    def flagged(scored: DataFrame, least: DataFrame) -> DataFrame:
        grow = F.when(F.col("bound") >= F.col("least"), GROW).otherwise(0)
        lead = F.when(F.col("score") >= F.col("least"), LEAD).otherwise(0)
        return scored.join(least, "lang").withColumn("flags", F.lit(FREQUENT) + grow + lead)

    rank = 2 * top
    while True:
        least = store(score_reached(pairs, rank), "least-scores")
        table = flag_table(flagged(pairs, least))
        triples = store(count_phrases(texts, 3, grown(table, True)).filter(frequent), "triple-counts")
        triples = store(score_phrases(triples, known), "triples")
        table = flag_table(flagged(triples, least).filter(F.col("flags") > FREQUENT))
        longest = store(count_phrases(texts, 4, grown(table, False)).filter(frequent), "longest")
        # Parts of the longest phrases that were not worth growing to, but whose counts are needed.
        parts = store(inner_parts(longest).select("lang", "phrase").distinct()
                      .join(triples, ["lang", "phrase"], "left_anti"), "parts")
        counted = triples.select("lang", "phrase", "a")
        if not parts.isEmpty():
            table = flag_table(parts.withColumn("flags", F.lit(FREQUENT)))
            counted = store(counted.unionByName(count_phrases(texts, 3, listed(table)).join(
                parts, ["lang", "phrase"], "left_semi")), "counted")
        scored = pairs.unionByName(triples).unionByName(score_phrases(longest, known.unionByName(counted)))
        longer = (inner_parts(counted.unionByName(longest)).groupBy("lang", "phrase")
                  .agg(F.max("longer").alias("longer")))
        wide = lambda c: F.col(c).cast("decimal(20,0)")
        covered = wide("longer") * 100 >= wide("a") * covered_percent
        found = store(scored.join(least, "lang").filter(F.col("score") >= F.col("least"))
                      .join(longer, ["lang", "phrase"], "left")
                      .filter(~F.coalesce(covered, F.lit(False))), "phrases")
        settled = found.groupBy("lang").agg(F.count("*").alias("found"))
        if (least.filter(F.col("least") > 0).join(settled, "lang", "left")
                .filter(F.coalesce("found", F.lit(0)) < top).isEmpty()):
            break
        rank *= 16

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part of a language first, so that no task sorts a whole language.
    found = found.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "salt"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
        found = found.filter(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                             "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
