"""A language model by logistic context mixing, and the scores it gives to texts.

Texts are words and an end, lower-cased. Running text is written bit by bit: each word has a code,
and predictors that know the words before it are mixed to foretell the code's bits
(``word_contexts``). Rare words share one code. Which of them it is follows from its share of
the rare training words, less a discount. What the discounts free goes to spelling, by which any
word can be written: again bit by bit, and for every bit, several predictors look up how often it
was 0 or 1 after their own context (the last one to four bytes or the word so far), each in a hashed
table. A mixer weighs their predictions, with weights chosen by how much is known about the word so
far; it learns online, as does the last stage, which corrects the mixed probability by what it
proved to be worth.

The spelling of each distinct word is worked out once, not at each of its occurrences. All words of
all training texts count. Kinds of texts, such as languages, have their own shares of the frequent
words. A text's own words tell its kind, and its number is written before the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import word_contexts
from lotwatch.llm.textbytes import LOWER, chunks, column_bytes, span_hashes, word_hashes, word_spans
from lotwatch.session import batch_bytes, store

CONTEXTS = (1, 2, 3, 4, 0)  # bytes of context; 0 is the whole word so far
SLOTS = 1 << 18
GATES = 8
STEPS = 33
BATCH_BYTES = 1 << 15
TEXT_BYTES = 1 << 18  # of texts whose words are looked up at once, for what a task holds of each word adds up
RATE = 0.3
FREQUENT_SHARE = 2e-6  # so there are at most 500,000 frequent words
KINDS = 16
PAIRS = 4_000_000  # pairs of a context and a word that a task counts before it passes them on
MIXED_PART = 10  # one training text in so many teaches the mixer's weights; all others fill its tables
KIND_TRUST = 0.98  # the weight of a kind's own word shares; the rest goes to those of all texts
END = b"\n"
# The commonest bytes take five bits; any other takes the five bits of 31 and its own eight.
COMMON = b"\x00etaoinshrdlcumwfgypbvk.,\xc3\xa9-\x27"
SHORT = np.full(256, 31, np.uint64)
SHORT[np.frombuffer(COMMON, np.uint8)] = np.arange(len(COMMON))


@dataclass
class Model:
    table: np.ndarray  # how often a 0 and a 1 came, two columns
    weights: np.ndarray
    curve: np.ndarray

    @cached_property
    def odds(self) -> np.ndarray:
        return log_odds(*self.table.T)

    @cached_property
    def gates(self) -> np.ndarray:
        return gates(*self.table[-SLOTS:].T)


def split_bits(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coding steps of words, each ended by a zero byte: for every step the slots of its
    contexts (one row each), its bit and its word."""
    lengths = np.diff(bounds) + 1
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbol = np.zeros(len(word), np.uint64)
    symbol[place < lengths[word] - 1] = data
    contexts, so_far = [], np.zeros(len(word), np.uint64)
    for back in range(1, 5):
        before = np.zeros(len(word), np.uint64)
        before[back:] = symbol[:-back] + np.uint64(1)
        before[place < back] = 0
        so_far = so_far * np.uint64(0x100000001B3) + before
        contexts.append(so_far)
    # The word so far is its previous state and one more byte; words are short, so go by place.
    whole = np.zeros(len(word), np.uint64)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(1, int(place.max(initial=0)) + 2))
    for at, end in zip(cuts, cuts[1:]):
        here = order[at:end]
        whole[here] = (whole[here - 1] + symbol[here - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    contexts.append(whole)
    short = SHORT[symbol.astype(np.int64)]
    rare = np.flatnonzero(short == 31)
    slots, bits = zip(*(_steps(code, width, first, [c[at] for c in contexts]) for code, width, first, at in (
        (short, 5, 0, slice(None)), (symbol[rare], 8, 32, rare))))
    return (np.concatenate(slots, 1), np.concatenate(bits),
            np.concatenate([np.repeat(word, 5), np.repeat(word[rare], 8)]))


def _steps(code: np.ndarray, width: int, first: int,
           contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each code from the highest on, and the slots of what stands before each."""
    shift = np.arange(width - 1, -1, -1, dtype=np.uint64)
    node = ((code[:, None] | np.uint64(1 << width)) >> (shift + np.uint64(1))) + np.uint64(first)
    node = node * np.uint64(0xA0761D6478BD642F)
    slots = np.empty((len(contexts), len(code) * width), np.int32)
    for k, context in enumerate(contexts):
        state = context + np.uint64((k + 1) * 0xD1B54A32D192ED03 % 2**64)
        spread = (state ^ (state >> np.uint64(29)))[:, None] * np.uint64(0xD6E8FEB86659FD93)
        spread = spread + node
        spread *= np.uint64(0xCA5A826395121157)
        spread >>= np.uint64(46)
        slots[k] = spread.ravel()
        slots[k] += k * SLOTS
    return slots, ((code[:, None] >> shift) & np.uint64(1)).astype(bool).ravel()


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What a predictor says that saw so many zeros and ones."""
    return np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02)))


def gates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The gate: how often the word so far was seen."""
    return np.minimum(np.log2(zeros + ones + 1), GATES - 1).astype(np.int8)


def first_weights() -> np.ndarray:
    """Where learning starts: the better the word so far is known, the more it counts."""
    trust = np.linspace(0.2, 0.96, GATES)[:, None]
    return np.hstack([np.repeat((1 - trust) / 4, 4, 1), trust])


def mixed(odds: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weights = weights.astype(np.float32)
    total = weights[:, 0][gate] * odds[0]
    for k in range(1, len(odds)):
        total += weights[:, k][gate] * odds[k]
    return np.clip(total, -15.9, 15.9)


def corrected(total: np.ndarray, gate: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The probability of a 1: the mixer's, averaged with what such predictions came to."""
    p = 1 / (1 + np.exp(-total))
    return np.clip((p + curve.astype(np.float32).ravel()[_places(total, gate)]) / 2, 1e-7, 1 - 1e-7)


def _places(total: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return gate * np.int32(STEPS) + np.round(total + np.float32((STEPS - 1) / 2)).astype(np.int32)


def _batches(data: np.ndarray, bounds: np.ndarray, size: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, end
        at = end


def word_scores(model: Model, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each word."""
    out = np.zeros(len(bounds) - 1)
    for at, end in _batches(data, bounds):
        slots, bits, word = split_bits(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        gate = model.gates[slots[-1] - (len(slots) - 1) * SLOTS]
        p = corrected(mixed(model.odds[slots], gate, model.weights), gate, model.curve)
        out[at:end] = np.bincount(word, np.log10(np.where(bits, p, 1 - p)), minlength=end - at)
    return out


def _count_words(kinds: int):
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct words and how often its training texts of each kind have them.
        The end counts once a text."""
        for batch, data, bounds in chunks(batches, "text"):
            data = LOWER[data]
            starts, ends, before = word_spans(data, bounds)
            learned = ~np.array(batch.column("held_out").to_numpy(zero_copy_only=False), bool)
            kind = np.array(batch.column("kind"))
            hashes, first, which = np.unique(word_hashes(data, starts, ends), return_index=True,
                                             return_inverse=True)
            n = np.bincount(which * kinds + np.repeat(kind, np.diff(before)),
                            np.repeat(learned, np.diff(before)), len(hashes) * kinds)
            n = np.append(n, np.bincount(kind, learned, kinds)).astype(np.int64)
            words, at = gather(data, starts[first], ends[first])
            words, at = np.append(words, END[0]).astype(np.uint8), np.append(at, len(words) + 1)
            yield pa.record_batch(
                [pa.array(np.append(hashes, end_hash()).view(np.int64)), binary(words, at),
                 *(pa.array(n[k::kinds]) for k in range(kinds))],
                names=["hash", "word", *(f"n{k}" for k in range(kinds))])
    return count_words


def _kind_numbers(docs: DataFrame, kind_col: str | None) -> tuple[Column, int]:
    """Each row's kind as a number, and how many there are. Beyond the most frequent kinds, all
    others and NULL are one."""
    if kind_col not in docs.columns:
        return F.lit(0), 1
    kind = F.col(kind_col).cast("string")
    names = [r[0] for r in docs.groupBy(kind.alias("kind")).count().dropna()
             .orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()]
    if not names:
        return F.lit(0), 1
    return F.coalesce(F.array_position(F.array(*map(F.lit, names)), kind), F.lit(0)).cast("int"), len(names) + 1


def kind_gains(by_kind: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How much likelier each frequent word is in each kind of text than in all texts, as log10.
    ``by_kind`` counts the words (rows) by kind, ``share`` is their share of all words. In each kind
    the frequent words have the same share together, so probabilities still sum to 1."""
    total = by_kind.sum(0)
    own = by_kind[:, total > 0] / total[total > 0] * share.sum()
    return np.log10(KIND_TRUST * own / share[:, None] + 1 - KIND_TRUST).astype(np.float32)


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans one after another, and their bounds."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


def binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def end_hash() -> np.uint64:
    return span_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))[0]


def count_bits(data: np.ndarray, bounds: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 came in each slot, over words that occur ``n`` times."""
    table, size = np.zeros((len(CONTEXTS), 2 * SLOTS)), 8 * BATCH_BYTES
    for at, end in _batches(data, bounds, size):
        slots, bits, word = split_bits(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        times = n[at:end][word]
        for k in range(len(CONTEXTS)):
            table[k] += np.bincount((slots[k] - k * SLOTS) * 2 + bits, times, 2 * SLOTS)
    return table.reshape(-1, 2)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, parts = np.zeros((len(CONTEXTS) * SLOTS, 2)), 4 * len(CONTEXTS)
    for batch in batches:
        table += count_bits(*column_bytes(batch.column("word")), np.array(batch.column("n"), np.float64))
    yield pa.record_batch([pa.array(range(parts), pa.int32()), pa.array(
        [part.astype(np.float32).tobytes() for part in np.split(table, parts)])], names=["part", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table.column("counts"))
    return pa.table({"part": table.column("part")[:1], "counts": [total.astype(np.float32).tobytes()]})


def learn_mixing(table: np.ndarray, data: np.ndarray, bounds: np.ndarray,
                 n: np.ndarray, weights: np.ndarray, hits: np.ndarray) -> None:
    """One online pass over words and their counts, updating ``weights`` and ``hits`` (how often
    a 0 or a 1 followed each prediction). A word's own occurrence is left out of the tables, as
    an unseen text's words are not in them."""
    for at, end in _batches(data, bounds):
        slots, bits, word = split_bits(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        zeros = np.maximum(table[:, 0][slots] - ~bits, 0)
        ones = np.maximum(table[:, 1][slots] - bits, 0)
        odds, gate = log_odds(zeros, ones), gates(zeros[-1], ones[-1])
        total, times = mixed(odds, gate, weights), n[at:end][word]
        hits += np.bincount(_places(total, gate) * 2 + bits, times, hits.size).reshape(hits.shape)
        error = (bits - 1 / (1 + np.exp(-total))) * times
        size = np.bincount(gate, times, GATES) + 1
        for k in range(len(CONTEXTS)):
            weights[:, k] += RATE * np.bincount(gate, error * odds[k], GATES) / size


def train(counts: DataFrame) -> Model:
    """Learn the model from ``(word, n)`` rows. Tables of a fixed size come to the driver."""
    spark = counts.sparkSession
    parts = (counts.mapInArrow(_count_parts, "part int, counts binary")
             .groupBy("part").applyInArrow(_add_up, "part int, counts binary").collect())
    table = np.zeros((len(CONTEXTS) * SLOTS, 2), np.float32)
    if parts:
        parts = sorted(parts, key=lambda r: r["part"])
        table = np.concatenate([np.frombuffer(r["counts"], np.float32) for r in parts]).reshape(-1, 2)
    shared = spark.sparkContext.broadcast(table)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, hits, total = first_weights(), np.zeros((GATES, STEPS, 2)), 0.0
        for batch in batches:
            n = np.array(batch.column("n"), np.float64)
            learn_mixing(shared.value, *column_bytes(batch.column("word")), n, weights, hits)
            total += n.sum()
        yield pa.record_batch([pa.array([total]), pa.array([weights.ravel().tolist()]),
                               pa.array([hits.ravel().tolist()])], names=["n", "weights", "hits"])

    learned = (counts.sortWithinPartitions(F.xxhash64("word"))
               .mapInArrow(learn, "n double, weights array<double>, hits array<double>")
               .filter("n > 0").collect())
    weights, hits = first_weights(), np.zeros((GATES, STEPS, 2))
    if learned:
        weights = np.average([r["weights"] for r in learned], 0, [r["n"] for r in learned]).reshape(weights.shape)
        hits = np.sum([r["hits"] for r in learned], 0).reshape(hits.shape)
    prior = 1 / (1 + np.exp(-(np.arange(STEPS) - (STEPS - 1) / 2)))
    curve = (hits[:, :, 1] + 10 * prior) / (hits.sum(2) + 10)
    return Model(table, weights, curve)


def is_held_out(id_col: str, folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept from training, by a checksum of its id as text (NULL: empty)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def _discount(counts: DataFrame) -> float:
    """What to take off each word's count, from the numbers of words seen once and twice."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return (once + 1) / (once + 2 * twice + 2)


@dataclass
class Vocabulary:
    """The frequent words by hash, with what they tell about a text's kind. Symbol 0 is any other word."""
    hashes: np.ndarray
    n: np.ndarray
    gains: np.ndarray
    least: float  # the least count of a frequent word


@dataclass
class Tokens:
    """The words and ends of a slice of texts."""
    words: np.ndarray
    symbol: np.ndarray
    text: np.ndarray
    before: np.ndarray  # how many tokens stand before each text

    @property
    def starts(self) -> np.ndarray:
        return self.before[:-1]


def tokens(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray, learning: bool = False) -> Tokens:
    """The tokens of texts. When ``learning``, words that are frequent only by the occurrence at hand are
    not, as a new text's words have not been counted."""
    starts, ends, before = word_spans(data, bounds)
    # The end stands behind each text's words.
    words = np.insert(word_hashes(LOWER[data], starts, ends), before[1:], end_hash())
    before = before + np.arange(len(before))
    symbol = np.zeros(len(words), np.int64)
    if len(vocabulary.hashes):
        at = np.minimum(np.searchsorted(vocabulary.hashes, words), len(vocabulary.hashes) - 1)
        known = (vocabulary.hashes[at] == words) & (vocabulary.n[at] >= vocabulary.least + learning)
        symbol = np.where(known, at + 1, 0)
    return Tokens(words, symbol, np.repeat(np.arange(len(bounds) - 1), np.diff(before)), before)


def likeliest_kind(vocabulary: Vocabulary, own: Tokens) -> np.ndarray:
    """The kind that each text's frequent words speak for, from 1 on; 0 if they speak for none."""
    known, texts = own.symbol > 0, len(own.before) - 1
    gains = [np.zeros(texts), *(np.bincount(own.text[known], column[own.symbol[known] - 1], texts)
                                for column in vocabulary.gains.T)]
    return np.argmax(gains, axis=0)


def steps_to_write(vocabulary: Vocabulary, own: Tokens) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """What the mixer is told of each token, and for tokens outside the vocabulary: whether the text
    foretells such a word, and whether it is this very word."""
    behind = word_contexts.contexts(own.words, own.starts)
    place, gate = word_contexts.repeats(own.words, own.text, own.starts, behind)
    foretold = own.symbol[place]
    rare = (own.symbol == 0) & (gate > 0) & (foretold == 0)
    return ((own.symbol, foretold, gate, likeliest_kind(vocabulary, own)[own.text], behind[0]),
            rare, rare & (own.words[place] == own.words))


def _learn_contexts(texts: DataFrame, vocabulary: Broadcast, codes: Broadcast, plain: np.ndarray,
                    slots: int) -> np.ndarray:
    """What the word before a word adds to the log odds of its bits. Pairs of a previous word and the word
    behind it are counted in each task and added up by the table's rows, which are filled on their own."""
    low = np.uint64(word_contexts.RANK_BITS)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rank = [], np.empty(len(codes.value.order), np.uint64)
        rank[codes.value.order] = np.arange(len(rank))
        for _, data, bounds in chunks(batches, "text", TEXT_BYTES):
            own = tokens(vocabulary.value, data, bounds, learning=True)
            waiting.append((word_contexts.contexts(own.words, own.starts)[0] >> low << low) | rank[own.symbol])
            if sum(map(len, waiting)) > PAIRS:
                yield packed(waiting)
        if waiting:
            yield packed(waiting)

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        """Empties the list, and sorts in place: millions of pairs are not held more often than needed."""
        pairs = np.concatenate(waiting)
        waiting.clear()
        pairs.sort()
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, n = pairs[first], np.diff(first, append=len(pairs))
        rows, first = np.unique(pairs >> np.uint64(54), return_index=True)
        cut = lambda values: [part.tobytes() for part in np.split(values, first[1:])]
        return pa.record_batch([pa.array(rows.astype(np.int32)), pa.array(cut(pairs)), pa.array(cut(n.astype(np.int32)))],
                               names=["row", "pairs", "n"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = ((row, pairs, n) for batch in batches for row, pairs, n in zip(*(c.to_pylist() for c in batch.columns)))
        for row, parts in groupby(each, key=itemgetter(0)):
            _, pairs, n = zip(*parts)
            states = word_contexts.fill_row(codes.value, plain, np.frombuffer(b"".join(pairs), np.uint64),
                                            np.frombuffer(b"".join(n), np.int32), slots)
            yield pa.record_batch([pa.array([row], pa.int32()), pa.array([states.tobytes()])], names=["row", "states"])

    table = np.zeros((word_contexts.ROWS, slots), np.uint16)
    for r in (texts.mapInArrow(count_pairs, "row int, pairs binary, n binary")
              .repartition("row").sortWithinPartitions("row").mapInArrow(fill, "row int, states binary").collect()):
        table[r["row"]] = np.frombuffer(r["states"], np.uint16)
    return table


def _learn_weights(texts: DataFrame, vocabulary: Broadcast, model: Broadcast) -> list[tuple]:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = word_contexts.Mixer(model.value), 0
        for _, data, bounds in chunks(batches, "text"):
            words, rare, same = steps_to_write(
                vocabulary.value, tokens(vocabulary.value, data, bounds, learning=True))
            mixer.learn(*words)
            mixer.again += np.bincount(words[2][rare] * 2 + same[rare], minlength=mixer.again.size).reshape(-1, 2)
            n += len(rare)
        if n:
            yield pa.record_batch([pa.array([float(n)]), *(pa.array([x.ravel().tolist()]) for x in (
                mixer.weights, mixer.hits, mixer.again))], names=["n", "weights", "hits", "again"])

    gates = word_contexts.GATES
    return [(r["n"], np.reshape(r["weights"], (gates, -1)), np.reshape(r["hits"], (gates, -1, 2)),
             np.reshape(r["again"], (gates, 2)))
            for r in texts.mapInArrow(learn, "n double, weights array<double>, hits array<double>, "
                                             "again array<double>").collect()]


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text", kind_col: str | None = "lang") -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all rows. ``kind_col`` tells kinds of
    training texts apart, if ``docs`` has it; scores depend on the text alone.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``. ``score`` is the model's log10 probability of the text's words and its end;
    ``base_score`` that of add-one smoothed word counts, for comparison. ``n_known`` counts the
    tokens seen in training, ``bits_per_byte`` is per byte of text and NULL for texts without
    bytes. A NULL or empty text is its end alone. Without training rows all words are unknown.
    Repeated rows all count in training and are scored alike.
    """
    with batch_bytes(docs.sparkSession, "2m"):
        return _score_texts(docs, held_out, id_col, text_col, kind_col)


def _score_texts(docs: DataFrame, held_out: Column, id_col: str, text_col: str, kind_col: str | None) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       held_out.alias("held_out"))
    kind, kinds = _kind_numbers(docs.filter(~F.coalesce(held_out, F.lit(False))), kind_col)
    each = [f"n{k}" for k in range(kinds)]
    schema = ", ".join(["hash long, word binary", *(f"{c} long" for c in each)])
    counts = store(docs.select(F.coalesce(text_col, F.lit("")).alias("text"), held_out.alias("held_out"),
                               kind.alias("kind"))
                   .mapInArrow(_count_words(kinds), schema)
                   .groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in each))
                   .withColumn("n", sum(map(F.col, each), F.lit(0))), "words")
    n_train, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    discount, least = _discount(counts), max(2, n_train * FREQUENT_SHARE)
    is_frequent = F.col("n") >= least

    frequent = counts.filter(is_frequent).select("hash", "n", *each).toArrow()
    hashes, n = np.array(frequent.column("hash")).view(np.uint64), np.array(frequent.column("n"))
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    by_kind = np.stack([np.array(frequent.column(c)) for c in each], 1)[order]
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(hashes, n, kind_gains(by_kind, n / max(n_train, 1)), least))

    # The share of rare words is kept in every kind, as kinds are told by their frequent words alone.
    n_rare = max(n_train - n.sum() + discount * len(n), n_train / 2**20, 1)
    symbol_counts = np.append(n_rare, n - discount)
    codes = word_contexts.make_codes(symbol_counts)
    plain = word_contexts.plain_odds(codes.node_counts(symbol_counts))
    of_kinds = [np.append(symbol_counts[0] * own.sum() / max(n.sum(), 1), own) for own in by_kind.T]
    of_kinds = np.stack([np.zeros(len(plain), np.int8), *(
        word_contexts.context_odds(codes.node_counts(own), plain) for own in of_kinds if own.sum())])
    # The weights are learned on texts that the table of contexts has not seen.
    learned = rows.filter(~F.coalesce("held_out", F.lit(False)))
    for_weights = F.pmod(F.xxhash64("text"), F.lit(MIXED_PART)) == 0
    shared_codes = spark.sparkContext.broadcast(codes)
    words_model = word_contexts.WordModel(codes, plain, of_kinds, _learn_contexts(
        learned.filter(~for_weights).select("text"), vocabulary, shared_codes, plain,
        word_contexts.row_slots(n_train)))
    word_contexts.finish(words_model, _learn_weights(learned.filter(for_weights).select("text"), vocabulary,
                                                     spark.sparkContext.broadcast(words_model)))
    mixing = spark.sparkContext.broadcast(words_model)

    spelled = counts.filter(~is_frequent)
    spelled_share = min(discount * distinct / n_rare, 1) if distinct else 1.0
    model = spark.sparkContext.broadcast(train(spelled.filter("n > 0").select("word", "n")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = np.maximum(np.array(batch.column("n")) - discount, 0) / n_rare
            spelling = word_scores(model.value, *column_bytes(batch.column("word")))
            scores = np.log10(share + spelled_share * 10.0 ** spelling)
            yield pa.record_batch([batch.column("hash"), batch.column("n"), pa.array(scores)],
                                  names=["hash", "n", "score"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, log_counts = mixing.value.again, np.log10(np.append(0, vocabulary.value.n) + 1)
        for batch, data, bounds in chunks(batches, "text", TEXT_BYTES):
            own = tokens(vocabulary.value, data, bounds)
            words, rare, same = steps_to_write(vocabulary.value, own)
            scores = word_contexts.score_words(mixing.value, *words)
            chance = again[words[2][rare]]
            scores[rare] += np.log10(np.where(same[rare], chance, 1 - chance))
            hit = own.symbol > 0
            per_text = lambda values: np.bincount(own.text, values, batch.num_rows)
            rest = np.concatenate([[0], np.cumsum(~hit)])[own.before].astype(np.int32)
            yield pa.record_batch([
                batch.column("id"), batch.column("held_out"), pa.array(np.diff(own.before)),
                pa.array(per_text(hit).astype(np.int64)),
                pa.array(per_text(log_counts[own.symbol])),
                # A text's kind is written first.
                pa.array(per_text(scores) - np.log10(len(mixing.value.kinds))), pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(rest, pa.StructArray.from_arrays(
                    [pa.array(own.words[~hit].view(np.int64)), pa.array(~same[~hit])], names=["hash", "fresh"]))],
                names=["id", "held_out", "n_tokens", "n_known", "log_counts", "score", "n_bytes", "rest"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = store(rows.mapInArrow(
        write, f"id {id_type}, held_out boolean, n_tokens long, n_known long, log_counts double, "
               "score double, n_bytes long, rest array<struct<hash: long, fresh: boolean>>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # No word below the frequent share is a hot key of this join.
    rest = (found.select("row", F.inline("rest"))
            .join(spelled.mapInArrow(spell, "hash long, n long, score double"), "hash")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more"),
                                F.sum(F.when(F.col("fresh"), F.col("score")).otherwise(0.0)).alias("spelled"),
                                F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    return found.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(n_train + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("spelled", F.lit(0.0))).alias("score"), "n_bytes").withColumn(
        "bits_per_byte", F.when(F.col("n_bytes") > 0, -F.col("score") / F.lit(float(np.log10(2)))
                                / F.col("n_bytes"))).drop("n_bytes")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), is_held_out("doc_id"))
