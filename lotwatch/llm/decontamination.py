"""Finding benchmark items in a corpus, paraphrases included, by latent semantic retrieval.

Texts are read as overlapping passages of words, weighed by TF-IDF. A randomised singular value
decomposition, whose sums over all passages Spark adds up, gives the latent space in which
passages and items are compared by cosine. Candidates count as leaks if the longest common
subsequence of words covers enough of the item, and enough of its answer (its last words) too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import LOWER, chunks, column_bytes, span_hashes, word_spans

STEP = 16  # words; a passage is two steps
RANK = 64
LEAST_SHARE = 0.2  # of a passage's weight that must lie on the benchmark's words to shape the latent space
LEAST_COSINE = 0.5
LEAST_COMMON = 0.6
ANSWER_WORDS = 5


def common_subsequence(item: list[int], text: list[int]) -> int:
    """The length of the longest common subsequence, a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in text:
        hit = state & places.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


class Benchmark:
    """The items' words, and the vocabulary in which passages are weighed."""

    def __init__(self, texts: list[str | None]):
        data, bounds = column_bytes(pa.array(texts, pa.string()))
        data = LOWER[data]
        starts, ends, before = word_spans(data, bounds)
        words = span_hashes(data, starts, ends)
        self.items = [words[a:b] for a, b in zip(before, before[1:])]
        self.vocabulary = np.unique(words)
        self.idf = np.ones(len(self.vocabulary), np.float32)
        self.basis = np.zeros((len(self.vocabulary), 1), np.float32)
        self.most = np.float32(1)
        self.telling = np.ones(len(self.vocabulary), bool)

    def choose_telling(self) -> None:
        """Mark the rarest words of each item, so many that a text with enough of the item's words
        must have one of them."""
        self.telling[:] = False
        for item in self.items:
            own = self.look_up(item)
            spare = len(own) - int(np.ceil(LEAST_COMMON * len(own) - 1e-9))
            self.telling[own[np.argsort(-self.idf[own], kind="stable")[:spare + 1]]] = True

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def project(self, row: np.ndarray, known: np.ndarray, rows: int, basis: np.ndarray) -> np.ndarray:
        """The TF-IDF vectors of ``rows`` passages, given by their words, times ``basis``."""
        out = np.zeros((rows, basis.shape[1]), np.float32)
        if len(row):
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            out[row[first]] = np.add.reduceat(basis[known] * self.idf[known, None], first)
        return out

    def spread(self, row: np.ndarray, known: np.ndarray, rows: int, start: np.ndarray) -> np.ndarray:
        """The passages' matrix, transposed, times itself times ``start``."""
        out = np.zeros_like(start)
        np.add.at(out, known, self.project(row, known, rows, start)[row] * self.idf[known, None])
        return out

    def pieces(self) -> tuple[tuple[np.ndarray, np.ndarray, int], np.ndarray]:
        """The items' words in pieces, and the item of each piece. One passage has too little of a
        long item to be near the whole, so long items are cut to the length of passages."""
        counts = np.array([-(-len(i) // (2 * STEP)) if len(i) > 4 * STEP else 1 for i in self.items])
        parts = [part for item, n in zip(self.items, counts) for part in np.array_split(item, n)]
        row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        return (row, self.look_up(np.concatenate(parts)), len(parts)), np.repeat(np.arange(len(counts)), counts)

    def item_words(self) -> tuple[np.ndarray, np.ndarray, int]:
        row = np.repeat(np.arange(len(self.items)), [len(i) for i in self.items])
        return row, self.look_up(np.concatenate(self.items)), len(self.items)


def _passages(bench: Benchmark, data: np.ndarray, bounds: np.ndarray):
    """Every passage of the texts as (text, first word), each text's words, and the words of the
    vocabulary by passage."""
    data = LOWER[data]
    starts, ends, before = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    count = np.maximum(-(-np.diff(before) // STEP), 1)
    base = np.concatenate([[0], np.cumsum(count)])
    known = bench.look_up(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
    step = base[text] + (np.arange(len(words)) - before[text]) // STEP
    return words, before, known, text, step, base


def _weights(bench: Benchmark, known: np.ndarray, text: np.ndarray, step: np.ndarray,
             base: np.ndarray) -> np.ndarray:
    """Passages with enough of their weight on the vocabulary to shape the latent space. A passage
    is a step of words and the next step of the same text."""
    square = np.where(known >= 0, bench.idf[known], bench.most) ** 2
    total, ours = (np.bincount(step, s, base[-1] + 1) for s in (square, square * (known >= 0)))
    total[:-1] += np.where(np.isin(np.arange(1, base[-1] + 1), base), 0, total[1:])
    ours[:-1] += np.where(np.isin(np.arange(1, base[-1] + 1), base), 0, ours[1:])
    return np.flatnonzero(ours[:-1] > LEAST_SHARE * np.maximum(total[:-1], 1e-9))


def _may_hold(bench: Benchmark, known: np.ndarray, text: np.ndarray, step: np.ndarray,
              base: np.ndarray) -> np.ndarray:
    """Passages with a telling word of some item. Each item in a text has such a passage, whatever
    other words the text or the corpus has."""
    told = np.zeros(base[-1] + 1, bool)
    told[step[(known >= 0) & bench.telling[known]]] = True
    return np.flatnonzero(told[:-1] | told[1:] & ~np.isin(np.arange(1, base[-1] + 1), base))


def _near(bench: Benchmark, data: np.ndarray, bounds: np.ndarray, choose=_may_hold) -> Iterator[tuple]:
    """The passages that ``choose`` picks, some at a time, with their known words."""
    words, before, known, text, step, base = _passages(bench, data, bounds)
    chosen = choose(bench, known, text, step, base)
    at = np.searchsorted(step, np.arange(base[-1] + 2))
    for group in np.array_split(chosen, len(chosen) // 500 + 1):
        owner = np.searchsorted(base, group, "right") - 1
        begin, end = at[group], np.minimum(at[np.minimum(group + 2, base[-1])], before[owner + 1])
        place = np.concatenate([np.arange(a, b) for a, b in zip(begin, end)] or [np.zeros(0, int)])
        row = np.repeat(np.arange(len(group)), end - begin)
        hit = known[place] >= 0
        yield words, before, owner, begin, end, (row[hit], known[place[hit]], len(group))


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float64) for x in table.column("sums"))
    return pa.table({"part": table.column("part")[:1], "sums": [total.tobytes()]})


def _summed(texts: DataFrame, work, size: int) -> np.ndarray:
    """The sum over all tasks of the ``size`` numbers that ``work`` gets from a task's texts. Tasks'
    results are added up on the executors, in two steps; one result comes to the driver."""
    schema, parts = "part int, sums binary", texts.mapInArrow(work, "sums binary").withColumn(
        "part", (F.spark_partition_id() % 256).cast("int"))
    some = parts.select("part", "sums").groupBy("part").applyInArrow(_add_up, schema)
    whole = some.withColumn("part", F.lit(0)).groupBy("part").applyInArrow(_add_up, schema).collect()
    return np.frombuffer(whole[0]["sums"]) if whole else np.zeros(size)


def fit_latent_space(texts: DataFrame, bench: Benchmark, rank: int = RANK) -> None:
    """Weigh the vocabulary by how many passages of the corpus have each word, and find the
    directions in which its passages and the items vary most."""
    size = len(bench.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1)
        for _, data, bounds in chunks(batches, "text"):
            _, _, known, _, step, base = _passages(bench, data, bounds)
            pairs = np.unique(step[known >= 0] * size + known[known >= 0])
            seen[:-1] += np.bincount(pairs % size, minlength=size)
            seen[-1] += base[-1]
        yield pa.record_batch([pa.array([seen.tobytes()], pa.binary())], names=["sums"])

    *seen, total = _summed(texts, count, size + 1)
    seen = np.array(seen)
    bench.idf = np.log((total + 2) / (seen + 1)).astype(np.float32)
    bench.most = np.float32(np.log(total + 2))
    bench.choose_telling()

    start = np.random.Generator(np.random.PCG64(5)).standard_normal(
        (size, min(rank, size))).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(start)
        for _, data, bounds in chunks(batches, "text"):
            for *_, passages in _near(bench, data, bounds, _weights):
                total += bench.spread(*passages, start)
        yield pa.record_batch([pa.array([total.astype(np.float64).tobytes()], pa.binary())], names=["sums"])

    # The items outweigh the passages, so that rare ones keep their directions.
    total = _summed(texts, sketch, start.size).reshape(start.shape)
    own = bench.spread(*bench.item_words(), start)
    total = own + total * (np.linalg.norm(own) / max(np.linalg.norm(total), 1e-9)) * 0.1
    bench.basis = np.linalg.qr(total)[0].astype(np.float32)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The benchmark items that documents contain: ``(id, item, common, answer)``, one row for
    each document and item. ``common`` and ``answer`` are the parts of the item's words, and of
    its last words, that the passage has in the same order.

    The benchmark is the query set: its items go to every task, and each is held against all
    passages of all documents. Items without words, and NULL or empty texts, match nothing.
    Repeated rows give repeated results.
    """
    asked = [r for r in benchmark.select(item_col, item_text_col).collect() if r[1] and r[1].strip()]
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, {item_col} {item_type}, common double, answer double"
    if not asked:
        return docs.sparkSession.createDataFrame([], schema)
    bench, names = Benchmark([r[1] for r in asked]), [r[0] for r in asked]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    fit_latent_space(rows.select("text"), bench)
    pieces, item_of = bench.pieces()
    latent = bench.project(*pieces, bench.basis)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    shared = docs.sparkSession.sparkContext.broadcast((bench, latent))
    item_arrow = benchmark.select(item_col).limit(0).toArrow().schema.field(0).type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench, latent = shared.value
        items = [item.tolist() for item in bench.items]
        for batch, data, bounds in chunks(batches, "text"):
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for words, before, owner, begin, end, passages in _near(bench, data, bounds):
                z = bench.project(*passages, bench.basis)
                near = z @ latent.T >= LEAST_COSINE * np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)
                for p in np.flatnonzero(near.any(axis=1)):
                    first, last = before[owner[p]], before[owner[p] + 1]
                    likely = np.unique(item_of[near[p]]).tolist()
                    most = max(STEP, max(len(items[i]) for i in likely))
                    present = set(words[max(first, begin[p] - most):min(last, end[p] + most)].tolist())
                    for i in likely:
                        # Words in common, in any order, are quick to count.
                        if sum(map(present.__contains__, items[i])) < LEAST_COMMON * len(items[i]):
                            continue
                        reach = max(STEP, len(items[i]))
                        passage = words[max(first, begin[p] - reach):min(last, end[p] + reach)].tolist()
                        common = common_subsequence(items[i], passage) / len(items[i])
                        answer = items[i][-ANSWER_WORDS:]
                        given = common_subsequence(answer, passage) / len(answer)
                        if common >= LEAST_COMMON and given >= 0.5:
                            key = (int(owner[p]), int(i))
                            best[key] = max(best.get(key, (0.0, 0.0)), (common, given))
            yield pa.record_batch([
                batch.column("id").take(pa.array([k[0] for k in best], pa.int64())),
                pa.array([names[k[1]] for k in best], item_arrow),
                pa.array([v[0] for v in best.values()], pa.float64()),
                pa.array([v[1] for v in best.values()], pa.float64())],
                names=[id_col, item_col, "common", "answer"])

    return rows.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
