"""Mixing sources to target weights with a curriculum that changes over training.

Each source has a schedule: its weight at points of the training run. The integral of the
schedule is the source's share of all words, and its running integral is the demand for the
source up to any moment. A document covers a stretch of its source's words; inverting the
demand at that stretch gives the moment at which the document is due, and sorting by that
moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from lotwatch.llm.textbytes import column_bytes, word_spans

# (moment, weight) points, moments rising from 0 to 1; weights in between are linear.
Schedule = Sequence[tuple[float, float]]

MAX_EPOCHS = 3
ROWS_PER_SLICE = 500
MAX_SLICES = 1 << 16


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """The number of words of a text, 0 for NULL."""
    return pa.array(np.diff(word_spans(*column_bytes(text))[2]))


def ramp(weight: float, start: float) -> Schedule:
    """A schedule that averages ``weight``, begins at ``start`` times it and changes evenly."""
    return ((0.0, weight * start), (1.0, weight * (2 - start)))


def rotating_schedules(n_sources: int) -> list[Schedule]:
    """Weights 5, 2, 1, repeating. Heavy sources grow over the run, light ones fade."""
    kinds = (ramp(5, 0.5), ramp(2, 1.0), ramp(1, 1.5))
    return [kinds[i % 3] for i in range(n_sources)]


def segments_of(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """The schedule's linear pieces as (start, length, weight at start, slope, integral before)."""
    out, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        out.append((float(t0), float(t1 - t0), float(w0), (w1 - w0) / (t1 - t0), before))
        before += (t1 - t0) * (w0 + w1) / 2
    return out


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def share_targets(sizes: Sequence[int], weights: Sequence[float],
                  max_epochs: int = MAX_EPOCHS) -> list[float]:
    """Words to take of each source: all words shared by weight, no source above
    ``max_epochs`` times its size, the excess shared again among the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_epochs * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _due(words_before: Column, words: Column) -> Column:
    """The moment at which the source's demand reaches the middle of these words."""
    demand = (words_before + words / 2) / F.col("target") * F.col("__weight")
    piece = F.element_at(F.filter("__segments", lambda s: s["before"] <= demand), -1)
    rest = demand - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] ** 2 + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["start"] + F.when(rest <= 0, 0.0).otherwise(2 * rest / (piece["weight"] + root))


def mix_sources(docs: DataFrame,
                schedules: Callable[[int], Sequence[Schedule]] = rotating_schedules,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Plan the mix: every row of ``docs`` with its part in the training run.

    ``schedules`` gives a schedule for each source, sources in code-point order and NULL (a
    source of its own) last. Adds ``size`` (words), ``source_size``, ``target`` (words to take
    of the source), ``taken`` (words taken of this row over all epochs) and ``takes``, one
    ``(epoch, position, words)`` for each time the row is used: ``position`` runs from 0 to 1
    over the training run, and ``words`` is the row's size but for the one row of a source at
    which its target is reached, of which only the first words are taken. Columns of ``docs``
    with these names are replaced.

    Order within a source is by a hash of id and text, so reruns agree; rows equal in both are
    interchangeable. Rows without words are never taken. An empty table gives an empty plan.
    One row per source comes to the driver, to which the schedules belong as well.
    """
    slices = min(MAX_SLICES, docs.count() // ROWS_PER_SLICE + 1)
    rows = (docs.drop("size", "source_size", "target", "taken", "takes")
            .withColumn("size", word_count(text_col))
            .withColumn("__source", F.coalesce(F.concat(F.lit("="), source_col), F.lit("")))
            .withColumn("__order", F.xxhash64(F.col(id_col), F.lit("mix")))
            .withColumn("__slice", F.pmod("__order", F.lit(slices))))

    slice_sizes = rows.groupBy("__source", "__slice").agg(F.sum("size").alias("__slice_size"))
    totals = {r[0]: r[1] for r in
              slice_sizes.groupBy("__source").agg(F.sum("__slice_size")).collect()}
    sources = sorted(totals, key=lambda s: (s == "", s))
    chosen = schedules(len(sources))
    targets = share_targets([totals[s] for s in sources], [integral(c) for c in chosen], max_epochs)
    plan = docs.sparkSession.createDataFrame(
        [(s, totals[s], t, integral(c), segments_of(c))
         for s, c, t in zip(sources, chosen, targets)],
        "__source string, source_size long, target double, __weight double, __segments "
        "array<struct<start:double,length:double,weight:double,slope:double,before:double>>")

    earlier = Window.partitionBy("__source").orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_sizes.select("__source", "__slice", F.coalesce(
        F.sum("__slice_size").over(earlier), F.lit(0)).alias("__offset")).join(plan, "__source")
    within = (Window.partitionBy("__source", "__slice")
              .orderBy("__order", id_col, F.xxhash64(text_col))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.join(offsets, ["__source", "__slice"])
              .withColumn("__before", F.col("__offset")
                          + F.coalesce(F.sum("size").over(within), F.lit(0))))

    goal = F.round("target").cast("long")

    def take(epoch: Column) -> Column:
        before = F.col("__before") + epoch * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), goal - before), F.lit(0))
        return F.struct(epoch.alias("epoch"), F.when(words > 0, _due(before, words))
                        .alias("position"), words.alias("words"))

    takes = F.filter(F.array(*[take(F.lit(e)) for e in range(max_epochs)]),
                     lambda t: t["words"] > 0)
    return (placed.withColumn("takes", takes)
            .withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"),
                                             lambda a, t: a + t["words"]))
            .select(*[c for c in rows.columns if not c.startswith("__") or c in docs.columns],
                    "source_size", "target", "taken", "takes"))


def training_order(plan: DataFrame) -> DataFrame:
    """The planned rows as the run reads them: one row for each time a document is used, with
    ``epoch``, ``position`` and ``taken`` (its words this time), range-sorted by position."""
    used = plan.withColumn("__take", F.explode("takes"))
    return (used.drop("takes", "taken", "epoch", "position")
            .select("*", F.col("__take.epoch").alias("epoch"),
                    F.col("__take.position").alias("position"), F.col("__take.words").alias("taken"))
            .drop("__take").orderBy("position"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and when it is first due."""
    plan = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return (plan.select("doc_id", "size", "source_size", "target", "taken",
                        F.array_min(F.transform("takes", lambda t: t["position"])).alias("first_due"))
            .orderBy("first_due", "doc_id"))
