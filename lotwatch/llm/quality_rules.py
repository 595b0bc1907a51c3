"""Document quality rules, run as a short-circuit cascade inside the JVM.

Each rule rejects texts by one measure. On a sample the cascade times every rule and counts
what it rejects, then runs them by rejections per second: a cheap rule that rejects much
spares the dear ones most of their work. The order changes only the time taken, never which
documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.native import let, text_or_empty, words_of

RUN_WORDS = 5
SAMPLE_ROWS = 2000


def count_matches(text: Column, pattern: str) -> Column:
    """How often a pattern of one character occurs."""
    return (F.size(F.split(text, pattern)) - 1).cast("long")


def repeated_run_words(words: Column, n: int = RUN_WORDS) -> Column:
    """Words that lie in a run of ``n`` words found twice or more in the array. Runs are
    compared by 64-bit hashes and sorted, so the work grows as n log n for any text."""
    def run(h: Column) -> Column:
        return F.transform(F.slice(h, n, F.greatest(F.size(h), F.lit(1))), lambda _, i: F.xxhash64(
            *[F.get(h, i + k) for k in range(n)]))

    def at_repeats(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))), lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda x, i: F.coalesce(
            F.least(F.lit(n), x - F.get(starts, i - 1)), F.lit(n))), F.lit(0), lambda a, x: a + x)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(run(h), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
        let(at_repeats(runs), covered)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


# The measures that need a text's words only, as expressions over these.
WORD_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda words: F.size(words).cast("long"),
    "word_chars": lambda words: F.length(F.array_join(words, "")).cast("long"),
    "n_repeat_words": repeated_run_words,
}
# Each measure as an expression over a text that is not NULL.
MEASURES: dict[str, Callable[[Column], Column]] = {
    **{name: lambda t, of=measure: of(words_of(t)) for name, measure in WORD_MEASURES.items()},
    "n_symbols": lambda t: count_matches(t, "[#*$%&|<>]"),
    "n_lines": lambda t: count_matches(t, "\n") + 1,
    "n_dup_lines": repeated_lines,
    "n_exclaims": lambda t: count_matches(t, "!"),
    "n_capitals": lambda t: count_matches(t, r"\p{Lu}"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``fails`` holds for its measures, which it takes by name."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m("n_words") < 10)
REPEATED_RUNS = Rule("repeated_runs", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words"))
RULES = (
    TOO_SHORT,
    REPEATED_RUNS,
    Rule("symbols", lambda m: 100 * m("n_symbols") > 10 * m("n_words")),
    Rule("exclaims", lambda m: 100 * m("n_exclaims") > 10 * m("n_words")),
    Rule("capitals", lambda m: 100 * m("n_capitals") > 30 * m("word_chars")),
    Rule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 30 * m("n_lines")),
)


def _measured(docs: DataFrame, text_col: str, known: Sequence[str],
              words: Column | None) -> Callable[[str], Column]:
    def measure(name: str) -> Column:
        if name in known:
            return docs[name]
        return WORD_MEASURES[name](words) if name in WORD_MEASURES else MEASURES[name](text_or_empty(text_col))
    return measure


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS, known: Sequence[str] = ()) -> list[Rule]:
    """The rules by rejections per second on a random sample of about ``sample_rows`` rows.
    Rules that reject nothing there come last, the cheapest of them first."""
    total = docs.count()
    if not total or len(rules) < 2:
        return list(rules)
    sample = docs.select(text_col, *known).sample(min(1.0, sample_rows / total), seed=7)
    sample = sample.withColumn("__words", words_of(text_or_empty(text_col))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        measure = _measured(sample, text_col, known, F.col("__words"))
        idle = _timed(sample, F.length(text_or_empty(text_col)) < 0)[0]
        found = []
        for rule in rules:
            seconds, rejected = _timed(sample, rule.fails(measure))
            cost = max(seconds - idle, 1e-3)
            found.append((-rejected / cost, cost, rule))
        return [rule for *_, rule in sorted(found, key=lambda x: x[:2])]
    finally:
        sample.unpersist()


def _timed(sample: DataFrame, fails: Column) -> tuple[float, int]:
    job = sample.agg(F.count_if(fails))
    job.collect()  # fills the cache and compiles the rule
    start = time.perf_counter()
    rejected = job.collect()[0][0]
    return time.perf_counter() - start, rejected


def rejected_by(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                known: Sequence[str] = ()) -> Column:
    """The first rule, in the order given, that rejects a row, or NULL. Later rules are not
    evaluated for the row. ``known`` names measures that ``docs`` has as columns. A text is split
    into words once for all rules, and not at all if ``known`` has what they need of them."""
    def verdict(words: Column | None) -> Column:
        measure, first = _measured(docs, text_col, known, words), F.lit(None).cast("string")
        for rule in reversed(rules):
            first = F.when(rule.fails(measure), F.lit(rule.name)).otherwise(first)
        return first

    if WORD_MEASURES.keys() <= set(known):
        return verdict(None)
    return let(words_of(text_or_empty(text_col)), verdict)


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = RULES,
                   text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, unchanged. A NULL or empty text has no words and is
    rejected as too short; equal rows share their fate."""
    return docs.filter(rejected_by(docs, order_rules(docs, rules, text_col), text_col).isNull())


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = text_or_empty("text")
    measured = (docs.withColumn("words", words_of(text))
                .select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                        MEASURES["n_symbols"](text).alias("n_symbols"),
                        MEASURES["n_dup_lines"](text).alias("n_dup_lines"),
                        repeated_run_words(F.col("words")).alias("n_repeat_words")))
    failed = F.lit(False)
    for rule in (TOO_SHORT, REPEATED_RUNS):
        failed = failed | rule.fails(F.col)
    rules = order_rules(docs, [r for r in RULES if r not in (TOO_SHORT, REPEATED_RUNS)])
    return measured.select("doc_id", *base, failed.alias("base_failed"),
                           (~failed & rejected_by(measured, rules, known=base).isNull()).alias("kept"))
