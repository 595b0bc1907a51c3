"""Phrase mining against a plain version that counts every phrase, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import phrases
from lotwatch.llm.textbytes import CHUNK_BYTES


def brute_force(rows, top, least_count, covered_percent=80):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            own.update(words[i:i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least_count}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= covered_percent * own[p[i:j]]}
        found = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [c + d for c in "abcdeéßZ" for d in "xyz€Q"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(60)]
    made = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choices(vocabulary, weights)[0] for _ in range(60)]
        text = "".join(p + rng.choice([" ", " ", " ", " \t ", ". ", "\n", ",", "\r", " ! "]) for p in parts)
        made.append((rng.choice(["en", "en", "en", "de", None, "und", ""]), text))
    return made + [made[0], made[0], ("en", None), ("en", ""), ("fr", " . "), ("x", "only once"), ("one", "ab " * 99)]


@pytest.mark.parametrize("top,least_count", [(15, 30), (40, 5), (2000, 30), (3, 200)])
def test_equals_brute_force(spark, rows, top, least_count):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a long, phrase string")
    got = phrases.mine_phrases(docs, top=top, least_count=least_count)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, top, least_count)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(docs).count() == 0


def test_long_texts_are_counted_whole(spark):
    text = "red kite. " * (CHUNK_BYTES // 9)
    got = phrases.mine_phrases(spark.createDataFrame([("en", text), ("en", "red kite")], "lang string, text string"))
    a = text.count("red") + 1
    assert [tuple(r) for r in got.collect()] == [("en", 1, "red kite", a, a, a, 2 * a, 1_000_000)]


def test_scores_of_huge_counts_are_exact(spark):
    a, whole = 7_000_000_000_000_000_000, 9_000_000_000_000_000_001
    row = spark.range(1).select(phrases.exact_share(F.lit(a), F.lit(whole)).alias("s")).first()
    assert row.s == 2_000_000 * a // whole
