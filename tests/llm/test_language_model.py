"""What may change a text's score and what may not, and the codes that words are written in."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import language_model, textbytes, word_contexts


def test_kinds_of_held_out_rows_are_not_learned(spark):
    rng = random.Random(4)
    pools = {"a": "red green blue white black".split(), "b": "one two three four five".split()}
    rows = [(i, " ".join(rng.choices(pools["ab"[i % 2]], k=30)), "ab"[i % 2]) for i in range(60)]
    relabelled = [(i, text, f"new{i}" if i >= 40 else kind) for i, text, kind in rows]
    scores = [sorted((r.doc_id, r.score) for r in language_model.score_texts(
        spark.createDataFrame(own, "doc_id long, text string, lang string"), F.col("doc_id") >= 40).collect())
        for own in (rows, relabelled)]
    assert scores[0] == scores[1]


def scores_of(spark, training, texts):
    rows = [(i, t) for i, t in enumerate([*texts, *training])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = language_model.score_texts(docs, F.col("doc_id") < len(texts))
    return [r.score for r in got.filter("held_out").orderBy("doc_id").collect()]


def test_word_order_changes_a_score(spark):
    rng = random.Random(5)
    pairs = [("north", "gate"), ("south", "exit"), ("long", "stay"), ("late", "shuttle")]
    training = [" ".join(w for _ in range(30) for w in rng.choice(pairs)) for _ in range(80)]
    words = [w for _ in range(10) for w in rng.choice(pairs)]
    mixed_up = sorted(words, key=lambda w: rng.random())
    kept, broken = scores_of(spark, training, [" ".join(words), " ".join(mixed_up)])
    assert kept > broken + 3


def test_each_previous_word_is_a_context_of_its_own():
    words = np.random.default_rng(2).integers(1, 2**63, 5000).astype(np.uint64)
    one, two = word_contexts.contexts(np.concatenate([words, words]), np.array([0]))
    assert len(np.unique(one >> np.uint64(word_contexts.RANK_BITS))) == 5001
    assert (one[1:5000] == one[5001:]).all() and (two[2:5000] == two[5002:]).all()
    assert two[1] != two[5001]  # nothing before the first time, the last word before the second


def test_states_of_other_contexts_add_nothing():
    n = np.array([50.0, 30, 20])
    codes = word_contexts.make_codes(n)
    plain = word_contexts.plain_odds(codes.node_counts(n))
    context = np.uint64(5) << np.uint64(word_contexts.RANK_BITS)
    rows = np.zeros((word_contexts.ROWS, 64), np.uint16)
    rows[0] = word_contexts.fill_row(codes, plain, np.array([context]), np.array([1000]), 64)
    model = word_contexts.WordModel(codes, plain, np.zeros((1, len(plain)), np.int8), rows)
    zeros = np.zeros(3, int)
    score = lambda behind: word_contexts.score_words(model, codes.order, zeros, zeros, zeros, np.full(3, behind))
    seen, unseen, empty = score(context), score(np.uint64(6) << np.uint64(word_contexts.RANK_BITS)), score(np.uint64(9) << np.uint64(54))
    assert seen[0] > unseen[0] + 0.1 and (unseen == empty).all()


def test_a_text_that_repeats_itself_is_likelier(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    strange = "zyxw vuts rqpo"
    once, again, other = scores_of(spark, [prose(50) + " " + prose(9) * 3 for _ in range(100)],
                                   [strange, " ".join([strange] * 6), " ".join([strange, *["q%dz" % i for i in range(15)]])])
    assert again > other and again > 6 * once


def test_scores_do_not_depend_on_neighbouring_texts():
    rng = np.random.default_rng(1)
    words, text = rng.integers(1, 9, 60).astype(np.uint64) << np.uint64(60), np.repeat([0, 1, 2], 20)
    starts = np.array([0, 20, 40])
    place, gate = word_contexts.repeats(words, text, starts)
    for start in starts:
        own = slice(start, start + 20)
        alone = word_contexts.repeats(words[own], np.zeros(20, int), np.array([0]))
        assert (alone[1] == gate[own]).all()
        assert (alone[0] + start)[gate[own] > 0].tolist() == place[own][gate[own] > 0].tolist()
    for at in np.flatnonzero(gate):
        assert text[place[at]] == text[at] and words[place[at] - 1] * (place[at] not in starts) == (
            words[at - 1] * (at not in starts))


@pytest.mark.parametrize("counts", [[1], [5, 1], [1, 1, 1], [900, 50, 30, 7, 7, 2, 1]])
def test_codes_tell_words_apart_and_probabilities_sum_to_one_at_most(counts):
    codes = word_contexts.make_codes(np.array(counts, float))
    bits = ["".join(map(str, codes.bit[a:b])) for a, b in zip(codes.first, codes.first[1:])]
    assert not any(a != b and b.startswith(a) for a in bits for b in bits) and len(set(bits)) == len(counts)
    plain = word_contexts.plain_odds(codes.node_counts(np.array(counts, float)))
    nothing = np.zeros((word_contexts.ROWS, len(plain)), np.int8)
    model, zeros = word_contexts.WordModel(codes, plain, nothing, nothing), np.zeros(len(counts), int)
    scores = word_contexts.score_words(model, np.arange(len(counts)), zeros, zeros, zeros, zeros)
    assert 0.5 < (10.0 ** scores).sum() <= 1 + 1e-6


def test_looking_up_words_takes_memory_by_the_word_not_by_the_byte():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 123, 1 << 22).astype(np.uint8)
    text[::16] = 32
    bounds = np.array([0, 5, 1 << 20, 1 << 22])
    none = language_model.Vocabulary(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, 1)), 2)
    tracemalloc.start()
    try:
        own = language_model.tokens(none, text, bounds)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 12 * len(text)
    starts, ends, before = textbytes.word_spans(text, bounds)
    ends_of_texts = before[1:] + np.arange(3)
    assert (np.delete(own.words, ends_of_texts) == textbytes.span_hashes(text, starts, ends)).all()
