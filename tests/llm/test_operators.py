"""The corpus operators against brute force, exact round trips and held-out labels, on small rows
made up for these tests, with NULLs, empty texts, ties, repeated rows and clashing columns."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwatch.llm import (decontamination, language_model, licenses, mixing, near_duplicates,
                          quality_classifier, quality_rules, repeated_passages, toxicity, warc)
from lotwatch.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(70)
    texts = [prose(rng.randint(5, 160)) for _ in range(60)]
    texts += [texts[0], texts[0] + " more", texts[1].replace(" ", "\n", 3), passage + " " + texts[2],
              texts[3] + "\n" + passage, None, "", " \n\t ", "one two", "one two", "a" * 600, "To " * 90]
    made = [(i, t, rng.choice(["web", "book", None]), "x") for i, t in enumerate(texts)]
    return made + [made[5], made[5], (None, texts[6], "web", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.size for r in got) == sorted(len(words(t)) for _, t, *_ in rows)
    total = sum(r.size for r in got)
    by_source = {s: [r for r in got if r.source == s] for s in ("book", "web", None)}
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    order = mixing.training_order(mixing.mix_sources(docs)).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert 0 <= order[0].position and order[-1].position <= 1 + 1e-9
    assert mixing.mix_sources(empty).count() == 0


def test_excess_of_full_sources_is_shared_again():
    assert mixing.share_targets([10, 90, 0], [5, 2, 1]) == pytest.approx([30, 70, 0])


def test_scores_follow_the_training_counts(docs, rows, empty):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    got = sorted(language_model.score_texts(docs, held_out).collect(), key=lambda r: str(r[:]))
    tokens = lambda t: [*words((t or "").lower()), "\n"]
    counts = Counter(w for i, t, *_ in rows if i is None or i % 5 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    import math
    want = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(
        math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 4)) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_kinds_of_texts_share_out_the_same_probability():
    import numpy as np
    by_kind, share = np.array([[8, 0, 0], [1, 9, 0], [3, 1, 0]]), np.array([0.3, 0.4, 0.1])
    gains = language_model.kind_gains(by_kind, share)
    assert gains.shape == (3, 2)
    assert (share[:, None] * 10.0 ** gains).sum(0) == pytest.approx([0.8, 0.8])


def test_texts_tell_their_kind(spark):
    rng = random.Random(2)
    pools = {"a": "red green blue white black".split(), "b": "one two three four five".split(), None: ["x"]}
    # The word before tells nothing, as it is the same in both kinds.
    made = [(i, " and ".join(rng.choices(pools[k], k=40)), k) for i, k in enumerate([*"ab" * 60, None])]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    score = lambda **kw: {r.doc_id: r.score for r in language_model.score_texts(
        docs, F.col("doc_id") >= 100, **kw).collect()}
    by_kind, plain = score(), score(kind_col=None)
    assert all(by_kind[i] > plain[i] + 5 for i in range(100, 120))


def test_spelled_bits_make_a_distribution():
    import numpy as np
    model = language_model.Model(np.ones((5 * language_model.SLOTS, 2), np.float32),
                                 language_model.first_weights(), np.full((8, 33), 0.5))
    texts = [b"", b"a", b"ab", b"\xc3\xa9", b"z" * 40]
    bounds = np.cumsum([0, *map(len, texts)])
    scores = language_model.word_scores(model, np.frombuffer(b"".join(texts), np.uint8), bounds)
    assert (scores < 0).all() and (10.0 ** scores).sum() <= 1


def test_quality_measures_and_verdicts(spark, docs, rows, empty):
    text = F.coalesce("text", F.lit(""))
    got = docs.select("text", *[m(text).alias(n) for n, m in quality_rules.MEASURES.items()]).collect()
    for r in got:
        w = words(r.text)
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = quality_rules.filter_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()}.isdisjoint({65, 66, 67, 68, 69, 70, 71})
    rules = quality_rules.RULES
    assert (docs.filter(quality_rules.rejected_by(docs, rules).isNull()).count()
            == docs.filter(quality_rules.rejected_by(docs, rules[::-1]).isNull()).count() == kept.count())
    assert quality_rules.filter_quality(empty).count() == 0


@pytest.mark.parametrize("chunk_chars", [3, 1 << 18])
def test_archives_return_what_was_written(spark, chunk_chars):
    payloads = [None, "", "a\r\n\r\nb\r\n\r\n", "\r\n\r\n", "\r\n", "é" * 50, "é" * 50, "x\r\n\r", "€\r", "WARC/1.1\r\n\r\n"]
    pages = [(i, f"http://example.org/{i}", p) for i, p in enumerate(payloads)] + [(None, None, "q\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.archive_pages(df, fresh_dir(spark, "warc-test"), chunk_chars=chunk_chars).collect()
    first = {}
    for i, _, p in pages:
        first.setdefault(p or "", i)
    want = {(i, len((p or "").encode()), base64.b32encode(hashlib.sha1((p or "").encode()).digest()).decode(),
             None if first[p or ""] == i else first[p or ""]) for i, _, p in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    assert warc.archive_pages(df.limit(0), fresh_dir(spark, "warc-test")).count() == 0


def test_repeated_passages_to_the_byte(docs, rows, empty):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(b[i:i + 200] for b in texts for i in range(len(b) - 199))
    want = []
    for (i, *_), b in zip(rows, texts):
        gone = bytearray(len(b))
        for at in range(len(b) - 199):
            if seen[b[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((str(i), len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(want)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicate_groups_and_links(docs, rows, empty):
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
             for w in (words(t) for _, t, *_ in rows)]
    linked = [[j for j, b in enumerate(grams) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)]
              for i, a in enumerate(grams)]
    got = near_duplicates.ngram_jaccard_groups(docs).collect()
    assert (sorted((str(r.doc_id), r.n_links) for r in got)
            == sorted((str(i), len(own)) for (i, *_), own in zip(rows, linked)))
    group = {r.doc_id: r.group_id for r in got}
    assert group[60] == group[0] == 0 and group[69] == group[68] == 68 and group[65] == 65
    assert near_duplicates.ngram_jaccard_groups(empty).count() == 0


def test_bands_reach_the_wanted_recall():
    bands = near_duplicates.choose_bands(0.8, 0.999, 6)
    assert 1 - (1 - 0.8 ** 6) ** bands >= 0.999 > 1 - (1 - 0.8 ** 6) ** (bands - 1)


def test_leaks_are_found_and_clean_texts_left(spark, docs, rows, empty):
    item = rows[3][1].split()[:40] if len(rows[3][1].split()) > 40 else rows[3][1].split()
    changed = [*item[:7], "instead", *item[8:]]
    benchmark = spark.createDataFrame([(1, " ".join(changed)), (2, None), (3, ""), (4, "zz yy xx ww vv uu tt ss rr qq")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(r[0], 1) for r in rows if r[1] and " ".join(item) in " ".join(r[1].split())}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_in_any_size_of_corpus():
    item = " ".join(f"item{i}" for i in range(15))
    text = " ".join([*(f"before{i}" for i in range(20)), item, *(f"after{i}" for i in range(20))])
    bench = decontamination.Benchmark([item])
    bench.idf[:] = math.log(200)  # each word of the item is in one of 200 passages
    bench.most = np.float32(math.log(1e9))
    data = np.frombuffer(text.encode(), np.uint8)
    found = decontamination._near(bench, data, np.array([0, len(data)]))
    assert sum(passages[2] for *_, passages in found) > 0


def test_changed_items_of_all_lengths_are_found(spark):
    rng = random.Random(8)
    vocabulary = [f"w{int(6000 ** rng.random())}" for _ in range(20000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.choice([15, 20, 40, 60, 130, 200, 300])) for _ in range(200)]
    texts = []
    for item in items:  # each stands in one text, with up to a fifth of its words changed
        changed = rng.choice([0, 0.1, 0.2])
        texts.append(prose(rng.randint(0, 90)) + [rng.choice(vocabulary) if rng.random() < changed else w for w in item]
                     + prose(rng.randint(0, 90)))
    texts += [prose(150) for _ in range(20)]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert {(i, i) for i in range(len(items))} <= got


def test_toxicity_and_grades_on_held_out_rows(spark, empty):
    rng = random.Random(8)
    plain = ["table", "river", "green", "walk", "stone", "letter", "cloud", "seven"]
    made = []
    for i in range(900):  # insults and junk made up for the test
        text = [rng.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            text[5:5] = ["you", rng.choice(["stupid", "idiot", "m0ron"]), "zurgle"]
        if i % 5 == 0:
            text = [w.upper() + "###" for w in text]
        made.append((i, " ".join(text), int(i % 3 == 0), 0 if i % 5 == 0 else 1 if i % 3 == 0 else 2))
    made += [(900, None, 0, None), (901, "", None, 2)]
    df = spark.createDataFrame(made, "doc_id long, text string, toxic int, grade int")
    docs, held_out = df.select("doc_id", "text"), F.col("doc_id") % 4 == 1
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, df, ~held_out).collect()}
    assert len(scores) == len(made) and all(0 <= s <= 1 for s in scores.values())
    tested = [(scores[i] >= 0.7) == bool(t) for i, _, t, _ in made[:900] if i % 4 == 1]
    assert sum(tested) >= 0.95 * len(tested)
    grades = quality_classifier.grade_texts(docs, df.filter(~held_out), 3).collect()
    tested = [abs(r.expected_grade - made[r.doc_id][3]) < 0.7 for r in grades if r.doc_id < 900 and r.doc_id % 4 == 1]
    assert len(grades) == len(made) and sum(tested) >= 0.9 * len(tested)
    none = df.limit(0)
    assert toxicity.score_toxicity(none, none, F.lit(True)).count() == 0
    assert quality_classifier.grade_texts(none, none, 3).count() == 0


def test_stems_catch_rare_forms_of_toxic_words(spark):
    rng = random.Random(3)
    plain = ["table", "river", "green", "walk", "stone", "letter", "cloud", "seven"]
    made = []
    for i in range(900):  # every toxic word is made up for the test and occurs once
        text = [rng.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            text[5:5] = [f"zurgl{i}en", f"zurgl{i}er***"]
        made.append((i, " ".join(text), int(i % 3 == 0)))
    df = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(df.drop("toxic"), df, F.col("doc_id") % 4 != 1).collect()
    tested = [(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scores if r.doc_id % 4 == 1]
    assert sum(tested) >= 0.95 * len(tested)


def test_license_notices(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "licensed under the apache license, version 2.0"),
            (3, "The license plate was new."), (4, None), (5, "Licensed under CC BY-NC 4.0."), (5, "Licensed under CC BY-NC 4.0.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in got) == [
        (1, 2, "MIT"), (2, 1, "Apache-2.0"), (5, 1, "CC-BY-NC-4.0"), (5, 1, "CC-BY-NC-4.0")]


def test_license_headers_texts_and_notices_within_lines(spark):
    # Made-up files with real license wording.
    whole = licenses.default_notices()
    mit, gpl = whole["MIT"][-1], whole["GPL-3.0"][-1]
    texts = {
        'Licensed under the Apache License, Version 2.0 (the "License");': [(1, 1, "Apache-2.0")],
        "Copyright 2024 Jane Doe. Released under the MIT License.": [(1, 1, "MIT")],
        "tool\n\nReleased under the\nMIT License.": [(3, 4, "MIT")],
        "Licensed under either of Apache License, Version 2.0 or MIT license.": [(1, 1, "Apache-2.0"), (1, 1, "MIT")],
        "Copyright 2024 Jane Doe\n" + mit: [(2, 1 + mit.count("\n"), "MIT")],
        "code\n" + gpl + "more code": [(2, 1 + gpl.count("\n"), "GPL-3.0")],
        "\n".join("# " + x for x in whole["Apache-2.0"][-2].split(". ")): [(1, 3, "Apache-2.0")],
        "Licensed under CC BY-SA 3.0, not 4.0.": [(1, 1, "CC-BY-SA-3.0")],
        "They hid under Apache helicopters.\n\n\nPhotos: copyright 2024 Jane Doe.": [],
        "The driver lost the license under the bridge.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: [] for i in range(len(texts))}
    for r in licenses.find_licenses(docs).collect():
        got[r.doc_id].append((r.line, r.last_line, r.license))
    assert [sorted(g) for g in got.values()] == list(texts.values())


def test_different_texts_that_share_an_id_or_have_none_stay(spark, tmp_path):
    texts = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcdef"}
    rows = [(None, texts["a"]), (None, texts["b"]), (None, None), (1, texts["c"]), (1, texts["d"]), (1, texts["d"]),
            (2, texts["d"]), (None, texts["c"]), (3, texts["e"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(None, texts["a"]), (None, texts["b"]), (None, None), (1, texts["c"]), (1, texts["d"]), (3, texts["e"])])
    spark.createDataFrame([(7, texts["a"])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, rows[1:]))
