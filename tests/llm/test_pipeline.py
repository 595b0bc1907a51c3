"""The stages of the corpus pipeline keep all data of the documents they keep: columns of any name,
odd characters and rows without a text. The texts are made up for the test."""

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwatch.llm.native import BLANK_PATTERN

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, whole string, row_key int, "
          "n_removed string, document string, kept string, group_id string")


def row(doc_id, text):
    return (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""), f"whole {doc_id}", doc_id, "many", "d", None, "g")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    syllables = ["ka", "to", "mi", "re", "su", "lo", "ven", "dar", "pel", "in"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda n: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(n // 9))
    passage = prose(60)
    texts = [prose(200) + " � end" for _ in range(8)]
    texts[6] = texts[6] + "\n" + passage + "é"
    texts[7] = "�" + passage + "è �" + texts[7]
    return [row(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(rows[5][1].split()[20:60])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_repeated_passages_leave_other_data_alone(spark, rows, folder):
    docs = spark.createDataFrame([*rows, row(90, None), row(91, "")], SCHEMA)
    got = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, docs, folder).collect()}
    assert all(tuple(got[r[0]]) == r for r in [*rows[:6], row(90, None), row(91, "")])
    for r in rows[6:]:
        kept = got[r[0]]
        assert kept.text.count("�") == r[1].count("�") and len(kept.text) < len(r[1])
        assert kept.n_chars == len(kept.text) and tuple(kept)[5:] == r[5:]


def plan_of(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_a_task_holds_few_python_workers_and_splits_a_text_once(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    passages = plan_of(corpus_pipeline.repeated_passages(spark, docs, folder))
    # Each Python operator of a stage has a worker of its own in every running task.
    assert "MapInArrow" in passages and "EvalPython" not in passages
    assert plan_of(corpus_pipeline.quality_rules(spark, docs, folder)).count(BLANK_PATTERN) == 1


def test_other_stages_return_rows_as_they_were(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage, gone in ((corpus_pipeline.quality_rules, set()), (corpus_pipeline.near_duplicates, set()),
                        (corpus_pipeline.benchmark_leaks, {5})):
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect())) == [r for r in rows if r[0] not in gone]


def test_the_mix_uses_every_source(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.source_mix(spark, docs, folder)
    assert set(docs.columns) <= set(got.columns)
    assert {r.source for r in got.collect()} == {"s0", "s1", "s2"}
    assert got.join(docs, ["doc_id", "text", "whole", "row_key"], "left_anti").count() == 0


def test_no_documents_give_no_documents(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA).filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
