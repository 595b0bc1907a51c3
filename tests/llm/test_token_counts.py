"""Token counts against encoding each whole text at once, for vocabularies of both libraries, on
texts made up for the test with special strings, odd blanks and joined characters."""

import os
import random

import pytest

from lotwatch.llm import token_counts

PARTS = ["a", "word", " ", "  ", "\n", "é", "́", "'s", "<|endoftext|>", "12", "中文", ". ", "\t", " ", "İ", "Σ", "▁"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", " a b", "a b ", "<|startoftext|>", "many words here " * (token_counts.SLICE_BYTES // 15)]
    made = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return made + [made[7], made[7], (None, texts[9], 1, "x")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, id string")
    got = token_counts.count_tokens(docs, path).collect()
    with open(path, "rb") as file:
        lengths, _ = token_counts.load_tokenizer(name, file.read())
    whole = lengths([t or "" for _, t, *_ in rows])
    key = lambda r: (r[0] is None, r[0] or 0)
    want = [(i, len((t or "").encode()), n if t else 0) for (i, t, *_), n in zip(rows, whole)]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        token_counts.load_tokenizer("vocabulary.txt", b"")
