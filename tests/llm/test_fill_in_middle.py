"""The fill-in-the-middle transformation against a plain version of it on rows made up for the test:
characters of one to four bytes, markers in texts, repeated rows, and texts longer than a slice."""

import hashlib
import random
import re

import pytest

from lotwatch.llm import fill_in_middle as fim
from lotwatch.llm.textbytes import CHUNK_BYTES


def brute_force(doc_id, text, unit, rate, spm_rate):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    one, two = sorted(h[i] % (len(units) + 1) for i in (0, 1))
    p, m, s = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    letters = ["a", "b ", "\n", "\n\n", "é", "€", "𝄞", "<", "S>", "<S", "\r", " "]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "\n", "a", "x<P>y", "line\n" * 3, "é€𝄞\n" * (CHUNK_BYTES // 8), "𝄞" * (CHUNK_BYTES // 3)]
    made = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return made + [made[3], made[3], (None, texts[5], "x", "y")]


@pytest.mark.parametrize("unit,rate,spm_rate", [("lines", 100, 50), ("characters", 70, 20)])
def test_equals_brute_force_and_gives_texts_back(spark, rows, unit, rate, spm_rate):
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string")
    got = (fim.fill_in_middle(docs, unit=unit, rate=rate, spm_rate=spm_rate)
           .withColumn("restored", fim.restore()).collect())
    key = lambda row: tuple((v is None, v or 0) if not isinstance(v, str) else v for v in row)
    want = [(i, *brute_force(i, t, unit, rate, spm_rate), t or "") for i, t, *_ in rows]
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_no_rows_give_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), unit="words")


def test_the_index_converts_both_ways():
    import numpy as np
    text = "aé€ b𝄞c"
    wide = fim.WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:c].encode()) for c in cuts])
    assert (wide.bytes(cuts) == in_bytes).all() and (wide.characters(in_bytes) == cuts).all()
