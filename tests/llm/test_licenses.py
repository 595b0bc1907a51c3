"""License notices: none is lost to the filter before the search, very long texts take time in
proportion to their length, and an empty table has none."""

import re
import time

import pytest

from lotwatch.llm import licenses


@pytest.fixture(scope="module")
def matcher():
    return licenses.Matcher(licenses.default_notices())


def test_notices_in_other_words_are_found(spark):
    lines = ["This file is provided under Apache 2.0.", "Provided under the terms of the MIT.", "Terms: Apache 2.0"]
    docs = spark.createDataFrame([*enumerate(lines), (3, None), (3, None), (4, ""), (5, "terms of sale")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, "Apache-2.0"), (1, "MIT"), (2, "Apache-2.0")}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_every_stretch_of_a_long_notice_passes_the_filter():
    wanted = re.compile(f"{licenses.GRANT.pattern}|{licenses.LONG_NOTICE_WORDS}", re.I)
    for texts in licenses.default_notices().values():
        for words in map(str.split, texts):
            if len(words) >= licenses.SHORT:
                assert all(wanted.search(" ".join(words[i:i + 32])) for i in range(max(1, len(words) - 31)))


def test_time_grows_with_the_length_of_a_text(matcher):
    took = []
    for n in (2000, 8000):
        start = time.process_time()
        found = matcher.find("Released under the MIT License.\n" * n)
        took.append(time.process_time() - start)
        assert [f[:3] for f in found] == [(i, i, "MIT") for i in range(1, n + 1)]
    assert took[1] < 8 * took[0]
