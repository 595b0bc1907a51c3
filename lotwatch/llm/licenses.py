"""Finding license notices in texts by conditional compression.

A block that shares its wording with a license's notice compresses far better once the compressor
knows the notice. Blocks are runs of words, over any number of lines, that have wording in common
with some notice. They are compressed with each such notice as a raw dictionary, notices are
ranked by how much they save, and the best are confirmed by comparing the words of the stretch
that matches. What stands before and after a match is searched again.
"""

from __future__ import annotations

import difflib
import itertools
import pkgutil
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole texts, by SPDX identifier, in the folder license_texts.
TEXTS = ("0BSD", "Apache-2.0", "Artistic-1.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-SA-4.0", "CC0-1.0",
         "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT",
         "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib")
# Texts that are another's but for some words: near enough to tell the two apart.
VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", [(r"GNU\s+General", "GNU Affero General")]),
    "CC-BY-4.0": ("CC-BY-SA-4.0", [("-?ShareAlike|BY-SA Compatible|-SA", "")]),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", [("ShareAlike", "NonCommercial"), ("BY-SA", "BY-NC"),
                                      ("(reproduce and Share|produce, reproduce, and Share)([^;.]*)",
                                       r"\1\2 for NonCommercial purposes only")]),
}
GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as "
       "published by the Free Software Foundation; either version {2} of the License, or (at your option) any later "
       "version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
       "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                  'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
                  "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                  "language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "GPL-2.0": GNU.format("program", "General Public License", 2),
    "GPL-3.0": GNU.format("program", "General Public License", 3),
    "AGPL-3.0": GNU.format("program", "Affero General Public License", 3),
    "LGPL-2.1": GNU.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU.format("library", "Lesser General Public License", 3),
}
# What follows "under the" or "License:". A name without its version stands for the family.
NAMES = {
    "0BSD": ["0BSD", "Zero-Clause BSD"], "Apache": ["Apache"], "BSD": ["BSD"], "BSL-1.0": ["Boost Software 1.0", "BSL 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"], "ISC": ["ISC"],
    "MIT": ["MIT", "Expat", "X11"], "OFL-1.1": ["SIL Open Font", "OFL 1.1"], "Python-2.0": ["Python Software Foundation", "PSF"],
    "Unlicense": ["Unlicense"], "WTFPL": ["WTFPL"], "Zlib": ["zlib"], "ODbL-1.0": ["Open Database", "ODbL"],
    **{f"{short}{tail}": [f"{name} {number}" for name in names]
       for short, versions, names in (
           ("Apache", ("1.0", "1.1", "2.0"), ["Apache", "Apache Software", "ASL"]),
           ("GPL", ("", "1.0", "2.0", "3.0"), ["GNU General Public", "GPL", "GNU GPL"]),
           ("LGPL", ("", "2.0", "2.1", "3.0"), ["GNU Lesser General Public", "GNU Library General Public", "LGPL", "GNU LGPL"]),
           ("AGPL", ("", "1.0", "3.0"), ["GNU Affero General Public", "AGPL", "GNU AGPL"]),
           ("GFDL", ("", "1.1", "1.2", "1.3"), ["GNU Free Documentation", "GFDL", "GNU FDL"]),
           ("MPL", ("", "1.0", "1.1", "2.0"), ["Mozilla Public", "MPL"]), ("EPL", ("", "1.0", "2.0"), ["Eclipse Public", "EPL"]),
           ("CDDL", ("", "1.0", "1.1"), ["Common Development and Distribution", "CDDL"]),
           ("EUPL", ("", "1.1", "1.2"), ["European Union Public", "EUPL"]), ("Artistic", ("", "1.0", "2.0"), ["Artistic"]),
           *((f"CC-BY{part}", ("", "1.0", "2.0", "2.5", "3.0", "4.0"), [f"CC BY{part}", f"Creative Commons Attribution{long}", f"Creative Commons BY{part}"])
             for part, long in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
                                ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))))
       for number in versions for tail in [f"-{number}" if number else ""]},
}

GRANT = re.compile(r"licen[sc]|releas|distribut|publish|provided|available|terms|spdx|copyright|gpl|\bcc\b", re.I)
# Every short notice stands near a word of GRANT, and every 32 words of a longer one hold one of those or of these.
LONG_NOTICE_WORDS = r"\b(?:the|of|to|and|or|this|that|any)\b"
SPELLINGS = [(re.compile(a, re.I | re.M), b) for a, b in (
    (r"^(?=[^\w\n]*[\w .,-]{2,60} licen[sc]e[ \t]*$)", " under "),  # a title
    (r"""licen[sc]e(?:[- ]identifier)?["']?[ \t]*[:=]|^#+[ \t]*licen[sc]e[ \t]*$|\bterms(?: and conditions)?\b""", " under "), (r"(?<=\w)/(?=\w)", " or "),
    (r"\b(non|share|no)[- ](commercial|alike|deriv)", r"\1\2"), (r"\bnoderivs\b", "noderivatives"), (r"gplv(?=\d)", "gpl "))]
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+|\n")
FILLER = frozenset("a an the of v version license licence licenses licences licensed either one".split())
SHORT = 9  # words; all of a shorter notice must be there
STRETCH = 40  # words of a long notice that are enough
SEED = 4
GAP = 8
AROUND = 3
WINDOW = 64
TRIED = 8  # long notices compared with a block
LEAST_ALIKE = 0.8


def default_notices() -> dict[str, list[str]]:
    """Every known wording of each license: its names, its header for files and its whole text."""
    found = defaultdict(list)
    for name, names in NAMES.items():
        found[name] += [f"under {n}" for n in names]
    for name, header in HEADERS.items():
        found[name].append(header)
    texts = {name: pkgutil.get_data("lotwatch.llm", f"license_texts/{name}.txt").decode() for name in TEXTS}
    for name, (other, changes) in VARIANTS.items():
        texts[name] = texts[other]
        for old, new in changes:
            texts[name] = re.sub(old, new, texts[name])
    for name, text in texts.items():
        found[name].append(text)
    return dict(found)


def split_words(text: str) -> tuple[list[str], list[int]]:
    """The words that tell notices apart, and the line (from 1) of each."""
    for pattern, plain in SPELLINGS:
        text = pattern.sub(plain, text)
    words, lines, line = [], [], 1
    for word in WORD.findall(text.lower()):
        if word == "\n":
            line += 1
        elif word not in FILLER:
            words.append(word.removesuffix(".0"))
            lines.append(line)
    return words, lines


class Matcher:
    """Finds the notices in a text. A notice is known by its number."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]]):
        wordings = {(name, tuple(split_words(text)[0])) for name, texts in notices.items()
                    for text in ([texts] if isinstance(texts, str) else texts)}
        self.names, self.notices = zip(*sorted(w for w in wordings if w[1]))
        self.telling = {w for n in self.notices if len(n) < SHORT for w in n}
        self.seeds: dict[tuple, set[int]] = defaultdict(set)
        for i, notice in enumerate(self.notices):
            size = self.seed_size(notice)
            for at in range(len(notice) - size + 1):
                self.seeds[notice[at:at + size]].add(i)
        self.openers = {seed[0] for seed in self.seeds}
        self.tools: dict[int, tuple] = {}

    @staticmethod
    def seed_size(notice: Sequence[str]) -> int:
        return min(len(notice), 2 if len(notice) < SHORT else SEED)

    def tool(self, i: int) -> tuple[zstandard.ZstdCompressor, difflib.SequenceMatcher]:
        if i not in self.tools:
            known = zstandard.ZstdCompressionDict(" ".join(self.notices[i]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            steps = difflib.SequenceMatcher(None, "", self.notices[i], autojunk=False)
            self.tools[i] = zstandard.ZstdCompressor(level=3, dict_data=known), steps
        return self.tools[i]

    def blocks(self, words: list[str]) -> Iterator[tuple[int, int, set[int]]]:
        """Runs of words with wording of some notice at most ``GAP`` words apart, some words around
        them, and those notices."""
        begin = end = 0
        near: set[int] = set()
        for at, word in enumerate(words):
            for size in (1, 2, SEED) if word in self.openers else ():
                hit = self.seeds.get(tuple(words[at:at + size]))
                if hit:
                    if near and at > end + GAP:
                        yield begin, min(end + AROUND, len(words)), near
                        near = set()
                    if not near:
                        begin = max(at - AROUND, 0)
                    near |= hit
                    end = max(end, min(at + size, len(words)))
        if near:
            yield begin, min(end + AROUND, len(words)), near

    def compare(self, i: int, words: list[str]) -> tuple[int, int, int, float, list[str]] | None:
        """The stretch of ``words`` most like notice ``i``: by how many words more agree than differ,
        its start and end, how alike it is, and the words that differ."""
        notice, steps = self.notices[i], self.tool(i)[1]
        steps.set_seq1(words)
        best, run = (0, 0, 0), (0, 0)
        same = [b for b in steps.get_matching_blocks() if b.size]
        for k, b in enumerate(same):
            gap = max(b.a - same[k - 1].a, b.b - same[k - 1].b) - same[k - 1].size if k else 0
            run = (run[0] - gap + b.size, run[1]) if run[0] > gap else (b.size, k)
            best = max(best, (run[0], -run[1], k))
        worth, first, last = best[0], -best[1], best[2]
        if not worth:
            return None
        same = same[first:last + 1]
        begin, end = same[0].a, same[-1].a + same[-1].size
        agree, theirs = sum(b.size for b in same), same[-1].b + same[-1].size - same[0].b
        alike = 2 * agree / (end - begin + max(theirs, min(len(notice), STRETCH)))
        differ = [w for x, y in itertools.pairwise(same)
                  for w in [*(f"-{w}" for w in notice[x.b + x.size:y.b]), *(f"+{w}" for w in words[x.a + x.size:y.a])]]
        if alike < LEAST_ALIKE or len(notice) < SHORT and (
                agree < len(notice) or any(w[1:] in self.telling for w in differ)):
            return None
        return worth, begin, end, alike, differ

    def best(self, words: list[str], near: set[int]) -> tuple | None:
        """The notice that most of these words agree with, of the short ones and the long ones that
        save most."""
        plain = " ".join(words).encode()
        fit = [i for i in near if len(words) >= LEAST_ALIKE / (2 - LEAST_ALIKE) * min(len(self.notices[i]), STRETCH)]
        saved = {i: len(self.tool(i)[0].compress(plain)) for i in fit}
        alone = len(zstandard.ZstdCompressor(level=3).compress(plain))
        ranked = sorted(fit, key=lambda i: (saved[i], i))
        tried = [i for i in ranked if len(self.notices[i]) >= SHORT][:TRIED]
        found = []
        for i in tried + [i for i in ranked if len(self.notices[i]) < SHORT]:
            if match := self.compare(i, words):
                found.append((match[0], match[3], 1 - saved[i] / alone, i, match))
                if i in tried and match[0] == len(self.notices[i]):  # all of it, and no other saves more
                    break
        return max(found, default=None, key=lambda f: f[:3])

    def search(self, words: list[str], start: int, stop: int) -> Iterator[tuple[int, int, int, float, float, list[str]]]:
        """The notices among these words: each one's first word and the word after it, its number, saving,
        likeness and differing words. The best is taken first, then those in what is left on both sides."""
        left = [(start, stop)]
        while left:
            start, stop = left.pop()
            for begin, end, near in self.blocks(words[start:stop]):
                begin, end = begin + start, end + start
                if match := self.best(words[begin:end], near):
                    _, alike, saved, i, (_, a, b, _, differ) = match
                    yield begin + a, begin + b, i, saved, alike, differ
                    left += [(begin, begin + a), (begin + b, end)]
                    if begin + b < end and words[begin + b] in ("or", "and"):  # one more license
                        words[begin + b] = "under"

    def find(self, text: str) -> list[tuple[int, int, str, float, float, list[str]]]:
        """Each notice's first and last line, license, saving, likeness and differing words.

        A block of very many notices is searched in windows of twice the longest notice it can hold. Notices
        that begin in the second half of a window are left to the next one, which holds them whole, so the
        time grows with the length of the text."""
        words, lines = split_words(text)
        written = text.split("\n")
        found = []
        for begin, end, near in self.blocks(words):
            half = max(WINDOW, 2 * max(len(self.notices[i]) for i in near))
            while begin < end:
                stop = min(begin + 2 * half, end)
                turn = end if stop == end else begin + half
                own = [f for f in self.search(words, begin, stop) if f[0] < turn]
                for a, b, i, saved, alike, differ in own:
                    first, last = lines[a], lines[b - 1]
                    if len(self.notices[i]) >= SHORT or GRANT.search("\n".join(written[max(first - 2, 0):last])):
                        found.append((first, last, self.names[i], saved, alike, differ))
                begin = max([turn, *(f[1] for f in own)])
        return sorted(found, key=lambda f: f[:3])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Mapping[str, str | Sequence[str]] | None = None) -> DataFrame:
    """The license notices of each text: ``(id, line, last_line, license, saved, alike,
    differences)``, one row for each stretch of a text that is a notice, with its lines (from 1).
    Notices may be short names, headers or whole license texts, may run over several lines and may
    stand within a line. NULL and empty texts have none. ``notices`` holds one or more wordings by
    license; by default all that are known."""
    kept = default_notices() if notices is None else dict(notices)
    likely = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if notices is None:
        likely = likely.filter(F.col("text").rlike(f"(?i){GRANT.pattern}|{LONG_NOTICE_WORDS}"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for batch in batches:
            matcher = matcher or Matcher(kept)
            found = [(i, *f) for i, text in enumerate(batch.column("text").to_pylist()) for f in matcher.find(text or "")]
            column = lambda k, kind: pa.array([f[k] for f in found], kind)
            yield pa.record_batch([
                batch.column("id").take(column(0, pa.int64())), column(1, pa.int32()), column(2, pa.int32()),
                column(3, pa.string()), column(4, pa.float64()), column(5, pa.float64()),
                column(6, pa.list_(pa.string()))],
                names=[id_col, "line", "last_line", "license", "saved", "alike", "differences"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return likely.mapInArrow(match, f"{id_col} {id_type}, line int, last_line int, license string, saved double, "
                                    "alike double, differences array<string>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
