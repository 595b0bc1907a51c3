"""Token counts of whole texts under a given vocabulary, without keeping any tokens.

A task takes its texts in slices of even size in bytes and cuts them where no token can lie
across: before a single space between two visible characters of Western scripts. The tokenizer then
encodes each distinct piece of a slice once, in batches, and a text's count is the sum over its
pieces. A text of any length is therefore never encoded in one go unless it holds no such space.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import chunks

SLICE_BYTES = 8 << 20
BATCH_PIECES = 4096
KNOWN_CHARACTERS = 16 << 20  # of the pieces whose counts a task remembers between slices
LIMIT = 2048

SPACE = 32
VISIBLE = np.zeros(256, bool)  # visible ASCII characters
VISIBLE[33:127] = True
LATIN = np.zeros(256, bool)  # first of the two bytes of accented letters, U+00C0 to U+01BF
LATIN[0xC3:0xC7] = True

Lengths = Callable[[list[str]], list[int]]


def load_tokenizer(name: str, content: bytes) -> tuple[Lengths, bool]:
    """A function from texts to their numbers of tokens, and whether a piece keeps the space it
    was cut before. ``name`` ends in ``.json`` (tokenizers) or ``.model`` (sentencepiece, which
    puts a space before every text itself)."""
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(e) for e in processor.encode(texts, num_threads=1)], False
    raise ValueError(f"no tokenizer library reads {name}: use a .json or .model file")


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The places of single spaces between two visible characters, one byte or an accented letter
    each, of one text."""
    at = np.flatnonzero(data == SPACE)
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    visible = VISIBLE[before] | (LATIN[data[at - 2]] & (before >= 0x80) & (at > 1))
    at = at[visible & (VISIBLE[after] | LATIN[after])]
    text = np.searchsorted(bounds, at, "right")
    # A space that begins or ends a text stays in it.
    return at[(bounds[text - 1] < at) & (at < bounds[text] - 1)]


def distinct_pieces(data: np.ndarray, starts: np.ndarray, end: int) -> tuple[list[str], np.ndarray]:
    """The distinct pieces of ``data`` between ``starts``, and which of them each piece is."""
    offsets = np.append(starts, end).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_pylist(), np.asarray(coded.indices)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes`` of its text in UTF-8 and ``n_tokens``, without tokens that mark
    the begin or end. Strings of special tokens inside a text count as the tokenizer's file says.

    A NULL text is empty and has no tokens. Rows are counted one by one, so repeated rows and ids
    stay, a row without an id too. An empty table gives an empty result, and other columns are not
    read. The vocabulary file, a few megabytes, is read here and sent to the tasks.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    name = os.path.basename(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, keeps_space = load_tokenizer(name, content)
        known, held = {}, 0
        for batch, data, bounds in chunks(batches, "text", SLICE_BYTES):
            cuts = safe_cuts(data, bounds)
            opens = np.zeros(len(data), bool)
            opens[bounds[:-1][np.diff(bounds) > 0]] = True
            opens[cuts] = True
            starts = np.flatnonzero(opens)
            pieces, which = distinct_pieces(data, starts, len(data))
            if not keeps_space:
                # A piece after a cut loses its space; one that opens a text with a space does not.
                after_cut = np.isin(starts, cuts, assume_unique=True)
                which = which * 2 + after_cut
                pieces = [form for piece in pieces for form in (piece, piece[1:])]
            used = np.flatnonzero(np.bincount(which, minlength=len(pieces)))
            new = list({pieces[i] for i in used}.difference(known))
            held += sum(map(len, new))
            for i in range(0, len(new), BATCH_PIECES):
                known.update(zip(new[i:i + BATCH_PIECES], lengths(new[i:i + BATCH_PIECES])))
            tokens = np.zeros(len(pieces), np.int64)
            tokens[used] = [known[pieces[i]] for i in used]
            total = np.concatenate([[0], np.cumsum(tokens[which])])
            of_text = np.diff(total[np.searchsorted(starts, bounds)])
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(bounds)), pa.array(of_text)],
                                  names=["id", "n_bytes", "n_tokens"])
            if held > KNOWN_CHARACTERS:
                known, held = {}, 0

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The token count of every document, and whether it is over the context length. The default
    vocabulary lies in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
