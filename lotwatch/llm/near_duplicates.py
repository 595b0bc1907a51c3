"""Near-duplicate documents: a join of documents on the Jaccard similarity of their n-grams.

MinHash bands find candidates: the numbers of bands and rows are chosen for the wanted recall,
and documents meet in a shuffle on band hashes. Candidates are then compared exactly on their
full n-gram sets.

Documents with equal n-gram sets are one class from the start, so thousands of copies cost as
much as one. What remains alike is compared in tiles of bounded size, which return link counts
and a spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.textbytes import chunks, column_bytes, shingle_hashes, span_hashes, word_spans
from lotwatch.operators.graph import connected_components
from lotwatch.session import materialize

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
TILE_DOCS = 1000
TILE_BYTES = 6 << 20
FEW = 8


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 6) -> int:
    """The fewest bands of ``rows`` MinHash values each with which two documents of this
    similarity share a band with at least this probability."""
    bands = 1
    while 1 - (1 - similarity ** rows) ** bands < recall:
        bands += 1
    return bands


def text_ngrams(data: np.ndarray, bounds: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams and the texts' bounds in them. A text of fewer than
    ``n`` words has all its words as its one n-gram, a text without words has none."""
    starts, ends, before = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    grams, at = shingle_hashes(words, before, n)
    count = np.diff(before)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        whole = np.array([shingle_hashes(words[before[i]:before[i + 1]], np.array([0, count[i]]),
                                         count[i])[0][0] for i in short], np.uint64)
        grams = np.insert(grams, at[short], whole)
        at = at + np.concatenate([[0], np.cumsum(np.bincount(short, minlength=len(count)))])
    return grams, at


def _signatures(bands: int, rows: int, n: int):
    keys = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, bands * rows, np.uint64) * 2 + 1
    salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chunks(batches, "text"):
            grams, at = text_ngrams(data, bounds, n)
            full = np.flatnonzero(np.diff(at))
            classes: list[bytes | None] = [None] * batch.num_rows
            for i in full:
                own = np.unique(grams[at[i]:at[i + 1]])
                classes[i] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            band = np.zeros((len(full), bands), np.uint64)
            if len(full):
                for j, key in enumerate(keys):
                    band[:, j // rows] = (band[:, j // rows] * np.uint64(0xD6E8FEB86659FD93)
                                          ^ np.minimum.reduceat(grams * key, at[full]))
            band = (band ^ (band >> np.uint64(31))) * np.uint64(0xCA5A826395121157) + salt
            sizes = np.zeros(batch.num_rows + 1, np.int32)
            sizes[full + 1] = bands
            yield pa.record_batch([
                batch.column("id"), batch.column("text_hash"), pa.array(np.diff(bounds)),
                pa.array(classes, pa.binary()),
                pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32),
                                         pa.array(band.reshape(-1).view(np.int64)))],
                names=["id", "text_hash", "n_bytes", "class", "bands"])
    return signatures


def intersections(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of these sets share, above the diagonal. Pairs are listed for
    n-grams that few sets hold; those that many hold are counted by matrix products."""
    n, owner = len(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    flat = np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    count = np.diff(np.append(first, len(flat)))
    shared = np.zeros(n * n, np.float32)
    for size in range(2, FEW + 1):
        sets = owner[first[count == size][:, None] + np.arange(size)]
        i, j = np.triu_indices(size, 1)
        shared += np.bincount((sets[:, i] * n + sets[:, j]).ravel(), minlength=n * n)
    shared = shared.reshape(n, n)
    common = np.flatnonzero(count > FEW)
    width = max(1, (4 << 20) // n)
    for at in range(0, len(common), width):
        part = common[at:at + width]
        column = np.repeat(np.arange(len(part)), count[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        held = np.zeros((n, len(part)), np.float32)
        held[owner[np.repeat(first[part], count[part]) + within], column] = 1
        shared += held @ held.T
    return np.triu(shared, 1)


def _links(similarity: float, n: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names, seen = table.column("class").to_pylist(), {}
        for i, name in enumerate(names):
            seen.setdefault(name, i)
        table = table.take(pa.array(sorted(seen.values())))
        ids = table.column("class").to_pylist()
        text = table.column("text").combine_chunks()
        data, bounds = column_bytes(text if isinstance(text, pa.Array) else text.chunk(0))
        grams, at = text_ngrams(data, bounds, n)
        sets = [np.unique(grams[a:b]) for a, b in zip(at, at[1:])]
        both, sizes = intersections(sets), np.array([len(s) for s in sets])
        alike = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
        alike &= np.triu(np.ones_like(alike), 1)
        tile, copies = np.array(table.column("tile")), np.array(table.column("copies"))
        if (a := table.column("a")[0].as_py()) != table.column("b")[0].as_py():
            alike &= (tile[:, None] == a) != (tile[None, :] == a)
        alike |= alike.T
        root = np.arange(len(ids))
        while True:  # spread the least index of each group of linked documents
            low = np.where(alike, root[None, :], len(ids)).min(axis=1, initial=len(ids))
            low = np.minimum(root, low)
            low = low[low]
            if (low == root).all():
                break
            root = low
        return pa.table({"class": pa.array(ids, pa.binary()), "links": pa.array(alike @ copies.astype(np.int64)),
                         "root": pa.array([ids[r] for r in root], pa.binary())})
    return links


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL,
                         rows: int = 6) -> DataFrame:
    """Each row's group of near duplicates: ``(id, group_id, n_links, group_size)``.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word runs is at
    least ``similarity``; ``n_links`` counts the other documents linked to this one, equal ones
    included, and a group joins all that links connect. ``group_id`` is its least id. A text of
    fewer than ``n`` words counts as one run; texts that are NULL or have no words are linked to
    nothing, and their group is their own id. Repeated rows are documents of their own. An empty
    table gives no rows.
    """
    bands = choose_bands(similarity, recall, rows)
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    slim = slim.withColumn("text_hash", F.xxhash64("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    signed = materialize(slim.mapInArrow(
        _signatures(bands, rows, n),
        f"id {id_type}, text_hash long, n_bytes long, class binary, bands array<long>"))
    classes = (signed.filter(F.col("class").isNotNull()).groupBy("class")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                    F.min(F.struct("id", "text_hash", "n_bytes")).alias("sample"),
                    F.any_value("bands").alias("bands")))

    posts = classes.select("class", F.explode("bands").alias("band"))
    hubs = posts.groupBy("band").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("c"))
    candidates = connected_components(
        posts.join(hubs.filter("c > 1"), "band").select("class", "hub"), "class", "hub")

    members = candidates.withColumnRenamed("id", "class").join(
        classes.drop("bands", "first_id"), "class")
    tiles = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_DOCS), F.ceil(F.sum("sample.n_bytes") / TILE_BYTES))
        .cast("int").alias("tiles"))
    members = (members.join(tiles, "component")
               .withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int"))
               .select("class", "component", "copies", "tile", "tiles", "sample.id", "sample.text_hash"))
    texts = slim.join(members, slim["id"].eqNullSafe(members["id"])
                      & (slim["text_hash"] == members["text_hash"]))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    paired = (texts.select("class", "component", "copies", "tile", "text", other.alias("other"))
              .withColumn("a", F.least("tile", "other")).withColumn("b", F.greatest("tile", "other")))
    links = materialize(paired.groupBy("component", "a", "b").applyInArrow(
        _links(similarity, n), "class binary, links long, root binary"))
    groups = connected_components(links.select("class", "root"), "class", "root")

    counted = (classes.select("class", "copies", "first_id")
               .join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
               .join(groups.withColumnRenamed("id", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    named = counted.groupBy("component").agg(F.min("first_id").alias("group_id"),
                                             F.sum("copies").alias("group_size"))
    described = counted.join(named, "component").select(
        "class", "group_id", "group_size",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("id", "class").join(described, "class", "left").select(
        F.col("id").alias(id_col), F.when(F.col("class").isNull(), F.col("id"))
        .otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and its number of links."""
    return ngram_jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
