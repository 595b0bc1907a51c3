"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, which are written
as a table before the next stage reads them. The last stage returns the mix in training order.
All columns of the documents stay, whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.decontamination import find_leaks
from lotwatch.llm.mixing import mix_sources, training_order
from lotwatch.llm.near_duplicates import ngram_jaccard_groups
from lotwatch.llm.quality_rules import filter_quality
from lotwatch.llm.repeated_passages import remove_repeated_passages
from lotwatch.session import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return filter_quality(docs)


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Each row with a key of its id and its text, as different texts may share an id or have none, and
    the name of the key's column, which no column of ``docs`` has. Keys sort by id, those without one
    last."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
        F.unhex(F.md5("text")).alias("text"))), name


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id. Rows with the same id
    and the same text are one document; different texts that share an id, or have none, are not.
    Texts without words are alike only if they are equal."""
    docs, key = with_key(docs)
    kept = ngram_jaccard_groups(docs, key).filter(F.col(key) == F.col("group_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur elsewhere. One that was nothing else goes; one that
    loses nothing stays as it is, also without a text."""
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct("*").alias("document")), as_text=True)
    same = F.col("n_removed") == 0
    text = F.when(same, F.col("document.text")).otherwise(F.col("kept"))
    cut = cut.select("document", same.alias("same"), text.alias("kept_text"))
    cut = cut.filter(F.col("same") | F.rlike("kept_text", F.lit(r"[^\x20\x09-\x0D]")))
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(F.col("same"), F.col("document.n_chars")).otherwise(F.length("kept_text"))}
    return cut.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Those without a text hold none."""
    docs, key = with_key(docs)
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key).select(key).distinct()
    return docs.join(leaks, key, "left_anti").drop(key)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, each as often as the mix uses it."""
    return training_order(mix_sources(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
