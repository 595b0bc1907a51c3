"""Session helpers: the shared folder for checkpoints and written tables, the settings
the plans are designed for, and materializing a DataFrame once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins on measured sizes,
# coalesces small shuffle partitions and splits skewed join partitions.
# Adaptive execution re-plans joins on measured sizes, coalesces small shuffle
# partitions towards the advisory size and splits skewed join partitions; the streams'
# exact-once dedupe keeps one state entry per distinct change, which the RocksDB state
# store holds on local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> dict:
    """Set each recommended setting the session leaves unset; settings already chosen
    are kept. Returns what was set. Call before the first streaming query starts, as a
    query keeps the state store it was started with."""
    applied = {}
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder "
                           "for checkpoints, streaming state and written tables")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one invocation of a job."""
    return f"{shared_dir(spark)}/lotwatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: a reliable checkpoint to the shared
    folder, so a lost executor never recomputes what came before. The rows are cached
    while the checkpoint is written, since writing it would otherwise compute the plan a
    second time; the cache is released once the checkpoint holds them."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a new folder under the shared folder and read it back:
    cuts the lineage like :func:`materialize`, and holds nothing in the executors' memory."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder in the shared storage. Callers pass only folders they made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` computed once and stored in a new folder for the length of a ``with`` block, for work
    that reads it several times or replaces what it was made from. The folder goes afterwards."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(df.sparkSession, path)


@contextmanager
def batch_bytes(spark: SparkSession, size: str) -> Iterator[None]:
    """Within the ``with`` block, rows go to Python operators in batches of about ``size`` bytes. Batches are
    otherwise cut by their number of rows alone, and ten thousand texts fill tens of megabytes several
    times over: where Spark gathers them and where each Python worker reads them."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)
