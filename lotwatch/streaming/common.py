"""Shared pieces of the streaming jobs: reading a table as a stream, starting a query
and file tables that a stream keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwatch.schemas import TABLE_SCHEMAS
from lotwatch.session import delete_folder


def read_stream(spark: SparkSession, name: str, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (or a single file) read as a stream with the table's
    declared schema. A single file is watched through its folder with a name filter."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def run_available(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with its checkpoint. With ``available_now``
    it processes what is there and stops; the call then waits for it."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a stream keeps at ``path``: no rows if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite),
    with the rows of each partition clustered into few files."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


class VersionedRows:
    """A table of one row per key that a stream keeps without rewriting it on every batch.

    A batch adds a small folder with the new values of just its own keys. Every ``merge_every``
    batches, all values are merged into a new full copy. A reader takes the newest complete copy and
    the batches after it. ``newest(rows)`` must pick a key's current row from several versions
    whatever their order, so a replayed batch changes nothing.

    A merge deletes the folders that the merge before it replaced, so readers have one merge's time
    to finish. Only folders that this object wrote are deleted; a restarted stream leaves those of
    earlier runs, which readers ignore."""

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, newest, merge_every: int = 32) -> None:
        self.spark, self.root, self.schema, self.newest = spark, root.rstrip("/"), schema, newest
        self.merge_every = merge_every
        self.current, self.replaced = [], []

    def merged_upto(self) -> int:
        """The last batch in the newest complete copy, -1 without one."""
        fs, folder = _fs_path(self.spark, f"{self.root}/merged")
        if not fs.exists(folder):
            return -1
        copies = [status.getPath() for status in fs.listStatus(folder)]
        done = [path.getName() for path in copies if path_exists(self.spark, f"{path}/_SUCCESS")]
        return max((int(name.partition("=")[2]) for name in done), default=-1)

    def read(self) -> DataFrame:
        upto = self.merged_upto()
        parts = [self.spark.createDataFrame([], self.schema)]
        if upto >= 0:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/merged/upto={upto}"))
        if path_exists(self.spark, f"{self.root}/changes"):
            changes = self.spark.read.schema(parts[0].schema.add("batch", "long")).parquet(f"{self.root}/changes")
            parts.append(changes.filter(F.col("batch") > upto).drop("batch"))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.newest(rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows; merge when it is time."""
        path = f"{self.root}/changes/batch={batch_id}"
        rows.hint("rebalance").write.mode("overwrite").parquet(path)
        self.current.append(path)
        if (batch_id + 1) % self.merge_every == 0 and batch_id > self.merged_upto():
            path = f"{self.root}/merged/upto={batch_id}"
            self.read().write.mode("overwrite").parquet(path)
            for old in self.replaced:
                delete_folder(self.spark, old)
            self.replaced, self.current = self.current, [path]
