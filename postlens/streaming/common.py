"""Shared pieces of the streaming jobs: sources, idempotent sinks and running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

POSTS_SCHEMA = ("id bigint, channel_name string, date timestamp, text string, views int, forwards int, "
                "media_kind string, mime_type string, entities array<string>, fetched_at timestamp")
LAKE_FILES_SCHEMA = "file_path string, body string, written_at timestamp"
#: Input of one micro-batch when a job catches up: every batch has fixed costs, so their number must not grow with the number of files.
BATCH_BYTES = 1 << 30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int = 1,
                   bytes_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream with a declared schema.

    A micro-batch takes ``files_per_trigger`` files or, if given, files of about ``bytes_per_trigger`` in all.
    A path naming a single file streams its folder filtered to that file name.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return (reader.option("pathGlobFilter", jvm_path.getName())
                      .parquet(jvm_path.getParent().toString()))
    return reader.parquet(path)


def batch_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores batch ``n`` under ``root/batch=n`` (replays overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return write


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a query that processes everything available, then wait for it to stop.

    State is kept in RocksDB: the default store holds all of it in memory and copies it in every micro-batch.
    """
    conf = SparkSession.active().conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(_STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every stored batch output under ``root`` (none yet gives no rows)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root)
