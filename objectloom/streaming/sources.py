"""File streams over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: StructType, name_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder``, or one file (only those matching ``name_glob``).

    New files are picked up as they land; each file is read once, and the
    progress is kept in the query's checkpoint.
    """
    r = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only from a pattern; this one matches just the path itself.
    return r.load(f"{folder[:-1]}[{folder[-1]}]")


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a query whose keyed state is kept in RocksDB rather than in the executors' memory."""
    # A query keeps the state store it was started with.
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    try:
        return writer.start(path)
    finally:
        spark.conf.set(name, before)
