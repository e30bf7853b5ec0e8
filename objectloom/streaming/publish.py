"""Publish specimen objects continuously as occurrence rows arrive.

The stream goes through the same object and document builders as the batch
job. Record ids already published are remembered in the streaming state
store (``dropDuplicates``), so a copy arriving later is not written again.
The file sink commits each micro-batch in its own log: after a stop, the
query resumes from its checkpoint and readers see every pair exactly once.
The ids are kept on disk, in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from objectloom.operators.objects import LoadStamp
from objectloom.plans.jobs import generate_pairs
from objectloom.streaming.sources import start_with_state_on_disk


def start_publish(occurrence_stream: DataFrame, out_path: str, checkpoint: str,
                  stamp: LoadStamp = LoadStamp(), available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start writing staged pairs ``id, co, es`` of a stream of occurrence rows."""
    pairs = generate_pairs(occurrence_stream, stamp)
    w = pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return start_with_state_on_disk(occurrence_stream.sparkSession, w, out_path)


def published(spark: SparkSession, out_path: str) -> DataFrame:
    """Pairs committed by the stream (files of failed attempts are ignored)."""
    return spark.read.parquet(out_path).select("id", "co", "es")
