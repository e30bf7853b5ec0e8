"""Staged pairs: the object JSON ``co`` and index document ``es`` of each
object, written once so both loads read the same bytes and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro source, named by class so no short-name registration is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = {"avro": AVRO, "parquet": "parquet"}
# Object texts are much alike, so a good codec over large blocks keeps them in a fraction of their size.
WRITE_OPTIONS = {
    "avro": {"compression": "zstandard", "avro.mapred.sync.interval": str(1 << 20)},
    "parquet": {"compression": "zstd"},
}


def _fmt(fmt: str) -> str:
    return FORMATS.get(fmt, fmt)


def write_staged(pairs: DataFrame, path: str, fmt: str = "avro") -> None:
    """Write ``co, es`` to a new folder; fails if ``path`` already exists so a
    finished staging step is never overwritten by accident."""
    writer = pairs.select("co", "es").write.mode("errorifexists").format(_fmt(fmt))
    writer.options(**WRITE_OPTIONS.get(fmt, {})).save(path)


def read_staged(spark: SparkSession, path: str, fmt: str = "avro", columns: tuple[str, ...] = ("co", "es")) -> DataFrame:
    """Read staged pairs back, selecting columns by name, never by position."""
    return spark.read.format(_fmt(fmt)).load(path).select(*columns)
