"""Bulk index files: newline-delimited action and document lines an index
ingests offline, one entry per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom import config
from objectloom.session import settings


def bulk_entries(docs: DataFrame) -> DataFrame:
    """``doc_id, entry``: ``{"index":{"_id":...}}``, a newline, the document.

    The action line is written by the JSON writer, so ids with quotes or
    backslashes are escaped correctly. Documents that already carry their
    ``doc_id`` are not parsed again.
    """
    if "doc_id" in docs.columns:
        keyed = docs.select("doc_id", "es")
    else:
        keyed = docs.select(F.get_json_object(F.col("es"), "$.id[0]").alias("doc_id"), F.col("es"))
    action = F.to_json(F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index")))
    return keyed.select("doc_id", F.concat(action, F.lit("\n"), F.col("es")).alias("entry"))


def one_per_id(docs: DataFrame) -> DataFrame:
    """Keep one document per id, as an index does when an id repeats.

    Only ids are shuffled to find repeated ones; documents with a unique id
    are written as they are, and for a repeated id the largest text wins,
    which makes reruns pick the same document.
    """
    from objectloom.operators.joins import one_row_per_key

    keyed = docs.select(F.get_json_object(F.col("es"), "$.id[0]").alias("doc_id"), F.col("es"))
    return one_row_per_key(keyed, "doc_id", "es")


def write_bulk_files(docs: DataFrame, path: str, writers: int = config.INDEX_WRITERS, mode: str = "errorifexists",
                     dedupe: bool = False, from_files: bool = False) -> None:
    """Write the bulk entries of ``docs`` as gzipped text files over ``writers``
    evenly filled files.

    An index keeps the last document it receives for an id, so documents
    that are unique by id by construction (staged pairs) are written as
    they are; ``dedupe`` keeps one document per id first for other inputs.
    The default mode fails when ``path`` exists; ``overwrite`` replaces the
    files of an earlier run, so a rerun never duplicates documents.

    ``from_files`` says that ``docs`` come straight from files, as staged pairs
    do. Each writer then reads an equal share of these, so no text is shuffled;
    only files too small for that are dealt out by row.
    """
    entries = bulk_entries(one_per_id(docs) if dedupe else docs).select("entry")
    shares = {
        "spark.sql.files.minPartitionNum": str(writers),
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.openCostInBytes": "1m",  # no share is smaller
    }
    with settings(docs.sparkSession, shares if from_files and not dedupe else {}) as held:
        if held and entries.rdd.getNumPartitions() >= writers:
            dealt = entries.coalesce(writers)
        else:  # by hash, as dealing in turn would sort the texts first
            dealt = entries.repartition(writers, "entry")
        dealt.write.mode(mode).text(path, compression="gzip")


def write_bulk_deletes(ids: DataFrame, path: str, id_col: str = "doc_id", mode: str = "errorifexists") -> None:
    """Write one ``{"delete":{"_id":...}}`` line for each document to remove."""
    action = F.to_json(F.struct(F.struct(F.col(id_col).alias("_id")).alias("delete")))
    ids.select(action.alias("entry")).write.mode(mode).text(path)


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, entry`` back from bulk files.

    JSON text holds no line feed, so a line feed before an action always ends
    an entry: files are split there and each row holds a whole one.
    """
    action = '{"index":'
    rows = spark.read.option("lineSep", "\n" + action).text(path).where(F.col("value") != "")
    text = F.rtrim(F.col("value"), F.lit("\n"))
    # Only the first entry of a file still has the start of its action.
    entry = F.when(text.startswith(action), text).otherwise(F.concat(F.lit(action), text))
    doc_id = F.get_json_object(F.substring_index(F.col("entry"), "\n", 1), "$.index._id")
    return rows.select(entry.alias("entry")).select(doc_id.alias("doc_id"), "entry")


def write_index(docs: DataFrame, target: str, fmt: str = "bulk", options: dict[str, str] | None = None,
                writers: int = config.INDEX_WRITERS, mode: str = "overwrite", dedupe: bool = False,
                from_files: bool = False) -> None:
    """Load documents into an index.

    ``fmt="bulk"`` writes bulk files to ``target`` (the default: it needs no
    index connector). Any other format is handed to Spark's writer with
    ``options`` as rows of ``doc_id`` and ``es``; it must take the document as
    JSON text from ``es``.
    """
    if fmt == "bulk":
        write_bulk_files(docs, target, writers, mode, dedupe, from_files)
        return
    keyed = one_per_id(docs) if dedupe else docs.select(F.get_json_object(F.col("es"), "$.id[0]").alias("doc_id"), "es")
    keyed.repartition(writers).write.format(fmt).options(**(options or {})).mode("append").save(target)
