"""The object store: one record per object under a salted row key.

A dump of the store (``row_key, value``) and the store's own table form
(``salt, row_key, id, co`` files partitioned by salt and sorted by key) are
both read as ``row_key, handle, value``.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.hashing import check_modulus, salt_of
from objectloom.functions.keys import padded_row_key, salt_width, unpadded_row_key, unsalt
from objectloom.operators.layout import range_sorted, range_sorted_once

LAYOUT_DIR = "_layout"


def store_from_cells(cells: DataFrame) -> DataFrame:
    """``row_key, handle, value`` of a dump with one cell per object."""
    return cells.select(F.col("row_key"), unsalt(F.col("row_key")).alias("handle"), F.col("value"))


def salted(objects: DataFrame, modulus: int, pad: bool = True, id_col: str = "id") -> DataFrame:
    """Add ``salt`` and ``row_key`` for the handle in ``id_col``."""
    check_modulus(modulus)
    salt = salt_of(F.col(id_col), modulus)
    key = padded_row_key if pad else unpadded_row_key
    return objects.withColumn("salt", salt).withColumn("row_key", key(F.col(id_col), modulus, F.col("salt")))


def write_object_table(objects: DataFrame, path: str, modulus: int = config.DEFAULT_MODULUS,
                       pad: bool = True, id_col: str = "id", value_col: str = "co",
                       partitions: int | None = None, mode: str = "overwrite", once: bool = False) -> None:
    """Write ``salt, row_key, id, co`` in files split by salt and sorted by key.
    With ``once``, one object is kept per id.

    Rows are range-partitioned on ``(salt, row_key)``, so many tasks write at
    once and each file holds one contiguous, sorted key range of one salt;
    file names follow key order. The modulus and key padding are recorded in
    ``_layout`` next to the data and checked when the table is read. The
    output is a pure function of the input, so a rerun after a stop writes
    the same table.
    """
    check_modulus(modulus)
    table = salted(objects.select(F.col(id_col).alias("id"), F.col(value_col).alias("co")), modulus, pad)
    _write_salted(table.select("salt", "row_key", "id", "co"), path, modulus, pad, partitions, mode, once)


def _write_salted(table: DataFrame, path: str, modulus: int, pad: bool, partitions: int | None, mode: str,
                  once: bool = False) -> None:
    """Write rows with ``salt`` and ``row_key`` split by salt and sorted by key, and record the layout."""
    keys = ["salt", "row_key"]
    rows = range_sorted_once(table, keys, "co", partitions) if once else range_sorted(table, keys, partitions)
    rows.write.mode(mode).partitionBy("salt").parquet(path, compression="zstd")
    layout = {"modulus": modulus, "pad": pad, "width": salt_width(modulus) if pad else None}
    table.sparkSession.createDataFrame([(json.dumps(layout),)], "layout string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, LAYOUT_DIR)
    )


def move_to_modulus(store: DataFrame, path: str, modulus: int, partitions: int | None = None) -> None:
    """Write every row of a store (``row_key, value``) to a new table at
    ``path`` with ``modulus`` salts.

    The handle behind the old key decides the new salt, so a wrong or unpadded
    old salt is corrected. Rows keep their old key in ``old_key`` and their
    value as it is; none are merged, also when two old keys name one handle.
    The old table is only read, and an existing ``path`` is an error.
    """
    rows = store.select(F.col("row_key").alias("old_key"), unsalt(F.col("row_key")).alias("id"), F.col("value").alias("co"))
    table = salted(rows, modulus).select("salt", "row_key", "id", "co", "old_key")
    _write_salted(table, path, modulus, True, partitions, "errorifexists")


def table_layout(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(os.path.join(path, LAYOUT_DIR)).collect()
    if len(rows) != 1:
        raise ValueError(f"object table at {path} has no layout record")
    return json.loads(rows[0][0])


def read_object_table(spark: SparkSession, path: str, modulus: int | None = None, pad: bool | None = None) -> DataFrame:
    """``salt, row_key, id, co`` of an object table; a filter on ``salt``
    prunes whole folders. Fails when the stored layout differs from the
    modulus or padding the caller expects."""
    layout = table_layout(spark, path)
    if modulus is not None and layout["modulus"] != modulus:
        raise ValueError(f"table modulus is {layout['modulus']}, expected {modulus}")
    if pad is not None and layout["pad"] != pad:
        raise ValueError(f"table key padding is {layout['pad']}, expected {pad}")
    return spark.read.parquet(path).select("salt", "row_key", "id", "co")


def write_store_snapshot(store: DataFrame, path: str, modulus: int = config.DEFAULT_MODULUS) -> None:
    """Write ``row_key, handle, value`` as a new store snapshot, split by
    salt and sorted by key like the object table."""
    t = store.select(F.col("handle").alias("id"), F.col("value").alias("co"), F.col("row_key"))
    t = t.withColumn("salt", salt_of(F.col("id"), modulus))
    _write_salted(t.select("salt", "row_key", "id", "co"), path, modulus, True, None, "errorifexists")


def read_store_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """``row_key, handle, value`` of a snapshot written by ``write_store_snapshot``."""
    return read_object_table(spark, path).select("row_key", F.col("id").alias("handle"), F.col("co").alias("value"))


def list_handles(store_keys: DataFrame) -> DataFrame:
    """Every handle, from row keys alone: the scan reads no object JSON."""
    return store_keys.select(unsalt(F.col("row_key")).alias("handle"))


def list_objects(store: DataFrame, value_col: str = "value") -> DataFrame:
    """``handle, type, content, modified_on`` of every stored value that is a
    JSON object; works on a dump (``row_key, value``) or an object table
    (``row_key, co`` with ``value_col="co"``)."""
    from objectloom.operators.objects import decoded_columns, with_parsed

    d = decoded_columns()
    rows = with_parsed(store, value_col).select(
        unsalt(F.col("row_key")).alias("handle"), d["parsed"].alias("parsed"), d["type"].alias("type"),
        d["content"].alias("content"), d["modified_on"].alias("modified_on"),
    )
    return rows.where(F.col("parsed")).drop("parsed")


# ------------------------------------------------------------ deltas
#
# A batch of changes touches few handles of a large store. Instead of
# rewriting the store, each batch writes a delta: one row per changed
# handle with its new row or a tombstone (``present`` false), under
# ``<root>/deltas/version=<n>``. Readers take the newest delta row of each
# handle over the base; ``compact`` folds all deltas into a new base.

DELTA_COLUMNS = ("handle", "row_key", "value", "present")


def delta_path(root: str, version: int) -> str:
    return os.path.join(root, "deltas", f"version={version}")


def write_delta(delta: DataFrame, root: str, version: int) -> None:
    """Write one batch's changes. Rewriting the same version (a rerun after
    a stop) replaces it, so a version is applied once."""
    delta.select(*DELTA_COLUMNS).write.mode("overwrite").parquet(delta_path(root, version), compression="zstd")


def commit_delta(delta: DataFrame, root: str, version: int, base: str, **facts) -> None:
    """Write one batch's changes and then record that ``base`` with all deltas
    up to ``version`` is the current store, along with any other ``facts``.

    Until the record is there readers see the store before the batch, and a
    rerun writes the same version again.
    """
    write_delta(delta, root, version)
    record = json.dumps({"version": version, "base": base, **facts})
    rows = delta.sparkSession.createDataFrame([(record,)], "record string").coalesce(1)
    rows.write.mode("overwrite").text(os.path.join(root, "commits", f"version={version}"))


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest record that ``commit_delta`` wrote below ``root``, if any."""
    versions = _versions(spark, os.path.join(root, "commits"))
    if not versions:
        return None
    return json.loads(spark.read.text(os.path.join(root, "commits", f"version={max(versions)}")).first()[0])


def base_store(spark: SparkSession, path: str) -> DataFrame:
    """``row_key, handle, value`` of a store kept as a dump or as an object table."""
    if "value" in spark.read.parquet(path).columns:
        return store_from_cells(spark.read.parquet(path))
    return read_store_snapshot(spark, path)


def committed_store(spark: SparkSession, root: str) -> DataFrame:
    """``row_key, handle, value``: the store that the newest record below
    ``root`` names. Its base is a dump or an object table."""
    last = last_commit(spark, root)
    if last is None:
        raise FileNotFoundError(f"no store was committed below {root}")
    return merged_store(spark, base_store(spark, last["base"]), root, last["version"])


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``version=<n>`` folders in ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]


def latest_changes(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame | None:
    """Newest delta row per handle (largest version), or None without deltas.

    A map-side combined aggregation: a handle changed in many versions is
    reduced in every task before the shuffle. A single version names each
    handle once and is read as it is.
    """
    path = os.path.join(root, "deltas")
    versions = [v for v in _versions(spark, path) if upto is None or v <= upto]
    if not versions:
        return None
    deltas = spark.read.parquet(path).where(F.col("version") <= max(versions))
    if len(versions) == 1:
        return deltas.select(*DELTA_COLUMNS)
    newest = deltas.groupBy("handle").agg(
        F.max_by(F.struct("row_key", "value", "present"), F.col("version")).alias("_d")
    )
    return newest.select("handle", "_d.row_key", "_d.value", "_d.present")


def merged_store(spark: SparkSession, base: DataFrame, root: str, upto: int | None = None) -> DataFrame:
    """``row_key, handle, value``: the base with every delta applied."""
    from objectloom.operators.joins import store_rows_except

    changes = latest_changes(spark, root, upto)
    if changes is None:
        return base.select("row_key", "handle", "value")
    kept = store_rows_except(base, changes).select("row_key", "handle", "value")
    return kept.unionByName(changes.where(F.col("present")).select("row_key", "handle", "value"))


def compact(spark: SparkSession, base: DataFrame, root: str, target: str,
            modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """Write base plus deltas as a new base snapshot at ``target``."""
    write_store_snapshot(merged_store(spark, base, root), target, modulus)
    return read_store_snapshot(spark, target)
