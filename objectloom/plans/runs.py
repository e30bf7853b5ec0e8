"""Named queries over a data folder of Parquet tables.

Each function takes a session and the folder holding ``occurrence``,
``stored_cells``, ``object_requests``, ``archive_meta``, ``archive_lines``
and ``object_types`` and returns a DataFrame. Jobs that write (staged pairs,
index files, object tables, store snapshots) write into a fresh folder under
the session's shared work folder and return what they read back, so the
result reflects what was actually stored.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.hashing import salt_of
from objectloom.functions.keys import key_salt, key_salt_error, padded_row_key, unpadded_row_key, unsalt
from objectloom.operators import index as idx
from objectloom.operators.compare import snapshot_diff
from objectloom.operators import layout, requests as rq
from objectloom.operators.objects import (
    LoadStamp,
    build_objects,
    content_json,
    decode_objects,
    decoded_columns,
    handle_of,
    key_documents,
    key_objects,
    metadata_struct,
    object_json,
    with_parsed,
)
from objectloom.operators.records import (
    distinct_specimens,
    duplicate_records,
    filter_specimens,
    format_event_dates,
    project_occurrence,
)
from objectloom.operators.validate import (
    load_schemas,
    stored_object_validity,
    with_validity,
)
from objectloom.plans import jobs
from objectloom.session import new_work_dir
from objectloom.sources import staged as staged_io
from objectloom.sources.archive import (
    archive_objects,
    core_records,
    handle_conflicts,
    read_archive_records,
)
from objectloom.sources.bulk import read_bulk_files, write_bulk_files
from objectloom.sources.catalog import register_table, scan_table
from objectloom.sources.store import (
    commit_delta,
    committed_store,
    list_handles,
    move_to_modulus,
    read_object_table,
    store_from_cells,
)
from objectloom.sources.tables import read_table, table_path

OCCURRENCE = "occurrence"


# ---------------------------------------------------------------- inputs

def occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OCCURRENCE)


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen objects with the default load stamp."""
    return build_objects(occurrence(spark, data_dir))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_from_cells(read_table(spark, data_dir, "stored_cells"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_requests")


def schemas(spark: SparkSession, data_dir: str):
    return load_schemas(read_table(spark, data_dir, "object_types"))


def catalog_database(data_dir: str) -> str:
    """A catalog database name unique to a data folder."""
    return "src_" + hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]


def register_source(spark: SparkSession, data_dir: str) -> str:
    db = catalog_database(data_dir)
    register_table(spark, db, OCCURRENCE, table_path(data_dir, OCCURRENCE))
    return db


def staged_path(spark: SparkSession, data_dir: str) -> str:
    """Freshly staged pairs of the folder's occurrence table."""
    path = new_work_dir(spark, "staged")
    jobs.generate(spark, register_source(spark, data_dir), OCCURRENCE, path)
    return path


def staged(spark: SparkSession, data_dir: str, columns=("co", "es")) -> DataFrame:
    return staged_io.read_staged(spark, staged_path(spark, data_dir), columns=columns)


# ------------------------------------------------------ rows and objects

def run_scan_occurrence_table(spark, data_dir):
    """The occurrence table read by name from its catalog database, every row and column as stored."""
    return scan_table(spark, register_source(spark, data_dir), OCCURRENCE)


def run_filter_specimens(spark, data_dir):
    """``recordKey, basisOfRecord, datasetKey`` of rows whose basis of record is exactly PRESERVED_SPECIMEN."""
    return filter_specimens(occurrence(spark, data_dir)).select("recordKey", "basisOfRecord", "datasetKey")


def run_project_occurrence(spark, data_dir):
    """The 44 published columns of every row, ``order_`` as ``order``, ``eventDate`` as UTC text."""
    return project_occurrence(occurrence(spark, data_dir))


def run_format_event_dates(spark, data_dir):
    """``recordKey, event_ms, event_text``: each event date and its UTC text, rounded down."""
    return format_event_dates(occurrence(spark, data_dir))


def run_encode_content(spark, data_dir):
    """``recordKey, content``: each specimen's non-null published columns as a JSON object."""
    o = objects(spark, data_dir)
    return o.select("recordKey", content_json(F.col("content")).alias("content"))


def run_assign_handles(spark, data_dir):
    """``recordKey, id``: each specimen's handle, prefix slash record id."""
    keys = distinct_specimens(occurrence(spark, data_dir), columns=["recordKey"])
    return keys.select("recordKey", handle_of(config.HANDLE_PREFIX, F.col("recordKey")).alias("id"))


def run_stamp_metadata(spark, data_dir):
    """``recordKey`` and the load's creator, modifier, times and transaction id."""
    m = F.col("metadata")
    keys = distinct_specimens(occurrence(spark, data_dir), columns=["recordKey"])
    return keys.select("recordKey", metadata_struct(LoadStamp()).alias("metadata")).select(
        "recordKey",
        m.createdBy.alias("created_by"), m.createdOn.alias("created_on"),
        m.modifiedBy.alias("modified_by"), m.modifiedOn.alias("modified_on"),
        m.txnId.alias("txn_id"), m.internalMetadata.alias("internal_metadata"),
    )


def run_encode_objects(spark, data_dir):
    """``id, co``: each specimen's stored object JSON."""
    o = objects(spark, data_dir)
    return o.select("id", object_json(o).alias("co"))


def run_duplicate_source_records(spark, data_dir):
    """``recordKey, copies, identical`` for record ids found in more than one row."""
    return duplicate_records(occurrence(spark, data_dir))


# ------------------------------------------------------- index documents

def run_index_content_fields(spark, data_dir):
    """``id, field, values``: one index field per non-null content value."""
    return idx.index_content_fields(objects(spark, data_dir))


def run_index_system_fields(spark, data_dir):
    """``id, field, values``: identity, time and marker fields of each document."""
    return idx.index_system_fields(objects(spark, data_dir))


def run_index_sort_fields(spark, data_dir):
    """``id, field, values``: sort twins cut to 1,024 characters."""
    return idx.index_sort_fields(objects(spark, data_dir))


def run_index_catch_all(spark, data_dir):
    """``id, all_values``: content values, then metadata values, of each document."""
    return idx.index_catch_all(objects(spark, data_dir))


def run_index_documents(spark, data_dir):
    """``id, es``: the full index document of each specimen object."""
    return idx.index_documents(objects(spark, data_dir))


def run_index_field_census(spark, data_dir):
    """``field, documents, max_chars`` over all specimen documents, to size an index mapping."""
    return idx.index_field_census(objects(spark, data_dir))


# ------------------------------------------------------------ staging

def run_generate_objects(spark, data_dir):
    """``id, co, es``: the staged pairs, generated once and read back from the staging folder."""
    s = staged(spark, data_dir)
    return s.select(F.get_json_object("co", "$.id").alias("id"), "co", "es")


def run_staged_round_trip(spark, data_dir):
    """Staged pairs written to a new folder and read back by column name."""
    pairs = staged(spark, data_dir)
    path = new_work_dir(spark, "round-trip")
    staged_io.write_staged(pairs, path)
    return staged_io.read_staged(spark, path)


def run_key_staged_documents(spark, data_dir):
    """``doc_id, es``: the id of each staged index document."""
    return key_documents(staged(spark, data_dir, ("es",)))


def run_key_staged_objects(spark, data_dir):
    """``id, co``: the id of each staged object."""
    return key_objects(staged(spark, data_dir, ("co",)))


def _bulk_files(spark, data_dir):
    path = new_work_dir(spark, "bulk")
    write_bulk_files(staged(spark, data_dir, ("es",)), path, from_files=True)
    return read_bulk_files(spark, path)


def run_bulk_index_entries(spark, data_dir):
    """``doc_id, entry``: bulk index entries written as text files and read back."""
    return _bulk_files(spark, data_dir)


def run_write_index_bulk_files(spark, data_dir):
    """``doc_id, entry``: bulk files written to a new folder, read back per document."""
    return _bulk_files(spark, data_dir)


def run_rebalance_documents(spark, data_dir, partitions: int = config.INDEX_WRITERS):
    """``partition, documents``: staged documents spread over the index writers."""
    docs = staged(spark, data_dir, ("es",))
    return layout.partition_counts(layout.rebalance(docs, partitions), partitions)


def run_index_staged_documents(spark, data_dir):
    """``doc_id, source``: the index loaded from staged pairs, read back per id."""
    target = new_work_dir(spark, "index")
    jobs.load_index(spark, staged_path(spark, data_dir), target)
    return read_bulk_files(spark, target).select(
        "doc_id", F.substring_index(F.col("entry"), "\n", -1).alias("source")
    )


def run_build_object_table(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``salt, row_key, id, co``: the salted object table loaded from staged pairs, read back."""
    target = new_work_dir(spark, "object-table")
    jobs.load_table(spark, staged_path(spark, data_dir), target, modulus=modulus)
    return read_object_table(spark, target, modulus).select("salt", "row_key", "id", "co")


def run_bulk_load_occurrences(spark, data_dir):
    """``id, row_key, in_index, in_table, same_stamp``: both stores after one staged load."""
    root = new_work_dir(spark, "bulk-load")
    db = register_source(spark, data_dir)
    index_target, table_target = os.path.join(root, "index"), os.path.join(root, "table")
    jobs.bulk_load(spark, db, OCCURRENCE, os.path.join(root, "staged"), index_target, table_target)
    return jobs.load_report(spark, index_target, table_target)


# ------------------------------------------------------------- keys

def _handles(spark, data_dir):
    return distinct_specimens(occurrence(spark, data_dir), columns=["recordKey"]).select(
        F.concat(F.lit(config.HANDLE_PREFIX + "/"), F.col("recordKey").cast("string")).alias("id")
    )


def run_assign_salts(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``id, salt``: each specimen handle's salt for modulus 3."""
    return _handles(spark, data_dir).select("id", salt_of(F.col("id"), modulus).alias("salt"))


def run_salted_row_keys(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``id, salt, row_key``: each specimen handle's padded row key."""
    h = _handles(spark, data_dir).withColumn("salt", salt_of(F.col("id"), modulus))
    return h.select("id", "salt", padded_row_key(F.col("id"), modulus, F.col("salt")).alias("row_key"))


def run_bulk_row_keys(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``id, bulk_key, padded_key, mismatch``: unpadded and padded keys side by side."""
    h = _handles(spark, data_dir).withColumn("salt", salt_of(F.col("id"), modulus))
    h = h.select(
        "id",
        unpadded_row_key(F.col("id"), modulus, F.col("salt")).alias("bulk_key"),
        padded_row_key(F.col("id"), modulus, F.col("salt")).alias("padded_key"),
    )
    return h.withColumn("mismatch", F.col("bulk_key") != F.col("padded_key"))


def _cells(spark, data_dir):
    return read_table(spark, data_dir, "stored_cells")


def run_unsalt_row_keys(spark, data_dir):
    """``row_key, handle``: every stored key with its salt removed."""
    return _cells(spark, data_dir).select("row_key", unsalt(F.col("row_key")).alias("handle"))


def run_parse_row_key_salts(spark, data_dir):
    """``row_key, salt, error``: the integer salt of every stored key, or ``bad_key``."""
    k = F.col("row_key")
    return _cells(spark, data_dir).select("row_key", key_salt(k).alias("salt"), key_salt_error(k).alias("error"))


def run_approx_distinct_handles(spark, data_dir):
    """``salt, distinct_estimate``: approximate distinct specimen handles per salt."""
    return jobs.approx_distinct_handles(occurrence(spark, data_dir))


# ------------------------------------------------------------ store

def run_list_handles(spark, data_dir):
    """``handle``: every stored handle, read from row keys alone."""
    return list_handles(_cells(spark, data_dir).select("row_key"))


def run_list_objects(spark, data_dir):
    """Every stored object that parses, decoded; the number of stored values
    that do not parse is written as the listing's report."""
    d = decoded_columns()
    rows = with_parsed(_cells(spark, data_dir)).select(
        unsalt(F.col("row_key")).alias("handle"), d["parsed"].alias("parsed"), d["type"].alias("type"),
        d["content"].alias("content"), d["modified_on"].alias("modified_on"),
    )
    report = rows.agg(F.count(F.when(~F.col("parsed"), 1)).alias("unparseable"), F.count(F.lit(1)).alias("stored"))
    report.write.json(os.path.join(new_work_dir(spark, "listing"), "report"))
    return rows.where(F.col("parsed")).drop("parsed")


def run_decode_objects(spark, data_dir):
    """Every stored value parsed into object columns, ``parsed`` false for invalid JSON."""
    return decode_objects(_cells(spark, data_dir).select("row_key", "value")).select(
        "row_key", "parsed", "id", "type", "content", "created_by", "created_on", "modified_by", "modified_on", "txn_id"
    )


def _report_without_region(spark, rows, modulus):
    """Write how many rows no region holds, by salt."""
    layout.rows_without_region(rows, modulus).write.json(os.path.join(new_work_dir(spark, "without-region"), "report"))


def run_partition_by_salt(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``row_key, salt, partition``: stored rows routed to the partition of their salt."""
    c = _cells(spark, data_dir).select("row_key", key_salt(F.col("row_key")).alias("salt"))
    _report_without_region(spark, c, modulus)
    parted = layout.partition_by_salt(c, modulus)
    return parted.select("row_key", "salt", F.spark_partition_id().alias("partition"))


def run_sort_by_row_key(spark, data_dir, modulus: int = config.DEFAULT_MODULUS):
    """``salt, row_key, position``: one sorted file set per salt is written,
    and the keys in it are ranked within their salt."""
    cells = _cells(spark, data_dir)
    s = cells.select("row_key", key_salt(F.col("row_key")).alias("salt"), "value")
    _report_without_region(spark, s, modulus)
    target = new_work_dir(spark, "sorted")
    rows = s.where(layout.has_region("salt", modulus))
    layout.range_sorted(rows, ["salt", "row_key"]).write.partitionBy("salt").parquet(target)
    keys = spark.read.parquet(target).select("salt", "row_key")
    return layout.rank_within(keys, ["row_key"], group_col="salt").select("salt", "row_key", "position")


def run_salt_balance(spark, data_dir):
    """``salt, type, objects, share``: stored objects per salt and type."""
    return jobs.salt_balance(_cells(spark, data_dir))


def run_region_split_points(spark, data_dir, regions: int = 12):
    """``ordinal, split_key``: row keys splitting the store into 12 equal regions."""
    return layout.split_points(_cells(spark, data_dir).select("row_key"), regions)


def run_validate_stored_objects(spark, data_dir):
    """``row_key, valid, errors``: every stored object checked against its type."""
    types = read_table(spark, data_dir, "object_types")
    return stored_object_validity(_cells(spark, data_dir).select("row_key", "value"), types).select("row_key", "valid", "errors")


def run_reconcile_store_with_source(spark, data_dir):
    """``handle, recordKey, status``: missing, orphan, stale or current."""
    return jobs.reconcile(store(spark, data_dir), occurrence(spark, data_dir))


def run_resalt_object_table(spark, data_dir, modulus: int = 16):
    """``old_key, handle, salt, row_key, value``: the store moved to a table with 16 salts."""
    target = os.path.join(new_work_dir(spark, "resalted"), "table")
    move_to_modulus(_cells(spark, data_dir), target, modulus)
    moved = spark.read.parquet(target)
    return moved.select("old_key", F.col("id").alias("handle"), "salt", "row_key", F.col("co").alias("value"))


def run_store_snapshot_diff(spark, data_dir):
    """``handle, change, old_value, new_value``: what the next snapshot adds, removes and changes."""
    return snapshot_diff(store(spark, data_dir), store_from_cells(read_table(spark, data_dir, "stored_cells_next")))


def run_sync_store_with_source(spark, data_dir):
    """``handle, action, value``: store and index brought in line with the occurrence table."""
    return jobs.sync_with_source(spark, table_path(data_dir, "stored_cells"), occurrence(spark, data_dir), new_work_dir(spark, "sync"))


# --------------------------------------------------------- requests

def _ops(spark, data_dir, op):
    return rq.requests_of(requests(spark, data_dir), op)


def _commit(spark, data_dir, delta: DataFrame, name: str) -> str:
    """Write a batch's changes as a new version of the store; returns its folder."""
    root = os.path.join(new_work_dir(spark, name), "store")
    commit_delta(delta, root, 0, table_path(data_dir, "stored_cells"))
    return root


def run_get_objects(spark, data_dir):
    """``request_id, handle, value``: the stored object of each get request."""
    return rq.get_objects(store(spark, data_dir), _ops(spark, data_dir, "get"))


def run_objects_exist(spark, data_dir):
    """``request_id, handle, present`` for each exists request."""
    return rq.objects_exist(store(spark, data_dir), _ops(spark, data_dir, "exists"))


def run_create_objects(spark, data_dir):
    """``request_id, handle, outcome`` of the create requests; the store delta is written."""
    st = store(spark, data_dir)
    out = rq.create_objects(st, _ops(spark, data_dir, "create")).checkpoint(eager=True)
    _commit(spark, data_dir, rq.create_delta(out), "create")
    return out.select("request_id", "handle", "outcome")


def run_update_objects(spark, data_dir):
    """``request_id, handle, outcome, final`` of the update requests; the store delta is written."""
    st = store(spark, data_dir)
    out = rq.update_objects(st, _ops(spark, data_dir, "update")).checkpoint(eager=True)
    _commit(spark, data_dir, rq.update_delta(out), "update")
    return out.select("request_id", "handle", "outcome", "final")


def run_delete_objects(spark, data_dir):
    """``request_id, handle, outcome`` of the delete requests; the store delta is written."""
    st = store(spark, data_dir)
    out = rq.delete_objects(st, _ops(spark, data_dir, "delete")).checkpoint(eager=True)
    _commit(spark, data_dir, rq.delete_delta(out), "delete")
    return out.select("request_id", "handle", "outcome")


def run_merge_objects(spark, data_dir):
    """``handle, value``: the store after bulk-loading the create and update bodies."""
    r = requests(spark, data_dir).where(F.col("op").isin("create", "update"))
    return committed_store(spark, _commit(spark, data_dir, rq.merge_delta(r), "merge")).select("handle", "value")


def _sequenced(spark, data_dir):
    r = requests(spark, data_dir).select("request_id", "seq", "handle", "op", "object_json")
    return rq.sequence_requests(store(spark, data_dir).select("handle"), r)


def run_request_outcomes(spark, data_dir):
    """``request_id, seq, handle, op, outcome`` of the whole batch applied in seq order."""
    return _sequenced(spark, data_dir).select("request_id", "seq", "handle", "op", "outcome")


def run_apply_object_requests(spark, data_dir):
    """``row_key, handle, value``: the store after the whole batch; rejections are written."""
    seqd = _sequenced(spark, data_dir)
    seqd = seqd.checkpoint(eager=True)
    rq.rejected(seqd).write.parquet(new_work_dir(spark, "rejected"))
    return committed_store(spark, _commit(spark, data_dir, rq.batch_delta(seqd), "apply"))


def run_reload_occurrences_merge(spark, data_dir):
    """``row_key, handle, value``: the store with every specimen's new object loaded over it."""
    return committed_store(spark, _commit(spark, data_dir, jobs.reload_delta(occurrence(spark, data_dir)), "reload"))


DEFAULT_SINCE = "1970-07-01T00:00:00Z"


def run_incremental_publish_since(spark, data_dir, since: str = DEFAULT_SINCE):
    """``handle, value``: the store with specimens changed after ``since`` merged in."""
    root = new_work_dir(spark, "incremental")
    jobs.publish_changes(spark, occurrence(spark, data_dir), table_path(data_dir, "stored_cells"), root, since)
    return committed_store(spark, root).select("handle", "value")


# ----------------------------------------------------------- archives

def _archives(spark, data_dir):
    return read_table(spark, data_dir, "archive_meta"), read_table(spark, data_dir, "archive_lines")


def run_read_archive_records(spark, data_dir):
    """``archive_id, line_no, record_id, term, value`` of every archive core record."""
    return read_archive_records(*_archives(spark, data_dir))


def run_archive_handle_conflicts(spark, data_dir):
    """``handle, records, archives`` for handles two or more core records would create."""
    return handle_conflicts(core_records(*_archives(spark, data_dir)))


def _archive_validation(spark, data_dir, type_name=config.OBJECT_TYPE):
    from objectloom.operators.validate import struct_content_errors

    objs = archive_objects(core_records(*_archives(spark, data_dir)))
    sch = schemas(spark, data_dir)[type_name]
    return with_validity(objs, struct_content_errors(F.col("content"), objs.schema["content"].dataType, sch))


def run_validate_archive_objects(spark, data_dir):
    """``archive_id, line_no, handle, valid, errors`` of each archive record's object."""
    return _archive_validation(spark, data_dir).select("archive_id", "line_no", "handle", "valid", "errors")


def run_export_archive_as_objects(spark, data_dir, stamp: LoadStamp = LoadStamp()):
    """``archive_id, line_no, handle, co, valid, errors``: archive records as full objects."""
    v = _archive_validation(spark, data_dir)
    o = v.select(
        "archive_id", "line_no", F.col("handle").alias("id"), F.lit(config.OBJECT_TYPE).alias("type"), "content",
        F.struct(
            F.lit(stamp.user).alias("createdBy"), F.lit(stamp.time_ms).cast("long").alias("createdOn"),
            F.lit(stamp.user).alias("modifiedBy"), F.lit(stamp.time_ms).cast("long").alias("modifiedOn"),
            F.lit(stamp.txn_id).cast("long").alias("txnId"),
            F.create_map().cast("map<string,string>").alias("internalMetadata"),
        ).alias("metadata"), "valid", "errors",
    )
    return o.select("archive_id", "line_no", F.col("id").alias("handle"), object_json(o).alias("co"), "valid", "errors")


def run_import_archives(spark, data_dir):
    """``handle, archive_id, line_no, outcome`` of importing every archive core record."""
    meta, lines = _archives(spark, data_dir)
    sch = schemas(spark, data_dir)[config.OBJECT_TYPE]
    root = new_work_dir(spark, "import")
    jobs.import_archives(meta, lines, store(spark, data_dir), sch).write.parquet(os.path.join(root, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(root, "outcomes"))
    _commit(spark, data_dir, jobs.import_delta(outcomes), "imported")
    outcomes.where(F.col("outcome") != "created").write.parquet(os.path.join(root, "rejected"))
    return outcomes.select("handle", "archive_id", "line_no", "outcome")


# ------------------------------------------------------- validation

def run_validate_occurrence_objects(spark, data_dir, type_name: str = config.OBJECT_TYPE):
    """``id, valid, errors``: valid objects staged, invalid ones quarantined."""
    sch = schemas(spark, data_dir)[type_name]
    root = new_work_dir(spark, "validated")
    out = jobs.publish_valid(occurrence(spark, data_dir), sch, os.path.join(root, "staged"), os.path.join(root, "quarantine"))
    return out


def run_dataset_publication_report(spark, data_dir):
    """``datasetKey, specimens, invalid`` per dataset."""
    sch = schemas(spark, data_dir)[config.OBJECT_TYPE]
    return jobs.dataset_report(jobs.specimen_validation(occurrence(spark, data_dir), sch))


# ---------------------------------------------------------- streaming

def _stream_of(spark, data_dir, table):
    """The files of a table as a stream. An epoch takes all that wait: each one looks its keys up in the whole
    store and commits every state partition, however few files it reads."""
    from objectloom.streaming.sources import file_stream

    schema = read_table(spark, data_dir, table).schema
    return file_stream(spark, table_path(data_dir, table), schema)


def run_stream_occurrence_publish(spark, data_dir):
    """``id, co, es``: pairs published by the streaming job over the occurrence files."""
    from objectloom.streaming.publish import published, start_publish

    root = new_work_dir(spark, "stream-publish")
    q = start_publish(_stream_of(spark, data_dir, OCCURRENCE), os.path.join(root, "pairs"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return published(spark, os.path.join(root, "pairs"))


def run_stream_publish_lag(spark, data_dir):
    """``delivery, rows_read, objects_published, oldest_unpublished`` of a continuous publish of ``occurrence_feed``."""
    from objectloom.streaming.deliveries import publish_lag, start_delivery_publish

    root = new_work_dir(spark, "deliveries")
    feed = _stream_of(spark, data_dir, "occurrence_feed")
    start_delivery_publish(feed, root, os.path.join(root, "checkpoint")).awaitTermination()
    return publish_lag(spark, root)


def _request_sync(spark, data_dir, with_index):
    from objectloom.streaming.requests import start_request_sync

    root = new_work_dir(spark, "stream-requests")
    base = store(spark, data_dir)
    q = start_request_sync(spark, base, _stream_of(spark, data_dir, "object_requests"), root,
                           os.path.join(root, "checkpoint"), with_index=with_index)
    q.awaitTermination()
    return base, root


def run_stream_object_requests(spark, data_dir):
    """``row_key, handle, value``: the store kept current by the streamed requests."""
    from objectloom.streaming.requests import current_store

    base, root = _request_sync(spark, data_dir, False)
    return current_store(spark, base, root)


def run_stream_index_sync(spark, data_dir):
    """``doc_id, es``: the index kept in step with the streamed requests."""
    from objectloom.streaming.requests import current_index

    _, root = _request_sync(spark, data_dir, True)
    return current_index(spark, root)
