"""The publishing jobs.

1. ``generate``: source rows to staged pairs ``(co, es)``, written once.
2. ``load_index`` and ``load_table``: both stores loaded from the same
   staged pairs, so they agree on ids, times and transaction ids. Either can
   rerun alone; a rerun replaces what it wrote.
3. ``import_archives``: archive core records created as store objects.

Generation is one narrow stage after the de-duplicating aggregation: the
object JSON and the index document come from the same row, with no join.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.hashing import salt_of
from objectloom.functions.keys import padded_row_key
from objectloom.operators.compare import source_changes
from objectloom.operators.index import document_of, documents_of_store
from objectloom.operators.objects import LoadStamp, build_objects, content_json, decoded_columns, object_json, with_parsed
from objectloom.operators.records import check_source_columns
from objectloom.operators.joins import store_rows_for
from objectloom.operators.validate import ObjectSchema, struct_content_errors, with_validity
from objectloom.session import saved
from objectloom.sources import staged as staged_io
from objectloom.sources.archive_files import read_archive_files
from objectloom.sources.bulk import read_bulk_files, write_bulk_deletes, write_bulk_files, write_index
from objectloom.sources.catalog import scan_table
from objectloom.sources.store import base_store, commit_delta, committed_store, last_commit, read_object_table, write_object_table
from objectloom.sources.archive import archive_objects, core_records


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def generate_pairs(
    source: DataFrame,
    stamp: LoadStamp = LoadStamp(),
    prefix: str = config.HANDLE_PREFIX,
    object_type: str = config.OBJECT_TYPE,
    version: str = config.INDEX_VERSION,
    handle_field: str | None = None,
) -> DataFrame:
    """``id, co, es`` for every distinct specimen of ``source``.

    The index document is stamped as indexed at the load's own time, so a
    rerun of the loads from the staged pairs changes nothing.
    """
    check_source_columns(source)
    objects = build_objects(source, prefix, object_type, stamp, handle_field)
    return objects.select(
        F.col("id"),
        object_json(objects).alias("co"),
        document_of(objects, stamp.time_ms, version).alias("es"),
    )


def generate(spark: SparkSession, database: str, table: str, staged_path: str, fmt: str = "avro",
             stamp: LoadStamp = LoadStamp(), **kw) -> str:
    """Read ``database.table``, generate pairs and write them once to
    ``staged_path``; fails if the folder already exists."""
    if path_exists(spark, staged_path):
        raise FileExistsError(f"staged pairs already exist at {staged_path}")
    source = scan_table(spark, database, table)
    staged_io.write_staged(generate_pairs(source, stamp, **kw), staged_path, fmt)
    return staged_path


def load_index(spark: SparkSession, staged_path: str, index_target: str, fmt: str = "avro",
               writers: int = config.INDEX_WRITERS, index_format: str = "bulk",
               options: dict[str, str] | None = None) -> None:
    """Write every staged document to the index under its own id, spread
    over ``writers`` partitions. Only the ``es`` column is read."""
    docs = staged_io.read_staged(spark, staged_path, fmt, columns=("es",))
    write_index(docs, index_target, index_format, options, writers, mode="overwrite", from_files=True)


def load_table(spark: SparkSession, staged_path: str, table_path: str, fmt: str = "avro",
               modulus: int = config.DEFAULT_MODULUS, pad: bool = True) -> None:
    """Write the salted object table from the staged objects. Only ``co`` is
    read; one object is kept per id."""
    co = staged_io.read_staged(spark, staged_path, fmt, columns=("co",))
    keyed = co.select(F.get_json_object(F.col("co"), "$.id").alias("id"), F.col("co"))
    write_object_table(keyed, table_path, modulus, pad, once=True)


def load_staged(spark: SparkSession, staged_path: str, index_target: str | None, table_path: str | None,
                modulus: int = config.DEFAULT_MODULUS, fmt: str = "avro") -> None:
    """Load the index and the object table from the same staged pairs.

    Pass ``None`` for either target to run only the other half, for example
    to rerun one load after a stop; each half replaces what it wrote before.
    """
    if index_target:
        load_index(spark, staged_path, index_target, fmt)
    if table_path:
        load_table(spark, staged_path, table_path, fmt, modulus)


def bulk_load(spark: SparkSession, database: str, table: str, staged_path: str, index_target: str,
              table_path: str, modulus: int = config.DEFAULT_MODULUS, fmt: str = "avro",
              stamp: LoadStamp = LoadStamp()) -> None:
    """Stage once (reusing staged pairs a stopped run left), then load the
    index and the object table from them."""
    if not path_exists(spark, staged_path):
        generate(spark, database, table, staged_path, fmt, stamp)
    load_staged(spark, staged_path, index_target, table_path, modulus, fmt)


def load_report(spark: SparkSession, index_target: str, table_path: str, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """``id, row_key, in_index, in_table, same_stamp`` from what the two
    stores hold after a load."""
    docs = read_bulk_files(spark, index_target).select(
        F.col("doc_id").alias("id"),
        F.get_json_object(F.substring_index(F.col("entry"), "\n", -1), "$['metadata/modifiedOn'][0]").cast("long").alias("doc_modified"),
    )
    table = read_object_table(spark, table_path, modulus).select(
        "id", "row_key", F.get_json_object(F.col("co"), "$.metadata.modifiedOn").cast("long").alias("obj_modified")
    )
    j = docs.join(table, "id", "full_outer")
    return j.select(
        "id",
        F.coalesce(F.col("row_key"), padded_row_key(F.col("id"), modulus)).alias("row_key"),
        F.col("doc_modified").isNotNull().alias("in_index"),
        F.col("obj_modified").isNotNull().alias("in_table"),
        F.coalesce(F.col("doc_modified") == F.col("obj_modified"), F.lit(False)).alias("same_stamp"),
    )


def specimen_validation(source: DataFrame, schema: ObjectSchema) -> DataFrame:
    """``recordKey, id, datasetKey, valid, errors`` of every specimen object."""
    objects = build_objects(source)
    content_type = objects.schema["content"].dataType
    checked = with_validity(objects, struct_content_errors(F.col("content"), content_type, schema))
    return checked.select(
        "recordKey", "id", F.col("content").getField("datasetKey").alias("datasetKey"), "valid", "errors", "content",
        "type", "metadata",
    )


def publish_valid(source: DataFrame, schema: ObjectSchema, staged_path: str, quarantine_path: str,
                  fmt: str = "avro", stamp: LoadStamp = LoadStamp()) -> DataFrame:
    """Stage the valid specimen objects and set invalid ones apart, with
    their errors, in ``quarantine_path``. Returns the validation result read
    back from both folders.

    The source is read once for each folder: checking a row again costs less
    than keeping the content of every specimen until both are written.
    """
    checked = specimen_validation(source, schema)
    valid = checked.where(F.col("valid"))
    pairs = valid.select(object_json(valid).alias("co"), document_of(valid, stamp.time_ms).alias("es"))
    staged_io.write_staged(pairs, staged_path, fmt)
    bad = checked.where(~F.col("valid")).select("id", "errors", content_json(F.col("content")).alias("content"))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    spark = source.sparkSession
    ok = staged_io.read_staged(spark, staged_path, fmt, ("co",)).select(
        F.get_json_object("co", "$.id").alias("id"), F.lit(True).alias("valid"), F.array().cast("array<string>").alias("errors")
    )
    quarantined = spark.read.parquet(quarantine_path).select("id", F.lit(False).alias("valid"), "errors")
    return ok.unionByName(quarantined)


def dataset_report(validation: DataFrame) -> DataFrame:
    """``datasetKey, specimens, invalid`` per dataset with specimens; plain
    map-side combined counts, so a dataset holding a large share of the
    rows is summed in parts before the shuffle."""
    return validation.groupBy("datasetKey").agg(
        F.count(F.lit(1)).alias("specimens"),
        F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("invalid"),
    )


def reload_delta(source: DataFrame, modulus: int = config.DEFAULT_MODULUS,
                 stamp: LoadStamp = LoadStamp()) -> DataFrame:
    """Store delta that loads every specimen's freshly generated object,
    with no existence check. Specimens are distinct, so no object moves."""
    objects = build_objects(source, stamp=stamp)
    return objects.select(
        F.col("id").alias("handle"), padded_row_key(F.col("id"), modulus).alias("row_key"),
        object_json(objects).alias("value"), F.lit(True).alias("present"),
    )


def changed_since(source: DataFrame, since) -> DataFrame:
    """Source rows re-interpreted after ``since`` (pushed to the scan)."""
    return source.where(F.col("lastInterpreted") > F.lit(since).cast("timestamp"))


def publish_changes(spark: SparkSession, source: DataFrame, base: str, root: str, since: str | None = None,
                    modulus: int = config.DEFAULT_MODULUS, stamp: LoadStamp = LoadStamp()) -> str | None:
    """Merge the specimens interpreted after ``since`` into the store below ``root``.

    Without ``since`` the run goes on from the watermark that the last one
    recorded; the first takes every specimen. ``base`` is the dump or object
    table that a new store starts from. Returns the new watermark, the latest
    interpretation seen, which is recorded together with the changes. It is
    read before them, so a row that arrives meanwhile is published again
    rather than missed.
    """
    last = last_commit(spark, root) or {"version": -1, "base": base}
    since = since or last.get("watermark")
    changed = changed_since(source, since) if since else source
    micros = changed.agg(F.unix_micros(F.max("lastInterpreted"))).first()[0]
    if micros is not None:
        since = (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)).isoformat()
    commit_delta(reload_delta(changed, modulus, stamp), root, last["version"] + 1, last["base"], watermark=since)
    return since


def reconcile(store: DataFrame, source: DataFrame, prefix: str = config.HANDLE_PREFIX) -> DataFrame:
    """``handle, recordKey, status``: missing, orphan, stale or current.

    A full outer join of the specimens with the stored handles under the
    prefix; both sides are keyed by handle, so each is shuffled once.
    """
    specimens = (
        source.where(F.col("basisOfRecord") == config.SPECIMEN_BASIS)
        .groupBy("recordKey").agg(F.max("lastInterpreted").alias("li"))
        .select(F.concat(F.lit(prefix + "/"), F.col("recordKey").cast("string")).alias("handle"), "li")
    )
    parsed = decoded_columns()
    stored = with_parsed(store.where(F.col("handle").startswith(prefix + "/")), "value").select(
        "handle", F.lit(True).alias("stored"), parsed["parsed"].alias("parsed"), parsed["modified_on"].alias("mod")
    )
    j = specimens.join(stored, "handle", "full_outer")
    li_ms = F.unix_millis(F.col("li"))
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("li").isNull(), "orphan")
        .when(~F.col("parsed") | F.col("mod").isNull() | (li_ms > F.col("mod")), "stale")
        .otherwise("current")
    )
    record_key = F.col("handle").substr(len(prefix) + 2, 1 << 20).try_cast("bigint")
    return j.select("handle", record_key.alias("recordKey"), status.alias("status"))


def sync_with_source(spark: SparkSession, base: str, source: DataFrame, root: str,
                     modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """Bring store and index in line with the source (see ``source_changes``).

    ``base`` is the dump or object table that a new store starts from; later
    runs go on from the store that the last one committed below ``root`` (see
    ``committed_store``). Each run adds a version: the changes, bulk files with
    the documents of created and replaced objects, a delete line for each
    document that goes, and last the store delta with its record. A run that was
    stopped before the record is done again by the next one. Returns the changes
    read back; without changes of the source every object is unchanged.
    """
    last = last_commit(spark, root) or {"version": -1, "base": base}
    version = last["version"] + 1
    store = committed_store(spark, root) if version else base_store(spark, base)
    changed, index, deletes = (os.path.join(root, part, f"version={version}") for part in ("changes", "index", "index-deletes"))
    source_changes(store, source).write.mode("overwrite").parquet(changed, compression="zstd")
    changes = spark.read.parquet(changed)
    written = F.col("action").isin("created", "replaced")
    write_bulk_files(documents_of_store(changes.where(written)), index, mode="overwrite")
    write_bulk_deletes(changes.where(F.col("action") == "deleted"), deletes, "handle", mode="overwrite")
    delta = changes.where(F.col("action") != "unchanged").select(
        "handle", padded_row_key(F.col("handle"), modulus).alias("row_key"), "value", written.alias("present")
    )
    commit_delta(delta, root, version, last["base"])
    return changes


def import_archives(meta: DataFrame, lines: DataFrame, store: DataFrame, schema: ObjectSchema,
                    object_type: str = config.OBJECT_TYPE, stamp: LoadStamp = LoadStamp(),
                    modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """Create one object per archive core record.

    Records apply in order of archive arrival, archive id and line; the
    first valid record of a handle absent from the store is created, later
    ones and those of stored handles are conflicts, and records failing the
    type's schema are invalid (kept, never stored). Returns ``handle,
    archive_id, line_no, outcome, errors, value`` for every record, where
    ``value`` is the stored JSON of a created object (see ``import_delta``).
    """
    objs = archive_objects(core_records(meta, lines))
    content_type = objs.schema["content"].dataType
    objs = with_validity(objs, struct_content_errors(F.col("content"), content_type, schema))
    # Written once, as several steps below read them: lines are split only here.
    objs = saved(objs, "archive-objects")
    # Records are matched by handle and place together, so those of a handle
    # that many archives name stay spread over many tasks.
    objs = objs.withColumn("_place", F.struct("received_at", "archive_id", "line_no"))
    first = objs.where(F.col("valid")).groupBy("handle").agg(F.min("_place").alias("_place"))
    new = first.join(store_rows_for(store.select("handle"), objs), "handle", "left_anti")
    r = objs.join(new.withColumn("_new", F.lit(True)), ["handle", "_place"], "left")
    outcome = F.when(~F.col("valid"), "invalid").when(F.col("_new"), "created").otherwise("conflict")
    r = r.withColumn("outcome", outcome)
    obj = r.select(
        "*",
        F.col("handle").alias("id"), F.lit(object_type).alias("type"),
        F.struct(
            F.lit(stamp.user).alias("createdBy"), F.lit(stamp.time_ms).cast("long").alias("createdOn"),
            F.lit(stamp.user).alias("modifiedBy"), F.lit(stamp.time_ms).cast("long").alias("modifiedOn"),
            F.lit(stamp.txn_id).cast("long").alias("txnId"),
            F.create_map().cast("map<string,string>").alias("internalMetadata"),
        ).alias("metadata"),
    )
    value = F.when(F.col("outcome") == "created", object_json(obj))
    return obj.select("handle", "archive_id", "line_no", "outcome", "errors", value.alias("value"))


def import_delta(outcomes: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """Store delta adding the objects an import created."""
    created = outcomes.where(F.col("outcome") == "created")
    return created.select(
        "handle", padded_row_key(F.col("handle"), modulus).alias("row_key"), "value", F.lit(True).alias("present")
    )


def salt_balance(store: DataFrame) -> DataFrame:
    """``salt, type, objects, share`` of a store.

    The share divides by the table's row count, which a second scan reads
    without any column.
    """
    from objectloom.functions.keys import key_salt

    typed = store.select(
        key_salt(F.col("row_key")).alias("salt"),
        F.try_variant_get(F.try_parse_json(F.col("value")), "$.type", "string").alias("type"),
    )
    counts = typed.groupBy("salt", "type").agg(F.count(F.lit(1)).alias("objects"))
    total = store.agg(F.count(F.lit(1))).scalar()
    return counts.select("salt", "type", "objects", (F.col("objects") / total).alias("share"))


def approx_distinct_handles(source: DataFrame, modulus: int = config.DEFAULT_MODULUS,
                            prefix: str = config.HANDLE_PREFIX, rsd: float = 0.01) -> DataFrame:
    """``salt, distinct_estimate``: HyperLogLog++ sketches merged per salt;
    repeated rows hash to the same register and never inflate the count."""
    h = source.where(F.col("basisOfRecord") == config.SPECIMEN_BASIS).select(
        F.concat(F.lit(prefix + "/"), F.col("recordKey").cast("string")).alias("handle")
    )
    return h.groupBy(salt_of(F.col("handle"), modulus).alias("salt")).agg(
        F.approx_count_distinct("handle", rsd).alias("distinct_estimate")
    )


# Per-dataset publication counts as SQL, an independent check of
# ``dataset_report`` for the Occurrence type (required name of at most 512
# characters).
DATASET_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (recordKey) recordKey, datasetKey, scientificName
           FROM occurrence WHERE basisOfRecord = 'PRESERVED_SPECIMEN')
SELECT datasetKey, count(*) AS specimens,
       sum(CASE WHEN scientificName IS NULL OR length(scientificName) > 512 THEN 1 ELSE 0 END) AS invalid
FROM s GROUP BY datasetKey
"""

# Store and source compared as SQL, an independent check of ``reconcile``.
RECONCILE_SQL = """
WITH spec AS (SELECT '20.5000.123.TEST/' || CAST(recordKey AS VARCHAR) AS handle, max(lastInterpreted) AS li
              FROM occurrence WHERE basisOfRecord = 'PRESERVED_SPECIMEN' GROUP BY recordKey),
st AS (SELECT substr(row_key, strpos(row_key, ':') + 1) AS handle,
              CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{')
                   THEN TRY_CAST(json_extract_string(value, '$.metadata.modifiedOn') AS BIGINT) END AS mod,
              json_valid(value) AND starts_with(ltrim(value), '{') AS parsed
       FROM stored_cells WHERE starts_with(substr(row_key, strpos(row_key, ':') + 1), '20.5000.123.TEST/'))
SELECT coalesce(spec.handle, st.handle) AS handle,
       TRY_CAST(substr(coalesce(spec.handle, st.handle), 18) AS BIGINT) AS recordKey,
       CASE WHEN st.handle IS NULL THEN 'missing'
            WHEN spec.handle IS NULL THEN 'orphan'
            WHEN NOT st.parsed OR st.mod IS NULL OR epoch_ms(spec.li) > st.mod THEN 'stale'
            ELSE 'current' END AS status
FROM spec FULL OUTER JOIN st ON spec.handle = st.handle
"""


def import_archive_files(spark: SparkSession, paths, base: str, root: str, schema: ObjectSchema,
                         object_type: str = config.OBJECT_TYPE, stamp: LoadStamp = LoadStamp(),
                         modulus: int = config.DEFAULT_MODULUS, archive_id: Column | None = None) -> DataFrame:
    """Import zipped Darwin Core archives into the store below ``root``, and say what became of each file.

    Every file at ``paths`` is tried, whatever its name. Archives are imported in
    order of their id (see ``list_archives``), not of the files' times, which
    only tell when they were copied. ``base`` is the dump or object table that a
    new store starts from; later runs go on from the last committed version, so
    importing the same files again creates nothing. Each run keeps its outcomes,
    rejected records and their reasons included, in ``<root>/imports/version=<n>``.

    Returns ``file_name, status, records, created, conflicts, invalid``. A file
    that cannot be used has the status ``unusable`` and no records.
    """
    meta, lines = read_archive_files(spark, paths, archive_id)
    last = last_commit(spark, root) or {"version": -1, "base": base}
    version = last["version"] + 1
    store = committed_store(spark, root) if version else base_store(spark, base)
    path = os.path.join(root, "imports", f"version={version}")
    undated = meta.withColumn("received_at", F.lit(None).cast("timestamp"))
    import_archives(undated, lines, store, schema, object_type, stamp, modulus).write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    commit_delta(import_delta(outcomes, modulus), root, version, last["base"])

    def count(outcome: str) -> Column:
        return F.count_if(F.col("outcome") == outcome)

    counts = outcomes.groupBy("archive_id").agg(
        F.count("*").alias("records"), count("created").alias("created"), count("conflict").alias("conflicts"),
        count("invalid").alias("invalid"),
    )
    # An unusable file may have the id of another one.
    files = meta.select(F.col("archive_name").alias("file_name"), F.when(F.col("error").isNull(), F.col("archive_id")).alias("archive_id"))
    status = F.when(F.col("archive_id").isNull(), "unusable").otherwise("imported")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "created", "conflicts", "invalid")]
    return files.join(counts, "archive_id", "left").select("file_name", status.alias("status"), *numbers)
