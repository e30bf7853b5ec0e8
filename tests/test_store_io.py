"""Files the jobs write: staged pairs, object tables and bulk index files."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from objectloom.operators.requests import get_objects
from objectloom.plans import runs
from objectloom.sources import staged
from objectloom.sources.bulk import bulk_entries, read_bulk_files, write_bulk_files
from objectloom.sources.catalog import register_table, scan_table
from objectloom.sources.store import read_object_table, write_delta, write_object_table


def objects(spark, n=300):
    rows = [(f"p/{i}", json.dumps({"id": f"p/{i}", "type": "T"})) for i in range(n)]
    return spark.createDataFrame(rows, "id string, co string")


def test_object_table_files_sorted_per_salt(spark, scratch):
    path = os.path.join(scratch, "table")
    write_object_table(objects(spark), path, modulus=3, partitions=5)
    salts = sorted(os.path.basename(d) for d in glob.glob(os.path.join(path, "salt=*")))
    assert salts == ["salt=0", "salt=1", "salt=2"]
    for d in salts:
        keys = []
        for f in sorted(glob.glob(os.path.join(path, d, "*.parquet"))):
            keys += pq.read_table(f, columns=["row_key"]).column(0).to_pylist()
        assert keys == sorted(keys, key=lambda k: k.encode())
        assert all(k.startswith(d[-1] + ":") for k in keys)
    t = read_object_table(spark, path, modulus=3)
    assert t.count() == 300
    with pytest.raises(ValueError):
        read_object_table(spark, path, modulus=16)


def test_lookup_prunes_salts(spark, scratch):
    path = os.path.join(scratch, "table")
    write_object_table(objects(spark), path, modulus=3)
    t = read_object_table(spark, path).select("salt", "row_key", F.col("id").alias("handle"), F.col("co").alias("value"))
    gets = spark.createDataFrame([(1, "p/1"), (2, "nope")], "request_id long, handle string")
    out = get_objects(t, gets, modulus=3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(salt" in plan or "salt IN" in plan or "salt#" in plan
    got = {r.request_id: r.value for r in out.collect()}
    assert json.loads(got[1])["id"] == "p/1" and got[2] is None


def test_staged_round_trip_refuses_existing(spark, scratch):
    pairs = spark.createDataFrame([('{"id":"a"}', '{"id":["a"]}'), ('{"id":"ü"}', '{"id":["ü"]}')], "co string, es string")
    path = os.path.join(scratch, "staged")
    staged.write_staged(pairs.select("es", "co"), path)
    back = sorted(tuple(r) for r in staged.read_staged(spark, path).collect())
    assert back == sorted(tuple(r) for r in pairs.collect())
    with pytest.raises(Exception):
        staged.write_staged(pairs, path)
    assert sorted(tuple(r) for r in staged.read_staged(spark, path).collect()) == back


def test_bulk_files_round_trip(spark, scratch):
    # ids with quotes and backslashes, made up for the test
    docs = spark.createDataFrame([(json.dumps({"id": [h], "/x": ["1"]}),) for h in ['a"b', "c\\d", "e"]], "es string")
    path = os.path.join(scratch, "bulk")
    write_bulk_files(docs.union(docs), path, writers=4, dedupe=True)
    rows = read_bulk_files(spark, path).collect()
    assert len(rows) == 3
    got = {r.doc_id: r.entry for r in rows}
    want = {r.doc_id: r.entry for r in bulk_entries(docs).collect()}
    assert got == want
    action, doc = got['a"b'].split("\n")
    assert json.loads(action) == {"index": {"_id": 'a"b'}}


def test_catalog_scan(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "x")], "recordKey long, v string").write.parquet(path)
    register_table(spark, "case_db", "occ", path)
    assert scan_table(spark, "case_db", "occ").count() == 1
    with pytest.raises(LookupError):
        scan_table(spark, "case_db", "missing")
    with pytest.raises(LookupError):
        scan_table(spark, "no_such_db", "occ")


def test_deltas_merge_newest_version_and_compact(spark, scratch):
    from objectloom.sources.store import compact, merged_store, write_delta

    base = spark.createDataFrame([("0:a", "a", "A"), ("1:b", "b", "B"), ("2:c", "c", "C")], "row_key string, handle string, value string")
    root = os.path.join(scratch, "store")
    schema = "handle string, row_key string, value string, present boolean"
    write_delta(spark.createDataFrame([("a", "0:a", "A1", True), ("d", "1:d", "D", True)], schema), root, 0)
    write_delta(spark.createDataFrame([("a", None, None, False), ("b", "1:b", "B2", True)], schema), root, 1)
    # rerunning a version replaces it rather than adding to it
    write_delta(spark.createDataFrame([("a", None, None, False), ("b", "1:b", "B2", True)], schema), root, 1)
    got = {r.handle: r.value for r in merged_store(spark, base, root).collect()}
    assert got == {"b": "B2", "c": "C", "d": "D"}
    assert {r.handle: r.value for r in merged_store(spark, base, root, upto=0).collect()} == {"a": "A1", "b": "B", "c": "C", "d": "D"}
    snap = compact(spark, base, root, os.path.join(scratch, "base2"))
    assert {r.handle: r.value for r in snap.collect()} == got


def test_list_objects_of_an_object_table(spark, scratch):
    from objectloom.sources.store import list_objects

    path = os.path.join(scratch, "table")
    write_object_table(objects(spark, 20), path, modulus=4)
    got = list_objects(read_object_table(spark, path), value_col="co").collect()
    assert sorted(r.handle for r in got) == sorted(f"p/{i}" for i in range(20))
    assert {r.type for r in got} == {"T"}


def test_catalog_scan_keeps_current_database(spark, scratch):
    path = os.path.join(scratch, "t2")
    spark.createDataFrame([(1, "x")], "recordKey long, v string").write.parquet(path)
    register_table(spark, "case_db2", "occ", path)
    before = spark.catalog.currentDatabase()
    df = scan_table(spark, "case_db2", "occ")
    assert spark.catalog.currentDatabase() == before
    assert df.count() == 1


def test_one_row_per_key(spark):
    from objectloom.operators.joins import one_row_per_key

    df = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "3"), ("b", "3"), ("c", None)], "k string, v string")
    got = sorted((tuple(r) for r in one_row_per_key(df, "k", "v").collect()), key=repr)
    assert got == sorted([("a", "1"), ("b", "3"), ("c", None)], key=repr)


def test_literal_lookup_prunes_to_keys(spark, scratch):
    from objectloom.operators.requests import get_objects_by_ids

    path = os.path.join(scratch, "table")
    write_object_table(objects(spark), path, modulus=8)
    t = read_object_table(spark, path).select("salt", "row_key", F.col("id").alias("handle"), F.col("co").alias("value"))
    out = get_objects_by_ids(t, ["p/7", "p/70", "nope"], modulus=8)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "salt" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "In(row_key" in plan
    got = {r.handle: r.value for r in out.collect()}
    assert json.loads(got["p/7"])["id"] == "p/7" and json.loads(got["p/70"])["id"] == "p/70" and got["nope"] is None


def test_dedupe_fallbacks_when_repeats_are_many(spark):
    from objectloom.operators.joins import one_row_per_key
    from objectloom.operators.records import distinct_rows_by_key

    df = spark.createDataFrame([(i % 3, f"v{i % 3}") for i in range(30)] + [(9, "x")], "k long, v string")
    want = [(0, "v0"), (1, "v1"), (2, "v2"), (9, "x")]
    assert sorted(tuple(r) for r in distinct_rows_by_key(df, "k").collect()) == want
    assert sorted(tuple(r) for r in distinct_rows_by_key(df, "k", max_repeated=1).collect()) == want
    assert sorted(tuple(r) for r in one_row_per_key(df, "k", "v", max_repeated=1).collect()) == [(0, "v0"), (1, "v1"), (2, "v2"), (9, "x")]


def test_table_load_keeps_one_object_per_id(spark, scratch):
    from objectloom.plans.jobs import load_table
    from objectloom.sources import staged as staged_io

    pairs = [(json.dumps({"id": f"p/{i % 40}", "n": i // 40}), "{}") for i in range(100)]
    staged_io.write_staged(spark.createDataFrame(pairs, "co string, es string"), os.path.join(scratch, "staged"))
    load_table(spark, os.path.join(scratch, "staged"), os.path.join(scratch, "table"), modulus=4)
    got = read_object_table(spark, os.path.join(scratch, "table"), 4).collect()
    assert {r.id: json.loads(r.co)["n"] for r in got} == {f"p/{i}": 2 if i < 20 else 1 for i in range(40)}
    assert len(got) == 40


def test_changes_are_published_from_the_last_watermark(spark, scratch, sf0001):
    from objectloom.plans import jobs
    from objectloom.sources.store import committed_store, last_commit
    from objectloom.sources.tables import read_table, table_path

    source, base, root = read_table(spark, sf0001, "occurrence"), table_path(sf0001, "stored_cells"), os.path.join(scratch, "store")
    cut = F.lit("1970-07-01T00:00:00Z").cast("timestamp")
    early = source.where(F.col("lastInterpreted") <= cut)
    mark = jobs.publish_changes(spark, early, base, root)
    first = {r.handle: r.value for r in committed_store(spark, root).collect()}
    jobs.publish_changes(spark, source, base, root)
    delta = spark.read.parquet(os.path.join(root, "deltas", "version=1"))
    newer = source.where((F.col("lastInterpreted") > F.lit(mark).cast("timestamp")) & (F.col("basisOfRecord") == "PRESERVED_SPECIMEN"))
    assert delta.count() == newer.select("recordKey").distinct().count() > 0
    second = {r.handle: r.value for r in committed_store(spark, root).collect()}
    assert second == first | {r.handle: r.value for r in delta.collect()}
    last = last_commit(spark, root)
    assert (last["version"], last["base"]) == (1, base) and last["watermark"] > mark
    assert jobs.publish_changes(spark, source, base, root) == last["watermark"]
    assert spark.read.parquet(os.path.join(root, "deltas", "version=2")).count() == 0


def test_texts_are_written_compressed(spark, scratch):
    objs = objects(spark)
    files = {name: os.path.join(scratch, name) for name in ("staged", "bulk", "table", "store")}
    staged.write_staged(objs.select("co", F.col("co").alias("es")), files["staged"])
    write_bulk_files(objs.select(F.col("id").alias("doc_id"), F.col("co").alias("es")), files["bulk"], writers=2)
    write_object_table(objs, files["table"])
    delta = objs.select(F.col("id").alias("handle"), F.col("id").alias("row_key"), F.col("co").alias("value"), F.lit(True).alias("present"))
    write_delta(delta, files["store"], 0)
    for path in glob.glob(os.path.join(files["staged"], "*.avro")):
        with open(path, "rb") as f:
            assert b"zstandard" in f.read(500)
    assert len(glob.glob(os.path.join(files["bulk"], "*.txt.gz"))) == 2
    for pattern in ("table/salt=*/*.parquet", "store/deltas/version=0/*.parquet"):
        written = glob.glob(os.path.join(scratch, pattern))
        assert written and all(path.endswith(".zstd.parquet") for path in written)


@pytest.mark.parametrize("run", [runs.run_index_staged_documents, runs.run_write_index_bulk_files])
def test_staged_documents_reach_their_writers_without_a_shuffle(spark, scratch, monkeypatch, run):
    """Documents that were staged in one file stay together."""
    docs = spark.range(0, 640, 1, 160).select(F.lit("{}").alias("co"), F.format_string('{"id":["%d"]}', "id").alias("es"))
    staged.write_staged(docs, os.path.join(scratch, "staged"))
    monkeypatch.setattr(runs, "staged_path", lambda *_: os.path.join(scratch, "staged"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = run(spark, scratch).select("doc_id", F.input_file_name().alias("file")).collect()
    assert sorted(int(r.doc_id) for r in found) == list(range(640))
    assert len({r.file for r in found}) == 80
    assert len({(int(r.doc_id) // 4, r.file) for r in found}) == 160
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
