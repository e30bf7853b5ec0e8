"""Stores compared with each other and with their source, against plain-Python models."""

import json
import os

from pyspark.sql import functions as F

from objectloom import config
from objectloom.operators.compare import snapshot_diff, source_changes
from objectloom.plans import jobs, runs
from objectloom.sources.store import committed_store, move_to_modulus, read_object_table, store_from_cells
from objectloom.sources.tables import read_table

STORE = "handle string, value string"


def _parsed(text):
    try:
        return "json", json.loads(text)
    except ValueError:
        return "text", text


def test_diff_matches_model(spark, sf001):
    sides = [{r.handle: r.value for r in store_from_cells(read_table(spark, sf001, t)).collect()}
             for t in ("stored_cells", "stored_cells_next")]
    old, new = sides
    expected = {}
    for h in old.keys() | new.keys():
        if h not in old or h not in new:
            expected[h] = ("removed" if h in old else "added", old.get(h), new.get(h))
        elif _parsed(old[h]) != _parsed(new[h]):
            expected[h] = ("changed", old[h], new[h])
    got = {r.handle: (r.change, r.old_value, r.new_value) for r in runs.run_store_snapshot_diff(spark, sf001).collect()}
    assert got == expected


def test_spelling_is_no_change(spark):
    old = spark.createDataFrame([("a", '{"x":1,"y":"A"}'), ("b", "[1,2]"), ("c", '{"x":'), ("d", '{"x":1}'), ("e", "{}")], STORE)
    new = spark.createDataFrame(
        [("a", '{ "y":"\\u0041", "x":1 }'), ("b", "[2,1]"), ("c", '{"x":'), ("d", '{"x":1} more'), ("E", "{}")], STORE)
    got = {r.handle: r.change for r in snapshot_diff(old, new).collect()}
    assert got == {"b": "changed", "d": "changed", "e": "removed", "E": "added"}


def test_store_follows_source(spark, sf0001, scratch):
    source = read_table(spark, sf0001, "occurrence")
    fresh = {r.id: r.co for r in runs.run_encode_objects(spark, sf0001).collect()}
    handles = sorted(fresh)
    prefix = handles[0].rsplit("/", 1)[0]
    respelt = json.loads(fresh[handles[0]])
    respelt["metadata"] = {}
    respelt = json.dumps(dict(reversed(respelt.items())))
    rows = [(handles[0], respelt), (handles[1], "{broken"), (handles[2], '{"type":"Occurrence","content":{}}'),
            (prefix + "/gone", "{}"), ("test/other", "{}")]
    base = spark.createDataFrame([("0:" + h, h, v) for h, v in rows], "row_key string, " + STORE)
    dump, root = os.path.join(scratch, "dump"), os.path.join(scratch, "synced")
    base.select("row_key", "value").write.parquet(dump)
    changes = {r.handle: (r.action, r.value) for r in jobs.sync_with_source(spark, dump, source, root).collect()}
    assert changes[handles[0]] == ("unchanged", respelt)
    assert changes[handles[1]] == ("replaced", fresh[handles[1]])
    assert changes[handles[2]] == ("replaced", fresh[handles[2]])
    assert changes[prefix + "/gone"] == ("deleted", None)
    assert "test/other" not in changes
    assert {h for h, (a, _) in changes.items() if a == "created"} == set(handles[3:])

    after = committed_store(spark, root)
    assert {r.handle for r in after.collect()} == set(handles) | {"test/other"}
    assert {r.action for r in source_changes(after, source).select("action").distinct().collect()} == {"unchanged"}
    documents = runs.read_bulk_files(spark, os.path.join(root, "index", "version=0"))
    assert {r.doc_id for r in documents.collect()} == set(handles[1:])
    assert [r.value for r in spark.read.text(os.path.join(root, "index-deletes", "version=0")).collect()] == [
        json.dumps({"delete": {"_id": prefix + "/gone"}}, separators=(",", ":"))]


def test_later_syncs_go_on_from_the_last_one(spark, sf0001, scratch):
    """A run without changes keeps the store, and so does one after specimens were withdrawn."""
    source = read_table(spark, sf0001, "occurrence")
    fewer = source.where("recordKey % 3 > 0")
    dump = os.path.join(sf0001, "stored_cells.parquet")
    others = store_from_cells(spark.read.parquet(dump)).where(~F.col("handle").startswith(config.HANDLE_PREFIX + "/")).count()
    for rows, actions in ((source, None), (source, {"unchanged"}), (fewer, {"unchanged", "deleted"}), (source, {"unchanged", "created"})):
        changes = jobs.sync_with_source(spark, dump, rows, scratch)
        assert actions is None or {r.action for r in changes.select("action").distinct().collect()} == actions
        specimens = rows.where("basisOfRecord = 'PRESERVED_SPECIMEN'").select("recordKey").distinct().count()
        assert committed_store(spark, scratch).count() == specimens + others


def test_table_moves_to_more_salts(spark, scratch):
    keys = ["1:test/1", "7:test/1", "test/2", "01:a:b ", "2:É/x"]
    cells = spark.createDataFrame([(k, "{" + k) for k in keys], "row_key string, value string")
    target = os.path.join(scratch, "sixteen")
    move_to_modulus(cells, target, 16)
    moved = spark.read.parquet(target)
    rows = {r.old_key: r for r in moved.collect()}
    assert set(rows) == set(keys) and all(rows[k].co == "{" + k for k in keys)
    assert rows["1:test/1"].row_key == rows["7:test/1"].row_key == "04:test/1"
    assert rows["01:a:b "].id == "a:b " and rows["test/2"].id == "test/2"
    assert read_object_table(spark, target, 16, True).count() == len(keys)

    again, direct = os.path.join(scratch, "again"), os.path.join(scratch, "direct")
    move_to_modulus(moved.select("row_key", F.col("co").alias("value")), again, 5)
    move_to_modulus(cells, direct, 5)
    found = [sorted(r.row_key for r in read_object_table(spark, p).collect()) for p in (again, direct)]
    assert found[0] == found[1]
