"""Streaming jobs stopped and restarted over inputs split into several files."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQueryListener

from objectloom.operators import requests as rq
from objectloom.plans import runs
from objectloom.plans.jobs import generate_pairs
from objectloom.sources.store import store_from_cells
from objectloom.sources.tables import read_table
from objectloom.streaming.publish import published, start_publish
from objectloom.operators.index import documents_of_store
from objectloom.streaming.requests import current_index, current_store, start_request_sync
from objectloom.streaming.sources import file_stream


def split_into(src, folder, name, parts, order=None):
    """Write the rows of parquet file ``src`` as ``parts`` files in ``folder``."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_publish_restart_exactly_once(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    split_into(os.path.join(sf001, "occurrence.parquet"), inbox, "occurrence", 4)
    schema = read_table(spark, sf001, "occurrence").schema
    out, ck = os.path.join(scratch, "pairs"), os.path.join(scratch, "ck")
    # first run sees two files, then stops
    first = file_stream(spark, inbox, schema, "occurrence-00[01].parquet", max_files_per_trigger=1)
    start_publish(first, out, ck).awaitTermination()
    stream = file_stream(spark, inbox, schema, "occurrence-*.parquet", max_files_per_trigger=1)
    start_publish(stream, out, ck).awaitTermination()
    start_publish(stream, out, ck).awaitTermination()
    got = published(spark, out)
    want = generate_pairs(read_table(spark, sf001, "occurrence"))
    assert got.count() == got.select("id").distinct().count()
    g = {r.id: (json.loads(r.co), json.loads(r.es)) for r in got.collect()}
    w = {r.id: (json.loads(r.co), json.loads(r.es)) for r in want.collect()}
    assert set(g) == set(w)
    for k in w:
        assert g[k][0] == w[k][0]
        assert sorted(g[k][1].pop("internal.all")) == sorted(w[k][1].pop("internal.all"))
        assert g[k][1] == w[k][1]


@pytest.mark.parametrize("with_index", [False, True])
def test_request_stream_late_rows(spark, sf001, scratch, with_index):
    inbox = os.path.join(scratch, "requests")
    # files hold requests in request_id order, so seq order is broken across files
    split_into(os.path.join(sf001, "object_requests.parquet"), inbox, "req", 5, order=[("request_id", "descending")])
    schema = read_table(spark, sf001, "object_requests").schema
    base = store_from_cells(read_table(spark, sf001, "stored_cells"))
    root, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    part = file_stream(spark, inbox, schema, "req-00[0-2].parquet", max_files_per_trigger=1)
    start_request_sync(spark, base, part, root, ck, with_index=with_index).awaitTermination()
    full = file_stream(spark, inbox, schema, "req-*.parquet", max_files_per_trigger=2)
    start_request_sync(spark, base, full, root, ck, with_index=with_index).awaitTermination()
    batch = rq.final_store(base, rq.sequence_requests(base.select("handle"), read_table(spark, sf001, "object_requests")))
    want = {r.handle: r.value for r in batch.collect()}
    got = {r.handle: r.value for r in current_store(spark, base, root).collect()}
    assert got == want
    if with_index:
        idx = {r.doc_id: r.es for r in current_index(spark, root).collect()}
        expected = {r.doc_id: r.es for r in documents_of_store(batch).collect()}
        assert set(idx) == set(expected)
        assert all(json.loads(idx[k]) == json.loads(expected[k]) for k in expected)


def test_late_requests_change_what_earlier_ones_did(spark, scratch):
    """Made-up requests; each list is one delivery. A late delete makes way for a create that was a conflict."""
    deliveries = [
        [("a", "create", 5, "a5"), ("a", "create", 9, "a9"), ("b", "update", 4, "b4"), ("c", "create", 8, "c8"), ("d", "delete", 2, None)],
        [("a", "delete", 7, None), ("b", "update", 3, "b3"), ("c", "create", 1, "c1"), ("c", "update", 6, "c6"), ("d", "create", 1, "d1")],
        [("a", "create", 9, "a9"), ("b", "delete", 5, None), ("c", "update", 9, "c9"), ("d", "update", 3, "d3"), ("e", "get", 1, None)],
    ]
    base = spark.createDataFrame([("0:b", "b", "b0"), ("0:d", "d", "d0"), ("0:e", "e", "e0")], "row_key string, handle string, value string")
    schema = spark.createDataFrame([], "handle string, op string, seq long, object_json string").schema
    held = []
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        start_request_sync(spark, base, file_stream(spark, f"{scratch}/inbox", schema), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        held.append({r.handle: r.value for r in current_store(spark, base, f"{scratch}/out").collect()})
    assert held == [
        {"a": "a5", "b": "b4", "c": "c8", "e": "e0"},
        {"a": "a9", "b": "b4", "c": "c6", "e": "e0"},
        {"a": "a9", "c": "c9", "e": "e0"},
    ]


def test_streams_read_every_file_of_a_table(spark, sf0001, scratch):
    """A table kept as a folder of files gives what the single file gives."""
    for name in ("stored_cells", "object_requests", "object_types", "occurrence"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.repartition(3) if name in ("object_requests", "occurrence") else table.coalesce(1)).write.parquet(f"{scratch}/{name}.parquet")
    for run in (runs.run_stream_object_requests, runs.run_stream_index_sync, runs.run_stream_occurrence_publish):
        folder, single = run(spark, scratch), run(spark, sf0001)
        assert folder.count() > 0
        assert folder.exceptAll(single).count() == single.exceptAll(folder).count() == 0
    batch = runs.run_apply_object_requests(spark, scratch).select("handle", "value")
    assert batch.exceptAll(runs.run_stream_object_requests(spark, scratch).select("handle", "value")).count() == 0


def test_stored_numbers_are_indexed_as_generated_ones(spark):
    """Made-up coordinates, small and whole, in a stored object; text that reads like one stays as it is."""
    value = '{"id":"a/1","type":"T","content":{"x":-33.0,"y":0.0005,"z":1.3116706635363587E-5,"t":"5.0E-4"},"metadata":{"modifiedOn":1}}'
    doc = documents_of_store(spark.createDataFrame([("a/1", value)], "handle string, value string")).first()["es"]
    found = json.loads(doc)
    assert [found[k] for k in ("/x", "/y", "/z", "/t")] == [["-33.0"], ["0.0005"], ["0.000013116706635363587"], ["5.0E-4"]]


def test_deliveries_are_reported_once_however_they_arrive(spark, sf001, scratch):
    from objectloom.streaming.deliveries import publish_lag, start_delivery_publish
    from objectloom.streaming.sources import file_stream

    feed = spark.read.parquet(os.path.join(sf001, "occurrence_feed.parquet"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    first, second = feed.randomSplit([0.5, 0.5], 7)
    for part in (first, second):  # the second start resumes where the first stopped
        part.repartition(2).write.mode("append").parquet(inbox)
        stream = file_stream(spark, inbox, feed.schema, max_files_per_trigger=1)
        start_delivery_publish(stream, root, os.path.join(scratch, "checkpoint")).awaitTermination()
    rows = feed.select("delivery", "recordKey", "basisOfRecord", "lastInterpreted").collect()
    specimens = [r for r in rows if r.basisOfRecord == "PRESERVED_SPECIMEN"]
    expected = {
        d: (sum(r.delivery == d for r in rows), len({r.recordKey for r in specimens if r.delivery == d}),
            min((r.lastInterpreted for r in specimens if r.delivery > d), default=None))
        for d in {r.delivery for r in rows}
    }
    got = [(r.delivery, tuple(r)[1:]) for r in publish_lag(spark, root).collect()]
    assert len(got) == len(expected) and dict(got) == expected


@pytest.mark.parametrize("table, run", [("occurrence", runs.run_stream_occurrence_publish), ("object_requests", runs.run_stream_object_requests)])
def test_waiting_files_are_taken_in_one_epoch(spark, sf0001, scratch, table, run):
    split_into(os.path.join(sf0001, f"{table}.parquet"), os.path.join(scratch, f"{table}.parquet"), "part", 3)
    if table == "object_requests":
        os.symlink(os.path.join(sf0001, "stored_cells.parquet"), os.path.join(scratch, "stored_cells.parquet"))
    epochs = []

    class Epochs(StreamingQueryListener):
        def onQueryStarted(self, event): pass
        def onQueryTerminated(self, event): pass
        def onQueryProgress(self, event):
            epochs.append((event.progress.numInputRows, [s.customMetrics for s in event.progress.stateOperators]))

    listener = Epochs()
    spark.streams.addListener(listener)
    try:
        run(spark, scratch).count()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    finally:
        spark.streams.removeListener(listener)
    read = [(rows, state) for rows, state in epochs if rows]
    assert [rows for rows, _ in read] == [pq.read_table(os.path.join(sf0001, f"{table}.parquet")).num_rows]
    assert any(name.startswith("rocksdb") for name in read[0][1][0])
