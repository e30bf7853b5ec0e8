"""Store request batches against a one-request-at-a-time dict model."""

import os
import subprocess
import sys

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from objectloom.functions.keys import padded_row_key
from objectloom.operators import requests as rq

REQ = "request_id long, seq long, handle string, op string, object_json string"


def store_of(spark, items):
    df = spark.createDataFrame([(h, v) for h, v in items.items()], "handle string, value string")
    return df.select(padded_row_key(F.col("handle"), 3).alias("row_key"), "handle", "value")


def model(initial, reqs):
    store, out = dict(initial), {}
    for rid, seq, h, op, body in sorted(reqs, key=lambda r: r[1]):
        present = h in store
        if op == "get":
            out[rid] = "found" if present else "missing"
        elif op == "exists":
            out[rid] = "true" if present else "false"
        elif op == "create":
            out[rid] = "conflict" if present else "created"
            if not present:
                store[h] = body
        elif op == "update":
            out[rid] = "updated" if present else "not_found"
            if present:
                store[h] = body
        elif op == "delete":
            out[rid] = "deleted" if present else "not_found"
            store.pop(h, None)
    return out, store


def run(spark, initial, reqs, chunks=4):
    st_df = store_of(spark, initial)
    r = spark.createDataFrame(reqs, REQ)
    seqd = rq.sequence_requests(st_df.select("handle"), r, chunks=chunks).cache()
    out = {x.request_id: x.outcome for x in seqd.collect()}
    final = {x.handle: x.value for x in rq.final_store(st_df, seqd).collect()}
    return out, final


def test_table_cases(spark):
    base = {"a": "A", "b": "B"}
    creates = [(1, 1, "b", "create", "B2"), (2, 2, "c", "create", "C1"), (3, 3, "c", "create", "C2")]
    got = {r.request_id: r.outcome for r in rq.create_objects(store_of(spark, base), spark.createDataFrame(creates, REQ)).collect()}
    assert got == {1: "conflict", 2: "created", 3: "conflict"}
    updates = [(1, 1, "b", "update", "B2"), (2, 2, "b", "update", "B3"), (3, 3, "z", "update", "Z")]
    got = {r.request_id: (r.outcome, r.final) for r in rq.update_objects(store_of(spark, base), spark.createDataFrame(updates, REQ)).collect()}
    assert got == {1: ("updated", False), 2: ("updated", True), 3: ("not_found", False)}
    deletes = [(1, 1, "b", "delete", None), (2, 2, "b", "delete", None), (3, 3, "z", "delete", None)]
    got = {r.request_id: r.outcome for r in rq.delete_objects(store_of(spark, base), spark.createDataFrame(deletes, REQ)).collect()}
    assert got == {1: "deleted", 2: "not_found", 3: "not_found"}
    merged = {r.handle: r.value for r in rq.merge_objects(
        store_of(spark, base), spark.createDataFrame([(1, 1, "b", "update", "B2"), (2, 2, "c", "create", "C")], REQ)).collect()}
    assert merged == {"a": "A", "b": "B2", "c": "C"}
    gets = spark.createDataFrame([(1, 1, "a", "get", None), (2, 2, "z", "get", None)], REQ)
    assert {r.request_id: r.value for r in rq.get_objects(store_of(spark, base), gets).collect()} == {1: "A", 2: None}
    assert {r.request_id: r.present for r in rq.objects_exist(store_of(spark, base), gets).collect()} == {1: True, 2: False}


def test_sequence_out_of_order_rows(spark):
    base = {"a": "A"}
    # rows listed out of seq order; the batch must still apply by seq
    reqs = [(3, 30, "a", "create", "A3"), (1, 10, "a", "delete", None), (2, 20, "a", "get", None),
            (4, 40, "a", "update", "A4"), (5, 5, "a", "get", None)]
    out, final = run(spark, base, reqs)
    exp_out, exp_final = model(base, reqs)
    assert out == exp_out and final == exp_final
    assert final == {"a": "A4"}


def test_hot_handle_spread_over_chunks(spark):
    reqs = []
    ops = ["create", "update", "delete", "get", "exists", "update", "create"]
    for i in range(600):
        reqs.append((i, 1000 + 3 * i, "hot", ops[i % len(ops)], f"v{i}"))
    reqs += [(10_000 + i, 5 * i, f"h{i % 7}", "create", f"w{i}") for i in range(40)]
    base = {"hot": "H0", "h3": "S"}
    out, final = run(spark, base, reqs, chunks=16)
    exp_out, exp_final = model(base, reqs)
    assert out == exp_out
    assert final == exp_final


ops = st.sampled_from(["get", "exists", "create", "update", "delete"])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("abcde"), ops, st.integers(0, 10_000)), min_size=1, max_size=40, unique_by=lambda t: t[2]),
    st.sets(st.sampled_from("abcde")),
)
def test_random_batches_match_model(spark, reqs, stored):
    base = {h: f"stored-{h}" for h in stored}
    rows = [(i, seq, h, op, f"{op}-{seq}" if op in ("create", "update") else None) for i, (h, op, seq) in enumerate(reqs)]
    out, final = run(spark, base, rows)
    exp_out, exp_final = model(base, rows)
    assert out == exp_out
    assert final == exp_final


def test_strict_mode_fails_on_conflict(spark):
    import pytest

    base = {"a": "A"}
    creates = spark.createDataFrame([(1, 1, "a", "create", "A2"), (2, 2, "b", "create", "B")], REQ)
    out = rq.strict(rq.create_objects(store_of(spark, base), creates))
    with pytest.raises(Exception, match="request rejected: conflict for handle a"):
        out.collect()
    ok = rq.strict(rq.create_objects(store_of(spark, base), creates.where("handle = 'b'")))
    assert [r.outcome for r in ok.collect()] == ["created"]


def test_updates_of_a_hot_handle(spark):
    updates = [(i, 7 * i, "hot" if i % 5 else "gone", "update", f"v{i}") for i in range(300)]
    got = {r.request_id: (r.outcome, r.final) for r in rq.update_objects(store_of(spark, {"hot": "A"}), spark.createDataFrame(updates, REQ)).collect()}
    assert got == {i: ("updated", i == 299) if i % 5 else ("not_found", False) for i in range(300)}


FIRST_BATCH = """
from objectloom.operators.requests import sequence_requests
from objectloom.session import build_session

spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "4"})
batch = spark.sql("SELECT id AS request_id, id AS seq, CAST(id % 3 AS STRING) AS handle, 'create' AS op, '{}' AS object_json FROM range(40)")
done = sequence_requests(spark.sql("SELECT '0' AS handle"), batch)
print("created", sorted(r.seq for r in done.where("outcome = 'created'").collect()))
"""


def test_the_first_batch_of_an_application_is_applied():
    """The optimizer treats the first plan of an application differently, so this one gets a process of its own."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    ran = subprocess.run([sys.executable, "-c", FIRST_BATCH], cwd=root, capture_output=True, text=True, timeout=300)
    assert "created [1, 2]" in ran.stdout, ran.stderr[-2000:]
