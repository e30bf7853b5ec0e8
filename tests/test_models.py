"""Queries over the data folders compared with plain-Python models of the
same rules, computed from the raw Parquet rows."""

import csv
import datetime
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from objectloom import config
from objectloom.operators.requests import java_hash28
from objectloom.plans import runs

FOLDERS = ["sf0.01", "odd"]
PREFIX = config.HANDLE_PREFIX + "/"


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def utc_text(ms, compact=False):
    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ms // 1000)
    if compact:
        return t.strftime("%Y%m%d%H%M%S") + f"{ms % 1000:03d}"
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d} {t.hour:02d}:{t.minute:02d}:{t.second:02d}"


def specimens(data_dir):
    out = {}
    for r in rows(data_dir, "occurrence"):
        if r["basisOfRecord"] == "PRESERVED_SPECIMEN":
            out.setdefault(r["recordKey"], r)
    return out


def content_of(r):
    c = {}
    for src, name in config.PUBLISHED_COLUMNS:
        if r[src] is not None:
            c[name] = utc_text(r[src]) if src == "eventDate" else r[src]
    return c


def text(v):
    return repr(v) if isinstance(v, float) else str(v)


def test_content_and_documents(spark, data_dir):
    spec = specimens(data_dir)
    got = {r.recordKey: json.loads(r.content) for r in runs.run_encode_content(spark, data_dir).collect()}
    assert got == {k: content_of(r) for k, r in spec.items()}
    t, txn = config.LOAD_TIME_MS, config.LOAD_TXN_ID
    docs = {}
    for k, r in spec.items():
        c = content_of(r)
        d = {"/" + n: [text(v)] for n, v in c.items()}
        d.update({
            "id": [PREFIX + str(k)], "type": ["Occurrence"], "objatt_type": ["Occurrence"],
            "metadata/createdOn": [str(t)], "objatt_internal.created": [str(t)],
            "metadata/modifiedOn": [str(t)], "objatt_internal.modified": [str(t)],
            "objcreated": [utc_text(t, True)], "objmodified": [utc_text(t, True)], "dtindexed": [utc_text(t, True)],
            "metadata/createdBy": ["admin"], "metadata/modifiedBy": ["admin"], "metadata/txnId": [str(txn)],
        })
        for n, v in list(d.items()):
            d["sort_" + n] = [x[:1024] for x in v]
        d.update({"aclRead": ["missing"], "aclWrite": ["missing"], "valid": ["true"], "indexVersion": ["v1"]})
        d["internal.all"] = sorted([text(v) for v in c.values()] + ["admin", str(t), "admin", str(t), str(txn)])
        docs[PREFIX + str(k)] = d
    for r in runs.run_index_documents(spark, data_dir).collect():
        e = json.loads(r.es)
        e["internal.all"].sort()
        assert e == docs.pop(r.id)
    assert not docs


def test_census_counts_fields(spark, data_dir):
    exp = defaultdict(lambda: [0, 0])
    for r in runs.run_index_documents(spark, data_dir).collect():
        for f, vals in json.loads(r.es).items():
            exp[f][0] += 1
            exp[f][1] = max(exp[f][1], max([len(v) for v in vals] or [0]))
    got = {r.field: [r.documents, r.max_chars] for r in runs.run_index_field_census(spark, data_dir).collect()}
    assert got == dict(exp)


def core_lines(data_dir):
    meta = {m["archive_id"]: m for m in rows(data_dir, "archive_meta")}
    seen, out = set(), []
    for line in sorted(rows(data_dir, "archive_lines"), key=lambda x: (x["archive_id"], x["file_name"], x["line_no"])):
        key = (line["archive_id"], line["file_name"], line["line_no"])
        m = meta.get(line["archive_id"])
        if key in seen or m is None or line["file_name"] != m["core_file"]:
            continue
        seen.add(key)
        if line["line_no"] <= (m["ignore_header_lines"] or 0) or line["line"] == "":
            continue
        q = m["fields_enclosed_by"] or None
        if q:
            vals = next(csv.reader([line["line"]], delimiter=m["fields_terminated_by"], quotechar=q, strict=False))
        else:
            vals = line["line"].split(m["fields_terminated_by"])
        out.append((m, line, vals))
    return out


def field(vals, i):
    return vals[i] if i is not None and i < len(vals) else None


def test_archive_records_and_import(spark, data_dir):
    recs = core_lines(data_dir)
    exp = {}
    for m, line, vals in recs:
        for f in m["fields"]:
            v = f["default_value"] if f["idx"] is None else field(vals, f["idx"])
            exp[(line["archive_id"], line["line_no"], f["term"].rsplit("/", 1)[-1])] = (field(vals, m["id_index"]), v)
    got = {(r.archive_id, r.line_no, r.term): (r.record_id, r.value) for r in runs.run_read_archive_records(spark, data_dir).collect()}
    assert got == exp
    stored = {c["row_key"].split(":", 1)[1] for c in rows(data_dir, "stored_cells")}
    outcome = {}
    for m, line, vals in sorted(recs, key=lambda x: (x[0]["received_at"], x[0]["archive_id"], x[1]["line_no"])):
        h = "test/" + field(vals, m["id_index"])
        names = [f for f in m["fields"] if f["term"].rsplit("/", 1)[-1] == "scientificName"]
        name = None if not names else (names[0]["default_value"] if names[0]["idx"] is None else field(vals, names[0]["idx"]))
        if name is None or len(name) > 512:
            o = "invalid"
        elif h in stored:
            o = "conflict"
        else:
            o, _ = "created", stored.add(h)
        outcome[(line["archive_id"], line["line_no"])] = (h, o)
    got = {(r.archive_id, r.line_no): (r.handle, r.outcome) for r in runs.run_import_archives(spark, data_dir).collect()}
    assert got == outcome
    counts = Counter(h for h, _ in outcome.values())
    archives = defaultdict(set)
    for (a, _), (h, _) in outcome.items():
        archives[h].add(a)
    want = {h: (n, len(archives[h])) for h, n in counts.items() if n > 1}
    assert {r.handle: (r.records, r.archives) for r in runs.run_archive_handle_conflicts(spark, data_dir).collect()} == want


def test_request_batch(spark, data_dir):
    store = {c["row_key"].split(":", 1)[1]: c["value"] for c in rows(data_dir, "stored_cells")}
    out = {}
    for r in sorted(rows(data_dir, "object_requests"), key=lambda x: x["seq"]):
        present, op, h = r["handle"] in store, r["op"], r["handle"]
        out[r["request_id"]] = {
            "get": ("found", "missing"), "exists": ("true", "false"), "create": ("conflict", "created"),
            "update": ("updated", "not_found"), "delete": ("deleted", "not_found"),
        }[op][0 if present else 1]
        if op == "create" and not present or op == "update" and present:
            store[h] = r["object_json"]
        if op == "delete":
            store.pop(h, None)
    assert {r.request_id: r.outcome for r in runs.run_request_outcomes(spark, data_dir).collect()} == out
    assert {r.handle: r.value for r in runs.run_apply_object_requests(spark, data_dir).collect()} == store


def test_region_split_points_and_positions(spark, data_dir):
    keys = sorted((c["row_key"] for c in rows(data_dir, "stored_cells")), key=lambda k: k.encode())
    n = len(keys)
    got = runs.run_region_split_points(spark, data_dir).collect()
    assert [r.ordinal for r in sorted(got, key=lambda r: r.ordinal)] == list(range(1, 12))
    for r in got:
        assert abs(keys.index(r.split_key) - r.ordinal * n / 12) <= 0.01 * n
    per_salt = defaultdict(list)
    for k in keys:
        per_salt[int(k.split(":", 1)[0])].append(k)
    want = {k: i for ks in per_salt.values() for i, k in enumerate(ks)}
    assert {r.row_key: r.position for r in runs.run_sort_by_row_key(spark, data_dir).collect()} == want


def test_incremental_merge_after_watermark(spark, data_dir):
    since = datetime.datetime(1970, 7, 1, tzinfo=datetime.timezone.utc)
    store = {c["row_key"].split(":", 1)[1]: c["value"] for c in rows(data_dir, "stored_cells")}
    want = {h: json.loads(v) if v and v.startswith("{") and _parses(v) else v for h, v in store.items()}
    meta = {"createdBy": "admin", "createdOn": config.LOAD_TIME_MS, "modifiedBy": "admin",
            "modifiedOn": config.LOAD_TIME_MS, "txnId": config.LOAD_TXN_ID, "internalMetadata": {}}
    changed = 0
    for k, r in specimens(data_dir).items():
        if r["lastInterpreted"] > since:
            want[PREFIX + str(k)] = {"id": PREFIX + str(k), "type": "Occurrence", "content": content_of(r), "metadata": meta}
            changed += 1
    assert changed > 0
    got = {}
    for r in runs.run_incremental_publish_since(spark, data_dir).collect():
        got[r.handle] = json.loads(r.value) if _parses(r.value) else r.value
    assert got == want


def _parses(v):
    try:
        json.loads(v)
        return True
    except (TypeError, ValueError):
        return False


def test_specimen_validation_and_dataset_report(spark, data_dir):
    want, per_dataset = {}, defaultdict(lambda: [0, 0])
    for k, r in specimens(data_dir).items():
        name = r["scientificName"]
        errors = ["required:scientificName"] if name is None else (["maxLength:scientificName"] if len(name) > 512 else [])
        want[PREFIX + str(k)] = (not errors, errors)
        per_dataset[r["datasetKey"]][0] += 1
        per_dataset[r["datasetKey"]][1] += 1 if errors else 0
    got = {r.id: (r.valid, list(r.errors)) for r in runs.run_validate_occurrence_objects(spark, data_dir).collect()}
    assert got == want
    report = {r.datasetKey: [r.specimens, r.invalid] for r in runs.run_dataset_publication_report(spark, data_dir).collect()}
    assert report == dict(per_dataset)


def stored_object(key, r):
    """The object generated for a specimen row, as parsed JSON."""
    meta = {"createdBy": "admin", "createdOn": config.LOAD_TIME_MS, "modifiedBy": "admin",
            "modifiedOn": config.LOAD_TIME_MS, "txnId": config.LOAD_TXN_ID, "internalMetadata": {}}
    return {"id": PREFIX + str(key), "type": "Occurrence", "content": content_of(r), "metadata": meta}


def row_key(handle, modulus=3):
    return f"{java_hash28(handle) % modulus}:{handle}"


def test_staged_pairs_and_their_loads(spark, data_dir):
    want = {PREFIX + str(k): stored_object(k, r) for k, r in specimens(data_dir).items()}
    keyed = runs.run_key_staged_objects(spark, data_dir).collect()
    assert len(keyed) == len(want) and {r.id: json.loads(r.co) for r in keyed} == want
    table = runs.run_build_object_table(spark, data_dir).collect()
    assert {(r.salt, r.row_key, r.id) for r in table} == {(int(row_key(h)[0]), row_key(h), h) for h in want}
    assert len(table) == len(want) and {r.id: json.loads(r.co) for r in table} == want
    documents = {r.id: json.loads(r.es) for r in runs.run_index_documents(spark, data_dir).collect()}
    for rows_of in (runs.run_key_staged_documents(spark, data_dir), runs.run_index_staged_documents(spark, data_dir)):
        found = rows_of.collect()
        assert len(found) == len(want) and {r[0]: json.loads(r[1]) for r in found} == documents
    loaded = runs.run_bulk_load_occurrences(spark, data_dir).collect()
    assert sorted(map(tuple, loaded)) == sorted((h, row_key(h), True, True, True) for h in want)


def test_reload_replaces_and_adds(spark, data_dir):
    parsed = lambda v: json.loads(v) if _parses(v) else v
    want = {c["row_key"].split(":", 1)[1]: parsed(c["value"]) for c in rows(data_dir, "stored_cells")}
    want |= {PREFIX + str(k): stored_object(k, r) for k, r in specimens(data_dir).items()}
    got = runs.run_reload_occurrences_merge(spark, data_dir).collect()
    assert len(got) == len(want) and {r.handle: parsed(r.value) for r in got} == want
    assert all(r.row_key == row_key(r.handle) for r in got if r.handle.startswith(PREFIX))


def test_salt_reports(spark, data_dir):
    cells = rows(data_dir, "stored_cells")
    counts = Counter()
    for c in cells:
        value = json.loads(c["value"]) if _parses(c["value"]) else None
        counts[int(c["row_key"].split(":", 1)[0]), value.get("type") if isinstance(value, dict) else None] += 1
    got = {(r.salt, r.type): (r.objects, round(r.share, 9)) for r in runs.run_salt_balance(spark, data_dir).collect()}
    assert got == {k: (n, round(n / len(cells), 9)) for k, n in counts.items()}
    handles = Counter(int(row_key(PREFIX + str(k))[0]) for k in specimens(data_dir))
    estimates = {r.salt: r.distinct_estimate for r in runs.run_approx_distinct_handles(spark, data_dir).collect()}
    assert estimates.keys() == handles.keys()
    assert all(abs(estimates[s] - n) <= max(2, 0.05 * n) for s, n in handles.items())


def test_archive_objects(spark, data_dir):
    want = {}
    for m, line, vals in core_lines(data_dir):
        names = [f for f in m["fields"] if f["term"].rsplit("/", 1)[-1] == "scientificName"]
        name = None if not names else (names[0]["default_value"] if names[0]["idx"] is None else field(vals, names[0]["idx"]))
        errors = ["required:scientificName"] if name is None else ["maxLength:scientificName"] if len(name) > 512 else []
        want[line["archive_id"], line["line_no"]] = ("test/" + field(vals, m["id_index"]), errors, {} if name is None else {"scientificName": name})
    valid = runs.run_validate_archive_objects(spark, data_dir).collect()
    assert {(r.archive_id, r.line_no): (r.handle, r.errors, r.valid) for r in valid} == {k: (h, e, not e) for k, (h, e, _) in want.items()}
    exported = {(r.archive_id, r.line_no): (r.handle, r.errors, json.loads(r.co)) for r in runs.run_export_archive_as_objects(spark, data_dir).collect()}
    assert {k: (h, e, o["content"]) for k, (h, e, o) in exported.items()} == want
    assert all(o["id"] == h and o["type"] == "Occurrence" for h, _, o in exported.values())
