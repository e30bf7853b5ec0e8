"""Specimen rows to objects and index documents, on rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from objectloom import config
from objectloom.operators import index as idx
from objectloom.operators.objects import LoadStamp, build_objects, content_json, decode_objects, object_json
from objectloom.operators.records import check_source_columns, distinct_specimens, duplicate_records
from objectloom.plans.jobs import generate_pairs

COLUMNS = [src for src, _ in config.PUBLISHED_COLUMNS] + ["recordedByID", "lastInterpreted"]
SCHEMA = ", ".join(
    [f"`{c}` {config.source_type(c)}" for c, _ in config.PUBLISHED_COLUMNS]
    + ["recordedByID array<string>", "lastInterpreted timestamp"]
)


def row(**kw):
    base = {c: None for c in COLUMNS}
    base.update(kw)
    return tuple(base[c] for c in COLUMNS)


@pytest.fixture()
def occurrence(spark):
    long_name = "Quercus " + "é" * 1200  # longer than the sort cut, non-ASCII
    rows = [
        row(recordKey=2916087871, datasetKey="d1", basisOfRecord="PRESERVED_SPECIMEN", genus="Quercus",
            taxonKey=42, decimalLatitude=0.0005, eventDate=-1, fieldNumber="", scientificName=long_name,
            publisher='Musée "du" / Nord', recordedByID=["https://example.org/a"]),
        # an exact copy of the first row
        row(recordKey=2916087871, datasetKey="d1", basisOfRecord="PRESERVED_SPECIMEN", genus="Quercus",
            taxonKey=42, decimalLatitude=0.0005, eventDate=-1, fieldNumber="", scientificName=long_name,
            publisher='Musée "du" / Nord', recordedByID=["https://example.org/a"]),
        row(recordKey=7, datasetKey="d2", basisOfRecord="preserved_specimen", genus="Abies"),
        row(recordKey=8, datasetKey="d2", basisOfRecord=None),
        row(recordKey=9, datasetKey="d2", basisOfRecord="PRESERVED_SPECIMEN ", genus="Pinus"),
        row(recordKey=10, datasetKey="d3", basisOfRecord="PRESERVED_SPECIMEN", order_="Fagales",
            eventDate=1402358400000, decimalLongitude=-33.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_exact_specimens_once(occurrence):
    keys = sorted(r.recordKey for r in distinct_specimens(occurrence).collect())
    assert keys == [10, 2916087871]


def test_null_record_key_stops_the_job(spark, occurrence):
    bad = occurrence.unionByName(spark.createDataFrame([row(recordKey=None, basisOfRecord="PRESERVED_SPECIMEN")], SCHEMA))
    with pytest.raises(Exception, match="null recordKey"):
        distinct_specimens(bad).collect()


def test_source_schema_is_checked(occurrence):
    check_source_columns(occurrence)
    with pytest.raises(ValueError, match="genus is missing"):
        check_source_columns(occurrence.drop("genus"))
    with pytest.raises(ValueError, match="taxonKey is string"):
        check_source_columns(occurrence.withColumn("taxonKey", F.col("taxonKey").cast("string")))


def test_content_and_object_json(occurrence):
    objs = build_objects(occurrence)
    rows = {r.id: r for r in objs.select("id", content_json(F.col("content")).alias("c"), object_json(objs).alias("co")).collect()}
    c = json.loads(rows["20.5000.123.TEST/2916087871"].c)
    assert c["eventDate"] == "1969-12-31 23:59:59"
    assert c["fieldNumber"] == "" and c["publisher"] == 'Musée "du" / Nord'
    assert c["decimalLatitude"] == 0.0005 and c["taxonKey"] == 42
    assert "recordedByID" not in c and "lastInterpreted" not in c and "decimalLongitude" not in c
    c10 = json.loads(rows["20.5000.123.TEST/10"].c)
    assert c10["order"] == "Fagales" and "order_" not in c10
    co = json.loads(rows["20.5000.123.TEST/10"].co)
    assert co["id"] == "20.5000.123.TEST/10" and co["type"] == "Occurrence"
    assert co["content"] == c10
    assert co["metadata"] == {"createdBy": "admin", "createdOn": 1643375628829, "modifiedBy": "admin",
                              "modifiedOn": 1643375628829, "txnId": 1643375628829011, "internalMetadata": {}}


def test_handle_field_copies_handle(occurrence):
    objs = build_objects(occurrence, handle_field="id")
    got = {r.id: json.loads(r.c) for r in objs.select("id", content_json(F.col("content")).alias("c")).collect()}
    assert got["20.5000.123.TEST/10"]["id"] == "20.5000.123.TEST/10"


def test_index_document_rules(spark):
    schema = "recordKey bigint, genus string, taxonKey int"
    df = spark.createDataFrame([(1, "Quercus", 42)], schema)
    objs = df.select(
        F.lit("p/1").alias("id"), F.lit("Occurrence").alias("type"),
        F.struct("genus", "taxonKey").alias("content"),
        F.struct(F.lit(0).cast("long").alias("createdOn"), F.lit(0).cast("long").alias("modifiedOn"),
                 F.lit(None).cast("string").alias("createdBy"), F.lit(None).cast("string").alias("modifiedBy"),
                 F.lit(None).cast("long").alias("txnId")).alias("metadata"),
    )
    es = json.loads(idx.index_documents(objs, indexed_ms=0).first().es)
    assert es["/genus"] == es["sort_/genus"] == ["Quercus"]
    assert es["/taxonKey"] == es["sort_/taxonKey"] == ["42"]
    assert es["metadata/createdOn"] == es["objatt_internal.created"] == ["0"]
    assert es["objcreated"] == es["sort_objcreated"] == ["19700101000000000"]
    assert es["aclRead"] == es["aclWrite"] == ["missing"] and es["valid"] == ["true"]
    assert es["indexVersion"] == ["v1"] and "sort_aclRead" not in es
    assert sorted(es["internal.all"]) == sorted(["Quercus", "42", "0", "0"])
    assert "metadata/createdBy" not in es


def test_full_document_field_count_and_cut(occurrence):
    objs = build_objects(occurrence)
    docs = {r.id: json.loads(r.es) for r in idx.index_documents(objs).collect()}
    d = docs["20.5000.123.TEST/2916087871"]
    n = sum(1 for k in d if k.startswith("/"))
    assert len(d) == 2 * (n + 13) + 5
    assert len(d["/scientificName"][0]) == 1208 and len(d["sort_/scientificName"][0]) == 1024
    assert d["/decimalLatitude"] == ["0.0005"]
    assert d["/eventDate"] == ["1969-12-31 23:59:59"]
    assert len(d["internal.all"]) == n + 5


def test_long_views_agree_with_document(occurrence):
    objs = build_objects(occurrence)
    doc = {r.id: json.loads(r.es) for r in idx.index_documents(objs).collect()}
    parts = {}
    for view in (idx.index_content_fields(objs), idx.index_system_fields(objs), idx.index_sort_fields(objs)):
        for r in view.collect():
            parts.setdefault(r.id, {})[r.field] = list(r.values)
    for r in idx.index_catch_all(objs).collect():
        parts[r.id]["internal.all"] = list(r.all_values)
    for k in doc:
        doc[k]["internal.all"].sort()
        parts[k]["internal.all"].sort()
    assert parts == doc


def test_decode_round_trip(spark, occurrence):
    pairs = generate_pairs(occurrence, LoadStamp())
    stored = pairs.select(F.col("id").alias("row_key"), F.col("co").alias("value"))
    bad = spark.createDataFrame([("x", '{"id": "trunc'), ("y", "[1,2]")], "row_key string, value string")
    dec = {r.row_key: r for r in decode_objects(stored.unionByName(bad)).collect()}
    assert not dec["x"].parsed and dec["x"].id is None
    # valid JSON that is not an object parses, but has no object fields
    assert dec["y"].parsed and dec["y"].id is None
    r = dec["20.5000.123.TEST/10"]
    assert r.parsed and r.id == "20.5000.123.TEST/10" and r.type == "Occurrence"
    assert r.created_on == 1643375628829 and r.txn_id == 1643375628829011 and r.created_by == "admin"
    assert json.loads(r.content)["order"] == "Fagales"


def test_duplicate_records(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", "x"), (2, "b", "y"), (3, "c", None)],
        "recordKey bigint, v string, w string",
    )
    got = {r.recordKey: (r.copies, r.identical) for r in duplicate_records(df).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_bulk_files_give_back_every_entry(spark, scratch):
    """Repeated ids, documents without an id and awkward text each stay one row."""
    import os

    from objectloom.sources.bulk import bulk_entries, read_bulk_files, write_bulk_files

    rows = [("a", '{"id":["a"],"t":["x\\\\n{\\"index\\":"]}'), ("a", '{"id":["a"],"t":["2"]}'), (None, '{"t":["no id"]}'), ("é\"", "{}")]
    docs = spark.createDataFrame(rows, "doc_id string, es string")
    path = os.path.join(scratch, "bulk")
    write_bulk_files(docs, path, writers=2)
    key = lambda r: (r.doc_id or "", r.entry)
    assert sorted(map(key, read_bulk_files(spark, path).collect())) == sorted(map(key, bulk_entries(docs).collect()))
