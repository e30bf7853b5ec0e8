"""Zipped archives read on executors; the archives are made up for the test."""

import os
import random
import zipfile

from pyspark.sql import functions as F

from objectloom.sources import archive_files
from objectloom.sources.archive import read_archive_records
from objectloom.sources.archive_files import read_archive_files

DWC = "http://rs.tdwg.org/dwc/terms/"

META_TAB = f"""<?xml version="1.0" encoding="UTF-8"?>
<archive xmlns="http://rs.tdwg.org/dwc/text/">
  <core encoding="UTF-8" fieldsTerminatedBy="\\t" linesTerminatedBy="\\n" fieldsEnclosedBy=""
        ignoreHeaderLines="1" rowType="{DWC}Occurrence">
    <files><location>occurrence.txt</location></files>
    <id index="0"/>
    <field index="0" term="{DWC}occurrenceID"/>
    <field index="1" term="{DWC}scientificName"/>
    <field term="{DWC}basisOfRecord" default="PreservedSpecimen"/>
  </core>
  <extension encoding="UTF-8" fieldsTerminatedBy="\\t" linesTerminatedBy="\\n" rowType="http://example.org/terms/Multimedia">
    <files><location>multimedia.txt</location></files>
    <coreid index="0"/>
  </extension>
</archive>
"""

META_CSV = f"""<?xml version="1.0" encoding="UTF-8"?>
<archive xmlns="http://rs.tdwg.org/dwc/text/">
  <core encoding="UTF-8" fieldsTerminatedBy="," linesTerminatedBy="\\r\\n" fieldsEnclosedBy='"'
        ignoreHeaderLines="0" rowType="{DWC}Occurrence">
    <files><location>core.csv</location></files>
    <id index="1"/>
    <field index="0" term="{DWC}scientificName"/>
    <field index="1" term="{DWC}occurrenceID"/>
  </core>
</archive>
"""


def make_zip(path, files):
    with zipfile.ZipFile(path, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)


def test_zipped_archives(spark, scratch):
    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    make_zip(os.path.join(folder, "a.zip"), {
        "meta.xml": META_TAB,
        "occurrence.txt": "occurrenceID\tscientificName\nr1\tQuercus robur\nr2\t\n\nr3\tAbiès alba\n",
        "multimedia.txt": "r1\thttp://example.org/1.jpg\n",
    })
    make_zip(os.path.join(folder, "b.zip"), {
        "meta.xml": META_CSV,
        "core.csv": '"Pinus, sp.",p1\r\n"Say ""hi""",p2\r\n',
    })
    meta, lines = read_archive_files(spark, folder)
    m = {r.archive_name: r for r in meta.collect()}
    assert m["a.zip"].fields_terminated_by == "\t" and m["a.zip"].ignore_header_lines == 1
    assert m["a.zip"].extension_files == ["multimedia.txt"]
    assert m["b.zip"].fields_enclosed_by == '"' and m["b.zip"].lines_terminated_by == "\r\n"
    got = {}
    names = {r.archive_id: r.archive_name for r in meta.collect()}
    for r in read_archive_records(meta, lines).collect():
        got[(names[r.archive_id], r.line_no, r.term)] = (r.record_id, r.value)
    assert got[("a.zip", 2, "scientificName")] == ("r1", "Quercus robur")
    assert got[("a.zip", 3, "scientificName")] == ("r2", "")
    assert got[("a.zip", 5, "scientificName")] == ("r3", "Abiès alba")
    assert got[("a.zip", 2, "basisOfRecord")] == ("r1", "PreservedSpecimen")
    assert got[("b.zip", 1, "scientificName")] == ("p1", "Pinus, sp.")
    assert got[("b.zip", 2, "scientificName")] == ("p2", 'Say "hi"')
    assert {k[:2] for k in got} == {("a.zip", 2), ("a.zip", 3), ("a.zip", 5), ("b.zip", 1), ("b.zip", 2)}


def test_import_from_zips(spark, scratch):
    import json

    from objectloom.operators.validate import ObjectSchema
    from objectloom.plans.jobs import import_archive_files
    from objectloom.sources.store import committed_store

    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    long_name = "x" * 513
    make_zip(os.path.join(folder, "a.zip"), {
        "meta.xml": META_TAB,
        "occurrence.txt": f"occurrenceID\tscientificName\nr1\tQuercus robur\nr2\t{long_name}\nr1\tQuercus again\nr3\tAbies alba\n",
    })
    schema = ObjectSchema.parse('{"type": "object", "required": ["scientificName"], '
                                '"properties": {"scientificName": {"type": "string", "maxLength": 512}}}')
    with open(os.path.join(folder, "empty"), "wb"):
        pass
    # the store already holds test/r3
    base, root = os.path.join(scratch, "base"), os.path.join(scratch, "store")
    spark.createDataFrame([("0:test/r3", '{"id":"test/r3"}')], "row_key string, value string").write.parquet(base)
    report = [tuple(r) for r in import_archive_files(spark, folder, base, root, schema).collect()]
    assert sorted(report) == [("a.zip", "imported", 4, 1, 2, 1), ("empty", "unusable", 0, 0, 0, 0)]
    outcomes = spark.read.parquet(os.path.join(root, "imports", "version=0"))
    got = {(r.handle, r.line_no): r.outcome for r in outcomes.collect()}
    assert got == {("test/r1", 2): "created", ("test/r2", 3): "invalid", ("test/r1", 4): "conflict", ("test/r3", 5): "conflict"}
    held = {r.handle: json.loads(r.value) for r in committed_store(spark, root).collect()}
    assert set(held) == {"test/r1", "test/r3"}
    assert held["test/r1"]["content"] == {"scientificName": "Quercus robur"}
    assert held["test/r1"]["metadata"]["createdBy"] == "admin"
    again = [tuple(r) for r in import_archive_files(spark, folder, base, root, schema).collect()]
    assert sorted(again) == [("a.zip", "imported", 4, 0, 3, 1), ("empty", "unusable", 0, 0, 0, 0)]
    assert committed_store(spark, root).count() == 2


def test_records_span_lines_and_unusable_archives_are_reported(spark, scratch):
    from objectloom.sources.archive_files import archive_file_terms

    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    make_zip(os.path.join(folder, "1.zip"), {
        "meta.xml": META_CSV,
        "core.csv": '"Pinus\r\nsp. ""x"",\r\n",p1\r\n5" tall,p2\r\n"",p3\r\n"open,p4\r\nplain,p5\r\n',
    })
    make_zip(os.path.join(folder, "2.zip"), {"core.csv": "a,b\r\n"})
    make_zip(os.path.join(folder, "3.zip"), {"meta.xml": "<archive"})
    with open(os.path.join(folder, "4.zip"), "w") as f:
        f.write("no archive")
    rows = archive_file_terms(spark, folder, F.regexp_extract("path", r"(\d+)\.zip$", 1).cast("long")).collect()
    names = [(r.record_no, r.record_id, r.value) for r in rows if r.term == "scientificName"]
    assert sorted(names) == [(1, "p1", 'Pinus\r\nsp. "x",\r\n'), (2, "p2", '5" tall'), (3, "p3", ""),
                             (4, "p4", '"open'), (5, "p5", "plain")]
    errors = {r.archive_id: (r.error, r.record_no, r.term) for r in rows if r.error}
    assert errors == {2: ("no_descriptor", None, None), 3: ("bad_descriptor", None, None), 4: ("not_a_zip", None, None)}


def test_parts_of_a_file_are_read_as_the_whole(spark, scratch, monkeypatch):
    """Made-up records with values over many lines, in parts that begin anywhere in them."""
    rng = random.Random(5)
    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    expected = {}
    for name, left_open in (("closed", False), ("left_open", True)):
        records = []
        for i in range(300):
            value = "".join(rng.choice(["a", "é", ",", "\r\n", "\r", '""']) for _ in range(rng.choice([0, 3, 60])))
            records.append(rng.choice([f'"{value}",{i}', f"plain{i},{i}", "", f'5" tall,{i}']))
        tail = ['"never closed,1', "plain,2", "last"] if left_open else []
        make_zip(os.path.join(folder, name), {"meta.xml": META_CSV, "core.csv": "\r\n".join(records + tail) + "\r\n"})
        expected[name] = dict(enumerate(records + tail, start=1))
    for size in (97, 1 << 20):
        monkeypatch.setattr(archive_files, "PART_BYTES", size)
        meta, lines = read_archive_files(spark, folder)
        found = {}
        for r in lines.join(meta, "archive_id").collect():
            assert found.setdefault(r.archive_name, {}).setdefault(r.line_no, r.line) == r.line
        assert found == expected


def test_files_of_any_name_are_read_or_reported(spark, scratch):
    folder = os.path.join(scratch, "inbox 1")
    os.makedirs(folder)
    for name in ("a.ZIP", "b", "c.gz"):
        make_zip(os.path.join(folder, name), {"meta.xml": META_CSV, "core.csv": "Abies alba,1\r\n" * 9})
    with open(os.path.join(folder, "b"), "rb") as f:
        whole = f.read()
    damaged = bytearray(whole)
    damaged[whole.index(b"Abies")] ^= 1  # the checksum no longer fits
    for name, data in (("cut.zip", whole[: len(whole) // 2]), ("empty.zip", b""), ("damaged.zip", bytes(damaged))):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    meta, lines = read_archive_files(spark, folder)
    errors = {r.archive_name: r.error for r in meta.collect()}
    assert errors == {"a.ZIP": None, "b": None, "c.gz": None, "cut.zip": "not_a_zip", "empty.zip": "not_a_zip", "damaged.zip": "damaged"}
    assert lines.count() == 27
    assert read_archive_files(spark, os.path.join(folder, "a.ZIP"))[1].count() == 9
