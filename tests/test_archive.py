"""Darwin Core archive reading on archives described here.

The archive names, ids and species names are made up for the test.
"""

import datetime

import pytest

from pyspark.sql import functions as F

from objectloom.sources.archive import core_records, handle_conflicts, read_archive_records, split_line

DWC = "http://rs.tdwg.org/dwc/terms/"
META = (
    "archive_id long, archive_name string, core_file string, core_row_type string, encoding string, "
    "fields_terminated_by string, lines_terminated_by string, fields_enclosed_by string, ignore_header_lines int, "
    "id_index int, fields array<struct<idx:int,term:string,default_value:string>>, extension_files array<string>, "
    "received_at timestamp"
)
LINES = "archive_id long, file_name string, line_no long, line string"


@pytest.fixture()
def archives(spark):
    t = datetime.datetime(2026, 1, 1)
    meta = [
        (1, "a.zip", "occurrence.txt", DWC + "Occurrence", "UTF-8", "\t", "\n", "", 1, 0,
         [(0, DWC + "occurrenceID", None), (1, DWC + "scientificName", None), (None, DWC + "basisOfRecord", "PreservedSpecimen")],
         ["multimedia.txt"], t),
        (2, "b.zip", "core.csv", DWC + "Occurrence", "UTF-8", ",", "\n", '"', 0, 2,
         [(2, DWC + "occurrenceID", None), (0, DWC + "scientificName", None), (1, DWC + "locality", None)],
         [], t + datetime.timedelta(days=1)),
    ]
    lines = [
        (1, "occurrence.txt", 1, "occurrenceID\tscientificName"),
        (1, "occurrence.txt", 2, "r1\tQuercus robur"),
        (1, "occurrence.txt", 3, "r2\t"),
        (1, "occurrence.txt", 4, ""),
        (1, "occurrence.txt", 5, "r1\tQuercus petraea"),
        (1, "multimedia.txt", 1, "r1\thttp://example.org/1.jpg"),
        (2, "core.csv", 1, '"Abies alba, Mill.","Ridge ""North""",r1'),
        (2, "core.csv", 2, 'Pinus,plain,Dürer'),
        (2, "core.csv", 3, '"",,r9'),
    ]
    return spark.createDataFrame(meta, META), spark.createDataFrame(lines, LINES)


def test_records_and_terms(archives):
    got = {(r.archive_id, r.line_no, r.term): (r.record_id, r.value) for r in read_archive_records(*archives).collect()}
    assert got[(1, 2, "scientificName")] == ("r1", "Quercus robur")
    assert got[(1, 3, "scientificName")] == ("r2", "")
    assert got[(1, 2, "basisOfRecord")] == ("r1", "PreservedSpecimen")
    assert got[(2, 1, "scientificName")] == ("r1", "Abies alba, Mill.")
    assert got[(2, 1, "locality")] == ("r1", 'Ridge "North"')
    assert got[(2, 2, "occurrenceID")] == ("Dürer", "Dürer")
    assert got[(2, 3, "scientificName")] == ("r9", "")
    assert not any(k[0] == 1 and k[1] in (1, 4) for k in got)
    assert len({(k[0], k[1]) for k in got}) == 6


def test_extension_lines_and_repeats(archives):
    recs = core_records(*archives)
    assert recs.count() == 6
    conflicts = {r.handle: (r.records, r.archives) for r in handle_conflicts(recs).collect()}
    assert conflicts == {"test/r1": (3, 2)}


def _csv_line(fields, sep, quote):
    import csv
    import io

    buf = io.StringIO()
    csv.writer(buf, delimiter=sep, quotechar=quote, lineterminator="", quoting=csv.QUOTE_MINIMAL).writerow(fields)
    return buf.getvalue()


def test_split_inverts_csv_writer(spark):
    from hypothesis import given, settings, strategies as st
    from pyspark.sql import functions as F

    from objectloom.sources.archive import split_line

    field = st.text(alphabet=st.sampled_from(list('ab ,\t"é;|x')), max_size=8)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.lists(field, min_size=2, max_size=6), min_size=1, max_size=20),
           st.sampled_from([",", "\t", ";", "|"]))
    def check(rows, sep):
        lines = [(_csv_line(r, sep, '"'), sep, '"') for r in rows]
        df = spark.createDataFrame(lines, "line string, sep string, q string")
        got = [list(r[0]) for r in df.select(split_line(F.col("line"), F.col("sep"), F.col("q"))).collect()]
        assert got == rows

    check()


def test_only_wrapped_fields_are_quoted(spark):
    """Made-up lines: stray quotes, separators in quotes, and very many quoted fields."""
    many = ",".join(['"a""b,c"'] * 10_000)
    lines = {'x,5" b,c': ["x", '5" b', "c"], '"a,b",c': ["a,b", "c"], '"a" b,"c': ['"a" b', '"c'], ",,": ["", "", ""], many: ['a"b,c'] * 10_000}
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = df.select("i", split_line(F.col("line"), F.lit(","), F.lit('"')).alias("v")).orderBy("i").collect()
    assert [r["v"] for r in found] == list(lines.values())
