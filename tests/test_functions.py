"""String hash, salts, row keys and date rendering."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from objectloom.functions import (
    epoch_ms_to_compact,
    epoch_ms_to_text,
    java_string_hash28,
    key_salt,
    key_salt_error,
    padded_row_key,
    salt_of,
    unpadded_row_key,
    unsalt,
)
from objectloom.operators.index import text_sql


def jvm_hash28(s: str) -> int:
    """The JVM string hash of ``s`` masked to 28 bits, computed in Python."""
    h = 0
    b = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h & 0x0FFFFFFF


# Known values of the JVM string hash after masking, with salts for moduli
# 3, 16 and 100.
VECTORS = [
    ("20.5000.123.TEST/2916087871", 146697261, 0, "13", "61"),
    ("20.5000.123.TEST/574936220", 151756200, 0, "08", "00"),
    ("test/1", 196570612, 1, "04", "12"),
    ("a:b", 95113, 1, "09", "13"),
    ("Bruguière", 260752453, 1, "05", "53"),
    ("😀", 1772899, 1, "03", "99"),
    ("polygenelubricants", 0, 0, "00", "00"),
    ("", 0, 0, "00", "00"),
]


def test_hash_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS] + [(None,)], "id string")
    rows = df.select(
        "id",
        java_string_hash28(F.col("id")).alias("h"),
        salt_of(F.col("id"), 3).alias("s3"),
        padded_row_key(F.col("id"), 16).alias("k16"),
        padded_row_key(F.col("id"), 100).alias("k100"),
    ).collect()
    got = {r.id: r for r in rows}
    for text, masked, s3, s16, s100 in VECTORS:
        r = got[text]
        assert r.h == masked and r.s3 == s3
        assert r.k16 == f"{s16}:{text}" and r.k100 == f"{s100}:{text}"
    assert got[None].h is None and got[None].s3 is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_hash_matches_jvm_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "id string")
    got = [r.h for r in df.select(java_string_hash28(F.col("id")).alias("h")).collect()]
    assert got == [jvm_hash28(t) for t in texts]


def test_modulus_checks_and_widths(spark):
    with pytest.raises(ValueError):
        salt_of(F.col("id"), 0)
    df = spark.createDataFrame([("test/1",)], "id string")
    r = df.select(
        padded_row_key(F.col("id"), 1).alias("m1"),
        padded_row_key(F.col("id"), 11).alias("m11"),
        unpadded_row_key(F.col("id"), 11).alias("u11"),
    ).first()
    assert r.m1 == "0:test/1"
    assert r.m11 == "07:test/1" and r.u11 == "7:test/1"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20), st.integers(min_value=1, max_value=120))
def test_unsalt_undoes_salting(spark, texts, modulus):
    df = spark.createDataFrame([(t,) for t in texts], "id string")
    key = padded_row_key(F.col("id"), modulus)
    rows = df.select("id", unsalt(key).alias("back"), key_salt(key).alias("salt")).collect()
    for r, t in zip(rows, texts):
        assert r.back == t
        assert r.salt == jvm_hash28(t) % modulus


def test_key_parsing_cases(spark):
    df = spark.createDataFrame([("09:a:b",), ("12",), ("x:y",), (":z",)], "k string")
    rows = {r.k: r for r in df.select("k", unsalt(F.col("k")).alias("h"), key_salt(F.col("k")).alias("s"),
                                       key_salt_error(F.col("k")).alias("e")).collect()}
    assert (rows["09:a:b"].h, rows["09:a:b"].s, rows["09:a:b"].e) == ("a:b", 9, None)
    assert (rows["12"].h, rows["12"].s, rows["12"].e) == ("12", None, "bad_key")
    assert (rows["x:y"].h, rows["x:y"].s, rows["x:y"].e) == ("y", None, "bad_key")
    assert rows[":z"].e == "bad_key"


DATES = [
    (1402358400000, "2014-06-10 00:00:00", "20140610000000000"),
    (-1, "1969-12-31 23:59:59", "19691231235959999"),
    (-5000000000000, "1811-07-23 15:06:40", "18110723150640000"),
    (1402358400999, "2014-06-10 00:00:00", "20140610000000999"),
    (0, "1970-01-01 00:00:00", "19700101000000000"),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(d[0],) for d in DATES], "ms long")
        got = df.select(epoch_ms_to_text(F.col("ms")), epoch_ms_to_compact(F.col("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [(d[1], d[2]) for d in DATES]


def test_small_numbers_keep_their_digits(spark):
    vals = [0.0005, 0.0001, -0.0003, 0.0, 46.2103, -33.0, 179.9999, 1.3116706635363587e-05, 4.9e-324, None]
    df = spark.createDataFrame([(v,) for v in vals], "d double").selectExpr(text_sql("d", DoubleType()))
    got = [r[0] for r in df.collect()]
    assert got[:8] == ["0.0005", "0.0001", "-0.0003", "0.0", "46.2103", "-33.0", "179.9999", "0.000013116706635363587"]
    assert float(got[8]) == 4.9e-324 and "E" not in got[8] and got[9] is None
