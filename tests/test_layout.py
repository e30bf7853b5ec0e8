"""Exact distributed ranks, split points and partition routing."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from objectloom.operators import layout


@settings(max_examples=10, deadline=None)
@given(st.sets(st.text(alphabet="ab/10Zé", min_size=1, max_size=6), min_size=1, max_size=120),
       st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=4))
def test_rank_within_groups_is_exact(spark, keys, partitions, groups):
    rows = [(k, sum(map(ord, k)) % groups) for k in keys]
    df = spark.createDataFrame(rows, "row_key string, salt int")
    got = {r.row_key: r.position for r in layout.rank_within(df, ["row_key"], "salt", partitions).collect()}
    want = {}
    for g in range(groups):
        ordered = sorted((k for k, s in rows if s == g), key=lambda k: k.encode())
        want.update({k: i for i, k in enumerate(ordered)})
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=1, max_value=20))
def test_split_points_exact_ranks(spark, n, regions):
    check_split_points(spark, n, regions)


def test_split_points_with_fewer_rows_than_regions(spark):
    check_split_points(spark, 3, 12)


def check_split_points(spark, n, regions):
    keys = [f"k{i:05d}" for i in range(n)]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = sorted((r.ordinal, r.split_key) for r in layout.split_points(df, regions).collect())
    want = sorted({(k, keys[(k * n) // regions]) for k in range(1, regions) if (k * n) // regions < n})
    assert got == want


def test_partition_by_salt_is_exact(spark):
    df = spark.createDataFrame([(f"{s}:h{i}", s) for i in range(40) for s in (0, 1, 2, 5)], "row_key string, salt int")
    parted = layout.partition_by_salt(df, 3)
    assert parted.rdd.getNumPartitions() == 3
    rows = parted.select("salt", F.spark_partition_id().alias("p")).collect()
    assert all(r.salt == r.p for r in rows) and {r.salt for r in rows} == {0, 1, 2}


def test_partition_counts_cover_empty_partitions(spark):
    df = spark.range(5).toDF("x")
    counts = {r.partition: r.documents for r in layout.partition_counts(layout.rebalance(df, 8), 8).collect()}
    assert sorted(counts) == list(range(8)) and sum(counts.values()) == 5


def test_rows_without_region_are_counted(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (3,), (-1,), (None,)], "salt int")
    assert {r.salt: r.rows for r in layout.rows_without_region(df, 3).collect()} == {3: 2, -1: 1, None: 1}
    assert layout.partition_by_salt(df, 3).count() == 2


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet="ab/10Zé\U0001f600\"", max_size=3), min_size=1, max_size=150), st.integers(min_value=0, max_value=120))
def test_keys_at_ranks_with_repeated_keys(spark, keys, hot):
    """Few keys a task, so that the ranges are cut several times."""
    keys += [keys[0]] * hot
    ordered = sorted(keys, key=str.encode)
    ranks = sorted({0, len(keys) // 3, len(keys) // 2, len(keys) - 1})
    df = spark.createDataFrame([(k,) for k in [*keys, None]], "row_key string")
    with pytest.MonkeyPatch.context() as m:
        m.setattr(layout, "ORDERED_KEYS", 8)
        m.setattr(layout, "PIVOTS", 6)
        assert {r["rank"]: r.key for r in layout.keys_at_ranks(df, ranks).collect()} == {r: ordered[r] for r in ranks}
