"""Partitioning and ordering of salted rows.

``partition_by_salt`` mirrors the store's regions exactly: salt ``i`` goes
to partition ``i``. Writing uses range partitioning on ``(salt, row_key)``
instead, so a table is written by as many tasks as the data needs rather
than one task per salt, and every file still holds one key range of one
salt in order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.hashing import check_modulus


def partition_by_salt(df: DataFrame, modulus: int = config.DEFAULT_MODULUS, salt_col: str = "salt") -> DataFrame:
    """Exactly ``modulus`` partitions with salt ``i`` in partition ``i``.

    Rows whose salt is null or outside ``[0, modulus)`` have no region and
    are left out; ``rows_without_region`` counts them.
    """
    check_modulus(modulus)
    return df.where(has_region(salt_col, modulus)).repartitionById(modulus, F.col(salt_col))


def has_region(salt_col: str, modulus: int) -> Column:
    """Whether a row's salt is one of ``0 .. modulus - 1``."""
    return F.coalesce(F.col(salt_col).between(0, modulus - 1), F.lit(False))


def rows_without_region(df: DataFrame, modulus: int = config.DEFAULT_MODULUS, salt_col: str = "salt") -> DataFrame:
    """``salt, rows`` for every salt, null included, that no region holds."""
    return df.where(~has_region(salt_col, modulus)).groupBy(salt_col).agg(F.count(F.lit(1)).alias("rows"))


def sort_by_row_key(df: DataFrame, salt_col: str = "salt", key_col: str = "row_key") -> DataFrame:
    """Sort each partition by salt, then row key as UTF-8 bytes (``p/10``
    before ``p/2``), which is how Spark compares strings."""
    return df.sortWithinPartitions(salt_col, key_col)


# Bytes per range partition (and so per written file) the layout aims for.
TARGET_PARTITION_BYTES = 512 * 1024 * 1024


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Range partitions for ``df``: its estimated size over ``target_bytes``,
    never fewer than the session's shuffle partitions. When the optimizer
    cannot estimate the size, the shuffle partition setting is used."""
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return base
    if size >= unknown:
        return base
    return max(base, -(-size // target_bytes))


def range_sorted(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``cols`` and sort inside each partition, so that
    partition order followed by row order is the global order. The number
    of partitions grows with the data (see ``partitions_for``)."""
    n = partitions or partitions_for(df)
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def range_sorted_once(df: DataFrame, cols: list[str], pick: str, partitions: int | None = None) -> DataFrame:
    """``range_sorted`` with one row for each value of ``cols``: the one with
    the largest ``pick``. Rows with equal keys lie in the same range next to
    each other, so repeats are dropped there without a further shuffle."""
    n = partitions or partitions_for(df)
    order = Window.partitionBy(*cols).orderBy(F.desc(pick))
    numbered = df.repartitionByRange(n, *cols).withColumn("_n", F.row_number().over(order))
    return numbered.where(F.col("_n") == 1).drop("_n")


def bounds_below(key: Column, bounds: list, kind: str) -> Column:
    """How many of the sorted ``bounds`` are less than ``key``, found by halving.

    ``kind`` is the SQL type of the bounds, numbers or text.
    """
    if not bounds:
        return F.lit(0)
    # One literal, made from text: an array of many single literals takes long to build.
    bound = F.from_json(F.lit(json.dumps(bounds)), f"array<{kind}>")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]

    # The key goes along in the state: the optimizer may carry a step that names a column over to rows without it.
    def halved(state: Column, step: Column) -> Column:
        below = F.when(F.get(bound, state.below + step - 1) < state.key, state.below + step).otherwise(state.below)
        return F.struct(below.alias("below"), state.key.alias("key"))

    start = F.struct(F.lit(0).alias("below"), key.alias("key"))
    return F.aggregate(F.array(*map(F.lit, steps)), start, halved, lambda state: state.below)


def rank_within(df: DataFrame, order_cols: list[str], group_col: str | None = None,
                partitions: int | None = None, out: str = "position") -> DataFrame:
    """0-based rank of each row in ``order_cols`` order, within ``group_col``
    when given, without gathering a group in one task.

    Rows are range-sorted over many partitions; each (partition, group)
    reports its row count and first row id; a running sum over those few
    summary rows gives each partition's offset; every row adds its offset to
    its index inside the partition. The sorted rows are checkpointed first so
    that partition numbers and row ids stay fixed when they are read twice.
    The summary has at most ``partitions + groups`` rows.
    """
    keys = ([group_col] if group_col else []) + order_cols
    ranged = range_sorted(df, keys, partitions)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    part_keys = ["_pid"] + ([group_col] if group_col else [])
    stats = ranged.groupBy(*part_keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if group_col:
        w = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = ranged.join(F.broadcast(stats.select(*part_keys, "_offset", "_first")), part_keys)
    return joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long")).drop(
        "_pid", "_mid", "_offset", "_first"
    )


def rebalance(df: DataFrame, partitions: int = config.INDEX_WRITERS) -> DataFrame:
    """Spread rows evenly over ``partitions`` writers (round-robin)."""
    return df.repartition(partitions)


def partition_counts(df: DataFrame, partitions: int) -> DataFrame:
    """``partition, documents``: rows per partition, zero for empty ones."""
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("documents"))
    every = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return every.join(counts, "partition", "left").select(
        "partition", F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents")
    )


# Sampled keys that narrow a search for ranks in one pass, and different keys that one task puts in order.
PIVOTS = 2_000
ORDERED_KEYS = 100_000


def keys_at_ranks(keys: DataFrame, ranks: list[int], key_col: str = "row_key") -> DataFrame:
    """``rank, key`` for each of the 0-based ``ranks`` of a text column in
    order; a repeated key takes as many ranks as it has rows, nulls take none.

    The keys are never sorted as a whole. A sample of the different keys cuts
    them into ranges, and the size of each range tells which ones hold the
    ranks; those are cut again until each has few different keys. Each pass
    reads the keys alone and shuffles only counts, so a key that most rows
    share costs no more than others.
    """
    rows = keys.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull())
    bounds: list[str] = []
    while True:
        ranged = rows.withColumn("part", bounds_below(F.col("key"), bounds, "string"))
        sizes = ranged.groupBy("part").agg(F.count("*").alias("n"), F.approx_count_distinct("key").alias("different"))
        start, targets, wide = 0, [], {}
        for size in sorted(sizes.collect()):
            within = [(size.part, r - start, r) for r in ranks if start <= r < start + size.n]
            targets += within
            start += size.n
            if within and size.different > ORDERED_KEYS:
                wide[size.part] = size.different
        if not wide:
            break
        share = PIVOTS / sum(wide.values())
        drawn = F.xxhash64("key") / 2.0**64 + 0.5 < share
        pivots = ranged.where(F.col("part").isin(list(wide)) & drawn).select("key").distinct().collect()
        edges = {bounds[i] for part, _, _ in targets for i in (part - 1, part) if 0 <= i < len(bounds)}
        bounds = sorted(edges | {r.key for r in pivots}, key=str.encode)
    wanted = keys.sparkSession.createDataFrame(targets, "part int, place long, rank long")
    counts = ranged.where(F.col("part").isin(sorted({t[0] for t in targets}))).groupBy("part", "key").agg(F.count("*").alias("n"))
    upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("part").orderBy("key")))
    found = upto.join(F.broadcast(wanted), "part").where((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
    return found.select("rank", "key")


def split_points(keys: DataFrame, regions: int = 12, key_col: str = "row_key") -> DataFrame:
    """``ordinal, split_key``: the keys at ranks ``floor(k * n / regions)``
    for ``k = 1 .. regions - 1``, exactly; see ``keys_at_ranks``."""
    if regions < 1:
        raise ValueError("regions must be at least 1")
    n = keys.where(F.col(key_col).isNotNull()).count()
    # Several ordinals share a rank when the table has fewer rows than regions.
    targets = [((k * n) // regions, k) for k in range(1, regions)] if n else []
    if not targets:
        return keys.sparkSession.createDataFrame([], "ordinal int, split_key string")
    mapping = keys.sparkSession.createDataFrame(targets, "rank long, ordinal int")
    found = keys_at_ranks(keys, sorted({rank for rank, _ in targets}), key_col)
    return found.join(F.broadcast(mapping), "rank").select("ordinal", F.col("key").alias("split_key"))
