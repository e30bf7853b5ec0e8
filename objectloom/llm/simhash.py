"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in few bits agree almost wholly in at
least one of their segments. Every fingerprint is therefore listed under the
values of its segments and looks for others under all values within a small
distance of them; the whole distance is checked for what it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from objectloom.llm.components import connected_components, named, saved, unused_prefix
from objectloom.sources.tables import read_table

SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Rows under one segment value that a task compares at a time.
BUCKET_ROWS = 4_096
# In buckets of up to this many rows all pairs are compared at once.
FEW = 8


def fingerprint(text: str | None, words: int) -> int:
    """Bits that are set in over half the hashes of the text's word shingles.

    A-Z are lower-cased; a text with fewer words is one shingle, and one
    without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id: Column, text_col: str) -> DataFrame:
    rows = docs.select(id.alias("id"), F.col(text_col))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t, words) for t in b.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), found], names=["id", "bits"])

    return rows.mapInArrow(each, StructType([rows.schema["id"], StructField("bits", LongType())]))


def segment_keys(bits: Column, distance: int) -> tuple[Column, Column]:
    """Keys a fingerprint is listed under, and keys it looks under.

    With m segments and a distance of r = m*a + b bits, fingerprints within r
    bits have one of the first b+1 segments within a bits, or another within
    a-1. Of two segment values only the larger looks for the smaller.
    """
    a, b = divmod(distance, len(SEGMENTS))
    own, near = [], []
    for i, (low, width) in enumerate(SEGMENTS):
        value = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))
        tag = F.lit(i << 32)
        own.append(value + tag)
        for flips in range(1, a + (i <= b)):
            for at in combinations(range(width), flips):
                other = value.bitwiseXOR(F.lit(sum(1 << x for x in at)))
                near.append(F.when(other < value, other + tag))
    return F.array(*own), F.array_compact(F.array(*near)) if near else F.array().cast("array<bigint>")


def bucket_links(key: np.ndarray, bits: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of equal ``key`` which are within ``distance``
    bits, directly or through each other. At least one side of a pair is ``own``."""
    order = np.lexsort((~own, key))
    key, bits, own = key[order], bits[order].view(np.uint64), own[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, int)
    sizes = np.diff(np.r_[first, len(key)])
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    small = np.repeat(sizes <= FEW, sizes)
    for d in range(1, FEW):
        i = np.flatnonzero((key[d:] == key[:-d]) & small[d:] & own[:-d])
        i = i[np.bitwise_count(bits[i] ^ bits[i + d]) <= distance]
        left.append(bits[i])
        right.append(bits[i + d])
    for start, size in zip(first[sizes > FEW], sizes[sizes > FEW]):
        rest, listed = bits[start : start + size], own[start : start + size]
        queue: list[tuple[np.uint64, bool]] = []
        while len(rest) and (queue or listed[0]):  # pairs need a listed side, and listed rows come first
            if not queue:
                queue, rest, listed = [(rest[0], True)], rest[1:], listed[1:]
            at, is_listed = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if not is_listed:
                near &= listed
            if near.any():
                right.append(rest[near])
                left.append(np.full(len(right[-1]), at))
                queue.extend(zip(rest[near], listed[near]))
                rest, listed = rest[~near], listed[~near]
    return np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)


def near_links(bits: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints of at most ``distance`` differing bits.

    Not every pair is listed, but enough to connect all that belong together.
    A bucket with many rows is dealt out in tiles, so that each pair of its
    parts meets in some task.
    """
    own, near = segment_keys(F.col("bits"), distance)
    listed = bits.select("bits", F.explode(own).alias("key"), F.lit(True).alias("own"))
    looking = bits.select("bits", F.explode(near).alias("key"), F.lit(False).alias("own"))
    rows = listed.unionByName(looking)
    large = rows.groupBy("key").count().where(F.col("count") > BUCKET_ROWS)
    large = large.select("key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.least(x, part) * F.col("parts") + F.greatest(x, part))
    dealt = rows.join(large, "key", "left").withColumn("tile", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(tiles)))
    dealt = dealt.select(F.xxhash64("key", "tile").alias("key"), "bits", "own").repartition("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if held:
            found = bucket_links(*(np.concatenate(c) for c in zip(*held)), distance)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def smallest_ids(marked: DataFrame, distance: int) -> DataFrame:
    """``bits, component_id`` for every fingerprint: the smallest id of its group."""
    nodes = marked.groupBy("bits").agg(F.min("id").alias("least"))
    groups = connected_components(near_links(nodes.select("bits"), distance)).withColumnRenamed("node", "bits")
    grouped = nodes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    # Saved, so that the join below is on its own and Spark can split a component with very many rows.
    firsts = saved(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "firsts")
    return grouped.join(firsts, "component").select("bits", "component_id")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    Documents belong together when their fingerprints differ in at most
    ``distance`` bits, directly or through others; ``component_id`` is the
    smallest id among them. Null and empty texts have fingerprint 0 and are
    linked like any other; repeated rows are listed each; further columns are
    ignored.
    """
    marked = saved(fingerprints(docs, words, F.col(id_col).cast("long"), text_col), "fingerprints")
    return marked.join(smallest_ids(marked, distance), "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near duplicates: exactly one row of each group stays.

    It is the one with the smallest id; rows without an id come last. Rows that
    share an id are told apart by their texts, and of those with equal texts
    any one stays.
    """
    new = unused_prefix(docs)
    id, text = F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")).cast("binary")
    row = F.struct(id.isNull().alias("no_id"), F.coalesce(id, F.lit(0)).alias("id"), F.md5(text).alias("text"))
    marked = saved(fingerprints(docs, words, row, text_col), "fingerprints")
    firsts = smallest_ids(marked, distance).select(F.col("component_id").alias("id")).distinct()
    kept = marked.join(firsts, "id").groupBy("id").agg(F.count("*").alias("n"))
    kept = saved(kept.select(F.col("id").alias(f"{new}row"), F.col("n").alias(f"{new}n")), "kept")
    found = docs.withColumn(f"{new}row", row).join(kept, f"{new}row")
    repeated = F.col(f"{new}n") > 1
    once = found.where(~repeated)
    if not kept.where(repeated).isEmpty():
        once = once.unionByName(found.where(repeated).dropDuplicates([f"{new}row"]))
    return once.select(*map(named, docs.columns))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for a few words."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
