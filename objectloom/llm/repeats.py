"""Find and remove passages that occur earlier in a corpus, byte for byte.

A passage is repeated when a string of ``length`` bytes in it also starts
somewhere earlier. Every such string (a window) is assigned to the smallest
hash among its short substrings, its anchor. Equal windows have equal anchors,
so neighbouring windows with one anchor form a piece, and only pieces with
equal anchors can share a window:

1. Pieces are brought together by anchor, as hashes. Where all texts around an
   anchor agree, the earliest piece holds the original of every window.
2. Where they differ, the texts are lined up at the anchor and sorted column by
   column from the right. Each round inserts one symbol of every text, and
   updates the order of the suffixes and the prefix each has in common with the
   one before it. Windows are equal where that prefix spans a whole window.
3. Each document gets the list of its windows that are originals. All others
   are repeats, and the bytes they cover are removed.

An anchor that very many different texts share, such as one inside a common
headline, is not used: its windows are brought together by their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objectloom.llm.components import named, saved
from objectloom.operators.layout import rank_within
from objectloom.sources.tables import read_table

# Bytes of text hashed at a time; positions within fit the low bits of a packed anchor.
BLOCK = 1 << 19
LOW = 24
# An anchor is common when that many pieces of it come together from all tasks;
# tasks report anchors they see this often.
COMMON = 20_000
REPORTED = 32
# Pieces, and bytes of text, that one task handles at a time. Such a group is held several
# times over, by Spark and in Python, and a task sorts all groups that fall to it together:
# many small ones spread evenly and need little memory.
BUCKET_PIECES = 250_000
BUCKET_BYTES = 8 << 20
LINED_UP = 4_096
NO_ID = -(1 << 63)
PIECE = [("key", np.uint64), ("text", np.uint64), ("doc", np.int64), ("at", np.uint32), ("n", np.uint16), ("anchor", np.uint16)]
FRESH = [("doc", np.int64), ("at", np.uint32), ("n", np.uint16)]
Arrays = dict[str, np.ndarray]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    mix = np.uint64(0xD6E8FEB86659FD93)
    h, have = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while have < size:
        step = min(have, size - have)
        h = h[:-step] * mix + h[step:]
        h ^= h >> np.uint64(29)
        have += step
    return h * np.uint64(0x9E3779B97F4A7C15)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def block_pieces(data: bytes, sizes: np.ndarray, length: int, common: np.ndarray) -> Arrays:
    """Pieces of the texts that ``data`` holds one after another: first window,
    number of windows, anchor position from the first window on, and keys."""
    gram = max(1, length * 32 // 100)
    low = np.uint64((1 << LOW) - 1)
    raw = np.frombuffer(data, np.uint8)
    ends = np.cumsum(sizes)
    edges = np.zeros(len(raw) + 1, np.int32)
    long = sizes >= length
    np.add.at(edges, (ends - sizes)[long], 1)
    np.add.at(edges, ends[long] - length + 1, -1)
    window = np.flatnonzero(np.cumsum(edges) > 0)
    if not len(window):
        return {k: np.empty(0, np.int64) for k in ("start", "n", "anchor", "key", "text")}
    grams = gram_hashes(raw, gram)
    packed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    best = smallest_within(packed, length - gram + 1)[window]
    if len(common):
        often = np.isin(best >> np.uint64(LOW), common)
        if often.any():
            whole = gram_hashes(raw, length)[window[often]]
            best[often] = (whole & ~low) | window[often].astype(np.uint64)
    first = np.flatnonzero(np.r_[True, (best[1:] != best[:-1]) | (window[1:] != window[:-1] + 1)])
    start, n = window[first], np.diff(np.r_[first, len(window)])
    digest = xxhash.xxh3_64_intdigest
    text = [digest(data[a:b]) for a, b in zip(start.tolist(), (start + n + length - 1).tolist())]
    anchor = (best[first] & low).astype(np.int64) - start
    return {"start": start, "n": n, "anchor": anchor, "key": best[first] >> np.uint64(LOW), "text": np.array(text, np.uint64)}


def text_pieces(rows: Iterator[tuple[int, bytes]], length: int, common: np.ndarray) -> Iterator[Arrays]:
    """Pieces of all texts, some blocks at a time; of equal pieces in a block only the first."""

    def blocks() -> Iterator[list[tuple[int, int, bytes]]]:
        held, size = [], 0
        for doc, text in rows:
            for at in range(0, max(1, len(text) - length + 1), BLOCK):
                part = text[at : at + BLOCK + length - 1]
                held.append((doc, at, part))
                size += len(part)
                if size >= BLOCK:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    for held in blocks():
        docs, ats, texts = zip(*held)
        sizes = np.array([len(t) for t in texts])
        p = block_pieces(b"".join(texts), sizes, length, common)
        ends = np.cumsum(sizes)
        own = np.searchsorted(ends, p["start"], "right")
        at = p["start"] - (ends - sizes)[own] + np.array(ats)[own]
        yield {"key": p["key"], "text": p["text"], "doc": np.array(docs, np.int64)[own], "at": at, "n": p["n"], "anchor": p["anchor"]}


def joined(parts: list[Arrays], fields: list) -> Arrays:
    return {k: np.concatenate([p[k] for p in parts]).astype(t) if parts else np.empty(0, t) for k, t in fields}


def earliest(pieces: Arrays) -> Arrays:
    """Of pieces with equal key and text the one of the smallest document and position."""
    order = np.lexsort((pieces["at"], pieces["doc"], pieces["text"], pieces["key"]))
    key, text = pieces["key"][order], pieces["text"][order]
    new = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])] if len(order) else np.empty(0, bool)
    return {k: v[order[new]] for k, v in pieces.items()}


def packed_rows(bucket: np.ndarray, arrays: Arrays, fields: list) -> pa.RecordBatch:
    """One row per bucket with each field's values as bytes: small to shuffle."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, int)
    columns = {"bucket": pa.array(bucket[cuts], pa.int64())}
    for name, kind in fields:
        values = arrays[name].astype(kind, copy=False)[order]
        ends = (np.r_[cuts, len(bucket)] * values.itemsize).astype(np.int32)
        columns[name] = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return pa.RecordBatch.from_pydict(columns)


def unpacked(table: pa.Table | pa.RecordBatch, fields: list) -> Arrays:
    return {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in fields}


def schema_of(fields: list) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name, _ in fields)])


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return np.mod(values.astype(np.int64), buckets)


def mixed(ids):
    """Ids with their higher bits mixed into the lower ones, so that ids with a common
    factor spread over all buckets. Takes an array or a column."""
    if isinstance(ids, np.ndarray):
        return ids ^ (ids >> 7) ^ (ids >> 17) ^ (ids >> 31)
    parts = [F.shiftright(ids, bits) for bits in (7, 17, 31)]
    return ids.bitwiseXOR(parts[0]).bitwiseXOR(parts[1]).bitwiseXOR(parts[2])


def column_sort(texts: np.ndarray, first: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Which windows of texts lined up in columns are repeats of one further up.

    ``texts`` has a row per text, in the order of their occurrence. Row i has
    windows at columns ``first[i]`` to ``first[i] + n[i] - 1``. Goes through the
    columns from the right; ``order`` sorts the rows by what follows from the
    column on, ``shared`` is the length of the prefix in common with the row before.
    """
    rows, width = texts.shape
    repeat = np.zeros((rows, width), bool)
    order, shared = np.arange(rows), np.zeros(rows, np.int16)
    for column in range(width - 1, -1, -1):
        symbol = texts[order, column]
        by = np.argsort(symbol, kind="stable")
        same = np.r_[False, symbol[by[1:]] == symbol[by[:-1]]]
        # Rows that follow each other under one symbol share one more than all rows between them did.
        spans = np.stack([by[:-1] + 1, by[1:] + 1], 1)[same[1:]].ravel()
        new = np.zeros(rows, np.int16)
        if len(spans):
            new[same] = np.minimum.reduceat(np.r_[shared, np.int16(0)], spans)[::2] + 1
        order, shared = order[by], new
        if column + length <= width:
            valid = (first[order] <= column) & (column < first[order] + n[order])
            if valid.any():
                groups = np.flatnonzero(shared < length)
                top = np.minimum.reduceat(np.where(valid, order, rows), groups)
                is_top = order == np.repeat(top, np.diff(np.r_[groups, rows]))
                repeat[order[valid & ~is_top], column] = True
    return repeat


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and size of each run of true values in the rows of ``mask``."""
    edge = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    return row, start, np.nonzero(edge == -1)[1] - start


def fresh_in_groups(pieces: Arrays, texts: list[bytes], length: int) -> Arrays:
    """Windows of ``pieces`` that do not occur in an earlier one with the same key."""
    order = np.lexsort((pieces["at"].astype(np.int64) + pieces["anchor"], pieces["doc"], pieces["key"]))
    key = pieces["key"][order]
    edges = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]), len(key)]
    found, at = [], 0
    back = length - max(1, length * 32 // 100)  # how far before its anchor a window can start
    while at < len(order):  # whole groups of equal keys, a few thousand texts at a time
        i = np.searchsorted(edges, at + LINED_UP, "right") - 1
        end = int(edges[i] if edges[i] > at else edges[i + 1])
        # Rows of one group keep their order of occurrence; other groups never share a window with it.
        part = order[at:end]
        first = back - pieces["anchor"][part].astype(np.int64)
        lined = np.zeros((len(part), back + length), np.uint8)
        for row, column, j in zip(lined, first.tolist(), part.tolist()):
            row[column : column + len(texts[j])] = np.frombuffer(texts[j], np.uint8)
        n = pieces["n"][part].astype(np.int64)
        columns = np.arange(back + length)
        own = (columns >= first[:, None]) & (columns < (first + n)[:, None])
        row, start, size = runs(own & ~column_sort(lined, first, n, length))
        j = part[row]
        found.append({"doc": pieces["doc"][j], "at": pieces["at"][j].astype(np.int64) + start - first[row], "n": size})
        at = end
    return joined(found, FRESH)


def covered_bytes(size: int, at: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a text lie in a window that is none of the originals listed by ``at`` and ``n``."""
    windows = size - length + 1
    if windows <= 0:
        return np.zeros(size, bool)
    edges = np.zeros(windows + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at.astype(np.int64) + n, -1)
    before = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) <= 0)]  # repeats among the windows before each
    here = np.arange(size)
    return before[np.minimum(here + 1, windows)] > before[np.maximum(here - length + 1, 0).clip(max=windows)]


def original_windows(rows: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Packed rows (``FRESH``) with the windows of each document that occur
    nowhere earlier, by bucket of the document; and the number of buckets.
    ``rows`` has ``id`` and ``bytes``; any other columns are only there so that
    the rows are shuffled once for this and for what the caller does with them."""
    bare = rows.select("id", "bytes")
    sc = rows.sparkSession.sparkContext

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for b in batches:
            yield from zip(b.column(0).to_pylist(), b.column(1).to_pylist())

    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, keys = 0, []

        def counted(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
            nonlocal size
            for doc, text in texts:
                size += len(text)
                yield doc, text

        for p in text_pieces(counted(texts(batches)), length, np.empty(0, np.uint64)):
            keys.append(p["key"])
        key, n = np.unique(np.concatenate(keys or [np.empty(0, np.uint64)]), return_counts=True)
        often = n >= REPORTED
        yield pa.RecordBatch.from_pydict({
            "key": pa.array([-1, -2, *key[often].astype(np.int64)], pa.int64()),
            "n": pa.array([size, int(n.sum()), *n[often]], pa.int64()),
        })

    counts = saved(bare.mapInArrow(census, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "anchors")
    found = {r["key"]: r["n"] for r in counts.where((F.col("key") < 0) | (F.col("n") >= COMMON)).collect()}
    size, pieces = found.pop(-1, 0), found.pop(-2, 0)
    # At most one common anchor for each COMMON pieces of the corpus.
    common = sc.broadcast(np.array(sorted(found), np.uint64))
    key_buckets, doc_buckets = 1 + pieces // BUCKET_PIECES, 1 + size // BUCKET_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sent() -> pa.RecordBatch:
            part = earliest(joined(held, PIECE))
            return packed_rows(bucket_of(part["key"], key_buckets), part, PIECE)

        for p in text_pieces(texts(batches), length, common.value):
            held.append(p)
            n += len(p["key"])
            if n > BUCKET_PIECES:
                yield sent()
                held, n = [], 0
        if held:
            yield sent()

    def compare(table: pa.Table) -> pa.Table:
        part = earliest(unpacked(table, PIECE))
        key = part["key"]
        alike = np.zeros(len(key), bool)  # other texts have the same anchor
        alike[1:] |= key[1:] == key[:-1]
        alike[:-1] |= key[1:] == key[:-1]
        parts = []
        for differ in (False, True):
            some = {k: v[alike == differ] for k, v in part.items()}
            b = packed_rows(bucket_of(mixed(some["doc"]), doc_buckets), some, PIECE)
            parts.append(b.append_column("differ", pa.array([differ] * b.num_rows, pa.bool_())))
        return pa.Table.from_batches(parts)

    gathered = bare.mapInArrow(cut, schema_of(PIECE)).groupBy("bucket")
    compared = saved(gathered.applyInArrow(compare, schema_of(PIECE) + ", differ boolean"), "pieces")
    alone = compared.where("NOT differ").select("bucket", *(n for n, _ in FRESH))

    def fetch(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        p = unpacked(wanted, PIECE)
        text_of = dict(zip(texts["id"].to_pylist(), texts["bytes"].to_pylist())) if len(p["key"]) else {}
        passages = [text_of[d][a : a + n + length - 1] for d, a, n in zip(p["doc"].tolist(), p["at"].tolist(), p["n"].tolist())]
        columns = {k: pa.array(p[k].astype(np.int64), pa.int64()) for k in ("key", "doc", "at", "n", "anchor")}
        return pa.table({"bucket": pa.array(bucket_of(p["key"], key_buckets), pa.int64()), **columns, "passage": pa.array(passages, pa.binary())})

    def line_up(table: pa.Table) -> pa.Table:
        p = {k: table[k].to_numpy() for k in ("key", "doc", "at", "n", "anchor")}
        fresh = fresh_in_groups(p, table["passage"].to_pylist(), length)
        return pa.Table.from_batches([packed_rows(bucket_of(mixed(fresh["doc"]), doc_buckets), fresh, FRESH)])

    wanted = compared.where("differ").drop("differ")
    passages = by_bucket(rows, doc_buckets).cogroup(wanted.groupBy("bucket")).applyInArrow(
        fetch, "bucket long, key long, doc long, at long, n long, anchor long, passage binary"
    )
    return alone.unionByName(passages.groupBy("bucket").applyInArrow(line_up, schema_of(FRESH))), doc_buckets


def by_bucket(rows: DataFrame, buckets: int):
    """Documents grouped as ``bucket_of`` deals their ids."""
    return rows.withColumn("bucket", F.pmod(mixed(F.col("id")), F.lit(buckets))).groupBy("bucket")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``id``, a number for each document (``given``, ``bytes``) in the order of ``given``.

    That is the given id itself unless different texts share one.
    """
    id, text = F.coalesce("given", F.lit(NO_ID)), F.xxhash64("bytes")
    texts = rows.groupBy(id.alias("id")).agg(F.min(text).alias("least"), F.max(text).alias("most"))
    if texts.where("least < most").isEmpty():
        return rows.withColumn("id", id)
    rows = rows.withColumns({"id": id, "digest": F.md5("bytes")})
    ranked = rank_within(rows.select("id", "digest").distinct(), ["id", "digest"])
    joined = rows.join(ranked, ["id", "digest"]).drop("id", "digest").withColumnRenamed("position", "id")
    return saved(joined, "numbered")


def cut_repeats(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: tuple[str, ...] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Strings are judged on the texts as given, not on what is left of them.
    Returns ``<id_col>, n_bytes, n_removed, n_spans, kept`` (the remaining
    bytes) per row, and the columns named by ``carried`` as one struct. With
    ``whole_characters`` a character that was cut in part is not kept. A null
    text is empty, and texts shorter than ``length`` stay whole. Rows that
    repeat both id and text are one document, each listed with the same result.
    Different texts with one id are documents of their own, in an order that
    follows from the texts; those without an id come before all others.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("given"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("bytes"),
        *([F.struct(*map(named, carried)).alias("carried")] if carried else []),
    )
    rows = numbered(rows)
    fresh, buckets = original_windows(rows, length)

    def cut(texts: pa.Table, originals: pa.Table) -> pa.Table:
        p = unpacked(originals, FRESH)
        order = np.argsort(p["doc"], kind="stable")
        doc, at, n = (p[k][order] for k in ("doc", "at", "n"))
        ids = texts["id"].to_numpy()
        out = []
        for text, a, b in zip(texts["bytes"].to_pylist(), np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")):
            size = len(text)
            gone = covered_bytes(size, at[a:b], n[a:b], length)
            removed = int(gone.sum())
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            if removed:
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                text = text.decode("utf-8", "ignore").encode() if whole_characters else text
            out.append((size, removed, spans, text))
        columns = dict(zip(("n_bytes", "n_removed", "n_spans"), (pa.array([r[i] for r in out], pa.int64()) for i in range(3))))
        columns["kept"] = pa.array([r[3] for r in out], pa.binary())
        return pa.table({"id": texts["given"], **columns, **({"carried": texts["carried"]} if carried else {})})

    schema = StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType([*schema, *(f for f in rows.schema if f.name == "carried")])
    found = by_bucket(rows, buckets).cogroup(fresh.groupBy("bucket")).applyInArrow(cut, schema)
    return found.withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their texts; see ``cut_repeats``.
    A character that was cut in part goes as a whole, and a null text becomes empty."""
    others = tuple(c for c in docs.columns if c != text_col)
    cut = cut_repeats(docs, length, id_col, text_col, others, whole_characters=True)
    columns = [F.col("kept").cast("string").alias(c) if c == text_col else F.col("carried")[c].alias(c) for c in docs.columns]
    return cut.select(*columns)


def run_find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier place already holds, and a digest of the rest."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
