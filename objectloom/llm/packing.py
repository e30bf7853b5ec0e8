"""Pack tokenized documents into training sequences with little padding.

Only lengths decide a packing, and there are at most ``max_len`` of them. The
histogram of piece lengths is packed on the driver, longest first and always
onto the shortest open pack that has room; what comes out is a short list of
patterns ("1,400 + 600 + 48 tokens, 312 times"). Documents then find their
place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objectloom.llm.vocab import LETTER, NUMBER, OTHER, UNCOMMON, added_strings, byte_letters, load_tokenizer, read_tokenizer
from objectloom.session import new_work_dir
from objectloom.sources.tables import read_table

# How the word-end vocabulary splits lower-cased text.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{LETTER}+|{NUMBER}|{OTHER}+")
CACHE_ENTRIES = 500_000
# Pieces of equal length that one task ranks.
RANK_BLOCK = 100_000


class PieceIds(dict):
    """Ids of each piece as little-endian unsigned 32-bit integers, remembered up to a bound."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([t.id for t in self.model.tokenize(byte_letters(piece))], "<u4").tobytes()
        if len(self) < CACHE_ENTRIES:
            self[piece] = ids
        return ids


def text_encoder(spec: str):
    """A function from one text to its token ids, four bytes each."""
    tok = load_tokenizer(spec)
    special = added_strings(tok)
    ids_of = PieceIds(tok.model).__getitem__

    def encode(text: str) -> bytes:
        if UNCOMMON.search(text) or any(s in text for s in special):
            return np.array(tok.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(ids_of, PIECES.findall(text.lower())))

    return encode


def cut_pieces(docs: DataFrame, tokenizer_path: str, max_len: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut it into pieces of at most ``max_len`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for b in batches:
            rows = []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * max_len):
                    part = ids[at : at + 4 * max_len]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack_histogram(counts: dict[int, int], max_len: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns ``(times used, [(length, copies), ...])`` for ``counts`` pieces of each length.

    Lengths are placed longest first, each onto the shortest packs, as long as
    it fits there. Otherwise packs are opened: as many as this length needs,
    or as the tokens still to come need beyond the room in open packs.
    """
    packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    serial = count()
    coming = sum(length * n for length, n in counts.items())
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= max_len:
                total, _, times, parts = heapq.heappop(packs)
                if times > left:
                    heapq.heappush(packs, (total, next(serial), times - left, parts))
                    times = left
                last, copies = parts[-1]
                parts = [*parts[:-1], (last, copies + 1)] if last == length else [*parts, (length, 1)]
            else:
                times = min(left, max(-(-left // (max_len // length)), -(-(coming - room) // max_len)))
                total, parts = 0, [(length, 1)]
                room += times * max_len
            heapq.heappush(packs, (total + length, next(serial), times, parts))
            left -= times
            coming -= times * length
            room -= times * length
    return [(times, parts) for _, _, times, parts in sorted(packs)]


def pattern_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """One row per pattern part: length, first rank it takes, copies per
    sequence, first sequence, offset in the sequence; sorted by length and rank."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, parts in patterns:
        offset = 0
        for length, copies in parts:
            rank = taken.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            taken[length] = rank + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def rank_by_length(pieces: DataFrame, blocks: int) -> DataFrame:
    """Add ``rank``, from 0, among the pieces of equal length. Each length is
    ranked in ``blocks`` parts, so that a very common one is no single task."""
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("length", "block").count()
    starts = sizes.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "block").orderBy("id", "start")
    ranked = keyed.withColumn("nth", F.row_number().over(within) - 1)
    return ranked.join(starts, ["length", "block"]).withColumn("rank", F.col("first") + F.col("nth"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_len: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every token of ``docs`` into sequences of at most ``max_len`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there. Documents
    longer than a sequence are cut. A null or empty text is the end id alone;
    repeated rows are packed each; further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    cut_pieces(docs, tokenizer_path, max_len, end_id, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most max_len rows
    slots = pattern_slots(pack_histogram(counts, max_len))
    blocks = 1 + max(counts.values(), default=0) // RANK_BLOCK
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    order = slots[:, 0] << 44 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            _, first, copies, sequence, offset = slots[np.searchsorted(order, length << 44 | rank, "right") - 1].T
            nth = rank - first
            found = [pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in names[:5]), *found], names=names)

    placed = rank_by_length(pieces, blocks).select(*names[:5], "rank")
    return placed.mapInArrow(place, ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_col)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
