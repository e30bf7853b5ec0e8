"""Find and remove passages of words that occur earlier in a corpus.

A passage is repeated when a window of ``length`` consecutive words in it also
starts somewhere earlier. Texts are dealt into blocks of a few megabytes:

1. Every window names one short phrase of its own words, the one of smallest
   hash. Equal windows name equal phrases, so a window can only recur where its
   phrase does. Phrases are counted by their text over all blocks, and those
   named at two or more places are confirmed as recurring.
2. Each block gets the recurring phrases that were named in it, as one shard of
   the phrase book. They are compiled into an Aho-Corasick automaton over words,
   and all documents of the block are streamed through it once. It finds every
   occurrence, and with them the windows that may recur.
3. Those windows meet by digest; all but the first occurrence are repeats. A
   block sends its own first occurrence of a window only, so one that a third
   of all documents share makes no more rows than there are blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.repeats import Arrays, numbered, packed_rows, smallest_within, unpacked
from objectloom.sources.tables import read_table

# Bytes of text in a block, which one task holds in memory.
BLOCK_BYTES = 4 << 20
PLACE = np.uint64(0xFFFFFFFF)
# A window's digest and place, as they are packed for a shuffle.
PLACED = [("doc", np.int64), ("at", np.uint32)]
WINDOW = [("high", np.uint64), ("low", np.uint64), *PLACED]


class Words:
    """The words of some documents one after another, in order of the documents' ids."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        ids, texts = table["id"].to_numpy()[order], table["bytes"].to_pylist()
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.empty(0, int)
        self.docs = ids[first]
        split = [texts[i].split() for i in order[first]]
        self.sizes = np.array([len(w) for w in split], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = [w for doc in split for w in doc]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each word."""
        known = dict.fromkeys(self.words)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, known)), np.uint64).reshape(-1, 2)
        known.update(zip(known, range(len(known))))
        at = np.fromiter(map(known.__getitem__, self.words), np.int64, len(self.words))
        return digests[at, 0], digests[at, 1]

    def windows(self, length: int) -> np.ndarray:
        """Where a window starts that lies within one document."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        long = self.sizes >= length
        edges[self.starts[long]] += 1
        np.add.at(edges, (self.starts + self.sizes)[long] - length + 1, -1)
        return np.flatnonzero(np.cumsum(edges) > 0)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    mix, have = np.uint64(0xD6E8FEB86659FD93), 1
    while have < size:
        step = min(have, size - have)
        words = words[:-step] * mix + words[step:]
        words ^= words >> np.uint64(31)
        have += step
    return words * np.uint64(0x9E3779B97F4A7C15)


def named_phrases(words: Words, length: int, phrase: int) -> tuple[np.ndarray, list[bytes]]:
    """A hash and the text of each phrase that the windows of ``words`` name;
    one named at several places is listed that often."""
    windows = words.windows(length)
    if not len(windows):
        return np.empty(0, np.uint64), []
    grams = run_hashes(words.hashes()[0], phrase)
    # Of equal hashes within a window the first counts, in every copy of the window.
    packed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    places = np.unique(smallest_within(packed, length - phrase + 1)[windows] & PLACE).astype(np.int64)
    return grams[places], [b" ".join(words.words[at : at + phrase]) for at in places.tolist()]


def located(words: Words, phrases: Iterable[bytes]) -> np.ndarray:
    """The words with which one of ``phrases`` ends, by streaming all documents through their automaton."""
    book = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for text in phrases:
        # One character for each byte, and a space on both sides so that only whole words match.
        book.add_word(f" {text.decode('latin-1')} ", 1)
    if not len(book):
        return np.empty(0, np.int64)
    book.make_automaton()
    # A phrase found across the border of two documents lies in no window and does no harm.
    text = f" {b' '.join(words.words).decode('latin-1')} "
    ends = np.fromiter((end for end, _ in book.iter(text)), np.int64)
    return np.searchsorted(np.cumsum(np.fromiter(map(len, words.words), np.int64) + 1), ends)


def candidate_windows(words: Words, phrases: Iterable[bytes], length: int, phrase: int) -> tuple[Arrays, np.ndarray]:
    """Windows that hold one of ``phrases`` (``WINDOW``), and which of them have an equal one before."""
    seen = np.zeros(len(words.words) + 1, np.int64)
    seen[located(words, phrases) + 1] = 1
    seen = np.cumsum(seen)  # phrases that end before each word
    at = words.windows(length)
    at = at[seen[at + length] > seen[at + phrase - 1]]
    if not len(at):
        return {name: np.empty(0, kind) for name, kind in WINDOW}, np.empty(0, bool)
    high, low = (run_hashes(h, length)[at] for h in words.hashes())
    order = np.lexsort((low, high))
    again = np.zeros(len(at), bool)
    again[order[1:]] = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
    own = np.searchsorted(words.starts + words.sizes, at, "right")
    return {"high": high, "low": low, "doc": words.docs[own], "at": at - words.starts[own]}, again


def not_first(windows: Arrays) -> np.ndarray:
    """Which windows occur in a smaller document, or further up in the same one."""
    order = np.lexsort((windows["at"], windows["doc"], windows["low"], windows["high"]))
    high, low = windows["high"][order], windows["low"][order]
    again = np.zeros(len(order), bool)
    again[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return again


def covered(size: int, at: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` words lie in the windows that start at ``at``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at.astype(np.int64) + length, -1)
    return np.cumsum(edges[:-1]) > 0


def cut_repeated_phrases(
    docs: DataFrame, length: int = 20, phrase: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Words are what lies between ASCII white space. Earlier means in a document
    with a smaller id, or further up in the same one; windows are judged on the
    texts as given. Returns ``<id_col>, n_words, n_removed, kept`` per row, with
    the remaining words joined by single spaces. A null text has no words, and
    texts shorter than ``length`` words stay whole. Rows that repeat both id and
    text are one document, each listed with the same result. Different texts
    with one id are documents of their own, in an order that follows from the
    texts; those without an id come before all others. ``phrase``, at most
    ``length``, is the number of words in the phrases searched for.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("given"), F.coalesce(text_col, F.lit("")).cast("binary").alias("bytes")
    )
    size = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("block")
    # Used three times below with the same columns, so that the texts are shuffled once.
    blocks = numbered(rows).select(block, "given", "id", "bytes").groupBy("block")

    def name(texts: pa.Table) -> pa.Table:
        hashes, phrases = named_phrases(Words(texts), length, phrase)
        lists = defaultdict(list)
        for bucket, text in zip((hashes % np.uint64(buckets)).tolist(), phrases):
            lists[bucket].append(text)
        packed = [zstandard.compress(b"\n".join(texts), 1) for texts in lists.values()]
        columns = [pa.array(list(lists), pa.int64()), pa.repeat(texts["block"][0], len(lists)), pa.array(packed, pa.binary())]
        return pa.table(columns, ["bucket", "block", "phrases"])

    def confirm(named: pa.Table) -> pa.Table:
        counts = Counter()
        for packed in named["phrases"]:
            counts.update(zstandard.decompress(packed.as_py()).split(b"\n"))
        kept = []
        for packed in named["phrases"]:
            texts = dict.fromkeys(zstandard.decompress(packed.as_py()).split(b"\n"))
            kept.append(zstandard.compress(b"\n".join(t for t in texts if counts[t] > 1), 1))
        return pa.table([named["block"], pa.array(kept, pa.binary())], ["block", "phrases"])

    def locate(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        lists = (zstandard.decompress(packed.as_py()).split(b"\n") for packed in recurring["phrases"])
        windows, again = candidate_windows(Words(texts), (t for texts in lists for t in texts if t), length, phrase)
        parts = []
        for known in (False, True):  # repeats within the block are certain and have no need of a digest
            some = {k: v[again == known] for k, v in windows.items()}
            bucket = (some["doc"] if known else some["high"]).view(np.uint64) % np.uint64(buckets)
            some |= {"high": some["high"][:0], "low": some["low"][:0]} if known else {}
            part = packed_rows(bucket.astype(np.int64), some, PLACED if known else WINDOW)
            for name in ("high", "low") if known else ():
                part = part.append_column(name, pa.array([b""] * part.num_rows, pa.binary()))
            part = part.append_column("known", pa.array([known] * part.num_rows, pa.bool_()))
            parts.append(part.select(["bucket", "high", "low", "doc", "at", "known"]))
        table = pa.Table.from_batches(parts)
        return table.append_column("block", pa.repeat(texts["block"][0], table.num_rows))

    def settle(table: pa.Table) -> pa.Table:
        known, open = table.filter(table["known"]), table.filter(pc.invert(table["known"]))
        windows = unpacked(open, WINDOW)
        block = np.repeat(open["block"].to_numpy(), pc.divide(pc.binary_length(open["at"]), 4).to_numpy())
        again = not_first(windows)
        found = packed_rows(block[again], {k: windows[k][again] for k, _ in PLACED}, PLACED)
        found = pa.Table.from_batches([found]).rename_columns(["block", "doc", "at"])
        return pa.concat_tables([found, known.select(["block", "doc", "at"])])

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        repeats = unpacked(repeats, PLACED)
        order = np.argsort(repeats["doc"], kind="stable")
        doc, at = repeats["doc"][order], repeats["at"][order]
        ids = texts["id"].to_numpy()
        out = []
        for text, a, b in zip(texts["bytes"].to_pylist(), np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")):
            words = text.split()
            total = len(words)
            if b > a:
                words = list(compress(words, ~covered(total, at[a:b], length)))
            out.append((total, total - len(words), b" ".join(words)))
        kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
        return pa.table({id_col: texts["given"], **{k: pa.array([r[i] for r in out], t) for i, (k, t) in enumerate(kinds.items())}})

    named = blocks.applyInArrow(name, "bucket long, block long, phrases binary")
    recurring = named.groupBy("bucket").applyInArrow(confirm, "block long, phrases binary")
    windows = blocks.cogroup(recurring.groupBy("block")).applyInArrow(
        locate, "bucket long, high binary, low binary, doc binary, at binary, known boolean, block long"
    )
    repeats = windows.groupBy("bucket").applyInArrow(settle, "block long, doc binary, at binary")
    result = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        cut, f"`{id_col}` long, n_words long, n_removed long, kept binary"
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def run_cut_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier place already holds, and a digest of the rest."""
    cut = cut_repeated_phrases(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
