"""Token counts of whole texts under a byte-level BPE vocabulary.

Many pieces that a byte-level pre-tokenizer cuts from ordinary text are
vocabulary entries themselves. ``whole_tokens`` proves once, on the driver,
which entries the library encodes as exactly one token; those pieces are
counted by a dictionary lookup and only the others run through the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.vocab import LETTER, NUMBER, OTHER, UNCOMMON, added_strings, byte_letters, load_tokenizer, read_tokenizer
from objectloom.sources.tables import read_table

# How the byte-level pre-tokenizer splits text.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?{OTHER}+|\s+(?!\S)|\s+")
# Before a single space between two common characters: no piece reaches across,
# and how one side is cut does not depend on the other.
SAFE_CUT = re.compile("(?<=[!-~¡-ɏ])(?= [!-~¡-ɏ])")
CACHE_ENTRIES = 500_000


def common_and_odd(text: str) -> tuple[str, str]:
    """``text`` in two: the parts in common characters, and those around any other character.

    Both have together as many tokens as the text.
    """
    common, odd = [], []
    for part in SAFE_CUT.split(text):
        (odd if UNCOMMON.search(part) else common).append(part)
    return "".join(common), "".join(odd)


def whole_tokens(spec: str) -> list[str]:
    """Vocabulary strings that, encoded alone, give exactly one token."""
    tok = load_tokenizer(spec)
    texts = [tok.decode([i], skip_special_tokens=False) for i in range(tok.get_vocab_size())]
    texts = sorted(set(texts) - {"", *added_strings(tok)})
    return [t for t, e in zip(texts, tok.encode_batch(texts, add_special_tokens=False)) if len(e.ids) == 1]


class PieceCounts(dict):
    """Tokens of each piece: 1 for whole tokens, else merged when first seen.
    Merged pieces are remembered up to a bound; beyond it they are merged anew."""

    def __init__(self, model, whole: Iterable[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model = model
        self.room = CACHE_ENTRIES

    def __missing__(self, piece: str) -> int:
        n = len(self.model.tokenize(byte_letters(piece)))
        if self.room:
            self.room -= 1
            self[piece] = n
        return n


def text_counter(spec: str, whole: Iterable[str]):
    """A function from one text to its number of tokens."""
    tok = load_tokenizer(spec)
    special = added_strings(tok)
    count_of = PieceCounts(tok.model, whole).__getitem__

    def encoded(text: str) -> int:
        return len(tok.encode(text, add_special_tokens=False).ids)

    def count(text: str) -> int:
        if any(s in text for s in special):
            return encoded(text)
        common, odd = common_and_odd(text) if UNCOMMON.search(text) else (text, "")
        return sum(map(count_of, PIECES.findall(common))) + (encoded(odd) if odd else 0)

    return count


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Begin, end and other added tokens count only where the text spells them
    out. A null or empty text has no bytes and no tokens; repeated rows are
    counted each; further columns of ``docs`` are ignored.
    """
    spec = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(*shared.value)
        for b in batches:
            counts = [counter(t) if t else 0 for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = rows.mapInArrow(count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan context windows and training budgets."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
