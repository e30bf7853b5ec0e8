"""Repeated passages of words, compared with a search that goes through every window."""

import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest

from objectloom.llm import phrases


def by_hand(rows, length):
    """``(id, n_words, n_removed, kept)`` for rows with different ids, in order of id."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        out.append((doc, len(words), sum(gone), b" ".join(kept).decode()))
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, phrases.cut_repeated_phrases(docs, **options).collect()), key=str)


@pytest.mark.parametrize("length, phrase", [(5, 3), (6, 6), (20, 8), (1, 1)])
def test_same_as_a_search_of_every_window(spark, monkeypatch, length, phrase):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    rng = random.Random(length)
    passages = [" ".join(rng.choice("abcdefg") * rng.randint(1, 2) for _ in range(rng.randint(1, 40))) for _ in range(12)]
    rows = [(i, rng.choice(" \n\t").join(rng.choices(passages, k=rng.randint(0, 5)))) for i in range(0, 400, 2)]
    rows += [(1, None), (3, ""), (5, "one  two three\x0bfour"), (7, "again " * 300), (9, "again " * 45 + "é 漢字")]
    assert found(spark, rows, length=length, phrase=phrase) == sorted(by_hand(rows, length), key=str)


def test_rows_that_share_an_id_or_have_none(spark):
    text = " ".join(map(str, range(30)))
    rows = [(4, text), (4, text), (4, text + " more"), (None, text), (9, text)]
    out = found(spark, rows)
    assert [r[:3] for r in out if r[0] is None] == [(None, 30, 0)]
    assert [r[:3] for r in out if r[0] == 9] == [(9, 30, 30)]
    assert sorted(r[1:3] for r in out if r[0] == 4) == [(30, 30), (30, 30), (31, 30)]


def test_whole_table(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "documents.parquet")).to_pydict()
    expected = {(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in by_hand(zip(table["doc_id"], table["text"]), 20)}
    assert {tuple(r) for r in phrases.run_cut_repeated_phrases(spark, sf0001).collect()} == expected
