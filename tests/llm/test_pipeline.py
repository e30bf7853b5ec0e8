"""The corpus pipeline, stage by stage, on documents with planted copies and passages."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from objectloom.llm import quality
from objectloom.llm.components import saved
from objectloom.sources.tables import read_table

COPY, NEAR, QUOTE, SHORT, NONE = (10**9 + i for i in range(5))


@pytest.fixture(scope="module")
def stages(spark, sf0001):
    """What goes into the first stage and what comes out of each."""
    docs = read_table(spark, sf0001, "documents")
    long = docs.where("lang = 'en' AND n_chars BETWEEN 1500 AND 4000").orderBy("doc_id").limit(2).collect()
    first, other = long
    # Made up for the test: an exact copy, a near copy, a text that quotes another, and two that say nothing.
    fresh = " ".join(f"number {i} follows {i * i} on line {i % 17}" for i in range(150))
    planted = [(COPY, first.text), (NEAR, first.text + " end"), (QUOTE, fresh + other.text[:900]), (SHORT, "too short"), (NONE, None)]
    rows = spark.createDataFrame(planted, "doc_id long, text string").select(
        *(c if c in ("doc_id", "text") else F.length("text").cast("long").alias(c) if c == "n_chars" else F.lit("en" if c == "lang" else "made").alias(c) for c in docs.columns)
    )
    # Names that the stages use themselves.
    clashing = {"n_words": F.lit(-1), "_w": F.lit("w"), "Kept": F.lit("k"), "n_tokens": F.col("doc_id"), "sampled": F.lit(None).cast("string"), "a.b": F.lit(0)}
    made = saved(docs.unionByName(rows).withColumns(clashing), "made-documents")
    results = [made]
    for name, stage in corpus_pipeline.STAGES:
        results.append(saved(stage(spark, results[-1], sf0001), "tested-stage"))
    return first, other, results


def texts(df):
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


def test_stages_keep_every_column(stages):
    _, _, (made, *results) = stages
    for df in results[:-1]:
        assert df.columns == made.columns
        assert df.where("n_words <> -1 OR _w <> 'w' OR Kept <> 'k' OR n_tokens <> doc_id OR sampled IS NOT NULL OR `a.b` <> 0").isEmpty()


def test_rejected_documents_go(stages, spark, sf0001):
    _, _, (made, good, *_) = stages
    rules = quality.fit_rules(made, read_table(spark, sf0001, "labels"))
    judged = quality.judge_documents(made.select("doc_id", "text"), rules)
    assert texts(good) == texts(judged.where("kept"))
    assert not {SHORT, NONE} & texts(good).keys() and {COPY, NEAR, QUOTE} <= texts(good).keys()


def test_one_of_each_group_of_copies_stays(stages):
    first, _, (_, good, single, *_) = stages
    before, after = texts(good), texts(single)
    assert after.items() <= before.items()
    assert first.doc_id not in after or not {COPY, NEAR} & after.keys()
    assert set(before.values()) - {before[NEAR], first.text} >= set(after.values()) - {before[NEAR], first.text}
    assert len(set(after.values())) == len(after)


def test_repeated_passages_are_cut(stages):
    _, other, (_, _, single, cut, *_) = stages
    before, after = texts(single), texts(cut)
    assert before.keys() == after.keys()
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    assert other.text[100:800] in before[QUOTE] and other.text[100:800] not in after[QUOTE]
    assert after[QUOTE].startswith("number 0 follows 0 on line 0")


def test_the_mixture_and_the_packs_hold_whole_documents(stages):
    from tokenizers import Tokenizer

    _, _, (_, _, _, cut, mixed, packed) = stages
    drawn = texts(mixed)
    assert drawn and drawn.items() <= texts(cut).items()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in drawn.items()}
    assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == want
