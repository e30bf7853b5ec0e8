"""Every operator on odd rows, repeated rows, clashing columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from objectloom.llm import language, manifest, mixture, packing, phrases, quality, repeats, simhash, tokens, topk, urls, warc
from objectloom.session import new_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, id long, bits long, key string, n long, length long, kept string"
# Made-up texts for the test.
ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", None),
    (4, "the cat and the dog sat on the mat by the door", "en", "a"),
    (4, "the cat and the dog sat on the mat by the door", "en", "a"),
    (5, "le chat et le chien sont sur le tapis de la porte", "fr", "b"),
    (6, "word and more words " * 20_000, "en", "b"),
    (None, "12345 %%% 漢字 \U0001f600 e\u0301", "de", "c"),
]


def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs):
    path = new_work_dir(docs.sparkSession, "warc")
    return warc.read_warc(warc.write_warc(docs, path, "doc_id", "source", "text"))


OPERATORS = {
    "language": lambda d: language.predict(d, language.fit(d)),
    "quality": lambda d: quality.judge_documents(d, quality.fit_rules(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "near_duplicates": simhash.near_duplicates,
    "repeats": repeats.cut_repeats,
    "without_repeats": repeats.without_repeats,
    "packing": lambda d: packing.pack_documents(d, word_file()),
    "urls": lambda d: urls.judge_urls(d, urls.SITE_RULES, "doc_id", "text"),
    "warc": round_trip,
    "mixture": lambda d: mixture.mix(d, mixture.corpus_dimensions()),
    "phrases": phrases.cut_repeated_phrases,
    "manifest": lambda d: manifest.proofs(manifest.build_manifest(d, manifest.row_digest(["doc_id", "text"]), "lang", "doc_id")),
    "tokens": lambda d: tokens.count_tokens(d, byte_file()),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 7, 7, "k", 7, 7, "x") for r in ROWS], COLUMNS).repartition(3).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_answered(odd, name):
    found = OPERATORS[name](odd).collect()
    assert len(found) >= len(ROWS)
    if name != "packing":
        assert len(found) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(odd, name):
    assert OPERATORS[name](odd.where("doc_id = -1")).collect() == []


def test_vectors_with_odd_components(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = [tuple(r) for r in topk.search(df, F.lit(True), k=2).orderBy("query_id", "rank").collect()]
    one = 64 * 64
    assert found == [(6, 1, 7, 5 * one), (6, 2, 8, 3 * one), (7, 1, 6, 5 * one), (7, 2, 8, 3 * one), (8, 1, 6, 3 * one), (8, 2, 7, 3 * one)]
    assert topk.search(df.where("vec_id = 1"), F.lit(True)).collect() == []


def test_vectors_that_share_an_id_count_once(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 5.0]), (1, None), (2, [3.0, 0.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.search(df, F.col("vec_id") % 20 == 0, k=5, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(20, 1, 2, 3), (20, 2, 1, 2)]


def test_a_repeated_id_is_one_sample(spark):
    df = spark.createDataFrame([(1, "a", "en")] * 500 + [(1, "b", "en"), (2, "c", "fr")], "doc_id long, text string, lang string")
    assert sorted(map(tuple, language.sample(df, 1_000, "doc_id", "text", "lang").collect())) == [("b", "en"), ("c", "fr")]
