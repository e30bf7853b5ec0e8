"""Vectors, urls, archives and mixtures against plain Python."""

import base64
import hashlib
import io
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from objectloom.llm import mixture, topk, urls, warc
from objectloom.sources.tables import read_table


def test_nearest_vectors_equal_all_scores(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").collect()
    ids = np.array([r["vec_id"] for r in rows])
    table = np.floor(64 * np.array([r["embedding"] for r in rows], float)).astype(int)
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = table @ table[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:20]
        want += [(int(ids[i]), n, int(ids[j]), int(score[j])) for n, j in enumerate(best, 1)]
    assert sorted(map(tuple, topk.run_nearest_vectors(spark, sf001).collect())) == sorted(want)


def test_blocks_are_pruned_without_losing_rows():
    """Rows in clusters, so that most blocks cannot hold a best row."""
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.integers(-60, 60, (40, 8)), 50, axis=0) + rng.integers(-2, 3, (2000, 8))
    ids = np.arange(2000)
    query, _, score = topk.best_in_range(rows[::100], ids[::100], rows, ids, 5)
    full = rows[::100] @ rows.T
    full[np.arange(20), ids[::100]] = -(10**9)
    assert (score.reshape(20, 5) == -np.sort(-full, axis=1)[:, :5]).all() and len(query) == 100


def plain_verdict(url, rules):
    _, found, rest = (url or "").partition("://")
    m = re.match(r"([^/?#]*)([^?#]*)", rest, re.S)
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if found else ("", "")
    fits = [(len(r.key), r.key, r.verdict) for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts(spark, sf001):
    made_up = [
        None, "", "example.com/en/", "http://", "http://com", "HTTP://A.Example.COM/en/x?y#z", "http://www.example.com/en/", "x://net/es/://q",
        "http://badexample.com/en/", "http://a.net/fr", "http://a.net/fr/?", "http://a..com/", "http://com:80/", "http://net#/es/", "http://É.NET/es/\n",
        "https://a.com?next=https://b.net/fr/x", "http://a.net#x://b.net/es/",
    ]
    pages = read_table(spark, sf001, "pages").select("page_id", "url")
    odd = spark.createDataFrame([(-i, u) for i, u in enumerate(made_up, 1)], "page_id long, url string")
    known = {r["page_id"]: r["url"] for r in pages.unionByName(odd).collect()}
    found = urls.judge_urls(pages.unionByName(odd), urls.SITE_RULES).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: plain_verdict(u, urls.SITE_RULES) for i, u in known.items()}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.build_cascade(universe, universe.where("key % 37 = 0").unionByName(spark.sql("SELECT 'absent' AS key")))
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key") % 37 == 0)).count() == 0


def test_archives_return_every_page(spark, sf001):
    pages = read_table(spark, sf001, "pages").select("page_id", "url", "html")
    copies = pages.where("page_id < 20").select((F.col("page_id") + 10_000).alias("page_id"), "url", "html")
    pages = pages.unionByName(copies)
    first, want = {}, {}
    for r in sorted(pages.collect()):
        data = (r["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        top = first.setdefault(data, r["page_id"])
        same = top == r["page_id"]
        want[f"urn:page:{r['page_id']}"] = (len(data), digest, "response" if same else "revisit", None if same else f"urn:page:{top}", data if same else None)
    found = warc.read_warc(warc.write_warc(pages, warc.new_work_dir(spark, "warc"))).collect()
    fields = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {r["record_id"]: (*(r[f] for f in fields), None if r["payload"] is None else bytes(r["payload"])) for r in found} == want


class Bytes(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_damaged_archives_are_salvaged():
    """Archives that the test damages on purpose, packed and plain."""
    import gzip

    records = [warc.warc_record(f"urn:page:{i}", "http://a.example/", f"page {i} ".encode() * 50, None) for i in range(6)]
    for pack in (gzip.compress, bytes):
        parts = [pack(r) for r in records]
        starts = np.cumsum([0, *map(len, parts)])
        data = bytearray(b"".join(parts))
        data[starts[2] + len(parts[2]) // 2] ^= 0xFF
        data = bytes(data[: starts[4]]) + b"noise" + bytes(data[starts[4] : -20])
        found = list(warc.salvage(warc.ByteSource(Bytes(data))))
        assert [r["record_id"] for r in found if "problem" not in r] == [f"urn:page:{i}" for i in (0, 1, 3, 4)]
        assert [r["position"] for r in found if "problem" in r] == [starts[2], starts[4], starts[5] + 5]
        assert sum(r["length"] for r in found) == len(data)


class Counted(Bytes):
    read_bytes = 0

    def read(self, n=-1):
        data = super().read(n)
        self.read_bytes += len(data)
        return data


def test_archives_are_read_once():
    """Many small records and a few large ones, one with a very long url."""
    import gzip

    urls = ["http://a.example/"] * 3_000 + ["http://a.example/" + "x" * 2_000_000]
    records = [warc.warc_record(f"urn:page:{i}", url, os.urandom(3_000_000 if i % 1_500 == 7 else 900), None) for i, url in enumerate(urls)]
    plain = b"".join(records)
    for data in (plain, b"".join(gzip.compress(r, 1) for r in records), gzip.compress(plain, 1)):
        file = Counted(data)
        found = list(warc.salvage(warc.ByteSource(file), with_payload=False))
        assert [r.get("record_id") for r in found] == [f"urn:page:{i}" for i in range(len(urls))]
        assert sum(r["length"] for r in found) == len(data)
        assert found[-1]["target_uri"] == urls[-1]
        assert file.read_bytes < 2 * len(data)


def test_damage_within_a_member_costs_one_record():
    """An archive packed as a whole; the test breaks one payload before packing it."""
    import gzip

    records = [warc.warc_record(f"urn:page:{i}", None, f"page {i} ".encode() * 50, None) for i in range(6)]
    records[2] = records[2].replace(b"page 2 page 2", b"page 2 page 3", 1)
    found = list(warc.salvage(warc.ByteSource(Bytes(gzip.compress(b"".join(records))))))
    assert [r.get("record_id") for r in found] == [None if i == 2 else f"urn:page:{i}" for i in range(6)]
    assert [r["problem"] for r in found if "problem" in r] == ["the payload differs from its digest"]


def test_pages_that_share_an_id_or_have_none_are_kept(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "a"), (None, "b"), (None, "c")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    found = warc.read_warc(warc.write_warc(pages, warc.new_work_dir(spark, "warc"))).collect()
    assert all(r["problem"] is None for r in found)
    held = sorted((r["record_id"], bytes(r["payload"]).decode()) for r in found if r["record_type"] == "response")
    assert held == [("urn:page:1", "a"), ("urn:page:1", "b"), ("urn:page:None", "b"), ("urn:page:None", "c")]
    assert sorted((r["record_id"], r["refers_to"]) for r in found if r["refers_to"]) == [("urn:page:2", "urn:page:1")] * 2


def test_mixture_meets_its_targets(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 + 10).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        F.when(F.col("id") % 10 < 7, "en").otherwise("fr").alias("lang"),
    )
    dimensions = [mixture.Dimension("source", F.col("source"), power=0), mixture.Dimension("lang", F.col("lang"), targets={"en": 0.5, "fr": 0.5})]
    drawn = mixture.mix(docs, dimensions).where("sampled")
    total = drawn.agg(F.sum("n_tokens")).first()[0]
    for column, share in (("source", 0.2), ("lang", 0.5)):
        for r in drawn.groupBy(column).agg(F.sum("n_tokens").alias("t")).collect():
            assert abs(r["t"] / total - share) < 0.02, r


@pytest.mark.parametrize("cells", [mixture.CELLS, 0])
def test_rare_values_get_their_shares(spark, monkeypatch, cells):
    """A hot source and a tail of small ones, one of them with a target."""
    monkeypatch.setattr(mixture, "CELLS", cells)
    tail = F.concat(F.lit("small"), F.floor(F.sqrt(F.col("id") % 1000)).cast("string"))
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"),
        F.when(F.col("id") % 1000 > 100, "hot").otherwise(tail).alias("source"), F.when(F.col("id") % 3 > 0, "en").otherwise("fr").alias("lang"),
    )
    dimensions = [mixture.Dimension("source", F.col("source"), 0, {"small3": 0.3}), mixture.Dimension("lang", F.col("lang"), 0)]
    mixed = mixture.mix(docs, dimensions)
    weight = F.sum(F.col("n_tokens") * F.col("probability"))
    total = mixed.agg(weight).first()[0]
    shares = {r[0]: r[1] / total for r in mixed.groupBy("source").agg(weight).collect()}
    assert len(shares) == 12
    assert all(abs(s - (0.3 if v == "small3" else 0.7 / 11)) < 1e-4 for v, s in shares.items()), shares
    assert all(abs(r[1] / total - 0.5) < 1e-4 for r in mixed.groupBy("lang").agg(weight).collect())


def test_samples_hold_the_first_hashes_of_each_group(spark):
    from pyspark.sql import functions as F

    from objectloom.llm.sampling import first_by_hash

    rows = spark.range(30_000).select("id", F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 > 0, "hot").alias("g"))
    rows = rows.withColumn("h", F.xxhash64("id")).cache()
    expected = {}
    for r in sorted(rows.where("g IS NOT NULL").collect(), key=lambda r: (r.h, r.id)):
        expected.setdefault(r.g, []).append(r.id)
    for most in (1, 20, 400):
        got = {}
        for r in first_by_hash(rows, "g", most, "id").orderBy("g", "n").collect():
            got.setdefault(r.g, []).append(r.id)
        assert got == {g: ids[:most] for g, ids in expected.items()}
