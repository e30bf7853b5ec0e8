"""Manifests and proofs, compared with trees built one level at a time."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from objectloom.llm import manifest

COLUMNS = "doc_id long, lang string, text string, digest string, position long, n long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over ``nodes`` and, for each, the digests beside its way up."""
    beside = [[] for _ in nodes]
    level, at = nodes, list(range(len(nodes)))
    while len(level) > 1:
        for i, place in enumerate(at):
            beside[i] += level[place ^ 1 : (place ^ 1) + 1]
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], beside


def by_hand(rows):
    """``(doc_id, leaf, subroot, proof)`` of each row, and the root."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    done = []
    for name in names:
        ordered = sorted(((r[0] is not None, r[0] or 0, leaf(*r)) for r in groups[name]))
        done.append((ordered, *tree([o[2] for o in ordered])))
    root, above = tree([d[1] for d in done])
    return root, [
        (o[1] if o[0] else None, o[2], subroot, "".join(path + top))
        for (ordered, subroot, paths), top in zip(done, above)
        for o, path in zip(ordered, paths)
    ]


def proved(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], COLUMNS).repartition(3)
    made = manifest.build_manifest(docs, manifest.row_digest(["doc_id", "lang", "text"]), "lang", "doc_id", F.col("doc_id"), **options)
    found = manifest.proofs(made).withColumn("up", manifest.root_from(F.col("digest"), F.col("siblings")))
    return made, found.select("carried", "digest", "subroot", manifest.sibling_digests(F.col("siblings")), "up").collect()


@pytest.mark.parametrize("digit", [2, 10])
def test_same_as_trees_built_by_level(spark, digit):
    sizes = {None: 5, "": 1, "en": 17, "é": 8, "zh": 3} if digit < 10 else {"en": 1_030, "fr": 2}
    rows = [(i, lang, random.Random(i).choice([None, "", "text", "漢"])) for lang, n in sizes.items() for i in range(n)]
    root, expected = by_hand(rows)
    made, found = proved(spark, rows, digit=digit)
    assert made.root == root
    assert sorted((tuple(r[:4]) for r in found), key=str) == sorted(expected, key=str)
    assert {r["up"] for r in found} == {root}


def test_repeated_rows_null_ids_and_single_groups(spark):
    for rows in ([(1, "en", "a")], [(None, None, None)], [(1, "en", "a")] * 5 + [(None, "en", "b"), (1, "en", "b"), (2, "fr", None)]):
        root, expected = by_hand(rows)
        made, found = proved(spark, rows)
        assert made.root == root
        assert sorted((tuple(r[:4]) for r in found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    made, found = proved(spark, [])
    assert made.root is None and found == []


def test_some_leaves_only_and_changed_leaves(spark):
    rows = [(i, "en", str(i)) for i in range(40)]
    made, _ = proved(spark, rows)
    asked = made.leaves.where("position IN (3, 39)").select("tree", "position", F.lit(leaf(3, "en", "3")).alias("seen"))
    found = manifest.proofs(made, asked).select("position", manifest.root_from(F.col("seen"), F.col("siblings")).alias("up"))
    assert {r["position"]: r["up"] == made.root for r in found.collect()} == {3: True, 39: False}
