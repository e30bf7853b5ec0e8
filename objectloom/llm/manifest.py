"""A tamper-evident manifest of a table: one digest for all rows, and short proofs for each.

Rows become leaves, ordered within their group. Every two neighbours are hashed
into their parent until one digest, the group's root, is left; the roots of all
groups are hashed the same way into one root for the table.

What is stored is a table of records, ``digest`` to ``children``. A record spans
``digit`` levels of a tree, ten by default, so its up to 1,024 children are the
nodes that many levels further down. Proofs are found by descending from the root: the digits of
a leaf's rank select a child of each record, and the nodes beside that path are
collected. Leaves that share the upper part of their path descend it together,
so no record is looked up by more than its own children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom.llm.components import saved
from objectloom.operators.layout import rank_within


@dataclass
class Manifest:
    """``records``: digest, children. ``groups``: tree, digest and number of leaves of
    each group, and its place among them. ``leaves``: tree, position, digest and what
    was carried along. ``root``: the digest of everything, none for an empty table.
    ``digit``: the levels that a record spans."""

    records: DataFrame
    groups: DataFrame
    leaves: DataFrame
    root: str | None
    digit: int


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 in hex over the values as text, each with its length in bytes in front, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def record_height(leaves: int, below: int, digit: int) -> int:
    """Levels that a record spans with ``below`` records under it, in a tree of that many leaves."""
    return min(digit, (leaves - 1).bit_length() - digit * below)


def levels_above(children: list[str], height: int) -> list[list[str]]:
    """``children`` and the nodes on each of the ``height`` levels above them."""
    levels = [children]
    for _ in range(height):
        nodes = levels[-1]
        levels.append([hashed("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)])
    return levels


def beside_path(levels: list[list[str]], child: int) -> list[str]:
    """The nodes beside the path to ``child``, from the top down: ``<`` and the digest
    if it stands before the path's node, ``>`` if after it, nothing for an only child."""
    found = []
    for height in range(len(levels) - 2, -1, -1):
        other = (child >> height) ^ 1
        side = "<" if other < child >> height else ">"
        found.append(side + levels[height][other] if other < len(levels[height]) else "")
    return found


def fold_page(below: int, digit: int) -> Callable[[pa.Table], pa.Table]:
    """Makes one record of neighbouring nodes that have ``below`` records under them."""

    def fold(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        first, children = nodes.slice(0, 1).to_pylist()[0], nodes["digest"].to_pylist()
        root = levels_above(children, record_height(first["n"], below, digit))[-1][0]
        record = {"tree": first["tree"], "position": first["position"] >> digit, "n": first["n"], "digest": root, "children": children}
        return pa.Table.from_pylist([record])

    return fold


def build_trees(leaves: DataFrame, digit: int) -> tuple[DataFrame, DataFrame]:
    """``digest, children`` of all records above ``leaves`` (tree, position, digest),
    and ``tree, digest, n`` with each tree's root and number of leaves."""
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select("tree", "position", "digest").join(sizes, "tree")
    pages, below = [], 0
    while not pages or largest > 1 << digit * below:
        grouped = nodes.groupBy("tree", F.shiftright("position", digit))
        schema = "tree string, position long, n long, digest string, children array<string>"
        page = saved(grouped.applyInArrow(fold_page(below, digit), schema), "manifest").withColumn("below", F.lit(below))
        pages.append(page)
        below += 1
        nodes = page.where(F.col("n") > 1 << digit * below).select("tree", "position", "digest", "n")
    every = pages[0]
    for page in pages[1:]:
        every = every.unionByName(page)
    top = F.col("n") <= F.pow(F.lit(2.0), digit * (F.col("below") + 1))
    # Equal parts of the trees are one record. A tree with one leaf needs none.
    records = every.where("n > 1").select("digest", "children").dropDuplicates(["digest"])
    return records, every.where(top).select("tree", "digest", "n")


def build_manifest(rows: DataFrame, digest: Column, group_col: str, order_col: str, carried: Column | None = None, digit: int = 10) -> Manifest:
    """The manifest of ``rows`` with ``digest`` (see ``row_digest``) as leaves.

    Leaves are ordered by ``order_col`` within each value of ``group_col``, and
    groups by that value as UTF-8 bytes. Nulls come first in both, and rows with
    equal order by their digest, so the manifest does not depend on how the
    table is stored. ``carried`` is kept with each leaf. Other columns are ignored.
    """
    tree = F.when(F.col(group_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    keep = F.lit(None).cast("string") if carried is None else carried
    leaves = saved(rows.select(tree.alias("tree"), F.col(order_col).alias("by"), digest.alias("digest"), keep.alias("carried")), "leaves")
    leaves = rank_within(leaves, ["by", "digest"], "tree").select("tree", "position", "digest", "carried")
    records, groups = build_trees(leaves, digit)
    groups = rank_within(groups, ["tree"]).select("tree", "digest", "n", "position")
    above, top = build_trees(groups.select(F.lit("").alias("tree"), "position", "digest"), digit)
    root = top.first()
    return Manifest(saved(records.unionByName(above), "records"), groups, leaves, root and root["digest"], digit)


def descend(records: DataFrame, heads: DataFrame, requests: DataFrame, digit: int) -> DataFrame:
    """``requests`` (tree, position, ...) with ``head``, the digest of their tree's root,
    and ``path``, the nodes beside the way to them from the top down. ``heads`` has
    ``tree, digest, n`` and the ``path`` so far. Each leaf is requested once at most."""
    depth = F.ceil(F.length(F.bin(F.col("n") - 1)) / digit).cast("int")
    reached = heads.select("tree", "n", F.col("digest").alias("head"), "digest", "path", F.lit(0).cast("long").alias("at"), (depth - 1).alias("below"))
    deepest = reached.agg(F.max("below")).first()[0] or 0

    def opened(reached: DataFrame) -> DataFrame:
        key = F.when(F.col("n") > 1, F.col("digest")).alias("key")
        return reached.select("*", key).join(records.withColumnRenamed("digest", "key"), "key", "left").drop("key")

    def select_children(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                children = row.pop("children")
                levels = levels_above(children, record_height(row["n"], row["below"], digit))
                for i, child in enumerate(children):
                    place = {"digest": child, "path": row["path"] + beside_path(levels, i), "at": (row["at"] << digit) + i, "below": row["below"] - 1}
                    rows.append(row | place)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "children"]))

    for below in range(deepest, 0, -1):
        due = F.col("below") == below
        next = opened(reached.where(due)).mapInArrow(select_children, reached.schema)
        wanted = requests.select("tree", F.shiftright("position", digit * below).alias("at")).distinct()
        reached = reached.where(~due).unionByName(next.join(wanted, ["tree", "at"], "left_semi"))

    def answer(pages: pa.Table, requests: pa.Table) -> pa.Table:
        requests = requests.drop_columns("page")
        heads, paths = [], []
        if requests.num_rows:
            page = pages.to_pylist()[0]
            levels = levels_above(page["children"] or [page["digest"]], record_height(page["n"], 0, digit))
            heads = [page["head"]] * requests.num_rows
            paths = [page["path"] + beside_path(levels, at % (1 << digit)) for at in requests["position"].to_pylist()]
        return requests.append_column("head", pa.array(heads, pa.string())).append_column("path", pa.array(paths, pa.list_(pa.string())))

    asked = requests.withColumn("page", F.shiftright("position", digit))
    schema = requests.select("*", F.lit(None).cast("string").alias("head"), F.lit(None).cast("array<string>").alias("path")).schema
    return opened(reached).groupBy("tree", "at").cogroup(asked.groupBy("tree", "page")).applyInArrow(answer, schema)


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The proof for each requested leaf (``tree, position`` and any other columns;
    all leaves by default): ``subroot``, its group's root, and ``siblings``, the nodes
    to hash it with on the way up to the manifest's root (see ``beside_path``)."""
    start = manifest.groups.sparkSession.createDataFrame(
        [("", manifest.root, manifest.groups.count(), [])] if manifest.root else [], "tree string, digest string, n long, path array<string>"
    )
    groups = manifest.groups.withColumnRenamed("tree", "name").withColumnsRenamed({"digest": "subroot", "n": "size"})
    heads = descend(manifest.records, start, groups.withColumn("tree", F.lit("")), manifest.digit)
    heads = saved(heads.select(F.col("name").alias("tree"), F.col("subroot").alias("digest"), F.col("size").alias("n"), "path"), "groups")
    found = descend(manifest.records, heads, manifest.leaves if requests is None else requests, manifest.digit)
    return found.withColumn("siblings", F.reverse("path")).withColumnRenamed("head", "subroot").drop("path")


def root_from(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; it is the
    manifest's root only if the leaf is unchanged."""

    def parent(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(siblings, leaf, parent)


def sibling_digests(siblings: Column) -> Column:
    """The digests of ``siblings`` alone, without their side, one after another."""
    return F.array_join(F.transform(siblings, lambda s: F.substring(s, 2, 64)), "")
