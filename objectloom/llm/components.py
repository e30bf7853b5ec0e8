"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later
    steps neither compute it again nor depend on a single executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unused_prefix(df: DataFrame) -> str:
    """What makes any name one that no column of ``df`` has, as it is longer than all of them."""
    return "_" * max(map(len, df.columns))


def named(column: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def rows_where(flag: str, docs: DataFrame, judge: Callable[[DataFrame], DataFrame], added: Iterable[str]) -> DataFrame:
    """The rows of ``docs`` for which ``judge`` sets ``flag``, with their own columns unchanged.

    ``added`` names the columns that ``judge`` sets. Where ``docs`` has such a
    column, spelt in any case, ``judge`` replaces it; a copy takes its place again.
    """
    new, added = unused_prefix(docs), {a.lower() for a in added}
    aside = {c: f"{new}{i}" for i, c in enumerate(docs.columns) if c.lower() in added}
    judged = judge(docs.withColumns({a: named(c) for c, a in aside.items()})).where(F.col(flag))
    return judged.select(*(named(aside.get(c, c)).alias(c) for c in docs.columns))


def star(links: DataFrame) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest of them all.

    ``links`` holds (a, b) with b < a and so does the result; components stay as they are.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
    hung = larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns), where
    ``component`` is the smallest node that can be reached. Links of a node to
    itself and repeated links are allowed; nodes without links have no row.
    """
    a, b = links.columns
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = saved(ordered.distinct(), "links")
    seen = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen or not now[0]:
            break
        seen = now
        links = saved(star(links), "links")
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)
