"""Sample a corpus so that its sources, languages and topics get target shares of the tokens.

Iterative proportional fitting finds one factor for each source, language and
topic, so that the weighted tokens meet all targets at once. Each document is
then kept with a probability in proportion to its three factors.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.components import rows_where, saved, unused_prefix
from objectloom.sources.tables import read_table

# Up to this many cells are raked in the driver's memory, more of them by joins.
CELLS = 500_000
ROUNDS = 200
CLOSE = 1e-6
log = logging.getLogger(__name__)
BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class Dimension:
    """Something to balance by: a column and its targets.

    ``targets`` gives shares by value. Values without one get their share of
    the tokens raised to ``power``: 1 leaves them as they are, 0 makes them equal.
    """

    name: str
    column: Column
    power: float = 0.5
    targets: dict[str, float] = field(default_factory=dict)

    def shares(self, cells: DataFrame, key: str) -> DataFrame:
        """``key, share`` for each value of ``key`` that has tokens ``t`` in ``cells``."""
        given = F.from_json(F.lit(json.dumps([{key: v, "given": s} for v, s in self.targets.items()])), f"array<struct<{key}:string,given:double>>")
        given = cells.sparkSession.range(1).select(F.inline(given))
        tokens = cells.groupBy(key).agg(F.sum("t").alias("t")).where("t > 0").join(given, key, "left")
        total = tokens.agg(F.sum("t")).first()[0]
        tokens = tokens.withColumn("free", F.when(F.col("given").isNull(), F.pow(F.col("t") / total, F.lit(self.power))))
        named, free = tokens.agg(F.sum("given"), F.sum("free")).first()
        rest = 1.0 if named is None else max(0.0, 1 - named)
        whole = (named or 0.0) + (rest if free else 0.0)
        return tokens.select(key, (F.coalesce("given", F.col("free") * (rest / (free or 1.0))) / whole).alias("share"))


def report_distance(off: float) -> None:
    """Say so when raking ended before every value had its share."""
    if off >= CLOSE:
        log.warning("after %d rounds a share still misses its target by %.2g of itself; targets may contradict each other", ROUNDS, off)


def rake(tokens: np.ndarray, values: list[np.ndarray], shares: list[np.ndarray]) -> np.ndarray:
    """A weight for each cell, the product of a factor for each of its values, so
    that the weighted tokens meet the shares; as close as can be where the
    targets contradict each other. ``values`` numbers each dimension's values
    and ``shares`` has their targets, both by cell."""
    weight, total = np.ones(len(tokens)), tokens.sum()
    for _ in range(ROUNDS):
        off = 0.0
        for value, share in zip(values, shares):
            now = np.bincount(value, tokens * weight)[value]
            step = np.divide(share * total, now, out=np.ones(len(now)), where=now > 0)
            weight *= step
            off = max(off, np.abs(step - 1).max())
        if off < CLOSE:
            break
    report_distance(off)
    return weight


def rake_by_joins(cells: DataFrame, keys: list[str], shares: list[DataFrame]) -> DataFrame:
    """``cells`` with the ``weight`` that ``rake`` finds, for more cells than one machine holds."""
    total = cells.agg(F.sum("t")).first()[0]
    factors = [saved(s.withColumns({f"f_{k}": F.lit(1.0), "off": F.lit(0.0)}), "factors") for k, s in zip(keys, shares)]

    def weighted() -> DataFrame:
        joined = reduce(lambda c, i: c.join(factors[i].select(keys[i], f"f_{keys[i]}"), keys[i]), range(len(keys)), cells)
        return joined.withColumn("weight", reduce(mul, (F.col(f"f_{k}") for k in keys)))

    for _ in range(ROUNDS):
        off = 0.0
        for i, k in enumerate(keys):
            now = weighted().groupBy(k).agg(F.sum(F.col("t") * F.col("weight")).alias("now"))
            step = F.when(F.col("now") > 0, F.col("share") * total / F.col("now")).otherwise(1.0)
            stepped = factors[i].join(now, k).select(k, "share", (F.col(f"f_{k}") * step).alias(f"f_{k}"), F.abs(step - 1).alias("off"))
            factors[i] = saved(stepped, "factors")
            off = max(off, factors[i].agg(F.max("off")).first()[0])
        if off < CLOSE:
            break
    report_distance(off)
    return weighted().select(*keys, "t", "weight")


def cell_weights(cells: DataFrame, keys: list[str], dimensions: list[Dimension]) -> DataFrame:
    """``cells`` (``keys`` and tokens ``t`` > 0) with the ``weight`` that brings every value to its share."""
    shares = [d.shares(cells, k) for d, k in zip(dimensions, keys)]
    if cells.count() > CELLS:
        return saved(rake_by_joins(cells, keys, shares), "weights")
    columns = [F.col("share").alias(f"s_{k}") for k in keys]
    for k, s, c in zip(keys, shares, columns):
        cells = cells.join(s.select(k, c), k)
    table = cells.toArrow().combine_chunks().sort_by([(k, "ascending") for k in keys])
    values = [np.unique(table[k].to_numpy(), return_inverse=True)[1] for k in keys]
    weight = rake(table["t"].to_numpy().astype(float), values, [table[f"s_{k}"].to_numpy() for k in keys])
    table = table.select([*keys, "t"]).append_column("weight", pa.array(weight))
    return saved(cells.sparkSession.createDataFrame(table), "weights")


def mix(docs: DataFrame, dimensions: list[Dimension], id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """``docs`` with ``n_tokens`` (estimated), ``probability`` and ``sampled``.

    Every value of every dimension gets its share, however rare it is. The
    largest probability is 1: as much is kept as the targets allow, so a rare
    value that is to have a large share leaves little of the others. The
    choice follows from the id alone, so repeated rows stay or go together and
    a second run chooses the same. A null value of a dimension is a value of
    its own; null and empty texts have no tokens and change no share. Columns of
    ``docs`` that have the three names are replaced; ``drawn_documents`` keeps them.
    """
    name = lambda d: F.coalesce(d.column.cast("string"), F.lit("(none)"))
    tokens = F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / BYTES_PER_TOKEN)
    new = unused_prefix(docs)
    keys = [f"{new}{i}" for i in range(len(dimensions))]
    cells = docs.select(*(name(d).alias(k) for k, d in zip(keys, dimensions)), tokens.alias("t"))
    cells = saved(cells.groupBy(*keys).agg(F.sum("t").alias("t")).where("t > 0"), "cells")
    if cells.isEmpty():
        return docs.withColumns({"n_tokens": tokens, "probability": F.lit(1.0), "sampled": F.lit(True)})
    weights = cell_weights(cells, keys, dimensions)
    largest = weights.agg(F.max("weight")).first()[0]
    weights = weights.select(*keys, (F.col("weight") / largest).alias(f"{new}p"))
    # Only documents without tokens are in no cell.
    found = docs.withColumns({k: name(d) for k, d in zip(keys, dimensions)}).join(weights, keys, "left")
    draw = F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) / float(1 << 53)
    mixed = found.withColumns({"n_tokens": tokens, "probability": F.coalesce(f"{new}p", F.lit(1.0))}).drop(*keys, f"{new}p")
    return mixed.withColumn("sampled", draw < F.col("probability"))


def drawn_documents(docs: DataFrame, dimensions: list[Dimension], id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """The documents that ``mix`` samples, with their own columns unchanged."""
    return rows_where("sampled", docs, lambda d: mix(d, dimensions, id_col, text_col, seed), ["n_tokens", "probability", "sampled"])


def text_form(text: Column) -> Column:
    """What kind of text it is, for corpora that name no topics: a short note,
    a list of short lines, or prose in one or several paragraphs."""
    size, lines = F.length(text), F.regexp_count(text, F.lit("\n")) + 1
    return F.when(size < 500, "note").when(size / lines < 80, "list").when(lines < 5, "paragraph").otherwise("article")


def corpus_dimensions() -> list[Dimension]:
    """Large sources and languages give way to small ones; forms almost keep their shares."""
    return [
        Dimension("source", F.col("source")),
        Dimension("lang", F.col("lang"), power=0.7),
        Dimension("topic", text_form(F.col("text")), power=0.9),
    ]


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability in a corpus with balanced sources, and whether it is drawn."""
    mixed = mix(read_table(spark, data_dir, "documents"), corpus_dimensions())
    return mixed.select("doc_id", "source", "lang", text_form(F.col("text")).alias("topic"), "n_tokens", "probability", "sampled")
