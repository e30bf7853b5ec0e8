"""Bounded samples to learn from."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups that samples are drawn from at most: the largest ones. Their sizes travel with every task.
MOST_GROUPS = 20_000


def first_by_hash(rows: DataFrame, group: str, per_group: int, id_col: str) -> DataFrame:
    """``rows`` with their rank ``n`` in their group by hash of the id, up to ``per_group`` of each.

    Hashes are even, so the first ``per_group`` of a group lie in a slice known
    from its size, eight standard deviations wider than the mean. Only that slice is shuffled and ranked, and a group that
    holds most rows takes no more work than others. Rows without a group take
    no part.
    """
    h = F.xxhash64(id_col)
    sizes = rows.groupBy(group).count().orderBy(F.desc("count"), group).limit(MOST_GROUPS)
    share = (per_group + 8 * sqrt(per_group) + 50) / F.col("count")
    slices = rows.join(F.broadcast(sizes), group).where(h / 2.0**64 + 0.5 <= share).drop("count")
    order = Window.partitionBy(group).orderBy(h, id_col)
    return slices.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_group)
