"""Joins of a small batch against a large table.

Store operations look up a batch of handles in a store that can be many
orders of magnitude larger. When the batch's handle set is proven small (its
row count is checked against a bound), it is broadcast, and the store is
streamed once through a broadcast hash join with no shuffle of the store.
Beyond the bound the same join runs as a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most handles broadcast to every task (a few tens of MB of keys).
MAX_BROADCAST_HANDLES = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_HANDLES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted, up to the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_HANDLES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def batch_handles(batch: DataFrame, max_rows: int = MAX_BROADCAST_HANDLES) -> DataFrame:
    """Distinct handles of a batch, broadcast when few enough."""
    return bounded_broadcast(batch.select("handle").distinct(), max_rows)


def store_rows_for(store: DataFrame, batch: DataFrame, max_rows: int = MAX_BROADCAST_HANDLES) -> DataFrame:
    """The store rows whose handle the batch names."""
    return store.join(batch_handles(batch, max_rows), "handle", "left_semi")


def store_rows_except(store: DataFrame, handles: DataFrame, max_rows: int = MAX_BROADCAST_HANDLES) -> DataFrame:
    """The store rows whose handle is not in ``handles``."""
    return store.join(bounded_broadcast(handles.select("handle").distinct(), max_rows), "handle", "left_anti")


def one_row_per_key(df: DataFrame, key: str, pick: str, max_repeated: int = MAX_BROADCAST_HANDLES) -> DataFrame:
    """One row per ``key``: rows with a unique key pass through untouched;
    for a repeated key the row with the largest ``pick`` wins.

    Only the key column is shuffled to find repeated keys (a map-side
    combined count); the rows themselves are never shuffled for this, and
    when the repeated keys are few they are broadcast to filter the rows.
    """
    repeated = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    )
    if not fits_broadcast(repeated, max_repeated):
        # Too many repeated keys to broadcast: one aggregation over the rows.
        # Rows without a key are all kept, as they are below.
        keyed = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(pick).alias(pick))
        return keyed.unionByName(df.where(F.col(key).isNull()).select(key, pick))
    repeated = F.broadcast(repeated)
    unique = df.join(repeated, key, "left_anti")
    winners = df.join(repeated, key, "left_semi").groupBy(key).agg(F.max(pick).alias(pick))
    return unique.select(key, pick).unionByName(winners)
