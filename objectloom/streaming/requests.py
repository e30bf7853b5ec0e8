"""Apply store requests as they stream in, and keep the index in step.

Requests may arrive out of ``seq`` order, long after others of their handle. A
keyed state in RocksDB holds what can still matter of each handle's requests:

- the last delete;
- every create after it, as a late delete may leave any of them the first;
- the last update.

What the handle holds follows from these, and from whether the base store has it
as long as no delete was seen. So an epoch reads and writes the state of the
handles it touches, however many requests came before. Each epoch writes a row or
a tombstone per touched handle as one store delta (see ``objectloom.sources.store``)
and the same for index documents. Replaying an epoch after a stop starts from the
state before it and replaces its delta, and a request that comes twice changes
nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from objectloom import config
from objectloom.functions.keys import padded_row_key
from objectloom.operators.index import documents_of_store
from objectloom.operators.joins import store_rows_for
from objectloom.sources.store import delta_path, merged_store, write_delta
from objectloom.streaming.sources import start_with_state_on_disk

WRITES = ("create", "update", "delete")
EVENT = "handle string, op string, seq long, object_json string"
STATE = "deleted long, updated long, update_body string, created array<long>, create_bodies array<string>"
EFFECT = "handle string, deleted boolean, updated boolean, update_body string, created boolean, create_body string"


def _reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each handle's writes the last delete, the creates after it and the last update."""
    for events in batches:
        last = events[events["op"] != "create"].sort_values("seq").drop_duplicates(["handle", "op"], keep="last")
        deleted = last[last["op"] == "delete"].set_index("handle")["seq"]
        creates = events[events["op"] == "create"]
        yield pd.concat([last, creates[~(creates["seq"] < creates["handle"].map(deleted))]])


class _Writes(StatefulProcessor):
    """Adds new writes to a handle's state and says what the handle holds now."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("writes", STATE)

    def handleInputRows(self, key: tuple[str], rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        deleted, updated, update_body, seqs, bodies = self.state.get() or (None, None, None, [], [])
        created = dict(zip(seqs, bodies))
        for _, op, seq, body in rows:
            if op == "create":
                created[seq] = body
            elif op == "delete":
                deleted = seq if deleted is None else max(seq, deleted)
            elif updated is None or seq > updated:
                updated, update_body = seq, body
        seqs = sorted(seq for seq in created if deleted is None or seq > deleted)
        self.state.update((deleted, updated, update_body, seqs, [created[seq] for seq in seqs]))
        body = None
        if seqs:  # the first create counts, and an update only after it
            body = update_body if updated is not None and updated > seqs[0] else created[seqs[0]]
        yield Row(handle=key[0], deleted=deleted is not None, updated=updated is not None, update_body=update_body,
                  created=bool(seqs), create_body=body)

    def close(self) -> None:
        pass


def request_effects(requests: DataFrame) -> DataFrame:
    """A stream of what each handle touched by ``requests`` holds (``EFFECT``).

    If the base store lacks the handle, or a delete was seen, it holds
    ``create_body`` where ``created``, else nothing. If the base store has it, it
    holds ``update_body`` where ``updated``, else the stored object. Each task
    reduces its own rows first, so a hot handle sends few rows from each.
    """
    writes = requests.where(F.col("op").isin(*WRITES)).select("handle", "op", F.col("seq").cast("long"), "object_json")
    return writes.mapInPandas(_reduced, EVENT).groupBy("handle").transformWithState(_Writes(), EFFECT, "update", "none")


def resolve_effects(effects: DataFrame, base_store: DataFrame, modulus: int) -> DataFrame:
    """``handle, row_key, value, present`` of each handle that differs from the base store."""
    stored = store_rows_for(base_store.select("handle"), effects).distinct().withColumn("stored", F.lit(True))
    rows = effects.join(stored, "handle", "left")
    kept = F.col("stored").isNotNull() & ~F.col("deleted")
    present = kept | F.col("created")
    changed = F.when(kept, F.col("updated")).otherwise(F.col("created") | F.col("deleted"))
    return rows.where(changed).select(
        "handle",
        F.when(present, padded_row_key(F.col("handle"), modulus)).alias("row_key"),
        F.when(kept, F.col("update_body")).when(F.col("created"), F.col("create_body")).alias("value"),
        present.alias("present"),
    )


def _index_deltas(root: str) -> str:
    return os.path.join(root, "index_deltas")


def _apply_epoch(base_store: DataFrame, root: str, effects: DataFrame, epoch: int, modulus: int, with_index: bool) -> None:
    spark = effects.sparkSession
    # Written first, so that the state is read and updated once for the jobs below.
    path = os.path.join(root, "effects", f"epoch={epoch}")
    effects.write.mode("overwrite").parquet(path)
    write_delta(resolve_effects(spark.read.parquet(path), base_store, modulus), root, epoch)
    if with_index:
        delta = spark.read.parquet(delta_path(root, epoch))
        docs = documents_of_store(delta.where("present").select("handle", "value"))
        docs = delta.select(F.col("handle").alias("doc_id")).join(docs, "doc_id", "left")
        docs.write.mode("overwrite").parquet(os.path.join(_index_deltas(root), f"epoch={epoch}"))


def start_request_sync(spark: SparkSession, base_store: DataFrame, request_stream: DataFrame, root: str,
                       checkpoint: str, modulus: int = config.DEFAULT_MODULUS, with_index: bool = False,
                       available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of requests to the store rooted at ``root``.

    With ``with_index`` the index documents of changed handles are kept in
    step: written objects are upserted, removed or unparseable ones deleted.
    """
    if with_index:
        base_docs = os.path.join(root, "index_base")
        if not _exists(spark, base_docs):
            documents_of_store(base_store).write.parquet(base_docs)

    def on_batch(effects: DataFrame, epoch: int) -> None:
        _apply_epoch(base_store, root, effects, epoch, modulus, with_index)

    w = request_effects(request_stream).writeStream.foreachBatch(on_batch).outputMode("update")
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return start_with_state_on_disk(spark, w)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _latest(deltas: DataFrame, key: str) -> DataFrame:
    """Newest delta row per key (largest epoch), as a map-side combined
    aggregation."""
    cols = [c for c in deltas.columns if c not in (key, "epoch")]
    latest = deltas.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_d"))
    return latest.select(key, "_d.*")


def current_store(spark: SparkSession, base_store: DataFrame, root: str) -> DataFrame:
    """``row_key, handle, value``: the base store with every delta applied."""
    return merged_store(spark, base_store, root)


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, es``: base documents with every upsert and delete applied."""
    base = spark.read.parquet(os.path.join(root, "index_base"))
    path = _index_deltas(root)
    if not _exists(spark, path):
        return base
    latest = _latest(spark.read.parquet(path), "doc_id")
    kept = base.join(latest.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(latest.where(F.col("es").isNotNull()).select("doc_id", "es"))
