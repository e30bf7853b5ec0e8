"""Batch store operations: get, exists, create, update, delete and merge.

A batch of requests behaves as if the requests were applied one at a time in
``seq`` order. Whether a handle is present before a request depends only on
the last create or delete before it (a create leaves the handle present, a
delete leaves it absent), or on the stored table when there is none. That
"last non-null before me" is an associative scan, so it is computed in two
levels instead of one ordered pass per handle:

1. requests are cut into many ``seq`` ranges (chunks), a few per shuffle
   partition;
2. each (handle, chunk) reports the presence its last create/delete leaves;
3. a running "last value" over those few summary rows gives the presence at
   the start of each chunk;
4. inside a chunk a window over (handle, chunk) finishes the scan.

A handle that holds a third of all requests is therefore spread over every
chunk, and no step gathers it into a single task. The final value of a
handle is the body of its last successful write, a map-side combined
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.hashing import salt_of
from objectloom.functions.keys import padded_row_key
from objectloom.operators.joins import store_rows_except, store_rows_for
from objectloom.operators.layout import bounds_below

OUTCOMES = {
    "get": ("found", "missing"),
    "exists": ("true", "false"),
    "create": ("conflict", "created"),
    "update": ("updated", "not_found"),
    "delete": ("deleted", "not_found"),
}
REJECTIONS = ("conflict", "not_found")


def _last_by(value: str, order: Column) -> Column:
    """Value at the largest ``order``; rows with a null order are skipped."""
    return F.max_by(F.col(value), order)


def default_chunks(requests: DataFrame) -> int:
    """Four ``seq`` ranges per shuffle partition, at least 16."""
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(16, 4 * parts)


def seq_chunks(requests: DataFrame, chunks: int, seq_col: str = "seq") -> Column:
    """Chunk number of each request: which of ``chunks`` ranges of ``seq`` it
    falls in.

    Ranges hold about equally many requests whatever the gaps in ``seq``; only
    their bounds reach the driver. The chunk is a non-decreasing function of
    ``seq``, which is all the two-level scan needs. Its bounds are searched by
    halving, so that many ranges cost a request little more than a few.
    """
    if chunks <= 1:
        return F.lit(0)
    shares = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(requests.agg(F.percentile_approx(seq_col, shares)).first()[0] or []))
    return bounds_below(F.col(seq_col), bounds, "bigint")


def sequence_requests(store_handles: DataFrame, requests: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each request with ``before`` (was the handle present just before it),
    ``outcome`` and ``write_ok`` (did it store its body).

    ``store_handles`` has one column ``handle``; ``requests`` has
    ``request_id, seq, handle, op, object_json``.
    """
    pset = F.when(F.col("op") == "create", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    r = requests.withColumn("pset", pset)
    r = r.withColumn("chunk", seq_chunks(r, chunks or default_chunks(requests)))
    setter_seq = F.when(F.col("pset").isNotNull(), F.col("seq"))
    summary = r.groupBy("handle", "chunk").agg(_last_by("pset", setter_seq).alias("chunk_last"))
    initial = store_rows_for(store_handles.select("handle"), requests).distinct().withColumn("initial", F.lit(True))
    summary = summary.join(initial, "handle", "left")
    w_chunks = Window.partitionBy("handle").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "handle",
        "chunk",
        F.coalesce(F.last("chunk_last", ignorenulls=True).over(w_chunks), F.col("initial"), F.lit(False)).alias("start"),
    )
    r = r.join(summary, ["handle", "chunk"])
    w_rows = Window.partitionBy("handle", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("pset", ignorenulls=True).over(w_rows), F.col("start"))
    r = r.withColumn("before", before)
    outcome = F.lit(None).cast("string")
    for op, (yes, no) in OUTCOMES.items():
        outcome = F.when(F.col("op") == op, F.when(F.col("before"), F.lit(yes)).otherwise(F.lit(no))).otherwise(outcome)
    write_ok = ((F.col("op") == "create") & ~F.col("before")) | ((F.col("op") == "update") & F.col("before"))
    delete_ok = (F.col("op") == "delete") & F.col("before")
    return r.withColumn("outcome", outcome).withColumn("write_ok", write_ok).withColumn("delete_ok", delete_ok).drop("chunk", "start")


def batch_delta(sequenced: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """``handle, row_key, value, present``: one row per handle the batch
    changed. A changed handle is present at the end unless its last
    create/delete was a delete, and then holds the body of its last
    successful write."""
    setter_seq = F.when(F.col("pset").isNotNull(), F.col("seq"))
    write_seq = F.when(F.col("write_ok"), F.col("seq"))
    per_handle = sequenced.groupBy("handle").agg(
        _last_by("pset", setter_seq).alias("last_pset"),
        _last_by("object_json", write_seq).alias("body"),
        F.max(F.col("write_ok") | F.col("delete_ok")).alias("changed"),
    ).where(F.col("changed"))
    present = F.coalesce(F.col("last_pset"), F.lit(True))
    return per_handle.select(
        "handle",
        padded_row_key(F.col("handle"), modulus).alias("row_key"),
        F.when(present, F.col("body")).alias("value"),
        present.alias("present"),
    )


def apply_delta(store: DataFrame, delta: DataFrame) -> DataFrame:
    """``row_key, handle, value``: the store with one delta applied."""
    kept = store_rows_except(store, delta).select("row_key", "handle", "value")
    return kept.unionByName(delta.where(F.col("present")).select("row_key", "handle", "value"))


def final_store(store: DataFrame, sequenced: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """The store after a sequenced batch: ``row_key, handle, value``.
    Handles the batch never changed keep their stored row."""
    return apply_delta(store, batch_delta(sequenced, modulus))


def rejected(sequenced: DataFrame) -> DataFrame:
    """Requests that changed nothing because of a conflict or a missing handle."""
    return sequenced.where(F.col("outcome").isin(*REJECTIONS) & F.col("op").isin("create", "update", "delete")).select(
        "request_id", "seq", "handle", "op", F.col("outcome").alias("reason")
    )


def strict(outcomes: DataFrame, rejected_values: tuple[str, ...] = REJECTIONS) -> DataFrame:
    """Fail the job at the first rejected request instead of reporting it."""
    bad = F.col("outcome").isin(*rejected_values)
    message = F.concat(F.lit("request rejected: "), F.col("outcome"), F.lit(" for handle "), F.col("handle"))
    return outcomes.withColumn("outcome", F.when(bad, F.raise_error(message)).otherwise(F.col("outcome")))


def requests_of(requests: DataFrame, op: str) -> DataFrame:
    return requests.where(F.col("op") == op)


def get_objects(store: DataFrame, gets: DataFrame, modulus: int | None = None) -> DataFrame:
    """``request_id, handle, value`` for each get; null when absent.

    With the ``modulus`` that the store was written with, it is first restricted to the salts the
    requested handles fall in: a partition filter on a salted table and a
    pushed key-prefix filter on a dump. Only those few salts reach the
    driver.
    """
    s = store
    if modulus is not None:
        salts = [r[0] for r in gets.select(salt_of(F.col("handle"), modulus).alias("s")).distinct().collect()]
        if "salt" in store.columns:
            s = store.where(F.col("salt").isin(salts))
        else:
            cond = F.lit(False)
            width = len(str(modulus - 1))
            for v in salts:
                if v is not None:
                    cond = cond | F.col("row_key").startswith(f"{v:0{width}d}:")
            s = store.where(cond)
    found = store_rows_for(s.select("handle", "value"), gets)
    return gets.select("request_id", "handle").join(found, "handle", "left").select("request_id", "handle", "value")


def objects_exist(store: DataFrame, asks: DataFrame) -> DataFrame:
    """``request_id, handle, present`` for each exists request; an
    unparseable stored value still counts as present."""
    keys = store_rows_for(store.select("handle"), asks).distinct().withColumn("present", F.lit(True))
    return asks.select("request_id", "handle").join(keys, "handle", "left").select(
        "request_id", "handle", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def create_objects(store: DataFrame, creates: DataFrame) -> DataFrame:
    """``request_id, handle, outcome`` and the other columns: the first create
    of an absent handle is ``created``; later creates and creates of stored
    handles are ``conflict``."""
    r = sequence_requests(store, creates.withColumn("op", F.lit("create")))
    return r.select("request_id", "handle", "outcome", *[c for c in creates.columns if c not in ("request_id", "handle")])


def update_objects(store: DataFrame, updates: DataFrame) -> DataFrame:
    """``request_id, handle, outcome, final``: updates of stored handles
    succeed; the last by ``seq`` is the body the store ends with.

    The last update of a handle is matched by handle and ``seq`` together, so
    the updates of a hot handle stay spread over many tasks.
    """
    r = sequence_requests(store, updates.withColumn("op", F.lit("update")))
    last = updates.groupBy("handle").agg(F.max("seq").alias("seq")).withColumn("_last", F.lit(True))
    r = r.join(last, ["handle", "seq"], "left")
    final = F.col("write_ok") & F.col("_last").isNotNull()
    return r.select("request_id", "handle", "outcome", final.alias("final"), "seq", "object_json")


def delete_objects(store: DataFrame, deletes: DataFrame) -> DataFrame:
    """``request_id, handle, outcome``: the first delete of a stored handle
    is ``deleted``, any other delete ``not_found``."""
    r = sequence_requests(store, deletes.withColumn("op", F.lit("delete")))
    return r.select("request_id", "handle", "outcome", "seq")


def merge_delta(batch: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """Delta of a bulk load: each batch handle set to its object with the
    largest ``seq``; nothing is checked or rejected."""
    winners = batch.groupBy("handle").agg(F.max_by("object_json", "seq").alias("value"))
    return winners.select(
        "handle", padded_row_key(F.col("handle"), modulus).alias("row_key"), "value", F.lit(True).alias("present")
    )


def merge_objects(store: DataFrame, batch: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """``row_key, handle, value``: every batch handle set to its object with
    the largest ``seq`` (added if absent); other stored handles unchanged."""
    return apply_delta(store, merge_delta(batch, modulus))


def create_delta(outcomes: DataFrame, value_col: str = "object_json", modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    created = outcomes.where(F.col("outcome") == "created")
    return created.select(
        "handle", padded_row_key(F.col("handle"), modulus).alias("row_key"), F.col(value_col).alias("value"),
        F.lit(True).alias("present"),
    )


def update_delta(outcomes: DataFrame, modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    final = outcomes.where(F.col("final"))
    return final.select(
        "handle", padded_row_key(F.col("handle"), modulus).alias("row_key"), F.col("object_json").alias("value"),
        F.lit(True).alias("present"),
    )


def delete_delta(outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("outcome") == "deleted")
    return gone.select(
        "handle", F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("string").alias("value"),
        F.lit(False).alias("present"),
    )


# The request semantics written as SQL over a dump of the store and a
# request batch; independent checks of the operators above.
_STORE_SQL = """store AS (
  SELECT CASE WHEN strpos(row_key, ':') > 0 THEN substr(row_key, strpos(row_key, ':') + 1) ELSE row_key END AS handle,
         row_key, value
  FROM stored_cells)"""

GET_OBJECTS_SQL = f"""
WITH {_STORE_SQL}
SELECT r.request_id, r.handle, s.value FROM object_requests r LEFT JOIN store s USING (handle) WHERE r.op = 'get'
"""

OBJECTS_EXIST_SQL = f"""
WITH {_STORE_SQL}
SELECT r.request_id, r.handle, s.handle IS NOT NULL AS present
FROM object_requests r LEFT JOIN (SELECT DISTINCT handle FROM store) s USING (handle) WHERE r.op = 'exists'
"""

CREATE_OBJECTS_SQL = f"""
WITH {_STORE_SQL},
c AS (SELECT *, min(seq) OVER (PARTITION BY handle) AS first_seq FROM object_requests WHERE op = 'create')
SELECT c.request_id, c.handle,
       CASE WHEN s.handle IS NULL AND c.seq = c.first_seq THEN 'created' ELSE 'conflict' END AS outcome
FROM c LEFT JOIN (SELECT DISTINCT handle FROM store) s USING (handle)
"""

UPDATE_OBJECTS_SQL = f"""
WITH {_STORE_SQL},
u AS (SELECT *, max(seq) OVER (PARTITION BY handle) AS last_seq FROM object_requests WHERE op = 'update')
SELECT u.request_id, u.handle,
       CASE WHEN s.handle IS NOT NULL THEN 'updated' ELSE 'not_found' END AS outcome,
       s.handle IS NOT NULL AND u.seq = u.last_seq AS final
FROM u LEFT JOIN (SELECT DISTINCT handle FROM store) s USING (handle)
"""

DELETE_OBJECTS_SQL = f"""
WITH {_STORE_SQL},
d AS (SELECT *, min(seq) OVER (PARTITION BY handle) AS first_seq FROM object_requests WHERE op = 'delete')
SELECT d.request_id, d.handle,
       CASE WHEN s.handle IS NOT NULL AND d.seq = d.first_seq THEN 'deleted' ELSE 'not_found' END AS outcome
FROM d LEFT JOIN (SELECT DISTINCT handle FROM store) s USING (handle)
"""

MERGE_OBJECTS_SQL = f"""
WITH {_STORE_SQL},
b AS (SELECT handle, arg_max_null(object_json, seq) AS value FROM object_requests WHERE op IN ('create', 'update') GROUP BY handle)
SELECT handle, value FROM b
UNION ALL
SELECT handle, value FROM store WHERE handle NOT IN (SELECT handle FROM b)
"""

REQUEST_OUTCOMES_SQL = f"""
WITH {_STORE_SQL},
r AS (SELECT request_id, seq, handle, op,
             CASE op WHEN 'create' THEN true WHEN 'delete' THEN false END AS pset
      FROM object_requests),
b AS (SELECT r.*, coalesce(last_value(pset IGNORE NULLS) OVER (
                    PARTITION BY r.handle ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  s.handle IS NOT NULL) AS before
      FROM r LEFT JOIN (SELECT DISTINCT handle FROM store) s USING (handle))
SELECT request_id, seq, handle, op,
       CASE op
         WHEN 'get' THEN CASE WHEN before THEN 'found' ELSE 'missing' END
         WHEN 'exists' THEN CASE WHEN before THEN 'true' ELSE 'false' END
         WHEN 'create' THEN CASE WHEN before THEN 'conflict' ELSE 'created' END
         WHEN 'update' THEN CASE WHEN before THEN 'updated' ELSE 'not_found' END
         WHEN 'delete' THEN CASE WHEN before THEN 'deleted' ELSE 'not_found' END
       END AS outcome
FROM b
"""


def java_hash28(text: str) -> int:
    """The masked UTF-16 string hash of ``text``, for literal handles."""
    h = 0
    data = text.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0x0FFFFFFF
    return h


def get_objects_by_ids(table: DataFrame, ids: list[str], modulus: int = config.DEFAULT_MODULUS) -> DataFrame:
    """``handle, value`` for a short literal list of handles, null when absent.

    Salts and row keys of literal handles are computed here, so the scan of
    a salted table reads only those salt folders and the row-group
    statistics that can hold those keys (a partition filter and a pushed
    ``row_key IN`` filter). ``table`` has ``salt, row_key, handle, value``.
    """
    width = len(str(modulus - 1))
    keys = {h: f"{java_hash28(h) % modulus:0{width}d}:{h}" for h in ids}
    salts = sorted({java_hash28(h) % modulus for h in ids})
    hit = table.where(F.col("salt").isin(salts) & F.col("row_key").isin(list(keys.values())))
    wanted = table.sparkSession.createDataFrame([(h,) for h in ids], "handle string")
    return wanted.join(F.broadcast(hit.select("handle", "value")), "handle", "left")
