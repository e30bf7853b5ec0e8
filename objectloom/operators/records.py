"""Source-row operators: choose specimens, project the published columns,
and find repeated source records.

All of these are narrow transformations (filter and project) except the
de-duplication steps, which aggregate with map-side combining so that a
record repeated many times is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom import config
from objectloom.functions.dates import epoch_ms_to_text

# Spark SQL for the published projection, used as an independent check of
# ``project_occurrence`` by running it in another SQL engine.
PUBLISHED_PROJECTION_SQL = """
SELECT recordKey, "order_" AS "order",
       strftime(make_timestamp(CAST(floor(eventDate / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS eventDate,
       decimalLatitude, taxonKey, ext_multimedia
FROM occurrence
"""

# The specimen filter written as SQL, an independent check of ``filter_specimens``.
SPECIMEN_FILTER_SQL = """
SELECT recordKey, basisOfRecord, datasetKey FROM occurrence
WHERE basisOfRecord = 'PRESERVED_SPECIMEN'
"""

# Event-date rendering as SQL, an independent check of ``format_event_dates``.
EVENT_DATE_TEXT_SQL = """
SELECT recordKey, eventDate AS event_ms,
       strftime(make_timestamp(CAST(floor(eventDate / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_text
FROM occurrence
"""

# Repeated source records as SQL, an independent check of ``duplicate_records``.
DUPLICATE_RECORDS_SQL = """
WITH c AS (SELECT recordKey, count(*) AS copies FROM occurrence GROUP BY recordKey HAVING count(*) > 1),
     v AS (SELECT recordKey, count(*) AS variants FROM (SELECT DISTINCT * FROM occurrence) GROUP BY recordKey)
SELECT c.recordKey, c.copies, v.variants = 1 AS identical FROM c JOIN v USING (recordKey)
"""


def filter_specimens(df: DataFrame, basis: str = config.SPECIMEN_BASIS) -> DataFrame:
    """Rows whose ``basisOfRecord`` equals ``basis`` exactly; nulls drop out.

    The equality is pushed to the Parquet scan as a filter.
    """
    return df.where(F.col("basisOfRecord") == F.lit(basis))


def published_columns(df: DataFrame) -> list[Column]:
    """The published columns, aliased to their JSON key, eventDate as text."""
    cols = []
    for source, name in config.PUBLISHED_COLUMNS:
        c = F.col(source)
        if source == config.EVENT_DATE:
            c = epoch_ms_to_text(c)
        cols.append(c.alias(name))
    return cols


def project_occurrence(df: DataFrame) -> DataFrame:
    """Select the published columns in publishing order (``order_`` as
    ``order``) with ``eventDate`` rendered as UTC text."""
    return df.select(*published_columns(df))


def check_source_columns(df: DataFrame) -> None:
    """Fail before any work when a published column is missing or mistyped."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for source, _ in config.PUBLISHED_COLUMNS:
        want = config.source_type(source)
        got = types.get(source)
        if got is None:
            problems.append(f"{source} is missing")
        elif got != want:
            problems.append(f"{source} is {got}, expected {want}")
    if problems:
        raise ValueError("source table does not match the published schema: " + "; ".join(problems))


def require_record_key(df: DataFrame, key: str = config.RECORD_KEY) -> DataFrame:
    """Stop the job with a clear error when a record id is null.

    The check is an expression evaluated as rows stream past, so it costs no
    extra pass over the data.
    """
    c = F.col(key)
    guarded = F.when(c.isNull(), F.raise_error(F.lit(f"null {key} in source row: every published record needs an id"))).otherwise(c)
    return df.withColumn(key, guarded)


def distinct_rows_by_key(df: DataFrame, key: str | list[str], max_repeated: int | None = None) -> DataFrame:
    """One row per ``key`` (a column or list of columns) of a table whose
    rows sharing a key are copies.

    Repeated keys are found by counting keys alone (a key-only shuffle with
    map-side combining). Rows with a unique key stream straight through a
    join against the broadcast set of repeated keys, with no shuffle of the
    rows; only the rows of repeated keys go through a hash distinct, which
    collapses copies map-side, so a key copied a great many times is reduced
    in every task before anything moves. When the repeated keys are too
    many to broadcast, one hash distinct over all rows is used instead.
    """
    from objectloom.operators.joins import MAX_BROADCAST_HANDLES, fits_broadcast

    keys = [key] if isinstance(key, str) else list(key)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    if not fits_broadcast(repeated, max_repeated or MAX_BROADCAST_HANDLES):
        # Too many repeated keys to broadcast: one hash distinct over the rows.
        return df.distinct()
    repeated = F.broadcast(repeated)
    unique = df.join(repeated, keys, "left_anti")
    copies = df.join(repeated, keys, "left_semi").distinct()
    return unique.unionByName(copies)


def distinct_specimens(df: DataFrame, basis: str = config.SPECIMEN_BASIS, key: str = config.RECORD_KEY,
                       columns: list[str] | None = None, per: str | None = None) -> DataFrame:
    """One row per specimen record id (and value of column ``per``), holding ``columns`` (by default the
    published source columns).

    Rows that share a record id are exact copies, so removing repeated rows
    leaves one row per id (see ``distinct_rows_by_key``): the rows are never
    shuffled for it, only the ids and the rare copies are, and only the
    columns the job needs are read.
    """
    cols = columns if columns is not None else [src for src, _ in config.PUBLISHED_COLUMNS]
    keys = [key] if per is None else [per, key]
    cols = [k for k in keys if k not in cols] + list(cols)
    specimens = require_record_key(filter_specimens(df, basis), key).select(*cols)
    if df.isStreaming:
        # A stream remembers the ids it has published in its state store.
        return specimens.dropDuplicates(keys)
    if cols == keys:
        return specimens.distinct()
    return distinct_rows_by_key(specimens, keys)


def format_event_dates(df: DataFrame) -> DataFrame:
    """Each row's event date in epoch ms next to its UTC text."""
    return df.select(
        F.col(config.RECORD_KEY),
        F.col(config.EVENT_DATE).alias("event_ms"),
        epoch_ms_to_text(F.col(config.EVENT_DATE)).alias("event_text"),
    )


def duplicate_records(df: DataFrame, key: str = config.RECORD_KEY) -> DataFrame:
    """Record ids that occur in more than one row, with their row count and
    whether all their rows are equal in every column (nulls equal).

    Repeated ids are found by counting ids alone (a key-only shuffle with
    map-side combining). Only the rows of those ids are then compared in
    full, with a hash distinct that collapses exact copies before the
    shuffle; the repeated ids are broadcast to pick those rows when few.
    """
    from objectloom.operators.joins import bounded_broadcast

    copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = bounded_broadcast(copies.select(key))
    versions = df.join(repeated, key, "left_semi").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return copies.join(versions, key, "inner").select(
        F.col(key), F.col("copies"), (F.col("versions") == 1).alias("identical")
    )
