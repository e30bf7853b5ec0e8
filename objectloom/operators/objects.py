"""Specimen rows to stored objects, and stored objects back to columns.

An object is ``id``, ``type``, ``content`` and ``metadata``. While a job runs
the content stays a struct of typed columns, so the JSON writer is the only
place values become text; at rest an object is one JSON string ``co``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom import config
from objectloom.operators.records import distinct_specimens, published_columns

_JSON_OPTS = {"ignoreNullFields": "true"}


@dataclass(frozen=True)
class LoadStamp:
    """Who loads objects and when: one value for every object of a load.

    The clock is read at most once, on the driver, when the caller builds the
    stamp, so every object of a load carries identical times.
    """

    user: str = config.LOAD_USER
    time_ms: int = config.LOAD_TIME_MS
    txn_id: int = config.LOAD_TXN_ID

    @classmethod
    def now(cls, user: str = config.LOAD_USER) -> "LoadStamp":
        import time

        ms = int(time.time() * 1000)
        return cls(user=user, time_ms=ms, txn_id=ms * 1000)


def handle_of(prefix: str, local_id: Column) -> Column:
    """``prefix/local id``, the id in plain decimal text."""
    return F.concat(F.lit(prefix + "/"), local_id.cast("string"))


def metadata_struct(stamp: LoadStamp) -> Column:
    """Creation and modification metadata, the same for every row."""
    return F.struct(
        F.lit(stamp.user).alias("createdBy"),
        F.lit(stamp.time_ms).cast("long").alias("createdOn"),
        F.lit(stamp.user).alias("modifiedBy"),
        F.lit(stamp.time_ms).cast("long").alias("modifiedOn"),
        F.lit(stamp.txn_id).cast("long").alias("txnId"),
        F.create_map().cast("map<string,string>").alias("internalMetadata"),
    )


def assign_handles(df: DataFrame, prefix: str = config.HANDLE_PREFIX, id_col: str = config.RECORD_KEY) -> DataFrame:
    """Add ``id``: the repository prefix, a slash and the record id."""
    return df.withColumn("id", handle_of(prefix, F.col(id_col)))


def stamp_metadata(df: DataFrame, stamp: LoadStamp = LoadStamp()) -> DataFrame:
    """Add the load's ``metadata`` struct to every row."""
    return df.withColumn("metadata", metadata_struct(stamp))


def build_objects(
    source: DataFrame,
    prefix: str = config.HANDLE_PREFIX,
    object_type: str = config.OBJECT_TYPE,
    stamp: LoadStamp = LoadStamp(),
    handle_field: str | None = None,
    basis: str = config.SPECIMEN_BASIS,
    per: str | None = None,
) -> DataFrame:
    """Specimen rows to objects: ``recordKey, id, type, content, metadata``.

    One object per distinct specimen record, or, with ``per``, per record and
    value of that column, which is kept in front. Content is a struct of the
    published columns; null fields are left out when it is written as JSON.
    With ``handle_field`` the handle is also copied into that content
    property.
    """
    specimens = distinct_specimens(source, basis, per=per)
    cols = published_columns(specimens)
    handle = handle_of(prefix, F.col(config.RECORD_KEY))
    if handle_field:
        cols = [handle.alias(handle_field)] + [c for c in cols]
    return specimens.select(
        *([per] if per else []),
        F.col(config.RECORD_KEY),
        handle.alias("id"),
        F.lit(object_type).alias("type"),
        F.struct(*cols).alias("content"),
        metadata_struct(stamp).alias("metadata"),
    )


def content_json(content: Column) -> Column:
    """Content struct as a JSON object, null fields left out."""
    return F.to_json(content, _JSON_OPTS)


def object_json(objects: DataFrame) -> Column:
    """The stored form ``{id, type, content, metadata}`` of an object row.

    ``content`` may be a struct (nested as a JSON object) or JSON text, which
    is nested as parsed JSON rather than quoted.
    """
    content = objects.schema["content"].dataType
    if content.simpleString() == "string":
        content_col = F.parse_json(F.col("content"))
    else:
        content_col = F.col("content")
    return F.to_json(
        F.struct(F.col("id"), F.col("type"), content_col.alias("content"), F.col("metadata")),
        _JSON_OPTS,
    )


def encode_objects(objects: DataFrame) -> DataFrame:
    """Add ``co``, the stored JSON of each object."""
    return objects.withColumn("co", object_json(objects))


def key_objects(staged: DataFrame) -> DataFrame:
    """``id, co``: the top-level id string of each staged object."""
    return staged.select(F.get_json_object(F.col("co"), "$.id").alias("id"), F.col("co"))


def key_documents(staged: DataFrame) -> DataFrame:
    """``doc_id, es``: the first element of each staged document's id array."""
    return staged.select(F.get_json_object(F.col("es"), "$.id[0]").alias("doc_id"), F.col("es"))


def _vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


# Column holding a stored value parsed once into a variant, null unless the
# value is a JSON object; and whether the value is valid JSON at all.
PARSED = "_object"
VALID_JSON = "_json"


def is_object(v: Column) -> Column:
    """Whether a variant holds a JSON object (casting to an empty struct
    succeeds only for objects and reads no fields)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def with_parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``PARSED``: the value parsed once into a variant when it is a JSON
    object, else null. Later expressions read fields from this column, so
    the text is never parsed twice."""
    df = df.withColumn(PARSED, F.try_parse_json(F.col(value_col)))
    df = df.withColumn(VALID_JSON, F.col(PARSED).isNotNull())
    return df.withColumn(PARSED, F.when(is_object(F.col(PARSED)), F.col(PARSED)))


def decoded_columns(obj: Column | None = None) -> dict[str, Column]:
    """Object columns read from a parsed value (see ``with_parsed``)."""
    obj = F.col(PARSED) if obj is None else obj
    content_v = _vget(obj, "$.content", "variant")
    return {
        "parsed": obj.isNotNull(),
        "id": _vget(obj, "$.id", "string"),
        "type": _vget(obj, "$.type", "string"),
        "content": F.when(content_v.isNotNull(), F.to_json(content_v)),
        "created_by": _vget(obj, "$.metadata.createdBy", "string"),
        "created_on": _vget(obj, "$.metadata.createdOn", "bigint"),
        "modified_by": _vget(obj, "$.metadata.modifiedBy", "string"),
        "modified_on": _vget(obj, "$.metadata.modifiedOn", "bigint"),
        "txn_id": _vget(obj, "$.metadata.txnId", "bigint"),
    }


def decode_objects(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """Parse stored object JSON into ``parsed, id, type, content`` and the
    metadata columns, without failing on unparseable values. ``parsed`` is
    false only for text that is not valid JSON; fields come from objects."""
    cols = {**decoded_columns(), "parsed": F.col(VALID_JSON)}
    return with_parsed(df, value_col).select(*[F.col(k) for k in keep], *[c.alias(n) for n, c in cols.items()])


# Handles and load metadata written as SQL, independent checks of
# ``assign_handles`` and ``stamp_metadata`` with the default stamp.
ASSIGN_HANDLES_SQL = """
SELECT DISTINCT recordKey, '20.5000.123.TEST/' || CAST(recordKey AS VARCHAR) AS id
FROM occurrence WHERE basisOfRecord = 'PRESERVED_SPECIMEN'
"""

STAMP_METADATA_SQL = """
SELECT DISTINCT recordKey, 'admin' AS created_by, CAST(1643375628829 AS BIGINT) AS created_on,
       'admin' AS modified_by, CAST(1643375628829 AS BIGINT) AS modified_on,
       CAST(1643375628829011 AS BIGINT) AS txn_id, MAP {}::MAP(VARCHAR, VARCHAR) AS internal_metadata
FROM occurrence WHERE basisOfRecord = 'PRESERVED_SPECIMEN'
"""
