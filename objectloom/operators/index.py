"""Search-index documents of objects.

A document maps field names to lists of strings:

* content fields ``/<key>`` hold the content value's text;
* system fields carry the object's identity, times and markers;
* every content and system field except the markers has a ``sort_`` twin
  whose values are cut to ``limit`` characters;
* ``internal.all`` lists every content value, uncut, then the metadata values.

For objects whose content is a struct (the bulk path) the document is one
``to_json`` over a struct of per-field arrays: the whole build stays inside
generated code, with no per-row maps and no Python. Objects whose content is
JSON text (objects already in the store) go through a map of the content
instead. Field names contain ``/`` and ``.``, so they only ever appear as
JSON keys, never as column names that Spark would parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objectloom import config
from objectloom.functions.dates import epoch_ms_to_compact
from objectloom.functions.text import plain_decimal_sql
from objectloom.operators.objects import decoded_columns, with_parsed

_JSON_OPTS = {"ignoreNullFields": "true"}
CATCH_ALL = "internal.all"
SORT_PREFIX = "sort_"
# Fields whose value is a fixed marker; they get no sort twin.
MARKERS = ("aclRead", "aclWrite", "valid", "indexVersion")
METADATA_KEYS = ("createdBy", "createdOn", "modifiedBy", "modifiedOn", "txnId")


@dataclass(frozen=True)
class ObjectColumns:
    """Where an object's parts live in a DataFrame row."""

    id: Column
    type: Column
    metadata: dict[str, Column]  # keyed by METADATA_KEYS


def _one(v: Column) -> Column:
    """A one-string list holding ``v``, or null when ``v`` is null."""
    return F.when(v.isNotNull(), F.array(v))


def _cut(values: Column, limit: int) -> Column:
    return F.transform(values, lambda x: F.substring(x, 1, limit))


def system_texts(obj: ObjectColumns, indexed_ms: Column, version: str) -> list[tuple[str, Column, bool]]:
    """``(field, text, has_sort_twin)`` for the identity, time and marker
    fields; every system field holds one value."""
    m = obj.metadata
    created = m["createdOn"].cast("string")
    modified = m["modifiedOn"].cast("string")
    return [
        ("id", obj.id, True),
        ("type", obj.type, True),
        ("objatt_type", obj.type, True),
        ("metadata/createdOn", created, True),
        ("objatt_internal.created", created, True),
        ("metadata/modifiedOn", modified, True),
        ("objatt_internal.modified", modified, True),
        ("objcreated", epoch_ms_to_compact(m["createdOn"]), True),
        ("objmodified", epoch_ms_to_compact(m["modifiedOn"]), True),
        ("dtindexed", epoch_ms_to_compact(indexed_ms), True),
        ("metadata/createdBy", m["createdBy"].cast("string"), True),
        ("metadata/modifiedBy", m["modifiedBy"].cast("string"), True),
        ("metadata/txnId", m["txnId"].cast("string"), True),
        ("aclRead", F.lit("missing"), False),
        ("aclWrite", F.lit("missing"), False),
        ("valid", F.lit("true"), False),
        ("indexVersion", F.lit(version), False),
    ]


def system_fields(obj: ObjectColumns, indexed_ms: Column, version: str) -> list[tuple[str, Column, bool]]:
    """``(field, values, has_sort_twin)`` for the identity, time and marker fields."""
    return [(n, _one(t), twin) for n, t, twin in system_texts(obj, indexed_ms, version)]


def metadata_texts(obj: ObjectColumns) -> list[Column]:
    return [obj.metadata[k].cast("string") for k in METADATA_KEYS]


# The bulk path writes its expressions as Spark SQL text: a document has a
# hundred or more fields, and one SQL expression is parsed by Spark in one
# call, where the same tree built from Column objects takes thousands of
# round trips between Python and the JVM. The expressions are the same.

def _q(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(path: str, name: str) -> str:
    return f"{path}.`{name.replace('`', '``')}`"


def text_sql(ref: str, data_type) -> str:
    """SQL text of a scalar value: numbers in JSON form, text verbatim;
    doubles below 1e-3 in plain decimals rather than scientific form."""
    from pyspark.sql.types import DoubleType, FloatType, StringType

    if isinstance(data_type, (DoubleType, FloatType)):
        x = f"CAST({ref} AS DOUBLE)"
        text = f"CAST({x} AS STRING)"
        return f"CASE WHEN abs({x}) < 0.001 AND {x} != 0 THEN {plain_decimal_sql(text)} ELSE {text} END"
    if isinstance(data_type, StringType):
        return ref
    return f"CAST({ref} AS STRING)"


def compact_time_sql(ms: str) -> str:
    """``yyyyMMddHHmmssSSS`` in UTC of epoch milliseconds, as SQL."""
    sec = f"CAST(({ms} - pmod({ms}, 1000)) / 1000 AS BIGINT)"
    day = f"CAST(({sec} - pmod({sec}, 86400)) / 86400 AS INT)"
    sod = f"pmod({sec}, 86400)"
    return (
        f"CASE WHEN {ms} IS NOT NULL THEN concat("
        f"replace(CAST(date_add(DATE'1970-01-01', {day}) AS STRING), '-', ''), "
        f"lpad(CAST(CAST({sod} / 3600 AS INT) AS STRING), 2, '0'), "
        f"lpad(CAST(pmod(CAST({sod} / 60 AS BIGINT), 60) AS STRING), 2, '0'), "
        f"lpad(CAST(pmod({sod}, 60) AS STRING), 2, '0'), "
        f"lpad(CAST(pmod({ms}, 1000) AS STRING), 3, '0')) END"
    )


def _one_sql(t: str) -> str:
    return f"CASE WHEN ({t}) IS NOT NULL THEN array({t}) END"


def _cut_sql(t: str, limit: int) -> str:
    return f"CASE WHEN ({t}) IS NOT NULL THEN array(substring({t}, 1, {limit})) END"


def _compact_sql(texts: list[str]) -> str:
    parts = [f"CASE WHEN ({t}) IS NOT NULL THEN array({t}) ELSE CAST(array() AS ARRAY<STRING>) END" for t in texts]
    return "concat(" + ", ".join(parts) + ")"


def _ms_sql(indexed_ms) -> str:
    if indexed_ms is None:
        return "metadata.createdOn"
    if isinstance(indexed_ms, int):
        return f"CAST({indexed_ms} AS BIGINT)"
    return indexed_ms


def struct_texts_sql(schema: StructType, indexed_ms=None, version: str = config.INDEX_VERSION):
    """``(content, system, metadata)`` texts of a struct-content object row
    as SQL: content and system entries are ``(field, text, has_twin)``."""
    content = [("/" + f.name, text_sql(_ref("content", f.name), f.dataType), True) for f in schema.fields]
    created, modified = "CAST(metadata.createdOn AS STRING)", "CAST(metadata.modifiedOn AS STRING)"
    system = [
        ("id", "id", True),
        ("type", "type", True),
        ("objatt_type", "type", True),
        ("metadata/createdOn", created, True),
        ("objatt_internal.created", created, True),
        ("metadata/modifiedOn", modified, True),
        ("objatt_internal.modified", modified, True),
        ("objcreated", compact_time_sql("metadata.createdOn"), True),
        ("objmodified", compact_time_sql("metadata.modifiedOn"), True),
        ("dtindexed", compact_time_sql(_ms_sql(indexed_ms)), True),
        ("metadata/createdBy", "CAST(metadata.createdBy AS STRING)", True),
        ("metadata/modifiedBy", "CAST(metadata.modifiedBy AS STRING)", True),
        ("metadata/txnId", "CAST(metadata.txnId AS STRING)", True),
        ("aclRead", "'missing'", False),
        ("aclWrite", "'missing'", False),
        ("valid", "'true'", False),
        ("indexVersion", _q(version), False),
    ]
    meta = [f"CAST(metadata.{k} AS STRING)" for k in METADATA_KEYS]
    return content, system, meta


def struct_fields_sql(schema: StructType, indexed_ms=None, version=config.INDEX_VERSION,
                      limit: int = config.SORT_LIMIT) -> dict[str, list[tuple[str, str]]]:
    """All fields of struct-content objects as ``(field, values SQL)``, by kind."""
    content, system, meta = struct_texts_sql(schema, indexed_ms, version)
    twins = [(n, t) for n, t, twin in content + system if twin]
    return {
        "content": [(n, _one_sql(t)) for n, t, _ in content],
        "system": [(n, _one_sql(t)) for n, t, _ in system],
        "sort": [(SORT_PREFIX + n, _cut_sql(t, limit)) for n, t in twins],
        "all": [(CATCH_ALL, _compact_sql([t for _, t, _ in content] + meta))],
    }


def fields_long_sql(fields: list[tuple[str, str]]) -> str:
    """Fields as ``inline`` rows of ``(field, values)``."""
    rows = [f"named_struct('field', {_q(n)}, 'values', {v})" for n, v in fields]
    return "inline(array(" + ", ".join(rows) + "))"


def document_sql(fields: list[tuple[str, str]]) -> str:
    """One JSON object from field name to list of strings; null fields left out."""
    pairs = ", ".join(f"{_q(n)}, {v}" for n, v in fields)
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'true'))"


def object_columns(objects: DataFrame) -> ObjectColumns:
    md = F.col("metadata")
    return ObjectColumns(F.col("id"), F.col("type"), {k: md.getField(k) for k in METADATA_KEYS})


def _indexed_sql(indexed_ms) -> str | None:
    if indexed_ms is None or isinstance(indexed_ms, (int, str)):
        return indexed_ms
    raise TypeError("indexed_ms must be epoch milliseconds, a SQL expression or None")


def object_fields(objects: DataFrame, indexed_ms=None, version=config.INDEX_VERSION, limit=config.SORT_LIMIT):
    """All fields of struct-content objects as ``(field, values SQL)``."""
    schema = objects.schema["content"].dataType
    return struct_fields_sql(schema, _indexed_sql(indexed_ms), version, limit)


def _long(objects: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    return (
        objects.select(F.col("id"), F.expr(fields_long_sql(fields)))
        .where(F.col("values").isNotNull())
        .select("id", "field", "values")
    )


def index_content_fields(objects: DataFrame) -> DataFrame:
    """``id, field, values``: one row per non-null content value."""
    return _long(objects, object_fields(objects)["content"])


def index_system_fields(objects: DataFrame, indexed_ms=None, version=config.INDEX_VERSION) -> DataFrame:
    """``id, field, values``: identity, time and marker fields."""
    return _long(objects, object_fields(objects, indexed_ms, version)["system"])


def index_sort_fields(objects: DataFrame, indexed_ms=None, version=config.INDEX_VERSION, limit=config.SORT_LIMIT) -> DataFrame:
    """``id, field, values``: the ``sort_`` twins, values cut to ``limit``."""
    return _long(objects, object_fields(objects, indexed_ms, version, limit)["sort"])


def index_catch_all(objects: DataFrame) -> DataFrame:
    """``id, all_values``: content values uncut, then metadata values."""
    (_, all_values), = object_fields(objects)["all"]
    return objects.select(F.col("id"), F.expr(all_values).alias("all_values"))


def document_of(objects: DataFrame, indexed_ms=None, version=config.INDEX_VERSION, limit=config.SORT_LIMIT) -> Column:
    """The ``es`` JSON document of each struct-content object row."""
    f = object_fields(objects, indexed_ms, version, limit)
    return F.expr(document_sql(f["content"] + f["system"] + f["sort"] + f["all"]))


def index_documents(objects: DataFrame, indexed_ms=config.LOAD_TIME_MS, version=config.INDEX_VERSION, limit=config.SORT_LIMIT) -> DataFrame:
    """``id, es``: the merged index document of each object."""
    return objects.select(F.col("id"), document_of(objects, indexed_ms, version, limit).alias("es"))


def documents_from_json(
    id_col: Column,
    type_col: Column,
    content_col: str,
    metadata: dict[str, Column],
    indexed_ms: Column,
    version: str = config.INDEX_VERSION,
    limit: int = config.SORT_LIMIT,
) -> Column:
    """The ``es`` document of an object whose content is JSON text in ``content_col``.

    Content keys and values come from a string map of the JSON object:
    strings verbatim, numbers as their JSON text in plain decimals (as in
    ``text_sql``), nested values as JSON.
    """
    m = F.map_filter(F.from_json(content_col, "map<string,string>"), lambda k, v: v.isNotNull())
    # Only a value that reads like 5.0E-4 is parsed again, to tell a number from a string.
    number = f"schema_of_variant(from_json(`{content_col}`, 'map<string,variant>')[k]) <> 'STRING'"
    plain = f"CASE WHEN v RLIKE '^-?[0-9][.][0-9]+E-[0-9]+$' AND {number} THEN {plain_decimal_sql('v')} ELSE v END"
    m = F.call_function("transform_values", m, F.expr(f"(k, v) -> {plain}"))
    m = F.coalesce(m, F.create_map().cast("map<string,string>"))
    content_map = F.transform_values(F.transform_keys(m, lambda k, v: F.concat(F.lit("/"), k)), lambda k, v: F.array(v))
    sort_content = F.transform_values(
        F.transform_keys(m, lambda k, v: F.concat(F.lit(SORT_PREFIX + "/"), k)),
        lambda k, v: F.array(F.substring(v, 1, limit)),
    )
    obj = ObjectColumns(id_col, type_col, metadata)
    system = system_fields(obj, indexed_ms, version)
    named = [(n, v) for n, v, _ in system] + [
        (SORT_PREFIX + n, F.when(v.isNotNull(), _cut(v, limit))) for n, v, t in system if t
    ]
    system_map = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(n) for n, _ in named]), F.array(*[v for _, v in named])),
        lambda k, v: v.isNotNull(),
    )
    catch_all = F.concat(F.map_values(m), F.array_compact(F.array(*metadata_texts(obj))))
    doc = F.map_concat(content_map, sort_content, system_map, F.create_map(F.lit(CATCH_ALL), catch_all))
    return F.to_json(doc)


def documents_of_store(store: DataFrame) -> DataFrame:
    """``doc_id, es`` of every stored object that parses as a JSON object,
    indexed at its own modification time."""
    d = decoded_columns()
    # Content as it is written: a parsed value would turn -33.0 into -33.
    text = F.get_json_object("value", "$.content").alias("content_text")
    rows = with_parsed(store, "value").select(F.col("handle"), text, *[c.alias(n) for n, c in d.items()])
    meta = {
        "createdBy": F.col("created_by"), "createdOn": F.col("created_on"),
        "modifiedBy": F.col("modified_by"), "modifiedOn": F.col("modified_on"), "txnId": F.col("txn_id"),
    }
    assert set(meta) == set(METADATA_KEYS)
    es = documents_from_json(F.col("id"), F.col("type"), "content_text", meta, F.col("modified_on"))
    return rows.where(F.col("parsed")).select(F.col("handle").alias("doc_id"), es.alias("es"))


def index_field_census(objects: DataFrame, indexed_ms=config.LOAD_TIME_MS, version=config.INDEX_VERSION,
                       limit: int = config.SORT_LIMIT) -> DataFrame:
    """``field, documents, max_chars`` over the documents of struct-content
    objects, without building or exploding the documents.

    Every field of these documents is known from the content schema and
    holds one text, so the census is one aggregation with two columns per
    field (non-null count and longest text), combined map-side; only its
    single result row is turned into one row per field.
    """
    schema = objects.schema["content"].dataType
    content, system, meta = struct_texts_sql(schema, _indexed_sql(indexed_ms), version)
    fields = [(n, t) for n, t, _ in content + system]
    fields += [(SORT_PREFIX + n, f"substring({t}, 1, {limit})") for n, t, twin in content + system if twin]
    all_texts = [t for _, t, _ in content] + meta
    longest = "greatest(" + ", ".join(f"coalesce(length({t}), 0)" for t in all_texts) + ")"
    texts = objects.selectExpr(*[f"{t} AS t{i}" for i, (_, t) in enumerate(fields)], f"{longest} AS t_all")
    aggs = [a for i in range(len(fields)) for a in (f"count(t{i}) AS d{i}", f"max(length(t{i})) AS m{i}")]
    one = texts.selectExpr(*aggs, "count(1) AS d_all", "max(t_all) AS m_all")
    rows = [f"named_struct('field', {_q(n)}, 'documents', d{i}, 'max_chars', m{i})" for i, (n, _) in enumerate(fields)]
    rows.append(f"named_struct('field', {_q(CATCH_ALL)}, 'documents', d_all, 'max_chars', m_all)")
    out = one.select(F.expr("inline(array(" + ", ".join(rows) + "))"))
    return out.where(F.col("documents") > 0).select(
        "field", F.col("documents").cast("long"), F.col("max_chars").cast("int")
    )
