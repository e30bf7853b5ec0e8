"""Validate object content against a registered type's JSON Schema.

Only the keywords object types use are checked: ``type``, ``required``,
``properties`` and ``maxLength`` (in Unicode code points). Where all content is
of one type, its schema is parsed once on the driver into column predicates;
stored objects of many types are joined to the table of their schemas. Each check that fails adds one code to ``errors``:
``parse``, ``unknown_type``, ``required:<name>``, ``type:<name>`` or
``maxLength:<name>``, sorted. A root that is not an object fails ``type:``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom.operators.joins import bounded_broadcast
from objectloom.operators.objects import PARSED, VALID_JSON, is_object, with_parsed
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    ArrayType,
    MapType,
)

# Most types whose schemas are broadcast to every task.
MAX_BROADCAST_TYPES = 50_000
# Most registered types whose names and schemas are brought to the driver.
MAX_TYPES = 1_000_000


@dataclass(frozen=True)
class ObjectSchema:
    """The checked part of a JSON Schema for an object type."""

    root_type: str | None = "object"
    required: tuple[str, ...] = ()
    properties: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "ObjectSchema":
        doc = json.loads(text)
        props = {k: {kk: vv for kk, vv in (v or {}).items() if kk in ("type", "maxLength")}
                 for k, v in (doc.get("properties") or {}).items()}
        return cls(doc.get("type"), tuple(doc.get("required") or ()), props)


def load_schemas(object_types: DataFrame) -> dict[str, ObjectSchema]:
    """Registered types and their schemas, read from the type table.

    The type table is a small catalog; its size is checked before it is
    brought to the driver.
    """
    n = object_types.limit(MAX_TYPES + 1).count()
    if n > MAX_TYPES:
        raise ValueError(f"more than {MAX_TYPES} registered object types")
    rows = object_types.select("type_name", "schema_json").collect()
    return {r.type_name: ObjectSchema.parse(r.schema_json) for r in rows}


# The checked keywords of a schema, as columns.
RULES = "struct<type:string,required:array<string>,properties:map<string,struct<type:string,maxLength:bigint>>>"
KINDS = ("string", "integer", "number", "boolean", "object", "array", "null")


_STATIC = {
    "string": (StringType,),
    "integer": (IntegerType, LongType, ShortType),
    "number": (IntegerType, LongType, ShortType, DoubleType, FloatType, DecimalType),
    "boolean": (BooleanType,),
    "object": (StructType, MapType),
    "array": (ArrayType,),
}


def _static_type_ok(want: str, data_type: DataType) -> bool:
    return isinstance(data_type, _STATIC.get(want, ()))


def _errors(checks: list[tuple[Column, str]]) -> Column:
    flagged = F.array(*[F.when(bad, F.lit(code)) for bad, code in checks]) if checks else F.array().cast("array<string>")
    return F.array_sort(F.array_compact(flagged))


def struct_content_errors(content: Column, content_type: StructType, schema: ObjectSchema) -> Column:
    """Errors of struct content: types are known from the struct itself, so
    only presence and length are checked per row. A null field counts as
    absent, as it is left out of the JSON."""
    fields = {f.name: f.dataType for f in content_type.fields}
    checks: list[tuple[Column, str]] = []
    for name in schema.required:
        present = content.getField(name).isNotNull() if name in fields else F.lit(False)
        checks.append((~present, f"required:{name}"))
    for name, rules in schema.properties.items():
        if name not in fields:
            continue
        v = content.getField(name)
        want = rules.get("type")
        if want and not _static_type_ok(want, fields[name]):
            checks.append((v.isNotNull(), f"type:{name}"))
        if "maxLength" in rules and isinstance(fields[name], StringType):
            checks.append((F.length(v) > F.lit(int(rules["maxLength"])), f"maxLength:{name}"))
    return _errors(checks)


def _variant_kind(v: Column) -> Column:
    """JSON kind of a scalar variant: STRING, BIGINT, DOUBLE, VOID, ..."""
    return F.schema_of_variant(v)


def _kind_ok(want: str, kind: Column) -> Column:
    if want == "string":
        return kind == "STRING"
    if want == "integer":
        return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL(") & kind.endswith(",0)")
    if want == "number":
        return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if want == "boolean":
        return kind == "BOOLEAN"
    if want == "object":
        return kind.startswith("OBJECT")
    if want == "array":
        return kind.startswith("ARRAY")
    if want == "null":
        return kind == "VOID"
    return F.lit(True)


def variant_content_errors(content: Column, schema: ObjectSchema) -> Column:
    """Errors of content held as a variant column (parsed JSON)."""
    obj = is_object(content)
    checks: list[tuple[Column, str]] = []
    if schema.root_type == "object":
        checks.append((~obj, "type:"))
    elif schema.root_type:
        checks.append((~F.coalesce(_kind_ok(schema.root_type, _variant_kind(content)), F.lit(False)), "type:"))
    for name in schema.required:
        present = F.try_variant_get(content, f"$['{name}']", "variant").isNotNull()
        checks.append((obj & ~present, f"required:{name}"))
    for name, rules in schema.properties.items():
        v = F.try_variant_get(content, f"$['{name}']", "variant")
        present = obj & v.isNotNull()
        want = rules.get("type")
        kind = _variant_kind(v)
        if want:
            checks.append((present & ~_kind_ok(want, kind), f"type:{name}"))
        if "maxLength" in rules:
            text = F.try_variant_get(v, "$", "string")
            too_long = present & (kind == "STRING") & (F.length(text) > F.lit(int(rules["maxLength"])))
            checks.append((too_long, f"maxLength:{name}"))
    return _errors(checks)


def json_content_validity(df: DataFrame, content_col: str, schema: ObjectSchema) -> DataFrame:
    """Add ``valid`` and ``errors`` for content given as JSON text;
    unparseable text fails ``parse``. The text is parsed once."""
    parsed = df.withColumn("_content", F.try_parse_json(F.col(content_col)))
    errors = F.when(F.col("_content").isNull(), F.array(F.lit("parse"))).otherwise(
        variant_content_errors(F.col("_content"), schema)
    )
    return with_validity(parsed, errors).drop("_content")


def fits(want: Column, kind: Column) -> Column:
    """Whether a value's kind is the type named in the column ``want``; names that are no JSON type fit all."""
    ok = F.lit(True)
    for name in KINDS:
        ok = F.when(want == name, F.coalesce(_kind_ok(name, kind), F.lit(False))).otherwise(ok)
    return ok


def rule_errors(content: Column, rules: Column) -> Column:
    """Errors of variant ``content`` by the ``RULES`` in another column."""
    obj = is_object(content)
    fields = F.when(obj, F.try_variant_get(content, "$", "map<string,variant>"))
    root = F.when(~F.when(rules["type"] == "object", obj).otherwise(fits(rules["type"], _variant_kind(content))), F.lit("type:"))
    missing = F.filter(rules["required"], lambda name: ~F.map_contains_key(fields, name))

    def broken(rule: Column) -> Column:
        name, value = rule["key"], F.element_at(fields, rule["key"])
        kind = _variant_kind(value)
        too_long = (kind == "STRING") & (F.length(F.try_variant_get(value, "$", "string")) > rule["value"]["maxLength"])
        return F.array(
            F.when(~fits(rule["value"]["type"], kind), F.concat(F.lit("type:"), name)),
            F.when(too_long, F.concat(F.lit("maxLength:"), name)),
        )

    present = F.filter(F.map_entries(rules["properties"]), lambda rule: F.map_contains_key(fields, rule["key"]))
    none = F.array().cast("array<string>")
    found = F.concat(
        F.array(root),
        F.coalesce(F.transform(missing, lambda name: F.concat(F.lit("required:"), name)), none),
        F.coalesce(F.flatten(F.transform(present, broken)), none),
    )
    return F.array_sort(F.array_compact(found))


def stored_object_validity(df: DataFrame, object_types: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid`` and ``errors`` for stored object JSON, checked against
    the schema of the type it names. Each value is parsed once; content that
    is missing is checked as an empty object.

    Schemas are rows of ``object_types`` (``type_name, schema_json``) that are
    joined to the objects, so the plan stays the same however many types there
    are. They are broadcast when few enough. Of schemas for one type the
    largest text counts.
    """
    once = object_types.groupBy("type_name").agg(F.max("schema_json").alias("schema_json"))
    types = once.select(F.col("type_name").alias("_type"), F.from_json("schema_json", RULES).alias("_rules"))
    parsed = with_parsed(df, value_col)
    parsed = parsed.withColumn("_type", F.try_variant_get(F.col(PARSED), "$.type", "string"))
    parsed = parsed.join(bounded_broadcast(types, MAX_BROADCAST_TYPES), "_type", "left")
    content = F.coalesce(F.try_variant_get(F.col(PARSED), "$.content", "variant"), F.parse_json(F.lit("{}")))
    errors = (
        F.when(F.col(PARSED).isNull(), F.array(F.lit("parse")))
        .when(F.col("_rules").isNull(), F.array(F.lit("unknown_type")))
        .otherwise(rule_errors(F.col("_content"), F.col("_rules")))
    )
    return with_validity(parsed.withColumn("_content", content), errors).drop(PARSED, VALID_JSON, "_type", "_rules", "_content")


def with_validity(df: DataFrame, errors: Column) -> DataFrame:
    """Add ``valid`` and ``errors``."""
    return df.withColumn("errors", errors).withColumn("valid", F.size(F.col("errors")) == 0)
