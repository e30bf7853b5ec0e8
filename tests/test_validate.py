"""Schema checks on content built here."""

import json

from pyspark.sql import functions as F

from objectloom.operators.validate import ObjectSchema, json_content_validity, stored_object_validity, struct_content_errors

OCCURRENCE_JSON = json.dumps({
    "type": "object",
    "properties": {"id": {"type": "string"}, "scientificName": {"type": "string", "maxLength": 512}},
    "required": ["scientificName"],
})
OCCURRENCE = ObjectSchema.parse(OCCURRENCE_JSON)
NOTE_JSON = '{"type": "object", "properties": {"text": {"type": "string", "maxLength": 5}}}'
TYPES = "type_name string, schema_json string"


CASES = [
    ('{"scientificName":"Quercus robur"}', []),
    ('{"scientificName":"Quercus robur","extra":1}', []),
    ("{}", ["required:scientificName"]),
    ('{"scientificName":7}', ["type:scientificName"]),
    ('{"scientificName":null}', ["type:scientificName"]),
    (json.dumps({"scientificName": "é" * 512}), []),
    (json.dumps({"scientificName": "é" * 513}), ["maxLength:scientificName"]),
    ("[]", ["type:"]),
    ("not json", ["parse"]),
    ('{"scientificName":"","id":5}', ["type:id"]),
]


def test_json_content_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "c string")
    got = [list(r.errors) for r in json_content_validity(df, "c", OCCURRENCE).collect()]
    assert got == [e for _, e in CASES]


def test_stored_objects_by_type(spark):
    types = spark.createDataFrame([("Occurrence", OCCURRENCE_JSON), ("Note", NOTE_JSON)], TYPES)
    values = [
        ('{"id":"x","type":"Occurrence","content":{"scientificName":"a"}}', []),
        ('{"id":"x","type":"Occurrence","content":{}}', ["required:scientificName"]),
        ('{"id":"x","type":"Note","content":{"text":"toolong"}}', ["maxLength:text"]),
        ('{"id":"x","type":"Other","content":{}}', ["unknown_type"]),
        ('{"id":"x","type":"Occ', ["parse"]),
        ('{"id":"x","type":"Occurrence"}', ["required:scientificName"]),
    ]
    values += [('{"type":"Occurrence","content":%s}' % c, e) for c, e in CASES if e != ["parse"]]
    df = spark.createDataFrame([(v,) for v, _ in values], "v string")
    got = {r.v: r.errors for r in stored_object_validity(df, types, "v").collect()}
    assert got == dict(values)


def test_struct_content(spark):
    df = spark.createDataFrame([("a",), (None,), ("x" * 513,), ("  padded  ",)], "scientificName string")
    content = F.struct("scientificName")
    t = df.select(content.alias("c")).schema["c"].dataType
    got = [list(r[0]) for r in df.select(struct_content_errors(content, t, OCCURRENCE)).collect()]
    assert got == [[], ["required:scientificName"], ["maxLength:scientificName"], []]


def test_many_different_schemas(spark):
    """Each type allows one character more than the one before."""
    schema = F.concat(F.lit('{"type":"object","required":["text"],"properties":{"text":{"type":"string","maxLength":'), F.col("id"), F.lit("}}}"))
    types = spark.range(10_000).select(F.concat(F.lit("Note"), "id").alias("type_name"), schema.alias("schema_json"))
    value = F.concat(F.lit('{"type":"Note'), F.col("id"), F.lit('","content":{"text":"'), F.repeat(F.lit("x"), F.lit(5_000)), F.lit('"}}'))
    objects = spark.range(0, 10_100, 50).select("id", value.alias("value"))
    got = {r.id: r.errors for r in stored_object_validity(objects, types).collect()}
    assert got == {i: ["unknown_type"] if i >= 10_000 else ["maxLength:text"] if i < 5_000 else [] for i in range(0, 10_100, 50)}
