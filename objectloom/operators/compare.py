"""Objects compared as JSON values.

Two texts are the same value when only the order of keys, white space or
character escapes tell them apart; the order of arrays counts. A number with
an exponent differs from the same number written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom import config
from objectloom.operators.joins import store_rows_for
from objectloom.operators.objects import build_objects, object_json


def same_form(value: Column) -> Column:
    """One text for all spellings of a JSON value; null for text that is not valid JSON.

    The parser stops after the first value; inside brackets, anything behind it is an error.
    """
    return F.to_json(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))))


def value_digest(value: Column) -> Column:
    """SHA-256 of a value's common form. Text that is not valid JSON stands for
    itself, marked so that it equals no JSON value."""
    form = same_form(value)
    return F.sha2(F.when(form.isNotNull(), F.concat(F.lit("j"), form)).otherwise(F.concat(F.lit("t"), value)), 256)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``handle, change, old_value, new_value`` for handles that two stores
    (``handle, value``) do not hold alike: added, removed or changed.

    Only handles and digests of all objects are shuffled; the objects
    themselves are fetched for the handles that differ.
    """
    before = old.select("handle", value_digest(F.col("value")).alias("_old"))
    after = new.select("handle", value_digest(F.col("value")).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(F.col("_old") != F.col("_new"), "changed")
    )
    found = before.join(after, "handle", "full_outer").select("handle", change.alias("change"))
    found = found.where(F.col("change").isNotNull()).checkpoint()
    old_values = store_rows_for(old, found).select("handle", F.col("value").alias("old_value"))
    new_values = store_rows_for(new, found).select("handle", F.col("value").alias("new_value"))
    return found.join(old_values, "handle", "left").join(new_values, "handle", "left")


def _published_state(value: Column) -> Column:
    """Type and content of an object, metadata left out; null unless the text parses."""
    parsed = F.try_parse_json(value)
    part = [F.coalesce(F.to_json(F.try_variant_get(parsed, p, "variant")), F.lit("")) for p in ("$.type", "$.content")]
    return F.when(parsed.isNotNull(), F.concat_ws("\n", *part))


def source_changes(store: DataFrame, source: DataFrame, prefix: str = config.HANDLE_PREFIX) -> DataFrame:
    """``handle, action, value``: what brings a store in line with its source.

    Specimens without a stored object are created, those whose stored type or
    content differs (or does not parse) are replaced, stored objects without a
    specimen are deleted, and the rest is unchanged. ``value`` is what the
    store holds afterwards. Handles outside ``prefix`` take no part. Each
    object moves once, to its handle.
    """
    objects = build_objects(source, prefix)
    fresh = objects.select(F.col("id").alias("handle"), object_json(objects).alias("_new"))
    stored = store.where(F.col("handle").startswith(prefix + "/")).select("handle", F.col("value").alias("_old"))
    both = fresh.join(stored, "handle", "full_outer")
    same = F.coalesce(_published_state(F.col("_new")) == _published_state(F.col("_old")), F.lit(False))
    action = (
        F.when(F.col("_new").isNull(), "deleted").when(F.col("_old").isNull(), "created")
        .when(same, "unchanged").otherwise("replaced")
    )
    value = F.when(F.col("action") == "unchanged", F.col("_old")).otherwise(F.col("_new"))
    return both.withColumn("action", action).select("handle", "action", value.alias("value"))
