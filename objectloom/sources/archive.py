"""Darwin Core archives: core records as record id plus one value per term.

Each archive's descriptor (one row of ``archive_meta``) names its core file,
delimiter, quote character, header lines, id column and declared fields. The
archive's text (``archive_lines``) holds one row per line of every file.

Core lines are split with a regular expression built from the archive's own
delimiter and quote character. A field that starts with a quote and whose
closing quote stands before a delimiter or the end is read as a whole, with
delimiters inside it, and unwrapped; any other quote is plain text. All of it
is built-in expressions, so lines of one archive spread over as many tasks as
the archive needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectloom import config

# Most descriptor rows broadcast to the line readers; larger catalogs join
# with a shuffle, where adaptive execution splits oversized archives.
MAX_BROADCAST_ARCHIVES = 100_000


def _regex_literal(c: Column) -> Column:
    return F.concat(F.lit("\\Q"), c, F.lit("\\E"))


def field_pattern(sep: Column, quote: Column) -> Column:
    """Regex of one field after its delimiter. Its loops give nothing back, so
    it takes linear time and no stack, however many fields or quotes a line has."""
    s, q = _regex_literal(sep), _regex_literal(quote)
    inside = F.concat(F.lit("(?:(?!"), q, F.lit(").)*+"))
    wrapped = F.concat(q, inside, F.lit("(?:"), q, q, inside, F.lit(")*+"), q, F.lit("(?="), s, F.lit("|\\z)"))
    return F.concat(F.lit("(?s)"), s, F.lit("("), wrapped, F.lit("|(?:(?!"), s, F.lit(").)*+)"))


def split_line(line: Column, sep: Column, quote: Column) -> Column:
    """Fields of one delimited line, quoted fields unwrapped."""
    quoted = F.coalesce(quote, F.lit("")) != ""
    plain = F.split(line, _regex_literal(sep), -1)
    with_quotes = F.regexp_extract_all(F.concat(sep, line), field_pattern(sep, quote), F.lit(1))

    def unwrap(f: Column) -> Column:
        wrapped = (F.length(f) >= 2) & f.startswith(quote) & f.endswith(quote)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(wrapped, F.replace(inner, F.concat(quote, quote), quote)).otherwise(f)

    return F.when(quoted, F.transform(with_quotes, unwrap)).otherwise(plain)


def _meta_side(meta: DataFrame) -> DataFrame:
    n = meta.limit(MAX_BROADCAST_ARCHIVES + 1).count()
    return F.broadcast(meta) if n <= MAX_BROADCAST_ARCHIVES else meta


def core_records(meta: DataFrame, lines: DataFrame) -> DataFrame:
    """``archive_id, line_no, record_id, fields, values`` and descriptor
    columns, one row per core record.

    Only lines of core files are used; header lines and empty lines are skipped.
    """
    m = meta.select(
        "archive_id", "core_file", "fields_terminated_by", "fields_enclosed_by",
        "ignore_header_lines", "id_index", "fields", "received_at",
    )
    named = lines.select("archive_id", F.col("file_name").alias("core_file"), "line_no", "line").where(F.col("line") != "")
    core = named.join(_meta_side(m), ["archive_id", "core_file"])
    core = core.where(F.col("line_no") > F.coalesce(F.col("ignore_header_lines"), F.lit(0)))
    values = split_line(F.col("line"), F.col("fields_terminated_by"), F.col("fields_enclosed_by"))
    core = core.withColumn("values", values)
    return core.withColumn("record_id", F.get(F.col("values"), F.col("id_index")))


def term_name(uri: Column) -> Column:
    """The text after the last '/' of a term URI."""
    return F.substring_index(uri, "/", -1)


def record_terms(records: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """``archive_id, line_no, record_id, term, value``: one row per core
    record and declared field (only ``terms`` when given); a field absent
    from the file takes its default value."""
    exploded = records.select("archive_id", "line_no", "record_id", "values", F.inline("fields"))
    if terms is not None:
        exploded = exploded.where(term_name(F.col("term")).isin(list(terms)))
    value = F.when(F.col("idx").isNull(), F.col("default_value")).otherwise(F.get(F.col("values"), F.col("idx")))
    return exploded.select(
        "archive_id", "line_no", "record_id", term_name(F.col("term")).alias("term"), value.alias("value")
    )


def read_archive_records(meta: DataFrame, lines: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Core records of every archive, one row per record and declared term
    (only ``terms`` when given)."""
    return record_terms(core_records(meta, lines), terms)


def term_value(records: DataFrame, term: str) -> tuple[Column, Column]:
    """``(declared, value)`` of ``term`` for each core record, read from the
    record's own declared fields."""
    match = F.filter(F.col("fields"), lambda f: term_name(f.getField("term")) == F.lit(term))
    first = F.get(match, 0)
    declared = F.size(match) > 0
    value = F.when(first.getField("idx").isNull(), first.getField("default_value")).otherwise(
        F.get(F.col("values"), first.getField("idx"))
    )
    return declared, F.when(declared, value)


def archive_handle(record_id: Column, prefix: str = config.ARCHIVE_HANDLE_PREFIX) -> Column:
    return F.concat(F.lit(prefix + "/"), record_id)


def archive_objects(records: DataFrame, prefix: str = config.ARCHIVE_HANDLE_PREFIX) -> DataFrame:
    """``archive_id, line_no, received_at, handle, content``: the object each
    core record becomes, content holding only ``scientificName`` (left out
    when the archive declares no such term or the value is null)."""
    declared, name = term_value(records, "scientificName")
    return records.select(
        "archive_id", "line_no", "received_at",
        archive_handle(F.col("record_id"), prefix).alias("handle"),
        F.struct(name.alias("scientificName")).alias("content"),
    )


def handle_conflicts(records: DataFrame, prefix: str = config.ARCHIVE_HANDLE_PREFIX) -> DataFrame:
    """``handle, records, archives``: handles two or more core records would
    create. Counts are map-side combined aggregations."""
    h = records.select(archive_handle(F.col("record_id"), prefix).alias("handle"), "archive_id")
    return (
        h.groupBy("handle")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("archive_id").alias("archives"))
        .where(F.col("records") >= 2)
    )
