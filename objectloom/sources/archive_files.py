"""Zipped Darwin Core archives read into descriptor and record tables.

A zip cannot be split, so one task unpacks each archive, on an executor, from the
storage that holds it into the shared work folder. From there on its files are read
in parts of equal size by many tasks. A quoted value may span lines, so a part can
begin inside one, and only what comes before it can tell. Each part is therefore
read both ways first: as if it began outside and as if it began inside a value. A
pass over these few summaries picks the right reading of every part, and the parts
are then read once more into records. A quote that never closes is plain text; no
task holds more than one record.

An archive that cannot be used does not stop the others: its descriptor row
says why in ``error`` and it has no records.
"""

from __future__ import annotations

import io
import uuid
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from urllib import parse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.session import new_work_dir, qualified, saved
from objectloom.sources.archive import core_records, record_terms

META_SCHEMA = (
    "archive_id bigint, archive_name string, core_file string, core_row_type string, encoding string, "
    "fields_terminated_by string, lines_terminated_by string, fields_enclosed_by string, "
    "ignore_header_lines int, id_index int, "
    "fields array<struct<idx:int,term:string,default_value:string>>, extension_files array<string>, "
    "received_at timestamp, error string"
)
META_COLUMNS = [
    "archive_id", "archive_name", "core_file", "core_row_type", "encoding", "fields_terminated_by",
    "lines_terminated_by", "fields_enclosed_by", "ignore_header_lines", "id_index", "fields",
    "extension_files", "received_at", "error",
]
FILES_SCHEMA = "files array<struct<file_name:string,unpacked:string,size:bigint,terminator:string,separator:string,quote:string>>"
LINES_SCHEMA = "archive_id bigint, file_name string, line_no bigint, line string"
# What a part holds in either reading: records that start in it, whether a value is open at its end,
# where its last record starts, and the lines from there on.
READING = "records bigint, open boolean, last bigint, tail bigint"
SCAN_SCHEMA = f"unpacked string, start bigint, lines bigint, outside struct<{READING}>, inside struct<{READING}>"
CHOICE_SCHEMA = "unpacked string, start bigint, begins_inside boolean, records_before bigint, plain_from bigint"
# Bytes of an unpacked file that one task reads at a time.
PART_BYTES = 32 << 20
MOST_TASKS = 20_000
# Lines emitted per Arrow batch: bounds a task's memory whatever the archive size.
BATCH_LINES = 10_000


def _open(path: str):
    """Open ``path`` (a URI Spark listed) for reading from its file system."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(parse.quote(path, safe=":/"))
    return filesystem.open_input_file(inner)


def _unescape(text: str | None, default: str) -> str:
    """Descriptor separators are written with backslash escapes (``\\t``)."""
    if text is None:
        return default
    return text.encode("utf-8").decode("unicode_escape")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _location(el) -> str | None:
    files = _child(el, "files")
    loc = _child(files, "location") if files is not None else None
    return loc.text.strip() if loc is not None and loc.text else None


def parse_descriptor(xml_bytes: bytes) -> dict:
    """Descriptor fields of an archive's ``meta.xml`` (core section)."""
    root = ET.fromstring(xml_bytes)
    core = _child(root, "core")
    if core is None:
        raise ValueError("archive descriptor has no core section")
    id_el = _child(core, "id")
    fields = []
    for f in _children(core, "field"):
        idx = f.get("index")
        fields.append({"idx": int(idx) if idx is not None else None, "term": f.get("term"), "default_value": f.get("default")})
    return {
        "core_file": _location(core),
        "core_row_type": core.get("rowType"),
        "encoding": core.get("encoding", "UTF-8"),
        "fields_terminated_by": _unescape(core.get("fieldsTerminatedBy"), ","),
        "lines_terminated_by": _unescape(core.get("linesTerminatedBy"), "\n"),
        "fields_enclosed_by": _unescape(core.get("fieldsEnclosedBy"), ""),
        "ignore_header_lines": int(core.get("ignoreHeaderLines", "0") or 0),
        "id_index": int(id_el.get("index")) if id_el is not None and id_el.get("index") is not None else None,
        "fields": fields,
        "extension_files": [loc for ext in _children(root, "extension") if (loc := _location(ext))],
    }


def file_formats(xml_bytes: bytes) -> dict[str, tuple[str, str, str, str]]:
    """Encoding, line end, separator and quote of each data file that ``meta.xml`` names."""
    root = ET.fromstring(xml_bytes)
    return {
        _location(part): (
            part.get("encoding") or "UTF-8", _unescape(part.get("linesTerminatedBy"), "\n") or "\n",
            _unescape(part.get("fieldsTerminatedBy"), ","), _unescape(part.get("fieldsEnclosedBy"), ""),
        )
        for part in _children(root, "core") + _children(root, "extension")
    }


def _descriptor_of(path: str) -> tuple[bytes | None, dict]:
    """The descriptor's text and fields, or no text and the ``error`` that an unusable archive has."""
    with _open(path) as raw:
        try:
            with zipfile.ZipFile(raw) as z:
                if "meta.xml" not in z.namelist():
                    return None, {"error": "no_descriptor"}
                xml_bytes = z.read("meta.xml")
        except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
            return None, {"error": "not_a_zip"}
    try:
        return xml_bytes, parse_descriptor(xml_bytes)
    except (ET.ParseError, ValueError):
        return None, {"error": "bad_descriptor"}


def _unpacker(folder: str):
    """Unpacks each archive's data files into ``folder`` as UTF-8 and returns its descriptor row."""

    def unpacked_files(path: str, xml_bytes: bytes) -> list[dict]:
        from pyarrow import fs

        filesystem, inner = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(inner, recursive=True)
        files = []
        with _open(path) as raw, zipfile.ZipFile(raw) as z:
            held = set(z.namelist())
            for name, (encoding, terminator, separator, quote) in file_formats(xml_bytes).items():
                if name not in held:
                    continue
                # A name of its own, so that a task that runs twice does not write over itself.
                target, size = uuid.uuid4().hex, 0
                with z.open(name) as member, filesystem.open_output_stream(f"{inner}/{target}") as out:
                    text = io.TextIOWrapper(member, encoding=encoding, newline="")
                    while chunk := text.read(1 << 20).encode():
                        size += out.write(chunk)
                files.append({"file_name": name, "unpacked": f"{folder}/{target}", "size": size,
                              "terminator": terminator, "separator": separator, "quote": quote})
        return files

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, archive_id, received in zip(batch["path"], batch["archive_id"], batch["modificationTime"]):
                xml_bytes, found = _descriptor_of(path)
                files = []
                if xml_bytes is not None:
                    try:
                        files = unpacked_files(path, xml_bytes)
                    except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeError, LookupError):
                        found = {"error": "damaged"}
                row = dict.fromkeys(META_COLUMNS) | {"archive_id": archive_id, "archive_name": path.rsplit("/", 1)[-1]}
                row |= {"received_at": None if pd.isna(received) else received, **found, "files": files}
                yield pd.DataFrame([row], dtype=object)

    return unpack


def lines_from(path: str, start: int, terminator: str) -> Iterator[tuple[int, str]]:
    """Place in bytes and text of each line that begins at byte ``start`` of a file or later."""
    end = terminator.encode()
    with _open(path) as stream:
        # A line begins behind a terminator, which may end right at ``start``.
        at, begun = max(0, start - len(end)), start == 0
        stream.seek(at)
        pending = b""
        while chunk := stream.read(1 << 20):
            *lines, pending = (pending + chunk).split(end)
            for line in lines:
                if begun:
                    yield at, line.decode()
                begun, at = True, at + len(line) + len(end)
        if pending and begun:
            yield at, pending.decode()


def _leaves_value_open(line: str, inside: bool, separator: str, quote: str) -> bool:
    """Whether a quoted value is still open at the end of ``line``, given whether one was at its start."""
    at = 0
    while True:
        if not inside and line.startswith(quote, at):
            inside, at = True, at + len(quote)
        if inside:
            end = line.find(quote, at)
            if end < 0:
                return True
            at = end + len(quote)
            if line.startswith(quote, at):  # a doubled quote is part of the value
                at += len(quote)
                continue
            inside = False
        following = line.find(separator, at)
        if following < 0:
            return False
        at = following + len(separator)


def _next_state(line: str, inside: bool, separator: str, quote: str) -> bool:
    return _leaves_value_open(line, inside, separator, quote) if quote and quote in line else inside


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read each part as if it began outside, and as if it began inside a quoted value."""
    for batch in batches:
        for p in batch.itertuples():
            lines, readings = 0, [{"records": 0, "open": began, "last": None, "tail": 0} for began in (False, True)]
            for at, line in lines_from(p.unpacked, p.start, p.terminator):
                if at >= p.start + p.length:
                    break
                lines += 1
                for r in readings:
                    if not r["open"]:
                        r.update(records=r["records"] + 1, last=at, tail=0)
                    r["tail"] += 1
                    r["open"] = _next_state(line, r["open"], p.separator, p.quote)
            yield pd.DataFrame([[p.unpacked, p.start, lines, *readings]], columns=["unpacked", "start", "lines", "outside", "inside"])


def _choose(parts: pd.DataFrame) -> pd.DataFrame:
    """Pick the right reading of every part of one file, going through them in order."""
    parts = parts.sort_values("start")
    inside, count, last, rows = False, 0, None, []
    for i, p in enumerate(parts.itertuples()):
        reading = p.inside if inside else p.outside
        rows.append([p.unpacked, p.start, inside, count, None])
        count += reading["records"]
        if reading["records"]:
            last = i, reading["last"], count - 1 + reading["tail"]
        inside = reading["open"]
    if inside:  # the last quote never closes: from its record on, each line stands for itself
        i, plain_from, count = last
        for row in rows:
            row[4] = plain_from
        for row, lines in zip(rows[i + 1 :], parts["lines"].iloc[i + 1 :]):
            row[2:4] = False, count
            count += lines
    return pd.DataFrame(rows, columns=["unpacked", "start", "begins_inside", "records_before", "plain_from"]).astype({"plain_from": "Int64"})


def part_records(p) -> Iterator[str]:
    """The records that start in a part; the last one may end behind it."""
    inside, held, end = p.begins_inside, None, p.start + p.length
    for at, line in lines_from(p.unpacked, p.start, p.terminator):
        if at >= end and held is None:
            return
        if not pd.isna(p.plain_from) and at >= p.plain_from:
            yield line
            continue
        if not inside:
            held = []
        inside = _next_state(line, inside, p.separator, p.quote)
        if held is not None:  # else the line still belongs to a record of an earlier part
            held.append(line)
            if not inside:
                yield p.terminator.join(held)
                held = None


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive_id", "file_name", "line_no", "line"]
    for batch in batches:
        for p in batch.itertuples():
            rows = []
            for no, record in enumerate(part_records(p), start=p.records_before + 1):
                rows.append((p.archive_id, p.file_name, no, record))
                if len(rows) == BATCH_LINES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)


def list_archives(spark: SparkSession, paths: str | list[str], archive_id: Column | None = None) -> DataFrame:
    """``path, archive_id, modificationTime`` of every file at ``paths``, whatever its name.

    The archive id is ``archive_id``, an expression over ``path``, or else a
    64-bit hash of the path: stable across runs, with no global numbering.
    """
    listing = spark.read.format("binaryFile").load(paths)
    # Spark does not read files without content; they are named here and have no time.
    every = spark.createDataFrame([(parse.unquote(f),) for f in listing.inputFiles()], "path string")
    number = F.xxhash64("path") if archive_id is None else archive_id
    return every.join(listing.select("path", "modificationTime"), "path", "left").select(
        "path", number.alias("archive_id"), "modificationTime"
    )


def read_archive_files(spark: SparkSession, paths: str | list[str],
                       archive_id: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``(archive_meta, archive_lines)`` of the zipped archives at ``paths``.

    Each archive is unpacked by one task; its files are read by as many as their
    size asks for. ``line_no`` counts records. Files that are no archive, are
    damaged or empty, or lack a usable descriptor have an ``error``.
    """
    n = max(1, int(spark.sparkContext.defaultParallelism))
    folder = qualified(spark, new_work_dir(spark, "unpacked"))
    archives = list_archives(spark, paths, archive_id).repartition(n, "path")
    meta = saved(archives.mapInPandas(_unpacker(folder), f"{META_SCHEMA}, {FILES_SCHEMA}"), "archives")
    files = meta.select("archive_id", F.inline("files"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(PART_BYTES).cast("long"))
    parts = files.withColumn("start", F.explode(starts)).withColumn("length", F.lit(PART_BYTES).cast("long"))
    tasks = max(1, min(parts.count(), MOST_TASKS))
    scanned = parts.repartition(tasks).mapInPandas(_scan, SCAN_SCHEMA)
    chosen = saved(scanned.groupBy("unpacked").applyInPandas(_choose, CHOICE_SCHEMA), "archive-parts")
    return meta.drop("files"), parts.join(chosen, ["unpacked", "start"]).repartition(tasks).mapInPandas(_records, LINES_SCHEMA)


def archive_file_terms(spark: SparkSession, paths: str | list[str], archive_id: Column | None = None) -> DataFrame:
    """``archive_id, record_no, record_id, term, value, error`` of zipped archives.

    One row per core record and declared term. ``record_no`` counts the core
    file's records after its header. An archive that cannot be used has one row
    that holds only its id and the error.
    """
    meta, lines = read_archive_files(spark, paths, archive_id)
    first = F.coalesce(F.col("ignore_header_lines"), F.lit(0))
    records = core_records(meta, lines).withColumn("line_no", F.col("line_no") - first)
    terms = record_terms(records).withColumnRenamed("line_no", "record_no").withColumn("error", F.lit(None).cast("string"))
    unusable = meta.where(F.col("error").isNotNull()).select("archive_id", "error")
    return terms.unionByName(unusable, allowMissingColumns=True)
