"""Web archives: write pages as WARC records, and read archives back even when parts are damaged.

Pages with equal payloads are stored once; the others become revisit records
that name the first. The reader checks every record. Where a check fails it
searches for the next start of a record, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.session import new_work_dir
from objectloom.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
# Packed bytes that are unpacked at a time.
STEP_BYTES = 1 << 16
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER_START = re.compile(rb"\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
HEADER_END = re.compile(rb"\r\n\r\n")
RECORDS = (
    "archive string, position long, length long, problem string, record_id string, record_type string, "
    "target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": REVISIT if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` into gzipped archives under ``path``.

    Returns the written archives (``archive``, ``records``). Of rows with equal
    payloads the one with the smallest id holds the payload, the others revisit
    it. A null page is an empty payload; a null url leaves the field out. Rows
    without an id, and rows whose id another one has too, are stored like all others.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )
    rows = rows.withColumn("digest", F.sha1("html"))
    digests = rows.select("id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = digests.join(firsts, "digest").where("id > first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out, name, size, n = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{path}/{name}"], "records": pa.array([n], pa.int64())})

        for b in batches:
            for page, url, html, first in zip(*(b.column(i).to_pylist() for i in range(4))):
                if out is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0  # a task that runs again writes anew
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                refers_to = None if first is None else f"urn:page:{first}"
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(warc_record(f"urn:page:{page}", url, html.encode(), refers_to)) + packer.flush()
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    listing = new_work_dir(spark, "archives")
    linked = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "html", "first")
    linked.mapInArrow(write, "archive string, records long").write.parquet(listing)
    return spark.read.parquet(listing)


class ByteSource:
    """Access to a file of any size through a buffer, so that going on from where
    the last access ended reads the file once."""

    def __init__(self, file):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def at(self, position: int, n: int) -> bytes:
        n = max(0, min(n, self.size - position))
        if position < self.start or position + n > self.start + len(self.held):
            self.file.seek(position)
            self.start, self.held = position, self.file.read(max(n, READ_BYTES))
        return self.held[position - self.start : position - self.start + n]

    def search(self, pattern: re.Pattern, position: int) -> Iterator[int]:
        """Positions of ``pattern`` from ``position`` on."""
        step = 1 << 12
        while position < self.size:
            for m in pattern.finditer(self.at(position, step + 16)):
                if m.start() < step:
                    yield position + m.start()
            position, step = position + step, min(2 * step, READ_BYTES)


class Damaged(Exception):
    """A record that fails a check."""


class Unreadable(Damaged):
    """A gzip member that cannot be unpacked any further."""


class Member:
    """The bytes that a gzip member unpacks to, as far as they are asked for.
    ``position`` is how far the archive has been read for them."""

    def __init__(self, source: ByteSource, position: int):
        self.source, self.position, self.held, self.unpacker = source, position, bytearray(), zlib.decompressobj(31)

    def has(self, n: int) -> bool:
        """Whether ``n`` more bytes follow, which are then held."""
        while len(self.held) < n and not self.unpacker.eof:
            data = self.source.at(self.position, STEP_BYTES)
            if not data:
                raise Unreadable("the archive ends within a member")
            try:
                self.held += self.unpacker.decompress(data)
            except zlib.error as e:
                raise Unreadable(f"unreadable member: {e}") from None
            self.position += len(data) - len(self.unpacker.unused_data)
        return len(self.held) >= n

    def find(self, pattern: re.Pattern, start: int = 0) -> int:
        """Where ``pattern`` is next, or -1."""
        while True:
            if found := pattern.search(self.held, start):
                return found.start()
            start = max(start, len(self.held) - 16)
            if not self.has(len(self.held) + 1):
                return -1

    def record(self, with_payload: bool) -> dict:
        """The record that comes next; one that fails a check stays in place."""
        self.has(10)
        split = self.find(HEADER_END) if VERSION_LINE.match(self.held) else -1
        stop = split + 4 + block_length(self.held[: max(split, 0)])
        if not self.has(stop + 4) or self.held[stop : stop + 4] != b"\r\n\r\n":
            raise Damaged("the record's length is wrong")
        fields = parse_record(bytes(self.held[:split]), bytes(self.held[split + 4 : stop]), with_payload)
        del self.held[: stop + 4]
        return fields

    def skip(self) -> None:
        """Go on to the next version line, or to the member's end."""
        found = self.find(VERSION_LINE, 1)
        del self.held[: found if found > 0 else len(self.held)]


def block_length(head: bytes) -> int:
    told = re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)
    if not told:
        raise Damaged("no record header")
    return int(told[1])


def parse_record(head: bytes, block: bytes, with_payload: bool) -> dict:
    """Fields of a record, after checking its payload against its digest."""
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind, digest, payload = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:"), block
    size = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
        size = int(told[1]) if kind == "revisit" and told else len(payload)
    if kind != "revisit":
        found = payload_digest(payload)
        if digest and digest != found:
            raise Damaged("the payload differs from its digest")
        digest = found
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": digest or None,
        "payload_bytes": size,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": payload if with_payload and kind != "revisit" else None,
    }


def record_at(source: ByteSource, position: int, with_payload: bool) -> tuple[dict, int]:
    """The record at ``position`` of an unpacked archive and where it ends; raises ``Damaged``."""
    split = next(source.search(HEADER_END, position), 0) if VERSION_LINE.match(source.at(position, 10)) else 0
    head = source.at(position, split - position)
    start = split + 4
    stop = start + block_length(head)
    if stop + 4 > source.size:
        raise Damaged("the archive ends within a record")
    block = source.at(start, stop + 4 - start)
    if block[-4:] != b"\r\n\r\n":
        raise Damaged("the record's length is wrong")
    return parse_record(head, block[:-4], with_payload), stop + 4


def next_start(source: ByteSource, position: int, packed: bool) -> int:
    """Where the next record or member starts that looks valid, or the archive's end."""
    for at in source.search(MEMBER_START if packed else VERSION_LINE, position):
        if not packed:
            return at
        try:
            member = Member(source, at)
            if member.has(10) and VERSION_LINE.match(member.held):
                return at
        except Damaged:
            pass
    return source.size


def member_records(source: ByteSource, position: int, with_payload: bool) -> Iterator[dict]:
    """Records and gaps of the gzip member at ``position``, which holds one record or many."""
    member, at = Member(source, position), position
    while True:
        try:
            try:
                fields = member.record(with_payload)
            except Unreadable:
                raise
            except Damaged as e:
                fields = {"problem": str(e)}
                member.skip()
            more, end = member.has(1), member.position
        except Unreadable as e:
            more, end, fields = False, next_start(source, max(at, position + 1), True), {"problem": str(e)}
        yield {"position": at, "length": end - at, **fields}
        at = end
        if not more:
            return


def salvage(source: ByteSource, with_payload: bool = True) -> Iterator[dict]:
    """Records and gaps of one archive, in order; together they cover every byte.

    Of records that share a gzip member, ``position`` and ``length`` say how the
    reading of the packed bytes went on, and can be 0 bytes apart.
    """
    packed = source.at(0, 2) == b"\x1f\x8b" or not VERSION_LINE.match(source.at(0, 16)) and next_start(source, 0, True) < source.size
    at = 0
    while at < source.size:
        if packed:
            for fields in member_records(source, at, with_payload):
                yield fields
                at = fields["position"] + fields["length"]
            continue
        try:
            fields, end = record_at(source, at, with_payload)
        except Damaged as e:
            end = next_start(source, at + 1, packed)
            fields = {"problem": str(e)}
        yield {"position": at, "length": end - at, **fields}
        at = end


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives named in column ``archive``, one task at a time each.

    One row per record, and one per gap of damaged bytes: ``problem`` says
    what failed there and the record fields are null.
    """
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORDS.split(", ")])

    def batches_of(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for r in rows:
            held.append(r)
            size += 500 + len(r.get("payload") or b"")
            if size > 16 << 20:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for b in batches for x in b.column(0).to_pylist()):
            store, file = fs.FileSystem.from_uri(name)
            with store.open_input_file(file) as f:
                yield from batches_of({"archive": name, **r} for r in salvage(ByteSource(f), with_payload))

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    archives = write_warc(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    # These archives are whole: a gap would be a lost page, so it ends the job.
    gap = F.raise_error(F.concat_ws(" ", F.lit("gap in"), "archive", F.lit("at"), "position", "problem"))
    return read_warc(archives, with_payload=False).select(
        F.when(F.col("problem").isNotNull(), gap).otherwise(page("record_id")).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
