"""Web archives: write pages as WARC records, read archives in parallel.

Each record is a gzip member of its own. A reader may therefore begin anywhere: it looks
for the bytes that open a member and takes one for real if what follows decodes to a WARC
header, as the same bytes also turn up inside compressed data. A task reads the records
that begin in its byte range, and follows the last one past its end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.bytes import slices
from latewatch.llm.store import stored
from latewatch.session import job_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE_BYTES = 32 << 20
MOST_TASKS = 100_000
READ_BYTES = 1 << 20
FEED_BYTES = 1 << 13

RECORD = "record_id string, record_type string, refers_to string, uri string, payload_digest string, payload binary"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _record(row: dict) -> bytes:
    """A WARC record; a revisit has no payload, but its digest and the record it refers to."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Target-URI": row["uri"],
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": row["refers_to"] and f"<urn:page:{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "text/html",
        "Content-Length": len(payload),
    }
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "payload", 8 << 20):
        out = []
        for row in batch.to_pylist():
            member = _member(_record(row))
            # the sink puts the last, zero byte back; only records of 16 MB and more end otherwise,
            # and are followed by an empty member, which does end so
            out.append((member if member[-1] == 0 else member + _member(b""))[:-1])
        yield pa.record_batch([pa.array(out, pa.binary())], ["member"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows of RECORD as WARC files under `path`.

    Spark's text sink writes the bytes, so the files go to any storage that Spark knows and
    appear only when a task has succeeded. It ends each row with a separator; a zero byte
    serves, since that is how a gzip member ends.
    """
    members = records.select("record_id", "record_type", "refers_to", "uri", "payload_digest", "payload").mapInArrow(
        _members, "member binary"
    )
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


class _Tail:
    """Bytes of a file from a place on, read as needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data, self.used = file, at, b"", 0
        file.seek(at)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data, self.used = self.data[self.used :] + new, 0
        return bool(new)

    def drop(self, n: int) -> None:
        self.used, self.at = self.used + n, self.at + n

    def find(self, wanted: bytes) -> int:
        found = self.data.find(wanted, self.used)
        return found - self.used if found >= 0 else -1

    def left(self) -> int:
        return len(self.data) - self.used


def _decode(tail: _Tail) -> tuple[bytes, int] | None:
    """Content and size of the WARC record's member that `tail` begins with; None if there isn't one."""
    unpacker, out, fed = zlib.decompressobj(31), bytearray(), 0
    while not unpacker.eof:
        if fed == tail.left() and not tail.more():
            return None
        part = tail.data[tail.used + fed : tail.used + fed + FEED_BYTES]
        try:
            out += unpacker.decompress(part)
        except zlib.error:
            return None
        if not out.startswith(VERSION[: len(out)]):
            return None
        fed += len(part)
    return bytes(out), fed - len(unpacker.unused_data)


def _parse(record: bytes) -> dict | None:
    head, _, body = record.partition(b"\r\n\r\n")
    if not head.startswith(VERSION[:-2]):
        return None
    fields = dict(line.partition(": ")[::2] for line in head.decode(errors="replace").split("\r\n")[1:])

    def identifier(name: str) -> str | None:
        return fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None

    return {
        "record_id": identifier("WARC-Record-ID"),
        "record_type": fields.get("WARC-Type"),
        "refers_to": identifier("WARC-Refers-To"),
        "uri": fields.get("WARC-Target-URI"),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "payload": body[: int(fields.get("Content-Length", 0))],
    }


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Records that begin at a byte from `start` to before `end`."""
    tail = _Tail(file, start)
    while tail.at < end:
        found = tail.find(MAGIC)
        if found < 0:
            tail.drop(max(0, tail.left() - len(MAGIC) + 1))
            if not tail.more():
                return
            continue
        tail.drop(found)
        if tail.at >= end:
            return
        member = _decode(tail)
        record = member and _parse(member[0])
        if record:
            yield record
        tail.drop(member[1] if record else 1)


def readable_uri(path: Column) -> Column:
    """A path as Spark names it, in the form that Arrow opens: local ones with three slashes, S3 by its plain scheme."""
    return F.regexp_replace(F.regexp_replace(path, "^file:/+", "file:///"), "^s3[an]://", "s3://")


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rows of RECORD for every record of the files under `path`, in any order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        types = [pa.string()] * 5 + [pa.binary()]

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

        for batch in batches:
            for place in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(place["path"])
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in(file, place["start"], place["end"]):
                        rows.append(record)
                        size += len(record["payload"])
                        if size > READ_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    ranges = starts.select(
        readable_uri(F.col("path")).alias("path"),
        "start",
        F.least(F.col("start") + range_bytes, "length").alias("end"),
    )
    # with a number of its own, Spark doesn't merge these tiny rows into one task
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Rows of RECORD for pages (page_id, url, html), each payload stored once.

    Of pages with the same payload of at least `least_bytes`, the one with the largest id
    holds it and the others refer to that one. Rows that repeat this id all hold it. A null
    html is an empty payload; rows without id refer to others but aren't referred to.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    own = pages.select(F.col("page_id").alias("record_id"), F.col("url").cast("string").alias("uri"), payload.alias("payload"))
    own = own.withColumn("payload_digest", F.sha1("payload"))
    long = own.where((F.octet_length("payload") >= least_bytes) & F.col("record_id").isNotNull())
    holder = long.groupBy("payload_digest").agg(F.max("record_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = own.join(holder.select("payload_digest", "holder"), "payload_digest", "left")
    again = F.col("holder").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("holder"))
    return placed.select(
        F.col("record_id").cast("string").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("holder").cast("string")).alias("refers_to"),
        "uri",
        "payload_digest",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives and read them back, with the size of each full payload.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to. Digests of stored
    payloads are computed from what was read; a revisit takes its size from the record it
    refers to.
    """
    spark = pages.sparkSession
    path = job_dir(spark, "warc")
    write_warc(page_records(pages), path)
    id_type = pages.schema["page_id"].dataType
    read = read_warc(spark, path).select(
        F.when(F.col("record_id") != "None", F.col("record_id")).cast(id_type).alias("page_id"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    found = stored(read, "archived-pages")
    sizes = found.where("record_type = 'response'").groupBy("page_id").agg(F.max("payload_bytes").alias("full"))
    sizes = sizes.select(F.col("page_id").alias("holder"), "full")
    return found.join(sizes, F.col("refers_to") == F.col("holder"), "left").select(
        "page_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
