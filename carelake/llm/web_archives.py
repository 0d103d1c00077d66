"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a ``filedesc:`` record that names its version; each
record is a header line, whose fields depend on the version, and as many bytes
as the line declares. Spark reads all archives once for an index of records
with payload digests, finds for each digest its first record in archive order,
and then writes WARC files: the first record of equal payloads as a response (or
as a resource, if it has no HTTP headers), the others as revisits of it. Small
payloads are never revisits.

Record ids are derived from an archive's name and the record's place, so a
repeated task writes the same records; each attempt writes files of its own
name, and only those of attempts that Spark counted are listed. Archives may
be plain or gzipped, by record or whole. A record cut short at the end of a file
keeps what is there. Times that are no 14 digits become 1970-01-01.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import new_run_dir

SMALLEST_REVISIT = 100
TASK_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {b"1": ("url", "ip", "date", "type", "length"),
          b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length")}
RECORD = "record_id string, record_type string, target_uri string, date string, http_headers string, payload_bytes long, payload_digest string, refers_to string"


@dataclass
class ArcRecord:
    member: int   # where the gzip member (or, in a plain file, the record) begins
    inner: int    # and where the record begins in it
    fields: dict[str, str]
    block: bytes

    def split(self) -> tuple[bytes, bytes]:
        """HTTP headers and payload; a block without headers is all payload."""
        end = self.block.find(b"\r\n\r\n") if self.block.startswith(b"HTTP/") else -1
        return self.block[:end + 4] if end >= 0 else b"", self.block[end + 4:] if end >= 0 else self.block


def _members(file, start: int = 0) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each gzip member; a plain file is one member."""
    file.seek(start)
    data, at = file.read(1 << 20), start
    if not data.startswith(b"\x1f\x8b"):
        yield at, data + file.read()
        return
    while data:
        unpack, parts, size = zlib.decompressobj(31), [], 0
        while data and not unpack.eof:
            parts.append(unpack.decompress(data))
            size += len(data) - len(unpack.unused_data)
            data = unpack.unused_data if unpack.eof else file.read(1 << 20)
        yield at, b"".join(parts)
        at += size
        data = data or file.read(1 << 20)


def _header(line: bytes, version: bytes) -> dict[str, str]:
    """Fields of a header line. The URL may hold spaces, so the others are taken from the end."""
    names = FIELDS.get(version, FIELDS[b"1"])
    return dict(zip(names, line.decode("utf-8", "replace").strip("\r\n").rsplit(" ", len(names) - 1)))


def read_arc(file, member: int = 0, version: bytes = b"1") -> Iterator[tuple[bytes, ArcRecord]]:
    """(version, record) of each record from ``member`` on, without the description of the file."""
    for offset, data in _members(file, member):
        at = 0
        while at < len(data):
            end = data.find(b"\n", at)
            if end < 0:
                break
            if end == at or data[at:end] == b"\r":
                at = end + 1
                continue
            described = data.startswith(b"filedesc:", at)
            fields = _header(data[at:end], b"1" if described else version)
            length = int(fields["length"]) if fields.get("length", "").isdigit() else 0
            block = data[end + 1:end + 1 + length]
            if described:
                version = block[:1]
            else:
                yield version, ArcRecord(offset, at, fields, block)
            at = end + 1 + length


def _record_id(archive: str, member: int, inner: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{member}.{inner}')}>"


def _warc_date(arc_date: str) -> str:
    return re.sub(r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"\1-\2-\3T\4:\5:\6Z", arc_date) if re.fullmatch(r"\d{14}", arc_date) else "1970-01-01T00:00:00Z"


def warc_record(archive: str, record: ArcRecord, first: str | None) -> bytes:
    """The gzipped WARC record; ``first``: id of the record that this one repeats."""
    headers, payload = record.split()
    block = headers if first else record.block
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response' if headers else 'resource'}", f"WARC-Record-ID: {_record_id(archive, record.member, record.inner)}",
             f"WARC-Date: {_warc_date(record.fields.get('date', ''))}", f"WARC-Target-URI: {record.fields.get('url', '')}", f"WARC-IP-Address: {record.fields.get('ip', '')}",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"WARC-Payload-Length: {len(payload)}",
             f"Content-Type: {'application/http;msgtype=response' if headers else record.fields.get('type', '')}", f"Content-Length: {len(block)}"]
    lines += [f"WARC-Refers-To: {first}", f"WARC-Profile: {PROFILE}"] if first else []
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n") + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def index_records(archives: DataFrame) -> DataFrame:
    """Place, version, payload size and digest of every record in the files named by ``path``."""
    def scan(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(name) as file:
                    for version, record in read_arc(file):
                        payload = record.split()[1]
                        rows.append((path, record.member, record.inner, version.decode(), len(payload), hashlib.sha256(payload).digest()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    names = ["path", "member", "inner", "version", "size", "digest"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return archives.select("path").mapInArrow(scan, "path string, member long, inner long, version string, size long, digest binary")


def convert_archives(archives: DataFrame, folder: str, smallest_revisit: int = SMALLEST_REVISIT) -> DataFrame:
    """Write the ARC files named by ``path`` as WARC files below ``folder`` (shared by all executors); lists the new files."""
    spark = archives.sparkSession
    index_records(archives.repartition(max(1, archives.count()))).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    place = F.struct("path", "member", "inner")
    firsts = (index.where(F.col("size") >= smallest_revisit).groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    decided = index.join(firsts, "digest", "left").withColumn("first", F.when((F.col("size") >= smallest_revisit) & (F.col("first") != place), F.col("first")))

    def convert(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, opened, source, records = f"{uuid.uuid4().hex}.warc.gz", None, None, iter(())
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["path"] != opened:
                        if source:
                            source.close()
                        reader, path = fs.FileSystem.from_uri(row["path"])
                        opened, source, records = row["path"], reader.open_input_file(path), None
                    at = (row["member"], row["inner"])
                    # rows come in the order of the file, so mostly the next record is the one wanted
                    record = next(records, (None, None))[1] if records else None
                    if record is None or (record.member, record.inner) != at:
                        records = read_arc(source, row["member"], row["version"].encode())
                        record = next(r for _, r in records if (r.member, r.inner) == at)
                    first = row["first"] and _record_id(row["first"]["path"], row["first"]["member"], row["first"]["inner"])
                    out.write(warc_record(row["path"], record, first))
        if source:
            source.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    # the rows are small but stand for whole payloads, so their number of tasks follows the payloads
    archived, payload = index.agg(F.count_distinct("path"), F.sum("size")).first()
    tasks = max(1, archived, (payload or 0) // TASK_BYTES)
    ordered = decided.select("path", "member", "inner", "version", "first").repartitionByRange(tasks, "path", "member").sortWithinPartitions("path", "member", "inner")
    ordered.mapInArrow(convert, "path string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_warc(files: DataFrame) -> DataFrame:
    """The records (``RECORD``) of the WARC files named by ``path``."""
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(name) as file:
                    for _, data in _members(file):
                        if not data:
                            continue
                        head, _, block = data.partition(b"\r\n\r\n")
                        named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        kind, block = named["WARC-Type"], block[:int(named["Content-Length"])]
                        http, payload = ArcRecord(0, 0, {}, block).split()
                        digest, size = named["WARC-Payload-Digest"].removeprefix("sha256:"), int(named["WARC-Payload-Length"])
                        if kind != "revisit" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                            raise ValueError(f"{path}: the payload of {named['WARC-Record-ID']} isn't what its header says")
                        rows.append((named["WARC-Record-ID"], kind, named["WARC-Target-URI"], named["WARC-Date"], http.decode("utf-8", "replace"), size, digest, named.get("WARC-Refers-To")))
                kinds = [pa.int64() if k == 5 else pa.string() for k in range(8)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, kinds)], [c.split(" ")[0] for c in RECORD.split(", ")])

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD)


def payloads_by_key(records: DataFrame, key: F.Column) -> DataFrame:
    """Payload size and digest, record type and the key a revisit refers to, for records of :func:`read_warc`.

    ``key`` takes each record's own key from its columns; records without one (null) are left out.
    """
    folder = new_run_dir(records.sparkSession, "archived-payloads")
    records.select(key.alias("key"), "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to").write.parquet(folder)
    found = records.sparkSession.read.parquet(folder).where("key is not null")
    columns = ["key", "payload_bytes", "payload_digest", "record_type"]
    named = found.where("refers_to is null").select(F.col("record_id").alias("refers_to"), F.col("key").alias("first"))
    repeated = found.where("refers_to is not null").join(named, "refers_to", "left")
    return (found.where("refers_to is null").select(*columns, F.lit(None).cast(found.schema["key"].dataType).alias("refers_to"))
            .unionByName(repeated.select(*columns, F.col("first").alias("refers_to"))))
