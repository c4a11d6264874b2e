"""Write pages to WARC archives and read archives record by record.

An archive holds one gzip member per record. A payload that an earlier page
already has is written as a revisit record, which names that page and the
payload's digest and length instead of repeating it. Archives lie in a shared
folder; each task writes files of its own, and only those of tasks that
succeeded are listed, so repeated tasks leave no doubles.
"""
from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.sources.tables import job_path, local_path, materialize, read_table

READ_BYTES = 1 << 18
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


#: Hadoop's names of file systems that Arrow knows by another name, or that are mounted as a local folder.
OTHER_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "wasb://": "abfs://", "wasbs://": "abfss://", "dbfs:/": "/dbfs/"}


def arrow_uri(path: str) -> str:
    """Arrow's name for a path that Spark reads."""
    for name, other in OTHER_NAMES.items():
        if path.startswith(name):
            return other + path[len(name):].lstrip("/")
    return local_path(path) if path.startswith("file:") else path


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def digest_of(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One record, compressed: a revisit if ``first_id`` names another page, else a response."""
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        # Characters that would end or split the field are percent-encoded.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": _page_urn(first_id) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed while the file is read."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    data = stream.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """One record as a row of ``RECORDS``; raises ValueError where length or digest are wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with its version")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    if rest[len(block):] != b"\r\n\r\n" or len(block) != int(fields["content-length"]):
        raise ValueError(f"record {fields['warc-record-id']} has another length than it says")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit, length = fields["warc-type"] == "revisit", int(_fields(http)["content-length"])
    if fields["warc-block-digest"] != f"sha1:{digest_of(block)}" or not revisit and (
            len(payload) != length or fields["warc-payload-digest"] != f"sha1:{digest_of(payload)}"):
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    page = lambda name: int(number) if (number := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": length,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"), "payload": None if revisit else payload}


def _writer(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            for i in range(batch.num_rows):
                page_id, url, payload, first_id = (batch.column(c)[i].as_py() for c in ("page_id", "url", "payload", "first_id"))
                out.write(format_record(page_id, url, payload, first_id, date))
            count += batch.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; returns their ``path`` and ``records``.

    The payload is the html in UTF-8, empty for NULL. Of pages with equal
    payloads, that with the smallest ``page_id`` is the response and the others
    revisit it. Repeats of its row are responses too; pages without an id
    revisit one with an id, if there is any. Other columns are ignored; an
    empty table writes nothing.
    """
    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha1("payload"))
    repeated = records.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(
        records.join(repeated, "digest", "left").select("page_id", "url", "payload", "first_id")
        .mapInArrow(_writer(folder, date), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            folder, _, name = path.rpartition("/")
            system, root = _open_folder(folder)
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                rows, size = [], 0
                for record in members(stream):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``archives(path)``, one archive at a time per task.

    Revisit records have no payload of their own. A record whose length or
    digest is wrong stops the job; no archives give no rows.
    """
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored ``pages`` and list the records read back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), job_path(spark, "warc", uuid.uuid4().hex))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
