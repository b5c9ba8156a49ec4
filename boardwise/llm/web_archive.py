"""WARC archives of web pages: writing them, and reading them record by record.

Every record is a gzip member of its own. Archives lie in a folder that all
machines share, named by a URI that ``pyarrow.fs`` can open, such as ``file:``,
``hdfs:`` or ``s3:``. A page whose payload another page already holds is written as a
revisit record, which refers to that page instead of repeating the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise.llm.stored import stored

RECORD_ID = "urn:x-page:"
CHUNK = 1 << 16


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 1000, date: datetime | None = None) -> DataFrame:
    """Write a record for each row and return the archives: ``path`` and ``records``.

    Of the rows with equal payloads of at least ``revisit_bytes``, the one with the
    largest id is the response and the others revisit it. Only digests are compared,
    so payloads move only if the table of repeated payloads is too large to send to
    every task. A null payload is written as an empty one, a null URL as the record's
    own id. Rows without an id are written without one, always as responses. A task
    that runs again writes a new file, and only files of tasks that ended well are in
    the result.
    """
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = stored(
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    refers = row["first"] if row["first"] != row["id"] and row["id"] is not None else None
                    out.write(_member(_record(row, refers, date)))
                    records += 1
        yield pa.record_batch({"path": [f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"], "records": pa.array([records], pa.int64())})

    return stored(rows.join(repeated, "digest", "left").mapInArrow(write, "path string, records long"), "archives")


def _member(record: bytes) -> bytes:
    return zlib.compress(record, 3, 31)


def _record(row: dict, refers: int | None, date: str) -> bytes:
    payload, digest = row["payload"], row["digest"]
    own = f"{RECORD_ID}{'' if row['id'] is None else row['id']}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers is not None else head + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <{own}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row['url'] or own, safe=SAFE)}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}", f"Content-Length: {len(block)}",
    ]
    if refers is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <{RECORD_ID}{refers}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


#: Characters of a URL that stay as they are.
SAFE = "!#$%&'()*+,/:;=?@[]~"


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives named in ``path``, one archive to a task.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (both of the full payload, also for revisits), ``payload`` (null
    for revisits) and ``intact``: whether the stated digests fit what was read. A file
    that breaks off or isn't framed as stated raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for fields, block in records(path):
                    rows.append(_page(fields, block))
                    size += len(block)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, PAGE)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, PAGE)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary, intact boolean")


PAGE = pa.schema({"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                  "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "intact": pa.bool_()})


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record, in order; at most one record is in memory."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as file:
        waiting = file.read(CHUNK)
        while waiting:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not waiting:
                    raise ValueError(f"{path} breaks off within a record")
                parts.append(member.decompress(waiting))
                waiting = member.unused_data if member.eof else file.read(CHUNK)
            waiting = waiting or file.read(CHUNK)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
                raise ValueError(f"{path} holds a record whose length isn't as stated")
            yield fields, rest[:length]


def _page(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID) or -1) if name in fields else None
    whole = revisit or hashlib.sha1(payload).hexdigest() == stated and len(payload) == length
    return {
        "id": None if fields["WARC-Record-ID"] == f"<{RECORD_ID}>" else number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": length, "payload_digest": stated, "payload": None if revisit else payload,
        "intact": whole and hashlib.sha1(block).hexdigest() == fields["WARC-Block-Digest"].removeprefix("sha1:"),
    }
