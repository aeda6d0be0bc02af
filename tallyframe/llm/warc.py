"""Web pages as WARC archives, written and read back by many tasks.

Every record is a gzip member of its own. The reader goes through an archive in one direction with
an incremental decompressor: it holds a piece of the file and one record, whatever the file's size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import broadcast_if_small, stored, text_of
from tallyframe.session import fresh_subdir
from tallyframe.sources.tables import read_table

# Compressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1_000_000_000
# Compressed bytes read at a time.
READ_BYTES = 1 << 20
# Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WRITTEN = "path string, records long"
RECORDS = (
    "path string, position long, record_id string, record_type string, target_uri string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary, valid boolean"
)


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def _full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without is looked up in the session's default file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop).toString()


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str
) -> bytes:
    """One WARC record: the payload behind an HTTP header, or the header alone for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or record_id, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        header |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_members(stream) -> Iterator[tuple[int, bytes | None]]:
    """The gzip members of ``stream`` in turn, each with its position in the file.

    A member that is damaged or cut off gives None and ends the reading, as where the next one begins
    isn't known then.
    """
    position, data = 0, stream.read(READ_BYTES)
    while data:
        member, parts, size = zlib.decompressobj(wbits=31), [], 0
        try:
            while not member.eof:
                if not data:
                    yield position, None
                    return
                parts.append(member.decompress(data))
                size += len(data)
                data = member.unused_data if member.eof else stream.read(READ_BYTES)
        except zlib.error:
            yield position, None
            return
        yield position, b"".join(parts)
        position += size - len(data)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of one record. ``valid``: its lengths and digests agree with its content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    block = rest[: max(0, length)]
    http, _, body = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    declared = fields.get("warc-payload-digest", "")
    valid = (
        head.startswith(b"WARC/")
        and rest[len(block) :] == b"\r\n\r\n"
        and len(block) == length
        and fields.get("warc-block-digest") == _digest(block)
        and (revisit or declared == _digest(body))
    )
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": plain("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(body),
        "payload_digest": base64.b32decode(declared[len("sha1:") :]).hex() if valid else None,
        "refers_to": plain("warc-refers-to"),
        "payload": None if revisit else body,
        "valid": valid,
    }


def with_originals(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the largest page id of equal payloads, where that is another page.

    ``pages`` has page_id and payload. Payloads under ``least_bytes`` refer to none. Only the digests
    that occur more than once are joined back, so the payloads stay where they are unless those are
    very many.
    """
    digest = F.sha1("payload")
    large = pages.where(F.octet_length("payload") >= least_bytes)
    repeated = stored(
        large.groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "originals",
    )
    joined = pages.join(broadcast_if_small(repeated), digest == F.col("digest"), "left")
    other = F.when(F.col("original") != F.coalesce("page_id", F.col("original") - 1), F.col("original"))
    return joined.withColumn("refers_to", other).drop("digest", "original")


def write_archives(pages: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write a record for each of ``pages`` and return the archives: path, records.

    ``pages`` has page_id, url, payload (binary) and refers_to (a page id, or null). Each task writes
    archives under names of its own in ``folder``, which all executors share. Only those of tasks
    that ended well are returned, so a task that is repeated leaves no record twice.
    """
    root = _full_uri(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        files, base = _filesystem(root)
        files.create_dir(base, recursive=True)
        name = lambda x: "urn:page:" + ("" if x is None else str(x))
        out, path, records = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for k in range(batch.num_rows):
                page, url, payload, refers_to = (column[k].as_py() for column in batch.columns)
                if out is None:
                    path, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{path}", compression=None)
                target = None if refers_to is None else name(refers_to)
                record = format_record(name(page), url, payload, target, date)
                out.write(gzip.compress(record, level))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{root}/{x}" for x, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            names=["path", "records"],
        )

    rows = pages.select("page_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(write, WRITTEN), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, one archive after another in each task.

    Returns path, position, record_id, record_type, target_uri, payload_bytes, payload_digest (SHA-1
    as lower-case hex), refers_to, payload and valid. A revisit has the length and digest of the
    payload that it stands for, and a null payload. A record whose lengths or digests disagree is
    returned with ``valid`` false; so is one that can't be decompressed, which is its file's last.
    ``payloads=False`` checks payloads but returns null for them.
    """
    schema = archives.sparkSession.createDataFrame([], RECORDS).schema
    names = schema.names

    def read(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, path = _filesystem(uri)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for position, record in read_members(stream):
                        row = {"valid": False} if record is None else parse_record(record)
                        row |= {"path": uri, "position": position} | ({} if payloads else {"payload": None})
                        rows.append({name: row.get(name) for name in names})
                        held += len(row.get("payload") or b"") + 500
                        if held >= 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``folder`` and describe each as read back from the archives.

    A null page counts as empty. Pages of one id and payload that are repeated in full are all
    responses.
    """
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", text_of("html").cast("binary").alias("payload")
    )
    archives = write_archives(with_originals(pages), fresh_subdir(spark, "warc"))
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(archives, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
