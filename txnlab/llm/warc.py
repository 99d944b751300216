"""Write web pages to WARC archives, and read archives back as a DataFrame.

Tasks stream their files, so no archive has to fit in memory. The folder must be accessible to all
executors through ``pyarrow.fs``: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha1, when
from pyspark.sql.pandas.types import from_arrow_schema

from txnlab.llm.tables import aggregate_salted, valid_text_or_empty, with_salt
from txnlab.llm.warc_format import (
    WarcRecord,
    WarcError,
    digest_matches,
    format_digest,
    encode_record,
    parse_digest,
    read_records,
)
from txnlab.runtime import materialize_to_parquet
from txnlab.sources.files import exists, qualify_path
from txnlab.workers import distribute_library

RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)

# The revisit profile that the WARC 1.1 standard defines for a payload stored elsewhere.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


def write_warc(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to ``folder``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the page with the largest ID is stored as a response and its duplicates
    as revisits. Rows that tie for that ID, or that all have a null ID, are all responses. A null ID
    or URL omits its header, spaces and control characters in URLs are percent-encoded, and other
    columns are ignored. Returns ``(file, n_records)``; empty input produces no files.

    Each file is renamed to its final path only when complete, and a retried task overwrites it.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    distribute_library(spark)
    folder = qualify_path(spark, folder)
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_df = _plan_records(pages, min_revisit_bytes).mapInArrow(
        partial(_write_archive, folder, date), "file string, n_records long"
    )
    return materialize_to_parquet(manifest_df, "warc-files")


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all ``*.warc.gz`` files in ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    Block and payload digests are verified. ``payload_bytes`` and ``payload_digest`` (hexadecimal
    SHA-1) describe the full payload, even for revisit records, where ``payload`` is null.

    Corrupt data fails the job by default. If ``strict`` is false, a digest mismatch is reported in
    ``error``, and a framing error emits a row with only ``file`` and ``error`` and skips the rest
    of that file.
    """
    distribute_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _iter_record_batches(
            row for path in paths for row in _read_archive(path, strict)
        )

    return files.select("path").mapInArrow(
        read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with ``payload``, ``digest`` and, for revisits, ``refers_to``."""
    payloads = pages.select(
        "page_id", "url", valid_text_or_empty("html").cast("binary").alias("payload")
    )
    records = with_salt(payloads, "page_id", "url").withColumn(
        "digest", sha1("payload")
    )
    originals = aggregate_salted(
        records.where(length("payload") >= min_revisit_bytes),
        "digest",
        {"original": (F.max, col("page_id")), "copies": (F.sum, lit(1))},
    ).where(col("copies") > 1)
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    return records.join(
        originals.hint("shuffle_hash"), ["digest", "salt"], "left"
    ).select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page(date, **page) for batch in batches for page in batch.to_pylist()
    )
    if (first := next(members, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, location = _resolve_filesystem(folder)
    temp_path = f"{location}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in chain([first], members):
            file.write(member)
            n_records += 1
    file_system.move(temp_path, f"{location}/{name}")
    yield pa.record_batch({"file": [f"{folder}/{name}"], "n_records": [n_records]})


def _encode_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return encode_record(headers | revisit_headers, http_head)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _read_archive(path: str, strict: bool) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    ) as file:
        try:
            for record in read_records(file):
                row = _record_to_row(record)
                if strict and row["error"]:
                    raise WarcError(f"record at byte {record.offset}: {row['error']}")
                yield {"file": path, **row}
        except WarcError as error:
            if strict:
                raise WarcError(f"{path}: {error}") from error
            yield {"file": path, "error": str(error)}


def _record_to_row(record: WarcRecord) -> dict:
    headers, (http_headers, payload) = record.headers, record.http_parts()
    expected_digest = headers.get("warc-payload-digest")
    error = None
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        algorithm, value = (
            parse_digest(expected_digest) if expected_digest else (None, b"")
        )
        digest = value.hex() if algorithm == "sha1" else None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if not digest_matches(expected_digest, payload):
            error = "wrong payload digest"
    if not digest_matches(headers.get("warc-block-digest"), record.block):
        error = "wrong block digest"
    return {
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "error": error,
    }


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _iter_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"")
        if n_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
