"""Write web pages to WARC archives and read archives of any size in parallel.

Gzip files are not normally splittable, so each is read by a single task. Here Spark splits each file into byte
ranges, and each task locates the first record of its range without an index. Tasks access files through Arrow
filesystems, which support shared local paths, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staytrace.files import Location
from staytrace.llm.corpus import text_or_empty
from staytrace.llm.steps import map_batches, store
from staytrace.llm.warc_format import (
    BLANK_LINE,
    Archive,
    CorruptRecord,
    Record,
    compress_record,
    parse_headers,
)
from staytrace.scale.joins import lookup

SPLIT_BYTES = 32 << 20
UNKNOWN_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return each output ``file`` with its ``records`` count.

    Uses ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the full HTML in UTF-8, or
    empty if null. A null URL is written as ``about:invalid``, and spaces and control characters in URLs are
    percent-encoded. Empty input produces no archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response, and the others as revisit records that refer to it and have no payload. Rows tied for the
    largest id are all responses, and null ids sort lowest.

    Each partition's file is moved to a deterministic name once complete, so task retries cannot duplicate records.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    groups = payloads.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = groups.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).where(col("pages") > 1)
    refers_to = when(
        ~col("page_id").eqNullSafe(col("original")), col("original")
    ).alias("refers_to")
    records = lookup(payloads, store(originals).for_join(), ["content"], "left")
    records = records.select("page_id", "url", "payload", refers_to)
    date = (
        (crawled_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, target.make_folder().uri, date, level)
    files = store(map_batches(records, write, "file string, records long"))
    (target / "_SUCCESS").write_text("")
    return files.rows


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damage: bool = False,
) -> DataFrame:
    """Read the folder's ``*.warc.gz`` files into one ``RECORD_SCHEMA`` row per record, regardless of ``split_bytes``.

    ``payload`` is the HTTP body, or the entire block for non-HTTP records. Its size and base32 SHA-1 are computed
    on read, except for revisit records, which have no payload and declare the original's size and digest in their
    headers. Missing headers become null.

    Corrupt data raises an error unless ``skip_damage`` is set, in which case it produces one ``damaged`` row and
    reading resumes at the next verified record. A file compressed as a single gzip stream is treated as corrupt.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = (
        reader.load(Location(spark, folder).literal)
        .select("path", "length")
        .where(col("length") > 0)
    )
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("end", least(col("start") + split_bytes, "length"))
    splits = store(splits, bytes=F.sum(col("end") - col("start")))
    num_partitions = max(
        (splits.totals["bytes"] or 0) // SPLIT_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    read = partial(_read_ranges, skip_damage)
    return map_batches(
        splits.rows.repartition(num_partitions), read, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Hadoop omits the URI escaping that Arrow expects."""
    root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", location, re.DOTALL).groups()
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + quote(path))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
):
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{record_page_id}/{digest}').urn}>"

    digest = _payload_digest(payload)
    is_revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            UNKNOWN_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return compress_record(
        headers, http_head + BLANK_LINE + (b"" if is_revisit else payload), level
    )


def _write_partition(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for record_count, page in enumerate(chain([first_page], pages), 1):
            file.write(_build_page_record(date, level, **page))
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _read_ranges(
    skip_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            for record in Archive(file, split["length"]).records_in(
                split["start"], split["end"]
            ):
                if isinstance(record, CorruptRecord) and not skip_damage:
                    raise ValueError(
                        f"{split['path']} has no valid WARC record at byte {record.offset}"
                    )
                fields = (
                    {"record_type": "damaged"}
                    if isinstance(record, CorruptRecord)
                    else _record_to_row(record)
                )
                rows.append({"file": split["path"], "offset": record.offset, **fields})
                buffered_bytes += len(fields.get("payload") or b"") + _ROW_OVERHEAD
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    http_head = b""
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = record.block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        declared_digest = headers.get("warc-payload-digest", "").upper()
        payload = None
        size = _parse_int64(parse_headers(http_head).get("content-length"))
        digest = (
            declared_digest.removeprefix("SHA1:")
            if declared_digest.startswith("SHA1:")
            else None
        )
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    url = headers.get("warc-target-uri")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": None if url == UNKNOWN_URL else url,
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
