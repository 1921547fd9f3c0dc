"""Write web pages to WARC archives with revisit records, and read archives with validation.

Tasks stream whole files through Arrow's file systems, so a folder may be on a shared disk, HDFS or
an object store. Each task attempt writes uniquely named files, and only those that Spark commits
to the folder's manifest are read. Losing an executor therefore never produces duplicate records.
"""

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, sha2, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from tastelab.llm.batches import SLICE_BYTES, Batches, slice_batches
from tastelab.llm.tables import materialise, text_or_empty
from tastelab.llm.warc_records import (
    MAX_RECORD_BYTES,
    Record,
    build_compressed_record,
    read_records,
)
from tastelab.operators.joins import lookup_join
from tastelab.storage import resolve_arrow_path, exists, qualify_path, write_table

MANIFEST = "manifest"
PAGE_ID_FIELD = "Page-ID"
MAX_FILE_BYTES = 2**30
MAX_READ_TASKS = 100_000
RECORD_BATCH_SIZE = 4_096

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id (nulls
    last) gets the response record and the rest get revisit records. Rows tied for that id, such as
    duplicates, are all written as responses with the same record id. Null html becomes an empty
    payload, and a null URL or id omits its header field. Other columns are ignored, and empty input
    produces no archives. ``date`` defaults to now.
    """
    folder = qualify_path(pages.sparkSession, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    # The archive uses SHA-1 digests, but deduplicate on SHA-256 to resist crafted collisions.
    rows = rows.withColumns(
        {"sha1": F.sha1("payload"), "content": sha2("payload", 256)}
    )
    content_hashes = rows.filter(length("payload") >= min_revisit_bytes).select(
        "content", "page_id"
    )
    content_hashes = materialise(content_hashes)
    aggregations = F.min("page_id").alias("original"), count("*").alias("n_pages")
    originals = materialise(
        content_hashes.groupBy("content").agg(*aggregations).filter(col("n_pages") > 1)
    )

    def write_partition(batches: Batches) -> Batches:
        pages = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        gzip_members = (_build_page_record(timestamp, **page) for page in pages)
        for first in gzip_members:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_file(path, chain([first], gzip_members))]
            )

    annotated = lookup_join(
        rows, originals.drop("n_pages"), "content", "left", keys_like=content_hashes
    )
    files = annotated.drop("content").mapInArrow(
        write_partition, "path string, n_records long, n_bytes long"
    )
    return write_table(files, f"{folder}/{MANIFEST}")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all records from the archives in a folder's manifest, falling back to ``*.warc.gz``.

    Returns ``file``, the gzip member's ``offset`` and ``n_bytes``, ``fields`` keyed by lowercase
    name, ``payload`` without HTTP headers (null for a revisit) and ``problem`` (null if framing and
    digests are valid). Corrupt records and records over ``max_record_bytes``, which are too large
    for a row, are reported rather than dropped. If several records share a gzip member, only the
    last has ``n_bytes``.
    """
    if exists(spark, f"{folder}/{MANIFEST}"):
        file_name = substring_index("path", "/", -1)
        path = concat(lit(f"{qualify_path(spark, folder)}/"), file_name)
        paths = spark.read.parquet(f"{folder}/{MANIFEST}").select(path.alias("path"))
    else:
        reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
        paths = (
            reader.option("recursiveFileLookup", True).load(str(folder)).select("path")
        )

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, location = resolve_arrow_path(path)
            with file_system.open_input_file(location) as stream:
                yield from _batch_records(path, read_records(stream, max_record_bytes))

    n_tasks = max(1, min(paths.count(), MAX_READ_TASKS))
    return paths.repartitionByRange(n_tasks, "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def get_warc_field(name: str) -> Column:
    """Return a WARC header field from the output of ``read_archives``, or null if it is missing."""
    return col("fields")[name.lower()]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{sha1}/{target_page_id}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original in (None, page_id):
        return build_compressed_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original),
    }
    return build_compressed_record(fields | revisit_fields, http_headers)


def _write_file(path: str, gzip_members: Iterator[bytes]) -> dict:
    """Write gzip members until the size limit or end of input; return the file's manifest entry."""
    file_system, location = resolve_arrow_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    n_records = n_bytes = 0
    with file_system.open_output_stream(location, None, SLICE_BYTES) as stream:
        while n_bytes < MAX_FILE_BYTES and (member := next(gzip_members, None)):
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
    return {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _batch_records(path: str, records: Iterable[Record]) -> Batches:
    rows, n_bytes = [], 0
    for record in records:
        rows.append({"file": path, **record._asdict()})
        n_bytes += sum(map(len, record.fields.values())) + len(record.payload or b"")
        if n_bytes >= SLICE_BYTES or len(rows) == RECORD_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
