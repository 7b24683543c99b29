"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256. Each record's WARC and HTTP headers are stored
separately, byte for byte. Joining headers to payloads reconstructs the original records.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from layerflow.llm.documents import text_or_empty
from layerflow.llm.runtime import (
    BATCH_BYTES,
    Batches,
    create_file,
    prepare_python_tasks,
    new_output_folder,
    open_file,
    store,
    write_table,
)
from layerflow.operators.skew import LookupTable

REVISIT_BYTES = 1000
# The standard WARC profile for a revisit record whose payload duplicates an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_HEADERS_SCHEMA = "header BINARY, address BINARY, omits_payload BOOLEAN"
_PAYLOADS_SCHEMA = "address BINARY, payload BINARY"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"^Content-Length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:\s*application/http", re.IGNORECASE | re.MULTILINE
)


@dataclass(frozen=True)
class Archive:
    """A ``headers`` table with one row per record, referencing ``payloads`` by content address."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def from_pages(
        cls,
        pages: DataFrame,
        folder: str,
        fetched_at: datetime,
        revisit_bytes: int = REVISIT_BYTES,
    ) -> Archive:
        """Archive one record per (``page_id``, ``url``, ``html``) row in a new folder.

        Among duplicate payloads of at least ``revisit_bytes``, the row with the highest ``page_id``
        becomes the response record and the rest become revisit records. Rows tied for the highest
        id, such as duplicate rows, are all responses, and null ids rank lowest. Null html and urls
        are treated as empty. Whitespace and control characters in a url are replaced with ``%20``.
        ``fetched_at`` must be in UTC.
        """
        payload = text_or_empty("html").cast("binary")
        uri = regexp_replace(text_or_empty("url"), r"[\x00-\x20\x7F]", "%20")
        captures = store(
            pages.select(
                struct(col("page_id").cast("long").alias("id"), uri.alias("uri")).alias(
                    "page"
                ),
                _content_address(payload).alias("address"),
                sha1(payload).alias("sha1"),
                octet_length(payload).cast("long").alias("size"),
            )
        )
        duplicates = (
            captures.filter(col("size") >= revisit_bytes)
            .groupBy("address")
            .agg(F.max("page").alias("original"), count("*").alias("n"))
            .filter("n > 1")
        )
        headers = _build_page_headers(
            LookupTable(duplicates, ["address"]).join(captures), fetched_at
        )
        return cls._write(headers, pages.select(payload.alias("payload")), folder)

    @classmethod
    def from_warc_files(cls, spark: SparkSession, source: str, folder: str) -> Archive:
        """Archive the records from ``.warc`` and ``.warc.gz`` files, reading each as a stream."""
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        paths = prepare_python_tasks(reader.load(source).select("path"))
        records = store(paths.mapInArrow(_read_files, "header BINARY, payload BINARY"))
        headers = records.select("header", _content_address(col("payload")), lit(False))
        return cls._write(headers, records.select("payload"), folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Archive:
        """Open an existing archive in ``folder``."""
        return cls(
            spark.read.schema(_HEADERS_SCHEMA).parquet(f"{folder}/headers"),
            spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads"),
        )

    def records(self) -> DataFrame:
        """Return each record's ``header``, full ``payload`` and original bytes (``record``).

        Reading the result fails if a payload is missing or does not match its stored digest.
        """
        joined = LookupTable(self.payloads, ["address"], small=False).join(self.headers)
        error_message = concat(lit("missing or damaged payload "), F.hex("address"))
        digest_matches = _content_address(col("payload")) == col("address")
        verified = joined.filter(assert_true(digest_matches, error_message).isNull())
        body = when(col("omits_payload"), lit(b"")).otherwise(col("payload"))
        record = concat("header", body, lit(_BLANK_LINE))
        return verified.select("header", "payload", record.alias("record"))

    def export(self, folder: str) -> DataFrame:
        """Write the records to ``.warc.gz`` files in a new folder and return the file paths."""
        folder = new_output_folder(self.headers.sparkSession, folder)
        records = prepare_python_tasks(self.records()).select("record")
        return store(
            records.mapInArrow(partial(_write_file, folder=folder), "path STRING")
        )

    @classmethod
    def _write(cls, headers: DataFrame, payloads: DataFrame, folder: str) -> Archive:
        # Deduplicate on payload bytes rather than digest, so that hash collisions are detected.
        address = _content_address(col("payload")).alias("address")
        stored = write_table(
            payloads.distinct().select(address, "payload"), f"{folder}/payloads"
        )
        if not stored.groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError("different payloads have the same digest")
        write_table(
            headers.toDF("header", "address", "omits_payload"), f"{folder}/headers"
        )
        return cls.open(headers.sparkSession, folder)


def warc_field(record: Column, name: str) -> Column:
    """Extract a field from a record's WARC header, returning null if it is missing or empty."""
    header = substring_index(record.cast("string"), _BLANK_LINE.decode(), 1)
    value = regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_page_headers(captures: DataFrame, fetched_at: datetime) -> DataFrame:
    page = col("page")
    original = col("original")
    size = col("size")
    date = lit(fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = original.isNotNull() & ~original["id"].eqNullSafe(page["id"])
    content_type = lit("text/html; charset=utf-8")
    http_header = _format_header(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": size}
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": date,
        REFERRED_PAGE_FIELD: original["id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        PAGE_FIELD: page["id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    header = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return captures.select(header, "address", is_revisit)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that reruns produce identical bytes."""
    hex_digest = md5(concat_ws(" ", page["id"].cast("string"), page["uri"], "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _split_records(
    stream: io.BufferedIOBase, path: str
) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        header = line
        while line not in (b"\r\n", b""):
            header += (line := stream.readline())
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} has something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"{path} has a record that is cut short")
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, separator, block = block.partition(_BLANK_LINE)
            header += http_header + separator
        yield header, block


def _read_files(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if path.endswith(".gz")
                else io.BufferedReader(raw)
            )
            rows, buffered_bytes = [], 0
            for header, payload in _split_records(stream, path):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _write_file(batches: Batches, folder: str) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/records-{TaskContext.get().partitionId():07d}.warc.gz"
    with create_file(path) as file:
        for batch in chain([first_batch], batches):
            # One gzip member per record lets readers seek to any record.
            file.write(
                b"".join(
                    gzip.compress(r, 6, mtime=0) for r in batch["record"].to_pylist()
                )
            )
    yield pa.record_batch({"path": [path]})
