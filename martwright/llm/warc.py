"""Reader and writer for dictionary-compressed WARC archives."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.llm.kernels import warc_format
from martwright.llm.rows import encode_utf8
from martwright.llm.runtime import batch_by_size, map_to_columns, store
from martwright.operators.joins import lookup
from martwright.storage.files import Folder, escape_glob_path
from martwright.storage.scratch import scratch_scope

SUFFIX = ".warc.zst"
RESPONSE, REVISIT = "response", "revisit"

# Each archive is written and read in full by a single task.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10

# The compression dictionary is trained on a sample of truncated records: at most 16 MB.
_TRAINING_RECORDS = 1000
_TRAINING_BYTES_PER_RECORD = 16 << 10
_PAYLOAD_BYTES_PER_BATCH = 4 << 20

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """page_id long, url string, record_type string, payload_bytes long,
    payload_digest string, refers_to long, archive string, record_offset long, record_length long,
    payload binary"""


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response, and the others as revisits that refer to it and have no payload.
    Spark commits the files, so task retries don't create duplicates. ``_SUCCESS`` is written after
    all archives have been renamed.

    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Control
    characters in URLs are percent-encoded. Rows tied for the lowest id, such as duplicate rows, are
    all responses; null ids sort last. Other columns are ignored, and empty input produces a folder
    with no archives.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    build_record = partial(_build_record, capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"))
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank")))
    captures = pages.select(
        "page_id", url.alias("url"), encode_utf8("html").alias("payload")
    )
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary_from_sample(captures, build_record, dictionary_bytes, level)
    )

    def build_archives(rows: Iterator[tuple]) -> Iterator[list]:
        compressor = warc_format.create_compressor(dictionary.value, level)
        dictionary_frame = warc_format.build_dictionary_frame(dictionary.value)
        frames = (compressor.compress(build_record(*row)) for row in rows)
        # Spark's text writer preserves bytes but appends a line feed, so mark that byte as padding.
        for batch in batch_by_size(frames, len, archive_bytes):
            yield [
                [
                    b"".join(
                        [dictionary_frame, *batch, warc_format.build_padding_header(1)]
                    )
                ]
            ]

    archives = map_to_columns(
        _with_revisit_targets(captures, min_revisit_bytes),
        build_archives,
        "content binary",
    )
    options = {
        "maxRecordsPerFile": 1,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    writer = archives.select(F.col("content").cast("string")).write.options(**options)
    writer.text(folder, compression="none", lineSep="\n")
    _rename_archives(spark, Folder(spark, folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives in a folder, returning one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, which for a revisit is stored
    with the ``refers_to`` page. ``payload`` is null for revisits, and for all rows if ``payloads``
    is false. ``archive``, ``record_offset`` and ``record_length`` locate the record's frame.
    Checksums and digests are verified, and a corrupt archive fails the read.
    """

    def parse_archives(files: Iterator[tuple]) -> Iterator[zip]:
        for name, content in files:
            rows = _iter_archive_rows(name, content, payloads)
            for batch in batch_by_size(
                rows, lambda row: row[3] + 1024, _PAYLOAD_BYTES_PER_BATCH
            ):
                yield zip(*batch)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    files = reader.load(escape_glob_path(folder)).select(
        "_metadata.file_name", "content"
    )
    return map_to_columns(files, parse_archives, _RECORD_SCHEMA)


def _with_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add each revisit's original page id and URL, and a unique number to derive record ids from."""
    is_eligible = F.length("payload") >= min_bytes
    hashed = captures.withColumn(
        "digest", F.when(is_eligible, F.unhex(F.sha2("payload", 256)))
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    groups = (
        hashed.filter(is_eligible)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("n"))
    )
    joined = lookup(hashed, store(groups.filter(F.col("n") > 1).drop("n")), ["digest"])
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    )
    return joined.select(
        *captures.columns,
        original["page_id"].alias("original_id"),
        original["url"].alias("original_url"),
        F.monotonically_increasing_id().alias("number"),
    )


def _train_dictionary_from_sample(
    captures: DataFrame, build_record: partial, size: int, level: int
) -> bytes:
    fraction = min(1.0, _TRAINING_RECORDS / max(1, captures.count()))
    truncated = captures.withColumn(
        "payload", F.substring("payload", 1, _TRAINING_BYTES_PER_RECORD)
    )
    sample = truncated.sample(fraction, seed=1).take(_TRAINING_RECORDS) or [
        (0, "", b"")
    ]
    return warc_format.train_dictionary(
        [build_record(*row) for row in sample], size, level
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None = None,
    original_url: str | None = None,
    number: int = 0,
) -> bytes:
    digest = warc_format.payload_digest(payload)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {digest} {page_id} {number}"
    )
    fields = {
        "WARC-Type": RESPONSE if original_id is None else REVISIT,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
    if original_id is None:
        return warc_format.format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return warc_format.format_record(fields | revisit_fields, http_headers)


def _rename_archives(spark: SparkSession, folder: Folder) -> None:
    """Rename output files to the archive suffix, skipping empty files from tasks with no rows."""
    names = [name for name, size, _ in folder.walk() if size and name.endswith(".txt")]
    target_paths = {
        name: folder.path_of(name.removesuffix(".txt") + SUFFIX) for name in names
    }
    map_concurrently(spark, names, lambda name: folder.move(name, target_paths[name]))
    folder.create_text("_SUCCESS")


def _iter_archive_rows(name: str, archive: bytes, payloads: bool) -> Iterator[tuple]:
    for offset, length, content in warc_format.read_frames(archive):
        fields, http_headers, payload = warc_format.parse_record(content)
        record_type = fields["WARC-Type"]
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        if record_type == RESPONSE:
            expected_digest = digest
            digest = warc_format.payload_digest(payload)
            size = len(payload)
            if expected_digest not in ("", digest):
                raise ValueError(
                    f"The payload at byte {offset} of {name} doesn't match its digest"
                )
        elif record_type == REVISIT:
            payload = None
            size = int(http_headers.get("Content-Length", 0))
        else:
            continue
        page_id, original_id = (
            int(fields[field]) if field in fields else None
            for field in ("Page-ID", "Refers-To-Page-ID")
        )
        url = fields["WARC-Target-URI"]
        output_payload = payload if payloads else None
        yield page_id, url, record_type, size, digest, original_id, name, offset, length, output_payload
