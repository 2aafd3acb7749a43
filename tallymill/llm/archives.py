"""Convert a crawl from legacy ARC files to WARC files, deduplicating payloads.

The first pass computes each capture's digest, a join finds duplicates across all files, and the
second pass rewrites each file. Files are streamed, and payloads are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import Location, PathLike
from tallymill.llm.archive_records import (
    CorruptRecord,
    WarcRecord,
    digest,
    parse_arc,
    parse_warc,
    to_warc,
)
from tallymill.llm.batches import (
    Batches,
    rows_to_batches,
    iter_rows,
    iter_sorted_groups,
)
from tallymill.llm.frames import map_batches
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize
from tallymill.plans.tasks import repartition_for_expansion
from tallymill.sinks.destinations import SUCCESS_MARKER, check_destination
from tallymill.sources.storage import open_storage, write_file_atomically
from tallymill.sources.trees import list_files

_ARC_NAME = r"(?i)\.arc(\.gz)?$"
_WARC_NAME = r"(?i)\.warc(\.gz)?$"
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20

_CAPTURES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "uri": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "records": pa.int64(),
        "revisits": pa.int64(),
        "damaged": pa.int64(),
    }
)
# Maps `read_warc` output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORDS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *_FIELD_COLUMNS, "http_headers"], pa.string()),
        "payload": pa.binary(),
    }
)


def convert_archives(
    spark: SparkSession,
    source: PathLike,
    destination: PathLike,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    lenient: bool = False,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` file under `source` to `<path>.warc.gz` in a new directory.

    Version blocks become `warcinfo` records, HTTP and DNS responses become `response` records, and
    all others become `resource` records. Responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the smallest `precedence` value retains the
    payload and the rest become `revisit` records. `precedence` may reference `uri`, `date`, `path`
    and `http_headers`, and defaults to `date`. Nulls sort last; ties are broken by path and offset.

    A corrupt record fails the job before any output is written, or is skipped if `lenient` is set.
    Returns `(path, records, revisits, damaged)` per file, or no rows if there are no input files.
    Each task holds one record in memory at a time, and retries overwrite with identical bytes.
    """
    check_destination(spark, destination, [source], overwrite=False)
    root = str(Location(spark, source))
    output = str(Location(spark, destination))
    files = _list_archive_files(spark, source, _ARC_NAME)
    captures = map_batches(
        files, partial(_list_captures, root, lenient), _CAPTURES_SCHEMA
    )
    revisits = _find_revisits(
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes),
        F.col("date") if precedence is None else precedence,
    )
    work_items = repartition_for_expansion(
        files.unionByName(revisits, allowMissingColumns=True), "path"
    )
    work_items = work_items.sortWithinPartitions("path", F.asc_nulls_last("offset"))
    report = materialize(
        map_batches(work_items, partial(_convert_files, root, output), _REPORT_SCHEMA)
    )
    Location(spark, f"{output}/{SUCCESS_MARKER}").publish_text("")
    return report


def read_warc(spark: SparkSession, directory: PathLike) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `directory`, returning one row per record.

    The columns are `path`, `record_id`, `record_type`, `uri`, `date`, `payload_digest`,
    `refers_to`, `http_headers` and the binary `payload`; missing fields are null. A truncated
    record or a SHA-1 block digest mismatch fails the read.
    """
    root = str(Location(spark, directory))
    return map_batches(
        _list_archive_files(spark, directory, _WARC_NAME),
        partial(_read_records, root),
        _RECORDS_SCHEMA,
    )


def write_gzip_members(root: str, path: str, records: Iterable[bytes]) -> None:
    """Atomically write a file with one gzip member per record, from within a Spark task."""
    members = (
        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_FRAMING) for record in records
    )
    write_file_atomically(root, path, members)


def _list_archive_files(
    spark: SparkSession, directory: PathLike, pattern: str
) -> DataFrame:
    return repartition_for_expansion(
        list_files(spark, directory).filter(F.col("path").rlike(pattern)).select("path")
    )


def _find_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Return each duplicate capture's `(path, offset)` and a reference to its `original` record."""
    sort_key = F.struct(
        precedence.isNull().alias("last"), precedence.alias("value"), "path", "offset"
    )
    record_ref = F.struct("record_id", "uri", "date")
    captures = materialize(
        captures.select(
            "payload_digest", sort_key.alias("rank"), record_ref.alias("pointer")
        )
    )
    originals = (
        captures.groupBy("payload_digest")
        .agg(
            F.min_by("pointer", "rank").alias("original"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(captures, originals, "payload_digest")
        .filter(F.col("pointer") != F.col("original"))
        .select("rank.path", "rank.offset", "original")
    )


def _list_captures(root: str, lenient: bool, files: Batches) -> Batches:
    def iter_captures(path: str) -> Iterator[dict]:
        for offset, record in _iter_converted_records(root, path):
            if isinstance(record, CorruptRecord):
                if not lenient:
                    raise ValueError(
                        f"{path} is damaged at byte {offset}: {record.reason}"
                    )
            elif record.fields["WARC-Type"] == "response":
                yield {
                    "path": path,
                    "offset": offset,
                    "record_id": record.fields["WARC-Record-ID"],
                    "uri": record.fields["WARC-Target-URI"],
                    "date": record.fields["WARC-Date"],
                    "http_headers": record.http_headers.decode("latin-1"),
                    "payload_digest": record.fields["WARC-Payload-Digest"],
                    "payload_bytes": len(record.payload),
                }

    return rows_to_batches(
        (row for file in iter_rows(files) for row in iter_captures(file["path"])),
        _CAPTURES_SCHEMA,
    )


def _convert_files(root: str, output: str, work: Batches) -> Batches:
    """Convert each ARC file to WARC, replacing duplicate captures with revisit records.

    Each file's rows in `work` must be sorted by offset and end with a null-offset sentinel row.
    """

    def convert_file(path: str, revisits: Iterator[dict]) -> dict:
        report = {"path": path, "records": 0, "revisits": 0, "damaged": 0}

        def iter_encoded_records() -> Iterator[bytes]:
            revisit = next(revisits)
            for offset, record in _iter_converted_records(root, path):
                if isinstance(record, CorruptRecord):
                    report["damaged"] += 1
                    continue
                if offset == revisit["offset"]:
                    record = record.as_revisit(**revisit["original"])
                    revisit = next(revisits)
                    report["revisits"] += 1
                report["records"] += 1
                yield record.encode()

        write_gzip_members(output, f"{path}.warc.gz", iter_encoded_records())
        return report

    groups = iter_sorted_groups(work, ["path"])
    return rows_to_batches(
        (convert_file(path, iter_rows(batches)) for (path,), batches in groups),
        _REPORT_SCHEMA,
    )


def _iter_converted_records(
    root: str, path: str
) -> Iterator[tuple[int, WarcRecord | CorruptRecord]]:
    offset = 0
    with _open_archive(root, path) as stream:
        try:
            for record in parse_arc(stream):
                offset = record.offset
                yield offset, (
                    record
                    if isinstance(record, CorruptRecord)
                    else to_warc(record, path)
                )
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield offset, CorruptRecord(offset, "the rest cannot be unpacked")


def _read_records(root: str, files: Batches) -> Batches:
    def iter_records(path: str) -> Iterator[dict]:
        with _open_archive(root, path) as stream:
            for fields, http_headers, payload in parse_warc(stream):
                expected_digest = fields.get("warc-block-digest", "")
                if _BASE32_SHA1.fullmatch(
                    expected_digest
                ) and expected_digest != digest(http_headers + payload):
                    raise ValueError(
                        f"{path}: {fields.get('warc-record-id')} fails its digest"
                    )
                yield {
                    "path": path,
                    **{
                        column: fields.get(name)
                        for column, name in _FIELD_COLUMNS.items()
                    },
                    "http_headers": http_headers.decode("latin-1"),
                    "payload": payload,
                }

    return rows_to_batches(
        (row for file in iter_rows(files) for row in iter_records(file["path"])),
        _RECORDS_SCHEMA,
    )


@contextmanager
def _open_archive(root: str, path: str) -> Iterator[BinaryIO]:
    filesystem, prefix = open_storage(root)
    with filesystem.open_input_stream(prefix + path, compression=None) as raw_stream:
        stream = io.BufferedReader(raw_stream, _BUFFER_BYTES)
        yield gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
