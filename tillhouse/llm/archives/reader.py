"""Read WARC records directly from ZIP packages, without extracting them.

The index is read first, so filtering it avoids fetching records that aren't needed::

    entries = read_index(list_packages(spark, folder))
    records = read_records(entries.where("url LIKE 'https://example.org/%'"))

A corrupt package or record fails the job with an ``ArchiveError`` that names the package.
"""

import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.archives import warc
from tillhouse.llm.archives.zip_directory import (
    STORED,
    ArchiveError,
    resolve_file_system,
    members,
    open_range,
)
from tillhouse.llm.runtime import BATCH_BYTES, Columns, map_partitions
from tillhouse.operators.joins import skew_join

_ENTRY_SCHEMA = (
    "package string, member string, method int, offset long, length long, "
    "url string, mime string, digest string"
)
_RECORD_SCHEMA = (
    "package string, record_id string, record_type string, page_id long, url string, date string, "
    "refers_to string, digest string, status int, content_type string, content_encoding string, "
    "payload binary"
)
_WARC_SUFFIXES = ".warc", ".warc.gz"
_INDEX_SUFFIXES = ".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``package`` paths under a folder, without reading file contents."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select(
        F.col("path").alias("package")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its package ``offset``, ``length`` and metadata.

    A WARC member that is unindexed, or deflated and therefore not seekable, yields a single row
    with null ``url``, ``mime`` and ``digest``. Package paths are deduplicated; nulls are skipped.
    """

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for location in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            with _open_package(location) as package:
                yield from map(
                    _rows_to_columns, batched(_iter_entries(package, location), 10_000)
                )

    distinct_packages = _repartition_by_key(
        packages.select("package").dropna(), "package"
    ).distinct()
    return map_partitions(distinct_packages, read_directories, _ENTRY_SCHEMA)


def read_records(entries: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Fetch the records for entries from ``read_index``, using one range read per entry.

    Packages are divided into splits of ``split_bytes``, so a large one is read by many tasks.
    ``payload`` is the body of an HTTP response, still encoded with ``content_encoding``, or the
    whole block for other records. It is null for revisit records; see ``with_originals``.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_entries = (entry for batch in batches for entry in batch.to_pylist())
        for location, package_entries in groupby(
            partition_entries, itemgetter("package")
        ):
            with _open_package(location) as package:
                yield from _batch_records(
                    record
                    for entry in package_entries
                    for record in _iter_records(package, entry)
                )

    ranges = (
        entries.select("package", "offset", "length", "method")
        .transform(
            _repartition_by_key, "package", F.floor(F.col("offset") / split_bytes)
        )
        .sortWithinPartitions("package", "offset")
    )
    return map_partitions(ranges, read_ranges, _RECORD_SCHEMA)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to.

    The struct is null for other rows. ``records`` is scanned twice, so materialize it first.
    """
    originals = (
        records.where(F.col("record_type") != "revisit")
        .select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .dropDuplicates(["refers_to"])
    )
    return skew_join(records.drop("original"), originals, ["refers_to"], "left")


def _repartition_by_key(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE won't coalesce these small but I/O-heavy rows."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


@contextmanager
def _open_package(location: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(location)
    with fs.open_input_file(path) as package:
        try:
            yield package
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"Can't read {location}: {error}") from error


def _iter_entries(package: pa.NativeFile, location: str) -> Iterator[dict[str, Any]]:
    all_members = members(package)
    unindexed = {
        member.name: member
        for member in all_members
        if member.name.endswith(_WARC_SUFFIXES)
    }
    uncompressed = (member for member in unindexed.values() if member.method == STORED)
    seekable = {member.name.removeprefix("archive/"): member for member in uncompressed}

    def build_entry(member, offset: int, length: int, metadata: dict) -> dict[str, Any]:
        if offset < 0 or offset + length > member.size:
            raise ArchiveError(f"The index points beyond the end of {member.name}")
        source_fields = {
            "package": location,
            "member": member.name,
            "method": member.method,
        }
        content_fields = {
            name: metadata.get(name) for name in ("url", "mime", "digest")
        }
        return (
            source_fields
            | {"offset": member.start + offset, "length": length}
            | content_fields
        )

    for index in (
        member for member in all_members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for line in warc.decompress_if_gzipped(
            open_range(package, index.start, index.size, index.method)
        ):
            _, brace, rest = line.partition(b" {")
            metadata = (
                json.loads(brace + rest)
                if brace and not line.startswith(b"!meta")
                else {}
            )
            if member := seekable.get(metadata.get("filename")):
                unindexed.pop(member.name, None)
                yield build_entry(
                    member, int(metadata["offset"]), int(metadata["length"]), metadata
                )
    yield from (
        build_entry(member, 0, member.size, {}) for member in unindexed.values()
    )


def _iter_records(
    package: pa.NativeFile, entry: dict[str, Any]
) -> Iterator[dict[str, Any]]:
    stream = warc.decompress_if_gzipped(
        open_range(package, entry["offset"], entry["length"], entry["method"])
    )
    for fields, block in warc.records(stream):
        status, headers, payload = None, fields, block
        if fields.get("content-type", "").startswith("application/http"):
            status, headers, payload = warc.parse_http_response(block)
        page_id = fields.get(warc.PAGE_ID_HEADER.lower(), "")
        yield {
            "package": entry["package"],
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "digest": fields.get("warc-payload-digest"),
            "status": status,
            "content_type": headers.get("content-type"),
            "content_encoding": headers.get("content-encoding"),
            "payload": None if fields.get("warc-type") == "revisit" else payload,
        }


def _batch_records(records: Iterable[dict[str, Any]]) -> Iterator[Columns]:
    """Group records into columnar batches of roughly ``BATCH_BYTES``."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += 1000 + len(record["payload"] or b"")
        if size >= BATCH_BYTES:
            yield _rows_to_columns(batch)
            batch, size = [], 0
    if batch:
        yield _rows_to_columns(batch)


def _rows_to_columns(rows: tuple[dict, ...] | list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
