"""Write pages as WARC records in indexed ZIP packages, deduplicating payloads."""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.llm.archives.warc import PAGE_ID_HEADER, payload_digest, serialize_record
from tillhouse.llm.archives.zip_directory import resolve_file_system
from tillhouse.llm.runtime import (
    Columns,
    map_partitions,
    or_empty,
    stored,
    materialize_lookup,
)
from tillhouse.sources.files import Folder, generate_unique_name

Page = dict[str, Any]

_RECORDS_FILE = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_LIST_HEADER = b'{"format": "json-pages-1.0", "id": "pages", "title": "Pages"}\n'
_UNSAFE_URL_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS_PATTERN = re.compile(r"(?:[^/:]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    package_records: int = 200_000,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to new packages in ``folder`` and return a row per ``package``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    ID is written as a ``response`` and the rest as ``revisit`` records that refer to it. Null IDs
    sort last. Rows tied for the lowest ID count as the same capture, and each is written as a
    response. Null HTML becomes an empty payload, null URLs are omitted, and spaces and control
    characters in URLs are percent-encoded.

    Each task streams its own packages, rolling over after ``package_bytes`` or ``package_records``.
    Packages are written to a temporary path and renamed when complete, and a retried task
    overwrites its own output. ``captured_at`` is the UTC time of all records and defaults to now.
    """
    payload = or_empty(F.col(html_col)).cast("binary")
    hashed_pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    prefix = f"{Folder(pages.sparkSession, folder).uri}/pages-{generate_unique_name()}"
    captured_at = captured_at or utc_now()

    def write_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        remaining_pages = (page for batch in batches for page in batch.to_pylist())
        for package_number, first_page in enumerate(remaining_pages):
            location = f"{prefix}-{TaskContext.get().partitionId():06}-{package_number:03}.wacz"
            index = []
            records = _serialize_records(
                chain([first_page], remaining_pages),
                captured_at,
                index,
                package_bytes,
                package_records,
            )
            _write_package(location, records, index)
            yield {"package": [location], "records": [len(index)]}

    with_original_ids = hashed_pages.join(
        materialize_lookup(originals, "originals"), "digest", "left"
    )
    packages = map_partitions(
        with_original_ids, write_packages, "package string, records long"
    )
    return stored(packages, "packages")


def _write_package(location: str, records: Iterable[bytes], index: list[bytes]) -> None:
    """Write a WACZ package, without ZIP compression so that it supports range reads.

    ``index`` is populated as ``records`` is consumed.
    """
    fs, path = resolve_file_system(location)
    temp_path = f"{path}.{generate_unique_name()}.draft"
    resources = []
    fs.create_dir(path.rpartition("/")[0])
    with (
        fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):

        def write_member(name: str, chunks: Iterable[bytes]) -> None:
            digest, size = hashlib.sha256(), 0
            with package.open(name, "w", force_zip64=True) as member:
                for chunk in chunks:
                    digest.update(chunk)
                    size += member.write(chunk)
            resource = {"name": name.rpartition("/")[2], "path": name, "bytes": size}
            resources.append(resource | {"hash": f"sha256:{digest.hexdigest()}"})

        write_member(f"archive/{_RECORDS_FILE}", records)
        write_member("indexes/index.cdxj", sorted(index))
        write_member("pages/pages.jsonl", [_PAGE_LIST_HEADER])
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    fs.move(temp_path, path)


def _serialize_records(
    pages: Iterable[Page],
    captured_at: datetime,
    index: list[bytes],
    max_bytes: int,
    max_records: int,
) -> Iterator[bytes]:
    """Yield individually gzipped records until a limit is reached, adding each to ``index``."""
    offset = 0
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    for page in pages:
        url = page["url"] and _UNSAFE_URL_PATTERN.sub(
            lambda match: quote(match[0]), page["url"]
        )
        is_revisit = page["original"] not in (None, page["id"])
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page["id"], page["digest"], timestamp),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            PAGE_ID_HEADER: page["id"],
            "WARC-Payload-Digest": f"sha1:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": _record_id(
                    page["original"], page["digest"], timestamp
                ),
            }
        block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
            b"" if is_revisit else page["payload"]
        )
        record = gzip.compress(
            serialize_record(fields, block), compresslevel=1, mtime=0
        )
        entry = {
            "url": url,
            "mime": "warc/revisit" if is_revisit else "text/html",
            "status": 200,
            "digest": fields["WARC-Payload-Digest"],
            "filename": _RECORDS_FILE,
            "offset": offset,
            "length": len(record),
        }
        index.append(
            f"{_surt_key(url or '')} {timestamp} {json.dumps(entry)}\n".encode()
        )
        offset += len(record)
        yield record
        if offset >= max_bytes or len(index) >= max_records:
            return


def _record_id(page_id: int | None, digest: str, timestamp: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {timestamp}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, reversing the host so a site's pages sort together."""
    host, rest = _URL_PARTS_PATTERN.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"
