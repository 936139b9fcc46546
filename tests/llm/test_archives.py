import base64
import gzip
import hashlib
import json
import zipfile
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.support import sort_rows, edge_case_documents, pages, prose
from tillhouse.llm import queries
from tillhouse.llm.archives.reader import (
    list_packages,
    read_index,
    read_records,
    with_originals,
)
from tillhouse.llm.archives.warc import serialize_record
from tillhouse.llm.archives.writer import archive_pages
from tillhouse.llm.archives.zip_directory import ArchiveError, members, open_range


def response(url, http_headers, body):
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": url,
        "Content-Type": "application/http",
    }
    return serialize_record(
        warc_headers, b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n" + body
    )


def read_all_records(spark, archive_dir):
    return read_records(read_index(list_packages(spark, str(archive_dir))))


def expected_digests(rows):
    ids_by_html = defaultdict(list)
    for page_id, _, html in rows:
        ids_by_html[html or ""] += [] if page_id is None else [page_id]
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(ids_by_html[html or ""], default=None)
        dedup_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *dedup_fields,
        )


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_members_written_by_zipfile(tmp_path, monkeypatch, zip64, method):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {f"földer/{i}.txt": prose(i, 30_000 * i).encode() for i in range(3)}
    with zipfile.ZipFile(tmp_path / "a.zip", "w", method) as package:
        package.comment = b"PK\5\6 looks like the end record, but is only a comment"
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\6\6" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        actual = {
            m.name: open_range(file, m.start, m.size, m.method).read()
            for m in members(file)
        }
    assert actual == contents


@pytest.mark.parametrize(
    "content", [b"", b"PK\5\6", b"no archive at all, though long enough"]
)
def test_rejects_file_without_central_directory(content):
    with pytest.raises(ArchiveError, match="no central directory"):
        members(pa.BufferReader(content))


def test_pages_round_trip_through_multiple_valid_packages(spark, tmp_path):
    rows = [
        (i, f"https://example.org/{i}", prose(i % 20, 50) if i < 28 else "a")
        for i in range(30)
    ]
    archive_dir = tmp_path / "with space"
    packages_df = archive_pages(
        pages(spark, rows), str(archive_dir), package_records=4, min_revisit_bytes=2
    )
    assert packages_df.count() == len(list(archive_dir.iterdir())) >= 8
    for path in archive_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    records = with_originals(read_all_records(spark, archive_dir), "payload").collect()
    assert sorted(r.page_id for r in records if r.record_type == "revisit") == list(
        range(20, 28)
    )
    assert (
        sorted((r.page_id, r.url, (r.original or r).payload.decode()) for r in records)
        == rows
    )


def test_filtered_index_reads_only_selected_byte_ranges(spark, tmp_path):
    rows = [(i, f"https://example.org/{i}", prose(i, 50)) for i in range(2)]
    index_df = read_index(archive_pages(pages(spark, rows).coalesce(1), str(tmp_path)))
    first_entry = index_df.where("url LIKE '%/0'").first()
    # Deliberately corrupt the first record.
    with next(tmp_path.glob("*.wacz")).open("r+b") as package:
        package.seek(first_entry.offset)
        package.write(b"?" * first_entry.length)
    assert (
        read_records(index_df.where("url LIKE '%/1'")).first().payload.decode()
        == rows[1][2]
    )
    with pytest.raises(PythonException, match=r"Can't read .*\.wacz"):
        read_records(index_df).collect()


def test_reads_third_party_packages(spark, tmp_path):
    chunked_header = b"Transfer-Encoding:\r\n chunked\r\n"
    first = response("a", b"", b"one")
    second = response("b", chunked_header, b"2\r\ntw\r\n1\r\no\r\n0\r\n")
    byte_ranges = (0, len(first)), (len(first), len(second))
    lines = (
        json.dumps({"filename": "x.warc", "offset": str(o), "length": str(n)})
        for o, n in byte_ranges
    )
    index = "".join(
        ['!meta 0 {"format": "cdxj"}\n', *(f"key 2024 {line}\n" for line in lines)]
    )
    unindexed = response("c", chunked_header, b"three"), response(
        "d", b"", b"WARC/1.1\r\n\r\n"
    )
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/x.warc", first + second)
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/y.warc.gz", b"".join(map(gzip.compress, unindexed)))
        package.writestr(
            "archive/z.warc", response("e", b"", b"five"), zipfile.ZIP_DEFLATED
        )
    actual = sorted(
        read_all_records(spark, tmp_path).select("url", "payload").collect()
    )
    assert actual == list(
        zip("abcde", [b"one", b"two", b"three", b"WARC/1.1\r\n\r\n", b"five"])
    )


@pytest.mark.parametrize("texts", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_tables(spark, cluster_like, tmp_path, texts):
    urls = None, "", "http://example.org/a b\r\nWARC-Type: revisit", "ü {"
    rows = [(page_id, urls[i % 4], html) for i, (page_id, html) in enumerate(texts)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.web_archive_round_trip(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(expected_digests(rows))


def test_query_round_trips_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    actual = queries.web_archive_round_trip(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected_digests(rows))
