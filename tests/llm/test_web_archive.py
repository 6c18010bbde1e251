"""Tests for round-tripping WACZ packages and reading third-party ones. All pages are synthetic."""

import gzip
import hashlib
import json
import zipfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketbars.llm import queries
from marketbars.llm.warc_records import open_block_stream, parse_records
from marketbars.llm.web_archive import (
    parse_page_id,
    read_packages,
    resolve_revisits,
    write_packages,
)
from marketbars.llm.zip_directory import CorruptArchiveError, list_members, read_blocks
from marketbars.runtime import create_literal_df
from tests.builders import collect_tuples
from tests.llm.builders import collect_by_id, add_dirty_data, generate_text


def resource(record_no):
    body = b"body %d" % record_no
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d" % len(body)
    return b"\r\n\r\n".join([header, body, b""])


def test_round_trip_with_revisits(spark, rng, tmp_path):
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06"
    bodies = [
        None,
        "",
        fake_headers,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        generate_text(rng, 300_000),
    ]
    bodies += [generate_text(rng, 30) for _ in range(30)]
    urls = [
        None,
        "https://example.com/a b\r\nWARC-Type: revisit",
        "https://example.com/é",
    ]
    rows = [
        {"page_id": i, "url": urls[i % 3], "html": html}
        for i, html in enumerate(bodies)
    ]
    pages_df = create_literal_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    packages_df = write_packages(
        add_dirty_data(pages_df), tmp_path.as_uri(), package_bytes=3000
    )

    records_df = resolve_revisits(
        read_packages(packages_df, range_bytes=700), "payload"
    )
    result_df = records_df.select(
        parse_page_id("record_id"), "*", parse_page_id("refers_to").alias("original")
    )
    assert collect_by_id(result_df, "payload", "record_type", "original") == {
        i: (
            (html or "").encode(),
            *(("revisit", 5) if i in (3, 4) else ("response", None)),
        )
        for i, html in enumerate(bodies)
    }
    assert packages_df.count() > 3
    for (path,) in collect_tuples(packages_df, "path"):
        with zipfile.ZipFile(path.removeprefix("file://")) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(entry["path"])).hexdigest()
                assert entry["hash"] == f"sha256:{digest}"


def test_single_package_is_fully_read_across_multiple_tasks(spark, tmp_path):
    members = [gzip.compress(resource(i)) for i in range(40)]
    offsets = [sum(map(len, members[:i])) for i in range(1, 40, 2)]
    entries = (
        json.dumps({"filename": "a.warc.gz", "offset": str(offset)})
        for offset in offsets
    )
    index = "".join(f"com,example)/ 2024 {entry}\n" for entry in entries)
    with zipfile.ZipFile(path := tmp_path / "other.wacz", "w") as package:
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        package.writestr("archive/a.warc.gz", b"".join(members))
        package.writestr(
            "archive/b.warc", resource(40) + resource(41), zipfile.ZIP_DEFLATED
        )
    paths_df = create_literal_df(
        spark, [{"path": str(path)}] * 2 + [{}], {"path": "string"}
    )
    records_df = read_packages(paths_df, range_bytes=200).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = collect_tuples(records_df, "record_type", "payload", "task")
    assert sorted(row[:2] for row in actual) == sorted(
        ("resource", b"body %d" % i) for i in range(42)
    )
    assert len({row[2] for row in actual}) > 4


@pytest.mark.parametrize("zip64", [False, True])
def test_parses_central_directory_with_and_without_zip64(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {"first": b"a" * 99, "é": b"", "third": b"c" * 200_000}
    with zipfile.ZipFile(path := tmp_path / "package.zip", "w") as package:
        package.comment = b"PK\x05\x06 is the signature that this comment imitates"
        for method, (name, content) in zip(
            (0, 0, zipfile.ZIP_DEFLATED), contents.items()
        ):
            package.writestr(name, content, method)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    with pa.OSFile(str(path)) as file:
        assert {
            m.name: b"".join(read_blocks(file, m)) for m in list_members(file)
        } == contents


def test_corrupt_archive_raises_error():
    with pytest.raises(CorruptArchiveError):
        list_members(
            pa.BufferReader(b"PK\x03\x04 and then nothing that a package needs")
        )
    with pytest.raises(CorruptArchiveError):
        list(parse_records(open_block_stream(iter([resource(1)[:-6]]), gzipped=False)))


def test_archived_pages_on_sample_data(spark, sample_dir):
    page_ids_by_html = defaultdict(list)
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        page_ids_by_html[page["html"].encode()].append(page["page_id"])
    result_df = queries.archived_pages(spark, sample_dir)
    assert collect_by_id(result_df, "payload_bytes", "payload_digest", "refers_to") == {
        page_id: (
            len(html),
            hashlib.sha1(html).hexdigest(),
            max(page_ids) if len(html) >= 1000 and page_id < max(page_ids) else None,
        )
        for html, page_ids in page_ids_by_html.items()
        for page_id in page_ids
    }
