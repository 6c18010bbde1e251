"""Read and write web archives on the executors, as ZIP packages in the WACZ layout.

A package holds WARC files as stored members under ``archive/`` and CDXJ indexes under ``indexes/``.
Packages are read without extraction. One task per package parses the ZIP directories and indexes,
and splits the archives into byte ranges at record boundaries. The ranges are then repartitioned
across the cluster, so even a single large package is read in parallel.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import map_rows
from marketbars.llm.corpus import deduplicate_by_key
from marketbars.llm.files import resolve_filesystem
from marketbars.llm.warc_records import (
    RECORD_SCHEMA,
    encode_record,
    open_block_stream,
    parse_records,
    sanitize_url,
)
from marketbars.llm.zip_directory import STORED, ZipMember, list_members, read_blocks
from marketbars.operators.joins import broadcast_if_small, allow_skew_split
from marketbars.runtime import materialize, get_shuffle_partitions

_PAGE_URN_PREFIX = "urn:page:"
_PACKAGE_SCHEMA = "path string, n_records long"
_RANGE_SCHEMA = "path string, name string, method int, offset long, size long"
_ARCHIVE_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"

Row = dict[str, Any]


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    package_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to new packages, and return each package's ``path``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the others as revisits of it. A null html is treated as empty, and
    a null URL falls back to the record id. Ids are deduplicated with ``deduplicate_by_key``. Empty
    input produces no packages. ``captured_at`` defaults to the current time.

    Each task attempt writes to unique file names, and only packages from successful attempts are
    returned. Read the returned paths rather than listing the folder.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn(
        "payload", payload
    )
    revisits = broadcast_if_small(materialize(_find_revisits(pages, revisit_bytes)))
    captures = pages.join(revisits, "page_id", "left").select(
        _format_record_id("page_id").alias("record_id"),
        F.coalesce(F.make_valid_utf8("url"), _format_record_id("page_id")).alias("url"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        _format_record_id("original").alias("refers_to"),
        "payload",
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_packages, folder=folder, limit=package_bytes, moment=capture_time
    )
    return materialize(map_rows(captures, write_partition, _PACKAGE_SCHEMA))


def read_packages(packages: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Read every WARC record from the packages listed in the ``path`` column.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, the declared ``payload_digest``,
    ``refers_to`` and ``payload``. The byte ranges cover each archive in full, so unindexed records
    are read too. An archive that has no index or is ZIP-compressed is streamed by a single task.
    A corrupt package fails the job. Null paths are dropped and duplicate paths are read once.
    """
    n_partitions = get_shuffle_partitions(packages.sparkSession)
    paths = (
        packages.select("path").dropna().repartition(n_partitions, "path").distinct()
    )
    ranges = map_rows(
        paths, partial(_plan_ranges, range_bytes=range_bytes), _RANGE_SCHEMA
    )
    return map_rows(
        ranges.repartition(n_partitions, "path", "offset"), _read_ranges, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, or null if that is missing.

    ``records`` is scanned twice.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    targets = originals.select(F.col("record_id").alias("refers_to"), *columns)
    revisits = (
        records.filter(is_revisit).drop(*columns).join(targets, "refers_to", "left")
    )
    return originals.unionByName(revisits)


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by ``write_packages``."""
    return F.replace(F.col(record_id), F.lit(_PAGE_URN_PREFIX)).try_cast("long")


def _format_record_id(page_id: str) -> Column:
    return F.concat(F.lit(_PAGE_URN_PREFIX), F.col(page_id).cast("string"))


def _find_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original``, using SHA-256 as SHA-1 has known collisions."""
    large_pages = pages.filter(F.length("payload") >= revisit_bytes)
    digests = materialize(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    joined = digests.join(allow_skew_split(originals), "digest")
    return joined.filter("page_id != original").select("page_id", "original")


def _write_packages(
    captures: Iterator[Row], folder: str, limit: int, moment: datetime
) -> Iterator[Row]:
    for first_capture in captures:
        filesystem, output_dir = resolve_filesystem(folder)
        filesystem.create_dir(output_dir)
        filename = f"{uuid.uuid4().hex}.wacz"
        with filesystem.open_output_stream(
            f"{output_dir}/{filename}", buffer_size=1 << 20
        ) as stream:
            n_records = _write_package(
                stream, chain([first_capture], captures), limit, moment
            )
        yield {"path": f"{folder}/{filename}", "n_records": n_records}


def _write_package(
    stream: pa.NativeFile, captures: Iterator[Row], limit: int, moment: datetime
) -> int:
    """Write captures until the archive reaches ``limit`` bytes, and return the record count."""
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    cdxj_timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [_encode_json_line({"format": "json-pages-1.0", "id": "pages"})]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = encode_record(capture, warc_date)
            index_lines.append(
                _format_cdxj_line(capture, cdxj_timestamp, offset, len(record))
            )
            page_lines.append(
                _encode_json_line(
                    {"url": sanitize_url(capture["url"]), "ts": warc_date}
                )
            )
            yield record
            if (offset := offset + len(record)) >= limit:
                return

    with zipfile.ZipFile(stream, "w") as package:
        resources = [_add_member(package, _ARCHIVE_MEMBER, iter_records())]
        resources.append(_add_member(package, _INDEX_MEMBER, sorted(index_lines)))
        resources.append(_add_member(package, "pages/pages.jsonl", page_lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [_encode_json_line(manifest)])
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, path: str, blocks: Iterable[bytes]) -> Row:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for block in blocks:
            size += member.write(block)
            digest.update(block)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_cdxj_line(capture: Row, timestamp: str, offset: int, length: int) -> bytes:
    """Format a CDXJ line with a SURT-style key (the URL with its host labels reversed)."""
    url = sanitize_url(capture["url"])
    host, _, url_path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    entry = {
        "url": url,
        "mime": "warc/revisit" if capture["refers_to"] else "text/html",
        "status": 200,
        "digest": capture["payload_digest"],
        "filename": _ARCHIVE_MEMBER.removeprefix("archive/"),
        "offset": offset,
        "length": length,
    }
    return (
        f"{','.join(reversed(host.split('.')))})/{url_path} {timestamp} ".encode()
        + _encode_json_line(entry)
    )


def _encode_json_line(value: Row) -> bytes:
    return f"{json.dumps(value)}\n".encode()


def _plan_ranges(packages: Iterator[Row], range_bytes: int) -> Iterator[Row]:
    """Split each archive at the first indexed record in every bucket of ``range_bytes``."""
    for row in packages:
        with _open_package(row["path"]) as package:
            members = list_members(package)
            archives = {
                m.name.removeprefix("archive/"): m
                for m in members
                if _has_extension(m, ".warc")
            }
            split_offsets: dict[str, dict[int, int]] = {
                name: {0: 0} for name in archives
            }
            for name, offset in _iter_indexed_records(package, members):
                archive = archives.get(name)
                if archive and archive.method == STORED and 0 <= offset < archive.size:
                    bucket = offset // range_bytes
                    split_offsets[name][bucket] = min(
                        offset, split_offsets[name].get(bucket, offset)
                    )
        for name, archive in archives.items():
            for begin, end in pairwise(
                [*sorted(split_offsets[name].values()), archive.size]
            ):
                byte_range = archive._replace(
                    offset=archive.offset + begin, size=end - begin
                )
                yield row | byte_range._asdict()


def _iter_indexed_records(
    package: pa.NativeFile, members: list[ZipMember]
) -> Iterator[tuple[str, int]]:
    for index in (
        member for member in members if _has_extension(member, ".cdxj", ".cdx")
    ):
        for line in open_block_stream(
            read_blocks(package, index), index.name.endswith(".gz")
        ):
            fields = line.split(b" ", 2)[-1]
            if fields.startswith(b"{") and "offset" in (entry := json.loads(fields)):
                yield entry.get("filename", "").removeprefix("archive/"), int(
                    entry["offset"]
                )


def _read_ranges(ranges: Iterator[Row]) -> Iterator[Row]:
    for row in ranges:
        path = row.pop("path")
        byte_range = ZipMember(**row)
        with _open_package(path) as package:
            blocks = read_blocks(package, byte_range)
            yield from parse_records(
                open_block_stream(blocks, byte_range.name.endswith(".gz"))
            )


def _open_package(path: str) -> pa.NativeFile:
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def _has_extension(member: ZipMember, *extensions: str) -> bool:
    return member.name.removesuffix(".gz").endswith(extensions)
