"""Parallel reader and writer for web pages in ZIP-packaged WARC archives (WACZ).

An archive stores its WARC files without ZIP compression, alongside CDXJ indexes of their records.
The reader parses the ZIP directories, turns the indexes into a table of byte ranges, and reads only
those ranges. Nothing is extracted, and many tasks can share one large archive.
"""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import storage, warc_records, zip_directory
from skyledger.llm.frames import with_group_aggregates
from skyledger.llm.zip_directory import CorruptArchiveError
from skyledger.workspace import SharedPath

ARCHIVE_BYTES = 2**30

# The index is sorted in memory, and revisit records are too small for the byte limit to bound it.
_MAX_ARCHIVE_RECORDS = 200_000

# Records that start in the same split of this size are read by one task.
_COALESCED_READ_BYTES = 4 * 2**20

# Reading through a gap up to this size is cheaper than issuing a new request.
_MAX_GAP_BYTES = 64 * 2**10

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_ARCHIVES_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return the archives' manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the copy with the largest
    ``page_id`` is stored and the others become revisit records. Null HTML becomes an empty payload,
    a page without a URL is addressed by its id, and duplicate rows are not dropped. All records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    output_dir = str(SharedPath(pages_df.sparkSession, output_dir))
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages_df.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be forged.
        F.unhex(F.sha2(payload, 256)).alias("identity"),
    )
    df = with_group_aggregates(
        df, "identity", salted_by="page_id", stored_id=(F.max, "page_id")
    )
    is_revisit = (F.col("page_id") != F.col("stored_id")) & (
        F.length("payload") >= min_revisit_bytes
    )
    df = df.select("page_id", "url", "payload", F.when(is_revisit, F.col("stored_id")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for first_page in pages:
            manifest_row = _write_archive(
                output_dir, chain([first_page], pages), captured_at, archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row], _ARCHIVES_SCHEMA)

    archives_df = df.mapInArrow(write_partition, from_arrow_schema(_ARCHIVES_SCHEMA))
    return storage.write_manifest(archives_df, output_dir)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file matching ``pattern``, for archives without a manifest."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path")


def read_indexes(archives_df: DataFrame) -> DataFrame:
    """Return the archive ``path``, ``url``, byte ``offset`` and ``length`` of each indexed record.

    Filter the result before calling ``read_records`` to fetch a subset of pages.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_index_entries(path)

    paths_df = archives_df.where(F.col("path").isNotNull()).select("path")
    num_partitions = 2 * archives_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = paths_df.repartition(num_partitions, "path").distinct()
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_ENTRIES_SCHEMA))


def read_records(entries_df: DataFrame) -> DataFrame:
    """Read the records at the byte ranges from ``read_indexes``, failing on a corrupt record.

    A revisit has a null ``payload`` but reports the original's ``payload_bytes`` and
    ``payload_digest``. ``page_id`` and ``refers_to`` are null in records written by other tools.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (path, _), entries in groupby(rows, itemgetter("path", "stretch")):
            with storage.open_file(path) as file:
                records = [
                    warc_records.parse_record(raw)
                    for raw in _read_ranges(file, entries)
                ]
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    split_id = F.floor(F.col("offset") / _COALESCED_READ_BYTES).alias("stretch")
    num_partitions = 4 * entries_df.sparkSession.sparkContext.defaultParallelism
    ranges_df = entries_df.select("path", "offset", "length", split_id).repartition(
        num_partitions, "path", "stretch"
    )
    sorted_df = ranges_df.sortWithinPartitions("path", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _write_archive(
    output_dir: str, pages: Iterator[list], captured_at: datetime, archive_bytes: int
) -> dict[str, object]:
    """Write one archive, consuming ``pages`` until the size or record limit is reached."""
    path, stream = storage.create_file(output_dir, ".wacz")
    index = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    offset, checksum = 0, hashlib.sha256()
    with stream, zipfile.ZipFile(stream, "w") as zip_file:
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page_id, url, payload, refers_to in pages:
                uri = warc_records.target_uri(page_id, url)
                record = warc_records.format_record(
                    page_id, uri, captured_at, payload, refers_to
                )
                entry = {
                    "url": uri,
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index.append(
                    f"{_surt_key(uri)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
                )
                page_entries.append(
                    {"url": uri, "ts": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"}
                )
                offset += warc.write(record)
                checksum.update(record)
                if offset >= archive_bytes or len(index) >= _MAX_ARCHIVE_RECORDS:
                    break
        resources = [
            _resource_descriptor(f"archive/{_WARC_NAME}", checksum.hexdigest(), offset)
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index)),
            ("pages/pages.jsonl", [f"{json.dumps(page)}\n" for page in page_entries]),
        ):
            content = "".join(lines).encode()
            zip_file.writestr(name, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _resource_descriptor(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(metadata))
    return {"path": path, "records": len(index)}


def _resource_descriptor(name: str, sha256: str, size: int) -> dict[str, object]:
    return {
        "name": name.split("/")[-1],
        "path": name,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _surt_key(uri: str) -> str:
    """Convert a URI to the SURT sort key used by web archives, e.g. ``org,example)/page``."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _read_index_entries(path: str) -> Iterator[pa.RecordBatch]:
    with storage.open_file(path) as file:
        members = zip_directory.read_directory(file)
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise CorruptArchiveError(f"{path} has no index")
        extents = {
            member.name.split("/")[-1]: (
                zip_directory.data_offset(file, member),
                member.stored_bytes,
            )
            for member in members
            if member.name.endswith((".warc", ".warc.gz"))
            and member.method == zip_directory.STORED
        }
        for index in indexes:
            content = zip_directory.read_member(file, index)
            lines = (
                gzip.decompress(content) if index.name.endswith(".gz") else content
            ).splitlines()
            entry_lines = (
                line for line in lines if line and not line.startswith(b"!meta ")
            )
            entries = [_parse_index_entry(path, line, extents) for line in entry_lines]
            yield pa.RecordBatch.from_pylist(entries, _ENTRIES_SCHEMA)


def _parse_index_entry(
    path: str, line: bytes, extents: dict[str, tuple[int, int]]
) -> dict[str, object]:
    fields = json.loads(line.split(b" ", 2)[2])
    start, size = extents.get(fields["filename"].split("/")[-1], (0, 0))
    offset = int(fields["offset"])
    length = int(fields["length"])
    if not 0 <= offset < offset + length <= size:
        raise CorruptArchiveError(
            f"{path}: {fields['filename']} is not stored, or lacks a listed record"
        )
    return {
        "path": path,
        "url": fields.get("url"),
        "offset": start + offset,
        "length": length,
    }


def _read_ranges(file: pa.NativeFile, entries: Iterator[dict]) -> Iterator[bytes]:
    """Yield the bytes of entries sorted by offset, coalescing nearby ranges into one request."""
    requests: list[list[tuple[int, int]]] = []
    for entry in entries:
        if not requests or entry["offset"] > requests[-1][-1][1] + _MAX_GAP_BYTES:
            requests.append([])
        requests[-1].append((entry["offset"], entry["offset"] + entry["length"]))
    for ranges in requests:
        read_start, read_stop = ranges[0][0], max(stop for _, stop in ranges)
        content = zip_directory.read_range(file, read_start, read_stop - read_start)
        yield from (
            content[start - read_start : stop - read_start] for start, stop in ranges
        )
