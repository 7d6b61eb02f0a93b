import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from skyledger.llm import queries, warc_records, web_archives, zip_directory
from skyledger.llm.zip_directory import CorruptArchiveError
from tests.llm.corpora import read_sample_rows

# Synthetic pages, some with content that mimics WARC headers or ZIP signatures.
PAGES = [
    (1, "https://www.a.example/one", "<p>same</p>"),
    (7, "https://b.example/ü x", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (-4, "", None),
    (0, "https://c.example/\r\nWARC-Type: revisit", ""),
    (
        5,
        "https://c.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06 漢\x00",
    ),
    (6, "https://c.example/long", "long " * 500_000),
    (1, "https://www.a.example/one", "<p>same</p>"),
]


def pages(spark, rows):
    rows = [(*row, "extra") for row in rows]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, payload string"
    )


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def read_archive_records(archives_df):
    records_df = web_archives.read_records(web_archives.read_indexes(archives_df))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return sorted(map(tuple, records_df.select(*columns).collect()))


def build_zip_archive(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


@pytest.mark.parametrize("min_revisit_bytes, archive_bytes", [(0, 2**30), (1, 1)])
def test_round_trip(spark, tmp_path, min_revisit_bytes, archive_bytes):
    pages_df = pages(spark, [*PAGES, (None, "https://d.example/", "no id")])
    archives_df = web_archives.write_archives(
        pages_df, str(tmp_path), min_revisit_bytes, archive_bytes=archive_bytes
    )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    assert read_archive_records(archives_df) == sorted(
        expected_records(PAGES, min_revisit_bytes)
    )
    assert archive_bytes > 1 or archives_df.count() == len(PAGES)


def test_archive_is_readable_by_standard_tools(spark, tmp_path):
    web_archives.write_archives(pages(spark, PAGES[:1]), str(tmp_path))
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        assert archive.read("indexes/index.cdxj").startswith(b"example,a)/one ")
        record = gzip.decompress(archive.read("archive/data.warc.gz"))
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        b"<p>same</p>\r\n\r\n"
    )


def test_reads_single_record_from_third_party_zip64_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    entries = [
        {"url": "skipped", "filename": "b.warc", "offset": "0", "length": "4"},
        {
            "url": "wanted",
            "filename": "b.warc",
            "offset": "4",
            "length": str(len(record)),
        },
    ]
    index = "".join(f"key 2020 {json.dumps(entry)}\n" for entry in entries).encode()
    members = {"ü.txt": b"first", "archive/b.warc": b"junk" + record}
    content = build_zip_archive(
        members | {"indexes/i.cdx.gz": gzip.compress(index)}, b"PK\x05\x06" * 20
    )
    assert b"PK\x06\x06" in content
    (tmp_path / "a b.wacz").write_bytes(content)
    index_df = web_archives.read_indexes(
        web_archives.find_archives(spark, f"{tmp_path}/*.wacz")
    )
    (actual,) = web_archives.read_records(index_df.where("url = 'wanted'")).collect()
    assert (actual.page_id, actual.record_type, actual.payload) == (
        None,
        "resource",
        b"hello",
    )


def test_rejects_corrupt_archives_and_records():
    content = build_zip_archive({"a": b"intact"})
    for truncated in (b"", content[:-1], content[10:]):
        with pytest.raises(CorruptArchiveError):
            zip_directory.read_directory(pa.BufferReader(truncated))
    corrupt_archive = pa.BufferReader(content.replace(b"intact", b"broken"))
    with pytest.raises(CorruptArchiveError, match="checksum"):
        zip_directory.read_member(
            corrupt_archive, *zip_directory.read_directory(corrupt_archive)
        )
    header = (
        b"WARC/1.1\r\nWARC-Payload-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 2\r\n\r\n"
    )
    for record, error_pattern in (
        (header + b"ab", "digest"),
        (header + b"a", "cut short"),
        (b"x", "point"),
    ):
        with pytest.raises(CorruptArchiveError, match=error_pattern):
            warc_records.parse_record(record)


def test_empty_input(spark, tmp_path):
    assert (
        read_archive_records(
            web_archives.write_archives(pages(spark, []), str(tmp_path))
        )
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    actual = queries.archived_pages(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row[:5] for row in expected_records(rows)
    )
