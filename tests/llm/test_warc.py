"""All pages and records in this module are synthetic test data."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linktime.llm import queries, warc
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.samples import make_text, with_clashing_columns

PAGES = [
    (1, "http://example.com/a b", "<p>é😀\r\n\r\nWARC/1.1\r\n\r\n</p>"),
    (2, None, None),
    (3, "http://example.com/\r\nWARC-Type: revisit", ""),
    (4, "http://example.com/long", make_text(1, 200_000)),
    (5, "http://example.com/twice", "twice"),
    (5, "http://example.com/twice", "twice"),
    (None, "http://example.com/", "common"),
    *((n, f"http://example.com/{n}", "common") for n in range(10, 400)),
]


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def make_external_record(header_fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "it's here"
    warc.archive_pages(pages(spark, PAGES), str(archive_dir), min_revisit_bytes=6)
    return archive_dir


def test_query_round_trips_edge_case_rows(spark, tmp_path):
    def make_expected_row(page_id, html, refers_to=None):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    with_clashing_columns(pages(spark, PAGES)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    original_ids = [None, 3, None, None, None, 5, *[399] * 390, None]
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("record_bytes"),
        [
            make_expected_row(page_id, html, refers_to)
            for (page_id, _, html), refers_to in zip(PAGES, original_ids, strict=True)
        ],
    )


def test_payloads_are_deduplicated_and_hot_keys_are_salted(spark, archive):
    assert spark.read.parquet(f"{archive}/payloads").count() == 5
    salted_key_counts_df = (
        spark.read.parquet(f"{archive}/headers").groupBy("address", "share").count()
    )
    assert (
        max(row["count"] for row in salted_key_counts_df.collect())
        < 1.5 * warc.RECORDS_PER_SHARE
    )
    assert "Bucketed: true" in get_physical_plan(warc.restore_records(spark, archive))
    assert not spark.catalog.listTables()


def test_small_payloads_are_always_response_records(spark, archive):
    headers = [row.header for row in warc.restore_records(spark, archive).collect()]
    assert sum(b"\r\nWARC-Type: response" in header for header in headers) == 7


def test_export_preserves_records_byte_for_byte(spark, archive, tmp_path):
    restored_df = warc.restore_records(spark, archive)
    warc.write_warc_files(restored_df, tmp_path / "files")
    exported_rows = warc.read_warc_files(spark, tmp_path / "files").collect()
    records = sorted(
        row.header + row.payload + warc.RECORD_END for row in exported_rows
    )
    assert records == sorted(row.record for row in restored_df.collect())


def test_external_records_round_trip_exactly(spark, tmp_path):
    header_fields = b"Content-Type: application/http\r\nX-Odd:\tkept \r\n"
    image = bytes(range(256))
    original = b"".join(
        [
            make_external_record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n"),
            make_external_record(header_fields, b"HTTP/1.0 200 OK\r\n\r\n" + image),
            make_external_record(
                header_fields, b"HTTP/1.1 200 Fine\r\nAge: 1\r\n\r\n" + image
            ),
        ]
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(original))
    warc.archive_records(
        warc.read_warc_files(spark, tmp_path / "crawl.warc.gz"), tmp_path / "kept"
    )
    assert spark.read.parquet(f"{tmp_path}/kept/payloads").count() == 2

    restored_df = warc.restore_records(spark, tmp_path / "kept")
    warc.write_warc_files(
        restored_df.repartition(1).sortWithinPartitions("offset"), tmp_path / "out"
    )
    assert [part_file.read_bytes() for part_file in tmp_path.glob("out/part-*")] == [
        original
    ]


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_external_record(b"", b"whole block")[:-8])
    with pytest.raises(Exception, match="malformed WARC record at byte 0"):
        warc.read_warc_files(spark, tmp_path).collect()


def test_corrupt_payload_raises(spark, tmp_path):
    warc.archive_pages(pages(spark, PAGES[:1]), str(tmp_path))
    (part_file,) = tmp_path.glob("payloads/part-*")
    pq.write_table(
        pq.read_table(part_file).set_column(1, "payload", pa.array([b"changed"])),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        warc.restore_records(spark, tmp_path).collect()


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        warc.archive_pages(pages(spark, []), str(archive))


def test_empty_input(spark, tmp_path):
    warc.archive_pages(pages(spark, []), str(tmp_path))
    assert warc.restore_records(spark, tmp_path).collect() == []
