import gzip
import hashlib
from datetime import UTC, datetime

import numpy as np
import pytest

from tallyloft.llm.record_files import DamagedRecord, coalesce, read_index
from tallyloft.llm.warc import read_archives, write_archives
from tests.support import assert_rows, collect_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HUNDRED_BYTES, SMALLER = "é" * 50, "x" * 99
# Synthetic page whose content mimics a WARC record boundary.
WARC_LIKE_HTML = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00</p>"
LARGE_HTML = "<p>long</p>" * 600_000


def read_records_sequentially(folder):
    """Yield each record's headers and content block in file order, without using the index."""
    for path in sorted(folder.glob("records/*.warc.gz")):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(archive.readline, b"\r\n")
                headers = dict(
                    line.decode().rstrip("\r\n").split(": ", 1) for line in lines
                )
                yield headers, archive.read(int(headers["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"


def test_edge_case_rows_round_trip(frame, cluttered, tmp_path):
    expected_pages = [
        (9, "http://example.com/a", HUNDRED_BYTES, -3),
        (-3, "http://example.com/b c\r\nWARC-Type: x", HUNDRED_BYTES, None),
        (4, None, HUNDRED_BYTES, -3),
        *[(5, "", SMALLER, None), (6, "u", SMALLER, None), (7, "u", None, None)],
        *[
            (8, "u", "", None),
            (10, "http://例え.example/", WARC_LIKE_HTML, None),
            (11, "u", LARGE_HTML, None),
        ],
    ]
    pages_df = frame(
        PAGE_SCHEMA,
        [
            *expected_pages,
            expected_pages[0],
            (5, "u", "less"),
            (None, "u", HUNDRED_BYTES),
        ],
    )
    output_dir = str(tmp_path / "a folder")
    actual_df = read_archives(
        write_archives(cluttered(pages_df), output_dir), output_dir
    )

    def build_expected_record(page_id, url, html, original_id):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        return (
            page_id,
            url,
            record_type,
            original_id,
            len(payload),
            digest,
            stored_payload,
        )

    assert_rows(actual_df, [build_expected_record(*page) for page in expected_pages])


@pytest.fixture
def archives(frame, tmp_path):
    pages = [(n, f"http://example.com/{n}", f"<p>{n % 40:0200}</p>") for n in range(60)]
    warc_date = datetime(2024, 1, 15, 12, tzinfo=UTC)
    return write_archives(
        frame(PAGE_SCHEMA, pages), str(tmp_path), warc_date, file_bytes=3_000
    )


def test_output_files_are_valid_warc(archives, tmp_path):
    records = [
        headers | {"block": block}
        for headers, block in read_records_sequentially(tmp_path)
    ]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    file_count = len(list(tmp_path.glob("records/*")))
    assert file_count > 1 and len(records_by_id) == len(records) == 60 + file_count
    assert {record["WARC-Date"] for record in records} == {"2024-01-15T12:00:00Z"}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 20
    for revisit in revisits:
        original = records_by_id[revisit["WARC-Refers-To"]]
        payload = original["block"].removeprefix(revisit["block"])
        assert (
            revisit["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]


def test_reads_only_selected_records_and_detects_corruption(spark, archives, tmp_path):
    [(file_name, offset)] = collect_tuples(
        archives.filter("page_id = 7").select("file", "offset")
    )
    with open(tmp_path / "records" / file_name, "r+b") as archive:
        archive.seek(offset + 50)
        archive.write(b"damage made up for the test")
    index_df = read_index(spark, str(tmp_path))
    intact_df = read_archives(
        index_df.filter("url != 'http://example.com/7'"), str(tmp_path)
    )
    assert_rows(intact_df.select("page_id"), [(n,) for n in range(60) if n != 7])
    with pytest.raises(Exception, match=DamagedRecord.__name__):
        read_archives(index_df, str(tmp_path)).collect()


def test_write_rejects_non_empty_directory(archives, frame, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(frame(PAGE_SCHEMA, []), str(tmp_path))


def test_empty_table_round_trips(frame, tmp_path):
    assert_rows(
        read_archives(
            write_archives(frame(PAGE_SCHEMA, []), str(tmp_path)), str(tmp_path)
        ),
        [],
    )


def test_coalesce_merges_nearby_byte_ranges():
    offsets = np.array([0, 10, 25, 41, 50])
    lengths = np.array([10, 10, 10, 9, 1])
    assert coalesce(offsets, lengths, gap=5) == [slice(0, 3), slice(3, 5)]
