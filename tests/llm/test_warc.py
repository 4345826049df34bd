import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from blendrank.llm.warc_reader import follow_chains, read_archives
from blendrank.llm.warc_writer import write_archives
from tests.compare import assert_rows_equal
from tests.llm.corpus import pages, generate_text


def record(block: bytes) -> bytes:
    """Build a synthetic third-party record in the older WARC/1.0 format, with a folded header field."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pointer_jumping_ignores_chains_that_start_inside_records():
    reachable, exit_offsets = follow_chains(
        [0, 3, 5, 10, 12, 20], [10, 5, 10, 20, 17, 31], entry=0
    )
    assert reachable.tolist() == [True, False, False, True, False, True]
    assert exit_offsets.tolist() == [31, 31, 31, 31, 17, 31]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_records = (record(b"inner") * 3).decode()
    rows = [
        *(
            (page_id, f"https://example.org/{page_id}", large_html)
            for page_id in (5, 1, 1, None, 7, 7)
        ),
        (2, "https://example.org/a b\r\nWARC-Type: forged", small_html),
        (3, None, small_html),
        (4, "", None),
        (5, "https://example.org/same-id", ""),
        (8, "https://example.org/quoting", embedded_records),
        (9, "https://example.org/long", generate_text(1, 30_000)),
    ]
    archive_dir = str(tmp_path / "my archives")
    write_archives(pages(spark, rows), archive_dir, compress=compress)
    records = read_archives(spark, archive_dir, split_bytes=50_000).collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 7, None)
            if html == large_html and page_id != 7
            else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            f"sha1:{hashlib.sha1(payload).hexdigest()}",
            *record_fields,
        )

    def build_actual_row(row):
        record_fields = row.record_type, row.refers_to, row.payload
        return (
            row.page_id,
            row.payload_bytes,
            row.fields["warc-payload-digest"],
            *record_fields,
        )

    assert_rows_equal(
        map(build_actual_row, records),
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )
    by_id = {row.page_id: row for row in records}
    assert by_id[1].fields["warc-refers-to"] == by_id[7].fields["warc-record-id"]
    assert (by_id[2].url, by_id[3].url) == (
        "https://example.org/a%20b%0D%0AWARC-Type:%20forged",
        "about:blank",
    )


def test_records_inside_payloads_are_rejected_across_splits(spark, tmp_path):
    compressed_inner = gzip.compress(record(b"inner"), compresslevel=0)
    # The last embedded record ends at the same offset as its enclosing record, so its chain continues into real records.
    blocks = [
        b"first",
        (record(b"inner") * 12)[:-4],
        compressed_inner * 6,
        b"WARC/1.1\r\n" * 9,
        b"",
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    records = (
        read_archives(spark, str(tmp_path), split_bytes=170)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in records] == blocks * 2
    assert records[0].fields["note"] == "two lines"


def test_corrupt_records_raise_in_strict_mode_and_are_flagged_otherwise(
    spark, tmp_path
):
    # Both files are intentionally truncated.
    (tmp_path / "a.warc").write_bytes(record(b"whole") + record(b"cut off")[:-9])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record(b"cut off"))[:-3])
    records_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "record_type"
    )
    assert_rows_equal(
        records_df,
        [(0, "resource"), (len(record(b"whole")), "damaged"), (0, "damaged")],
    )
    with pytest.raises(PythonException, match="no record at offset"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_and_overwrite_protection(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))
