"""Test the built-in queries on the sample tables against SQL or pure Python reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blendrank.llm import queries
from blendrank.llm.query_sql import ARCHIVED_PAGES_SQL, URL_VERDICTS_SQL
from tests.builders import read_rows, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force


@pytest.fixture(scope="module")
def rows(small_dir) -> list[tuple]:
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )


@pytest.fixture(scope="module")
def pages_dir(medium_dir, tmp_path_factory) -> str:
    """Write the sample pages plus some duplicates and a page with only an ID, and return the directory."""
    pages = read_rows(medium_dir, "pages")
    duplicates = [
        page | {"page_id": 10_000 + i} for i, page in enumerate(pages[:40] * 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages"), pages=[*pages, *duplicates, {"page_id": -1}]
    )


def test_archived_pages(spark, pages_dir):
    assert_matches_sql(
        queries.archived_pages(spark, pages_dir), ARCHIVED_PAGES_SQL, pages_dir
    )


def test_url_verdicts(spark, pages_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, pages_dir), URL_VERDICTS_SQL, pages_dir
    )


def test_archived_pages_match_python_reference(spark, pages_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_rows(pages_dir, "pages")
    }
    response_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1_000
    }
    expected = []
    for page_id, payload in payloads.items():
        record = (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert_rows_equal(queries.archived_pages(spark, pages_dir), expected)


def test_url_verdicts_with_rules_file_match_python_reference(
    spark, pages_dir, tmp_path
):
    site_rules = {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
    }
    site_rules |= {"com/fr/": "allow", "com/de/": "block"}
    (tmp_path / "rules.txt").write_text(
        "# Made up for the test.\n\nallow **7\\?**\nblock */en/**\n"
    )
    expected = []
    for page in read_rows(pages_dir, "pages"):
        host, slash, rest = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.lower(), slash + rest
        domains = [".".join(host.split(".")[i:]) for i in range(host.count(".") + 1)]
        matching_rules = [
            rule
            for rule in site_rules
            if any((domain + path).startswith(rule) for domain in domains)
        ]
        rule, is_blocklisted = (
            max(matching_rules, key=len, default=None),
            path.startswith("/en/") and path.rstrip("/")[-1] != "7",
        )
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule,
                site_rules.get(rule, "block" if is_blocklisted else "allow"),
            )
        )
    assert {verdict for *_, rule, verdict in expected if rule is None} == {
        "allow",
        "block",
    }
    assert_rows_equal(
        queries.url_verdicts(spark, pages_dir, str(tmp_path / "rules.txt")), expected
    )


def test_quality_scores(spark, small_dir, rows):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(small_dir, "labels") if row["quality"] == 1
    }
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in rows]
    is_trusted = [
        doc_id in high_quality_ids and not is_held_out
        for (doc_id, _), is_held_out in zip(rows, held_out)
    ]
    expected = brute_force.compute_quality_scores(
        [text for _, text in rows], is_trusted
    )
    scored = queries.quality_scores(spark, small_dir).orderBy("doc_id").collect()
    assert [row.held_out for row in scored] == held_out
    assert [row.score for row in scored] == pytest.approx(expected, abs=0.03)


def test_line_quality(spark, small_dir, rows, tmp_path):
    # Synthetic footers.
    footers = "Teilen.\nAll Rights Reserved.\n teilen. \n© 2031 Beispiel GmbH.\nHome | News | Contact."
    docs = [*rows, (-1, None), (-2, f"{rows[0][1]}\n{footers}")]
    pq.write_table(
        pa.table(list(zip(*docs)), names=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    expected = [
        (doc_id, *brute_force.compute_line_quality(text, ("all rights reserved",)))
        for doc_id, text in docs
    ]
    assert_rows_equal(queries.line_quality(spark, str(tmp_path)), expected)


def test_packed_pieces(spark, small_dir, rows, plain_ids):
    expected_pieces = brute_force.pieces(rows, plain_ids, 2048)
    packed = queries.packed_pieces(spark, small_dir).collect()
    assert_rows_equal(
        [piece[:5] for piece in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces],
    )
    sequence_lengths = brute_force.check_sequence_lengths(packed, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_training_order(spark, small_dir, rows, plain_ids):
    stream = np.concatenate([plain_ids(text) for _, text in rows]).astype("<u2")
    sequences = np.pad(stream, (0, -len(stream) % 2048)).reshape(-1, 2048)
    slots = queries.training_order(spark, small_dir).orderBy("sequence").collect()
    assert [row.ids_crc32 for row in slots] == list(map(zlib.crc32, sequences))
    assert (
        sorted(row.slot for row in slots)
        == list(range(len(sequences)))
        != [row.slot for row in slots]
    )
    assert sum(row.n_tokens for row in slots) == len(stream)


def test_simhash_groups(spark, small_dir, rows):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force.assign_simhash_groups(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)


def test_repeat_removal(spark, small_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained_bytes in brute_force.remove_repeated_spans(
            rows, 400
        )
    ]
    actual = queries.repeat_removal(spark, small_dir).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    deduplicated = dict(
        brute_force.remove_duplicate_passages(rows, 400, 50, spare_first=False)
    )
    expected_texts = [
        (doc_id, deduplicated.get(doc_id) != text, deduplicated.get(doc_id, ""))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.duplicated, row.text) for row in actual], expected_texts
    )


def test_line_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, medium_dir
):
    labelled_df = queries.line_quality(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(
            tuple,
            labelled_df.filter("NOT base_failed").select("quality", "kept").collect(),
        )
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    )


def test_benchmark_contamination(spark, medium_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item["text"]) for item in read_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, medium_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_hilbert_shards(spark, small_dir, rows):
    sharded = queries.hilbert_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    ]
    assert_rows_equal([row[:4] for row in sharded], expected)
    assert_rows_equal(
        [row[4:7] for row in sharded],
        [(*divmod(position, len(rows) // 40), None) for position in range(len(rows))],
    )
    assert_rows_equal(
        sharded,
        brute_force.assign_hilbert_shards(read_rows(small_dir, "documents"), 40),
    )
