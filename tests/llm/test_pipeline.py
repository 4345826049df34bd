import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blendrank.llm.frames import stage
from blendrank.llm.queries import quality_scores
from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text, words

PASSAGE = generate_text(-1, 100)
QUESTION = generate_text(-2_000, 30)
CLEAN_DOCS = [(i, generate_text(10 + i, 6 + i)) for i in range(300)]

# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_DOCS = [(1_000 + i, "!! ".join(words(i, 60)).upper()) for i in range(60)]
DUPLICATE_DOCS = [
    (2_000, CLEAN_DOCS[200][1]),
    (2_001, CLEAN_DOCS[299][1].replace("\n", "  ")),
]
SHARED_PASSAGE_DOCS = [
    (3_000, f"{generate_text(3_000, 200)}\n{PASSAGE}"),
    (3_001, f"{PASSAGE} {generate_text(3_001, 20_000)}"),
]
CONTAMINATED_DOCS = [(4_000, f"{generate_text(4_000, 100)} {QUESTION}")]


def write_corpus(data_dir, rows: list[tuple]) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    n_chars = pa.array([len(text or "") for _, text in rows], pa.int64())
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "n_chars": n_chars, **extra_columns}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(300), "quality": [1, 1, None] * 100}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list[list]:
    """Return the input rows followed by the output rows of each pipeline stage."""
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *SHARED_PASSAGE_DOCS,
            *CONTAMINATED_DOCS,
            *EDGE_CASE_ROWS,
        ],
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_drops_only_expected_documents(results):
    id_counts = [Counter(row.doc_id for row in rows) for rows in results]
    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    expected = (
        LOW_QUALITY_DOCS + EDGE_CASE_ROWS[:3],
        DUPLICATE_DOCS + EDGE_CASE_ROWS[4:5],
        [],
        CONTAMINATED_DOCS,
        [],
    )
    assert dropped == [Counter(doc_id for doc_id, _ in docs) for docs in expected]


@pytest.mark.parametrize(
    ("number", "kept"),
    [(1, [0, 3, 4, 6, 7]), (2, range(8)), (3, range(8)), (4, range(8))],
)
def test_downstream_stages_handle_edge_cases_in_isolation(
    spark, tmp_path, number, kept
):
    data_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    result_df = corpus_pipeline.STAGES[number][1](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    expected = [
        (*EDGE_CASE_ROWS[i], len(EDGE_CASE_ROWS[i][1] or ""), *CONFLICTING_COLUMNS)
        for i in kept
    ]
    assert_rows_equal(
        *(
            (result_df.select("doc_id"), [row[:1] for row in expected])
            if number == 4
            else (result_df, expected)
        )
    )


def test_deduplicates_passages_and_packs_remaining_text(results, plain_ids):
    docs_by_id = {row.doc_id: row for row in results[-2]}
    assert docs_by_id[3_000].text == SHARED_PASSAGE_DOCS[0][1]
    assert docs_by_id[3_001].text == " " + generate_text(3_001, 20_000) and docs_by_id[
        3_001
    ].n_chars == len(docs_by_id[3_001].text)
    assert all(docs_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS)
    token_counts = [
        (row.doc_id, row.start + row.length)
        for row in results[-1]
        if row.ids.endswith(bytes(4))
    ]
    assert_rows_equal(
        token_counts, [(row.doc_id, len(plain_ids(row.text))) for row in results[-2]]
    )


def test_pipeline_matches_brute_force_on_sample_corpus(
    spark, small_dir, plain_ids, tmp_path
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    high_quality_ids = {
        row.doc_id
        for row in quality_scores(spark, small_dir).collect()
        if row.predicted
    }
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_rows(small_dir, "documents")
        if row["doc_id"] in high_quality_ids
    )
    rows = [
        row
        for row, (doc_id, _, min_id) in zip(
            rows, brute_force.assign_simhash_groups(rows)
        )
        if doc_id == min_id
    ]
    benchmark_texts = [
        normalize_text(item["text"]) for item in read_rows(small_dir, "benchmark")
    ]
    rows = brute_force.remove_duplicate_passages(rows, 400, 50, spare_first=True)
    rows = [
        (doc_id, text)
        for doc_id, text in rows
        if not any(item in normalize_text(text) for item in benchmark_texts)
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    packed_rows = corpus_pipeline.run(session, small_dir).collect()
    assert_rows_equal(
        [(*chunk[:4], chunk.ids) for chunk in packed_rows],
        brute_force.pieces(rows, plain_ids, 2048),
    )
    assert (
        brute_force.check_sequence_lengths(packed_rows, 2048)
        and len(list(tmp_path.iterdir())) == 1
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
