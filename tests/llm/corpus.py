"""Helpers for building small DataFrames of synthetic documents."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "features",
    "fingerprint",
    "spans",
    "kept",
    "bytes",
    "seed",
    "_salt",
    "_block",
    "a.b",
)

# Null, empty and blank texts, a null id, a duplicate row and a duplicate id with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "A document without an id."),
    (9004, "This row is there twice."),
    (9004, "This row is there twice."),
    (9005, "One id, first text: naïve café 東京 🙂."),
    (9005, "And quite another text under that id."),
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with nine words per sentence and three sentences per line."""
    random_words = words(seed, n_words)
    sentences = [
        " ".join(random_words[i : i + 9]).capitalize() + "."
        for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with at most three partitions and extra columns that test for name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(arrow_table).coalesce(3).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def append_extra_columns(rows: list[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that :func:`table` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
