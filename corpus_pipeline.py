"""Build training sequences from raw documents: filter, deduplicate documents and passages, decontaminate and pack.

Each stage is a function of (spark, docs, corpus directory). Its output is written to Parquet and read back as the next
stage's input, so losing an executor only reruns tasks of the current stage.

Every stage processes texts without truncation and treats a null ID like any other. Stages depend only on ``doc_id`` and
``text``, so other column names cannot collide with internal ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from blendrank.llm.decontamination import drop_contaminated
from blendrank.llm.frames import apply_in_stages
from blendrank.llm.packing import chunk_documents, pack
from blendrank.llm.quality_classifier import drop_low_quality
from blendrank.llm.queries import read_table, trusted_documents
from blendrank.llm.simhash import drop_near_duplicates
from blendrank.llm.suffix_dedup import drop_repeated_passages
from blendrank.llm.tokens import Vocabulary
from blendrank.operators.partitions import spread


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null, empty or blank text.

    With no trusted documents to train on, all non-blank documents are kept. Duplicate rows are kept or dropped
    together, texts are scored on their composition regardless of length, and all columns are preserved.
    """
    return drop_low_quality(spread(docs), trusted_documents(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, preserving all columns.

    Exact duplicates form a group, as do all texts without words. Long texts are fingerprinted in full.
    """
    return drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 words or 400 bytes, keeping only the first occurrence.

    Occurrences are ordered by ID, then by offset, regardless of text length. Documents that lose all their text are
    dropped. Duplicate rows count as one, and null, empty and short texts are unchanged. ``n_chars`` is recomputed, and
    all other columns are preserved.
    """
    deduped_df = drop_repeated_passages(spread(docs), spare_first=True)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(deduped_df.schema["n_chars"].dataType), "n_chars"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, or an entire short benchmark item, anywhere in their text.

    Null and empty texts never match. Duplicate rows are kept or dropped together, and all columns are preserved.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack all rows, including duplicates, and return each chunk's sequence position and token ``ids``.

    A null or empty text becomes one end token, and a long text is split into several chunks. Other columns are dropped.
    """
    packed_df = pack(chunk_documents(spread(docs), Vocabulary.from_file()))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. At most two stage outputs exist at a time."""
    steps = [partial(apply_stage, spark, sf_dir=sf_dir) for _, apply_stage in STAGES]
    return apply_in_stages(read_table(spark, sf_dir, "documents"), steps)
