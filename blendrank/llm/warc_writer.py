"""Write web pages as WARC archives, deduplicating large payloads."""

import datetime as dt
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length, sha1, struct

from blendrank.llm.arrays import bounded_batches
from blendrank.llm.frames import stage, utf8, with_group_totals, workspace
from blendrank.llm.task_files import create_output_folder, whole_file
from blendrank.llm.warc_records import encode_page
from blendrank.sources import files
from blendrank.sources.scratch import short_lived_shuffles

_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory, one file per task.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least ``min_revisit_bytes``, the one with the
    highest ``page_id`` is written as a response and the rest as revisits. Deduplication uses digests, so payloads are
    never grouped or collected. Files are written atomically, and ``_SUCCESS`` marks a completed run. ``captured_at``
    defaults to the current time.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and control characters
    in URLs are percent-encoded. A null ID is omitted from its record and never counts as the highest. Duplicate rows
    are all written, with the same record type. Other columns are ignored, and empty input produces no archive.
    """
    spark = pages.sparkSession
    output_uri = create_output_folder(spark, directory)
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in bounded_batches(batches, "payload", _BATCH_BYTES)
        )
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc" + (
                ".gz" if compress else ""
            )
            with whole_file(output_uri, file_name) as file:
                for page in chain([first_row], rows):
                    file.write(encode_page(page, date, compress))
            yield pa.record_batch({"name": [file_name]})

    with workspace(), short_lived_shuffles(spark):
        _build_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "name STRING"
        ).count()
    files.touch(spark, f"{directory}/_SUCCESS")


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response rows with their payloads, and revisit rows that reference the original page in ``refers_to``."""
    payloads = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    hashed = payloads.withColumns(
        {
            "url": make_valid_utf8("url"),
            "size": octet_length("payload"),
            "digest": sha1("payload"),
        }
    )
    dedup_candidates = stage(
        hashed.filter(col("size") >= min_revisit_bytes).drop("payload")
    )
    with_references = with_group_totals(
        dedup_candidates, "digest", "page_id", refers_to=(F.max, "page_id")
    )
    revisits = stage(with_references.filter("page_id IS DISTINCT FROM refers_to"))
    revisit_keys = revisits.select(struct("page_id", "digest").alias("revisit"))
    responses = hashed.join(
        revisit_keys, struct("page_id", "digest") == col("revisit"), "anti"
    )
    return responses.unionByName(
        revisits.withColumn("payload", lit(b"")), allowMissingColumns=True
    )
