"""Read WARC files of any size in parallel and without an index, by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore only
lists the candidates in its split: offsets where a well-formed record appears to start, each with its successor's
offset. The real records are those reachable from the start of the file by following successors. Pointer jumping finds
them in a logarithmic number of steps: locally within each split, and with joins across splits.
"""

import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from blendrank.llm.frames import stage, workspace
from blendrank.llm.task_files import open_file
from blendrank.llm.warc_records import GZIP_MAGIC, PLAIN_MAGIC, read_record_at
from blendrank.operators.partitions import repartition_for_fanout, full_parallelism

MIN_SPLIT_BYTES = 1 << 16
MAX_SPLIT_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)


def read_archives(
    spark: SparkSession,
    directory: str,
    split_bytes: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Recursively read a directory's ``.warc`` and ``.warc.gz`` (gzipped per record) files, one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a revisit's original
    page), ``payload_bytes`` (the full payload size), ``payload`` (null for a revisit) and ``fields`` (all header
    fields, keyed by lowercase name). Missing values are null. A record may span any number of splits.

    If the record chain breaks, the rest of the file cannot be trusted. This raises an error in ``strict`` mode and
    otherwise emits one ``damaged`` row with the number of unread bytes. Empty files and directories produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = (
        reader.load(directory)
        .where("length > 0")
        .selectExpr("_metadata.file_path AS file", "length AS size")
    )
    total_size, max_size = archives.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 1)"
    ).first()
    split_bytes = split_bytes or min(
        max(total_size // (4 * full_parallelism(spark)), MIN_SPLIT_BYTES),
        MAX_SPLIT_BYTES,
    )
    starts = archives.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    splits = repartition_for_fanout(
        starts.selectExpr("*", f"least(start + {split_bytes}, size) AS end"),
        "file",
        "start",
    )
    with workspace() as retain:
        scanned = stage(_with_candidates(splits))
        entries = _find_entry_offsets(scanned, max_hops=(max_size - 1) // split_bytes)
        entries = entries.withColumn("start", expr(f"entry - entry % {split_bytes}"))
        reachable = retain(_join_on_offset(scanned, entries, "start", "inner"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in _iter_rows(batches):
            for row in _read_split(split, strict):
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return repartition_for_fanout(reachable.drop("exits"), "file", "start").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def follow_chains(
    offsets: list[int], successors: list[int], entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run pointer jumping over one split's candidate offsets, which must be sorted in ascending order.

    Returns a mask of the candidates reachable from ``entry``, and each candidate's exit: the first offset in its chain
    that is not a candidate of this split.
    """
    offsets = np.array(offsets, np.int64)
    exits = np.array(successors, np.int64)
    reachable = offsets == entry
    jumps = np.where(np.isin(exits, offsets), np.searchsorted(offsets, exits), -1)
    while len(active := np.flatnonzero(jumps >= 0)):
        reachable[jumps[active[reachable[active]]]] = True
        exits[active], jumps[active] = exits[jumps[active]], jumps[jumps[active]]
    return reachable, exits


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _with_candidates(splits: DataFrame) -> DataFrame:
    """Add each split's candidate ``offsets``, their ``successors`` and their ``exits``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            offsets, successors = _find_candidates(**split)
            _, exits = follow_chains(offsets, successors, split["start"])
            chains = {"offsets": offsets, "successors": successors, "exits": exits}
            array_columns = {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in chains.items()
            }
            yield pa.record_batch(
                {name: [value] for name, value in split.items()} | array_columns
            )

    chain_schema = (
        "offsets ARRAY<BIGINT>, successors ARRAY<BIGINT>, exits ARRAY<BIGINT>"
    )
    return splits.mapInArrow(
        scan_partition,
        f"file STRING, size BIGINT, start BIGINT, end BIGINT, {chain_schema}",
    )


def _find_candidates(
    file: str, size: int, start: int, end: int
) -> tuple[list[int], list[int]]:
    is_gzipped = file.endswith(".gz")
    magic = GZIP_MAGIC if is_gzipped else PLAIN_MAGIC
    offsets, successors = [], []
    with io.BufferedReader(open_file(file), _BUFFER_BYTES) as archive:
        archive.seek(start)
        for match in re.finditer(
            re.escape(magic), archive.read(end - start + len(magic) - 1)
        ):
            if record := read_record_at(
                archive, start + match.start(), size, is_gzipped, with_block=False
            ):
                offsets.append(start + match.start())
                successors.append(record.end)
    return offsets, successors


def _find_entry_offsets(scanned: DataFrame, max_hops: int) -> DataFrame:
    """Return the ``entry`` offsets at which the record chain from the start of each ``file`` enters a split.

    A node is an offset at which any candidate chain enters a split. Each iteration doubles both the jump distance and
    the length of the real chain that is marked as reached.
    """
    edges = scanned.selectExpr(
        "file", "end", "inline(arrays_zip(offsets, exits))"
    ).where("exits >= end")
    edges = edges.selectExpr("file", "offsets AS entry", "exits AS jump")
    targets = (
        edges.select("file", "jump")
        .union(scanned.where("start = 0").select("file", "start"))
        .distinct()
    )
    nodes = _join_on_offset(
        targets.selectExpr("file", "jump AS entry", "jump = 0 AS reached"),
        edges,
        "entry",
    )
    for _ in range(max_hops.bit_length()):
        nodes = stage(nodes)
        reached_targets = nodes.where("reached").selectExpr(
            "file", "jump AS entry", "true AS marked"
        )
        next_jumps = nodes.selectExpr("file", "entry AS jump", "jump AS double_jump")
        joined = _join_on_offset(
            _join_on_offset(nodes, reached_targets, "entry"), next_jumps, "jump"
        )
        nodes = joined.selectExpr(
            "file",
            "entry",
            "double_jump AS jump",
            "reached OR marked IS NOT NULL AS reached",
        )
    return nodes.where("reached").select("file", "entry")


def _join_on_offset(
    left: DataFrame, right: DataFrame, offset_col: str, how: str = "left"
) -> DataFrame:
    """Sort-merge join on file and offset. Both sides scale with the archive size, so neither is broadcast."""
    return left.join(right.hint("merge"), ["file", offset_col], how)


def _read_split(split: dict, strict: bool) -> Iterator[dict]:
    """Yield a split's reachable records. If their chain breaks, raise in strict mode or yield a ``damaged`` row."""
    file = split["file"]
    size = split["size"]
    position = split["entry"]
    reachable, _ = follow_chains(split["offsets"], split["successors"], position)
    with io.BufferedReader(open_file(file), _BUFFER_BYTES) as archive:
        for offset in np.compress(reachable, split["offsets"]).tolist():
            record = read_record_at(
                archive, offset, size, file.endswith(".gz"), with_block=True
            )
            if record is None:
                raise OSError(f"{file} changed while it was read")
            payload, payload_bytes = record.payload_and_size()
            position = record.end
            yield {
                "file": file,
                "offset": offset,
                "record_type": record.fields.get("warc-type"),
                "page_id": record.number("page-id"),
                "url": record.fields.get("warc-target-uri"),
                "refers_to": record.number("refers-to-page-id"),
                "payload_bytes": payload_bytes,
                "payload": payload,
                "fields": record.fields,
            }
    if position < split["end"]:
        if strict:
            raise ValueError(f"{file} holds no record at offset {position}")
        yield {
            "file": file,
            "offset": position,
            "record_type": "damaged",
            "payload_bytes": size - position,
        }
