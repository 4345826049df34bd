"""Write and read token ids as binary shards, pre-shuffled into training order.

Documents are sorted by id and concatenated into one token stream, which is split into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each range of slots is written to one headerless file:

    <folder>/shard-000000.bin   slot s is in shard s // sequences_per_shard, at (s % sequences_per_shard) * stride
    <folder>/documents/         Parquet: each doc_id with its start and n_tokens in the stream
    <folder>/manifest.json      the :class:`ShardLayout`; written last, so it marks the folder as complete

A trainer reads the files sequentially, so its only state is one slot number. The output depends only on the documents
and the parameters, not on how the input was partitioned.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from blendrank.llm.arrays import (
    to_binary_array,
    bounded_batches,
    bytes_and_offsets,
    concat_ranges,
    start_offsets,
)
from blendrank.llm.feistel import Permutation
from blendrank.llm.frames import block_starts, stage, workspace
from blendrank.llm.task_files import create_output_folder, open_file, whole_file
from blendrank.llm.tokens import EncodedBatch, Vocabulary, map_token_ids
from blendrank.operators.partitions import full_parallelism
from blendrank.sources.files import get_qualified_uri
from blendrank.sources.scratch import short_lived_shuffles

_MANIFEST = "manifest.json"
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot and map it back to its sequence in the stream."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def of(cls, folder_uri: str) -> Self:
        with open_file(f"{folder_uri}/{_MANIFEST}") as file:
            return cls(**json.loads(file.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    end_id: int = 0,
    passes: int = 4,
) -> ShardLayout:
    """Write all documents, each followed by ``end_id``, to a new or empty folder. ``key`` seeds the sequence order.

    Shards are written in up to ``passes`` shuffles, so only a fraction of the tokens is shuffled at a time. Each pass
    is still sized to give every core at least one shard.

    The last sequence is padded with ``end_id``. A null or empty text contributes only ``end_id``, and a long text spans
    as many sequences as it needs. Null ids sort first, ties on id are broken by text hash, and duplicate rows are not
    deduplicated. Other columns are ignored. Empty input produces a manifest and no shards.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "the sequence length, the shard size and the number of passes must be positive"
        )
    spark = docs.sparkSession
    folder_uri = create_output_folder(spark, folder)
    with workspace():
        stream_df, n_tokens = _build_token_stream(docs, vocabulary, end_id)
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            vocabulary.dtype.str,
            end_id,
            key,
        )
        stream_df.drop("ids").write.parquet(f"{folder}/documents")
        padded_df = stream_df.unionByName(
            _build_padding(spark, layout), allowMissingColumns=True
        )
        shards_per_pass = max(
            spark.sparkContext.defaultParallelism, -(-layout.n_shards // passes)
        )
        for start in range(0, layout.n_shards, shards_per_pass):
            _write_shards(
                padded_df,
                layout,
                range(layout.n_shards)[start : start + shards_per_pass],
                folder_uri,
            )
    with whole_file(folder_uri, _MANIFEST) as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> tuple[DataFrame, int]:
    """Return each document's token ``ids`` and ``start`` offset in the stream, along with the total token count."""

    def to_documents(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, ids, offsets in batches:
            columns = [
                doc_ids,
                start + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
            start += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = docs.select("doc_id", "text").repartitionByRange(
        full_parallelism(docs.sparkSession), *sort_keys
    )
    columns_ddl = "start BIGINT, n_tokens BIGINT, ids BINARY"
    encoded_df = map_token_ids(
        partitioned_df.sortWithinPartitions(*sort_keys),
        vocabulary,
        end_id,
        to_documents,
        columns_ddl,
    )
    blocks_df = stage(encoded_df.withColumn("_block", spark_partition_id()))
    block_start, n_tokens = block_starts(blocks_df, "n_tokens")
    return (
        blocks_df.withColumn("start", block_start + col("start")).drop("_block"),
        n_tokens,
    )


def _build_padding(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Return a row that pads the last sequence to full length, or no rows if it is already full."""
    ids = np.full(
        -layout.n_tokens % layout.sequence_length, layout.end_id, layout.dtype
    )
    return spark.range(0, min(1, len(ids)), numPartitions=1).select(
        lit(layout.n_tokens).alias("start"),
        lit(len(ids)).alias("n_tokens"),
        lit(ids.tobytes()).alias("ids"),
    )


def _split_into_fragments(
    stream_df: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and keep the fragments that belong to ``shards``.

    Each fragment has its ``shard``, ``slot`` and ``start`` offset in the stream.
    """
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "ids", _BATCH_BYTES):
            starts = batch["start"].to_numpy()
            sizes = batch["n_tokens"].to_numpy()
            n_fragments = (starts + sizes - 1) // seq_len - starts // seq_len + 1
            sequences = concat_ranges(starts // seq_len, n_fragments)
            fragment_starts = np.maximum(
                sequences * seq_len, np.repeat(starts, n_fragments)
            )
            ids = bytes_and_offsets(batch["ids"])[0].view(layout.dtype)
            offsets = np.append(
                fragment_starts + np.repeat(start_offsets(sizes) - starts, n_fragments),
                len(ids),
            )
            slots = layout.order.forward(sequences)
            shard = (slots // layout.sequences_per_shard).astype(np.int32)
            fragments = pa.record_batch(
                {
                    "shard": shard,
                    "slot": slots,
                    "start": fragment_starts,
                    "ids": to_binary_array(ids, offsets),
                }
            )
            yield fragments.filter((shards.start <= shard) & (shard < shards.stop))

    return stream_df.drop("doc_id").mapInArrow(
        split_documents, "shard INT, slot BIGINT, start BIGINT, ids BINARY"
    )


def _write_shards(
    stream_df: DataFrame, layout: ShardLayout, shards: range, folder_uri: str
) -> None:
    """Write each shard's fragments in order, one task per shard. Idempotent: a retried task writes the same bytes."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        with whole_file(
            folder_uri, shard_name(first_batch["shard"][0].as_py())
        ) as file:
            for batch in chain([first_batch], batches):
                file.write(bytes_and_offsets(batch["ids"])[0])
        yield first_batch.select(["shard"])[:1]

    partitioned_df = _split_into_fragments(stream_df, layout, shards).repartitionById(
        len(shards), col("shard") - shards.start
    )
    written_df = (
        partitioned_df.sortWithinPartitions("slot", "start")
        .select("shard", "ids")
        .mapInArrow(write_partition, "shard INT")
    )
    with short_lived_shuffles(stream_df.sparkSession):
        written_df.collect()


def iterate_slots(
    folder_uri: str, start: int = 0, stop: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Read from slot ``start`` without Spark, as a trainer does. Yield batches of (first slot, one id row per slot)."""
    layout = ShardLayout.of(folder_uri)
    stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
    while start < stop:
        shard, slot_offset = divmod(start, layout.sequences_per_shard)
        count = min(
            stop - start,
            layout.sequences_per_shard - slot_offset,
            max(1, _BATCH_BYTES // layout.stride),
        )
        with open_file(f"{folder_uri}/{shard_name(shard)}") as file:
            data = file.read_at(count * layout.stride, slot_offset * layout.stride)
        yield start, np.frombuffer(data, layout.dtype).reshape(
            count, layout.sequence_length
        )
        start += count


def read_token_shards(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read the shard files into a DataFrame with one row per slot, beginning at slot ``start``.

    The columns are ``slot``, its ``shard`` and ``byte_offset``, its ``sequence`` index in the stream,
    ``n_tokens`` excluding padding, and the stored ``ids``.
    """
    folder_uri = get_qualified_uri(spark, folder)
    layout = ShardLayout.of(folder_uri)
    seq_len = layout.sequence_length
    per_shard = layout.sequences_per_shard

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for first_slot, ids in iterate_slots(
                folder_uri, max(start, shard * per_shard), (shard + 1) * per_shard
            ):
                slots = first_slot + np.arange(len(ids))
                binary_ids = to_binary_array(
                    ids.ravel(), np.arange(len(ids) + 1) * seq_len
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": layout.order.backward(slots),
                        "ids": binary_ids,
                    }
                )

    shards_df = spark.range(start // per_shard, layout.n_shards)
    return shards_df.mapInArrow(
        read_partition, "slot BIGINT, sequence BIGINT, ids BINARY"
    ).selectExpr(
        "slot",
        f"INT(slot DIV {per_shard}) AS shard",
        f"slot % {per_shard} * {layout.stride} AS byte_offset",
        "sequence",
        f"least({seq_len}, {layout.n_tokens} - sequence * {seq_len}) AS n_tokens",
        "ids",
    )
