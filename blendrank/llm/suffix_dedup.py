"""Exact substring deduplication: remove long repeated substrings found by suffix sorting.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A substring repeats exactly when
it is a common prefix of two adjacent entries in the suffix array. The full array is never built:

1. :mod:`blendrank.llm.segments` partitions all suffixes into buckets that keep such entries together. This shuffles
   only hashes and offsets, about one row per 100 bytes. A segment that is alone in its bucket has no duplicates.
2. The remaining segments are joined with their bytes. :mod:`blendrank.llm.deep_shallow` sorts each bucket's suffixes,
   and :mod:`blendrank.llm.matches` finds the repeats from the sorted order.
3. Only in buckets that are too large for one task, identical segments are deduplicated to one representative, so a
   passage costs no more to search when it appears in a million documents.
4. Buckets that are still too large are processed recursively with longer seeds. At the last level the seed is the
   whole substring, so no bucket can remain skewed.

Texts are shuffled once to join with their candidate segments. Only texts with candidates are shuffled again, to join
with their repeated spans.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from blendrank.functions.quoting import quoted
from blendrank.llm.arrays import bounded_slices, start_offsets
from blendrank.llm.frames import (
    document_key,
    join_totals,
    merge_intervals,
    stage,
    utf8,
    workspace,
)
from blendrank.llm.matches import find_long_matches
from blendrank.llm.segments import split_into_segments
from blendrank.llm.windows import LengthThreshold
from blendrank.operators.columns import add_constant_columns
from blendrank.operators.partitions import SkewedKeys, repartition_for_fanout
from blendrank.sources.scratch import short_lived_shuffles

MIN_LENGTH = 400
MIN_WORDS = 50
MAX_BUCKET_BYTES = 50_000

# Below these limits, a seed would be shorter than the bytes hashed to select its anchor.
_LEAST_LENGTH, _LEAST_WORDS = 24, 15

# Seed length as a fraction of window length, for each recursion level except the last.
_SEED_FRACTIONS = (1 / 3, 23 / 24)

_BYTES_PER_SORT = 4_000_000
_SEGMENT_COLUMNS = ("first", "n_starts", "n_bytes", "anchor", "bucket")


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for finding long substrings that also occur elsewhere or, with ``spare_first``, earlier.

    With ``full_depth``, the search also reports which repeats meet the byte threshold regardless of word count.
    """

    length: LengthThreshold
    max_bucket_bytes: int
    spare_first: bool = False
    full_depth: bool = False

    def __post_init__(self):
        if (
            self.length.n_bytes < _LEAST_LENGTH
            or (self.length.n_words or _LEAST_WORDS) < _LEAST_WORDS
        ):
            raise ValueError(
                f"repeats must be at least {_LEAST_LENGTH} bytes and {_LEAST_WORDS} words long"
            )

    def seed(self, level: int) -> LengthThreshold | None:
        return (
            self.length.scaled(_SEED_FRACTIONS[level])
            if level < len(_SEED_FRACTIONS)
            else None
        )

    @property
    def parts(self) -> list[Self]:
        """The single-threshold configurations that together make up this search."""
        lengths = (
            [self.length, LengthThreshold(self.length.n_bytes)]
            if self.full_depth
            else [self.length]
        )
        return [
            replace(self, length=length, full_depth=False)
            for length in dict.fromkeys(lengths)
        ]

    @property
    def max_segments(self) -> int:
        """The maximum number of segments per bucket, given that each segment is shorter than two windows."""
        return max(1, self.max_bucket_bytes // (2 * self.length.n_bytes))


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = None,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, removed ``spans`` (``first``, ``end``) and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_length`` bytes that also starts at another position: in
    another row (including a duplicate row) or in the same text, with or without overlap. All occurrences are removed.
    Substrings never cross text boundaries and are matched against the original input only. Null texts are treated as
    empty, and texts shorter than ``min_length`` bytes are unchanged. Texts are processed in full, null ids are
    preserved, other columns are ignored, and empty input produces empty output.

    The same search also returns the repeated ``passages``, which include shorter substrings of at least ``min_words``
    words, and the ``text`` that remains after removing those passages and any incomplete UTF-8 characters.
    """
    config = _SearchConfig(
        LengthThreshold(min_length, min_words), max_bucket_bytes, full_depth=True
    )
    deduped = _strip_repeats(docs.select("doc_id", "text"), config)
    n_bytes = octet_length(utf8("row.text")).cast("long").alias("n_bytes")
    return deduped.select(
        "row.doc_id",
        n_bytes,
        "spans",
        "kept",
        "passages",
        coalesce("text", lit("")).alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = MIN_WORDS,
    spare_first: bool = False,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove long repeated passages from ``text``, preserving all other columns.

    As in :func:`remove_repeats`, a passage qualifies if it has at least ``min_length`` bytes or ``min_words`` words.
    The threshold applies to each repeat separately, so adjacent short repeats are kept. With ``spare_first``, the first
    occurrence is kept, ordered by id (nulls first) and then offset. Rows with the same id and text then count as one.

    Rows whose entire text is removed are dropped. Texts without repeats, including null and empty ones, are unchanged.
    """
    deduped = _strip_repeats(
        docs,
        _SearchConfig(
            LengthThreshold(min_length, min_words), max_bucket_bytes, spare_first
        ),
    )
    columns = {name: col(f"row.{quoted(name)}") for name in docs.columns} | {
        "text": col("text")
    }
    return deduped.filter("size(passages) = 0 OR text != ''").select(
        *(columns[name].alias(name) for name in columns)
    )


def _strip_repeats(docs: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return each input ``row`` with ``spans``, ``passages``, ``kept`` and ``text``, as in :func:`remove_repeats`."""

    def collect_spans(condition: str) -> Column:
        return sort_array(collect_list(when(expr(condition), struct("first", "end"))))

    rows = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    content = utf8("row.text").alias("bytes")
    with workspace() as materialize:
        candidates = _find_candidates(
            rows.select("key", content, octet_length(content).alias("n_starts")), config
        )
        with_segments = materialize(_with_required_segments(rows, candidates))
        repeats = _find_repeat_spans(
            candidates, with_segments.select("key", content, "wanted"), config
        )
        is_span = expr(
            f"explode(if(by_bytes AND {config.full_depth}, array(false, true), array(false)))"
        )
        merged = merge_intervals(
            repeats.repartition("key").withColumn("is_span", is_span), "key", "is_span"
        ).groupBy("key")
        doc_spans = materialize(
            merged.agg(
                collect_spans("is_span").alias("spans"),
                collect_spans("NOT is_span").alias("passages"),
            )
        )
    # Force a sort-merge join: the spans grow with the corpus, and their compressed size does not bound broadcast size.
    candidate_docs = with_segments.filter("wanted IS NOT NULL").join(
        doc_spans.hint("merge"), "key", "left"
    )
    with_spans = candidate_docs.selectExpr(
        "row",
        *(f"coalesce({name}, array()) AS {name}" for name in ("spans", "passages")),
    )
    kept_bytes = _remove_spans(content, "spans", bytes)
    text = _remove_spans(content, "passages", _drop_partial_characters).cast("string")
    unchanged_docs = with_segments.filter("wanted IS NULL").select(
        "row", array(), array(), content, "row.text"
    )
    return with_spans.withColumns({"kept": kept_bytes, "text": text}).union(
        unchanged_docs
    )


def _find_candidates(
    texts: DataFrame, config: _SearchConfig, level: int = 0
) -> DataFrame:
    """Return the segments that may contain a repeat.

    The ``fate`` column gives the next action: ``cut`` (remove entirely), ``sort`` (suffix sort) or ``split`` (segment
    again). The much larger table of all segments is released before any text is shuffled.
    """
    seed = config.seed(level)
    with workspace() as materialize, short_lived_shuffles(texts.sparkSession):
        segments = skewed = stage(
            split_into_segments(texts, config.length, seed, config.full_depth)
        )
        start_column = "echo_first" if config.spare_first else "first"
        periodic = segments.filter("echo_end IS NOT NULL")
        candidate_dfs = [
            periodic.selectExpr(
                "key",
                f"{start_column} AS first",
                f"echo_end - {start_column} AS n_bytes",
                "'cut' AS fate",
            )
        ]
        if seed is not None:
            skewed_keys = SkewedKeys.by_hash(
                segments, col("bucket"), config.max_segments
            )
            non_skewed, skewed = skewed_keys.split(segments)
            counted = non_skewed.select(
                "key",
                *_SEGMENT_COLUMNS,
                count("*").over(Window.partitionBy("bucket")).alias("size"),
            )
            candidate_dfs.append(
                add_constant_columns(
                    counted.filter("size > 1").drop("size"), fate="sort", is_proxy=False
                )
            )
        if seed is None or skewed_keys:
            candidate_dfs.append(_deduplicate_skewed_buckets(skewed, config))
        return materialize(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs
            )
        )


def _deduplicate_skewed_buckets(skewed: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the :func:`_find_candidates` rows for skewed buckets.

    Identical segments are repeats in their entirety, and the first one represents them all (``is_proxy``).
    """
    segments = stage(skewed).select(
        struct("key", *_SEGMENT_COLUMNS).alias("segment"), "digest"
    )
    digest_groups = stage(
        segments.groupBy("digest").agg(
            count("*").alias("n_rows"), F.min("segment").alias("proxy")
        )
    )
    duplicates = join_totals(segments, digest_groups.filter("n_rows > 1"), "digest")
    duplicates = (
        duplicates.filter("segment > proxy") if config.spare_first else duplicates
    )
    representatives = digest_groups.select("proxy.*")
    bucket_sizes = (
        representatives.groupBy("bucket")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    action_expr = f"if(n_rows > {config.max_segments}, 'split', 'sort') AS fate"
    candidates = join_totals(representatives, bucket_sizes, "bucket").selectExpr(
        "key", *_SEGMENT_COLUMNS, action_expr
    )
    return add_constant_columns(
        candidates.union(duplicates.selectExpr("segment.*", "'cut'")), is_proxy=True
    )


def _with_required_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``wanted`` column listing the segments whose bytes are needed, or null if the text has no candidates."""
    required = collect_set(
        when(col("fate") != "cut", struct(*_SEGMENT_COLUMNS, "fate", "is_proxy"))
    )
    return texts.join(
        candidates.groupBy("key").agg(required.alias("wanted")).hint("merge"),
        "key",
        "left",
    )


def _find_repeat_spans(
    candidates: DataFrame, texts: DataFrame, config: _SearchConfig, level: int = 0
) -> DataFrame:
    """Return the possibly overlapping spans (``first``, ``end``) to remove for each ``key``.

    ``by_bytes`` flags the repeats that qualify by the byte threshold.
    """
    by_bytes = f"n_bytes >= {config.length.n_bytes} AND {config.full_depth or not config.length.n_words} AS by_bytes"
    known_spans = candidates.filter("fate = 'cut'").selectExpr(
        "key", "first", "first + n_bytes AS end", by_bytes
    )
    if config.seed(level) is None:
        return known_spans
    representatives = stage(_extract_segment_bytes(texts, "wanted.is_proxy").distinct())
    to_sort = _extract_segment_bytes(texts, "NOT wanted.is_proxy").union(
        representatives.filter("fate = 'sort'")
    )
    spans = known_spans.union(_match_within_buckets(to_sort, config))
    skewed = representatives.filter("fate = 'split'").select(
        struct("key", "first").alias("key"), "bytes", "n_starts"
    )

    def search_next_level(sub_config: _SearchConfig) -> DataFrame:
        sub_candidates = _find_candidates(skewed, sub_config, level + 1)
        sub_spans = _find_repeat_spans(
            sub_candidates,
            _with_required_segments(skewed, sub_candidates),
            sub_config,
            level + 1,
        )
        return sub_spans.selectExpr(
            "key.key", "key.first + first", "key.first + end", "by_bytes"
        )

    return (
        spans
        if skewed.isEmpty()
        else reduce(DataFrame.union, map(search_next_level, config.parts), spans)
    )


def _extract_segment_bytes(texts: DataFrame, condition: str) -> DataFrame:
    """Return the ``wanted`` segments that satisfy ``condition``, with their ``bytes``."""

    @arrow_udf("array<binary>")
    def slice_bytes(contents: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(
            (content.as_py() for content in contents),
            starts.to_pylist(),
            sizes.to_pylist(),
        )
        slices = [
            [text[start : start + size] for start, size in zip(*ranges)]
            for text, *ranges in rows
        ]
        return pa.array(slices, pa.list_(pa.binary()))

    filtered = texts.withColumn(
        "wanted", expr(f"filter(wanted, wanted -> {condition})")
    ).filter("size(wanted) > 0")
    extracted = filtered.select(
        "key",
        "wanted",
        slice_bytes("bytes", "wanted.first", "wanted.n_bytes").alias("bytes"),
    )
    return extracted.select("key", inline(arrays_zip("wanted", "bytes"))).select(
        "key", "wanted.*", "bytes"
    )


def _match_within_buckets(segments: DataFrame, config: _SearchConfig) -> DataFrame:
    """Repartition by bucket and run :func:`~blendrank.llm.matches.find_long_matches` on each bucket."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            bucket_sizes = np.diff(_bucket_starts(batch), append=len(batch))
            yield find_long_matches(
                batch, bucket_sizes, config.length, config.spare_first
            )

    sort_keys = ["bucket", "key", "first"]
    partitioned = repartition_for_fanout(
        segments.select("key", *_SEGMENT_COLUMNS, "bytes"), "bucket"
    )
    partitioned = (
        partitioned.dropDuplicates(sort_keys) if config.spare_first else partitioned
    )
    schema = f"key {dict(segments.dtypes)['key']}, first INT, end INT, by_bytes BOOLEAN"
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        match_partition, schema
    )


def _bucket_starts(segments: pa.RecordBatch) -> np.ndarray:
    buckets = segments["bucket"].to_numpy()
    return np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into batches of complete buckets, sized for efficient suffix sorting."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        bucket_starts = _bucket_starts(segments)
        for buckets in bounded_slices(
            np.diff(start_offsets(segments["n_bytes"].to_numpy())[bucket_starts]),
            _BYTES_PER_SORT,
        ):
            yield segments[bucket_starts[buckets.start] : bucket_starts[buckets.stop]]
        pending = [segments[bucket_starts[-1] :]]
    yield from pending


def _drop_partial_characters(piece: bytes) -> bytes:
    return piece.decode(errors="ignore").encode()


def _remove_spans(
    content: Column, spans_column: str, clean: Callable[[bytes], bytes]
) -> Column:
    """Remove a row's sorted spans from ``content``, apply ``clean`` to each remaining piece and concatenate them."""

    def strip_row(text: pa.Scalar, starts: list[int], ends: list[int]) -> bytes:
        data = text.as_py()
        return (
            b"".join(
                clean(data[start:stop])
                for start, stop in zip([0, *ends], [*starts, None])
            )
            if ends
            else data
        )

    @arrow_udf("binary")
    def strip_batch(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_row, contents, starts.to_pylist(), ends.to_pylist()), pa.binary()
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return strip_batch.asNondeterministic()(
        content, f"{spans_column}.first", f"{spans_column}.end"
    )
