"""Detect benchmark passages in training text using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by a fixed mask that skips some positions. The masks are chosen so that at
least one avoids every substitution in a window, wherever they occur (Kucherov, Noé and Roytberg, "Multiseed Lossless
Filtration", 2005). The corpus and benchmark are joined on their seeds, and each hit is verified by comparing the
surrounding words, so no overlap is missed and none is reported on a seed match alone.

Only built-in Spark functions are used. The corpus is filtered map-side, so only hits are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from blendrank.llm.frames import document_key, merge_intervals, stage, workspace
from blendrank.operators.joins import salted_join

# Maximum number of 8-byte seeds per broadcast. A larger benchmark is probed in several passes.
MAX_BROADCAST_SEEDS = 4_000_000

# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = f"[{_LETTER}&&[\\x00-\\u0DFF[^{_UNSPACED}]]]+|[{_LETTER}]"


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration: an overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. The ones in a mask
    select the words to hash. Masks that could miss an overlap are rejected.
    """

    masks: tuple[str, ...] = ("1101111", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not self.masks or any(
            mask.strip("01") or mask[:1] + mask[-1:] != "11" for mask in self.masks
        ):
            raise ValueError(
                "a mask is a string of ones and zeros that starts and ends with a one"
            )
        if self.window > 32:
            raise ValueError("a window has at most 32 words")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"the masks can miss {self.substitutions} substitutions in {self.window} words"
            )

    @property
    def margin(self) -> int:
        """The maximum offset, in words, of a seed from the start of its window."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the most substitutions in ``length`` words that always leave a seed intact, or -1 if no mask fits."""
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted_bits in map(
                sum, combinations([1 << pos for pos in range(length)], count)
            ):
                if all(seed & substituted_bits for seed in shifted_masks):
                    return count - 1
        return self.substitutions


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each maximal span of a document's words that overlaps a benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based) and ``n_words``. An item shorter than
    the window must match in full, within the :meth:`SpacedSeeds.tolerance` for its length. An item shorter than every
    mask must match exactly. Even a single word can match, so exclude items too generic to indicate contamination.
    Null or empty text on either side matches nothing. Texts are not truncated, and spans from duplicate rows are
    reported once. Null ids are preserved, other columns are ignored, and the result is empty if either input is empty.
    """
    with workspace() as stage_result:
        spans = stage_result(
            merge_intervals(
                _find_matching_windows(docs, benchmark, seeds, every_item=True),
                "key",
                "item_id",
            )
        )
    return spans.selectExpr(
        "key.doc_id", "item_id", "first AS first_word", "end - first AS n_words"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Summarize :func:`find_overlaps` for every row of ``docs``, including duplicates.

    The output columns are ``doc_id``, ``contaminated``, ``first_item_id`` (the smallest overlapping item id), and
    ``n_passages`` and ``n_overlap_words``, which count the passages and words covered by any overlap.
    """
    with workspace() as stage_result:
        windows = stage(_find_matching_windows(docs, benchmark, seeds))
        aggs = F.count("*").alias("n_passages"), expr(
            "sum(end - first) AS n_overlap_words"
        )
        first_items = windows.groupBy("key").agg(
            F.min("item_id").alias("first_item_id")
        )
        stats = stage_result(
            first_items.join(
                merge_intervals(windows, "key").groupBy("key").agg(*aggs), "key"
            )
        )
    return (
        docs.select(document_key(docs).alias("key"))
        .join(stats, "key", "left")
        .fillna(0, ["n_passages", "n_overlap_words"])
        .selectExpr(
            "key.doc_id",
            "n_passages > 0 AS contaminated",
            "first_item_id",
            "n_passages",
            "n_overlap_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents for which :func:`find_overlaps` finds a match, preserving all columns."""
    with workspace() as stage_result:
        contaminated = stage_result(
            _find_matching_windows(docs, benchmark, seeds).select("key").distinct()
        )
    return docs.join(contaminated, document_key(docs) == contaminated["key"], "anti")


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, every_item: bool = False
) -> DataFrame:
    """Return the verified windows as rows of ``key``, ``item_id``, ``first`` and ``end``.

    Unless ``every_item`` is set, text shared by several items, such as a template, is deduplicated and compared only
    once, under the smallest item id.
    """
    items = _hash_words(benchmark.select(col("item_id").alias("key"), "text"))
    lengths = (
        items.selectExpr("size(words) AS n")
        .filter(f"n > 0 AND n < {min(map(len, seeds.masks))}")
        .distinct()
    )
    short_lengths = sorted(row.n for row in lengths.collect())
    items = _explode_seeds(items, seeds, short_lengths, only_whole=True).selectExpr(
        "key AS item_id",
        "seed",
        "around AS other",
        f"least(n_words, {seeds.window}) AS length",
    )
    if not every_item:
        items = items.groupBy("seed", "other", "length").agg(
            F.min("item_id").alias("item_id")
        )
    items = stage(items)
    item_seeds = stage(items.select("seed").distinct())
    n_passes = item_seeds.count() // MAX_BROADCAST_SEEDS + 1
    doc_seeds = _explode_seeds(
        _hash_words(docs.select(document_key(docs).alias("key"), "text")),
        seeds,
        short_lengths,
    ).drop("n_words")
    hits = [
        stage(
            doc_seeds.join(
                broadcast(item_seeds.filter(f"pmod(seed, {n_passes}) = {pass_idx}")),
                "seed",
                "semi",
            )
        )
        for pass_idx in range(n_passes)
    ]
    return _verify_hits(reduce(DataFrame.union, hits), items, seeds)


def _hash_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return texts.select(
        "key", transform(words, lambda word: xxhash64(word)).alias("words")
    )


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    short_lengths: Sequence[int],
    only_whole: bool = False,
) -> DataFrame:
    """Emit a row per word position (``at``) and mask that fits, with its ``seed`` and context hashes (``around``).

    Each of ``short_lengths`` adds a contiguous mask, which must cover the entire text if ``only_whole`` is set. Spark's
    generated code builds ``around`` only for rows that pass the next join.
    """

    def build_seed_expr(mask_idx: int, mask: str) -> str:
        masked_words = ", ".join(
            f"words[at + {pos}]" for pos, bit in enumerate(mask) if bit == "1"
        )
        length_check = (
            f"AND size(words) = {len(mask)}"
            if only_whole and len(mask) in short_lengths
            else ""
        )
        return f"if(at + {len(mask)} <= size(words) {length_check}, xxhash64({mask_idx}, {masked_words}), NULL)"

    positions = texts.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at"
    )
    seed_exprs = ", ".join(
        starmap(
            build_seed_expr,
            enumerate([*seeds.masks, *("1" * length for length in short_lengths)]),
        )
    )
    context_exprs = ", ".join(
        f"get(words, at + {shift})" for shift in range(-seeds.margin, seeds.window)
    )
    with_seeds = positions.selectExpr(
        "*", f"explode(array({seed_exprs})) AS seed"
    ).filter("seed IS NOT NULL")
    return with_seeds.selectExpr(
        "key",
        "at",
        "seed",
        f"array({context_exprs}) AS around",
        "size(words) AS n_words",
    )


def _verify_hits(hits: DataFrame, items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the windows around each hit that fit in both document and item and meet the substitution tolerance."""
    tolerances = ", ".join(
        str(max(seeds.tolerance(length), 0)) for length in range(seeds.window + 1)
    )

    def to_bitmask(condition: str) -> str:
        positions = range(seeds.margin + seeds.window)
        return " | ".join(
            f"if((around[{pos}] = other[{pos}]) {condition}, {1 << pos}L, 0L)"
            for pos in positions
        )

    compared = salted_join(hits, items, ["seed"], spread_by=["key", "at"]).selectExpr(
        "key",
        "item_id",
        "at",
        "length",
        f"{to_bitmask('IS FALSE')} AS differing",
        f"{to_bitmask('IS NULL')} AS outside",
    )
    window_mask = "shiftleft(shiftleft(1L, length) - 1, shift)"
    is_overlap = f"outside & {window_mask} = 0 AND bit_count(differing & {window_mask}) <= array({tolerances})[length]"
    overlaps = compared.selectExpr(
        "*", f"explode(sequence(0, {seeds.margin})) AS shift"
    ).filter(is_overlap)
    start_expr = f"at - {seeds.margin} + shift"
    return overlaps.selectExpr(
        "key", "item_id", f"{start_expr} AS first", f"{start_expr} + length AS end"
    ).distinct()
