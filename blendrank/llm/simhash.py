"""Near-duplicate detection with SimHash (Charikar, 2002), using anchor-point covering to find similar pairs.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact duplicates add no
search cost, and no step collects all documents of a group in one place.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnull, row_number, struct
from xxhash import xxh64_intdigest

from blendrank.llm.anchor_points import link_close_fingerprints
from blendrank.llm.frames import document_key, stage, utf8, with_group_totals, workspace
from blendrank.operators.components import connected_components
from blendrank.operators.joins import salted_join
from blendrank.operators.partitions import estimate_max_group_size

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASHES_PER_STEP = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned 64-bit SimHash: a bitwise majority vote over XXH64 shingle hashes, with ties giving 0.

    The text is ASCII-lowercased and split into words on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words (or all of them, if there are fewer) joined by spaces, and votes once per occurrence. A text with no words has
    fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes: Iterator[int] = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_STEP), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0, bitorder="little"), "little")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` as a signed long, and ``component_id``, its group's minimum id.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. Texts are processed in full, and duplicate
    rows are preserved. ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "leader.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the :func:`near_duplicate_groups`, with all its columns."""
    groups = _assign_groups(docs, shingle_words, max_distance)
    rows = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    if estimate_max_group_size(groups, ["key"]) > 1:
        rows = rows.withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
        ).filter("copy = 1")
    return rows.join(
        groups.filter("key != leader.key").hint("merge"), "key", "anti"
    ).select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return one staged row per document: its ``key``, ``fingerprint`` and group representative (``leader.key``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.uint64()
        ).view(pa.int64())

    with workspace() as materialize:
        fingerprints = stage(
            docs.select(
                document_key(docs).alias("key"),
                compute_fingerprints(utf8("text")).alias("fingerprint"),
            )
        )
        edges = stage(
            link_close_fingerprints(
                stage(fingerprints.select("fingerprint").distinct()), max_distance
            )
        )
        joined = salted_join(
            fingerprints,
            connected_components(edges),
            {"fingerprint": "node"},
            ["key"],
            "left",
        )
        members = stage(
            joined.withColumn("component", coalesce("component", "fingerprint"))
        )
        ranked = members.withColumn(
            "rank", struct(isnull("key.doc_id").alias("lacks_id"), "key")
        )
        with_leaders = with_group_totals(
            ranked, "component", "key", leader=(F.min, "rank")
        )
        return materialize(with_leaders.select("key", "fingerprint", "leader"))
