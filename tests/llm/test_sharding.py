import random
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest

from blendrank.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_curve_index,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, append_extra_columns

COLUMNS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "size": pa.int64(),
    "shard": pa.string(),
}

# A third of the rows fall in one grid cell. The data also includes null, empty, duplicate and very large rows.
SKEWED_ROWS = [
    (number, f"s{number % 7}", number % 50, "stale") for number in range(664)
]
SKEWED_ROWS += [(number, "hot", 9, "stale") for number in range(664, 997)]
SKEWED_ROWS += [
    (None, None, None, None),
    (5, "", 0, None),
    (5, "", 0, None),
    (6, "x" * 100_000, 300, None),
]


def validate_and_group_shards(rows: list) -> dict[int, list]:
    """Group rows by shard, asserting that slots are consecutive and each shard is a contiguous Hilbert curve range."""
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(sorted_rows)
    )
    return shards


@pytest.mark.parametrize("axes, bits", [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid_df = table(
        spark,
        list(product(range(1 << bits), repeat=len(axes))),
        **dict.fromkeys(axes, pa.int32()),
    )
    cells_df = grid_df.selectExpr(*axes, f"array({', '.join(axes)}) AS cell")
    curve = sorted(
        with_curve_index(cells_df, list(axes), bits)
        .select("curve_index", "cell")
        .collect()
    )
    assert [index for index, _ in curve] == list(range(1 << bits * len(axes)))
    assert {
        sum(abs(a - b) for a, b in zip(previous.cell, current.cell))
        for previous, current in pairwise(curve)
    } == {1}


def test_shard_row_counts_differ_by_at_most_one(spark):
    sharded = assign_shards(
        table(spark, SKEWED_ROWS, **COLUMNS), ["source", "size"], 40
    ).collect()
    assert_rows_equal(
        [row[:-3] for row in sharded],
        append_extra_columns([row[:3] for row in SKEWED_ROWS]),
    )
    shards = validate_and_group_shards(sharded)
    assert sorted(shards) == list(range(40)) and set(map(len, shards.values())) == {
        25,
        26,
    }


def test_shard_weights_are_balanced(spark):
    shards = validate_and_group_shards(
        assign_shards(
            table(spark, SKEWED_ROWS, **COLUMNS), ["source"], 8, weight="size"
        ).collect()
    )
    weights = [sum(row.size or 1 for row in rows) for rows in shards.values()]
    assert len(weights) == 8 and all(
        abs(weight - sum(weights) / 8) < 300 for weight in weights
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(2)
    rows = [(doc_id, rng.random(), rng.random() ** 8) for doc_id in range(6_400)]
    sharded_df = assign_shards(
        table(spark, rows, doc_id=pa.int64(), x=pa.float64(), y=pa.float64()),
        ["x", "y"],
        64,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert len(bounds) == 64
    assert sum(shard.min_x <= 0.3 <= shard.max_x for shard in bounds) <= 16
    assert sum(shard.min_y <= 0.3**8 <= shard.max_y for shard in bounds) <= 16


def test_empty_input_and_invalid_settings(spark):
    empty_df = table(spark, [], **COLUMNS)
    assert assign_shards(empty_df, ["source"], 40).collect() == []
    with pytest.raises(ValueError, match="bits"):
        assign_shards(empty_df, ["size"] * 8, 40)
