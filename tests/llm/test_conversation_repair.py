"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blendrank.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from blendrank.llm.role_edits import RunSolver
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import table

ROLES = ("system", "user", "assistant", "tool")
FAULTS = ("", "truncated", "duplicate", "blank")

EDGE_CASE_TURNS = [
    (None, 0, "user", "Whose conversation is this?"),
    (901, None, None, None),
    (902, None, "assistant", "No number."),
    (902, -5, "", "No role.\t\r\n"),
    (902, 2**40, "agent", "Far away, naïve 東京 🙂\xa0"),
    *[(903, 1, "user", "Twice.")] * 2,
    (903, 1, "assistant", "A tie."),
    (904, 0, "user", "word " * 300_000),
    (905, 0, "User", "\x0b \x0c"),
]


def make_conversations_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def generate_turns(seed: int, n_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    endings = [".", "?", "! ", "", ".)"]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 1, None]),
            role,
            rng.choice([text] * 8 + [" ", "Again."]),
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
        for role, text in [
            (rng.choices(ROLES, [1, 5, 5, 1])[0], f"Turn {turn}{rng.choice(endings)}")
        ]
    ]


def test_reference_repair_matches_exhaustive_search():
    costs = {"K": 0, "R": 2, "I": 2, "D": 3}
    inserts = [[], [("I", "u")], [("I", "a")], [("I", "u"), ("I", "a")]]
    for roles in [*product("sua", repeat=2), "t", "s", "uua", "asu"]:
        choices = [
            [[("K", role)], [("R", "u")], [("R", "a")], [("D", "")]] for role in roles
        ]
        scripts = (
            sum(parts, [])
            for parts in product(
                *(x for choice in choices for x in (inserts, choice)), inserts
            )
        )
        valid_audits = (
            "".join(op for op, _ in script)
            for script in scripts
            if has_valid_role_order(script)
        )
        expected = min((sum(map(costs.get, audit)), audit) for audit in valid_audits)
        assert (
            brute_force.find_min_cost_repair([(role, ".", "") for role in roles])[:2]
            == expected
        )


def has_valid_role_order(edit_script: list[tuple[str, str]]) -> bool:
    return bool(
        re.fullmatch("(s?(ua)+)?", "".join(role_code for _, role_code in edit_script))
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 15), st.sampled_from([1, 1, 1, 2, 3, 4, 7, 16, 37])),
        max_size=8,
    )
)
def test_run_solver_matches_per_turn_reference(runs):
    symbols = [symbol for symbol, length in runs for _ in range(length)]
    cost, audit, _ = brute_force.find_min_cost_repair(
        [(ROLES[symbol // 4], "", FAULTS[symbol % 4]) for symbol in symbols]
    )
    assert RunSolver().cheapest(symbols)[:2] == (audit, cost)


def test_solver_cache_size_is_logarithmic_in_run_length():
    solver = RunSolver()
    edits, cost, _ = solver.cheapest([4 * ROLES.index("user")] * 1_000_000)
    assert (edits, cost) == ("KR" * 500_000, 1_000_000)
    assert (
        solver._power.cache_info().currsize <= 20
        and solver._unroll.cache_info().currsize < 200
    )


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hi!"),
        ("user", " "),
        ("user", "Why"),
        ("user", "Why"),
    ]
    rows = [
        (1, 2 * turn, *message)
        for turn, message in enumerate([*messages, ("tool", "Because.")])
    ]
    (result,) = repair_conversations(make_conversations_df(spark, rows)).collect()
    assert (
        result.gaps,
        result.blank,
        result.duplicate,
        result.truncated,
        result.illegal,
    ) == (5, 1, 1, 1, 4)
    assert (result.audit, result.cost) == ("KIKDKDR", 11)
    assert result.messages == [
        messages[0],
        ("user", ""),
        messages[1],
        messages[3],
        ("assistant", "Because."),
    ]


@pytest.mark.parametrize("max_part_bytes", [1 << 22, 250])
def test_repairs_match_brute_force_with_and_without_splitting(spark, max_part_bytes):
    rows = generate_turns(1, 120, 14) + EDGE_CASE_TURNS
    conv_ids = {row[0] for row in rows} | {999}
    repaired_df = repair_conversations(
        make_conversations_df(spark, rows), max_part_bytes
    )
    assert repaired_df.filter("is_split").isEmpty() == (max_part_bytes > 250)
    expected_df = make_conversations_df(spark, [*rows, (999, 0, "user", "Lost.")])
    assert_rows_equal(
        repair_report(repaired_df, expected_df),
        brute_force.build_repair_reports(rows, conv_ids),
    )


def test_skewed_conversation_is_repaired_in_small_parts(spark):
    turns = generate_turns(2, 200, 14)
    rows = [
        (7, 20 * conv_id + (turn or 0), role, f"{conv_id} {text}")
        for conv_id, turn, role, text in turns
    ]
    parts = (
        repair_conversations(make_conversations_df(spark, rows), max_part_bytes=4_000)
        .orderBy("part")
        .collect()
    )
    *_, audit, messages = brute_force.repair_conversation([row[1:] for row in rows])
    assert len(parts) > 20 and max(len(part.audit) for part in parts) < 100
    assert "".join(part.audit for part in parts) == audit
    assert tuple(message for part in parts for message in part.messages) == messages


def test_shuffles_text_once_and_handles_empty_input(spark, text_shuffles):
    assert (
        text_shuffles(
            repair_report(
                repair_conversations(make_conversations_df(spark, EDGE_CASE_TURNS[:3]))
            )
        )
        == 1
    )
    empty_df = make_conversations_df(spark, []).withColumn(
        "conv_id", col("conv_id").cast("string")
    )
    assert repair_report(repair_conversations(empty_df), empty_df).collect() == []


def test_repaired_turns_are_renumbered_across_parts_and_need_no_further_repair(spark):
    # Synthetic conversations: a long chat with gaps and duplicates, an unanswered greeting, and a single blank turn.
    chat = [
        (1, turn, ("user", "assistant")[turn % 2], f"Line {turn}.")
        for turn in range(40)
    ]
    rows = [(1, 3 * turn, role, text) for _, turn, role, text in chat + chat[::7]]
    rows += [(None, None, "user", "Hi."), (3, 0, "user", None)]
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    repaired_df = repair_conversations(turns_df, max_part_bytes=800)
    assert repaired_df.filter("is_split").count() > 2
    result_df = repaired_turns(repaired_df)
    assert_rows_equal(
        result_df, [*chat, (None, 0, "user", "Hi."), (None, 1, "assistant", "")]
    )
    assert_rows_equal(
        repair_conversations(result_df.filter("conv_id = 1")).select("gaps", "cost"),
        [(0, 0)],
    )
    assert repaired_turns(repair_conversations(turns_df.limit(0))).collect() == []
