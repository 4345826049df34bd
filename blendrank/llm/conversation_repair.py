"""Repair chat transcripts into an optional system turn followed by user/assistant turn pairs.

Spark sorts the turns, detects their faults and applies the edits. Python receives only one small integer per turn,
from which :mod:`blendrank.llm.role_edits` chooses the edits.

A conversation that is too large for one task is split into parts, and each part is reduced to its min-plus transition
matrix. A backward pass over the matrices computes the cost-to-go after each part, and a forward pass finds each part's
start state. The parts are then repaired in parallel, with the same edits as a single pass over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from blendrank.llm.frames import (
    stage,
    with_group_totals,
    with_running_totals,
    workspace,
)
from blendrank.llm.role_edits import (
    TERMINAL_COSTS,
    FAULTS,
    ROLE_INITIALS,
    STATES,
    RunSolver,
    fault_of,
    initial_of,
    propagate_cost_to_go,
    apply_edits,
)
from blendrank.operators.joins import merge_join
from blendrank.operators.partitions import SkewedKeys

MAX_PART_BYTES = 1 << 20
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Estimated size of a turn, excluding its role and text.
_TURN_OVERHEAD_BYTES = 64

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PLAN_SCHEMA = (
    "blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING, "
    "steps ARRAY<STRUCT<place: INT, role: STRING>>"
)


def repair_conversations(
    turns: DataFrame, max_part_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Build each conversation's repaired ``messages`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are sorted by ``turn`` (nulls first), then role and text. A turn's fault is the first that applies: ``blank``
    if it has only ASCII whitespace, ``duplicate`` if an earlier turn has the same role and text, or ``truncated`` if it
    does not end in one of ``.!?``. Keeping a turn costs 0, changing its role 2, inserting an empty turn 2 and deleting
    a turn 3. Blank and duplicate turns are always deleted, and retaining a truncated turn costs 1 extra. The
    minimum-cost repair is applied, with ties broken by the ASCII order of ``audit``, which lists each edit's initial.
    The other columns hold the ``cost`` and the counts of each fault, of ``gaps`` in the turn numbers and of ``illegal``
    transitions between adjacent roles.

    A conversation larger than ``max_part_bytes`` is flagged ``is_split`` and returned as several rows. To combine them,
    sum their counts and concatenate their audits and messages in ``part`` order. Any other conversation is one row.
    A null role or text is treated as empty, and roles are identified by their initials. Texts are never truncated, a
    repeated row counts as a duplicate, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long"), *filled_cols)
    skewed_keys = SkewedKeys.among(turns, ["conv_id"], max_part_bytes, _turn_size())
    regular, oversized = skewed_keys.split(turns)
    repaired = _repair_parts(_group_conversations(regular), is_split=False)
    return (
        repaired.union(
            _repair_parts(
                _split_conversations(oversized, max_part_bytes), is_split=True
            )
        )
        if skewed_keys
        else repaired
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the messages of :func:`repair_conversations` into rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are numbered consecutively from 0, and a conversation with no remaining turns produces no rows. Offsets in a
    split conversation are computed from part lengths alone, so its texts are never gathered in a single task.
    """
    split = repaired.where("is_split")
    window = Window.partitionBy("conv_id").orderBy("part")
    lengths = split.select("conv_id", "part", size("messages").alias("length"))
    offsets = lengths.select(
        "conv_id",
        "part",
        (F.sum("length").over(window) - F.col("length")).alias("start"),
    )
    unsplit = repaired.where("NOT is_split").withColumn("start", lit(0))
    parts = unsplit.unionByName(merge_join(split, offsets, ["conv_id", "part"]))
    messages = parts.select(
        "conv_id", "start", posexplode("messages").alias("place", "message")
    )
    return messages.selectExpr("conv_id", "start + place AS turn", "message.*")


def repair_report(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize :func:`repair_conversations` as one row per conversation, with ``repaired_sha256`` instead of messages.

    The digest covers the messages as newline-separated ``role:text``. It must be computed sequentially, so the parts of
    a split conversation are streamed through a single task. Each ``conv_id`` in ``expected`` that has no turns gets
    zero counts, an empty audit and the digest of the empty string.
    """
    lines = expr(
        "transform(messages, message -> concat(message.role, ':', message.text))"
    )
    parts = repaired.withColumn("transcript", array_join(lines, "\n"))
    report = parts.where("NOT is_split").select(
        "conv_id", *COUNTS, "audit", sha2("transcript", 256)
    )
    report = report.toDF("conv_id", *COUNTS, "audit", "repaired_sha256")
    if not repaired.where("is_split").isEmpty():
        report = report.union(
            _merge_parts(parts.where("is_split"), report.schema.toNullable())
        )
    if expected is None:
        return report
    expected_ids = expected.select("conv_id").distinct()
    defaults = dict.fromkeys(COUNTS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return merge_join(expected_ids, report, ["conv_id"], "left").fillna(defaults)


def _turn_size() -> Column:
    return (
        octet_length("role").cast("long") + octet_length("text") + _TURN_OVERHEAD_BYTES
    )


def _collect_turns() -> Column:
    """Aggregate a group into a sorted ``turns`` array, where each turn's ``symbol`` encodes its role and fault."""
    fault = (
        when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), FAULTS.index("blank"))
        .when(F.col("is_repeat"), FAULTS.index("duplicate"))
        .when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), FAULTS.index("sound"))
        .otherwise(FAULTS.index("truncated"))
    )
    role_codes = (
        when(F.col("role").startswith(initial), code)
        for code, initial in enumerate(ROLE_INITIALS)
    )
    symbol = (
        (len(FAULTS) * coalesce(*role_codes, lit(len(ROLE_INITIALS))) + fault)
        .cast("byte")
        .alias("symbol")
    )
    return sort_array(
        collect_list(struct("turn", "role", "text", "is_repeat", symbol))
    ).alias("turns")


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Group each conversation into a single part, using one shuffle."""
    row_num = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    parts = (
        turns.repartition("conv_id")
        .withColumn("is_repeat", row_num > 1)
        .groupBy("conv_id")
        .agg(_collect_turns())
    )
    nulls = (
        "CAST(NULL AS STRUCT<turn: BIGINT, symbol: TINYINT>) AS previous",
        "CAST(NULL AS ARRAY<DOUBLE>) AS outlook",
    )
    return parts.selectExpr("*", "0L AS part", f"{STATES[0]} AS state", *nulls)


def _split_conversations(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Split conversations into parts, each with its ``previous`` turn, start ``state`` and cost-to-go (``outlook``)."""
    with workspace() as stage_result:
        content_hash = unhex(sha2(to_json(struct("conv_id", "role", "text")), 256))
        position = struct("turn", monotonically_increasing_id().alias("row_no"))
        staged = stage(
            turns.withColumns(
                {"content": content_hash, "place": position, "weight": _turn_size()}
            )
        )
        with_first_seen = with_group_totals(
            staged, "content", "place", first=(F.min, "place")
        )
        flagged = with_first_seen.withColumn(
            "is_repeat", F.col("place") > F.col("first")
        ).drop("content", "first")
        ordered, _ = with_running_totals(
            flagged, ["conv_id", "turn", "role", "text", "place"], before="weight"
        )
        parts = stage(
            ordered.groupBy(
                "conv_id", expr(f"before DIV {max_part_bytes} AS part")
            ).agg(_collect_turns())
        )
        return stage_result(merge_join(parts, _links(parts), ["conv_id", "part"]))


def _links(parts: DataFrame) -> DataFrame:
    """Compute each part's boundary conditions. The task for a conversation receives only a few numbers per part."""
    costs_type = pa.list_(pa.float64())

    @arrow_udf("array<array<double>>")
    def compute_transition(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(RunSolver().transition, symbols.to_pylist()), pa.list_(costs_type)
        )

    @arrow_udf("array<int>")
    def compute_exit_states(symbols: pa.Array, costs_to_go: pa.Array) -> pa.Array:
        solve = RunSolver().cheapest
        rows = zip(symbols.to_pylist(), costs_to_go.to_pylist())
        exit_states = [
            [solve(part, state, costs and tuple(costs)).state for state in STATES]
            for part, costs in rows
        ]
        return pa.array(exit_states, pa.list_(pa.int32()))

    def backward_pass(group: pa.Table) -> pa.Table:
        group = group.sort_by([("part", "descending")])
        matrices = group["transition"].to_pylist()[:-1]
        _, *costs = accumulate(
            matrices,
            lambda acc, matrix: propagate_cost_to_go(matrix, acc),
            initial=TERMINAL_COSTS,
        )
        return group.select(keys).append_column(
            "outlook", pa.array([None, *costs], costs_type)
        )

    def forward_pass(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        states = accumulate(
            group["exits"].to_pylist()[:-1],
            lambda state, exits: exits[state],
            initial=STATES[0],
        )
        return group.select([*keys, "outlook"]).append_column(
            "state", pa.array(states, pa.int32())
        )

    keys = ["conv_id", "part"]
    schema = (
        f"conv_id {dict(parts.dtypes)['conv_id']}, part BIGINT, outlook ARRAY<DOUBLE>"
    )
    last_turn = "named_struct('turn', element_at(turns.turn, -1), 'symbol', element_at(turns.symbol, -1)) AS last"
    summaries = parts.selectExpr(*keys, "turns.symbol AS symbols", last_turn)
    transitions = summaries.select(
        *keys, compute_transition("symbols").alias("transition")
    )
    with_costs = merge_join(
        summaries,
        transitions.groupBy("conv_id").applyInArrow(backward_pass, schema),
        keys,
    )
    exits = with_costs.select(
        *keys, "outlook", compute_exit_states("symbols", "outlook").alias("exits")
    )
    linked = merge_join(
        summaries,
        exits.groupBy("conv_id").applyInArrow(forward_pass, f"{schema}, state INT"),
        keys,
    )
    previous_turn = lag("last").over(Window.partitionBy("conv_id").orderBy("part"))
    return linked.select(*keys, "state", "outlook", previous_turn.alias("previous"))


def _repair_parts(parts: DataFrame, is_split: bool) -> DataFrame:
    plan_type = to_arrow_type(StructType.fromDDL(_PLAN_SCHEMA))

    @arrow_udf(_PLAN_SCHEMA)
    def build_plans(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        solver = RunSolver()
        for cols in batches:
            yield pa.array(
                [
                    _plan_repair(solver, *row)
                    for row in zip(*(col.to_pylist() for col in cols))
                ],
                plan_type,
            )

    planned = parts.withColumns(
        {
            "plan": build_plans("turns.symbol", "previous.symbol", "state", "outlook"),
            "numbers": expr(
                "array_compact(array_union(turns.turn, array(previous.turn)))"
            ),
        }
    )
    source_turn = "get(turns, step.place)"
    message_fields = f"coalesce(step.role, {source_turn}.role) AS role, coalesce({source_turn}.text, '') AS text"
    return planned.selectExpr(
        "conv_id",
        "part",
        f"{is_split} AS is_split",
        "if(size(numbers) = 0, 0, try_subtract(array_max(numbers) - (size(numbers) - 1), array_min(numbers))) AS gaps",
        *(f"plan.{name}" for name in (*COUNTS[1:], "audit")),
        f"transform(plan.steps, step -> struct({message_fields})) AS messages",
    )


def _plan_repair(
    solver: RunSolver,
    symbols: list[int],
    previous: int | None,
    state: int,
    cost_to_go: list | None,
) -> tuple:
    edits, cost, _ = solver.cheapest(symbols, state, cost_to_go and tuple(cost_to_go))
    faults = Counter(map(fault_of, symbols))
    initials = map(initial_of, symbols if previous is None else [previous, *symbols])
    n_illegal = sum(
        prev + curr not in _VALID_ROLE_TRANSITIONS for prev, curr in pairwise(initials)
    )
    steps = list(apply_edits(edits, symbols, state))
    return (
        faults["blank"],
        faults["duplicate"],
        faults["truncated"],
        n_illegal,
        cost,
        edits,
        steps,
    )


def _merge_parts(parts: DataFrame, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, sorted_parts in groupby(rows, itemgetter("conv_id")):
            counts = Counter()
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for part in sorted_parts:
                counts.update({name: part[name] or 0 for name in COUNTS})
                audits.append(part["audit"])
                if part["transcript"]:
                    digest.update(separator + part["transcript"])
                    separator = b"\n"
            merged = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([merged], arrow_schema)

    projected = parts.select(
        "conv_id", "part", *COUNTS, "audit", F.col("transcript").cast("binary")
    )
    return (
        projected.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_partition, schema)
    )
