"""Spark job that groups each conversation into bounded-size parts, repairs it as a whole, and renders it."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.chat.rendering import ChatTemplate
from starcast.llm.chat.repair import (
    START_STATE,
    RepairPlanner,
    TurnRules,
    find_min_cost_paths,
)
from starcast.llm.staging import broadcast_if_small, stage, stage_with_metrics
from starcast.operators.ranking import add_row_numbers

_COUNT_FIELDS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "trained_spans": _SPANS_TYPE,
        **dict.fromkeys(_COUNT_FIELDS, pa.int64()),
    }
)
_TRANSITION_FIELDS = {
    "entry": pa.string(),
    "role": pa.string(),
    "cost": pa.int64(),
    "first_opening": pa.int64(),
}
_TRANSITIONS_TYPE = pa.list_(pa.struct(_TRANSITION_FIELDS))
_BOUNDARY_FIELDS = {
    "entry": pa.string(),
    "exit": pa.string(),
    "stays_open": pa.bool_(),
    "is_last": pa.bool_(),
}
_BOUNDARIES_TYPE = pa.list_(
    pa.struct({"part": pa.int64(), "n_moved": pa.int64(), **_BOUNDARY_FIELDS})
)


class _PartTransition(NamedTuple):
    entry: str
    role: str
    cost: int
    first_opening: int | None


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into one valid, rendered ``text`` per conversation.

    Each output row also has the text's ``trained_spans``, ``n_turns``, the repair counts ``n_merged``,
    ``n_relabelled`` and ``n_inserted``, and the total repair ``cost``, which is minimal. No turn is dropped and no text
    is truncated. A conversation with more than ``part_turns`` turns is split across several rows. Concatenating their
    texts in ``part`` order gives the same result for any ``part_turns``. Rows end on a message boundary unless the
    message merges more than ``part_turns`` turns.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows count as separate
    turns, so they are merged. Null text is treated as empty, a null or unknown role is relabelled, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    planner = RepairPlanner(rules)
    turn = struct(
        isnull("turn").alias("lacks_number"),
        "turn",
        "role",
        make_valid_utf8("text").alias("text"),
    )
    turns = turns.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    long_chats, metrics = stage_with_metrics(
        turns.groupBy("chat").count().where(f"count > {part_turns}"), "long-chats"
    )
    long_chats = broadcast_if_small(long_chats, 2 * metrics["n"])

    short_chat_turns = turns.join(long_chats, "chat", "left_anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    single_part_boundary = (
        lit(START_STATE),
        lit(None).cast("string"),
        lit(False),
        lit(True),
    )
    parts = _collect_turns(short_chat_turns).withColumns(
        dict(zip(_BOUNDARY_FIELDS, single_part_boundary))
    )
    if metrics["n"]:
        long_chat_parts = _resolve_part_boundaries(
            turns.join(long_chats, "chat", "left_semi"), planner, part_turns
        )
        parts = parts.unionByName(long_chat_parts.drop("n_moved"))

    def render_part(part: dict) -> tuple:
        plans = planner.plans(part["roles"], part["entry"])
        exit_state = part["exit"] or planner.best_ending(plans)
        cost, steps = plans[exit_state]
        closing_roles = rules.closing(exit_state) if part["is_last"] else ()
        return (
            *template.render(
                part["texts"], steps, None if part["stays_open"] else closing_roles
            ),
            len(steps),
            sum(step.merged for step in steps),
            sum(step.relabelled for step in steps),
            sum(len(step.inserted) for step in steps) + len(closing_roles),
            cost + rules.insert_cost * len(closing_roles),
        )

    rendered = _apply_row_udf(
        render_part, _RENDERED_TYPE, struct("roles", "texts", *_BOUNDARY_FIELDS)
    )
    return parts.select("chat.conv_id", "part", rendered.alias("rendered")).select(
        "conv_id", "part", "rendered.*"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy("chat", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return grouped.selectExpr(
        "chat", "part", "turns.role AS roles", "turns.text AS texts"
    )


def _resolve_part_boundaries(
    turns: DataFrame, planner: RepairPlanner, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit state under the minimum-cost repair.

    The transition cost between each pair of states is computed per part, so only these small summaries are aggregated
    per conversation. Turns that complete a message from the previous part are then reassigned to that part.
    """
    numbered = add_row_numbers(turns, ["chat"], ["turn"], "nth")
    numbered = stage(
        numbered.withColumn("part", expr(f"(nth - 1) div {part_turns}")), "long-turns"
    )

    def compute_transitions(roles: list) -> list:
        return [
            _PartTransition(
                entry_state,
                exit_state,
                cost,
                next((i for i, step in enumerate(steps) if not step.merged), None),
            )
            for entry_state in planner.rules.followers
            for exit_state, (cost, steps) in planner.plans(roles, entry_state).items()
        ]

    def compute_boundaries(summaries: list) -> list:
        stages = [defaultdict(list) for _ in summaries]
        for summary in summaries:
            for transition in summary["crossings"]:
                stages[summary["part"]][transition["entry"]].append(
                    _PartTransition(**transition)
                )
        paths = find_min_cost_paths(START_STATE, stages)
        _, path = paths[planner.best_ending(paths)]
        # If no message starts in a part, its turns are not reassigned, unless it is the last part.
        n_moved = [transition.first_opening for transition in path]
        last_part = len(path) - 1 - (n_moved[-1] is None)
        n_moved[last_part + 1 :] = [part_turns]
        return [
            (
                part,
                n_moved[part] or 0,
                entry_state,
                exit_state,
                part < last_part and n_moved[part + 1] is None,
                part == last_part,
            )
            for part, (entry_state, exit_state, *_) in enumerate(path)
        ]

    roles = _collect_turns(
        numbered.withColumn("turn", expr("struct(nth, turn.role, '' AS text)"))
    )
    summaries = roles.select(
        "chat",
        "part",
        _apply_row_udf(compute_transitions, _TRANSITIONS_TYPE, col("roles")).alias(
            "crossings"
        ),
    )
    summaries = summaries.groupBy("chat").agg(
        collect_list(struct("part", "crossings")).alias("reports")
    )
    boundaries = stage(
        summaries.select(
            "chat",
            inline(
                _apply_row_udf(compute_boundaries, _BOUNDARIES_TYPE, col("reports"))
            ),
        ),
        "part-ends",
    )
    adjusted_part = expr(f"part - int((nth - 1) % {part_turns} < n_moved)")
    return _collect_turns(
        numbered.join(boundaries, ["chat", "part"]).withColumn("part", adjusted_part)
    ).join(boundaries, ["chat", "part"])


def _apply_row_udf(func: Callable, return_type: pa.DataType, column: Column) -> Column:
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield pa.array(
                    list(map(func, batch[start : start + 256].to_pylist())), return_type
                )

    return arrow_udf(compute_batches, from_arrow_type(return_type))(column)
