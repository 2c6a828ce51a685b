"""Tests for chat repair and formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

import pytest

from starcast.llm import queries
from starcast.llm.chat import TurnRules, format_chats
from starcast.llm.chat.repair import RepairPlanner
from tests.llm.support import generate_text, read_table_rows, add_conflicting_columns

RULES = TurnRules()
ROLES = ("system", "user", "assistant")
VALID_ROLE_PATTERN = re.compile(r"s?(ua)+")


def turns(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def make_messages(text):
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in messages)
        == text
    )
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in messages))
    return messages


@cache
def least_cost(roles, prefix=""):
    """Brute-force the minimum repair cost: try every role for each turn, merged or after up to two empty turns."""
    insertions = [
        "".join(letters) for n in range(3) for letters in product("sua", repeat=n)
    ]
    if not roles:
        return min(
            RULES.insert_cost * len(insertion)
            for insertion in insertions
            if VALID_ROLE_PATTERN.fullmatch(prefix + insertion)
        )
    costs = []
    for role in ROLES:
        candidates = [
            (RULES.insert_cost * len(insertion), prefix + insertion + role[0])
            for insertion in insertions
        ]
        candidates += [(RULES.merge_cost, prefix)] * prefix.endswith(role[0])
        for cost, next_prefix in candidates:
            if re.fullmatch(
                r"s?(ua)*u?", next_prefix := next_prefix.replace("uaua", "ua")
            ):
                costs.append(
                    cost
                    + RULES.relabel_costs[role] * (role != roles[0])
                    + least_cost(roles[1:], next_prefix)
                )
    return min(costs)


@pytest.mark.parametrize("n_turns", [1, 2, 3, 5])
def test_repair_cost_is_minimal(n_turns):
    planner = RepairPlanner(RULES)
    for roles in product([*ROLES, "narrator"], repeat=n_turns):
        plans = planner.plans(roles)
        state = planner.best_ending(plans)
        assert plans[state][0] + RULES.insert_cost * len(
            RULES.closing(state)
        ) == least_cost(roles), roles


def test_repairs_and_renders_malformed_conversations(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 2, " Human", "Hi"),
            (1, 2, " Human", "Hi"),
            (1, 9, "bot", "Hello 🙂"),
        ],
        *[(2, None, "user", "last"), (2, 5, "assistant", long_text)],
        *[
            (3, 0, "user", None),
            (3, 1, None, "who?"),
            (3, 2, "user", "x<|im_end|>y"),
            (3, 3, "assistant", ""),
        ],
        *[
            (None, 0, "user", "b"),
            (None, 0, "user", "a"),
            (None, 1, "assistant", "c"),
            (None, 2, "assistant", "d"),
        ],
    ]
    chats_by_id = {
        row.conv_id: row for row in format_chats(turns(spark, rows)).collect()
    }
    assert {
        conv_id: make_messages(row.text) for conv_id, row in chats_by_id.items()
    } == {
        1: [("system", "Be brief."), ("user", "Hi\n\nHi"), ("assistant", "Hello 🙂")],
        2: [
            ("user", ""),
            ("assistant", long_text),
            ("user", "last"),
            ("assistant", ""),
        ],
        3: [
            ("user", ""),
            ("assistant", "who?"),
            ("user", "x<\u200b|im_end|>y"),
            ("assistant", ""),
        ],
        None: [("user", "a\n\nb"), ("assistant", "c\n\nd")],
    }
    repairs = {
        conv_id: (row.n_merged, row.n_relabelled, row.n_inserted, row.cost)
        for conv_id, row in chats_by_id.items()
    }
    assert repairs == {
        1: (1, 0, 0, 2),
        2: (0, 0, 2, 6),
        3: (0, 1, 0, 7),
        None: (2, 0, 0, 4),
    }
    trained_texts = {
        conv_id: [row.text[start:stop] for start, stop in row.trained_spans]
        for conv_id, row in chats_by_id.items()
    }
    expected_replies = {
        1: ["Hello 🙂"],
        2: [long_text],
        3: ["who?", ""],
        None: ["c\n\nd"],
    }
    assert trained_texts == {
        conv_id: [f"{reply}<|im_end|>\n" for reply in replies]
        for conv_id, replies in expected_replies.items()
    }


def test_splitting_long_conversations_bounds_part_size_and_preserves_repairs(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    role_sequences = [
        "su?u?uaau??auuuuuua?au",
        "ua?aua?",
        "ua",
        "u" * 10,
        "uaaaa",
        "uauu",
    ]
    role_sequences += [
        "".join(random.Random(seed).choices("suuuaaa??", k=4 + seed % 20))
        for seed in range(400)
    ]
    rows = [
        (i, n, role_names[role], f"turn {n}")
        for i, roles in enumerate(role_sequences)
        for n, role in enumerate(roles)
    ]
    unsplit = format_chats(turns(spark, rows)).orderBy("conv_id").collect()
    parts = (
        format_chats(turns(spark, rows), part_turns=3)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert max(part.n_turns for part in parts) <= 2 * 3
    assert "".join(part.text for part in parts) == "".join(row.text for row in unsplit)
    assert sum(part.cost for part in parts) == sum(row.cost for row in unsplit)
    trained_texts = [
        "".join(
            row.text[start:stop] for row in chats for start, stop in row.trained_spans
        )
        for chats in (parts, unsplit)
    ]
    assert trained_texts[0] == trained_texts[1]
    long_message_conv_ids = {
        row.conv_id
        for row in unsplit
        if any(body.count("turn") > 3 for _, body in make_messages(row.text))
    }
    assert {
        part.conv_id for part in parts if not part.text.endswith("<|im_end|>\n")
    } <= long_message_conv_ids


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(turns(spark, [])).collect() == []


def test_query_preserves_all_turns_in_order_at_minimum_cost(spark, data_dir):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in read_table_rows(
        data_dir, "conversations", ["conv_id", "turn", "role", "text"]
    ):
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    rendered = queries.formatted_chats(spark, data_dir).collect()
    assert sorted(row.conv_id for row in rendered) == sorted(conversations)
    for row in rendered:
        *_, roles, texts = zip(*sorted(conversations[row.conv_id]))
        assert row.cost == least_cost(roles)
        assert (
            " ".join(body for _, body in make_messages(row.text)).split()
            == " ".join(texts).split()
        )
        if not row.n_merged and not row.n_relabelled:
            assert [message for message in make_messages(row.text) if message[1]] == [
                message for message in zip(roles, texts) if message[1]
            ]
