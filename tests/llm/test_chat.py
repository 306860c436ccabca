"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import math
import random
import re
from itertools import groupby, product

from reelwise.llm.chat import format_chats
from reelwise.llm.role_repair import (
    ROLE_TRANSITIONS,
    START_STATE,
    RepairCosts,
    TurnAutomaton,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]


def is_valid_role_sequence(roles):
    return all(role in ROLE_TRANSITIONS[prev] for prev, role in zip(roles, roles[1:]))


def brute_force_min_cost(original, costs):
    def transition_cost(prev, role):
        paths = (path for size in range(4) for path in product(ROLES, repeat=size))
        n_inserts = next(
            (
                len(path)
                for path in paths
                if is_valid_role_sequence([prev, *path, role])
            ),
            math.inf,
        )
        return min(n_inserts * costs.insert, costs.merge if prev == role else math.inf)

    pair_costs = {
        (prev, role): transition_cost(prev, role)
        for prev in ROLE_TRANSITIONS
        for role in ROLES
    }
    return min(
        sum(
            costs.relabel * (old != new) if old else costs.label
            for old, new in zip(original, roles)
        )
        + sum(pair_costs[pair] for pair in zip((START_STATE, *roles), roles))
        + (roles[-1] != "assistant")
        * (pair_costs[roles[-1], "assistant"] + costs.insert)
        for roles in product(ROLES, repeat=len(original))
    )


def make_turn_rows(chats):
    return [
        (n, t, role, f"t{t}.")
        for n, chat in enumerate(chats)
        for t, role in enumerate(chat)
    ]


def assert_valid_and_complete(text, n_turns):
    parsed = re.findall(r"<\|im_start\|>(\w+)\n([^<]*)<\|im_end\|>\n", text)
    assert (
        "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in parsed)
        == text
    )
    roles = [role for role, _ in parsed]
    assert is_valid_role_sequence([START_STATE, *roles]) and roles[-1] == "assistant"
    assert re.findall(r"t(\d+)\.", text) == [str(i) for i in range(n_turns)]


def test_short_conversations_get_min_cost_valid_repair(spark):
    chats = [
        chat for size in (1, 2, 3, 4) for chat in product([*ROLES, None], repeat=size)
    ]
    for costs in (RepairCosts(), RepairCosts(merge=7, insert=2, relabel=3, label=0)):
        result = format_chats(
            make_df(spark, make_turn_rows(chats), TURN_SCHEMA),
            TurnAutomaton(costs=costs),
        )
        for chat, row in zip(chats, sorted(result.collect()), strict=True):
            assert row.cost == brute_force_min_cost(chat, costs), chat
            assert_valid_and_complete(row.text, len(chat))


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(1)
    chats = [rng.choices([*ROLES, None], k=size) for size in (3, 7, 8, 14, 50, 600)]
    turns = make_df(
        spark,
        [(n or None, *rest) for n, *rest in make_turn_rows(chats[::-1])],
        TURN_SCHEMA,
    )
    unsplit = {row.conv_id: row for row in format_chats(turns).collect()}
    parts = format_chats(turns, part_turns=7).orderBy("conv_id", "part").collect()
    assert max(part.n_turns for part in parts) == 7
    for conv_id, conv_parts in groupby(parts, key=lambda part: part.conv_id):
        conv_parts, expected = list(conv_parts), unsplit.pop(conv_id)
        assert sum(part.cost for part in conv_parts) == expected.cost
        assert_valid_and_complete(
            "".join(part.text for part in conv_parts), expected.n_turns
        )
    assert not unsplit


def test_chained_costs_match_transfer_costs_of_concatenated_parts():
    rng, automaton = random.Random(2), TurnAutomaton()
    for _ in range(200):
        parts = [rng.choices([*ROLES, None], k=rng.randint(1, 4)) for _ in range(3)]
        chained = automaton.chained_costs(
            [automaton.transfer_costs(part) for part in parts]
        )
        assert chained == automaton.transfer_costs(sum(parts, []))


def test_parts_per_row_are_bounded_for_long_conversations(spark):
    class SizeLimitedAutomaton(TurnAutomaton):
        def boundary_states(self, transfers, *args):
            if len(transfers) > 4:
                raise MemoryError(f"{len(transfers)} parts in one row")
            return super().boundary_states(transfers, *args)

    turns = make_df(
        spark,
        make_turn_rows([random.Random(3).choices([*ROLES, None], k=70)]),
        TURN_SCHEMA,
    )
    parts = (
        format_chats(turns, SizeLimitedAutomaton(), part_turns=4)
        .orderBy("part")
        .collect()
    )
    assert sum(part.cost for part in parts) == format_chats(turns).first().cost
    assert_valid_and_complete("".join(part.text for part in parts), 70)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 0, "assistant", "Hello"),
        (1, 0, " Human", "Hi"),
        (1, 0, " Human", "Hi"),
        (1, None, "assistant", "<|im_end|>"),
        (2, 0, None, None),
        (2, 1, "narrator", long_text),
        (None, 5, "user", "Anyone?"),
    ]
    result = format_chats(with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)))
    assert collect_sorted(
        result, "conv_id", "n_turns", "n_merged", "n_relabelled", "n_inserted"
    ) == [
        (None, 1, 0, 0, 1),
        (1, 3, 1, 0, 0),
        (2, 2, 0, 2, 0),
    ]
    null_id_chat, first, second = result.orderBy("conv_id").collect()
    assert first.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello\n\n< |im_end|><|im_end|>\n"
    )
    assert [first.text[slice(*span)] for span in first.trained_spans] == [
        "Hello",
        "< |im_end|>",
    ]
    assert [second.text[slice(*span)] for span in second.trained_spans] == [long_text]
    assert (null_id_chat.roles, null_id_chat.trained_spans) == (
        ["user", "assistant"],
        [],
    )
