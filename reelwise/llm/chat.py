"""Render conversations as training text after a minimum-cost repair of their role sequence.

A typical conversation is grouped in one shuffle and repaired as a whole. A very long one is split
into parts, each with a matrix of transfer costs between all pairs of automaton states. The matrices
are combined bottom-up in a tree, the boundary states are resolved top-down, and the parts are then
repaired independently. The total cost is still minimal, and row size stays bounded regardless of
the number of turns.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    trim,
    try_element_at,
)

from reelwise.llm.arrays import batched_udf
from reelwise.llm.role_repair import START_STATE, TurnAutomaton
from reelwise.llm.staging import stage_to_parquet
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import with_position

# Maps alternative role names found in chat exports to the canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}

_ROLE_PRECEDENCE = ["system", "user", "assistant", "tool"]
_TRANSFER_MATRIX_SCHEMA = "array<array<double>>"
_RENDERED_SCHEMA = (
    "text string, roles array<string>, trained_spans array<struct<start long, end long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)


class ChatTemplate(NamedTuple):
    """Turn format. ``markers`` inside a turn are escaped with a space to prevent turn injection."""

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    automaton: TurnAutomaton | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_024,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns. Concatenating the
    parts' ``text`` in order gives the conversation. ``roles`` lists the turns started in the part.
    ``trained_spans`` are the half-open character offsets of the trained role's original texts, for
    use as a loss mask. ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``cost``
    summarise the repair, which never drops or truncates a text.

    Duplicate rows count once. Ties on turn number are broken by role (unknown, system, user,
    assistant, tool) and then by text, and null turn numbers sort last. Null text is treated as
    empty, and a null or unknown role is replaced by the best-fitting one. Rows with a null id form
    one conversation. Other columns are ignored, and empty input yields empty output.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    automaton = automaton or TurnAutomaton()
    # Wrapping the join key in a struct makes it null-safe, so joins keep turns with a null id.
    rows = turns.select(struct("conv_id").alias("chat"), _sortable_turn().alias("turn"))
    long_chats = stage_to_parquet(
        rows.groupBy("chat").count().filter(col("count") > part_turns).select("chat")
    )
    parts = _with_default_boundary_states(
        lookup_join(rows, long_chats, "chat", "left_anti")
        .repartition("chat")
        .groupBy("chat")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .withColumn("part", lit(0).cast("long"))
    )
    if not long_chats.isEmpty():
        long_chat_turns = lookup_join(rows, long_chats, "chat", "left_semi").distinct()
        parts = parts.unionByName(
            _split_into_parts_with_states(long_chat_turns, automaton, part_turns)
        )
    render_udf = batched_udf(
        partial(_render_parts, automaton, template), _RENDERED_SCHEMA
    )
    rendered = render_udf("turns.role", "turns.text", "first", "last").alias("rendered")
    return parts.select("chat.conv_id", "part", rendered).select(
        "conv_id", "part", "rendered.*"
    )


def _sortable_turn() -> Column:
    normalised_role = lower(trim(make_valid_utf8(col("role").cast("string"))))
    aliases = map_from_arrays(lit(list(ROLE_ALIASES)), lit(list(ROLE_ALIASES.values())))
    role = coalesce(try_element_at(aliases, normalised_role), normalised_role)
    return struct(
        isnull("turn").alias("is_unnumbered"),
        col("turn").cast("long").alias("number"),
        array_position(lit(_ROLE_PRECEDENCE), role).alias("precedence"),
        role.alias("role"),
        coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text"),
    )


def _split_into_parts_with_states(
    rows: DataFrame, automaton: TurnAutomaton, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its ``first`` and ``last`` state.

    The final part's ``last`` state is left unconstrained.
    """

    def compute_transfer_costs(roles: pa.ListArray) -> pa.Array:
        return pa.array(map(automaton.transfer_costs, roles.to_pylist()))

    parts = stage_to_parquet(
        with_position(rows, ["chat"], ["turn"], "position")
        .groupBy("chat", floor((col("position") - 1) / part_turns).alias("part"))
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    costs = batched_udf(compute_transfer_costs, _TRANSFER_MATRIX_SCHEMA)(
        "turns.role"
    ).alias("costs")
    boundaries = _solve_boundary_states(
        parts.select("chat", "part", costs), automaton, max(part_turns, 2)
    )
    return parts.join(boundaries, ["chat", "part"])


def _solve_boundary_states(
    parts: DataFrame, automaton: TurnAutomaton, fan_in: int
) -> DataFrame:
    """Compute each part's ``first`` and ``last`` state from the transfer ``costs`` of all parts.

    Recursively combines every ``fan_in`` consecutive parts until each conversation has only one.
    """

    def chain_costs(matrices: pa.ListArray) -> pa.Array:
        return pa.array(map(automaton.chained_costs, matrices.to_pylist()))

    def find_boundaries(*columns: pa.Array) -> pa.Array:
        state_paths = map(
            automaton.boundary_states, *(column.to_pylist() for column in columns)
        )
        result_type = pa.list_(pa.struct({"first": pa.string(), "last": pa.string()}))
        return pa.array([list(pairwise(states)) for states in state_paths], result_type)

    groups = stage_to_parquet(
        parts.groupBy("chat", floor(col("part") / fan_in).alias("group"))
        .agg(sort_array(collect_list(struct("part", "costs"))).alias("members"))
        .select("chat", col("group").alias("part"), "members.costs")
    )
    if groups.filter("part > 0").isEmpty():
        resolved = _with_default_boundary_states(groups)
    else:
        chained = groups.withColumn(
            "costs", batched_udf(chain_costs, _TRANSFER_MATRIX_SCHEMA)("costs")
        )
        resolved = groups.join(
            _solve_boundary_states(chained, automaton, fan_in), ["chat", "part"]
        )
    boundaries = batched_udf(
        find_boundaries, "array<struct<first string, last string>>"
    )("costs", "first", "last")
    return (
        resolved.select("chat", "part", boundaries.alias("ends"))
        .select("chat", "part", posexplode("ends").alias("member", "ends"))
        .select("chat", (col("part") * fan_in + col("member")).alias("part"), "ends.*")
    )


def _with_default_boundary_states(chats: DataFrame) -> DataFrame:
    return chats.withColumns(
        {"first": lit(START_STATE), "last": lit(None).cast("string")}
    )


def _render_parts(
    automaton: TurnAutomaton, template: ChatTemplate, *columns: pa.Array
) -> pa.Array:
    parts = zip(*(column.to_pylist() for column in columns))
    return pa.array([_render_part(automaton, template, *part) for part in parts])


def _render_part(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    input_roles: list[str | None],
    texts: list[str],
    first_state: str,
    last_state: str | None,
) -> dict:
    steps = automaton.repair(input_roles, first_state, last_state)
    closing_roles = automaton.endings[steps[-1].role] if last_state is None else ()
    fragments, roles, spans, offset = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal offset
        fragments.append(fragment)
        offset += len(fragment)

    def start_turns(*new_roles: str) -> None:
        for role in new_roles:
            write(template.footer if roles or first_state != START_STATE else "")
            write(template.header.format(role=role))
            roles.append(role)

    for step, text in zip(steps, texts):
        if step.is_merged:
            write(template.joiner)
        else:
            start_turns(*step.inserted, step.role)
        for marker in template.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        if text and step.role == template.trained_role:
            spans.append({"start": offset, "end": offset + len(text)})
        write(text)
    start_turns(*closing_roles)
    write(template.footer if last_state is None else "")
    return {
        "text": "".join(fragments),
        "roles": roles,
        "trained_spans": spans,
        "n_turns": len(steps),
        "n_merged": sum(step.is_merged for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "cost": sum(step.cost for step in steps)
        + automaton.costs.insert * len(closing_roles),
    }
