"""Conversations repaired to legal turn orders at the least cost, and rendered.

A legal conversation may begin with a system turn; then user and assistant turns
alternate, the user first. A message can join the turn before it, take another
role, or have empty turns put before it. What it costs to get from one last role
to the next is a small table for each message, and such tables combine, so a
conversation of any length is split over tasks: each first sends the combined
table of its part, then repairs the part between the roles chosen for its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.session import cut_lineage

ROLES = ("system", "user", "assistant")
#: The last role, or none yet; and the turns that may follow it.
START = "start"
FOLLOWS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, NAME, INSERT = 1, 4, 1, 3
#: Written around a turn of a role.
OPEN, CLOSE, JOIN = "<|{role}|>\n", "<|end|>\n", "\n"


def _fillers(last: str, role: str) -> tuple[str, ...]:
    """The fewest empty turns between ``last`` and a turn of ``role``."""
    paths = [(last, ())]
    for state, turns in paths:
        if role in FOLLOWS[state]:
            return turns
        paths += [(r, (*turns, r)) for r in FOLLOWS[state] if r not in turns]
    return None


_STATES = (START, *ROLES)


def steps(role: str | None) -> dict[tuple[str, str], tuple[int, bool, tuple[str, ...]]]:
    """``(last role, new role)`` to cost, whether the message joins the last turn, and empty turns before it."""
    known = role if role in ROLES else None
    out = {}
    for last in _STATES:
        for new in ROLES:
            label = 0 if new == known else RELABEL if known else NAME
            between = _fillers(last, new)
            ways = [] if between is None else [(label + INSERT * len(between), False, between)]
            if last == new:
                ways.append((label + MERGE, True, ()))
            if ways:
                out[last, new] = min(ways)
    return out


_STEPS = {role: steps(role) for role in (*ROLES, None)}


def combine(costs: dict[tuple[str, str], int], role: str | None) -> dict[tuple[str, str], int]:
    """``costs`` between the roles before and after a part, with one message more."""
    own, out = _STEPS[role if role in ROLES else None], {}
    for (a, b), cost in costs.items():
        for new in ROLES:
            step = own.get((b, new))
            if step and cost + step[0] < out.get((a, new), 1 << 62):
                out[a, new] = cost + step[0]
    return out


NOTHING = {(s, s): 0 for s in _STATES}


def best_path(roles: list[str | None], start: str, end: str | None) -> list[str]:
    """The role of each message, from ``start`` to ``end`` or any; of equal costs the first in :data:`ROLES`."""
    costs, back = {start: 0}, []
    for role in roles:
        own, new, came = _STEPS[role if role in ROLES else None], {}, {}
        for last in (s for s in _STATES if s in costs):
            for r in ROLES:
                step = own.get((last, r))
                if step and costs[last] + step[0] < new.get(r, 1 << 62):
                    new[r], came[r] = costs[last] + step[0], last
        costs = new
        back.append(came)
    now = end or min((s for s in _STATES if s in costs), key=costs.get)
    out = []
    for came in reversed(back):
        out.append(now)
        now = came[now]
    return out[::-1]


def _joints(parts: list) -> dict[tuple[int, bool], tuple[str, str]]:
    """The roles at both ends of every part of a conversation that several tasks hold."""
    out, i = {}, 0
    while i < len(parts):
        j = i + 1
        while j < len(parts) and parts[j].conv == parts[i].conv:
            j += 1
        costs, back = {START: 0}, []
        for part in parts[i:j]:
            new, came = {}, {}
            for a, b, cost in sorted(part.costs):
                if a in costs and costs[a] + cost < new.get(b, 1 << 62):
                    new[b], came[b] = costs[a] + cost, a
            costs = new
            back.append(came)
        now = min(sorted(costs), key=costs.get)
        for part, came in zip(reversed(parts[i:j]), reversed(back), strict=True):
            out[part.task, part.first] = (came[now], now, part is parts[j - 1])
            now = came[now]
        i = j
    return out


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row a message: its place, old and new role, what was done, and its part of the rendered text.

    Messages go by turn, then role and text; ``place`` orders the rows of a
    conversation, and ``rendered`` of them one after another is the conversation.
    ``action`` is keep, relabel or merge, with ``n_inserted`` empty turns before it.
    Roles other than system, user and assistant, and null, are named anew. A null
    text is empty; messages without a conversation id form one conversation.
    """
    spark = turns.sparkSession
    keys = ["conv", "turn", "role", "text"]
    rows = turns.select(*(F.col(c).alias(k) for c, k in zip((conv_col, turn_col, role_col, text_col), keys, strict=True)))
    kinds = [rows.schema[k].dataType.simpleString() for k in keys]
    # Written once: a task must find the same messages in both passes.
    rows = cut_lineage(spark, rows.repartitionByRange(*keys).sortWithinPartitions(*keys))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
        """Messages of one conversation after another, of this task."""
        conv, held = None, []
        for b in batches:
            for row in b.to_pylist():
                if held and row["conv"] != conv:
                    yield conv, held
                    held = []
                conv = row["conv"]
                held.append(row)
        if held:
            yield conv, held

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last conversation, which other tasks may share, with their tables."""
        task, conv, first, costs, any_row = TaskContext.get().partitionId(), None, True, NOTHING, False
        out = []
        for b in batches:
            for now, role in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if any_row and now != conv:
                    if first:
                        out.append((task, True, conv, costs))
                    first, costs = False, NOTHING
                conv, any_row = now, True
                costs = combine(costs, role)
        if any_row:
            out.append((task, first, conv, costs))
        tables = [[{"a": a, "b": z, "cost": c} for (a, z), c in o[3].items()] for o in out]
        yield pa.RecordBatch.from_pylist(
            [{"task": o[0], "first": o[1], "conv": o[2], "costs": t} for o, t in zip(out, tables, strict=True)], schema=arrow
        )

    arrow = pa.schema(
        [
            ("task", pa.int64()),
            ("first", pa.bool_()),
            ("conv", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kinds[0]]),
            ("costs", pa.list_(pa.struct([("a", pa.string()), ("b", pa.string()), ("cost", pa.int64())]))),
        ]
    )
    found = rows.select("conv", "role").mapInArrow(
        ends, f"task bigint, first boolean, conv {kinds[0]}, costs array<struct<a:string,b:string,cost:bigint>>"
    )
    joints = spark.sparkContext.broadcast(_joints(sorted(found.collect(), key=lambda p: (p.task, not p.first))))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, out, place = TaskContext.get().partitionId(), True, [], 0
        held = runs(batches)
        run = next(held, None)
        while run:
            after = next(held, None)
            start, end, closes = joints.value[task, first] if first or after is None else (START, None, True)
            last, messages = start, run[1]
            for k, (m, new) in enumerate(zip(messages, best_path([m["role"] for m in messages], start, end), strict=True)):
                _, joins, between = _STEPS[m["role"] if m["role"] in ROLES else None][last, new]
                text = JOIN if joins else (CLOSE if last != START else "") + "".join(OPEN.format(role=r) + CLOSE for r in between) + OPEN.format(role=new)
                text += (m["text"] or "") + (CLOSE if closes and k == len(messages) - 1 else "")
                action = "merge" if joins else "keep" if new == m["role"] else "relabel"
                out.append((m["conv"], (task << 32) + place, m["turn"], m["role"], new, action, len(between), text))
                last, place = new, place + 1
            first, run = False, after
            if len(out) > 10_000 or run is None:
                yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate(types)], names)
                out = []

    names = ["conv_id", "place", "turn", "role", "new_role", "action", "n_inserted", "rendered"]
    arrow_turn = {"bigint": pa.int64(), "int": pa.int32()}[kinds[1]]
    types = [arrow.field("conv").type, pa.int64(), arrow_turn, pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return rows.mapInArrow(
        render,
        f"conv_id {kinds[0]}, place bigint, turn {kinds[1]}, role string, new_role string, action string, n_inserted bigint, rendered string",
    )
