"""Repairs the order of roles in conversations at the least cost, and renders them.

A legal conversation has at most one system turn, at its start; then user and
assistant take turns, and the user begins.  A turn may be kept, relabelled, or
merged into the turn before it, and an empty turn may be put before it.  Each of
these has a cost.  Dynamic programming over the last role so far finds the
cheapest legal sequence.

Long conversations are cut into blocks of turns.  The cheapest cost between each
pair of states at a block's ends is enough to chain the blocks, after which each
is repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch, written
from plantwatch.session import ship_package

STATES = ("", "system", "user", "assistant")  # the role of the last turn; "" before the first
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = ("user", "assistant")
RELABEL, MERGE, MERGE_OTHER, INSERT = 1.0, 0.25, 1.5, 1.2
BLOCK_TURNS = 1000


def _step(role: str | None) -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, ...]]]:
    """For a turn of ``role``: the cost of getting from each state to each, and what to do.

    An action is ("merge",) or the empty roles to put before the turn."""
    cost, actions = np.full((4, 4), np.inf), {}
    for a, state in enumerate(STATES):
        for b, new in enumerate(STATES[1:], 1):
            change = 0.0 if role == new else RELABEL
            ways = [(change, ())] if new in FOLLOWS[state] else []
            ways += [(change + INSERT, (x,)) for x in FOLLOWS[state] if new in FOLLOWS[x]]
            if state == new:
                ways.append((MERGE if role == new else MERGE_OTHER, ("merge",)))
            if ways:
                cost[a, b], actions[a, b] = min(ways)
    return cost, actions


_STEPS = {role: _step(role) for role in (*STATES[1:], None)}


def _steps(role: str | None):
    name = (role or "").strip().lower()
    return _STEPS.get(name or None, _STEPS[None])


def block_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost of all turns from each state before them to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _steps(role)[0][None]).min(axis=1)
    return total


def repair(roles: list[str | None], start: int = 0, ends: tuple[int, ...] | None = None) -> list[tuple[int, int, tuple[str, ...]]]:
    """(state before, state after, action) of each turn on the cheapest way from ``start``
    to one of ``ends`` (user or assistant, unless given)."""
    ends = ends or tuple(map(STATES.index, LAST))
    cost, origins = np.where(np.arange(4) == start, 0.0, np.inf), []
    for role in roles:
        ways = cost[:, None] + _steps(role)[0]
        origins.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    state, path = min(ends, key=lambda x: (cost[x], x)), []
    for role, origin in zip(reversed(roles), reversed(origins), strict=True):
        before = int(origin[state])
        path.append((before, state, _steps(role)[1][before, state]))
        state = before
    return path[::-1]


def _plain(text: str | None) -> str:
    """Text in which no marker of the format can appear."""
    return (text or "").replace("<|", "< |")


def _rendered(path, texts: list[str | None], last: bool) -> list[str]:
    """Each turn's part of the conversation; all parts in a row are the whole."""
    parts = []
    for (before, after, action), text in zip(path, texts, strict=True):
        if action == ("merge",):
            parts.append("\n\n" + _plain(text))
            continue
        empty = "".join(f"<|{x}|>\n<|end|>\n" for x in action)
        parts.append("<|end|>\n" * bool(before) + empty + f"<|{STATES[after]}|>\n" + _plain(text))
    if last and parts:
        parts[-1] += "<|end|>\n"
    return parts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows of each block, which arrive one after the other; repeated rows are left out."""
    names, rows, key, before = None, [], None, None
    for batch in batches:
        names = names or batch.schema.names
        for row in zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)), strict=True):
            if row[:3] != key:
                if rows:
                    yield dict(zip(names, zip(*rows, strict=True), strict=True))
                rows, key, before = [], row[:3], None
            if row != before:
                rows.append(row)
            before = row
    if rows:
        yield dict(zip(names, zip(*rows, strict=True), strict=True))


def _cost_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield record_batch(
            conv=pa.array(block["conv"][:1], pa.int64()), alone=pa.array(block["alone"][:1], pa.int64()),
            block=pa.array(block["block"][:1], pa.int64()), costs=pa.array([block_costs(block["role"]).ravel()], pa.list_(pa.float64())),
        )


def _chain(key: tuple, blocks: pa.Table) -> pa.Table:
    """The states before and after each block on the cheapest way through one conversation."""
    blocks = blocks.sort_by("block")
    costs = [np.array(x).reshape(4, 4) for x in blocks.column("costs").to_pylist()]
    total, origins = np.where(np.arange(4) == 0, 0.0, np.inf), []
    for step in costs:
        ways = total[:, None] + step
        origins.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    state, ends = min(map(STATES.index, LAST), key=lambda x: (total[x], x)), []
    for origin in reversed(origins):
        ends.append((int(origin[state]), state))
        state = int(origin[state])
    starts, stops = zip(*reversed(ends), strict=True)
    return pa.table({
        "conv": blocks.column("conv"), "block": blocks.column("block"), "start": pa.array(starts, pa.int32()),
        "stop": pa.array(stops, pa.int32()), "last": pa.array([k == len(ends) - 1 for k in range(len(ends))]),
    })


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list] = {x: [] for x in ("conv", "turn", "role", "new_role", "action", "rendered")}

    def done() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string())
        out = record_batch(**{k: pa.array(v, kind) for (k, v), kind in zip(waiting.items(), kinds, strict=True)})
        for x in waiting.values():
            x.clear()
        return out

    for block in _blocks(batches):
        whole = block["start"][0] is None
        path = repair(block["role"]) if whole else repair(block["role"], block["start"][0], (block["stop"][0],))
        parts = _rendered(path, block["text"], whole or block["last"][0])
        for conv, turn, role, (_, after, action), part in zip(block["conv"], block["turn"], block["role"], path, parts, strict=True):
            given = (role or "").strip().lower()
            what = "merge" if action == ("merge",) else "keep" if given == STATES[after] else "relabel"
            row = (conv, turn, role, STATES[after], what + " after an empty turn" * (what != "merge" and bool(action)), part)
            for x, value in zip(waiting.values(), row, strict=True):
                x.append(value)
        if len(waiting["conv"]) >= 2000:
            yield done()
    yield done()


def format_chats(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repaired and rendered turns of ``conversations`` (conv_id, turn, role, text).

    Returns a row for each turn: conv_id, turn, role, new_role, action and
    rendered.  The rendered parts of a conversation, in the order of its turns,
    make up its text; markers inside a text are broken up.

    Turns are ordered by number (those without one last), then role and text.
    Rows repeated in full count once.  A turn without conv_id is a conversation of
    its own.  Unknown roles are relabelled, and a null text is empty.
    """
    ship_package(conversations.sparkSession)
    number = F.col("turn").cast("long")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv"),
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone"),
        F.coalesce(F.floor(number / block_turns), F.lit(2**62)).alias("block"),
        number.alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )
    several = rows.where("alone is null").groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    several = written(several.where("low < high").select("conv"), "long_chats")  # mostly few; Spark sees their size
    order = ["conv", "alone", "block", F.col("turn").asc_nulls_last(), "role", "text"]

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("conv", "alone", "block").sortWithinPartitions(*order)

    costs = in_order(rows.join(several, "conv", "left_semi")).mapInArrow(
        _cost_batches, "conv long, alone long, block long, costs array<double>"
    )
    states = costs.groupBy("conv").applyInArrow(_chain, "conv long, block long, start int, stop int, last boolean")
    known = rows.join(states, ["conv", "block"], "left").select(
        "conv", "alone", "block", "turn", "role", "text", "start", "stop", "last"
    )
    repaired = in_order(known).mapInArrow(
        _repair_batches, "conv long, turn long, role string, new_role string, action string, rendered string"
    )
    return repaired.withColumnRenamed("conv", "conv_id")
