"""Minimum-cost repair of chat turns, and rendering of the repaired conversation.

A legal conversation is an optional system turn followed by user and assistant
turns that alternate, starting with the user and ending with the assistant.
Every stored turn is kept, joined to the turn before it, or given another role;
where a speaker is missing, an empty turn is inserted. Dynamic programming over
the automaton of legal turns finds the cheapest repair.

A conversation of any length is handled in pieces of at most ``PIECE`` turn
numbers. A first pass sums every piece up as a small table: the least cost of
getting from each state before the piece to each state after it. These tables
are chained per conversation, which fixes the state at each border; a second
pass then repairs the pieces independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import ship_library

PIECE = 256
ROLES = ("system", "user", "assistant")
#: States: nobody has spoken yet (0), or the role that spoke last (1 to 3).
STATES = 1 + len(ROLES)
#: Other names of the three roles.
NAMES = {"human": "user", "customer": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
MERGE, RELABEL, UNKNOWN_ROLE, INSERT = 1.0, 3.0, 0.5, 2.0
_LEGAL = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_ORDER = ("conv_id", "piece", "turn", "role", "text")
_OUT = "conv_id long, turn long, role string, repaired_role string, action string, inserted_role string, rendered string"


def plain_role(role: str | None) -> str | None:
    """The role that a label means, or None."""
    name = (role or "").strip().lower()
    return name if name in ROLES else NAMES.get(name)


@cache
def step_costs(role: str | None) -> np.ndarray:
    """Cost of every move from a state to the state after a turn with this label."""
    out = np.full((STATES, STATES), np.inf)
    for state in range(STATES):
        for to in range(1, STATES):
            own = 0.0 if role == ROLES[to - 1] else UNKNOWN_ROLE if role is None else RELABEL
            if to == state:
                out[state, to] = own + MERGE
            elif to in _LEGAL[state]:
                out[state, to] = own
            elif any(to in _LEGAL[between] for between in _LEGAL[state]):
                out[state, to] = own + INSERT
    return out


def inserted_between(state: int, to: int) -> int:
    """The state of the empty turn that makes a move legal, or 0."""
    if to == state or to in _LEGAL[state]:
        return 0
    return next(between for between in reversed(_LEGAL[state]) if to in _LEGAL[between])


def repair_path(roles: list[str | None], start: int, end: int) -> list[int]:
    """The cheapest states after each turn, from ``start`` to ``end``; ties prefer the earlier state."""
    cost, back = np.full(STATES, np.inf), []
    cost[start] = 0
    for role in roles:
        ways = cost[:, None] + step_costs(role)
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    path = [end]
    for before in reversed(back[1:]):
        path.append(int(before[path[-1]]))
    return path[::-1]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One cost table for every piece; the rows of a piece follow each other."""
    done: list[tuple[object, int, list[float]]] = []
    key, table = None, None
    for batch in batches:
        for conv, piece, role in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "role")), strict=True):
            if key != (conv, piece):
                if key:
                    done.append((*key, table.reshape(-1).tolist()))
                key, table = (conv, piece), np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
            table = (table[:, :, None] + step_costs(plain_role(role))[None]).min(axis=1)
        yield _piece_batch(done)
        done = []
    if key:
        yield _piece_batch([(*key, table.reshape(-1).tolist())])


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.float64()))], ["conv_id", "piece", "costs"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after every piece on the cheapest way through its conversation."""

    def settled(conv: int, pieces: list[int], tables: list[np.ndarray]) -> list[tuple]:
        cost, back = np.where(np.arange(STATES) == 0, 0.0, np.inf), []
        for table in tables:
            ways = cost[:, None] + table
            back.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        final = cost + np.where(np.arange(STATES) == 3, 0.0, INSERT)  # an open end gets an empty reply
        final[1] += INSERT
        states = [int(final.argmin())]
        for before in reversed(back):
            states.append(int(before[states[-1]]))
        states.reverse()
        return [(conv, p, states[i], states[i + 1], i == len(pieces) - 1) for i, p in enumerate(pieces)]

    out: list[tuple] = []
    key, pieces, tables = None, [], []
    names, kinds = ["conv_id", "piece", "enter", "leave", "last"], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    for batch in batches:
        for conv, piece, costs in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "costs")), strict=True):
            if pieces and conv != key:
                out += settled(key, pieces, tables)
                pieces, tables = [], []
            key = conv
            pieces.append(piece)
            tables.append(np.array(costs).reshape(STATES, STATES))
        yield pack(out)
        out = []
    if pieces:
        yield pack(settled(key, pieces, tables))


def _opened(state: int, role: int) -> str:
    return ("<|end|>\n" if state else "") + f"<|{ROLES[role - 1]}|>\n"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the pieces one after the other; only one is held at a time."""

    def piece_rows(rows: list[dict]) -> pa.RecordBatch:
        state, out = rows[0]["enter"], []
        path = repair_path([plain_role(r["role"]) for r in rows], state, rows[0]["leave"])
        for i, (row, to) in enumerate(zip(rows, path, strict=True)):
            between = inserted_between(state, to)
            content = (row["text"] or "").replace("<|", "< |")
            merged = to == state
            before = _opened(state, between) if between else ""
            rendered = f"\n{content}" if merged else before + _opened(between or state, to) + content
            action = ("merge" if merged else "keep") if plain_role(row["role"]) == ROLES[to - 1] else "relabel and merge" if merged else "relabel"
            if row["last"] and i == len(rows) - 1:
                missing = {1: (2, 3), 2: (3,), 3: ()}[to]
                for speaker in missing:
                    rendered += _opened(to, speaker)
                rendered += "<|end|>\n"
            out.append((row["conv_id"], row["turn"], row["role"], ROLES[to - 1], action, ROLES[between - 1] if between else None, rendered))
            state = to
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], [c.split()[0] for c in _OUT.split(", ")])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (held[-1]["conv_id"], held[-1]["piece"]) != (row["conv_id"], row["piece"]):
                yield piece_rows(held)
                held = []
            held.append(row)
    if held:
        yield piece_rows(held)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the roles of all conversations and render them.

    ``turns`` needs conv_id, turn, role and text. Returns one row per stored
    turn: conv_id, turn, role, repaired_role, action (keep, merge, relabel, or
    relabel and merge), inserted_role (of an empty turn put before this one)
    and rendered. The rendered parts of a conversation, in the order of turn,
    role and text, make up its training text; markers inside a text are broken
    up by a blank. Null texts count as empty, unknown or null roles take
    whatever role is cheapest, a null turn comes first, and repeated rows are
    turns like any other. Rows with a null conv_id belong to no conversation
    and are left out.
    """
    ship_library(turns.sparkSession)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(1 << 60))).cast("long").alias("piece"),
    )
    tables = rows.repartition("conv_id", "piece").sortWithinPartitions(*_ORDER).select("conv_id", "piece", "role").mapInArrow(_summed, "conv_id long, piece long, costs array<double>")
    borders = tables.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_borders, "conv_id long, piece long, enter int, leave int, last boolean")
    return rows.join(borders, ["conv_id", "piece"]).repartition("conv_id", "piece").sortWithinPartitions(*_ORDER).mapInArrow(_repaired, _OUT)


def repaired_conversations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations table with repaired roles."""
    return repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
