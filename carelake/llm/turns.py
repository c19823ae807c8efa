"""Repair of damaged conversations with the fewest and mildest edits.

A whole conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns are kept, deleted, given another role, or put in
as empty ones. For the search a turn is one of a few symbols: its role and its
fault. Conversations are much alike in these symbols, so a task compresses its
sequences with Re-Pair: the commonest pair of neighbours becomes a new symbol,
again and again. Every symbol, first or new, has one table with the cheapest edits
from each state of the conversation to each other one; a new symbol's table is the
min-plus product of its parts' tables and serves all conversations of the task.

Long conversations are cut into pieces, which are repaired in parallel and
then chained. Only the fingerprint of the repaired text needs all texts of a
conversation in one task, where they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ship_library

#: Turn numbers, and turns, of a piece.
PIECE = 256
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Who may speak in a state, and the state after: 0 nobody yet, 1 system, 2 user, 3 assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Empty turns that lead from a state to another one, and to the end of the conversation.
INSERTED = ({0: 0, 2: 1, 3: 2}, {1: 0, 2: 1, 3: 2}, {2: 0, 3: 1}, {3: 0, 2: 1})
TO_END = (0, 2, 1, 0)
LEGAL_PAIRS = {"su", "ua", "au"}
#: Symbols: a turn to delete (0), else 1 + 2 * role + truncated.
INITIALS = "sua"
_COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal")
_PIECES = "conv_id long, slice long, piece long, least long, most long, first string, last string, counts array<long>, costs array<long>, audits array<string>"
_FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_ORDER = ("place", "role", "mark")


class Rope:
    """The edits of two neighbours, written out only when they have to be compared or returned."""

    __slots__ = ("left", "right", "text")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.left, self.right, self.text = left, right, None

    def __str__(self) -> str:
        if self.text is None:
            self.text = str(self.left) + str(self.right)
            self.left = self.right = None
        return self.text


Table = list[list[tuple[int, Rope | str] | None]]


def _least(ways: list[tuple[int, Rope | str]]) -> tuple[int, Rope | str] | None:
    """The cheapest way; of equally cheap ones, the first in ASCII order.

    All ways between two states end with the edit of the same turn, so none
    is the beginning of another, and their order holds whatever follows.
    """
    if not ways:
        return None
    cost = min(w[0] for w in ways)
    tied = [w for w in ways if w[0] == cost]
    return tied[0] if len(tied) == 1 else min(tied, key=lambda w: str(w[1]))


def turn_table(symbol: int) -> Table:
    """The cheapest edits for one turn, with any empty turns put in before it."""
    role, cut = divmod(symbol - 1, 2)
    initial = INITIALS[role] if symbol and role < len(INITIALS) else ""
    ways: list[list[list]] = [[[] for _ in NEXT] for _ in NEXT]
    for start, between in enumerate(INSERTED):
        for state, added in between.items():
            before, cost = "I" * added, INSERT * added
            ways[start][state].append((cost + DELETE, before + "D"))
            if symbol:
                cost += TRUNCATED * cut
                if initial in NEXT[state]:
                    ways[start][NEXT[state][initial]].append((cost, before + "K"))
                for other in NEXT[state].keys() - {"s"}:
                    ways[start][NEXT[state][other]].append((cost + RELABEL, before + "R"))
    return [[_least(w) for w in row] for row in ways]


def joined(a: Table, b: Table) -> Table:
    """The table of two neighbours: for every way, the best state between them."""
    states = range(len(NEXT))
    return [
        [_least([(a[i][k][0] + b[k][j][0], Rope(a[i][k][1], b[k][j][1])) for k in states if a[i][k] and b[k][j]]) for j in states]
        for i in states
    ]


class Grammar:
    """Symbols for pairs of symbols, each with its table."""

    def __init__(self):
        self.tables = [turn_table(s) for s in range(2 * len(INITIALS) + 3)]
        self.pairs: dict[tuple[int, int], int] = {}

    def symbol_of(self, a: int, b: int) -> int:
        if (a, b) not in self.pairs:
            self.pairs[a, b] = len(self.tables)
            self.tables.append(joined(self.tables[a], self.tables[b]))
        return self.pairs[a, b]

    def tables_of(self, sequences: list[list[int]]) -> list[Table]:
        """One table for every sequence; none may be empty."""
        line = np.concatenate([np.array([*s, -1]) for s in sequences])
        while True:
            whole = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
            names, counts = np.unique(line[whole] << 32 | line[whole + 1], return_counts=True)
            if not len(names) or counts.max() < 2:
                break
            a, b = divmod(int(names[counts.argmax()]), 1 << 32)
            at = whole[(line[whole] == a) & (line[whole + 1] == b)]
            if a == b:  # of a run of one symbol, take every other pair
                run = np.concatenate([[True], np.diff(at) > 1])
                at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            line[at] = self.symbol_of(a, b)
            line = np.delete(line, at + 1)
        out, held = [], -1
        for symbol in line.tolist():
            if symbol < 0:
                out.append(self.tables[held])
            held = symbol if held < 0 or symbol < 0 else self.symbol_of(held, symbol)
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        yield list(zip(*(c.to_pylist() for c in batch.columns), strict=True))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and table of every piece; the rows of a slice follow each other in order."""
    done: list[dict] = []
    piece: dict | None = None
    last = None

    def written() -> pa.RecordBatch:
        rows = []
        for p, table in zip(done, Grammar().tables_of([p["symbols"] for p in done]) if done else [], strict=True):
            cells = [cell for row in table for cell in row]
            rows.append((*p["key"], p["number"], p["least"], p["most"], p["first"], p["last"], [p[c] for c in _COUNTS], [c and c[0] for c in cells], [c and str(c[1]) for c in cells]))
        return _batch(rows, _PIECES)

    for rows in _rows(batches):
        for conv, part, place, turn, role, mark, blank, cut, first_place in rows:
            key, same = (conv, part), last == (conv, part, place, role, mark)
            if piece is None or piece["key"] != key or len(piece["symbols"]) == PIECE:
                number = piece["number"] + 1 if piece and piece["key"] == key else 0
                if piece:
                    done.append(piece)
                piece = {"key": key, "number": number, "symbols": [], "least": turn, "first": role[:1], "last": "", **dict.fromkeys(_COUNTS, 0)}
            initial = role[:1]
            if piece["symbols"]:
                piece["illegal"] += piece["last"] + initial not in LEGAL_PAIRS
            twice = same or (first_place is not None and first_place < place)
            fault = "blank" if blank else "duplicate" if twice else "truncated" if cut else None
            if fault:
                piece[fault] += 1
            piece["turns"] += turn is not None and (last is None or last[:3] != (conv, part, place))
            who = INITIALS.find(initial) if initial else -1
            piece["symbols"].append(0 if blank or twice else 1 + 2 * (who if who >= 0 else len(INITIALS)) + cut)
            piece["most"], piece["last"] = turn, initial
            last = (conv, part, place, role, mark)
        yield written()
        done = []
    if piece:
        done = [piece]
        yield written()


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cheapest edits of every conversation, from its pieces in order.

    For every state the best edits so far are kept as a chain of texts, with
    their place in ASCII order among the states; chains share their beginnings.
    """
    states = range(len(NEXT))
    key, ways, sums, ends, initial = None, None, None, None, ""

    def finished() -> tuple:
        _, _, state = min((way[0] + INSERT * TO_END[s], way[1], s) for s, way in enumerate(ways) if way)
        parts, chain = ["I" * TO_END[state]], ways[state][2]
        while chain:
            chain, text = chain
            parts.append(text)
        least, most = ends
        gaps = most - least + 1 - sums[0] if least is not None else 0
        return (key[0], gaps, *sums[1:], ways[state][0] + INSERT * TO_END[state], "".join(reversed(parts)))

    for rows in _rows(batches):
        out = []
        for conv, _, _, least, most, first, last, counts, costs, audits in rows:
            if key != (conv,):
                if key:
                    out.append(finished())
                key, ways, sums, ends, initial = (conv,), [(0, 0, None), None, None, None], [0] * len(counts), (None, None), None
            sums = [a + b for a, b in zip(sums, counts, strict=True)]
            sums[-1] += initial is not None and initial + first not in LEGAL_PAIRS
            ends, initial = (least if ends[0] is None else ends[0], most if most is not None else ends[1]), last
            best = []
            for to in states:
                found = [(ways[s][0] + costs[4 * s + to], ways[s][1], audits[4 * s + to], s) for s in states if ways[s] and costs[4 * s + to] is not None]
                best.append(min(found) if found else None)
            order = sorted({b[1:3] for b in best if b})
            ways = [b and (b[0], order.index(b[1:3]), (ways[b[3]][2], b[2])) for b in best]
        yield _batch(out, f"conv_id long, {_FOUND}")
    if key:
        yield _batch([finished()], f"conv_id long, {_FOUND}")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired text of every conversation as a digest; the edits come before the turns."""
    key, found, sha, at, state, begun = None, None, None, 0, 0, False

    def add(role: str, text: str) -> None:
        nonlocal state, begun
        sha.update((("\n" if begun else "") + f"{role}:{text}").encode())
        state, begun = NEXT[state][role[:1]], True

    def insert() -> None:
        nonlocal at
        while found[-1][at : at + 1] == "I":
            add("assistant" if state == 2 else "user", "")
            at += 1

    def finished() -> tuple:
        insert()
        return (*key, *found, sha.hexdigest())

    for rows in _rows(batches):
        out = []
        for conv, step, role, text, *result in rows:
            if key != (conv,):
                if key:
                    out.append(finished())
                key, found, sha, at, state, begun = (conv,), (0, 0, 0, 0, 0, 0, ""), hashlib.sha256(), 0, 0, False
            if step == 1:
                found = tuple(result)
            elif step == 2:
                insert()
                edit = found[-1][at]
                at += 1
                if edit != "D":
                    add(role if edit == "K" else "assistant" if state == 2 else "user", text)
        yield _batch(out, f"conv_id long, {_FOUND}, repaired_sha256 string")
    if key:
        yield _batch([finished()], f"conv_id long, {_FOUND}, repaired_sha256 string")


def repair_structure(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and its cheapest repair.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Conversations named in ``conversations`` (conv_id) appear even without turns.
    Returns conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours out of turn), cost, audit
    (the edits in order: Keep, Relabel, Delete, Insert) and repaired_sha256, the
    digest of the repaired turns. Turns are ordered by number, null first, then by
    role and a fingerprint of the text. Null roles and texts count as empty; a
    null conv_id is a conversation of its own.
    """
    ship_library(turns.sparkSession)
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn = F.col("turn").cast("long")
    place = F.coalesce(turn, F.lit(-(1 << 63)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"), place.alias("place"), role.alias("role"), F.md5(text).alias("mark"), text.alias("text"))

    same = ["conv_id", "role", "mark"]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    slim = rows.select("conv_id", F.floor(F.col("place") / PIECE).alias("slice"), "place", "turn", "role", "mark", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"))
    repeats = slim.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first_place")).where("n > 1")
    matches = F.col("r.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("r.role") == F.col("s.role")) & (F.col("r.mark") == F.col("s.mark"))
    marked = slim.alias("s").join(repeats.alias("r"), matches, "left").select("s.*", "r.first_place")
    pieces = marked.repartition("conv_id", "slice").sortWithinPartitions("conv_id", "slice", *_ORDER).mapInArrow(_pieces, _PIECES)
    repairs = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "slice", "piece").mapInArrow(_chained, f"conv_id long, {_FOUND}")

    steps = repairs.select("*", F.lit(1).alias("step")).unionByName(rows.select("conv_id", *_ORDER, "text", F.lit(2).alias("step")), allowMissingColumns=True)
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("step")).distinct(), allowMissingColumns=True)
    results = [f.split(" ")[0] for f in _FOUND.split(", ")]
    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", "step", *_ORDER).select("conv_id", "step", "role", "text", *results)
    return ordered.mapInArrow(_fingerprints, f"conv_id long, {_FOUND}, repaired_sha256 string")
