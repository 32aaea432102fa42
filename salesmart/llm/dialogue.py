"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
Turns can be kept, given another role, or deleted, and empty ones inserted. The cheapest way is
found by iterative-deepening A*: a depth-first search that tries the edits in alphabetical order
and gives up where the cost so far and the least cost of the rest exceed a bound, which rises until
a path is found. The first path found is then both the cheapest and the first by alphabet. Each
place and state remembers the largest budget that didn't suffice there, under all bounds.

Conversations arrive sorted and are read as a stream. Long ones are searched in pieces: inside a
stretch of sound turns every cheapest path keeps the turns as they are, so the parts before and
after such a turn are independent, and no conversation is too long for a worker.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
# Leaving a turn in that breaks off costs this much more.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# The initial of the role due after that of the last turn; the empty one stands for the beginning.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")

# A piece ends within a stretch of this many sound turns in turn, half of them before the cut and half after
# it. Six such turns are enough: entering and leaving a stretch out of step costs two deletions, and a system
# turn allowed behind it is worth at most one more, so going on out of step never pays.
STRETCH = 8
# Turns from which on a piece may end.
PIECE = 64
OUTPUT_ROWS = 2000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str


class Edited(NamedTuple):
    """An edit with its cost, the turn it was made on (none for an insertion), and the role and text it leaves."""

    edit: str
    cost: int
    turn: Turn | None
    role: str
    text: str


def fault(text: str, repeated: bool) -> str:
    bare = text.strip(WHITE_SPACE)
    if not bare:
        return "blank"
    if repeated:
        return "duplicate"
    return "" if bare.endswith(SENTENCE_ENDS) else "truncated"


def _moves(turns: list[Turn], at: int, last: str) -> list[tuple[str, int, int, str]]:
    """Edits possible before turn ``at``, in alphabetical order: edit, cost, next turn and its state."""
    due = DUE[last]
    moves = [(INSERT, COSTS[INSERT], at, due)]
    if at < len(turns):
        turn = turns[at]
        moves.insert(0, (DELETE, COSTS[DELETE], at + 1, last))
        if turn.fault in ("", "truncated"):
            more, initial = TRUNCATED_COST * bool(turn.fault), turn.role[:1]
            if initial == due or (not last and initial == "s"):
                moves.append((KEEP, COSTS[KEEP] + more, at + 1, initial))
            moves.append((REROLE, COSTS[REROLE] + more, at + 1, due))
    return moves


def _least_costs(turns: list[Turn]) -> list[int]:
    """For each place a cost that the turns from there on can't avoid, whatever came before them.

    Faulty turns and unknown roles cost something each, and so do two users or two assistants in a row.
    """
    rest = [0] * (len(turns) + 2)
    for i, turn in reversed(list(enumerate(turns))):
        own = COSTS[DELETE] if turn.fault else COSTS[REROLE] * (turn.role[:1] not in ("s", "u", "a"))
        same = i + 1 < len(turns) and not turns[i + 1].fault and turns[i + 1].role[:1] == turn.role[:1]
        rest[i] = max(own + rest[i + 1], COSTS[REROLE] + rest[i + 2] if same and not turn.fault else 0)
    return rest[:len(turns) + 1]


def cheapest_edits(turns: list[Turn], last: str = "", ends: Iterable[str] = COMPLETE) -> list[tuple[str, int, int, str]]:
    """The first of the cheapest paths from the state ``last`` over all ``turns`` to one of the states ``ends``."""
    rest, too_little = _least_costs(turns), {}
    for bound in count(rest[0]):
        path, open_ = [], [(0, last, bound, 0)]
        while open_:
            at, state, budget, tried = open_.pop()
            if not tried:
                if at == len(turns) and state in ends:
                    return path
                if budget < rest[at] or too_little.get((at, state), -1) >= budget:
                    del path[-1:]
                    continue
            moves = _moves(turns, at, state)
            if tried == len(moves):
                too_little[at, state] = budget
                del path[-1:]
                continue
            open_.append((at, state, budget, tried + 1))
            move = moves[tried]
            if move[1] <= budget:
                path.append(move)
                open_.append((move[2], move[3], budget - move[1], 0))


def _edited(turns: list[Turn], last: str, ends: Iterable[str]) -> Iterator[Edited]:
    at = 0
    for edit, cost, after, state in cheapest_edits(turns, last, ends):
        turn = turns[at] if after > at else None
        role = turn.role if edit in (KEEP, DELETE) else ROLES[state]
        yield Edited(edit, cost, turn, role, turn.text if turn else "")
        at = after


def repaired(turns: Iterable[Turn]) -> Iterator[Edited]:
    """The edits that repair one conversation, in order, holding a piece of it at a time."""
    piece, sound, last = [], 0, ""
    for turn in turns:
        initial = turn.role[:1]
        follows = bool(piece) and not piece[-1].fault and piece[-1].role[:1] == {"u": "a", "a": "u"}.get(initial)
        sound = 0 if turn.fault or initial not in ROLES else sound + 1 if follows else 1
        piece.append(turn)
        if sound >= STRETCH and len(piece) >= PIECE:
            done, piece = piece[:-STRETCH // 2], piece[-STRETCH // 2:]
            end = done[-1].role[:1]
            yield from _edited(done, last, (end,))
            last = end
    yield from _edited(piece, last, COMPLETE)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated"))))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, (Turn(t, role, text, fault(text, repeated)) for _, t, role, text, repeated in turns)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation and number (none first), then role and text; ``repeated`` if role and text came earlier."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text")


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        if len(held) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit: conv_id, place, turn, edit, fault, role and text.

    ``edit`` is D (deleted), I (inserted), K (kept) or R (given another role), and ``fault`` is blank,
    duplicate, truncated or empty. The repaired conversation is all but the deleted turns by ``place``.
    Null roles and texts count as empty; rows without a conv_id are one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conversation, place, e.turn and e.turn.turn, e.edit, e.turn.fault if e.turn else "", e.role, e.text)
                             for conversation, told in _conversations(batches) for place, e in enumerate(repaired(told))), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                        ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return _in_order(turns).mapInArrow(
        run, "conv_id long, place long, turn long, edit string, fault string, role string, text string")


def _report(conversation: int | None, turns: Iterator[Turn]) -> tuple:
    seen, numbers, before = Counter(), [], None

    def watched() -> Iterator[Turn]:
        nonlocal before
        for turn in turns:
            seen[turn.fault] += 1
            seen["illegal"] += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
            before = turn.role[:1]
            if turn.turn is not None:
                # Sorted, so the first number is the lowest and equal ones are neighbours.
                seen["numbers"] += not numbers or numbers[-1] != turn.turn
                numbers[1:] = [turn.turn]
            yield turn

    digest, cost, audit, told = hashlib.sha256(), 0, [], 0
    for e in repaired(watched()):
        audit.append(e.edit)
        cost += e.cost
        if e.edit != DELETE:
            digest.update(f"{chr(10) if told else ''}{e.role}:{e.text}".encode("utf-8", "surrogatepass"))
            told += 1
    gaps = numbers[-1] - numbers[0] + 1 - seen["numbers"] if numbers else 0
    return (conversation, gaps, seen["blank"], seen["duplicate"], seen["truncated"], seen["illegal"], cost, "".join(audit),
            digest.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation on what was wrong and what was done.

    Returns conv_id, gaps (numbers missing between the lowest and highest turn), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, audit (the edits in
    order) and repaired_sha256 (over ``role:text`` of the repaired turns, one a line).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(*told) for told in _conversations(batches)), schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    return _in_order(turns).mapInArrow(
        run, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
