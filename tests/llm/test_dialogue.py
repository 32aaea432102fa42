import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import dialogue
from salesmart.llm.dialogue import DUE, Turn, repair_report, repair_turns, repaired

TURNS = "conv_id long, turn long, role string, text string"


def _cheapest(turns):
    """Cost and edits by trying all paths in order of cost, then alphabet."""
    open_, done = [(0, "", 0, "")], set()
    while True:
        cost, path, at, last = heapq.heappop(open_)
        if at == len(turns) and last in ("", "a"):
            return cost, path
        if (at, last) in done:
            continue
        done.add((at, last))
        heapq.heappush(open_, (cost + 5, path + "I", at, DUE[last]))
        if at < len(turns):
            heapq.heappush(open_, (cost + 2, path + "D", at + 1, last))
            role, fault = turns[at].role[:1], turns[at].fault
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                heapq.heappush(open_, (cost + 1 + more, path + "R", at + 1, DUE[last]))
                if role == DUE[last] or (not last and role == "s"):
                    heapq.heappush(open_, (cost + more, path + "K", at + 1, role))


@pytest.mark.parametrize("piece", [8, 64])
def test_repairs_agree_with_trying_all_paths(monkeypatch, piece):
    monkeypatch.setattr(dialogue, "PIECE", piece)
    draw = random.Random(piece)
    for _ in range(1500):
        faulty, role, turns = draw.choice([0.02, 0.1, 0.4]), draw.choice(["s", "u", "a"]), []
        for i in range(draw.choice([0, 1, 4, 12, 70])):
            shown = draw.choice(["s", "u", "a", "x", ""]) if draw.random() < faulty else role
            turns.append(Turn(i, shown, "", draw.choice(["blank", "duplicate", "truncated"]) if draw.random() < faulty else ""))
            role = role if draw.random() < faulty / 2 else {"u": "a"}.get(role, "u")
        edits = list(repaired(turns))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == _cheapest(turns)


# Turns made up for this test, with one fault of each kind.
MADE_UP = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
    (1, 5, "user", "What is"), (1, 6, "assistant", " \t"), (1, 7, "user", "Are you there? "), (1, 8, "user", "Yes."),
    (2, None, None, None), (3, 4, "assistant", "Bye."), (None, 1, "user", "One."), (None, 2, "assistant", "Two."),
]


def test_report_and_turns_of_made_up_conversations(spark):
    turns = spark.createDataFrame(MADE_UP, TURNS).withColumn("repeated", F.lit("x")).withColumn("edit", F.lit("x"))
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (7, "KKKDDDKR")
    told = "system:Be kind.\nuser:Hello?\nassistant:Hello.\nuser:Are you there? \nassistant:Yes."
    assert one.repaired_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 2, "D") == (found[3].gaps, found[3].cost, found[3].audit)
    rows = repair_turns(turns).filter("conv_id = 1 and edit <> 'D'").orderBy("place").collect()
    assert "\n".join(f"{r.role}:{r.text}" for r in rows) == told


def test_a_conversation_of_many_turns_is_one_row(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 50 else "") for i in range(20000)]
    report, = repair_report(spark.createDataFrame(rows, TURNS)).collect()
    assert (report.blank, len(report.audit), report.gaps) == (400, 20000, 0)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none).isEmpty() and repair_turns(none).isEmpty()
