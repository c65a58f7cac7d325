"""Conversations are repaired as cheaply as by trying all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chatlens.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string"
WANTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows, last="", inserts=2):
    """(cost, letters, turns) of the best edits of rows (role, text, fault), by trying all of them."""
    found = []
    if not rows and last in ("", "a"):
        found.append((0, "", ()))

    def follow(letter, price, turn, rest, left):
        cost, letters, turns = cheapest(rest, turn[0][0] if turn else last, left)
        found.append((cost + price, letter + letters, ((f"{turn[0]}:{turn[1]}",) if turn else ()) + turns))

    if inserts:
        follow("I", 5, (WANTED[last], ""), rows, inserts - 1)
    if rows:
        (role, text, fault), rest = rows[0], rows[1:]
        follow("D", 2, None, rest, 2)
        if fault not in "bd":
            stays = 5 if fault == "t" else 0
            follow("R", 1 + stays, (WANTED[last], text), rest, 2)
            if role[:1] and role[:1] in FOLLOWS[last]:
                follow("K", stays, (role, text), rest, 2)
    return min(found, default=(10**9, "", ()))


def expected(turns):
    seen, rows = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        end = text.rstrip(" \n")[-1:]
        rows.append((role, text, "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"))
        seen.add((role, text))
    cost, letters, repaired = cheapest(rows)
    faults = [fault for _, _, fault in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    known = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return gaps, *map(faults.count, "bdt"), illegal, cost, letters, digest


@pytest.mark.parametrize("turns_a_block", [2, None])
def test_report_equals_trying_all_edits(spark, turns_a_block):
    random.seed(11)
    conversations = {}
    for conv_id in range(120):
        draw = lambda: (random.choice([None, *range(9)]), random.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), random.choice(["Yes.", "No!", "Why?\n", "well", " ", "", None, "Fine."]))
        conversations[conv_id] = [draw() for _ in range(random.randrange(1, 7))]
    turns = spark.createDataFrame([(i, *turn) for i, own in conversations.items() for turn in own], TURNS)
    clashing = turns.withColumns({name: F.lit("x") for name in ("place", "edit", "at", "fault", "block")})
    found = {row[0]: tuple(row)[1:] for row in conversation_repair.repair_report(clashing, turns_a_block).collect()}
    assert found == {i: expected(own) for i, own in conversations.items()}


def test_long_conversation_in_blocks(spark):
    random.seed(2)
    own = [(i, random.choice(["user", "assistant"]), f"{i} " + random.choice(["Yes.", "so", "No."])) for i in range(3000)]
    turns = spark.createDataFrame([(None, *turn) for turn in own], TURNS).repartition(5)
    reports = [conversation_repair.repair_report(turns, size).drop("conv_id").collect() for size in (16, 1 << 20)]
    assert reports[0] == reports[1] and len(reports[0]) == 1
    repaired = conversation_repair.repair_conversations(turns, 16).orderBy("at", "step").collect()
    assert [row["role"] for row in repaired] == ["user", "assistant"] * (len(repaired) // 2)
    assert hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in repaired).encode()).hexdigest() == reports[0][0]["repaired_sha256"]


def test_no_turns(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
