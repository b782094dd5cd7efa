"""Conversation repair against a plain search over all edits (turns are made up for the tests, faults included)."""

from __future__ import annotations

import functools
import hashlib
import random

from pyspark.sql import functions as F

from crumbline.llm import conversation_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and least audit over every sequence of edits, turn by turn."""

    @functools.cache
    def after(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            role, fault = turns[i : i + 2]
            steps = [("D", 3, last)]
            if fault not in "bd":
                cut = fault == "t"
                steps.append(("R", 2 + cut, NEXT[last]))
                if role == NEXT[last] or (role == "s" and last == ""):
                    steps.append(("K", cut, role))
            for letter, cost, role in steps:
                rest = after(i + 2, role, 0)
                options.append((cost + rest[0], letter + rest[1]))
        if inserted < 3:
            rest = after(i, NEXT[last], inserted + 1)
            options.append((2 + rest[0], "I" + rest[1]))
        return min(options, default=(10**9, ""))

    return after(0, "", 0)


def test_edits_equal_a_search_over_all(monkeypatch):
    chosen = random.Random(5)
    for block_turns in (8, 3):  # the second cuts most of these conversations
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
        repairer = conversation_repair.Repairer(remembered=50)
        for _ in range(700):
            turns = "".join(chosen.choice("suuaa-") + chosen.choice("....ttbd") for _ in range(chosen.randrange(11)))
            assert repairer.repair(turns)[:2] == cheapest(turns), turns


def _plain_report(turns):
    """The report of one conversation, from its turns in order."""
    numbers = [t for t, _, _ in turns if t is not None]
    seen, code = set(), ""
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        code += (role[:1] if role[:1] in NAMES else "-") + fault
    cost, audit = cheapest(code)
    lines, i, last = [], 0, ""
    for edit in audit:
        if edit == "D":
            i += 1
            continue
        role, text = NAMES[NEXT[last]], "" if edit == "I" else turns[i][2]
        role = turns[i][1] if edit == "K" else role
        i, last = i + (edit != "I"), role[0]
        lines.append(f"{role}:{text}")
    initials = code[::2]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *map(code[1::2].count, "bdt"), illegal, cost, audit, digest


def test_report_equals_a_plain_version(spark):
    chosen = random.Random(6)
    texts = ["Yes.", "No", "Why?  \n", "", " \t", "Ja: gut!", "é…", "long text " * 3000 + "."]
    rows = []
    for conv_id in range(60):
        for turn in range(chosen.randrange(1, 9)):
            number = None if chosen.random() < 0.1 else turn + 2 * (chosen.random() < 0.2)
            rows.append((conv_id, number, chosen.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), chosen.choice([*texts, None])))
    rows += rows[:9]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], "conv_id long, turn long, role string, text string, place string, code int")
    got = {row[0]: tuple(row)[1:] for row in conversation_repair.repair_report(table.repartition(3)).collect()}
    by_id = {}
    for conv_id, turn, role, text in rows:
        by_id.setdefault(conv_id, []).append((turn, role or "", text or ""))
    order = lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    assert got == {conv_id: _plain_report(sorted(turns, key=order)) for conv_id, turns in by_id.items()}
    assert conversation_repair.repair_report(table.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_pieces(spark):
    n = 9000
    turns = spark.range(n).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id"), F.lit(".")).alias("text"),
    ).where("id <> 4500")
    report = conversation_repair.repair_report(turns).collect()[0]
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 4500 + "I" + "K" * 4499
