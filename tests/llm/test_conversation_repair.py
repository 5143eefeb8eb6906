"""Repairs of conversations against trying all edits.  The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from estatelens.llm import conversation_repair as repair
from estatelens.llm.edit_search import edit_table, illegal_pairs, whole_conversation


def cheapest_of_all(turns: str) -> tuple[int, str]:
    """Try every way to keep, change or delete each turn, and fill in what is missing."""
    ways = []
    for roles in product(*([None] if t == "x" else [None, t.lower(), "u", "a"] for t in turns)):
        cost, edits, last = 0, "", ""
        for turn, role in zip([*turns, None], [*roles, "end"], strict=True):
            if role is None:
                cost, edits = cost + 2, edits + "D"
                continue
            if role == "end":
                missing = last in ("s", "u") and ("ua" if last == "s" else "a") or ""
            elif role == "s":
                missing = "" if last == "" else None
            else:
                missing = {"u": {"u": "a"}, "a": {"": "u", "s": "u", "a": "u"}}.get(role, {role: None}).get(last, "" if role in "ua" else None)
            if missing is None:
                break
            cost, edits, last = cost + 5 * len(missing), edits + "I" * len(missing), role
            if role != "end":
                kept = turn.lower() == role
                cost, edits = cost + (not kept) + 5 * turn.isupper(), edits + ("K" if kept else "R")
        else:
            ways.append((cost, edits))
    # An added turn may stand before or after deleted ones at the same cost; the least order counts.
    least = min(cost for cost, _ in ways)
    return min((cost, re.sub("[ID]{2,}", lambda m: "".join(sorted(m[0])), edits)) for cost, edits in ways if cost == least)


def test_edits_are_the_cheapest():
    rng = random.Random(7)
    for k in range(400):
        turns = "".join(rng.choice("uuuaaasoUASOx") for _ in range(k % 7))
        cuts = sorted(rng.randint(0, len(turns)) for _ in range(2))
        parts = [turns[: cuts[0]], turns[cuts[0] : cuts[1]], turns[cuts[1] :]]
        assert whole_conversation([edit_table(turns)]) == whole_conversation(list(map(edit_table, parts))) == cheapest_of_all(turns), turns
    assert (illegal_pairs("suaua"), illegal_pairs("usaauo"), illegal_pairs("")) == (0, 4, 0)


def report_of(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    return {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Hello!", ""),
        (2, 0, "user", "One.", ""), (2, 1, "user", " \t\n", ""), (2, 4, "assistant", "Two.\n", ""), (2, 4, "assistant", "Two.\n", ""),
        (3, 5, "user", "Cut off", ""), (3, 6, "assistant", "Whole.", ""),
        (4, None, None, None, ""), (4, None, "user", "", ""),
        (5, 1, "tool", "Said.", ""), (5, 2, "user", "Said.", ""),
        (None, 1, "user", "No conversation.", ""),
    ]
    found = report_of(spark, rows)
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hello!")),
        2: (2, 1, 1, 0, 2, 4, "KDKD", digest("user:One.", "assistant:Two.\n")),
        3: (0, 0, 0, 1, 0, 4, "DD", digest()),
        4: (0, 2, 0, 0, 1, 4, "DD", digest()),
        5: (0, 0, 0, 0, 1, 2, "RR", digest("user:Said.", "assistant:Said.")),
    }


def test_long_conversations_are_repaired_in_stretches(spark):
    rng = random.Random(8)
    said = [(rng.choice(["user", "assistant"]), f"Turn {k}{rng.choice(['.', '.', '.', ''])}") for k in range(1500)]
    found = report_of(spark, [(7, k, role, text, "") for k, (role, text) in enumerate(said)] + [(8, 1, "user", "x" * 2_000_000, "")])
    cost, audit = whole_conversation([edit_table("".join(role[0] if text.endswith(".") else role[0].upper() for role, text in said))])
    assert found[7][5:7] == (cost, audit)
    lines, left = [], iter(said)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit != "D":
            lines.append(f"{['user', 'assistant'][len(lines) % 2]}:{text}")
    assert found[7][7] == digest(*lines)
    assert found[8][5:7] == (2, "D")


def test_no_turns(spark):
    assert report_of(spark, []) == {}
