"""Conversation repair against a plain walk over all states."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from keypool.llm import conversation_repair
from keypool.llm.conversation_repair import conversation_hashes, repair_conversations
from keypool.llm.edit_search import ENDS, START, extended, part_edits

SCHEMA = "conv_id long, turn long, role string, text string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def walked(codes: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, turn by turn from the first."""

    def inserted(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                best[DUE[state]] = min(best.get(DUE[state], (9**9, "")), (cost + 3, letters + "I"))
        return best

    best = inserted({"": (0, "")})
    for initial, fault in codes:
        found = {}
        for state, (cost, letters) in best.items():
            options = [(state, 4, "D")]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                options.append((DUE[state], 3 + extra, "R"))
                if (state == "" and initial in "su") or state + initial in ("su", "ua", "au"):
                    options.append((initial, extra, "K"))
            for there, price, letter in options:
                found[there] = min(found.get(there, (9**9, "")), (cost + price, letters + letter))
        best = inserted(found)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("seed", range(4))
def test_search_from_both_sides_finds_the_least_edits(seed):
    r = random.Random(seed)
    for _ in range(300):
        codes = [r.choice("suax") + r.choice("---tbd") for _ in range(r.randint(1, 12))]
        reached = {START: (0, "")}
        cut = r.randint(1, len(codes))
        for at, to in ((0, cut), (cut, len(codes))):
            if at < to:
                reached = extended(reached, part_edits("".join(codes[at:to]), at == 0))
        assert min(reached[e] for e in ENDS if e in reached) == walked(codes), codes


def expected(rows: list[tuple]) -> dict:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, codes = set(), []
    for _, role, text in rows:
        kept = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "b" if not kept else "d" if (role, text) in seen else "-" if kept[-1] in ".!?" else "t"
        seen.add((role, text))
        codes.append((role[0] if role[:1] in ("s", "u", "a") else "x") + fault)
    cost, audit = walked(codes)
    turns, left, state = [], iter(rows), ""
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter != "D":
            state = role[0] if letter == "K" else DUE[state]
            turns.append((role if letter == "K" else {"u": "user", "a": "assistant"}[state], text))
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        "blank": sum(c[1] == "b" for c in codes),
        "duplicate": sum(c[1] == "d" for c in codes),
        "truncated": sum(c[1] == "t" for c in codes),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": turns,
    }


def invented(seed: int) -> dict[int, list[tuple]]:
    """Made-up turns with nulls, repeats and gaps; conversation 0 holds a third of them."""
    r = random.Random(seed)
    talks: dict[int, list[tuple]] = {}
    for i in range(600):
        text = r.choice([None, "", " \n", "Yes.", "yes", "No!\n ", "cut off", f"Reply {i}.", "é?" * r.choice([1, 40])])
        turn = (None, r.randint(0, 300), i)[min(2, r.randint(0, 12))]
        talks.setdefault(0 if i % 3 == 0 else r.randint(1, 60), []).append((turn, r.choice([None, "user", "assistant", "system", "tool"]), text))
    return talks


@pytest.mark.parametrize("part", [4, 512])
def test_reports_and_repaired_turns(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    talks = invented(part)
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA + ", number int").repartition(6))
    turns: dict[int, list] = {}
    for r in repair.turns.orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r.asDict() | {"turns": turns.get(r.conv_id, [])} for r in repair.report.collect()}
    assert found == {c: {"conv_id": c} | expected(rows) for c, rows in talks.items()}
    hashes = {r.conv_id: r.repaired_sha256 for r in conversation_hashes(repair.turns).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in t).encode()).hexdigest() for c, t in turns.items()}


def test_tables_without_turns_and_conversations_without_id(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).report.count() == 0
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA.replace("conv_id long", "conv_id int")))
    assert [(r.conv_id, r.audit) for r in repair.report.collect()] == [(None, "KK")]
    assert sorted(r.text for r in repair.turns.collect()) == ["Hello.", "Hi."]
