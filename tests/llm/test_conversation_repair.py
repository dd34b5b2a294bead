"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from h2olake.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, copy long, fault string"


def search(rows):
    """Cheapest and first audit with its repaired turns, by trying every edit in order of (cost, letters)."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, i, kept = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in kept)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        nexts = []
        if audit.count("I") < 6:
            nexts += [(2, "I", i, (r, "")) for r in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            nexts.append((3, "D", i + 1, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                nexts += [(extra, "K", i + 1, (role, text))] + [(2 + extra, "R", i + 1, (r, text)) for r in ("user", "assistant")]
        for more, letter, at, turn in nexts:
            heapq.heappush(queue, (cost + more, audit + letter, at, kept + ((turn,) if turn else ())))


def judged(rows):
    """Role, text and first fault of each turn in order."""
    rows = sorted(((t is not None, t or 0, r or " ", x or " ") for t, r, x in rows))
    out = []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        seen = any((role, text) == o[:2] for o in out)
        out.append((role, text, "blank" if not end else "duplicate" if seen else "" if end in ".!?" else "truncated"))
    return out


def conversations(seed, n):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why", "", " \n", None, "It is. ", "So it goes ", "a?"]
    made = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for i in range(n)}
    made[n] = [(i, "user" if i % 2 else "assistant", f"turn {i}" + "." * (i % 3)) for i in range(7)]
    return made


@pytest.mark.parametrize("held", [40, conversation_repair.HELD_CHARACTERS])
def test_repairs_match_a_full_search(spark, held):
    made = conversations(2, 150)
    rows = [(c, *turn, 5, "x") for c, turns in made.items() for turn in turns]
    df = spark.createDataFrame(rows, SCHEMA)
    report = {r.conv_id: r for r in conversation_repair.repair_report(df, held).collect()}
    repaired = {c: [] for c in made}
    for r in sorted(conversation_repair.repair_conversations(df, held).collect(), key=lambda r: r.place):
        repaired[r.conv_id].append((r.role, r.text))
    assert report.keys() == made.keys()
    for c, turns in made.items():
        want = judged(turns)
        cost, audit, kept = search(want)
        got = report[c]
        assert (got.cost, got.audit) == (cost, audit), (want, got)
        assert repaired[c] == list(kept)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [got.blank, got.duplicate, got.truncated] == [sum(f == k for *_, f in want) for k in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in turns if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[:1] for r, *_ in want]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_giant_null_and_empty_conversations(spark):
    rows = [(None, i, "user" if i % 2 else "assistant", f"{i} " * 50 + ".", None, None) for i in range(1, 30001)] + [(2**60, 1, "system", "Be kind.", None, None)]
    report = {r.conv_id: r for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA), 100_000).collect()}
    assert report[None].audit == "K" * 30000 and report[None].cost == 0
    assert (report[2**60].audit, report[2**60].cost) == ("D", 3)
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(empty).collect() == conversation_repair.repair_conversations(empty).collect() == []
