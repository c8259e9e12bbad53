"""Repair of conversations, compared with a search over all edits.  All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from mrrflow.llm.dialogue import repair_conversations

FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def least_repair(rows):
    """Cost, audit and lines of the cheapest repair: the best way to each role so far, turn by turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        first = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        faults.append(first)
        seen.add((role, text))

    def insert(best):
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                keep_least(best, DUE[last][0], (cost + 2, audit + "I", [*lines, DUE[last] + ":"]))
        return best

    def keep_least(best, last, way):
        if last not in best or way[:2] < best[last][:2]:
            best[last] = way

    best = insert({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, lines) in best.items():
            keep_least(after, last, (cost + 3, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                keep_least(after, role[:1], (cost, audit + "K", [*lines, f"{role}:{text}"]))
            keep_least(after, DUE[last][0], (cost + 2, audit + "R", [*lines, f"{DUE[last]}:{text}"]))
        best = insert(after)
    cost, audit, lines = min((best[last] for last in ("", "a") if last in best), key=lambda way: way[:2])
    numbers = [n for n, _, _ in rows if n is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(3)
    roles = ["system", "user", "assistant", "tool", None, ""]
    texts = ["a.", "b", "", " ", "c!", "d?", "e. ", "f .g", None, "é", " "]
    rows = [(rng.choice([None, *range(8)]), rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x") for _ in range(250)]
    rows += [(99, i // 2, rng.choice(roles[1:4]), f"t{i}" + rng.choice([".", "", "!"]), "x") for i in range(400)]
    rows += [(77, None, "user", "the same.", "x")] * 60
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


@pytest.mark.parametrize("piece", [4096, 3, 1])
def test_least_repair_of_whole_and_cut_conversations(turns, piece):
    by_id = defaultdict(list)
    for r in turns.collect():
        by_id[r.conv_id].append((r.turn, " " if r.role is None else r.role, " " if r.text is None else r.text))
    found = repair_conversations(turns, piece=piece).collect()
    assert len(found) == len(by_id)
    for r in found:
        rows = sorted(by_id[r.conv_id], key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        assert tuple(r[f] for f in FIELDS) == least_repair(rows), r.conv_id


def test_conversations_without_turns(spark, turns):
    ids = spark.createDataFrame([(1234,), (1234,)], "conv_id long")
    (row,) = repair_conversations(turns.limit(0), ids=ids).collect()
    assert tuple(row) == (1234, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(turns.limit(0)).count() == 0
