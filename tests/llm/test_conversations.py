"""Conversation repair against an exhaustive search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from hackledger.llm.conversations import BROKEN_OFF, DOOMED, SOUND, cheapest_edits, plan_repairs, repair_report, repaired_turns, turn_code

TURNS = "conv_id long, turn long, role string, text string"
SOUND_ORDER = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns):
    """Uniform-cost search over edit strings, cheapest and then alphabetically first. ``turns``: (role, fault)."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, initials = heapq.heappop(queue)
        if at == len(turns) and SOUND_ORDER.fullmatch(initials):
            return cost, audit
        steps = [(5, "I", at, i) for i in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            more = 5 if fault == BROKEN_OFF else 0
            steps.append((2, "D", at + 1, ""))
            if fault != DOOMED:
                steps += [(more, "K", at + 1, role[:1] or "?")] + [(1 + more, "R", at + 1, i) for i in "ua"]
        for price, edit, to, initial in steps:
            if re.fullmatch("s?(ua)*u?", initials + initial):
                heapq.heappush(queue, (cost + price, audit + edit, to, initials + initial))


@pytest.mark.parametrize("length", range(4))
def test_all_short_conversations(length):
    for turns in itertools.product(itertools.product(("system", "user", "assistant", "tool"), (SOUND, DOOMED, BROKEN_OFF)), repeat=length):
        assert cheapest_edits(bytes(turn_code(*t) for t in turns)) == cheapest_by_search(turns), turns


def test_random_conversations():
    r = random.Random(4)
    for _ in range(150):
        turns = [(r.choice(("system", "user", "user", "assistant", "assistant", "x")), r.choice((0, 0, 0, 1, 2))) for _ in range(r.randint(4, 9))]
        assert cheapest_edits(bytes(turn_code(*t) for t in turns)) == cheapest_by_search(turns), turns


def _expected(turns):
    """Report of one conversation, judged turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    seen, judged, faults = set(), [], [0, 0, 0]
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, SOUND if fault is None else BROKEN_OFF if fault == 2 else DOOMED))
        if fault is not None:
            faults[fault] += 1
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit = cheapest_by_search(judged)
    left, rows = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            left.append((role if edit == "K" else "assistant" if left and left[-1][0][0] == "u" else "user", text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, audit, digest), left


def test_report_and_repaired_turns(spark):
    r = random.Random(9)
    texts = ["Hello there.", "Is it so?", "yes", " \t", "", "Grüße!\n", "Fine. "]
    conversations = {c: [(t if r.random() < 0.9 else None, r.choice(("system", "user", "assistant", "user", "assistant", "")), r.choice(texts))
                         for t in sorted(r.sample(range(12), r.randint(1, 7)))] for c in range(60)}
    for turns in conversations.values():
        # At most one turn without a number, so that the order is known.
        nulls = [i for i, t in enumerate(turns) if t[0] is None]
        for i in nulls[1:]:
            turns[i] = (20 + i, *turns[i][1:])
        if r.random() < 0.3:
            turns.append(turns[-1])
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, TURNS).selectExpr("*", "'clash' AS mark", "1 AS plan", "2 AS present")
    ids = spark.createDataFrame([(i,) for i in range(62)], "conv_id long")
    got = {x[0]: tuple(x[1:]) for x in repair_report(df, ids).collect()}
    want = {c: _expected(turns) for c, turns in conversations.items()}
    assert got == {c: w[0] for c, w in want.items()} | {c: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for c in (60, 61)}

    after = {}
    for x in repaired_turns(df, plan_repairs(df)).orderBy("conv_id", "turn").collect():
        after.setdefault(x["conv_id"], []).append((x["role"], x["text"]))
    assert after == {c: w[1] for c, w in want.items() if w[1]}


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, None, None, "x."), (1, -(1 << 63), "user", None), (1, (1 << 63) - 1, "user", "x.")]
    got = {x["conv_id"]: x for x in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {None, 1} and got[None]["blank"] == 1 and got[1]["gaps"] == (1 << 63) - 1
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversation():
    """A very long made-up conversation: the plan stays right across all stored vectors."""
    codes = bytes(turn_code(("user", "assistant")[i % 2], SOUND) for i in range(100_000))
    assert cheapest_edits(codes) == (0, "K" * 100_000)
    cost, audit = cheapest_edits(codes[:50_001] + codes[50_000:])
    assert (cost, len(audit)) == (2, 100_001) and audit.count("D") == 1
