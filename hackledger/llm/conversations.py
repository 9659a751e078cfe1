"""Repairing the turn structure of conversations.

A sound conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Blank and repeated turns must go, and a
turn that breaks off costs extra to keep. The cheapest edits are found by
dynamic programming from the last turn back. Only the cost vectors at about
the square root of all positions are stored; walking forward, the vectors of
one stretch at a time are computed again and the first edit in alphabetical
order that stays on a cheapest path is taken.

A conversation's edits depend on each other from end to end, so one task
handles it, but it holds only a few bytes for each turn: texts stream past in
order, after the plan of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = b"KRDI"
CUT_OFF = 5
_COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# States: at the start, after the system turn, after a user turn, after an assistant turn.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Role that an inserted or renamed turn gets in each state, and the state after it.
_WANTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Cost of ending in each state: missing turns are inserted.
_END = (0, 10, 5, 0)
SOUND, DOOMED, BROKEN_OFF = range(3)
_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_BATCH = 10_000
_WHITE = " \t\n\x0b\x0c\r"


def _edits(initial: str, fault: int, state: int) -> list[tuple[int, int, int]]:
    """Edits that use up a turn as (edit, cost, state after it), in alphabetical order."""
    extra = CUT_OFF if fault == BROKEN_OFF else 0
    edits = [(DELETE, _COST[DELETE], state)]
    if fault != DOOMED:
        if initial in _FOLLOWS[state]:
            edits.append((KEEP, _COST[KEEP] + extra, _FOLLOWS[state][initial]))
        edits.append((REROLE, _COST[REROLE] + extra, _WANTED[state][1]))
    return edits


# A turn's code is its initial's place here times 3 plus its fault.
_INITIALS = ("s", "u", "a", "")
_EDITS = [[_edits(i, fault, state) for state in range(4)] for i in _INITIALS for fault in range(3)]


def turn_code(role: str, fault: int) -> int:
    """One number for what matters about a turn: its role's first letter and its fault."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else ""
    return 3 * _INITIALS.index(initial) + fault


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those after it."""
    costs = [min([cost + after[to] for _, cost, to in edits]) for edits in _EDITS[code]]
    user, assistant = min(costs[2], 5 + costs[3]), min(costs[3], 5 + costs[2])
    return min(costs[0], 5 + user), min(costs[1], 5 + user), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, the first in alphabetical order."""
    stretch = isqrt(len(codes)) + 1
    vector, stored = _END, [_END]
    for at in range(len(codes) - 1, -1, -1):
        vector = _before(codes[at], vector)
        if at % stretch == 0:
            stored.append(vector)
    cost, state, audit = vector[0], 0, bytearray()
    for start in range(0, len(codes), stretch):
        part = codes[start:start + stretch]
        stored.pop()
        vectors = [stored[-1]]
        for code in reversed(part):
            vectors.append(_before(code, vectors[-1]))
        for code in part:
            here, after = vectors.pop(), vectors[-1]
            while True:
                tight = {edit: to for edit, price, to in _EDITS[code][state] if price + after[to] == here[state]}
                if 5 + here[_WANTED[state][1]] == here[state] and DELETE not in tight:
                    audit.append(INSERT)
                    state = _WANTED[state][1]
                    continue
                edit = min(tight)
                audit.append(edit)
                state = tight[edit]
                break
    while _END[state]:
        audit.append(INSERT)
        state = _WANTED[state][1]
    return cost, audit.decode()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PLAN.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    plans = []
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        first = last = before = None
        numbered = illegal = 0
        codes, faults = bytearray(), [0, 0, 0]
        for _, present, turn, role, blank, repeated, whole in rows:
            if not present:
                continue
            if turn is not None and turn != last:
                first, last, numbered = turn if first is None else first, turn, numbered + 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = role[:1]
            fault = 0 if blank else 1 if repeated else 2 if not whole else None
            if fault is not None:
                faults[fault] += 1
            codes.append(turn_code(role, SOUND if fault is None else BROKEN_OFF if fault == 2 else DOOMED))
        gaps = 0 if first is None else min(last - first + 1 - numbered, (1 << 63) - 1)
        plans.append((conversation, gaps, *faults, illegal, *cheapest_edits(bytes(codes))))
        if len(plans) == _BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*plans), types)], names)
            plans = []
    if plans:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*plans), types)], names)


def _clean(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and a digest of the text by which turns of one number are ordered."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("mark"))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the edits that repair it at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by number, nulls first, then by role and
    text digest. A null role or text counts as one space; turns with a null
    ``conv_id`` are one conversation. Each turn counts for its first fault:
    ``blank``, ``duplicate`` of an earlier turn, or ``truncated`` (no closing
    mark at its end). ``gaps`` are missing turn numbers, ``illegal`` pairs of
    neighbours that may not follow each other. ``audit`` has one letter for
    each edit: keep, rerole, delete or insert; a role that starts with none of
    s, u and a can't be kept. Conversations named in
    ``conversations`` (``conv_id``) without any turn get zeros and no edits.
    """
    clean = _clean(turns)
    end = F.rtrim("text", F.lit(_WHITE))
    narrow = clean.select("conv_id", F.lit(True).alias("present"), "turn", "role", "mark",
                          (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("whole"))
    if conversations is not None:
        none = conversations.select("conv_id").distinct().select(
            "conv_id", F.lit(False).alias("present"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
            F.lit(b"").alias("mark"), F.lit(False).alias("blank"), F.lit(False).alias("whole"))
        narrow = narrow.unionByName(none)
    # Numbering equal turns needs no further shuffle: they are in one partition already.
    equal = Window.partitionBy("conv_id", "role", "mark", "present").orderBy("turn")
    ordered = (narrow.repartition("conv_id").withColumn("repeated", F.row_number().over(equal) > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "mark", "repeated"))
    return ordered.select("conv_id", "present", "turn", "role", "blank", "repeated", "whole").mapInArrow(_plan_batches, _PLAN)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan, followed by its turns in order."""
    plan = F.struct(*[c for c in plans.columns if c != "conv_id"])
    texts = _clean(turns).select("conv_id", F.lit(None).cast(plans.select(plan.alias("p")).schema["p"].dataType).alias("plan"),
                                 "turn", "role", F.col("text").cast("binary").alias("text"), "mark")
    heads = plans.select("conv_id", plan.alias("plan"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit(b"").alias("text"), F.lit(b"").alias("mark"))
    return (texts.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("plan").isNull(), "turn", "role", "mark")
            .select("conv_id", "plan", "role", "text"))


def _apply(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, bytes]]:
    """Edit, role and text of every turn that is left after the edits."""
    state = 0
    for edit in audit.encode():
        role, text = _WANTED[state][0], b""
        if edit != INSERT:
            _, _, given, text = next(rows)
            if edit == DELETE:
                continue
            role = given if edit == KEEP else role
        state = _FOLLOWS[state][role[:1]]
        yield chr(edit), role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``plan_repairs``: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``edit``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ("conv_id", "turn", "role", "text", "edit"), (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string())
        out, size = [], 0
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            for n, (edit, role, text) in enumerate(_apply(next(rows)[1]["audit"], rows)):
                out.append((conversation, n, role, text, edit))
                size += len(text)
                if len(out) == _BATCH or size > 1 << 24:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return (_with_plans(turns, plans).mapInArrow(apply, "conv_id long, turn long, role string, text binary, edit string")
            .withColumn("text", F.col("text").cast("string")))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``: the digest of the repaired ``role:text`` lines."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            plan, lines, gap = next(rows)[1], hashlib.sha256(), b""
            for _, role, text in _apply(plan["audit"], rows):
                lines.update(gap + role.encode() + b":")
                lines.update(text)
                gap = b"\n"
            out.append({"conv_id": conversation, **plan, "repaired_sha256": lines.hexdigest()})
            if len(out) == _BATCH:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), *[(f.split()[0], pa.int64()) for f in _PLAN.split(", ")[1:-1]],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _with_plans(turns, plan_repairs(turns, conversations)).mapInArrow(digest, _PLAN + ", repaired_sha256 string")
