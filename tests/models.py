"""One-request-at-a-time Python models of the write rules, for comparison with the set-based jobs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STAGES = ("Idea", "Approved", "In Development", "Delivered", "Evaluated")


def quota(requests, stored_pairs, limit_of, parent_ok, group_index):
    """requests: (seq, a, b) sorted by seq; pair = (a, b); group = pair[group_index]."""
    held = set(p for p in stored_pairs if None not in p)
    count = {}
    for a, b in held:
        g = (a, b)[group_index]
        count[g] = count.get(g, 0) + 1
    out = {}
    for seq, a, b in requests:
        g = (a, b)[group_index]
        limit = limit_of(g)
        before = count.get(g, 0)
        if limit is not None and before >= limit:
            out[seq] = "capacity"
        elif (a, b) in held:
            out[seq] = "duplicate"
        elif not parent_ok(a, b):
            out[seq] = "missing_parent"
        else:
            out[seq] = "admitted"
            held.add((a, b))
            count[g] = before + 1
    return out


def status_updates(requests, stored):
    """requests: (seq, project_id, status, requested_at) sorted by seq; stored: id -> status."""
    current = dict(stored)
    out = {}
    for seq, pid, status, at in requests:
        if status not in STAGES or at is None:
            out[seq] = ("rejected", False)
        elif pid not in current:
            out[seq] = ("ignored", False)
        else:
            logged = current[pid] != status
            current[pid] = status
            out[seq] = ("applied", logged)
    return out


def parse_score(raw):
    if raw is None:
        return False, None
    t = raw.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return True, None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return True, None
    if abs(v) > Decimal("99.99"):
        return True, None
    return False, v


def submissions(requests, projects, judges, scored_pairs):
    """requests: (seq, team_id, judge_id, raw) by seq; projects: (id, team_id, status) rows."""
    owner = {}
    status = {}
    for pid, team, st in projects:
        if team not in owner or pid < owner[team]:
            owner[team] = pid
        status[pid] = st
    pairs = set(scored_pairs)
    out = {}
    for seq, team, judge, raw in requests:
        bad, score = parse_score(raw)
        pid = owner.get(team)
        if bad:
            out[seq] = "bad_score"
        elif pid is None:
            out[seq] = "no_project"
        elif status[pid] != "Delivered":
            out[seq] = "wrong_status"
        elif score is None or score < 0:
            out[seq] = "invalid_score"
        elif judge is None or judge not in judges:
            out[seq] = "unknown_judge"
        elif (pid, judge) in pairs:
            out[seq] = "duplicate"
        else:
            out[seq] = "accepted"
            pairs.add((pid, judge))
            status[pid] = "Evaluated"
    return out


def stages_and_scores(requests, projects, judges, scored_pairs):
    """Stage updates and submissions interleaved in seq order.

    requests: (seq, kind, project_id, status, requested_at, team_id, judge_id, raw_score) by seq.
    Returns seq -> (outcome, logged).
    """
    owner, status = {}, {}
    for pid, team, st in projects:
        if team not in owner or pid < owner[team]:
            owner[team] = pid
        status[pid] = st
    pairs = set(scored_pairs)
    out = {}
    for seq, kind, pid, st, at, team, judge, raw in requests:
        if kind == "set_status":
            if st not in STAGES or at is None:
                out[seq] = ("rejected", False)
            elif pid not in status:
                out[seq] = ("ignored", False)
            else:
                out[seq] = ("applied", status[pid] != st)
                status[pid] = st
        else:
            bad, score = parse_score(raw)
            p = owner.get(team)
            if bad:
                o = "bad_score"
            elif p is None:
                o = "no_project"
            elif status[p] != "Delivered":
                o = "wrong_status"
            elif score is None or score < 0:
                o = "invalid_score"
            elif judge is None or judge not in judges:
                o = "unknown_judge"
            elif (p, judge) in pairs:
                o = "duplicate"
            else:
                o = "accepted"
                pairs.add((p, judge))
                status[p] = "Evaluated"
            out[seq] = (o, o == "accepted")
    return out
