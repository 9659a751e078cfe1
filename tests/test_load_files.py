"""Loading event files against a model that takes one load after another. Made-up loads carry planted faults."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

import pytest

from hackledger.plans.load_files import LoadRejected, load_event_files, run_load_event_files
from hackledger.schema import STAGES, SPECS, TABLE_NAMES
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table

RECORDS = "record_id long, load_id long, table_name string, text string"
NOW = "2026-01-01 00:00:00"


def _fields(text):
    """Fields of a record by the standard reader; quoted empty fields stay apart from unquoted ones."""
    marked = re.sub(r'(?<![^,])""(?=,|\Z)', '"\x01"', text)
    return [None if f == "" else f.replace("\x01", "") for f in next(csv.reader(io.StringIO(marked, newline=""), strict=True))]


def _value(text, kind):
    if text is None or kind == "string":
        return text
    if kind in ("bigint", "int"):
        return int(text)
    if kind == "date":
        return dt.date.fromisoformat(text)
    if kind == "timestamp":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S")
    return float(text)


def _row(name, header, text):
    """A record's values, or None if it breaks a rule of its own."""
    spec = SPECS[name]
    try:
        fields = _fields(text)
        if len(fields) != len(header):
            return None
        given = dict(zip(header, fields))
        row = {c: _value(given[c], t.simpleString()) if c in given else spec.defaults.get(c, NOW if c in spec.now_defaults else None)
               for c, t in spec.columns}
    except (ValueError, csv.Error):
        return None
    bad = (any(row[c] is None for c in spec.required) or any(len(row[c] or "") > n for c, n in spec.max_length.items())
           or any(row[c] not in STAGES for c in spec.stage_columns)
           or name == "hackathon" and not (2 <= row["max_team_size"] <= 10 and row["end_date"] > row["start_date"])
           or name == "mentor" and row["max_teams"] <= 0 or name == "evaluation" and not 0 <= row["score"] < 99.995
           or any(row.get(c) and not re.fullmatch(r'\{("[^"\\]*"(,"[^"\\]*")*)?\}', row[c]) for c in ("skills", "expertise")))
    return None if bad else row


def one_by_one(records, store=None):
    """Outcome of each load, and the stored rows by table."""
    store = store or {n: [] for n in TABLE_NAMES}
    outcomes = {}
    for load in sorted({r[1] for r in records}):
        new, failed = {n: [] for n in TABLE_NAMES}, set()
        for name in TABLE_NAMES:
            texts = [r[3] for r in sorted(records) if r[1:3] == (load, name)]
            if texts:
                header = _fields(texts[0])
                if set(header) - set(SPECS[name].column_names):
                    failed.add(name)
                    continue
                new[name] = [_row(name, header, t) for t in texts[1:]]
                if None in new[name]:
                    failed.add(name)
                    new[name] = [r for r in new[name] if r]
        both = {n: store[n] + new[n] for n in TABLE_NAMES}
        for name in TABLE_NAMES:
            for key in SPECS[name].keys:
                taken = [tuple(r[c] for c in key) for r in both[name]]
                if any(taken.count(tuple(r[c] for c in key)) > 1 for r in new[name]):
                    failed.add(name)
            for fk in SPECS[name].foreign_keys:
                ids = {r["id"] for r in both[fk.parent]}
                if any(r[fk.column] not in ids for r in new[name]):
                    failed.add(name)
        sizes = {e["id"]: e["max_team_size"] for e in both["hackathon"]}
        teams = {t["id"]: sizes.get(t["hackathon_id"], 99) for t in both["team"]}
        mentors = {m["id"]: m["max_teams"] for m in both["mentor"]}
        for name, column, most in (("team_participant", "team_id", teams), ("team_mentor", "mentor_id", mentors)):
            if any(sum(x[column] == r[column] for x in both[name]) > most.get(r[column], 99) for r in new[name]):
                failed.add(name)
        if failed:
            outcomes[load] = ("rejected", min(failed, key=TABLE_NAMES.index), 0)
        else:
            store = both
            outcomes[load] = ("published", None, sum(map(len, new.values())))
    return outcomes, store


def made_up_loads(seed, loads=40):
    """Small loads whose ids are drawn from a narrow range, so that they repeat and need each other's rows."""
    r = random.Random(seed)
    heads = {n: ",".join(SPECS[n].column_names) for n in TABLE_NAMES} | {"judge": "id,full_name,email", "mentor": "id,full_name,email,max_teams"}
    records = []
    for load in range(1, loads + 1):
        base, number = load * 10, lambda: r.choice((load, load, load, r.randint(1, load))) * 10 + r.randint(0, 1)
        some = {n: set() for n in TABLE_NAMES}
        if r.random() < 0.7:
            some["hackathon"].add(f'{base},"Event, ""{base}""",1,2026-01-01,2026-01-0{r.choice("23331")},,{r.choice((2, 3))}')
            some["track"].add(f"{base},{base},AI,")
            some["team"].update(f"{base + i},{base},{base},T{i}" for i in range(2))
            some["mentor"].add(f"{base},M,m{number()}@x.test,{r.choice((1, 2, 2, 0))}")
        for _ in range(r.randint(0, 3)):
            i = number()
            some["participant"].add(f'{i},{i // 10 * 10},P,p{i}@x.test,"{{""Go""}}",,,2026-01-01 10:00:00')
        for _ in range(r.randint(0, 2)):
            some["team_participant"].add(f"{number()},{number()},Lead")
            some["team_mentor"].add(f"{number()},{number() // 10 * 10}")
        for name, lines in some.items():
            if lines:
                texts = [heads[name], *sorted(lines)]
                if r.random() < 0.02:
                    texts[-1] = r.choice((texts[-1][:4], texts[-1] + ",", "x" + texts[-1], '"' + texts[-1]))
                if r.random() < 0.01:
                    texts[0] += ",colour"
                records += [(len(records) + i, load, name, t) for i, t in enumerate(texts)]
    return records


def _check(spark, records, target, outcomes, want):
    expected, rows = want
    assert {x["load_id"]: tuple(x)[1:] for x in outcomes} == expected
    store = TableStore(spark, target)
    for name in TABLE_NAMES:
        got = store.read(name, SPECS[name].schema).collect()
        assert sorted(tuple(x[c] for c in SPECS[name].primary_key) for x in got) == sorted(
            tuple(x[c] for c in SPECS[name].primary_key) for x in rows[name]), name
        if name in ("hackathon", "mentor"):
            assert {x["id"]: (x["edition"], x["name"]) if name == "hackathon" else x["max_teams"] for x in got} == {
                x["id"]: (x["edition"], x["name"]) if name == "hackathon" else x["max_teams"] for x in rows[name]}
    return store


@pytest.mark.parametrize("seed", range(3))
def test_made_up_loads_in_two_runs(spark, scratch, seed):
    """The second run finds the first one's rows in the store; handing everything in again changes nothing."""
    records = made_up_loads(seed)
    df = spark.createDataFrame(records, RECORDS)
    target = f"{scratch}/store"
    cut = 25 if seed else 40
    want = one_by_one(records)
    assert {"published", "rejected"} == {o[0] for o in want[0].values()}
    first = load_event_files(df.where(f"load_id <= {cut}"), target, NOW).collect()
    second = load_event_files(df, target, NOW).collect()
    store = _check(spark, records, target, first + second, want)
    assert load_event_files(df, target, NOW).count() == 0 and len(store.commits()) == (2 if seed else 1)
    top = store.commits()[-1]["notes"]["largest_ids"]
    assert top["team"] == max(x["id"] for x in want[1]["team"])
    reasons = store.read("load_failure", "load_id long, table_name string, reason string, records long").collect()
    assert {x["load_id"] for x in reasons} == {i for i, o in want[0].items() if o[0] == "rejected"}


def test_strict_mode_stops_at_the_first_rejected_load(spark, scratch):
    records = made_up_loads(1)
    expected, _ = one_by_one(records)
    first = min(i for i, o in expected.items() if o[0] == "rejected")
    with pytest.raises(LoadRejected, match=f"load {first} "):
        load_event_files(spark.createDataFrame(records, RECORDS), scratch, NOW, strict=True)
    known = TableStore(spark, scratch).read("load_outcome", "load_id long, outcome string").collect()
    assert {x["load_id"] for x in known} == {i for i in expected if i < first}


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_sample_loads(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    records = [tuple(r) for r in read_table(spark, folder, "load_record").select("record_id", "load_id", "table_name", "text").collect()]
    outcomes = run_load_event_files(spark, folder, scratch).collect()
    _check(spark, records, scratch, outcomes, one_by_one(records))
