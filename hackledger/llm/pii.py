"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Spans in a standard notation are found by fixed patterns and checks and are
always reported. People also write such data in other ways: a number without
its country sign, digits split by dots, an address with the at sign spelled
out. Generators with high recall propose spans for these too, and boosted
trees judge each proposal by its format and context. The trees learn from
cases with a known answer: standard spans rewritten into other notations where
they stand, and look-alikes that fail the checks. Numbers without an answer are
left out, so other notations may be as common as they like. A proposal is
reported if its chance reaches its kind's threshold, which is set for precision
on known cases that the trees have not seen.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.boosting import BoostedTrees, boost
from hackledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digit runs are taken whole: no match can start or stop inside one, so long runs cost no retries.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_AT = re.compile(r" ?[(\[]at[)\]] ?", re.I)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++", re.I)
_GROUP = re.compile("[0-9]++")
_GAP = re.compile("[ ().,/-]{1,3}")
_GAP_BEFORE = re.compile(r"(?<=[0-9])[ ().,/-]{1,3}\Z")
_GAP_AFTER = re.compile(r"[ ().,/-]{1,3}(?=[0-9])")
_CASES = "array<array<double>>"
#: Answers of known cases: the value itself, something else that looks like it, or a wrong piece of digits.
RIGHT, LOOKALIKE, CUT = 1.0, 0.0, -1.0
#: Largest size told apart; numbers are shorter, so only addresses have more digits.
_MOST = 20
#: Place of the check's outcome among the features.
_CHECKED = 10
_HINTS = {
    "email": re.compile(r"mail|contact|write|schreib|correo", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|adress", re.I),
    "card": re.compile(r"card|visa|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobil|fax|ruf", re.I),
}


def passes_luhn(digits: str) -> bool:
    """Check digit test of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _local_start(text: str, at: int, floor: int) -> int:
    while at > floor and text[at - 1] in _LOCAL:
        at -= 1
    return at


def standard_spans(text: str) -> list[Span]:
    """Spans in standard notation as (start, end, kind), leftmost first and without overlap inside a kind."""
    spans: list[Span] = []
    at, floor = text.find("@"), 0
    while at >= 0:
        start, domain = _local_start(text, at, floor), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            spans.append((start, domain.end(), "email"))
            floor = domain.end()
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m[0].split("."))):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) < 40 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return spans


def _number_proposals(text: str) -> Iterator[Span]:
    """Every run of neighbouring digit groups with as many digits as a kind has; at most 19 runs start at a group."""
    groups = [m.span() for m in _GROUP.finditer(text)]
    for i, (start, _) in enumerate(groups):
        digits = 0
        for j in range(i, len(groups)):
            a, end = groups[j]
            digits += end - a
            if digits > 19 or j > i and not _GAP.fullmatch(text, groups[j - 1][1], a):
                break
            if j == i + 3 and digits <= 12:
                yield start, end, "ip"
            if digits >= 13:
                yield start, end, "card"
            if 9 <= digits <= 15:
                yield start, end, "phone"


def proposals(text: str) -> Iterator[Span]:
    """Spans that might be personal data in any notation; they may overlap."""
    floor = 0
    for m in _SPELLED_AT.finditer(text):
        start, domain = _local_start(text, m.start(), floor), _SPELLED_DOMAIN.match(text, m.end())
        if start < m.start() and domain:
            yield start, domain.end(), "email"
            floor = domain.end()
    yield from _number_proposals(text)


def _glued(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalnum() or text[at] in "\"'=_#%")


def _in_list(gap: str) -> bool:
    return "," in gap or "/" in gap or ") (" in gap


def _passes(digits: str, groups: list[str], domain: str, kind: str) -> bool:
    """The check that a kind's values pass in any notation; phone numbers have none."""
    return {"email": domain.isalpha() and len(domain) > 1, "ip": all(len(g) <= 3 and int(g) <= 255 for g in groups),
            "card": kind == "card" and passes_luhn(digits), "phone": True}[kind]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, without the marks that standard notation requires."""
    start, end, kind = span
    value = text[start:end]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    gaps = re.split("[0-9]+", value)[1:-1]
    before, after = _GAP_BEFORE.search(text, max(0, start - 4), start), _GAP_AFTER.match(text, end)
    return [
        *(float(kind == k) for k in KINDS),
        *(min(size, _MOST) for size in (len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1])),
        float(_passes(digits, groups, re.split("[^A-Za-z0-9-]+", value)[-1], kind)),
        float(_glued(text, start - 1)), float(_glued(text, end)), float(bool(_HINTS[kind].search(text, max(0, start - 30), start))),
        float(any(map(_in_list, gaps))), float(all("." in g or "-" in g for g in gaps)),
        *(0.0 if m is None else 1.0 + _in_list(m[0]) for m in (before, after)),
    ]


@dataclass
class SpanModel:
    """Trees that judge proposals, and each kind's threshold."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _apart(spans: Iterable[Span], others: list[Span]) -> Iterator[Span]:
    """The spans that overlap none of the others."""
    others = sorted(others)
    starts, ends = [o[0] for o in others], list(accumulate((o[1] for o in others), max))
    for span in spans:
        i = bisect_left(starts, span[1])
        if i == 0 or ends[i - 1] <= span[0]:
            yield span


def personal_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Standard spans, and the accepted proposals that overlap none of them nor a likelier proposal."""
    base = standard_spans(text)
    likely: list[tuple[float, Span]] = []
    for some in batched(_apart(proposals(text), base), 10_000):
        chances = model.trees.chance(np.array([features(text, s) for s in some]))
        likely += [(-c, s) for c, s in zip(chances.tolist(), some) if c >= model.thresholds[s[2]]]
    added: list[Span] = []
    for _, span in sorted(likely, key=lambda c: (c[0], c[1][0] - c[1][1], c[1])):
        i = bisect_left(added, (span[1],))
        if i == 0 or added[i - 1][1] <= span[0]:
            insort(added, span)
    return base, added


def other_notations(value: str, kind: str) -> list[str]:
    """A standard value as people also write it."""
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    if kind == "email":
        name, domain = value.split("@")
        return [f"{name} (at) {domain}", f"{name}[at]{domain}", f"{name} (at) {domain.replace('.', ' (dot) ')}"]
    if kind == "ip":
        return [gap.join(groups) for gap in (" . ", "-", ". ")]
    if kind == "card":
        return [gap.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for gap in (".", " - ", "  ")]
    local = value[1 + len(groups[0]):].lstrip(" .-)")
    return [value[1:], "00" + value[1:], " ".join(groups), ".".join(groups), digits,
            *([local, ".".join(groups[1:])] if len(digits) - len(groups[0]) >= 9 else [])]


def _rewritten(text: str, span: Span) -> Iterator[list[float]]:
    """Proposals around a standard span in other notations, alone and in a list of three."""
    start, end, kind = span
    before, after = text[max(0, start - 40):start], text[end:end + 40]
    for i, value in enumerate(other_notations(text[start:end], kind)):
        first = 0 if kind == "email" else re.search("[0-9]", value).start()
        for gap, times in (("", 1), ((", ", " / ")[i % 2], 3)):
            near = before + gap.join([value] * times) + after
            places = [len(before) + k * len(value + gap) for k in range(times)]
            right = {(at + first, at + len(value), kind) for at in places}
            whole = {s[:2] for s in right}
            for s in proposals(near):
                if s[0] < len(near) - len(after) and len(before) < s[1]:
                    yield [RIGHT if s in right else LOOKALIKE if s[:2] in whole else CUT, *features(near, s)]


def known_cases(text: str) -> Iterator[list[float]]:
    """Answer and features of every case in a text whose answer is known."""
    base = standard_spans(text)
    for span in base:
        yield from _rewritten(text, span)
    for span in _apart(proposals(text), base):
        start, end, kind = span
        x = features(text, span)
        if not x[_CHECKED] or _glued(text, start - 1) and _glued(text, end):
            yield [LOOKALIKE, *x]
        if kind == "card" and not x[_CHECKED] and text[start:end].isdigit():
            # A number that is no card is no phone number either when it is cut to the length of one.
            near = text[max(0, start - 40):start + 10] + text[end:end + 1]
            yield [LOOKALIKE, *features(near, (min(start, 40), min(start, 40) + 10, "phone"))]


def _made_cases(count: int = 80) -> Iterator[list[float]]:
    """Known cases of made-up texts, so that every kind can be judged in a corpus without standard spans."""
    r = random.Random(4)
    number = lambda k: "".join(r.choices("0123456789", k=k))
    for _ in range(count):
        card = next(c for c in iter(lambda: "4" + number(15), None) if passes_luhn(c))
        for hint, value in (("mail", f"{r.choice('abc')}.{number(2)}@mail.example.com"), ("server", ".".join(str(r.randrange(256)) for _ in range(4))),
                            ("card", card), ("call", f"+{r.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}"),
                            ("phone", f"+{r.randint(1, 99)} {number(r.randint(2, 4))} {number(r.randint(6, 8))}")):
            yield from known_cases(f"so {r.choice((hint, 'the'))} {value} and")
        day = f"20{number(2)}-{r.randint(10, 12)}-{r.randint(10, 28)}"
        few = [str(r.randrange(256)) for _ in range(4)]
        for value in (number(r.randint(9, 15)), f"{day} {r.randint(10, 23)}", f"{day}, {day}", f"{number(1)}.{number(10)}", " ".join(few), ", ".join(few),
                      f"{r.randint(1, 9)},{number(3)},{number(3)},{number(3)}", " ".join(number(4) for _ in range(6)), f"two (at) {number(2)}.{number(2)}"):
            text = f"so {r.choice(('order', 'the'))} {value} and"
            low = len(text) - len(f"{value} and")
            for s in proposals(text):
                yield [LOOKALIKE if s[:2] == (low, low + len(value)) else CUT, *features(text, s)]


def precise_threshold(chances: np.ndarray, known: np.ndarray, count: np.ndarray, precision: float) -> float:
    """Lowest threshold from a half up with the precision, for as many right as wrong cases; the most precise one if none has it."""
    steps = np.unique(np.append(chances[known & (chances > 0.5)], 0.5))

    def accepted(mine: np.ndarray) -> np.ndarray:
        order = np.argsort(chances[mine])
        below = np.append(0, np.cumsum(count[mine][order]))
        return 1 - below[np.searchsorted(chances[mine][order], steps)] / max(below[-1], 1)

    hits, slips = accepted(known), accepted(~known)
    reached = hits / np.maximum(hits + slips, 1e-12)
    return float(steps[np.argmax(reached >= min(precision, reached.max()))])


def fit_spans(docs: DataFrame, precision: float = 0.95) -> SpanModel:
    """Learn from the known cases of all documents.

    A quarter of the documents is held out to set each kind's threshold. Equal
    cases are counted in Spark and fetched once with their count. Features are
    small whole numbers, so there are few different cases however many
    documents there are.
    """
    found = F.pandas_udf(lambda texts: texts.map(lambda t: list(known_cases(t))), _CASES)(F.coalesce("text", F.lit("")))
    rows = (docs.select((F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held"), F.explode(found).alias("x"))
            .groupBy("held", "x").agg(F.count("*").alias("n")).orderBy("x", "held").toPandas())
    made, times = np.unique(np.array(list(_made_cases())), axis=0, return_counts=True)
    x = np.array(rows["x"].tolist() + made.tolist(), float)
    held = np.append(rows["held"].to_numpy(bool), np.arange(len(made)) % 4 == 0)
    count = np.append(rows["n"].to_numpy(float), times)
    answer, weight = x[:, 0], np.zeros(len(x))
    kinds = {kind: x[:, 1 + i] == 1 for i, kind in enumerate(KINDS)}
    for mine in kinds.values():
        for a in (RIGHT, LOOKALIKE, CUT):
            # Every kind and answer weighs the same, however often it occurs.
            same = ~held & mine & (answer == a)
            weight[same] = 1000 * count[same] / count[same].sum()
    trees = boost(x[~held, 1:], (answer[~held] == RIGHT).astype(float), weight=weight[~held])
    chances = trees.chance(x[:, 1:])
    # Wrong pieces lose to the whole value beside them, so thresholds only have to keep look-alikes out.
    return SpanModel(trees, {kind: precise_threshold(chances[m], answer[m] == RIGHT, count[m], precision)
                             for kind, mine in kinds.items() for m in [held & mine & (answer != CUT)]})


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of every whole text: ``doc_id``, ``base`` and ``spans``.

    Both are lists ``kind:start:end`` in code points, end exclusive, by start
    and then by kind; ``base`` has the standard spans only. A null text is
    empty and has no spans. Only ``doc_id`` and ``text`` are read; repeated
    rows give repeated results.
    """
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [personal_spans(t, model) for t in texts]
        return pd.DataFrame({"base": [_listed(b) for b, _ in found], "spans": [_listed(b + a) for b, a in found]})

    result = F.pandas_udf(find, "base string, spans string")(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", result.alias("r")).select("doc_id", "r.*")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace every span by its kind in brackets: ``doc_id`` and ``text``. Where spans overlap, the first one's mark stands."""
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, end = [], 0
            for a, b, kind in sorted(sum(personal_spans(text, model), [])):
                if a >= end:
                    parts += [text[end:a], f"[{kind}]"]
                end = max(end, b)
            out.append("".join(parts) + text[end:])
        return pd.Series(out)

    return docs.select("doc_id", F.pandas_udf(clean, "string")(F.coalesce("text", F.lit(""))).alias("text"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Standard spans of each kind counted, their digest, and all spans, for every document of the folder.

    ``n_spans`` counts all spans, so it also has those in other notations.
    """
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    counts = [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans",
                        F.regexp_count("spans", F.lit("[a-z]:")).cast("long").alias("n_spans"))
