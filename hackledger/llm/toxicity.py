"""Toxicity from a weighted finite-state grammar over clauses.

Words are mapped to classes: insult, threat, target (who is addressed),
negation and reported speech. For each class a small transducer reads a
clause and notes what it saw; composed, they are one automaton whose final
state names the clause's pattern, such as an insult at someone or a denied
insult, and weighs what the clause says. A document adds up its clauses'
weighted insults and threats, and a logistic curve turns the sums into a score.

The general words are listed below. Which further words insult is learned from
labelled documents: words and word stems that occur in toxic documents and
almost never in others, each weighted by that evidence. How much the
evidence counts overall is fitted on the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.labels import held_out, training_rows
from hackledger.session import materialize
from hackledger.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORTED = range(1, 6)
#: Words of each class in English, German, French and Spanish.
CLASS_WORDS = {
    INSULT: "idiot moron imbecile scum bastard idiota idiote imbécile trottel arschloch connard salaud cabrón gilipollas",
    THREAT: "kill hurt destroy strangle murder umbringen töten tuer matar",
    TARGET: "you your yourself he she they him her them du dich ihr sie tu toi vous il elle tú usted él ella",
    NEGATION: "not no never isn't aren't don't nicht kein nie pas jamais nunca jamás",
    REPORTED: "said says wrote called quoted reported sagte schrieb dit écrit dijo escribió",
}
#: Insult evidence of a listed word, in the units of learned words.
LISTED_WEIGHT = 3.0
#: Weight of a document's evidence before fitting.
START_WEIGHT = 2.0
#: Characters of a text that are split into words at a time.
BLOCK = 1 << 20
STEMS = (4, 5)
_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORDS = r"[^\p{L}\p{N}']+"


@dataclass(frozen=True)
class Transducer:
    """Weighted automaton over word classes, class 0 being all other words.

    State 0 comes first; ``moves`` maps (state, class) to the next state,
    others stay. Ending a clause in a state multiplies its insults and its
    threats by that state's two weights.
    """

    weights: tuple[tuple[float, float], ...]
    moves: dict[tuple[int, int], int]


#: Is someone addressed? Violent words that aim at nobody ("kill the process") count for little.
ADDRESSED = Transducer(((1.0, 0.1), (1.3, 2.0)), {(0, TARGET): 1})
#: Is it denied? A negation reaches the next three words; what the first insult or threat meets decides.
DENIED = Transducer(
    ((1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (0.25, 0.1), (1.0, 1.0)),
    {(s, NEGATION): 1 for s in range(4)} | {(1, 0): 2, (2, 0): 3, (3, 0): 0, (1, TARGET): 2, (2, TARGET): 3, (3, TARGET): 0}
    | {(s, c): 4 for s in (1, 2, 3) for c in (INSULT, THREAT)} | {(0, INSULT): 5, (0, THREAT): 5})
#: Is it what someone else said?
QUOTED = Transducer(((1.0, 1.0), (0.5, 0.5)), {(0, REPORTED): 1})


def compose(parts: tuple[Transducer, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Transition table and weights of transducers that read the same clause; a state is the tuple of theirs, as one number."""
    shape = [len(p.weights) for p in parts]
    table, weights = np.zeros((int(np.prod(shape)), REPORTED + 1), int), np.ones((int(np.prod(shape)), 2))
    for at, states in enumerate(product(*map(range, shape))):
        weights[at] = np.prod([p.weights[s] for p, s in zip(parts, states)], 0)
        for c in range(REPORTED + 1):
            table[at, c] = np.ravel_multi_index([p.moves.get((s, c), s) for p, s in zip(parts, states)], shape)
    return table, weights


GRAMMAR, CLAUSE_WEIGHTS = compose((ADDRESSED, DENIED, QUOTED))


@dataclass
class ToxicityModel:
    """``insults`` and ``stems`` map words and word beginnings to evidence.

    ``weight`` and ``bias`` turn a document's sum into its score.
    """

    insults: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    weight: float = START_WEIGHT
    bias: float = -3.0

    def scores(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weight * np.log1p(sums) + self.bias, -500, 500)))


def _clause_blocks(text: str) -> Iterator[str]:
    """A text in lower case, in blocks that end with a clause, so that a long one is never split into words at once."""
    start = 0
    while start < len(text):
        mark = _CLAUSE_END.search(text, start + BLOCK)
        end = mark.end() if mark else len(text)
        yield text[start:end].lower()
        start = end


def clause_sum(text: str, model: ToxicityModel) -> float:
    """Evidence of insults and threats in a whole text: each clause's, times the weights of the state it ends in."""
    total, threats = 0.0, _CLASSES[THREAT]
    for block in _clause_blocks(text):
        tokens = _TOKEN.findall(block)
        weights = [model.insults.get(t) or model.stems.get(t[:5]) or model.stems.get(t[:4]) for t in tokens]
        if not any(weights) and threats.isdisjoint(tokens):
            continue
        state, insult, threat = 0, 0.0, 0.0
        for token, weight in zip(tokens + ["."], weights + [None]):
            if token in ".!?;:\n":
                if insult or threat:
                    total += float(CLAUSE_WEIGHTS[state] @ (insult, threat))
                state, insult, threat = 0, 0.0, 0.0
                continue
            kind = INSULT if weight else _CLASS_OF.get(token, 0)
            state = GRAMMAR[state, kind]
            insult += weight or 0.0
            threat += LISTED_WEIGHT * (kind == THREAT)
    return total


_CLASSES = {c: frozenset(w.split()) for c, w in CLASS_WORDS.items()}
_CLASS_OF = {w: c for c, words in _CLASSES.items() for w in words}


def learn_insults(rows: DataFrame, least: int = 3, most_clean: float = 0.02) -> tuple[dict[str, float], dict[str, float]]:
    """Words and stems that mark toxic documents, with their evidence.

    A term counts if at least ``least`` toxic documents hold it and its share
    of clean documents is at most ``most_clean`` of its share of toxic ones.
    The result is bounded by the labelled sample.
    """
    words = F.array_distinct(F.split(F.lower("text"), _WORDS))
    terms = F.array_distinct(F.flatten(F.array(words, *[
        F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS])))
    toxic, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == total:
        return {}, {}
    found = (rows.select("label", F.explode(terms).alias("term")).groupBy("term")
             .agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
             .where((F.col("bad") >= least) & (F.length("term") > 2)
                    & ((F.col("n") - F.col("bad")) / (total - toxic) <= most_clean * F.col("bad") / toxic))
             .collect())
    evidence = {r["term"]: float(np.log((r["bad"] + 0.5) / toxic) - np.log((r["n"] - r["bad"] + 0.5) / (total - toxic)))
                for r in found}
    return ({t: e for t, e in evidence.items() if e > 0 and not t.endswith("*")},
            {t[:-1]: e for t, e in evidence.items() if e > 0 and t.endswith("*")})


def fit_weight(sums: np.ndarray, labels: np.ndarray, rounds: int = 400, hold: float = 0.02) -> tuple[float, float]:
    """Logistic weight and bias, the weight held near its start where the sample says little."""
    weight, bias, x = START_WEIGHT, -3.0, np.log1p(sums)
    for _ in range(rounds if len(labels) else 0):
        error = 1 / (1 + np.exp(-np.clip(weight * x + bias, -50, 50))) - labels
        weight = max(START_WEIGHT / 2, weight - 0.5 * (x @ error / len(labels) + hold * (weight - START_WEIGHT) / 10))
        bias -= 0.5 * error.mean()
    return float(weight), float(min(bias, -0.5))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 20_000) -> ToxicityModel:
    """Learn insults and the overall weight from at most ``limit`` labelled documents outside the held-out fold.

    A word's evidence is learned on one half of the sample and the overall
    weight on the other, so that the weight sees words as new texts show them.
    """
    rows = materialize(training_rows(docs, labels, label, limit), "toxicity-sample")
    half = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(2)) == 0

    def model(part: DataFrame) -> ToxicityModel:
        insults, stems = learn_insults(part)
        return ToxicityModel(dict.fromkeys(_CLASSES[INSULT], LISTED_WEIGHT) | insults, stems)

    trial, full = model(rows.where(half)), model(rows)

    def sums(texts: pd.Series) -> pd.Series:
        return pd.Series([clause_sum(t, trial) for t in texts])

    seen = rows.where(~half).select("doc_id", "label", F.pandas_udf(sums, "double")("text").alias("x")).toPandas()
    seen = seen.sort_values("doc_id", ignore_index=True)
    full.weight, full.bias = fit_weight(seen["x"].to_numpy(float), seen["label"].to_numpy(float))
    return full


def toxicity(model: ToxicityModel) -> Column:
    """Score from 0 to 1 of the whole column ``text``; null and empty texts get the score of a text without insults."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([clause_sum(t, model) for t in texts], float)))

    return F.pandas_udf(score, "double")(F.coalesce("text", F.lit("")))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Only ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
