"""Toxicity by a weighted finite-state grammar over clauses.

A text is read as a row of symbols: insults, threats, targets, negations, words
that report speech, clause ends, and other words.  Five small transducers each
follow one of these ideas and pass a factor on; composed, they are one
automaton that weighs every insult and threat by its clause: more when it is
aimed at someone, less when it is denied or only reported.

Which words insult is learned from labelled texts: word beginnings and whole
words that toxic texts use and clean ones don't.  A logistic curve, fitted to
the same labels, turns a text's sum into a probability.

Defined results for odd input: null and empty texts score like any text without
a match; repeated rows score alike; without usable labels the lexicon is empty
and every text scores 0; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import map_texts
from riskweave.llm.tables import id_and_text, read_table
from riskweave.llm.word_codes import run_codes, words_of

#: Labelled texts used to fit; a larger table gives a sample chosen by hashed id.
FIT_TEXTS = 20_000
#: Distinct toxic texts that a term needs, and its least share of toxic use.
MIN_TEXTS, MIN_SHARE = 3, 0.95
#: Lengths of word beginnings that may stand for a family of words.
STEMS = (4, 5, 6, 7)
#: Most terms kept, the strongest first.
LEXICON = 50_000
#: Score from which a text counts as toxic.
CUT = 0.3

_TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")

#: Words of each grammar class in English, French, German and Spanish.
WORDS = {
    "negation": "not no never neither nor cannot pas jamais ni nicht nie kein keine nunca tampoco",
    "report": "said says called wrote claimed quoted dit appelé sagte schrieb nannte dijo llamó",
    "target": "you your he him she her they them these those people tu te toi vous ils elles eux "
              "du dich dir ihr euch ihn ihm sie ihnen usted ustedes ellos ellas ti os",
    "threat": "kill hurt beat destroy tuer frapper töten schlagen matar golpear",
}
#: Spanish threats that end in their target.
AIMED = {verb + target for verb in ("matar", "golpear")
         for target in ("te", "os", "le", "les", "lo", "la", "los", "las")}
SYMBOLS = ("other", "end", "insult", *WORDS)
_CLASS = {word: name for name, words in WORDS.items() for word in words.split()}
_CLASS |= dict.fromkeys(AIMED, "threat")
#: Weight of a threat word that is aimed at someone.
THREAT_WEIGHT = 1.0
#: Factor of what is said right after naming a target, and of threats that name it later.
AIM = 1.5

State = object
#: From a state and a symbol to the next state and a factor for the symbol's weight.
#: A negative factor holds the weight back until a target or an insult follows in the clause.
Step = Callable[[State, str], tuple[State, float]]


@dataclass(frozen=True)
class Transducer:
    start: State
    states: tuple[State, ...]
    step: Step


def _nearby(trigger: str, reach: int, factor: float, acts_on: tuple[str, ...]) -> Transducer:
    """Weigh ``acts_on`` by ``factor`` within ``reach`` words after ``trigger``, in its clause."""
    def step(left: int, symbol: str) -> tuple[int, float]:
        if symbol == trigger:
            return reach, 1.0
        passed = 0 if symbol == "end" else max(0, left - 1)
        return passed, factor if left and symbol in acts_on else 1.0
    return Transducer(0, tuple(range(reach + 1)), step)


INSULT = Transducer("calm", ("calm", "insulted"), lambda state, symbol: (
    "calm" if symbol == "end" else "insulted" if symbol == "insult" else state,
    1.25 if state == "insulted" and symbol == "insult" else 1.0))
THREAT = Transducer("calm", ("calm", "aimed"), lambda state, symbol: (
    "calm" if symbol == "end" else "aimed" if symbol in ("target", "insult") else state,
    -1.0 if state == "calm" and symbol == "threat" else 1.0))
TARGET = _nearby("target", 4, AIM, ("insult", "threat"))
NEGATION = _nearby("negation", 2, 0.5, ("insult", "threat"))
REPORT = _nearby("report", 6, 0.5, ("insult", "threat"))


def compose(*parts: Transducer) -> tuple[list[list[int]], list[list[float]]]:
    """One automaton that runs all ``parts`` at once: next states and factors by symbol."""
    names = {states: i for i, states in enumerate(product(*[p.states for p in parts]))}
    following, factors = [], []
    for states in names:
        moves = [[p.step(s, symbol) for p, s in zip(parts, states)] for symbol in SYMBOLS]
        following.append([names[tuple(state for state, _ in move)] for move in moves])
        factors.append([float(np.prod([factor for _, factor in move])) for move in moves])
    start = names[tuple(p.start for p in parts)]
    assert start == 0
    return following, factors


@dataclass
class Grammar:
    """The composed automaton with learned insults and the curve of the final score."""

    insults: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.following, self.factors = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)

    def weight(self, word: str) -> float:
        """Weight of the word or of its strongest beginning; 0 for ordinary words."""
        found = self.known.get(word)
        if found is None:
            found = max((self.insults.get(t, 0.0) for t in terms_of(word)), default=0.0)
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = found
        return found

    def matched(self, text: str) -> tuple[float, int]:
        """Summed weight and number of matched insults and threats."""
        tokens = _TOKEN.findall(text.lower())
        names = set(tokens)
        insults = {w: weight for w in names if (weight := self.weight(w))}
        if not insults and not any(_CLASS.get(w) == "threat" for w in names):
            return 0.0, 0
        state, total, count = 0, 0.0, 0
        held, waiting = 0.0, 0
        for token in tokens:
            if weight := insults.get(token, 0.0):
                symbol = "insult"
            elif len(token) == 1 and token in ".,;:!?\n":
                symbol = "end"
            else:
                symbol = _CLASS.get(token, "other")
                weight = THREAT_WEIGHT if symbol == "threat" else 0.0
            k = _INDEX[symbol]
            weight *= self.factors[state][k]
            if weight > 0:
                total, count = total + weight, count + 1
            elif weight < 0:
                held, waiting = held - weight, waiting + 1
            if waiting and (symbol in ("target", "insult", "end") or token in AIMED):
                if symbol != "end":
                    factor = 1.0 if symbol == "insult" else AIM
                    total, count = total + held * factor, count + waiting
                held, waiting = 0.0, 0
            state = self.following[state][k]
        return total, count

    def probability(self, total: np.ndarray) -> np.ndarray:
        if not self.insults:
            return np.zeros(len(total))
        return 1 / (1 + np.exp(-(self.slope * np.log1p(total) + self.offset)))


_INDEX = {symbol: i for i, symbol in enumerate(SYMBOLS)}


def terms_of(word: str) -> list[str]:
    """The word itself, marked whole, and its beginnings."""
    return [f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)]


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that never fits anything."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = FIT_TEXTS) -> DataFrame:
    """Texts with ``toxic``, one of each group of copies, at most ``size`` of them."""
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    chosen = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(size)

    def make():
        def work(batch):
            rows = batch.to_pydict()
            words = [run_codes(words_of([raw]).codes, 4) for raw in rows["text"]]
            rows["copy"] = [int(w.min().view(np.int64)) if len(w) else 0 for w in words]
            return rows
        return work

    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    return map_texts(texts.select("text", "toxic"), make, "text string, toxic int, copy long"
                     ).dropDuplicates(["copy", "toxic"])


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Terms that toxic texts use and clean ones don't, with log-odds as weights."""
    def make():
        def work(batch):
            used = {0: Counter(), 1: Counter()}
            for raw, toxic in zip(batch.column("text").to_pylist(),
                                  batch.column("toxic").to_pylist()):
                words = set(_TOKEN.findall(raw.decode().lower()))
                used[toxic].update({term for word in words if len(word) > 2
                                    for term in terms_of(word)})
                used[toxic][""] += 1
            return {"term": [t for c in used.values() for t in c],
                    "toxic": [x for x, c in used.items() for _ in c],
                    "n": [n for c in used.values() for n in c.values()]}
        return work

    counts = map_texts(sample, make, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    kept = counts.where((F.col("term") == "") | (
        (F.col("bad") >= MIN_TEXTS) & (F.col("bad") >= MIN_SHARE * (F.col("bad") + F.col("good")))))
    rows = kept.orderBy(F.col("term") != "", F.desc("bad"), "term").limit(LEXICON).collect()
    if not rows or rows[0].term != "":
        return {}
    bad, good = rows[0].bad, rows[0].good
    odds = lambda r: np.log((r.bad + 0.5) / (bad + 1)) - np.log((r.good + 0.5) / (good + 1))
    # A term that few toxic texts share may be chance: its weight shrinks.
    weigh = lambda r: float(odds(r) * r.bad / (r.bad + 0.01 * bad + 2))
    return {r.term: weight for r in rows[1:] if (weight := weigh(r)) > 0}


def fit_curve(totals: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over log(1 + total), lightly held near zero."""
    x = np.stack([np.log1p(totals), np.ones(len(totals))], axis=1)
    beta, hold = np.zeros(2), np.diag([0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (n * (toxic - p)) - hold @ beta
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + hold
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn the lexicon from the labelled texts, and the curve from a third kept apart.

    Terms that are toxic by chance show up in the third's clean texts, so the
    curve asks for more than one weak match.
    """
    sample = labelled_sample(docs, labels)
    apart = F.pmod("copy", F.lit(3)) == 0
    grammar = Grammar(learn_insults(sample.where(~apart)))
    if not grammar.insults:
        return grammar
    scored = match_clauses(sample.where(apart).selectExpr("toxic AS doc_id", "text"), grammar)
    bins = scored.groupBy("doc_id", F.round("total", 1).alias("total")).count().collect()
    grammar.slope, grammar.offset = fit_curve(*np.array(
        [(r.total, r.doc_id, r["count"]) for r in bins], float).T)
    return grammar


def match_clauses(texts: DataFrame, grammar: Grammar) -> DataFrame:
    """Per text: score, summed clause weight and number of matches."""
    shared = texts.sparkSession.sparkContext.broadcast(
        (grammar.insults, grammar.slope, grammar.offset))

    def make():
        own = Grammar(*shared.value)

        def work(batch):
            found = [own.matched(raw.decode()) for raw in batch.column("text").to_pylist()]
            total = np.array([t for t, _ in found], float)
            return {"doc_id": batch.column("doc_id"), "score": own.probability(total),
                    "total": total, "matches": [n for _, n in found]}
        return work

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, score double, total double, matches long")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole text of ``documents``, having learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    grammar = fit(docs, read_table(spark, data_dir, "labels"))
    scored = match_clauses(id_and_text(docs), grammar)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"), "matches")
