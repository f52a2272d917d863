"""Toxicity by a weighted grammar of clauses, composed from small finite-state transducers.

Words become symbols: insults, threats, targets, negations and verbs of reported speech. Three
transducers read them one after the other. The first marks what is only reported, the second what is
denied, and the third joins what remains of a clause with whom it is aimed at and names the clause. Composed,
they are one table that reads a text once. "You are an idiot" is an aimed insult, "nobody called you an
idiot" is a denied one, and a clause counts once however many words of it match.

Function words are listed below. Insults are learned from labelled texts as beginnings of words, in any
language. The weight of each kind of clause starts from a stated value, which the labels then correct.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, text_or_empty

#: Words whose symbols are known beforehand, in English, German, French and Spanish.
KNOWN = {
    "target": "you your yours yourself he him she her they them these those people du dich dir dein ihr euch sie er tu toi ton vous votre il elle ils tú te ti usted ustedes ellos ellas",
    "negation": "not no never nobody none neither nor without cannot nicht kein keine nie niemand pas jamais aucun personne nunca nadie ningún ninguna tampoco",
    "report": "said says say told tells wrote writes called calls quoted claimed according sagte sagt schrieb nannte dit écrit appelé déclaré dijo dice escribió llamó",
    "threat": "kill hurt destroy stab shoot strangle beat töten umbringen schlagen tuer frapper matar golpear",
    "insult": "idiot moron stupid scum idioten dummkopf abschaum crétin connard estúpido imbécil",
}
CODES = {name: i + 1 for i, name in enumerate(("end", "far", *KNOWN))}
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;\n]")
#: Other words that may stand between the parts of a clause that belong together.
REACH = 8
#: Letters that the beginning of a learned word has.
STEM = range(4, 13)
#: Words that a worker remembers.
REMEMBERED = 400_000

#: Kinds of clauses and the weights they have before labels are seen.
CLAUSES = {"insult": 2.0, "insults": 2.5, "aimed insult": 2.5, "aimed insults": 3.0, "threat": 0.5, "aimed threat": 2.0,
           "denied": 0.2, "reported": 0.4}
PRIOR_BIAS = -3.0

Arcs = dict[Hashable, dict[str, tuple[str | None, Hashable]]]


def reported_speech() -> Arcs:
    """After a verb of speech, insults and threats are others' words until the sentence ends."""
    own: dict = {s: (s, "own") for s in CODES} | {"report": (None, "reported")}
    other: dict = {s: (s, "reported") for s in CODES} | {"insult": ("reported", "reported"), "threat": ("reported", "reported"), "report": (None, "reported"), "end": ("end", "own")}
    return {"own": own, "reported": other}


def denied() -> Arcs:
    """A negation takes back the next insult or threat within reach."""
    symbols = [s for s in CODES if s != "report"] + ["reported"]
    plain: dict = {s: (s, "plain") for s in symbols} | {"negation": (None, "negated")}
    negated: dict = {s: (s, "negated") for s in symbols} | {"insult": ("denied", "plain"), "threat": ("denied", "plain"), "negation": (None, "negated"),
                                                              "end": ("end", "plain"), "far": ("far", "plain")}
    return {"plain": plain, "negated": negated}


def clauses() -> Arcs:
    """Keeps the gravest part of a clause and whether somebody is aimed at; names the clause when it is over."""
    gravity = [None, "reported", "denied", "insult", "insults", "threat"]
    arcs: Arcs = {}
    for held in gravity:
        for aimed in (False, True):
            out = arcs[held, aimed] = {"target": (None, (held, True))}
            name = f"aimed {held}" if aimed and f"aimed {held}" in CLAUSES else held
            out["end"] = out["far"] = (name, (None, False))
            for new in ("reported", "denied", "insult", "threat"):
                graver = "insults" if new == "insult" and held == "insult" else max(held, new, key=gravity.index)
                out[new] = (None, (graver, aimed))
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``; the first state of each is its start."""
    start = (next(iter(first)), next(iter(second)))
    composed: Arcs = {}
    waiting = deque([start])
    while waiting:
        state = waiting.popleft()
        if state in composed:
            continue
        composed[state] = {}
        for symbol, (middle, to) in first[state[0]].items():
            out, then = (None, state[1]) if middle is None else second[state[1]][middle]
            composed[state][symbol] = (out, (to, then))
            waiting.append((to, then))
    return composed


class Grammar:
    """The composed transducers as a table, and the beginnings of words that are insults."""

    def __init__(self, insults: frozenset[str] = frozenset()):
        arcs = compose(compose(reported_speech(), denied()), clauses())
        number = {state: i for i, state in enumerate(arcs)}
        names = {name: i for i, name in enumerate(CLAUSES)}
        self.table = [{CODES[s]: (names.get(out), number[to]) for s, (out, to) in row.items()} for row in arcs.values()]
        self.insults = insults
        self.words = {w: CODES[kind] for kind, words in KNOWN.items() for w in words.split()} | dict.fromkeys(".!?;\n", CODES["end"])
        self.seen: dict[str, int] = dict(self.words)

    def _symbol(self, word: str) -> int:
        if word in self.words:
            return self.words[word]
        if word.endswith(("n't", "n’t")):
            return CODES["negation"]
        return CODES["insult"] if any(word[:n] in self.insults for n in STEM if n <= len(word)) else 0

    def __call__(self, text: str) -> np.ndarray:
        """How many clauses of each kind the text has."""
        tokens = TOKEN.findall(text.lower())
        if len(self.seen) > REMEMBERED:
            self.seen = dict(self.words)
        for w in set(tokens).difference(self.seen):
            self.seen[w] = self._symbol(w)
        codes = np.fromiter(map(self.seen.__getitem__, tokens), "u1", len(tokens))
        places = np.flatnonzero(codes)
        found, state, before = np.zeros(len(CLAUSES), "i8"), 0, 0
        for place, code in zip(places.tolist(), codes[places].tolist(), strict=True):
            for symbol in (CODES["far"], code) if place - before > REACH else (code,):
                clause, state = self.table[state][symbol]
                if clause is not None:
                    found[clause] += 1
            before = place
        clause, _ = self.table[state][CODES["end"]]
        if clause is not None:
            found[clause] += 1
        return found


class ToxicityModel:
    """A grammar, the weight of each kind of clause, and the bias of a text without any."""

    def __init__(self, grammar: Grammar, weights: np.ndarray | None = None):
        self.grammar = grammar
        self.weights = np.array([*CLAUSES.values(), PRIOR_BIAS]) if weights is None else weights

    def fit(self, counts: np.ndarray, toxic: np.ndarray, hold: float = 1.0, steps: int = 30) -> None:
        """Newton steps of logistic regression, held to the stated weights by ``hold``."""
        prior = self.weights.copy()
        x = np.hstack([np.log2(1 + counts), np.ones((len(counts), 1))])
        for _ in range(steps):
            p = _sigmoid(x @ self.weights)
            slope = x.T @ (toxic - p) - hold * (self.weights - prior)
            bend = (x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(x.shape[1])
            self.weights = self.weights + np.clip(np.linalg.solve(bend, slope), -1, 1)

    def score(self, text: str) -> float:
        return float(_sigmoid(np.append(np.log2(1 + self.grammar(text)), 1.0) @ self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def learned_insults(rated: DataFrame, most: int = 20_000) -> frozenset[str]:
    """Beginnings of words that are far more common in toxic texts; ``rated`` has text and toxic (0 or 1).

    Repeated texts count once. A beginning counts if, less two standard deviations, its share of the toxic texts is still
    ten times its share of the others. At most ``most`` are kept, the most frequent ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = {w for w in TOKEN.findall(text.lower()) if len(w) >= STEM.start}
                seen[toxic].update({w[:n] for w in words for n in STEM if n <= len(w)})
            stems = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([seen[0][s] for s in stems], pa.int64()), pa.array([seen[1][s] for s in stems], pa.int64())],
                                             ["stem", "clean", "toxic"])

    texts = rated.select("text", "toxic").distinct()
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return frozenset()
    sure = (F.col("toxic") - 2 * F.sqrt("toxic")) / sizes[1] > 10 * (F.col("clean") + 0.5) / sizes[0]
    stems = texts.mapInArrow(run, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return frozenset(row["stem"] for row in stems.filter(sure).orderBy(F.desc("toxic"), "stem").limit(most).collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Learns from at most ``most`` labelled documents, chosen by a hash of their id; ``labels`` has doc_id and toxic.

    Labels other than 0 and 1 don't count. Without labels of both kinds the stated weights hold.
    """
    chosen = labels.filter("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    # The chosen ids are at most ``most`` rows, so they may be sent to every task.
    rated = cut_lineage(docs.select("doc_id", text_or_empty().alias("text"))
                        .join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id").select("text", "toxic"))
    model = ToxicityModel(Grammar(learned_insults(rated)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [model.grammar(t).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(counts, pa.list_(pa.int64()))], ["toxic", "counts"])

    # Eight counts for each chosen label reach the driver.
    rows = rated.mapInArrow(run, "toxic int, counts array<long>").collect()
    if len({row["toxic"] for row in rows}) == 2:
        rows.sort()
        model.fit(np.array([row["counts"] for row in rows], "f8"), np.array([row["toxic"] for row in rows], "f8"))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher for likelier toxic) and predicted (1 from ``threshold`` on) for every row's whole text.

    Null and empty texts and texts without matching clauses get the score of the bias alone. Repeated rows
    are scored apart and alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a bounded list of word beginnings, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def held_out() -> Column:
    """True for the quarter of the documents, by checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from the labelled documents that aren't held out and scores all: doc_id, held_out, score and predicted."""
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
