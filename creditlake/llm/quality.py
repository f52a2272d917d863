"""Quality grades by ordinal cumulative-link regression on hashed text.

All grades share one weight per hashed feature; ordered thresholds on the same scale
part them: P(grade > j) = sigmoid(score - threshold_j). A text's expected grade ranks it,
and the tail probability of a grade selects it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
#: Words whose features a worker remembers.
KNOWN_WORDS = 400_000
#: Slots of features that aren't hashed: always there, and shares of the words in steps.
ALWAYS, REPEATED, CAPITALS, MARKED = 0, 1, 12, 23


class Featurizer:
    """Distinct features of a text: its words, what stands around their letters, and shares of odd words."""

    def __init__(self):
        self.words: dict[str, tuple[int, int, bool, bool]] = {}

    def _word(self, word: str) -> tuple[int, int, bool, bool]:
        letters = "".join(LETTERS.findall(word))
        marks = LETTERS.sub("a", word)
        slot = lambda kind, value: 64 + zlib.crc32((kind + value).encode("utf-8", "replace")) % (SLOTS - 64)
        return slot("w", letters.lower()), slot("m", marks[:12]), len(letters) > 2 and letters.isupper(), marks.strip(".,a") != ""

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        known = self.words
        for w in set(words).difference(known):
            known[w] = self._word(w)
        found = {ALWAYS}
        if words:
            rows = [known[w] for w in words]
            first, second, capital, marked = zip(*rows, strict=True)
            found.update(first, second)
            again = sum(map(str.__eq__, words, words[1:]))
            for base, n in ((REPEATED, again), (CAPITALS, sum(capital)), (MARKED, sum(marked))):
                found.add(base + n * 10 // len(words))
        return np.fromiter(found, "int32", len(found))


class OrdinalModel:
    """Weights and thresholds; ``fit`` maximises the likelihood by full-batch AdaGrad with L2 shrinkage."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, steps: int = 200, least: float = 3e-3, rate: float = 0.1) -> OrdinalModel:
        """``texts``: distinct features of each text; ``grades``: 0, 1, ... of each.

        Features are chosen with all grades weighing the same, however rare. One whose pull on the likelihood stays
        below ``least`` keeps weight 0, so words of a few texts aren't learned by heart.
        """
        top = int(grades.max(initial=0))
        weights, cuts = np.zeros(SLOTS), np.linspace(-1, 1, top) if top > 1 else np.zeros(top)
        if not top:
            return cls(weights, cuts)
        used, flat = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = np.array([len(t) for t in texts])
        starts, rows = np.cumsum(sizes) - sizes, np.arange(len(sizes))
        active, past, past_cuts = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(top, 1e-8)
        counts = np.bincount(grades, minlength=top + 1)
        weight = 1 / (counts.clip(1) * np.count_nonzero(counts))[grades]
        # A text's grade lies above its lower and not above its upper threshold.
        sides = (np.arange(top) == grades[:, None] - 1) * 1.0 - (np.arange(top) == grades[:, None])
        for turn in range(2 * steps):
            if turn == steps:  # those left are fitted once more, not held back, and to the grades as common as they are
                chosen, least, rate, weight = active != 0, 0.0, 2 * rate, np.full(len(rows), 1 / len(rows))
            tail = _sigmoid(np.add.reduceat(active[flat], starts)[:, None] - cuts)
            edges = np.hstack([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))])
            mass = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
            push = sides * tail * (1 - tail) * (weight / mass)[:, None]
            pull = np.bincount(flat, weights=np.repeat(push.sum(axis=1), sizes), minlength=len(used))
            past += pull ** 2
            step = rate / np.sqrt(past)
            active += step * pull
            active = np.sign(active) * np.maximum(np.abs(active) - step * least, 0)
            if turn >= steps:
                active *= chosen
            past_cuts += push.sum(axis=0) ** 2
            cuts = np.maximum.accumulate(cuts - rate * push.sum(axis=0) / np.sqrt(past_cuts))
        weights[used] = active
        return cls(weights, cuts)

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade > j) for each threshold j."""
        return _sigmoid(self.weights[features].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(docs: DataFrame, ratings: DataFrame, most: int = 8_000) -> OrdinalModel:
    """Learn from at most ``most`` rated documents, chosen by a hash of their id; ``ratings`` has doc_id and grade."""
    chosen = ratings.filter("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Featurizer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([of(t or "").tobytes() for t in batch.column(2).to_pylist()], pa.binary())],
                                             ["order", "grade", "features"])

    # The chosen ids are at most ``most`` rows, so they may be sent to every task.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id")
    rows = (rated.select(F.xxhash64("doc_id").alias("order"), F.col("grade").cast("int").alias("grade"), "text")
            .mapInArrow(features, "order long, grade int, features binary").collect())
    rows.sort(key=lambda r: (r["order"], r["grade"], bytes(r["features"])))
    return OrdinalModel.fit([np.frombuffer(r["features"], "int32") for r in rows], np.array([r["grade"] for r in rows], "int64"))


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: int = 2, sure: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability of grade ``at_least`` or better, and selected, for every whole text.

    A text is selected if that probability reaches ``sure``. Null and empty texts are graded by
    what all texts have in common; without ratings of that grade nothing is selected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per slot, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, fitted = Featurizer(), shared.value
        for batch in batches:
            tails = [fitted.tails(of(t or "")) for t in batch.column(1).to_pylist()]
            tail = [float(t[at_least - 1]) if len(t) >= at_least else 0.0 for t in tails]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()), pa.array(tail, pa.float64()),
                                              pa.array([p >= sure for p in tail], pa.bool_())], ["doc_id", "expected_grade", "tail_probability", "selected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_grade double, tail_probability double, selected boolean")
