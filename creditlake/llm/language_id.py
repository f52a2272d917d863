"""Language identification by cross-parsing.

A suffix automaton of labelled text per language knows every string that occurs
in it. A text is parsed into the longest phrases a language's automaton accepts, one
after the other; the language that needs the fewest phrases, normalised by the length
of both texts, is the one whose text predicts it best.

The automata are small dense tables, so that many stretches of text are parsed in
step, each with one array lookup per character.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.common import slices

#: Characters parsed in one go; phrases end at the end of a stretch.
STRETCH = 256
UNKNOWN = "und"
#: Codes of characters: no letter (one code for any run of them), letters no language's text has, and then letters.
GAP, STRANGE = 0, 1


def suffix_automaton(text: list[int], letters: int) -> np.ndarray:
    """Transitions (state, letter) of the minimal automaton of all substrings; -1 where there is none."""
    edges, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p != -1:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(edges), letters), -1, "int32")
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    return table


class CrossParser:
    """Automata of several languages over one alphabet, ready to parse texts."""

    def __init__(self, samples: dict[str, str]):
        """``samples``: text per language, of about equal lengths."""
        self.langs = sorted(samples)
        seen = sorted({c for t in samples.values() for c in t.lower() if c.isalpha()})
        self.codes = {c: i + 2 for i, c in enumerate(seen)}
        self.letters = len(seen) + 2
        self.tables, self.weights = [], []
        self._lookup = None
        for lang in self.langs:
            text = self._encode(samples[lang].lower())[0].tolist()
            step = suffix_automaton(text, self.letters)
            # Without an edge, and at the root, this character begins a phrase; one that the text lacks is a phrase alone.
            begins = step < 0
            to = np.where(begins, np.maximum(step[0], 0), step).astype("int64") * self.letters
            begins[0] = True
            self.tables.append((to * 2 + begins).astype("int32").ravel())
            self.weights.append(math.log2(len(text) + 2))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_lookup": None}

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the characters, with runs of other characters as one gap, and which characters are kept."""
        if self._lookup is None:
            table = np.fromiter((STRANGE if chr(c).isalpha() else GAP for c in range(sys.maxunicode + 1)), "u1" if self.letters < 256 else "i4")
            for c, code in self.codes.items():
                table[ord(c)] = code
            self._lookup = table
        codes = self._lookup[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
        return codes[kept], kept

    def bits(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases (about bits per character) per text and language; infinite for texts without letters."""
        texts = [t.lower() for t in texts]
        codes, kept = self._encode("".join("\n" + t for t in texts))  # each text follows a gap, also the first
        ends = np.cumsum([len(t) + 1 for t in texts])
        through = np.concatenate(([0], np.cumsum(kept)))
        begin, end = through[ends - [len(t) for t in texts]], through[ends]
        length = end - begin
        count = -(-length // STRETCH)
        owner = np.repeat(np.arange(len(texts)), count)
        start = begin[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
        size = np.minimum(end[owner] - start, STRETCH)
        order = np.argsort(-size, kind="stable")  # the stretches still running are always the first ones
        owner, start, size = owner[order], start[order], size[order]
        running = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
        phrases = np.zeros((len(self.langs), len(size)), "int32")
        states = np.zeros((len(self.langs), len(size)), "int32")
        for at, n in enumerate(running.tolist()):
            now = codes[start[:n] + at]
            for lang, table in enumerate(self.tables):
                step = table[states[lang, :n] + now]
                phrases[lang, :n] += step & 1
                states[lang, :n] = step >> 1
        has_letters = np.bincount(np.repeat(np.arange(len(texts)), length), weights=np.concatenate(
            [codes[a:b] != GAP for a, b in zip(begin, end, strict=True)]) if length.sum() else None, minlength=len(texts)) > 0
        totals = np.stack([np.bincount(owner, weights=p, minlength=len(texts)) for p in phrases], axis=1)
        found = totals * np.array(self.weights) / np.maximum(length, 1)[:, None]
        found[~has_letters] = np.inf
        return found


def labelled_samples(labelled: DataFrame, chars: int = 40_000, texts: int = 100) -> dict[str, str]:
    """Text per language to learn from: ``texts`` documents in hash-random order, ``chars`` characters in all.

    A document gives a twentieth of ``chars`` at most, from a hash-random position of its
    text, so that headers that many documents share don't stand for their language.
    The bounds hold whatever the size of the table; labels come from ``lang``, and
    rows without one don't count.
    """
    ranked = (labelled.filter("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("turn", F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .filter(F.col("turn") <= texts))
    chosen = {row["doc_id"]: row["turn"] for row in ranked.select("doc_id", "turn").collect()}
    share = max(1, chars // 20)  # no document gives more, so that many authors are heard
    places = F.greatest(F.length("text") - share, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), places).cast("int") + 1
    rows = (labelled.filter(F.col("doc_id").isin(list(chosen)) & F.col("lang").isNotNull())
            .select("lang", "doc_id", F.substring("text", start, F.lit(share)).alias("text")).filter("text is not null").collect())
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], chosen[r["doc_id"]], r["text"])):
        samples[row["lang"]] = (samples.get(row["lang"], "") + "\n" + row["text"])[:chars]
    return samples


def predict_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with lang_pred, score and bits from its whole text.

    ``score`` is how much shorter the best language's parse is than the next best's,
    from 0 (a tie, which goes to the first name) towards 1. A text that is null or
    has no letters is ``und`` with score 0, as is every text if nothing was learned.
    A result doesn't depend on the other rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)  # a few MB for each language, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            names, scores, bits = [], [], []
            for a, b in slices([len(t) for t in texts], 1 << 20):
                if not model.langs:
                    names += [UNKNOWN] * (b - a)
                    scores += [0.0] * (b - a)
                    bits += [None] * (b - a)
                    continue
                for row in model.bits(texts[a:b]):
                    best = int(np.argmin(row))
                    known = math.isfinite(row[best])
                    rest = np.delete(row, best).min(initial=np.inf) if known else 0
                    names.append(model.langs[best] if known else UNKNOWN)
                    scores.append(float(1 - row[best] / rest) if known and rest > 0 else 0.0)
                    bits.append(float(row[best]) if known else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(bits, pa.float64())],
                                             ["doc", "lang_pred", "score", "bits"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    result = T.StructType([rows.schema["doc"], *T.StructType.fromDDL("lang_pred string, score double, bits double")])
    return rows.mapInArrow(run, result)


def held_out():
    """True for the fifth of the documents, by checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and predict the language of all.

    Returns doc_id, held_out, lang_pred, score and bits (see ``predict_languages``).
    """
    parser = CrossParser(labelled_samples(docs.filter(~held_out())))
    return predict_languages(docs.select("doc_id", "text"), parser).select("doc.doc_id", "lang_pred", "score", "bits").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no letters; a missing ``lang`` is filled in by the predicted one.

    Every row is judged by itself, so null and repeated ids make no difference.
    """
    parser = CrossParser(labelled_samples(docs.filter(~held_out())))
    judged = predict_languages(docs.withColumn("whole_text", F.col("text")), parser).filter(F.col("lang_pred") != UNKNOWN)
    column = {"text": F.col("doc.whole_text"), "lang": F.coalesce("doc.lang", "lang_pred")}
    return judged.select(*[column.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
