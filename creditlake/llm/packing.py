"""Pack tokenised documents into training sequences by vector best-fit.

Each sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). A piece goes to the open sequence that fits it under all
three and scores best, by the norm of what would be left or by the weighted dot product
of the piece and what is free. Pieces are dealt to tasks at random and each task packs
its own, largest first; only its last sequences stay unfilled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import text_or_empty

SEQUENCE = 4096
END = (1).to_bytes(4, "little")
#: Words whose ids a worker remembers.
KNOWN_WORDS = 700_000
#: Documents that one task packs.
DOCS_PER_TASK = 10_000


#: Latin letters and then ASCII punctuation, without the apostrophe and < that contractions and special tokens start with.
PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:;=-@[-`{-~]*)")


class WordTokenizer(dict):
    """Ids of words as little-endian 32-bit numbers, for byte-level tokenizers that lower-case and never join text across white space.

    Most words come again, and looking one up is far cheaper than encoding it. A new
    plain word goes straight to the vocabulary's model, as the tokenizer's own steps
    would only lower-case it and part it from its punctuation.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tails = {"": b""}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary; the others follow from 256
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := PLAIN.fullmatch(text):
            letters, tail = plain.groups()
            if tail not in self.tails:
                self.tails[tail] = self._ids(tail)
            lower = letters.lower()
            known = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(known)]).tobytes() + self.tails[tail]
        else:
            ids = self._ids(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a text (UTF-8), without special tokens."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if b"<" not in text:  # special tokens are told by their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))  # parted at ASCII white space, which no token holds


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for all tasks that a worker process runs."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE) -> DataFrame:
    """Every document's ids with the end id, cut into pieces of ``limit`` only where longer.

    Returns doc_id, piece, start, length and ids_crc32. A null text is empty and has just
    the end id. ``tokenizer`` is the vocabulary file's path on the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer)
        for batch in batches:
            rows, step = [], limit * 4
            for i, text in enumerate(batch.column(1)):
                ids = coder.encode(text.as_py()) + END
                rows += [(i, k, at // 4, min(len(ids) - at, step) // 4, zlib.crc32(ids[at:at + step])) for k, at in enumerate(range(0, len(ids), step))]
            owner, piece, start, length, crc = (np.array(c, "int64") for c in zip(*rows, strict=True)) if rows else [np.zeros(0, "int64")] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(piece.astype("int32")), *map(pa.array, (start, length, crc))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``capacity`` is in tokens, documents and attention cost.

    Largest pieces first. ``norm`` takes the sequence with the smallest weighted norm of the
    shares left free; ``dot`` the one with the largest weighted product of the piece's
    demand and the free shares. A piece that no open sequence fits opens one.
    """
    tokens, docs, cost = capacity
    if len(lengths) and (lengths.max() > tokens or int(lengths.max()) ** 2 > cost or docs < 1):
        raise ValueError("A piece alone exceeds a sequence's capacity.")
    shares = np.array(weights)
    free = np.zeros((3, max(len(lengths), 1)))
    full = np.array([tokens, docs, cost], "float64")
    home, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    open_ids = np.zeros(len(free[0]), "int64")
    opened = active = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        demand = np.array([n, 1, n * n], "float64")
        room = free[:, :active]
        fits = np.flatnonzero((room[0] >= n) & (room[1] >= 1) & (room[2] >= n * n))
        if len(fits):
            if rule == "norm":
                left = (room[:, fits] - demand[:, None]) / full[:, None]
                at = int(fits[np.argmin(shares @ (left * left))])
            else:
                at = int(fits[np.argmax((shares * demand / full) @ (room[:, fits] / full[:, None]))])
        else:
            at = active
            free[:, at], open_ids[at] = full, opened
            opened, active = opened + 1, active + 1
        home[i], offset[i] = open_ids[at], tokens - free[0, at]
        free[:, at] -= demand
        if free[:, at].min() < 1:  # nothing fits any more: the last open sequence takes its place
            active -= 1
            free[:, at], open_ids[at] = free[:, active], open_ids[active]
    return home, offset


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE, max_docs: int | None = None,
                   max_cost: int | None = None, rule: str = "norm", docs_per_task: int = DOCS_PER_TASK) -> DataFrame:
    """Pack all documents into sequences of at most ``tokens`` tokens.

    ``max_docs`` and ``max_cost`` also bound the pieces in a sequence and the sum of their
    squared lengths; by default neither binds before the tokens do, which gives the
    fewest sequences. Returns the columns of ``token_pieces`` with sequence_id and offset.
    Repeated rows are packed as often as they occur.
    """
    capacity = (tokens, max_docs or tokens, max_cost or tokens * tokens)
    groups = max(1, -(-docs.count() // docs_per_task))

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        home, offset = best_fit(pieces["length"].to_numpy(), capacity, rule=rule)
        return pieces.assign(sequence_id=pieces["task"].astype("int64") * (1 << 32) + home, offset=offset).drop(columns="task")

    pieces = token_pieces(docs, tokenizer, tokens)
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("task").applyInPandas(pack, f"{fields}, sequence_id long, offset long")
