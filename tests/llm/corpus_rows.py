"""Small made-up corpora for the tests; no text, credential or person in them is real."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["amber", "brook", "cedar", "delta", "ember", "fjord", "grove", "heath", "islet", "jetty", "knoll", "larch", "mango", "nettle", "olive", "pebble"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", ".", ","]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty texts, white space, ties, copies, non-Latin script, a very long text."""
    return [None, "", "", " \t\n", "a", "A", "é", "日本語 の 文章", "a b\x85c", "\U0001f600 smile \U0001f600", prose(1, 40), prose(1, 40), prose(1, 40).upper(),
            prose(2, 300), prose(2, 300) + " tail", "head " + prose(2, 300), prose(3, 30_000), "x" * 3_000, "ab " * 900, "0123 4567 !!"]


def documents(spark, texts, extra: bool = False):
    """Documents in two partitions; with ``extra``, columns whose names an operator might use itself."""
    rows = [(i, t, None if i % 7 == 3 else ["en", "de"][i % 2], [None, "a", "b", "ä"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(2, "doc_id")
    if extra:
        for name in ("digest", "salt", "best", "held", "row", "rank", "size", "range", "key", "task", "fingerprint", "taken", "mix_id"):
            df = df.selectExpr("*", f"cast(doc_id % 3 as string) as {name}")
    return df
