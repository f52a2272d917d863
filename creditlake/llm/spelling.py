"""Spelling variants: frequent words one letter apart, found by pivotal grams.

A gram is two letters in a row. Ordered from rare to frequent over all words, a word's first
three grams are its prefix, and the two rarest of them that share no letter are its pivots. One
changed letter spoils one pivot at most. So of two words one letter apart, the one whose prefix
ends at the rarer gram has an untouched pivot, which stands in the other's prefix.

The index therefore compares pivots with prefixes only. Beside an untouched pivot, the whole change
is on one side: the letters on its other side agree, and so does the half of the changed side that is
away from the change. Both are part of the index key, which keeps lists short for frequent grams too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, text_or_empty

#: Runs of these are words; everything else parts them.
RUN = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Different words a task counts before it hands them on.
WORDS_AT_ONCE = 400_000
GRAM = 2
PREFIX = GRAM + 1


def words_of(text: bytes) -> list[str]:
    """Runs of Latin letters in a UTF-8 text, with A-Z lower-cased."""
    plain = text.translate(_LOWER).decode("utf-8", "replace")
    return plain.split() if plain.isascii() else RUN.findall(plain)


def word_counts(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """word and n: how often each word of ``least_letters`` or more occurs in all texts. Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(words_of(text.as_py()))
                if len(total) > WORDS_AT_ONCE:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        kept = [(w, n) for w, n in total.items() if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    return docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_apart(places: list[int], costs: list[int], wanted: int = 2) -> tuple[int, ...]:
    """The ``wanted`` grams at ascending ``places`` that share no letter and cost least together.

    ``best[i][k]`` is the cheapest choice of k grams among the first i places.
    """
    best: list[dict[int, tuple[int, tuple[int, ...]]]] = [{0: (0, ())}]
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        options = dict(best[i])
        apart = max(j for j in range(i + 1) if j == 0 or places[j - 1] + GRAM <= place)
        for k, (spent, chosen) in best[apart].items():
            with_this = (spent + cost, (*chosen, place))
            if k < wanted and (k + 1 not in options or with_this < options[k + 1]):
                options[k + 1] = with_this
        best.append(options)
    return best[-1][wanted][1]


def index_keys(word: str, place: int) -> set[str]:
    """What a gram at ``place`` shares with the same gram of every word whose one change doesn't touch it.

    A key names the changed side, all that agrees on the other, and the agreeing half of the changed
    side. That half is measured on the shorter word, which is this one or lacks a letter of it.
    """
    keys = set()
    for side, rest, changed in (("<", word[place:], word[:place]), (">", word[:place + GRAM], word[place + GRAM:])):
        for shorter in {max(len(changed) - 1, 0), len(changed)}:
            half = shorter // 2
            keys.add(f"{side}{shorter} {rest} {changed[:half]} ")
            if half:
                keys.add(f"{side}{shorter} {rest}  {changed[len(changed) - half:]}")
    return keys


def _index(words: DataFrame) -> DataFrame:
    """Index rows (key, word, n, pivot) of the prefix grams of all words."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    # Two of 90 letters: 8,100 grams at most, whatever the corpus.
    order = {row["gram"]: (row["count"], row["gram"]) for row in grams.groupBy("gram").count().collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ranks = [order[word[i:i + GRAM]] for i in range(len(word) - 1)]
                last = sorted(ranks)[PREFIX - 1]
                prefix = [i for i, rank in enumerate(ranks) if rank <= last]  # repeats of the last gram count as well
                pivots = cheapest_apart(prefix, [ranks[i][0] for i in prefix])
                rows += [(key, word, n, place in pivots) for place in prefix for key in index_keys(word, place)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else [()] * 4, (pa.string(), pa.string(), pa.int64(), pa.bool_()), strict=True)], ["key", "word", "n", "pivot"])

    return words.select("word", "n").mapInArrow(run, "key string, word string, n long, pivot boolean").withColumn("key", F.xxhash64("key"))


def words_one_apart(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n), each both ways round, of words that differ by exactly one letter put in, left out or replaced.

    ``words`` holds different words of four letters or more (so that two grams are always apart) and their n.
    """
    index = cut_lineage(_index(words))
    pivots = index.filter("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    prefixes = index.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    verified = (pivots.join(prefixes, "key").filter(F.abs(F.length("a") - F.length("b")) <= 1)
                .filter(F.levenshtein("a", "b", 1) == 1))
    ends = [F.struct(F.col(w).alias("word"), F.col(f"{w}_n").alias("n")) for w in ("a", "b")]
    pairs = verified.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    both = [F.struct(F.col(f"{one}.word").alias("word"), F.col(f"{two}.word").alias("near"), F.col(f"{two}.n").alias("near_n")) for one, two in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*both)))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form reached from it; each pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_n: int = 5, times: int = 5) -> DataFrame:
    """Frequent words of all texts, and which much more frequent word each is likely a misspelling of.

    Returns, for every word of at least ``least_letters`` letters that occurs ``least_n`` times or more: word,
    form, root, n, n_near and form_n. ``n_near`` counts the words one letter apart. ``form`` is the most frequent of
    them (of equals, the first in code-point order), if it occurs at least ``times`` as often, else null. ``root`` is where
    the forms lead in the end, or the word itself. Null and empty texts and texts without Latin letters have no words;
    repeated rows count as often as they occur; other columns are ignored. An empty table gives an empty result.
    """
    if least_letters < 2 * GRAM or times < 2:
        raise ValueError("Words need four letters or more, and a form must be at least twice as frequent.")
    words = cut_lineage(word_counts(docs, least_letters).filter(F.col("n") >= least_n))
    best = words_one_apart(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    enough = -F.col("top.less") >= times * F.col("n")
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, -F.col("top.less")).alias("form_n")))
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
