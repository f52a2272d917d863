"""Secrets in text: known forms, and windows of high Shannon entropy per character class.

Everything is SQL functions. Where a pattern matches is read off the lengths of
the pieces between its matches. Candidate strings are scanned by a window that
slides over one character class; the counts of its characters, and with them the
sum of c*log2(c), are updated by the character that enters and the one that leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs that are long enough are the same matches as all runs without the short ones.
ACCESS, HEX = r"AKIA[A-Z0-9]{14,}", r"[0-9a-f]{16,}"
#: Matches whose spans are gathered at once.
BLOCK = 256
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


@dataclass(frozen=True)
class EntropyClass:
    """A character class, its window length and the entropy in bits a window must reach."""

    kind: str
    alphabet: str
    window: int
    bits: float


CLASSES = (
    EntropyClass("entropy_hex", "0123456789ABCDEFabcdef", 24, 3.1),
    EntropyClass("entropy_base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 24, 4.0),
)
#: Strings that are no secrets although they look random: ids in UUID form, counted-up samples, and examples.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)0123456789|abcdefghij", r"(?i)example|sample|placeholder")
#: What may be a path, and the names in one. Keys in base64 have slashes too, but hardly ever words or numbers between them.
PATH, WORD = r"^/?([A-Za-z0-9_-]+/){3,}", "([A-Z]?[a-z]{1,20}|[A-Z]{1,20}|[0-9]{1,20})"
NAME = rf"^(?=.{{3,23}}$)([A-Z]?[a-z]{{2,}}+|[A-Z]{{2,}}+|[0-9]++|[_-])++$|^{WORD}([_-]{WORD})+$"


def _spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Spans of the pattern's matches, in order; ``keep`` judges (match, group 2)."""
    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        good = F.lit(True) if keep is None else keep(item["hit"], item["value"])
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = hits if keep is None else F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
    items = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value")), 1, F.size(hits))
    none = F.array().cast(f"array<{SPAN}>")

    def once(value: Column, use) -> Column:
        """``use(value)`` with ``value`` computed a single time, as the element of an array."""
        return F.transform(F.array(value), use)[0]

    def gather(items: Column) -> Column:
        def add_block(state: Column, block: Column) -> Column:
            inner = F.aggregate(F.slice(items, block * BLOCK + 1, BLOCK), F.struct(state["at"].alias("at"), none.alias("spans")), add)
            return once(inner, lambda b: F.struct(b["at"].alias("at"), F.array_append(state["blocks"], b["spans"]).alias("blocks")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda s: s["blocks"]))

    # Appending copies the array, so long lists of matches grow by whole blocks.
    found = once(items, gather)
    return F.when(text.rlike(pattern), found).otherwise(none)


def _xlog2(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_looking(value: Column, form: EntropyClass) -> Column:
    """Whether a window over the string reaches the class's entropy; the string has only characters of the class."""
    full = (F.log2(F.lit(float(form.window))) - form.bits) * form.window  # H >= bits  <=>  sum c*log2(c) <= full

    def slide(state: Column, at: Column) -> Column:
        enters = F.instr(F.lit(form.alphabet), F.substr(value, at, F.lit(1)))
        leaves = F.when(at > form.window, F.instr(F.lit(form.alphabet), F.substr(value, at - form.window, F.lit(1)))).otherwise(0)
        more, less = F.element_at(state["counts"], enters), F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1)))).otherwise(0)
        same = enters == leaves
        total = F.when(same, state["total"]).otherwise(
            state["total"] + _xlog2(more + 1) - _xlog2(more) + F.when(leaves > 0, _xlog2(less - 1) - _xlog2(less)).otherwise(0.0))
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda c, i: c + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int")))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        (state["hit"] | ((at >= form.window) & (total <= full + 1e-9))).alias("hit"))

    start = F.struct(F.array_repeat(F.lit(0), len(form.alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(False).alias("hit"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, slide, lambda s: s["hit"])


def _entropy_spans(text: Column, form: EntropyClass, rank: int, allowed: tuple[str, ...]) -> Column:
    letters = "".join("\\" + c if c in "-+/=" else c for c in form.alphabet)
    # A whole run of the class that holds a digit: words of letters alone are prose.
    pattern = rf"(?<![{letters}])(?=[{letters}&&[^0-9]]*+[0-9])([{letters}]{{{form.window},}})()"

    def keep(hit: Column, _: Column) -> Column:
        def unknown(piece: Column) -> Column:
            body = F.regexp_replace(piece, "[/=]$", "")
            known = hit.rlike(PATH) & body.rlike(NAME)
            for p in allowed:
                known = known | body.rlike(p)
            return F.when(known, " ").otherwise(piece)

        # Known pieces become gaps; what stands between two gaps is judged as one string, with its slashes.
        pieces = F.regexp_extract_all(hit, F.lit("[^/=]*[/=]|[^/=]+"), F.lit(0))
        rest = F.split(F.array_join(F.transform(pieces, unknown), ""), " ")
        return F.exists(F.filter(rest, lambda s: (F.length(s) >= form.window) & s.rlike("[0-9]")), lambda s: random_looking(s, form))

    return _spans(text, pattern, form.kind, rank, keep)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, classes: tuple[EntropyClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Spans of likely secrets in every text (null: empty), as kind:start:end in code points, end exclusive.

    The known forms are ``assign`` (a named credential and its value of 12 or more
    characters), ``access`` (AKIA keys of 18 or more) and ``hex`` (16 or more lowercase hex
    digits), each leftmost and without overlap within its kind; no allow-list applies
    to them. The entropy classes add strings with a window of random-looking characters.
    The allow-list judges each piece between slashes and equals signs on its own, and
    only the pieces it knows, and the names in a path, are left out of the windows. Returns doc_id, the number of spans of each
    known form, base_sha256 over the known forms' spans, and ``spans`` with all of them,
    by start and then kind. Other columns don't matter; repeated rows stay repeated.
    """
    text = F.col("text")
    known = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", "text",
        _spans(text, ASSIGN, "assign", 0, lambda _, value: F.length(value) >= 12).alias("assign"),
        _spans(text, ACCESS, "access", 1).alias("access"), _spans(text, HEX, "hex", 2).alias("hex"),
        F.concat(*[_entropy_spans(text, c, 3 + i, allowed) for i, c in enumerate(classes)]).alias("random")
        if classes else F.array().cast(f"array<{SPAN}>").alias("random"))
    base = F.concat("assign", "access", "hex")
    return known.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.concat(base, "random")).alias("spans"))
