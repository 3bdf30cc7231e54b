"""Finds and masks secrets in texts, with Spark's own functions only.

Three patterns find secrets by their form: assigned passwords and tokens, access keys and long hexadecimal
strings. A battery of randomness tests finds others. Every long run of letters and digits gets an inferred
encoding, and its characters are tested for equal use of that encoding's alphabet (chi-squared), for the
number of runs above and below the middle, and for correlation of neighbours. Random strings deviate little.

Long words can deviate as little, so each run also gets a p-value: how probable it is that an ordinary string, a
word, name, date or path, looks at least as random. A model of ordinary strings gives each run's probability. By
Markov's inequality, an ordinary string is 2**n times as probable among random strings with a chance of 2**-n at
most, whatever its length, so one null distribution holds for all lengths and for tables of any size. The
Benjamini-Hochberg procedure then bounds the share of ordinary strings among those reported.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Patterns by kind, in the order in which spans with equal starts are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

#: Characters of an assigned value and of an access key at least.
ASSIGNED_CHARS, ACCESS_CHARS = 6, 20

#: Runs that are tested for randomness, and the characters they may have.
RUN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"

#: False discoveries accepted among the runs that are reported as random.
FALSE_DISCOVERIES = 0.01

#: Deviation that fewer than one random string in a thousand exceeds.
MOST_DEVIATION = 10.0

#: Bits of a letter in ordinary strings, by groups of letters; a digit has log2(10) and a sign 2.
LETTER_BITS = {"e": 3.0, "ainorst": 3.8, "cdhlmu": 4.8, "bfgpv": 6.0, "jkqwxyz": 7.0}

#: Bits of the next character's class in ordinary strings, after each class: digit, capital, small letter, sign.
CLASS_BITS = [0.35, 4.4, 4.0, 3.5, 4.4, 0.65, 2.0, 4.4, 5.7, 5.7, 0.12, 5.1, 2.0, 1.8, 1.4, 4.4]

#: Bits from which p-values are no longer told apart.
MOST_BITS = 200

MASK = "[SECRET]"

SPAN = "struct<start:int,end:int,match:string>"

#: Items that a walk takes at once. Spark copies an aggregate's state for each item, so a state never holds a long list.
STRETCH = 128

#: Code points of the blocks into which a text is cut before pieces are taken from it.
CUT = 4096


def _once(array: Column, use: Callable[[Column], Column]) -> Column:
    """Use a computed array under a name, so that it is not computed anew for each use."""
    return F.transform(F.array(array), use)[0]


def _walk(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What a walk over an array yields: each step turns the state and an item into the next state and an array of values."""

    def onward(done: Column, stretch: Column) -> Column:
        after = F.aggregate(stretch, done["state"], lambda state, x: step(state, x)[0])
        return F.struct(after.alias("state"), F.concat(done["states"], F.array(done["state"])).alias("states"))

    def add(done: Column, x: Column) -> Column:
        after, values = step(done["state"], x)
        return F.struct(after.alias("state"), F.concat(done["values"], values).alias("values"))

    def values(stretch: Column, state: Column) -> Column:
        start = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("values"))
        return F.aggregate(stretch, start, add, lambda done: done["values"])

    def over(stretches: Column) -> Column:
        start = F.struct(state.alias("state"), F.slice(F.array(state), 1, 0).alias("states"))
        return F.flatten(F.zip_with(stretches, F.aggregate(stretches, start, onward, lambda done: done["states"]), values))

    cut = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / STRETCH).cast("int")), lambda i: F.slice(xs, i * STRETCH + 1, STRETCH))
    return _once(_once(items, cut), over)


def _spans(text: Column, pattern: str) -> Column:
    """Start, end and text of each match of a pattern, from left to right, in code points."""

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + x["gap"]
        end = start + F.length(x["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.when(F.size(found) > 0, _walk(sizes, F.lit(0), SPAN, place)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans that the three patterns find, ordered by start and kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assigned = F.filter(F.zip_with(_spans(text, ASSIGN), values, lambda s, v: F.struct(s["start"].alias("start"), s["end"].alias("end"), v.alias("value"))), lambda s: F.length(s["value"]) >= ASSIGNED_CHARS)
    access = F.filter(_spans(text, ACCESS), lambda s: s["end"] - s["start"] >= ACCESS_CHARS)
    return F.array_sort(F.concat(_of_kind(assigned, 0), _of_kind(access, 1), _of_kind(_spans(text, HEX), 2)))


def _codes(run: Column) -> Column:
    return F.transform(F.split(run, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)


def _encoding_size(run: Column) -> Column:
    """Characters in the alphabet of the encoding that a run seems to have."""
    return F.when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(run.rlike("^[A-Z2-7]+$"), 32.0).when(run.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36.0).otherwise(64.0)


def _surprise(run: Column) -> Column:
    """Bits by which a run is more probable as a random string of its encoding than as an ordinary string."""
    letters = {c: bits for group, bits in LETTER_BITS.items() for c in group}
    character = F.array(*(F.lit(letters.get(c.lower(), log2(10) if c.isdigit() else 2.0)) for c in ALPHABET))
    change = F.array(*map(F.lit, CLASS_BITS))
    codes = _codes(run)
    classes = F.transform(codes, lambda c: F.when(c < 10, 0).when(c < 36, 1).when(c < 62, 2).otherwise(3))
    own = F.aggregate(codes, F.lit(0.0), lambda a, c: a + F.get(character, c))
    changes = F.zip_with(F.slice(classes, 1, F.size(classes) - 1), F.slice(classes, 2, F.size(classes)), lambda a, b: F.get(change, a * 4 + b))
    return 2.0 + own + F.aggregate(changes, F.lit(0.0), lambda a, x: a + x) - F.length(run) * F.log2(_encoding_size(run))


def _deviation(run: Column) -> Column:
    """How far the characters of a run are from random ones of its encoding: the sum of three normal scores."""
    codes, size = _codes(run), _encoding_size(run)
    n = F.length(run).cast("double")
    zero = F.lit(0.0)
    total = lambda xs: F.aggregate(xs, zero, lambda a, x: a + x)
    squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.array_remove(codes, c)) - F.size(codes), F.lit(2.0))))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    mean = total(F.transform(codes, lambda c: c.cast("double"))) / n
    centred = F.transform(codes, lambda c: c - mean)
    next_one = F.slice(centred, 2, F.size(centred))
    pairs = F.zip_with(F.slice(centred, 1, F.size(centred) - 1), next_one, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    above = F.size(F.filter(centred, lambda c: c > 0)).cast("double")
    runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
    expected = 1 + 2 * above * (n - above) / n
    runs_score = F.abs(runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
    variance = total(F.transform(centred, lambda c: c * c))
    serial = F.abs(total(F.transform(pairs, lambda p: p["a"] * p["b"])) / F.greatest(variance, F.lit(1e-9))) * F.sqrt(n)
    return F.greatest(uniform, zero) + runs_score + serial


def _apart(runs: Column, base: Column) -> Column:
    """The runs that touch none of the base spans; both are ordered by start, and runs never overlap each other."""
    span = lambda s, match: F.struct(s["start"].alias("start"), s["end"].alias("end"), match.alias("match"))
    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("match"))
    both = F.array_sort(F.concat(runs, F.transform(base, lambda b: span(b, F.lit(None).cast("string"))), F.array(last)))

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        # A run waits until the next one begins, because a base span may still start inside it.
        waiting, covered, is_run = state["waiting"], state["covered"], x["match"].isNotNull()
        none = F.array().cast(f"array<{SPAN}>")
        free = F.when(x["start"] >= covered, F.array(x)).otherwise(none)
        spared = F.filter(waiting, lambda r: r["end"] <= x["start"])
        after = F.struct(F.when(is_run, free).otherwise(spared).alias("waiting"), F.when(is_run, covered).otherwise(F.greatest(covered, x["end"])).alias("covered"))
        return after, F.when(is_run, waiting).otherwise(none)

    start = F.struct(F.array().cast(f"array<{SPAN}>").alias("waiting"), F.lit(0).alias("covered"))
    return F.when((F.size(runs) > 0) & (F.size(base) > 0), _walk(both, start, SPAN, step)).otherwise(runs)


def _runs(text: Column, base: Column) -> Column:
    """Runs worth a test that touch none of the base spans; `bits` is the negative logarithm of their p-value."""
    wanted = F.filter(_spans(text, RUN), lambda s: s["match"].rlike("[A-Za-z]") & ~s["match"].rlike("^[^0-9]*[-/_+][^0-9]*$"))
    bits = lambda run: F.when(_deviation(run) <= MOST_DEVIATION, F.least(F.greatest(F.floor(_surprise(run)), F.lit(0)), F.lit(MOST_BITS))).otherwise(0).cast("int")
    apart = _once(wanted, lambda runs: _apart(runs, base))
    return F.transform(apart, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), bits(s["match"]).alias("bits")))


def _least_bits(counts: dict[int, int]) -> int:
    """The bits from which runs are reported, by the Benjamini-Hochberg procedure over the number of runs by bits."""
    total, passed, least = sum(counts.values()), 0, MOST_BITS + 1
    for bits in sorted(counts, reverse=True):
        passed += counts[bits]
        if 2.0**-bits * total <= FALSE_DISCOVERIES * passed:
            least = bits
    return least


def scan(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `secrets` to the table, or to the columns to keep: every span found, as start, kind (its place in KINDS) and end.

    Spans count code points from 0, the end is exclusive, and they are ordered by start, then kind. Runs that
    touch a pattern's match are not listed again as random. A null text is empty and has no spans; repeated
    rows get the same spans; columns that the table has already stay as they are, except one named `secrets`.
    Time grows with a text's length and its number of secrets, so very long texts are scanned whole.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [c for c in keep or docs.columns if c != "secrets"]
    based = docs.select(F.struct(*kept).alias("row"), text.alias("text"), base_spans(text).alias("base"))
    tested = stored(based.select("row", "base", _runs(F.col("text"), F.col("base")).alias("runs")), "tested-runs")
    counts = tested.select(F.explode("runs.bits").alias("bits")).groupBy("bits").count().collect()
    least = _least_bits({r["bits"]: r["count"] for r in counts})
    new = F.filter("runs", lambda r: r["bits"] >= least)
    return tested.select("row.*", F.array_sort(F.concat("base", _of_kind(new, 3))).alias("secrets"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by MASK."""
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        between = F.array(F.struct(at.alias("start"), s["start"].alias("end")))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, between).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    ordered = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(end))
    kept = _walk(ordered, F.lit(0), "struct<start:int,end:int>", step)

    def cut(blocks: Column, piece: Column) -> Column:
        first, last = F.floor(piece["start"] / CUT).cast("int"), F.floor(piece["end"] / CUT).cast("int")
        return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), piece["start"] % CUT + 1, piece["end"] - piece["start"])

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))
    masked = _once(blocks, lambda blocks: F.array_join(F.transform(kept, lambda piece: cut(blocks, piece)), MASK))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document (doc_id, text): counts by pattern, a digest of the patterns' spans, and all spans.

    Spans are written kind:start:end and joined by commas. An empty table gives an empty result.
    """
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3))
    scanned = scan(docs.select(F.col("doc_id").cast("long"), "text"), keep=["doc_id"])
    return scanned.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def run_report_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in all documents."""
    return report_secrets(spark.read.parquet(f"{source}/documents.parquet"))
