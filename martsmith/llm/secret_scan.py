"""Find credentials in text with built-in Spark functions only.

Three patterns find secrets that name themselves: assignments such as
``password = ...``, access key ids, and long lower-case hexadecimal strings.
A second pass finds secrets that only look random.  It slides a window over
every long run of one character class and measures the Shannon entropy inside;
moving the window by one character changes two counts, so the entropy is
updated, not recomputed.  Runs that match an allow-list are suppressed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of secrets that name themselves: kind, pattern, measured group, least length of that group.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # Shorter runs of these two would be dropped, so they are not matched in the first place.
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one alphabet and the entropy, in bits, that a window must reach."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    least_bits: float


#: A checksum's label is matched with it, so that the allow-list sees it.
LABEL = r"(?<![0-9A-Za-z])(?:(?:sha1|sha256|sha384|sha512|md5)[-_])?"

#: A random window of 20 has about 3.2 bits in hexadecimal, 3.8 in letters of one case with digits, and 4.0 in base 64;
#: most words and counters stay below.
CLASSES = (
    CharacterClass("random_hex", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])", "0123456789abcdef", 20, 2.9),
    CharacterClass(
        "random_base64",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
        20,
        3.7,
    ),
    # Runs of one letter case need a digit, and a letter that hexadecimal lacks.
    CharacterClass(
        "random_lower",
        LABEL + r"(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}+(?![0-9A-Za-z])",
        "abcdefghijklmnopqrstuvwxyz0123456789-_",
        20,
        3.6,
    ),
    CharacterClass(
        "random_upper",
        LABEL + r"(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}+(?![0-9A-Za-z])",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz-_",
        20,
        3.5,
    ),
)

#: Random-looking strings that are no secrets: UUIDs, data checksums with their label, paths, and published sample keys.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-_]",
    r"^/?([A-Za-z0-9_-]{1,15}/){2,}[A-Za-z0-9_-]{0,15}$",
    r"EXAMPLE",
)

#: Array elements folded at a time, so that a running sum over a very long array stays cheap.
FOLD = 256


def _running(lengths: Column) -> Column:
    """Sums of all elements before each element."""

    def append(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + x))

    def before(items: Column, start: Column) -> Column:
        return F.aggregate(F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0))), F.array(start), append)

    zero = F.lit(0).cast("bigint")
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(lengths) / FOLD), F.lit(1)) - 1), lambda b: F.slice(lengths, (b * FOLD + 1).cast("int"), FOLD))
    totals = F.transform(blocks, lambda x: F.aggregate(x, zero, lambda a, y: a + y))
    return F.flatten(F.zip_with(blocks, before(totals, zero), before))


def _matches(df: DataFrame, text: str, kind: str, order: int, pattern: str, group: int, least: int) -> DataFrame:
    """Add column ``kind``: spans ``(start, order, end, kind, value)`` of the leftmost matches that do not overlap."""
    expression = F.lit(pattern)
    df = df.withColumn("_found", F.regexp_extract_all(text, expression, F.lit(0)))
    measured = F.regexp_extract_all(text, expression, F.lit(group)) if group else F.col("_found")
    some = F.size("_found") > 0
    df = df.withColumn("_kept", F.when(some, F.transform(measured, lambda x: F.length(x) >= least)))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.size("_found")), F.transform("_found", F.length), lambda gap, size: (gap + size).cast("bigint"))
    df = df.withColumn("_steps", F.when(some, steps))
    df = df.withColumn("_ends", F.when(some, F.zip_with(_running(F.col("_steps")), "_steps", lambda a, b: a + b)))
    spans = F.transform(
        F.arrays_zip("_found", "_ends", "_kept"),
        lambda m: F.struct(
            (m["_ends"] - F.length(m["_found"])).alias("start"),
            F.lit(order).alias("order"),
            m["_ends"].alias("end"),
            F.lit(kind).alias("kind"),
            m["_found"].alias("value"),
            m["_kept"].alias("kept"),
        ),
    )
    spans = F.transform(F.filter(spans, lambda s: s["kept"]), lambda s: s.dropFields("kept"))
    empty = F.expr("cast(array() as array<struct<start:bigint,order:int,end:bigint,kind:string,value:string>>)")
    return df.withColumn(kind, F.when(some, spans).otherwise(empty)).drop("_found", "_kept", "_steps", "_ends")


def highest_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of ``value``.

    One pass: each step takes one character out of the counts and one in, and
    adjusts the sum of ``c * log2(c)`` by these two.  Characters are looked up in the
    alphabet once, and many counts share one number, so a step costs the same in a
    value of any length.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    bits = window.bit_length()
    shared = 62 // bits
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def highest(places: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            into, out = F.get(places, i), F.get(places, i - window)
            first = i < window

            def count(place: Column) -> Column:
                number = F.get(state["counts"], F.floor(place / shared).cast("int"))
                return F.call_function("shiftright", number, place % shared * bits).bitwiseAND((1 << bits) - 1).cast("int")

            def amount(place: Column, number: Column) -> Column:
                return F.when(F.floor(place / shared) == number, F.call_function("shiftleft", one, place % shared * bits)).otherwise(none)

            more, less = count(into), count(out)
            total = state["total"] + F.get(weight, more + 1) - F.get(weight, more)
            total = F.when(first, total).when(into == out, state["total"]).otherwise(total + F.get(weight, less - 1) - F.get(weight, less))
            counts = F.transform(state["counts"], lambda c, k: c + amount(into, k) - F.when(first, none).otherwise(amount(out, k)))
            lowest = F.when(i >= window - 1, F.least(state["lowest"], total)).otherwise(state["lowest"])
            return F.struct(counts.alias("counts"), total.alias("total"), lowest.alias("lowest"))

        start = F.struct(
            F.array_repeat(none, -(-len(alphabet) // shared)).alias("counts"), F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("lowest")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), start, step, lambda s: F.lit(math.log2(window)) - s["lowest"] / window)

    places = F.transform(F.split(value, ""), lambda character: F.instr(F.lit(alphabet), character) - 1)
    # Inside a function, the looked-up places are a value; outside, they would be looked up at every step.
    return F.get(F.transform(F.array(places), highest), 0)


def _looks_random(c: CharacterClass, allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    """Whether a span of class ``c`` is random enough and on no allow-list."""

    def test(span: Column) -> Column:
        value = F.lower(span["value"]) if c.alphabet == c.alphabet.lower() else span["value"]
        random = highest_entropy(value, c.alphabet, c.window) >= c.least_bits
        return ~span["value"].rlike("|".join(allowed)) & random if allowed else random

    return test


def scan_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, its spans in order of their start.

    A span is a struct of ``start`` and ``end`` (code points, end exclusive),
    ``kind`` and ``value`` (the matched text).  Spans of different kinds may
    overlap.  The allow-list suppresses random-looking spans only.  A NULL or
    empty text has no spans.  Repeated rows are kept, other columns are not
    read, an empty table gives no rows.  Texts of any length are scanned whole.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        df = _matches(df, "_text", kind, order, pattern, group, least)
    for order, c in enumerate(classes, len(PATTERNS)):
        df = _matches(df, "_text", c.kind, order, c.pattern, 0, c.window)
        df = df.withColumn(c.kind, F.filter(c.kind, _looks_random(c, allowed)))
    kinds = [p[0] for p in PATTERNS] + [c.kind for c in classes]
    return df.select("doc_id", F.transform(F.sort_array(F.concat(*kinds)), lambda s: s.dropFields("order")).alias("secrets"))
