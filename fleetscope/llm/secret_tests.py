"""Secrets in text: known formats, and strings that pass a battery of randomness tests.

Long unbroken strings are candidates. Each is read in the encoding it seems to use, and
three statistics tell how far it is from written language: equal symbols are rarer
(the chi-squared statistic of a uniform alphabet, seen as its count of equal pairs),
letter case and digits change more often (runs), and neighbours do not follow each
other (serial correlation). The combined evidence is held against a limit that keeps
the share of false finds small among strings of similar length, because short strings
carry less evidence and are more numerous. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_CHARS = 6
# A maximal run has the whole match, so the least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}+"
LONG_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = "0123456789abcdef"
# Chance that two letters of written language are equal.
LANGUAGE_COINCIDENCE = 0.065
# Share of neighbours in names and words that change between cases or to digits.
LANGUAGE_CHANGES = 0.1
# Fisher's z of the correlation that an ordered string has at least.
ORDERED_Z = 0.549
FALSE_FINDS = 0.001
BINS_PER_UNIT = 20
MASK = "[SECRET]"
CHAPTER = 500


def spans_of(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``(start, end, found)``, in code points.

    What lies between matches and the matches themselves add up to the positions.
    """
    kind = "array<struct<start:int,end:int,found:string>>"
    none = F.array().cast(kind)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def walk(pairs: Column) -> Column:
        def chapter(state: Column, first: Column) -> Column:
            # Adding to a list copies it, so lists are kept short and joined in the end.
            start = F.struct(state["at"].alias("at"), none.alias("spans"))
            return let(
                F.aggregate(F.slice(pairs, first, CHAPTER), start, step),
                lambda part: F.struct(
                    part["at"].alias("at"), F.concat(state["parts"], F.array(part["spans"])).alias("parts")
                ),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
        chapters = F.sequence(F.lit(1), F.size(pairs), F.lit(CHAPTER))
        return F.aggregate(chapters, start, chapter, lambda state: F.flatten(state["parts"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    # The gap after the last match has none beside it.
    return F.when(text.rlike(pattern), let(F.filter(pairs, lambda p: p["found"].isNotNull()), walk)).otherwise(none)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def evidence(token: Column) -> Column:
    """How far a string is from written language, in standard deviations.

    The work grows with the string's length times the size of its alphabet.
    """
    encoding = (
        F.when(F.lower(token).rlike("^[0-9a-f]+$") & ((token == F.lower(token)) | (token == F.upper(token))), HEX)
        .when(token.rlike("^[A-Z2-7]+$"), BASE32)
        .otherwise(BASE64)
    )
    classes = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.translate(token, "+/_-", ""), "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"
    )
    steps = F.greatest(F.length(classes) - 1, F.lit(1))
    changes = F.length(F.regexp_replace(classes, r"(.)\1*+", "x")) - 1
    runs = (changes - steps * LANGUAGE_CHANGES) / F.sqrt(steps * LANGUAGE_CHANGES * (1 - LANGUAGE_CHANGES))

    def with_plain(code: Column) -> Column:
        plain = F.when(code == HEX, F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
        return let(F.struct(code.alias("code"), plain.alias("plain"), F.length(token).alias("size")), uniform_and_serial)

    return (runs + let(encoding, with_plain)) / sqrt(3)


def uniform_and_serial(given: Column) -> Column:
    """Evidence of equal symbols and of neighbours, from ``code``, ``plain`` and ``size``."""
    code, plain, size = given["code"], given["plain"], given["size"]
    symbols = F.split(plain, "")

    def pairs_of(total: Column, symbol: Column) -> Column:
        many = size - F.length(F.replace(plain, symbol, F.lit("")))
        return total + let(many.cast("long"), lambda n: n * (n - 1))

    equal_pairs = F.aggregate(F.array_distinct(symbols), F.lit(0).cast("long"), pairs_of) / 2
    coincidence = F.greatest(F.lit(LANGUAGE_COINCIDENCE), 2 / F.length(code))
    expected = size.cast("double") * (size - 1) / 2 * coincidence
    uniform = (expected - equal_pairs) / F.sqrt(expected)

    def serial(centred: Column) -> Column:
        spread = F.aggregate(centred, F.lit(0.0), lambda total, v: total + v * v)
        lagged = F.aggregate(
            F.zip_with(F.slice(centred, 1, size - 1), F.slice(centred, 2, size - 1), lambda a, b: a * b),
            F.lit(0.0),
            lambda total, v: total + v,
        )
        correlation = let(spread, lambda s: F.when(s > 0, F.abs(lagged) / s).otherwise(1.0))
        return (ORDERED_Z - F.atanh(F.least(correlation, F.lit(0.999)))) * F.sqrt(size - 3.0)

    def centre(values: Column) -> Column:
        mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / size
        return let(mean, lambda m: let(F.transform(values, lambda v: v - m), serial))

    return uniform + let(F.transform(symbols, lambda c: F.instr(code, c).cast("double")), centre)


def scan(text: Column) -> Column:
    """Known formats, and all candidates with their evidence, in one text."""
    text = F.coalesce(text, F.lit(""))
    value_chars = lambda span: F.length(F.regexp_extract(span["found"], ASSIGNMENT, 2))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.struct(
        bare(F.filter(spans_of(text, ASSIGNMENT), lambda s: value_chars(s) >= ASSIGNED_CHARS)).alias("assign"),
        bare(spans_of(text, ACCESS_KEY)).alias("access"),
        bare(spans_of(text, HEX_RUN)).alias("hex"),
        F.transform(
            spans_of(text, LONG_RUN),
            lambda s: F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.floor(evidence(s["found"]) * BINS_PER_UNIT).cast("int").alias("bin"),
            ),
        ).alias("random"),
    )


def length_class(start: Column, end: Column) -> Column:
    return F.floor(F.log2(end - start)).cast("int")


def evidence_limits(scanned: DataFrame) -> dict[int, int]:
    """Least evidence bin that counts as a find, by length class.

    Benjamini and Hochberg's rule: with the limit at ``z``, the strings expected above
    it by chance are at most ``FALSE_FINDS`` of those found above it. There are as many
    classes as doublings of a string's length, so the answer is small.
    """
    bins = scanned.select(F.explode("scan.random").alias("s")).groupBy(
        length_class(F.col("s.start"), F.col("s.end")).alias("class"), F.col("s.bin").alias("bin")
    )
    of_class = Window.partitionBy("class")
    from_top = of_class.orderBy(F.col("bin").desc())
    z = F.col("bin") / BINS_PER_UNIT
    # Upper bound of the normal distribution's tail.
    tail = F.exp(-z * z / 2) / (z * sqrt(2 * 3.141592653589793))
    ranked = bins.count().select(
        "class", "bin", F.sum("count").over(from_top).alias("found"), F.sum("count").over(of_class).alias("tested")
    )
    passed = ranked.where((F.col("bin") > BINS_PER_UNIT) & (tail * F.col("tested") <= FALSE_FINDS * F.col("found")))
    return {r["class"]: r["least"] for r in passed.groupBy("class").agg(F.min("bin").alias("least")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets``: every find as ``(start, rank, end)``, in order, where ``rank``
    numbers ``KINDS``; positions are code points from 0, the end exclusive.

    A random string is left out where it overlaps a known format. A null or empty text
    has no finds; an empty table gives an empty result. An input column named
    ``secrets`` is replaced. Without ``keep_text`` the text column is dropped early.
    """
    kept = [c for c in docs.columns if c.lower() != "secrets" and (keep_text or c != text)]
    scanned = materialize(
        docs.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0)).alias("row"), scan(F.col(text)).alias("scan")),
        "secret_scan",
    )
    limits = evidence_limits(scanned)

    def ranked(kind: str) -> Column:
        return F.transform(
            F.col("scan")[kind],
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")
            ),
        )

    known = F.concat(*[ranked(k) for k in KINDS[:3]])
    found = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        random = F.filter(
            F.col("scan.random"), lambda s: s["bin"] >= limit[length_class(s["start"], s["end"])]
        )
        found = F.transform(
            random,
            lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("rank"), s["end"].alias("end")),
        )
    return (
        scanned.withColumn("known", known)
        .withColumn(
            "found",
            F.filter(
                found,
                lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
            ),
        )
        .select(*[F.col("row").getField(c).alias(c) for c in kept], F.sort_array(F.concat("known", "found")).alias("secrets"))
    )


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every find by ``MASK``; columns and all other text stay as they are."""
    found = find_secrets(docs, text)
    body = F.col(text)

    def step(state: Column, s: Column) -> Column:
        # A find that overlaps the one before it lengthens its mask.
        fresh = F.array(F.substring(body, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    masked = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        step,
        lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(body, state["at"] + 1, F.length(body))
        ),
    )
    changed = F.when(F.size("secrets") > 0, masked).otherwise(body)
    return found.withColumn(text, changed).select(*[c for c in docs.columns if c.lower() != "secrets"])
