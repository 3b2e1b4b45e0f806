"""Personal data in texts: fixed patterns, and patterns of context learned from what those find.

Everything runs as column expressions.  Only texts with a digit or an @ are searched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# The possessive forms match what the plain ones would, without backtracking in very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Strings that could be an identifier of some kind: groups of digits, or a word with a digit or @ in it.
CANDIDATE = (r"(?<![0-9])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}(?![0-9])"
             r"|(?<![^\s,;:=\"'<>|()])[^\s,;:=\"'<>|()]*[0-9@][^\s,;:=\"'<>|()]*")
SHORTEST_CANDIDATE = 6

MIN_SUPPORT = 10
MIN_CONFIDENCE = 0.9

#: Characters before a match that are kept as its context.
CONTEXT_CHARS = 40
#: Sizes that are added up in one go.
PART = 256
#: Stands for a character of what is found already; no text holds it.
BLOT = "\uffff"
SPAN = "struct<start:int,end:int,value:string,before:string>"
NO_SPANS = f"array<{SPAN}>"


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at every match: what lies before it, and the match; after the last one, only the rest."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _totals_before(sizes: Column) -> Column:
    """For each of ``sizes`` the sum of those before it.

    Adding to an array copies it, so sums run within parts of ``PART`` sizes and then over the parts.
    """
    def running(values: Column, size: Callable[[Column], Column], put: Callable[[Column, Column], Column], kind: str) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(values, zero, lambda s, x: F.struct((s["at"] + size(x)).alias("at"), F.concat(s["out"], F.array(put(s["at"], x))).alias("out")))

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(PART))
    parts = F.transform(starts, lambda start: running(F.slice(sizes, start, F.lit(PART)), lambda x: x, lambda at, x: at, "int"))
    return F.flatten(running(parts, lambda p: p["at"], lambda at, p: F.transform(p["out"], lambda x: x + at), "array<int>")["out"])


def _found(text: Column, pattern: str, check: Callable[[Column], Column]) -> Column:
    """The matches that pass a check, with their places in code points, the end exclusive, and the text before each."""
    def spans(pieces: Column, before: Column) -> Column:
        def span(piece: Column, i: Column) -> Column:
            start = F.get(before, i) + F.length(piece["gap"])
            return F.when(piece["value"].isNotNull() & check(piece["value"]), F.struct(start.alias("start"), (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"),
                                                                                       F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before")))
        return F.array_compact(F.transform(pieces, span))

    size = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["value"]), F.lit(0))
    return _named(_pieces(text, pattern), lambda pieces: _named(_named(F.transform(pieces, size), _totals_before), lambda before: spans(pieces, before)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit."""
    def weigh(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _worth(text: Column, kind: str) -> Column:
    """A quick look whether a text can hold this kind at all."""
    return text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")


def base_spans(text: Column, kind: str) -> Column:
    """The spans of one kind that its fixed pattern finds and its check lets pass."""
    return F.when(_worth(text, kind), _found(text, PATTERNS[kind], CHECKS[kind])).otherwise(F.array().cast(NO_SPANS))


def context_word(before: Column) -> Column:
    """The lexical pattern of a string: the word right before it, or null."""
    word = F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}0-9\s]{0,2}\s?$", 1))
    return F.when(word != "", word)


def _may_be(kind: Column, value: Column) -> Column:
    """Whether a string looks at all like the kind: an address has an @, the numbers have no letters."""
    return (F.length(value) >= SHORTEST_CANDIDATE) & F.when(kind == "email", value.contains("@")).otherwise(~value.rlike(r"[\p{L}@]"))


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``base``, a map from each kind to its spans."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({f"_{k}": base_spans(text, k) for k in KINDS})


def _masked(text: Column, pattern: str, put: Callable[[Column], Column]) -> Column:
    """The text with what ``put`` gives for a piece in place of its match; a null leaves the match."""
    return F.array_join(F.transform(_pieces(text, pattern), lambda p: F.concat(p["gap"], F.coalesce(put(p), p["value"], F.lit("")))), "")


def _candidates(text: Column) -> Column:
    """Strings that could be an identifier and hold nothing that the fixed patterns find.

    What those find is blotted out first, character by character, so that all places stay the same.
    """
    for kind in KINDS:
        blot = lambda p, k=kind: F.when(CHECKS[k](p["value"]), F.repeat(F.lit(BLOT), F.length(p["value"])))
        text = F.when(_worth(text, kind), _masked(text, PATTERNS[kind], blot)).otherwise(text)
    return _found(text, CANDIDATE, lambda value: (F.length(value) >= SHORTEST_CANDIDATE) & ~value.contains(BLOT))


def _unknown(text: Column) -> Column:
    return F.when(text.rlike("[0-9@]"), _named(text, _candidates)).otherwise(F.array().cast(NO_SPANS))


def learn_context(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Patterns of context that announce personal data: ``pattern`` and the kind it ``announces``.

    What the fixed patterns find are the seeds.  Patterns and the distinct strings they stand before
    form a graph.  In each round a pattern is trusted if at least ten of its strings are known to be of
    one kind and these are nine tenths of all; its other strings then count as known, too, and may
    support further patterns.  The rounds end when one finds no new string.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _with_spans(docs.where(F.col(text_col).rlike("[0-9@]")).select(text_col), text_col)

    def tagged(spans: Column, kind: str | None) -> Column:
        return F.transform(spans, lambda s: F.struct(s["before"].alias("before"), s["value"].alias("value"), F.lit(kind).cast("string").alias("kind")))

    strings = F.concat(*(tagged(F.col(f"_{k}"), k) for k in KINDS), tagged(_unknown(F.col(text_col)), None))
    seen = texts.select(F.inline(strings)).select(context_word(F.col("before")).alias("pattern"), "value", "kind")
    links = seen.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.max("kind").alias("kind")).checkpoint()
    while True:
        trusted = _trusted(links).checkpoint()
        news = links.where("kind IS NULL").join(trusted, "pattern").where(_may_be(F.col("announces"), F.col("value"))).groupBy("value").agg(F.max("announces").alias("found")).checkpoint()
        if news.isEmpty():
            return trusted
        links = links.join(news, "value", "left").select("pattern", "value", F.coalesce("kind", "found").alias("kind")).checkpoint()


def _trusted(links: DataFrame) -> DataFrame:
    by_kind = links.groupBy("pattern", "kind").count()
    known = F.when(F.col("kind").isNotNull(), F.struct("count", "kind"))
    scored = by_kind.groupBy("pattern").agg(F.sum("count").alias("n"), F.max(known).alias("most"))
    return scored.where((F.col("most.count") >= MIN_SUPPORT) & (F.col("most.count") >= MIN_CONFIDENCE * F.col("n"))).select(
        "pattern", F.col("most.kind").alias("announces"))


def _with_context(docs: DataFrame, context: DataFrame, text_col: str) -> DataFrame:
    """Add ``_context``, a map from the words in a text that announce something to the kind, or null.

    What a text holds depends on nothing but the text, so its digest serves as the key and copies share one map.
    """
    text = F.col(text_col)
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    words = F.array_distinct(F.transform(_found(text, CANDIDATE, lambda value: F.lit(True)), lambda s: context_word(s["before"])))
    asked = docs.where(text.rlike("[0-9@]")).select(digest.alias("_digest"), F.explode(words).alias("pattern")).where("pattern IS NOT NULL").distinct()
    maps = asked.join(context, "pattern").groupBy("_digest").agg(F.map_from_entries(F.collect_list(F.struct("pattern", "announces"))).alias("_context"))
    return docs.withColumn("_digest", digest).join(maps, "_digest", "left").drop("_digest")


def _announced(before: Column, value: Column) -> Column:
    """The kind that the text's context gives a candidate, or null."""
    kind = F.try_element_at(F.col("_context"), context_word(before))
    return F.when(_may_be(kind, value), kind)


def find_personal_data(docs: DataFrame, context: DataFrame | None, text_col: str = "text") -> DataFrame:
    """All columns, with ``base`` and ``learned``: arrays of (order, start, end, kind) in that order.

    ``base`` holds what the fixed patterns find, ``learned`` what only the context gives away; the two
    do not overlap.  Places count code points, ends are exclusive.  A null text holds nothing.
    """
    def as_span(s: Column, kind: Column) -> Column:
        order = F.array_position(F.lit(list(KINDS)), kind).cast("int")
        return F.struct(order.alias("order"), s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"))

    def of_kind(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: as_span(s, F.lit(kind)))

    learns = context is not None and not context.isEmpty()
    found = _with_spans(_with_context(docs, context, text_col) if learns else docs, text_col)
    base = F.array_sort(F.concat(*(of_kind(k) for k in KINDS)))
    learned = F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>")
    if learns:
        spans = F.transform(_unknown(F.coalesce(F.col(text_col), F.lit(""))), lambda s: as_span(s, _announced(s["before"], s["value"])))
        learned = F.array_sort(F.filter(spans, lambda s: s["kind"].isNotNull()))
    return found.withColumns({"base": base, "learned": learned}).drop("_context", *(f"_{k}" for k in KINDS))


def mask_personal_data(docs: DataFrame, context: DataFrame | None, text_col: str = "text") -> DataFrame:
    """The same rows and columns with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` in place of each find."""
    def masked(text: Column, pattern: str, kind_of: Callable[[Column], Column]) -> Column:
        return _masked(text, pattern, lambda piece: F.concat(F.lit("<"), F.upper(kind_of(piece)), F.lit(">")))

    text = F.col(text_col)
    for kind in KINDS:
        docs = docs.withColumn(text_col, F.when(_worth(text, kind), masked(text, PATTERNS[kind], lambda p, k=kind: F.when(CHECKS[k](p["value"]), k))).otherwise(text))
    if context is not None and not context.isEmpty():
        known = masked(text, CANDIDATE, lambda p: _announced(F.right(p["gap"], F.lit(CONTEXT_CHARS)), p["value"]))
        docs = _with_context(docs, context, text_col).withColumn(text_col, F.when(text.rlike("[0-9@]"), known).otherwise(text)).drop("_context")
    return docs
