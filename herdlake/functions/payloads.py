"""Decoding message payloads: behavior readings as CSV lines, alarms as JSON.

A behavior payload is one CSV line (comma separator, double-quote quoting)
whose cells map by position onto a fixed reading schema.  Decoding is
permissive: a payload of the wrong width or with a non-numeric cell is kept
with status ``malformed`` and its text, never dropped and never an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve fields of a behavior reading on the wire, in order.
READING_DDL = (
    "order_id INT, day STRING, animal STRING, lie DOUBLE, stand DOUBLE, walk DOUBLE, "
    "ruminate DOUBLE, grazing DOUBLE, nothing DOUBLE, inactive DOUBLE, active DOUBLE, "
    "highActive DOUBLE"
)
# The nine behavior measures (minutes per class), in file order.
MEASURES = (
    "lie", "stand", "walk", "ruminate", "grazing", "nothing", "inactive", "active", "highActive",
)

_INTEGER = "^[+-]?[0-9]+\\z"
_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
#: Separators from which a line is looked at before it is parsed: far wider lines would end the job.
_LOOK_FROM = 10_000


def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    """``"a INT, b STRING"`` -> ``[("a", "INT"), ("b", "STRING")]``.

    Field names must be unique: a schema with a repeated name decodes into
    columns that cannot be referenced, so it is refused up front.
    """
    fields = []
    for part in re.split(r",(?![^(]*\))", ddl):
        name, _, kind = part.strip().partition(" ")
        if not name or not kind.strip():
            raise ValueError(f"bad field in schema: {part!r}")
        fields.append((name.strip("`"), kind.strip().upper()))
    names = [n.lower() for n, _ in fields]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"schema repeats field names: {dupes}")
    return fields


READING_FIELDS = parse_ddl(READING_DDL)


def cell_ok(cell: Column, kind: str) -> Column:
    """Whether a cell reads as its type; numbers must be written plainly."""
    if kind in ("INT", "INTEGER", "BIGINT", "LONG"):
        return cell.rlike(_INTEGER) & cell.try_cast(kind).isNotNull()
    if kind in ("DOUBLE", "FLOAT") or kind.startswith("DECIMAL"):
        return cell.rlike(_DECIMAL) & cell.try_cast(kind).isNotNull()
    return cell.try_cast(kind).isNotNull()


def split_cells(text: Column, n: int, sep: str = ",") -> Column:
    """The cells of one CSV line as a struct c0, c1, ...; NULL unless there are exactly ``n``.

    A cell in double quotes may hold separators and line breaks, and quotes written twice.
    """
    cell = f'(?:"[^"]*+(?:""[^"]*+)*+"[^"{sep}]*+|[^"{sep}][^{sep}]*+|)'
    too_wide = (F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit(""))) >= _LOOK_FROM) & ~text.rlike(f"^(?:{cell}{sep}){{{n - 1}}}{cell}\\z")
    options = {"sep": sep, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_wrong_width"}
    parsed = F.from_csv(text, ", ".join(f"c{i} STRING" for i in range(n)) + ", _wrong_width STRING", options)
    # As the argument of a function the parsed line is one value; written out twice it would be parsed twice.
    return F.transform(F.array(F.when(~too_wide, parsed)), lambda p: F.when(p["_wrong_width"].isNull(), p))[0]


def decode_reading(text, ddl: str = READING_DDL, trim: str = " ") -> Column:
    """Decode a CSV payload by position against ``ddl``.

    Returns a struct of ``status`` ('missing', 'ok' or 'malformed'), the
    schema's fields (set only for ok payloads) and ``bad_payload`` (the text
    of a malformed payload).  Cells lose leading and trailing characters in
    ``trim`` (U+0020 by default); a non-breaking space is kept.  A payload is
    ok with exactly as many cells as fields and every typed cell readable.
    """
    text = F.col(text) if isinstance(text, str) else text
    fields = parse_ddl(ddl)
    missing = text.isNull() | (F.length(text) == 0)

    def read(parsed: Column) -> Column:
        cells = [F.btrim(parsed[f"c{i}"], F.lit(trim)) for i in range(len(fields))]
        ok = ~missing & parsed.isNotNull()
        for cell, (_, kind) in zip(cells, fields):
            if kind != "STRING":
                ok = ok & F.coalesce(cell_ok(cell, kind), F.lit(False))
        # An ok row has every cell; a NULL text cell there was written empty.
        values = [F.coalesce(cell, F.lit("")) if kind == "STRING" else cell.try_cast(kind) for cell, (_, kind) in zip(cells, fields)]
        return F.struct(ok.alias("ok"), *(value.alias(name) for value, (name, _) in zip(values, fields)))

    def judge(reading: Column) -> Column:
        ok = reading["ok"]
        status = F.when(missing, F.lit("missing")).when(ok, F.lit("ok")).otherwise(F.lit("malformed"))
        return F.struct(status.alias("status"), *(F.when(ok, reading[name]).alias(name) for name, _ in fields),
                        F.when(~missing & ~ok, text).alias("bad_payload"))

    # As the argument of a function a parsed line is one value; written out in every cell it would be parsed for each.
    return F.transform(F.transform(F.array(split_cells(text, len(fields))), read), judge)[0]


def strict_json(text) -> Column:
    """The payload parsed as one JSON value, NULL unless the whole text is that value.

    ``try_parse_json`` stops after the first complete value, so ``{} junk``
    would read as an object.  The text is therefore parsed as the first of two
    elements of an array, the second being a hash of the text itself.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    closed = F.try_variant_get(pair, "$[1]", "bigint") == mark
    return F.when(closed & F.variant_get(pair, "$[2]", "variant").isNull(), F.variant_get(pair, "$[0]", "variant"))


def payload_format(text, parsed: Column | None = None, trim: str = " ") -> Column:
    """Classify a payload: empty, json_alarm, json_other, json_broken, behavior_ok or behavior_malformed.

    ``parsed`` is the payload's ``strict_json``, if a column holds it already.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = strict_json(text) if parsed is None else parsed
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    has_alarm = F.variant_get(parsed, "$.additionalData", "variant").isNotNull()
    behavior_ok = decode_reading(text, trim=trim)["status"] == F.lit("ok")
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(parsed.isNotNull() & is_object & has_alarm, F.lit("json_alarm"))
        .when(parsed.isNotNull(), F.lit("json_other"))
        .when(text.rlike("^\\s*[\\[{]"), F.lit("json_broken"))
        .when(behavior_ok, F.lit("behavior_ok"))
        .otherwise(F.lit("behavior_malformed"))
    )
