"""Text expressions: tags, severities, CSV cells and payload decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that collar exports pad tags with: space, tab, no-break space.
_TAG_SPACE = "[ \\t\\u00A0]"
# A collar tag: two letters, twelve digits, one space, a visual number of 1-4 digits.
_TAG_FORMAT = "^[A-Z]{2}[0-9]{12} [0-9]{1,4}\\z"
#: The tag of collars that no cow wears yet.
UNASSIGNED_TAG = "ZZ000000000000 0"
# Canonical severity spellings, in rank order.
SEVERITIES = ("Critical", "Major", "Minor", "Warning", "Info")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tag(c) -> Column:
    """Canonical collar tag: trimmed, inner white space runs collapsed, ASCII upper case.

    Only ASCII letters change case (``translate``), so tags holding other
    letters keep them as written.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, f"^{_TAG_SPACE}+|{_TAG_SPACE}+$", "")
    collapsed = F.regexp_replace(trimmed, f"{_TAG_SPACE}+", " ")
    return F.translate(collapsed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def assigned_tag(c) -> Column:
    """Canonical collar tag; NULL for an empty one and for that of collars no cow wears yet."""
    tag = normalize_tag(c)
    return F.when((tag != "") & (tag != UNASSIGNED_TAG), tag)


def tag_is_valid(tag) -> Column:
    """True when a canonical tag fits the collar tag format."""
    return _col(tag).rlike(_TAG_FORMAT)


def normalize_severity(c) -> Column:
    """Trimmed, case-insensitive severity in its canonical spelling, else 'Unknown'."""
    key = F.lower(F.btrim(_col(c), F.lit(" ")))
    out = F.lit("Unknown")
    for name in reversed(SEVERITIES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def utf8_text(c) -> Column:
    """Binary payload as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def decimal_text(c) -> Column:
    """A double in plain decimal notation with up to nine decimals, whole values with one (``540.0``)."""
    digits = _col(c).cast("decimal(38,9)").cast("string")
    return F.regexp_replace(F.regexp_replace(digits, "0+\\z", ""), "\\.\\z", ".0")


def csv_cell(c) -> Column:
    """One CSV cell: NULL as empty, quoted (inner quotes doubled) only when needed."""
    c = _col(c)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[,"\\r\\n]'), quoted).otherwise(c), F.lit(""))
