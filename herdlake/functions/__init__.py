"""Column expressions shared by the jobs; all run inside the JVM."""

from herdlake.functions.text import (
    csv_cell,
    decimal_text,
    normalize_severity,
    normalize_tag,
    tag_is_valid,
    utf8_text,
)
from herdlake.functions.times import dmy_date, event_time, reading_day, utc_date
from herdlake.functions.payloads import (
    READING_DDL,
    READING_FIELDS,
    MEASURES,
    decode_reading,
    payload_format,
    parse_ddl,
)

__all__ = [
    "csv_cell",
    "decimal_text",
    "normalize_severity",
    "normalize_tag",
    "tag_is_valid",
    "utf8_text",
    "dmy_date",
    "event_time",
    "reading_day",
    "utc_date",
    "READING_DDL",
    "READING_FIELDS",
    "MEASURES",
    "decode_reading",
    "payload_format",
    "parse_ddl",
]
