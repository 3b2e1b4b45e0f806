"""Column functions on invented rows, odd cases included."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from herdlake.functions import (csv_cell, decimal_text, decode_reading, dmy_date, event_time, normalize_severity,
                                normalize_tag, parse_ddl, payload_format, reading_day, tag_is_valid, utf8_text)


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("payload,status,animal", [
    ("1,20240301,DE000000000020 4914,415.0,1025.0,0.0,201.0,0.0,1240.0,1055.0,332.0,52.0", "ok", "DE000000000020 4914"),
    (" 22 , 20240304 , NL000000000084 5242 , 780 , 660 , 0 , 371 , 0 , 1069 , 942 , 487 , 11 ", "ok", "NL000000000084 5242"),
    ('98,"20240301",FR000000000001 1,1,2,3,4,5,6,7,8,9', "ok", "FR000000000001 1"),
    ("5,20240301,FR000000000001 1,1,2,3,4,5,6,7,8,9", "ok", "FR000000000001 1"),
    ("20240301,DE000000000020 4914,415.0,1025.0,0.0,201.0,0.0,1240.0,1055.0,332.0,52.0", "malformed", None),
    ("1,20240301,X,1,2,3,4,5,6,7,8,9,10", "malformed", None),
    ("1,20240301,X,n/a,2,3,4,5,6,7,8,9", "malformed", None),
    ('{"namespace": "edge.docker"}', "malformed", None),
    ("", "missing", None),
    (None, "missing", None),
])
def test_decode_reading(spark, payload, status, animal):
    row = spark.createDataFrame([(payload,)], "v STRING").select(decode_reading("v").alias("r")).first()["r"]
    assert row["status"] == status
    assert row["animal"] == animal
    if status == "malformed":
        assert row["bad_payload"] == payload
    else:
        assert row["bad_payload"] is None


def test_decode_rejects_duplicate_names():
    with pytest.raises(ValueError):
        parse_ddl("a DOUBLE, b DOUBLE, a DOUBLE")


@pytest.mark.parametrize("payload,fmt", [
    (None, "empty"), ("", "empty"),
    ('{"additionalData": {"id": "x"}}', "json_alarm"), ('{"a": 1}', "json_other"), ("[1, 2]", "json_other"),
    ('  {"additionalData": {"id": ', "json_broken"),
    ("1,20240301,X,1,2,3,4,5,6,7,8,9", "behavior_ok"), ("1,20240301,X", "behavior_malformed"),
])
def test_payload_format(spark, payload, fmt):
    assert one(spark, payload_format, payload) == fmt


@pytest.mark.parametrize("raw,tag,valid", [
    ("de000000000020 4914", "DE000000000020 4914", True),
    ("  DE000000000020  4914\t", "DE000000000020 4914", True),
    (" DE000000000020 4914", "DE000000000020 4914", True),
    ("ZZ000000000000 0", "ZZ000000000000 0", True),
    ("DE00000000002 4914", "DE00000000002 4914", False),
    ("DE000000000020 49145", "DE000000000020 49145", False),
])
def test_tag_normalize(spark, raw, tag, valid):
    got = one(spark, normalize_tag, raw)
    assert got == tag
    assert one(spark, normalize_tag, got) == got
    assert one(spark, tag_is_valid, got) is valid


@pytest.mark.parametrize("raw,want", [(" major ", "Major"), ("CRITICAL", "Critical"), ("Info", "Info"),
                                      ("warning", "Warning"), ("minor", "Minor"), ("bad", "Unknown"),
                                      (None, "Unknown")])
def test_severity(spark, raw, want):
    assert one(spark, normalize_severity, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("2024-03-01T00:06:40", dt.datetime(2024, 3, 1, 0, 6, 40)),
    ("2024-03-01 00:06:40.123456Z", dt.datetime(2024, 3, 1, 0, 6, 40, 123456)),
    ("2024-03-01T00:06:40.5", dt.datetime(2024, 3, 1, 0, 6, 40, 500000)),
    ("2024-02-30T00:00:00", None), ("2024-03-01", None), ("", None), (None, None), ("garbage", None),
    ("2024-03-01T00:06:40.1234567", None),
])
def test_event_time(spark, raw, want):
    assert one(spark, event_time, raw) == want


@pytest.mark.parametrize("raw,want", [("20240301", dt.date(2024, 3, 1)), ("2024-03-01", dt.date(2024, 3, 1)),
                                      ("20240230", None), ("2024-3-1", None), (None, None), ("01/03/2024", None)])
def test_reading_day(spark, raw, want):
    assert one(spark, reading_day, raw) == want


@pytest.mark.parametrize("raw,want", [(" 18/05/2024 ", dt.date(2024, 5, 18)), ("31/02/2024", None),
                                      ("1/05/2024", None), ("", None)])
def test_dmy_date(spark, raw, want):
    assert one(spark, dmy_date, raw) == want


def test_csv_cells_round_trip(spark):
    # Invented cells with delimiters, quotes, line breaks and padding.
    cells = ['a,b', 'say "hi"', 'two\nlines', '  padded  ', None, 'plain']
    df = spark.createDataFrame([tuple(cells)], ", ".join(f"c{i} STRING" for i in range(len(cells))))
    line = df.select(F.concat_ws(",", *[csv_cell(f"c{i}") for i in range(len(cells))])).first()[0]
    parsed = next(csv.reader(io.StringIO(line)))
    assert parsed == [c if c is not None else "" for c in cells]


@pytest.mark.parametrize("value,text", [(540.0, "540.0"), (540.5, "540.5"), (0.0, "0.0"), (12345678.0, "12345678.0")])
def test_decimal_text(spark, value, text):
    assert one(spark, decimal_text, value, "v DOUBLE") == text


def test_utf8_text_replaces_invalid_bytes(spark):
    assert one(spark, utf8_text, bytearray(b"a\xffb"), "v BINARY") == "a�b"


#: Made up for the test: cells and lines that a naive reader splits or ends wrongly.
ODD_TAGS = ['say "hi" x', 'a",', '"', '\\"', "a\\b", "two\nlines", ", ,", "," * 30_000, "é\u00a0"]


def test_odd_tags_survive_encoding_and_decoding(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TAGS)], "i int, tag string")
    line = F.concat(F.lit("7,20240301,"), csv_cell("tag"), F.lit(",1,2,3,4,5,6,7,8,9"))
    got = {r.i: (r.r.status, r.r.animal) for r in df.select("i", decode_reading(line).alias("r")).collect()}
    assert got == {i: ("ok", t) for i, t in enumerate(ODD_TAGS)}


def test_very_wide_payloads_are_malformed(spark):
    texts = ["," * 25_000, '7,20240301,x"' + "," * 30_000 + '",1,2,3,4,5,6,7,8,9', '"' * 30_001]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.s for r in df.select(decode_reading("t")["status"].alias("s")).collect()] == ["malformed"] * 3
