"""Readings compared between files and topic, recovered from rejected messages, and counted by sketches."""

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from herdlake.operators.records import insert_records
from herdlake.plans import behavior
from tests.conftest import data_root, duck

FOLDERS = ["sf0.001", "odd"]
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def folder_of(name):
    folder = os.path.join(data_root(), name)
    return folder if os.path.isdir(folder) else os.path.join(os.path.dirname(data_root()), name)


def real_day(text, formats=("%Y%m%d", "%Y-%m-%d")):
    for form in formats:
        if text and re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                continue
    return None


def tag_of(text):
    tag = re.sub("[ \t\u00a0]+", " ", text or "").strip(" ")
    tag = re.sub("[a-z]", lambda m: m[0].upper(), tag)
    return None if tag in ("", "ZZ000000000000 0") else tag


def messages(folder):
    """(partition, offset, cells or None) of every behavior message with a payload, once."""
    rows = duck(folder).sql("SELECT DISTINCT partition, \"offset\", value FROM herd_topic WHERE topic = 'herd.behavior' AND octet_length(value) > 0").fetchall()
    for partition, offset, value in rows:
        yield partition, offset, [c.strip(" ") for c in next(csv.reader([value.decode("utf-8", "replace")]))]


def is_ok(cells):
    return len(cells) == 12 and re.fullmatch("[+-]?[0-9]+", cells[0]) and all(re.fullmatch(DECIMAL, c) for c in cells[3:])


def test_collars_in_spans_within_bound(spark, scratch):
    folder, days = folder_of("sf0.01"), defaultdict(set)
    for animal, day in duck(folder).sql("SELECT animal, day FROM behavior_daily").fetchall():
        if tag_of(animal) and real_day(day):
            days[real_day(day)].add(tag_of(animal))
    want = {(last - dt.timedelta(n - 1), last): len(set().union(*(days.get(last - dt.timedelta(i), set()) for i in range(n)))) for last in list(days) for n in (7, 28)}
    for _ in range(2):
        got = {(r[0], r[1]): r[2] for r in behavior.collar_count_spans_approx(spark, folder, target=scratch).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] + 2 for k in want)


def test_records_without_an_id_are_inserted_once(spark):
    ddl = "pos int, a string, b string"
    stored = spark.createDataFrame([(0, "x", None), (2, "x", None), (4, "y", "")], ddl)
    new = spark.createDataFrame([(1, "x", None), (3, "x", ""), (5, None, "x"), (6, None, "x"), (7, "y", None)], ddl)
    once = insert_records(stored, new, ["a", "b"], "pos")
    assert sorted((r.pos, r.inserted) for r in once.collect()) == [(0, False), (2, False), (3, True), (4, False), (5, True), (7, True)]
    assert insert_records(once.drop("inserted"), new, ["a", "b"], "pos").where("inserted").count() == 0
