"""Written outputs: published messages, JSON Lines exports and mergeable profile state."""

import csv
import datetime as dt
import io
import json
import os
from pyspark.sql import Observation
from pyspark.sql import functions as F

from herdlake.functions.payloads import strict_json
from herdlake.functions.text import decimal_text, tag_is_valid
from herdlake.operators import changes as C
from herdlake.plans import behavior, documents
from herdlake.sources.files import read_classification_files
from herdlake.sources.tables import read_table
from herdlake.sources.versions import list_versions, read_version
from tests.conftest import data_root, same_rows


def test_published_behavior_lines_decode_back(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    lines = behavior.herd_file_publish(spark, folder, target=os.path.join(scratch, "topic"))
    published = spark.read.parquet(os.path.join(scratch, "topic"))
    assert published.count() == read_table(spark, folder, "behavior_daily").count()
    assert published.where(F.col("key").isNotNull()).count() == 0
    rows = {(r["src_file"], r["line_no"]): r for r in read_table(spark, folder, "behavior_daily").collect()}
    for r in lines.collect():
        cells = next(csv.reader(io.StringIO(r["value"])))
        src = rows[(r["src_file"], r["line_no"])]
        assert len(cells) == 12 and int(cells[0]) == r["order_id"]
        assert cells[1] == (src["day"] or "") and cells[2] == (src["animal"] or "")
        for cell, m in zip(cells[3:], ("lie", "stand", "walk", "ruminate", "grazing", "nothing", "inactive",
                                       "active", "highActive")):
            assert (float(cell) if cell else None) == src[m]


def test_change_reports(spark):
    docs = read_table(spark, os.path.join(data_root(), "sf0.001"), "alarm_docs")
    events = read_table(spark, os.path.join(data_root(), "sf0.001"), "alarm_events")
    after = C.delete_first(docs, F.col("metadata.event") == "die")
    assert C.delete_first_report(docs, after) == "1 document deleted"
    none = C.delete_first(docs, F.col("metadata.event") == "no such event")
    assert C.delete_first_report(docs, none) == "document not found"
    names = {r.c for r in docs.select("metadata.container").toDF("c").collect()} - {None}
    sent = [r.c for r in events.dropDuplicates(["seq"]).select("additionalData.container").toDF("c").collect() if r.c is not None]
    report = Observation()
    C.push_alarms(docs, events, report).collect()
    assert report.get == {"modified": len(names & set(sent)), "unmatched": sum(c not in names for c in sent)}
    ids = {r._id for r in docs.collect()}
    report = Observation()
    changed = documents.alarm_doc_set_fields(spark, os.path.join(data_root(), "sf0.001"), report).collect()
    named = {r.i for r in events.where("additionalData.event IN ('start', 'die', 'oom', 'health_status')").select("additionalData.id").toDF("i").collect()}
    assert report.get == {"modified": sum(r.modified for r in changed), "unmatched": len(named - ids - {None})}


def test_upsert_and_purge_add_versions_and_list_what_went(spark, small, scratch):
    for _ in range(2):
        merged = documents.alarm_history_upsert(spark, small, target=f"{scratch}/up")
        kept = documents.alarm_purge_expired(spark, small, target=f"{scratch}/purge")
    documents.alarm_doc_delete_where(spark, small, target=f"{scratch}/where")
    assert list_versions(spark, f"{scratch}/up") == list_versions(spark, f"{scratch}/purge") == [1, 2]
    docs = spark.read.parquet(f"{small}/alarm_docs.parquet")
    ids = {r._id for r in docs.collect()}
    gone = {r._id for r in read_version(spark, f"{scratch}/purge/deleted", 2).collect()}
    assert gone and gone == ids - {r._id for r in kept.collect()} and merged.count() >= len(ids)
    deleted = read_version(spark, f"{scratch}/where/deleted", 1)
    assert deleted.count() == docs.where("metadata.exitCode <> '0'").count() > 0


def test_checked_rows_go_to_the_clean_or_the_quarantine_table(spark, small, scratch):
    checked = behavior.behavior_minutes_check(spark, small, target=scratch)
    clean, rejected = (spark.read.parquet(f"{scratch}/{t}") for t in ("clean", "quarantine"))
    assert clean.count() == checked.where("valid").count() > 0
    assert same_rows(rejected.select("src_file", "line_no", "reason").collect(), checked.where("NOT valid").select("src_file", "line_no", "reason").collect())


def test_whole_text_json(spark):
    cases = {"{}": True, '{"a": 1} ': True, "[1, 2]": True, '"x"': True, "1.5e3": True, "null": True, '"' + "x" * 60_000 + '"': True,
             "{}{}": False, "{} junk }": False, '1,"x"': False, "1, 2": False, "{": False, '"' + "x" * 60_000: False, "": False, " ": False, "1],[2": False}
    rows = spark.createDataFrame(list(enumerate(cases)), "n int, t string").select("n", strict_json("t").isNotNull().alias("ok")).collect()
    assert {r.n: r.ok for r in rows} == dict(enumerate(cases.values()))


def test_blank_lines_of_a_classification_file_are_quarantined(spark, scratch):
    os.makedirs(f"{scratch}/h000001")
    with open(f"{scratch}/h000001/20240301_classification.csv", "w") as out:
        out.write("header\n20240301;AB000000000001 1;1;2;3;4;5;6;7;8;9\n\n20240301;short\n")
    good, bad = read_classification_files(spark, scratch)
    assert good.count() == 1
    assert sorted((r.pos, r.reason) for r in bad.collect()) == [(2, "wrong_width"), (3, "wrong_width")]


def test_plain_decimals_and_whole_tags(spark):
    row = spark.createDataFrame([(0.0005, 540.0, 12345678.5, "AB000000000001 1\n")], "a double, b double, c double, tag string")
    got = row.select(decimal_text("a"), decimal_text("b"), decimal_text("c"), tag_is_valid("tag")).first()
    assert tuple(got) == ("0.0005", "540.0", "12345678.5", False)


def test_any_choice_of_fields(spark, small):
    docs = read_table(spark, small, "alarm_docs")
    assert same_rows(documents.alarm_unposted_export(spark, small, F.lit(True), leave_out=()).collect(), docs.collect())
    slim = documents.alarm_unposted_export(spark, small, F.lit(True), keep=["_id", "events.event"], leave_out=())
    assert slim.schema.simpleString() == "struct<_id:string,events:array<struct<event:string>>>"


def test_documents_written_as_json_parse_back(spark, small):
    docs = {r["_id"]: r.asDict(recursive=True) for r in read_table(spark, small, "alarm_docs").withColumn("captured_at", F.unix_micros("captured_at")).collect()}
    encoded = documents.alarm_docs_encode_json(spark, small).collect()
    assert len(encoded) == len(docs)
    for r in encoded:
        got = json.loads(r["json"])
        since_epoch = dt.datetime.fromisoformat(got["captured_at"]) - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
        got["captured_at"] = since_epoch // dt.timedelta(microseconds=1)
        assert got == docs[r["_id"]]


def test_parsed_files_are_not_read_again(spark, scratch):
    os.makedirs(f"{scratch}/in/h000001")
    path = f"{scratch}/in/h000001/20240301_classification.csv"
    with open(path, "w") as out:
        out.write("header\n20240301;AB000000000001 1;1;2;3;4;5;6;7;8;9\r\nshort\n20240301;;;2;3;4;5;6;7;8;9\n")
    good, bad = read_classification_files(spark, f"{scratch}/in", parsed_at=f"{scratch}/parsed")
    with open(path, "w") as out:
        out.write("header\n")
    assert sorted((r.src_file, r.pos, r.animal, r.lie) for r in good.collect()) == [
        ("h000001/20240301_classification.csv", 1, "AB000000000001 1", 1.0), ("h000001/20240301_classification.csv", 3, None, None)]
    assert [tuple(r) for r in bad.collect()] == [("h000001/20240301_classification.csv", 2, "short", "wrong_width")]
