"""Bulk document changes against one-at-a-time Python versions, on invented documents."""

import datetime as dt
import time

from pyspark.sql import Observation
from pyspark.sql import functions as F

from herdlake.operators import changes as C
from herdlake.operators import documents as D

DOC_DDL = ("_id STRING, metadata STRUCT<event: STRING, container: STRING, image: STRING, exitCode: STRING, "
           "id: STRING, imageId: STRING>, events ARRAY<STRUCT<event: STRING, exitcode: STRING, severity: STRING, "
           "eventTimestamp: STRING>>, posted BOOLEAN, captured_at TIMESTAMP")
EVENT_DDL = ("seq BIGINT, namespace STRING, domain STRING, additionalData STRUCT<event: STRING, container: STRING, "
             "image: STRING, exitCode: STRING, id: STRING, imageId: STRING>, severity STRING, eventTimestamp STRING")


def meta(cid, container, image="img:1"):
    return ("start", container, image, "0", cid, "sha:" + image)


def el(event, ts, sev="Major", code="0"):
    return (event, code, sev, ts)


def docs(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [
        ("a", meta("a", "c1"), [el("start", "2024-03-01T00:00:00"), el("stop", "2024-03-02T00:00:00")], True, t),
        ("b", meta("b", "c1"), None, False, t),
        ("c", None, [], None, None),
        ("d", meta("d", "c2"), [el("die", "2024-03-05T00:00:00", "Info")] * 2, False, dt.datetime(2024, 5, 1)),
    ]
    return spark.createDataFrame(rows, DOC_DDL)


def events(spark):
    rows = []
    seq = 0
    # A hot container "a" with many events, ties on time included; one unknown container "z".
    for i in range(30):
        ts = f"2024-03-{1 + i % 5:02d}T00:00:00" if i % 7 else None
        rows.append((seq, "edge.docker", "x", ("die" if i % 3 else "start", "c1", "img:2", str(i % 2), "a",
                                                "sha:img:2"), ["Major", "Info", None][i % 3], ts))
        seq += 1
    rows.append((seq, "edge.docker", "x", ("stop", "c9", "img:9", "", "z", "sha:9"), "Minor", "2024-03-09T00:00:00"))
    rows.append((seq, "edge.docker", "x", ("stop", "c9", "img:9", "", "z", "sha:9"), "Minor", "2024-03-09T00:00:00"))
    rows.append((seq + 1, "edge.docker", "x", None, "Minor", "2024-03-09T00:00:00"))
    rows.append((seq + 2, "edge.docker", "x", ("kill", "c2", "img:3", "137", "b", "sha:3"), "Major", "2024-04-01T00:00:00"))
    return spark.createDataFrame(rows, EVENT_DDL)


def as_dict(df, col="events"):
    return {r["_id"]: (None if r[col] is None else [tuple(e) for e in r[col]]) for r in df.collect()}


def sort_key(fields):
    def key(e):
        d = dict(zip(("event", "exitcode", "severity", "eventTimestamp"), e))
        out = []
        for name, asc in fields:
            v = d[name]
            rank = (0, "") if v is None else (1, v)
            out.append(rank if asc else _Desc(rank))
        return out
    return key


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def one_at_a_time_capped(spark, fields, cap):
    stored = as_dict(docs(spark))
    evs = sorted({r["seq"]: r for r in events(spark).collect()}.values(), key=lambda r: r["seq"])
    for r in evs:
        a = r["additionalData"]
        if a is None or a["id"] not in stored:
            continue
        arr = (stored[a["id"]] or []) + [(a["event"], a["exitCode"], r["severity"], r["eventTimestamp"])]
        stored[a["id"]] = sorted(arr, key=sort_key(fields))
        stored[a["id"]] = stored[a["id"]][:cap] if cap >= 0 else stored[a["id"]][cap:]
    return stored


def test_capped_push_equals_single_pushes(spark):
    for fields in (C.TIME_DESC, C.SEVERITY_THEN_TIME):
        for cap in (5, 6000, 0, -2):
            got = as_dict(C.push_capped(docs(spark), events(spark), fields, cap))
            assert got == one_at_a_time_capped(spark, fields, cap)


def test_upsert_equals_single_events(spark):
    got = {r["_id"]: r for r in C.upsert_history(docs(spark), events(spark)).collect()}
    assert [tuple(e) for e in got["a"]["events"][:2]] == [el("start", "2024-03-01T00:00:00"), el("stop", "2024-03-02T00:00:00")]
    assert len(got["a"]["events"]) == 2 + 30
    assert got["a"]["posted"] is True
    assert got["z"]["metadata"]["container"] == "c9" and got["z"]["posted"] is None
    assert len(got["z"]["events"]) == 1
    assert [tuple(e) for e in got["b"]["events"]] == [("kill", "137", "Major", "2024-04-01T00:00:00")]
    assert got["c"]["events"] == [] and got["d"]["events"] is not None


def test_insert_absent_is_idempotent(spark):
    once, report = C.insert_absent(docs(spark), events(spark))
    twice, _ = C.insert_absent(once, events(spark))
    assert sorted(r["_id"] for r in once.collect()) == ["a", "b", "c", "d", "z"]
    assert same(once, twice)
    counts = C.insert_report(report)
    assert counts["inserted"] == 1 and counts["refused"] == 30 + 1


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_push_goes_to_smallest_id_only(spark):
    report = Observation()
    got = as_dict(C.push_alarms(docs(spark), events(spark), report))
    assert len(got["a"]) == 2 + 30 and got["b"] is None
    assert report.get == {"modified": 2, "unmatched": 1}
    assert got == as_dict(C.push_alarms(docs(spark), events(spark)))
    assert len(got["d"]) == 3


def test_pushes_keep_their_order_over_many_segments(spark, monkeypatch):
    want = as_dict(C.push_alarms(docs(spark), events(spark)))
    monkeypatch.setattr(C, "SEGMENT_SPAN", 4)
    report = Observation()
    assert as_dict(C.push_alarms(docs(spark), events(spark), report)) == want
    assert report.get == {"modified": 2, "unmatched": 1}


def test_set_image_and_changed_flag(spark):
    rows = {r["_id"]: r for r in C.set_image(docs(spark), events(spark)).collect()}
    assert rows["a"]["metadata"]["image"] == "img:2" and rows["a"]["changed"] is True
    assert rows["a"]["metadata"]["container"] == "c1"
    assert rows["c"]["metadata"] is None and rows["c"]["changed"] is False
    assert rows["b"]["metadata"]["image"] == "img:3"


def test_any_field_can_be_set(spark):
    changes = spark.createDataFrame([(1, "a", 5, None), (2, "a", None, "x"), (3, "c", 7, None), (4, "none", 1, None)], "seq INT, id STRING, level INT, note STRING")
    fields = {"metadata.site.level": C.to_set(F.col("level"), F.col("level").isNotNull()), "metadata.image": C.to_set(F.col("note"), F.lit(True)),
              "checks.note": C.to_set(F.col("note"), F.col("note").isNotNull())}
    report = Observation()
    got = {r["_id"]: r for r in C.set_fields(docs(spark), changes, F.col("id"), fields, report=report).collect()}
    assert got["a"]["metadata"]["site"]["level"] == 5 and got["a"]["metadata"]["image"] == "x" and got["a"]["checks"]["note"] == "x"
    assert got["c"]["metadata"]["site"]["level"] == 7 and got["c"]["metadata"]["container"] is None and got["c"]["checks"] is None
    assert got["b"]["metadata"]["container"] == "c1" and got["b"]["metadata"]["site"] is None and not got["b"]["modified"]
    assert report.get == {"modified": 2, "unmatched": 1}


def test_folds_in_any_order_and_number_give_one_result(spark, monkeypatch):
    log = events(spark)
    want = C.upsert_history(docs(spark), log)
    monkeypatch.setattr(C, "SEGMENT_SPAN", 4)
    segments = C.history_segments(log.where("seq % 3 = 1"))
    for part in ("seq % 3 = 2", "seq % 3 = 0 OR seq > 25", "seq < 20"):
        segments = C.merge_segments(segments, log.where(part))
    segments = C.merge_segments(C.merge_segments(segments, log), log.limit(0))
    assert segments.agg(F.max(F.size("elements"))).first()[0] <= 4
    assert same(C.with_histories(docs(spark), segments), want)


def test_a_busy_container_is_spread_and_costs_grow_in_proportion(spark):
    """Twenty times the alarms of one container: a fold that compared them pair by pair would take 400 times as long."""
    def seconds(n):
        log = spark.range(n).select(F.col("id").alias("seq"), F.struct(F.lit("die").alias("event"), F.lit("c").alias("container"), F.lit("i").alias("image"), F.lit("0").alias("exitCode"),
                                    F.lit("hot").alias("id"), F.lit("x").alias("imageId")).alias("additionalData"), F.lit("Info").alias("severity"), F.col("id").cast("string").alias("eventTimestamp"))
        begin = time.perf_counter()
        assert C.upsert_history(docs(spark), log.unionByName(log)).where("_id = 'hot'").select(F.size("events")).first()[0] == n
        assert C.history_segments(log).count() == -(-n // C.SEGMENT_SPAN)
        return time.perf_counter() - begin

    seconds(1000)
    assert seconds(200_000) < 20 * max(1.0, seconds(10_000))


def test_deletes_and_null_predicates(spark):
    d = docs(spark)
    kept, deleted = C.delete_where(d, F.col("metadata.exitCode") != F.lit("0"))
    assert sorted(r["_id"] for r in kept.collect()) == ["a", "b", "c", "d"]
    assert deleted.count() == 0
    assert sorted(r["_id"] for r in C.delete_first(d, F.col("metadata.container") == "c1").collect()) == ["b", "c", "d"]
    assert C.delete_first(d, F.col("metadata.container") == "none").count() == 4
    kept, gone = C.purge_expired(d, "2024-05-08T00:00:00Z", 604800)
    assert sorted(r["_id"] for r in gone.collect()) == []
    kept, gone = C.purge_expired(d, "2024-05-08T00:00:01Z", 604800)
    assert sorted(r["_id"] for r in gone.collect()) == ["b", "d"]


def test_change_summary_counts(spark):
    before = docs(spark)
    after, _ = C.purge_expired(C.upsert_history(before, events(spark)), "2024-05-31T00:00:00Z", 604800)
    row = C.change_summary(before, after).first()
    assert (row["inserted"], row["modified"], row["deleted"], row["unchanged"]) == (1, 1, 2, 1)
    assert C.upsert_purge_summary(before, events(spark), "2024-05-31T00:00:00Z", 604800).first() == row


def test_history_reads(spark):
    d = docs(spark)
    dedup = {r["_id"]: r for r in D.dedup_history(d).collect()}
    assert len(dedup["d"]["events"]) == 1 and dedup["d"]["n_removed"] == 1
    assert dedup["b"]["events"] is None and dedup["b"]["n_removed"] == 0
    sl = {r["_id"]: r for r in D.history_slices(d).collect()}
    assert len(sl["a"]["head"]) == 2 and len(sl["a"]["tail"]) == 2 and sl["a"]["window"] == []
    assert sl["b"]["head"] is None and sl["c"]["tail"] == []
    ret = {r["_id"]: r for r in D.retain_recent(d, "2024-04-01T00:00:00Z", 30).collect()}
    assert len(ret["a"]["events"]) == 1 and ret["a"]["n_dropped"] == 1
    assert [r["_id"] for r in D.find_with_event(d, "die").collect()] == ["d"]
