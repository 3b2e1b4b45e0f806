"""Web archives read back what was written, and their runs merge into one order."""

import base64
import glob
import gzip
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from herdlake.llm import web_archive
from herdlake.llm.jobs import archived_pages
from herdlake.llm.web_archive import capture_index, merged_order, url_key, write_archives

#: Made up for the test: copies, empty and missing payloads, line breaks where headers could break, repeated rows.
PAGES = [
    (1, "http://www.b.example/x?q=1", "same"), (2, "http://a.example/é\r\nWARC-Type: x", "same"), (3, "http://a.example/", "WARC/1.1\r\n\r\nown\0"),
    (4, None, None), (5, "no address", ""), (6, "http://b.example/x", "same"), (6, "http://b.example/x", "same"), (None, "http://c.example", "same"), (None, "http://c.example", "alone"),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("old"))


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_read_back_every_page(spark, pages, scratch):
    write_archives(pages.repartition(3), f"{scratch}/archives")
    index = capture_index(spark, f"{scratch}/archives").collect()
    kept = {"same": "6", None: "5", "": "5"}
    want = []
    for id_, url, html in PAGES:
        id_, first = None if id_ is None else str(id_), kept.get(html)
        revisits = first is not None and id_ != first
        want.append((id_, len(html or ""), digest(html), "revisit" if revisits else "response", first if revisits else None))
    assert sorted(((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index), key=str) == sorted(want, key=str)
    for r in index:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            assert gzip.decompress(archive.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
    order = [(r.url_key, r.captured_at, r.id or "") for r in index]
    assert order == sorted(order)


def test_small_payloads_are_stored_each(spark, pages, scratch):
    write_archives(pages, f"{scratch}/archives", least_bytes=1)
    assert capture_index(spark, f"{scratch}/archives").where("payload_bytes = 0 AND record_type = 'response'").count() == 2


def test_records_above_16_mb_and_captures_of_one_address(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 40)
    rows = spark.range(200).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("id").cast("string").alias("html"), (F.col("id") * 7 % 50).cast("timestamp").alias("seen"))
    large = spark.range(1).select(F.lit(900).alias("page_id"), F.lit("http://b.example/").alias("url"), F.repeat(F.lit("long text "), F.lit(1_800_000)).alias("html"), F.lit(0).cast("timestamp").alias("seen"))
    write_archives(rows.unionByName(large), f"{scratch}/archives", time_col="seen")
    index = capture_index(spark, f"{scratch}/archives")
    assert index.rdd.getNumPartitions() == 6
    order = [(r.url_key, r.captured_at, r.id) for r in index.collect()]
    assert len(order) == 201 and order == sorted(order)
    assert index.where("id = '900'").first().payload_bytes == 18_000_000
    raw = b"".join(gzip.open(path).read() for path in glob.glob(os.path.join(scratch, "archives", "part-*")))
    assert len(re.findall(rb"^WARC/1\.1\r$", raw, re.M)) == 201


def test_no_pages_and_damaged_archives(spark, pages, scratch):
    write_archives(pages.where("false"), f"{scratch}/none")
    assert capture_index(spark, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError, match="damaged"):
        web_archive._capture(web_archive._record("1", None, web_archive.datetime(2024, 1, 1), b"text", 4, digest("other"), None))


def test_runs_merge_like_a_sort():
    rng = random.Random(3)
    for _ in range(300):
        runs = [sorted((rng.randint(0, 9),) for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 9))]
        keys = [key for run in runs for key in run]
        begins = [sum(map(len, runs[:i])) for i in range(len(runs))]
        assert merged_order(keys, begins) == sorted(range(len(keys)), key=lambda i: keys[i])


def test_address_keys():
    assert [url_key(u) for u in ("https://www.A.example.org/x?y#z", "http://b.example", "", "odd")] == ["org,example,a)/x?y", "example,b)/", ")/", "odd)/"]


def test_job_columns(spark, small):
    got = archived_pages(spark, small)
    assert got.dtypes == [("page_id", got.schema["page_id"].dataType.simpleString()), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"),
                          ("refers_to", got.schema["page_id"].dataType.simpleString())]
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got.collect()} == {i: (len((h or "").encode()), digest(h)) for i, h in pages.items()}
