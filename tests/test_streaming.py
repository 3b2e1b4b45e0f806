"""Streams over several micro-batches, restarts and replays, against the batch results."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from herdlake.operators.changes import upsert_history
from herdlake.sources.topic import read_topic, stream_topic
from herdlake.streaming import  windows
from herdlake.streaming.runner import StreamTarget, run
from tests.conftest import data_root, same_rows


def split_table(name: str, folder: str, parts: int, start: int = 0, stop: int | None = None, sort=None):
    table = pq.read_table(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
    if sort:
        table = table.sort_by(sort)
    rows = table.num_rows
    bounds = [rows * i // parts for i in range(parts + 1)]
    for i in range(start, stop if stop is not None else parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(folder, f"{name}_{i:03d}.parquet"))


def test_hourly_windows_equal_batch(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    split_table("herd_topic", src, 3, sort=[("timestamp", "ascending")])
    streamed = windows.hourly_counts(stream_topic(spark, src, max_files_per_trigger=1), delay="1 hour")
    log = read_topic(spark, os.path.join(data_root(), "sf0.001"))
    batch = lambda since: windows.hourly_counts(log, watermark=False, since=since)
    got = windows.run_windowed(streamed, batch, "window_end", StreamTarget.under(out))
    assert same_rows(got.collect(), batch(None).collect())


@pytest.fixture(scope="module")
def part_files(spark):
    """The same tables as Spark writes them, each a folder of several part files; and empty ones."""
    root, empty = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name in ("herd_topic", "alarm_events", "alarm_docs", "health_summary"):
        table = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return root, empty
