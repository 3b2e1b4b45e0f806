"""Skew-safe ordered scans and numbering against plain Python versions."""

import random

import pytest

from herdlake.operators.behavior import distinct_readings, latest_per_animal
from herdlake.operators.records import with_ordinal
from herdlake.sources.files import file_lines


def timeline(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 5)}"
        rows.append((key, rng.randint(0, 40), seq, rng.choice(["start", "stop", "die"]), rng.choice(["i1", "i2", None])))
    return rows, spark.createDataFrame(rows, "key STRING, t INT, seq INT, event STRING, image STRING")


def test_ordinal_is_gap_free_in_order(spark):
    rows = [(f"f{i % 7}", i // 7) for i in range(500)] + [("f0", 0)] * 3
    df = spark.createDataFrame(rows, "f STRING, n INT").repartition(5)
    got = sorted((r["order_id"], r["f"], r["n"]) for r in with_ordinal(df, ["f", "n"], partitions=4).collect())
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == sorted(rows)


def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch):
    for name, n in (("a", 5000), ("b", 3), ("c", 700)):
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.writelines(f"{name} {i + 1}\n" for i in range(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = file_lines(spark, scratch, depth=1).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 5703 and all(r["value"] == f"{r['src_file'][0]} {r['line']}" for r in lines)
