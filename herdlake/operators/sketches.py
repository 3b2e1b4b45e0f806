"""Approximate aggregates with stated error bounds, all single-pass and mergeable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions.text import assigned_tag
from herdlake.functions.times import reading_day
from herdlake.operators.behavior import distinct_readings


def distinct_animals_per_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per day.

    With ``rsd=0.01`` the standard error is 1%, so the 5% + 2 bound holds
    with a wide margin; the sketch is a few KB per day whatever the volume.
    """
    rows = (df.select(reading_day("day").alias("day"), "animal")
            .where(F.col("animal").isNotNull() & F.col("day").isNotNull()))
    return rows.groupBy("day").agg(F.approx_count_distinct("animal", rsd).alias("approx_animals"))


def rumination_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10 / p50 / p90 of rumination per day from a quantile sketch.

    ``percentile_approx`` returns observed values with rank error at most
    1/accuracy of the count, well inside the 1% allowed.
    """
    rows = (distinct_readings(df, "day", "ruminate").select(reading_day("day").alias("day"), "ruminate")
            .where(F.col("ruminate").isNotNull() & F.col("day").isNotNull()))
    q = F.percentile_approx("ruminate", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("day", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """All keys that hold at least ``min_share`` of the rows, with their counts; never more than ``1 / min_share``.

    Counts are exact, which satisfies any approximate-count bound.  The
    per-key count aggregates on the map side, so a key holding a third of
    the rows is summed in every task before the shuffle; the total is the sum
    of the same counts, so the rows are read once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total.scalar())


#: Size of a stored sketch as a power of two: 16 KB, with a standard error below 1%.
SKETCH_LOG_SIZE = 14


def daily_collars(readings: DataFrame) -> DataFrame:
    """One mergeable sketch of the assigned collars that reported on each ``day``; repeated rows change nothing."""
    rows = readings.select(reading_day("day").alias("day"), assigned_tag("animal").alias("tag")).dropna()
    return rows.groupBy("day").agg(F.hll_sketch_agg("tag", SKETCH_LOG_SIZE).alias("collars"))


def collars_in_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated number of different collars from ``first_day`` to ``last_day`` of every span, from daily sketches alone.

    A day may have several sketches, as when readings arrive later.  Spans without readings have none.
    """
    days = spans.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return days.join(sketches, "day").groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("collars")).alias("approx_collars"))
