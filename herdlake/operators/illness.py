"""Recognising ill and calving cows by how their day differs from their usual one.

A model learns from the farm's log of such days.  It is stored with every collar's usual behavior, so
new readings, also of a stream, are scored by a join with a small table and column expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES
from herdlake.functions.text import assigned_tag
from herdlake.functions.times import reading_day
from herdlake.operators.behavior import distinct_readings
from herdlake.operators.health import probability, train

# Behaviors whose share of the minutes observed is compared.
COMPARED = ("lie", "stand", "ruminate", "inactive", "active", "highActive")
FEATURES = tuple(f"{form}_{m}" for m in COMPARED for form in ("less", "more", "square"))
USUAL = tuple(f"usual_{m}" for m in COMPARED)
CHANGES = tuple(f"change_{m}" for m in COMPARED)


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with an assigned tag, a readable day and all measures; COMPARED ones as shares of the minutes observed."""
    observed = F.greatest(F.col("lie") + F.col("stand") + F.col("walk"), F.lit(1))
    rows = readings.dropna(subset=list(MEASURES)).select("src_file", "line_no", assigned_tag("animal").alias("tag"), reading_day("day").alias("day"), *((F.col(m) / observed).alias(m) for m in COMPARED))
    return rows.where("tag IS NOT NULL AND day IS NOT NULL")


def with_known(rows: DataFrame, abnormal: DataFrame) -> DataFrame:
    """Add ``known``: whether the farm's log has the tag as ill or calving on that day."""
    logged = abnormal.select(assigned_tag("animal").alias("tag"), "day", F.lit(True).alias("_logged")).dropna().distinct()
    return rows.join(logged, ["tag", "day"], "left").withColumn("known", F.col("_logged").isNotNull()).drop("_logged")


def _against_usual(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Add how each behavior differs from the collar's usual one; a collar without a past is compared with the mean of all."""
    overall = usual.agg(*(F.coalesce(F.avg(u), F.lit(0.0)).alias(u) for u in USUAL)).first()
    return rows.join(usual, "tag", "left").withColumns({c: F.col(m) - F.coalesce(u, F.lit(overall[u])) for c, m, u in zip(CHANGES, COMPARED, USUAL, strict=True)})


def _with_features(rows: DataFrame) -> DataFrame:
    for m, change in zip(COMPARED, map(F.col, CHANGES), strict=True):
        rows = rows.withColumns({f"less_{m}": F.least(change, F.lit(0.0)), f"more_{m}": F.greatest(change, F.lit(0.0)), f"square_{m}": change * change})
    return rows


def learn(readings: DataFrame, abnormal: DataFrame, path: str) -> None:
    """Learn from past readings and store the model and every collar's usual behavior under ``path``.

    Training reads its rows many times, so what it compares is stored there, too.
    """
    spark = readings.sparkSession
    complete_readings(distinct_readings(readings, "day", "animal", *MEASURES)).write.parquet(f"{path}/readings")
    rows = spark.read.parquet(f"{path}/readings")
    rows.groupBy("tag").agg(*(F.avg(m).alias(u) for m, u in zip(COMPARED, USUAL, strict=True))).write.parquet(f"{path}/usual")
    usual = spark.read.parquet(f"{path}/usual")
    _against_usual(with_known(rows, abnormal), usual).select(F.col("known").cast("int").alias("label"), *CHANGES).write.parquet(f"{path}/labelled")
    labelled = _with_features(spark.read.parquet(f"{path}/labelled")).select("label", *FEATURES)
    train(labelled, FEATURES).write().save(f"{path}/model")


def score(readings: DataFrame, path: str) -> DataFrame:
    """Score readings, also of a stream, by what is stored under ``path``: higher for ill and calving cows."""
    usual = readings.sparkSession.read.parquet(f"{path}/usual")
    likely: Column = probability(PipelineModel.load(f"{path}/model"), FEATURES)
    return _with_features(_against_usual(complete_readings(readings), usual)).select("src_file", "line_no", "tag", "day", likely.alias("score"))
