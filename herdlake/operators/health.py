"""Predicting serious lameness from daily behavior minutes in the health records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Behavior minutes recorded in the health summary, used as features.
FEATURES = ("lie", "stand", "ruminate", "inactive", "active", "highActive")
_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"


def labelled_rows(summary: DataFrame) -> DataFrame:
    """Rows with a lameness score 0-3 and all six minutes readable; label 1 for scores 2 and 3."""
    lame = F.btrim(F.col("lameness"), F.lit(" "))
    rows = summary.where(lame.isin("0", "1", "2", "3"))
    cols = []
    for c in FEATURES:
        t = F.btrim(F.col(c), F.lit(" "))
        rows = rows.where(t.rlike(_NUMBER))
        cols.append(t.cast("double").alias(c))
    return rows.select("row_pos", F.when(lame.isin("2", "3"), 1).otherwise(0).alias("label"), *cols)


def train(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> PipelineModel:
    """Standardized features into a logistic regression; distributed fit with Spark ML."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of label 1, written out as a column expression over the fitted numbers."""
    return rows.select("row_pos", F.col("label").cast("int").alias("label"), probability(model, FEATURES).alias("score"))


def probability(model: PipelineModel, features: tuple[str, ...]) -> Column:
    """What a trained model gives a row, as a plain column expression over its features."""
    _, scaler, fitted = model.stages
    margin = F.lit(float(fitted.intercept))
    for name, mean, spread, weight in zip(features, scaler.mean, scaler.std, fitted.coefficients, strict=True):
        if spread > 0:
            margin = margin + (F.col(name) - float(mean)) * float(weight / spread)
    return 1 / (1 + F.exp(-margin))


def lameness_holdout(summary: DataFrame, folds: int = 5, model_path: str | None = None) -> DataFrame:
    """Train on rows with row_pos mod ``folds`` != 0 and score the held-out rest."""
    rows = labelled_rows(summary)
    held = F.pmod(F.col("row_pos"), F.lit(folds)) == 0
    model = train(rows.where(~held))
    if model_path:
        model.write().overwrite().save(model_path)
    return score(model, rows.where(held))
