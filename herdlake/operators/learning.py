"""Feature scaling, clustering, classification and anomaly scoring of behavior rows.

Every fit is a distributed aggregation whose result is bounded by the
number of features or clusters (a handful of numbers); only that summary
reaches the driver, and new rows are scored with plain column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES
from herdlake.functions.text import UNASSIGNED_TAG, normalize_tag
from herdlake.functions.times import reading_day
from herdlake.operators.behavior import ROW_KEY, distinct_readings
from herdlake.operators.records import with_ordinal

MINUTES_PER_DAY = 1440


def complete_rows(df: DataFrame, columns=MEASURES) -> DataFrame:
    rows = distinct_readings(df, *columns)
    for c in columns:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def l2_normalize(df: DataFrame, columns=MEASURES, prefix: str = "u_") -> DataFrame:
    rows = complete_rows(df, columns)
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)))
    rows = rows.withColumn("_norm", norm)
    outs = [F.when(F.col("_norm") == 0, F.lit(0.0)).otherwise(F.col(c) / F.col("_norm")).alias(prefix + c)
            for c in columns]
    return rows.select(*ROW_KEY, *outs)


class StandardScale:
    """Per-column mean and sample standard deviation, fitted once and reusable."""

    def __init__(self, stats: dict[str, tuple[float | None, float | None]], n: int):
        self.stats = stats
        self.n = n

    @classmethod
    def fit(cls, df: DataFrame, columns=MEASURES) -> "StandardScale":
        aggs = [F.count(F.lit(1)).alias("_n")]
        for c in columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}, row["_n"])

    def transform(self, df: DataFrame, keep=ROW_KEY, prefix: str = "z_") -> DataFrame:
        outs = []
        for c, (mean, sd) in self.stats.items():
            if self.n <= 1 or sd is None or sd == 0 or math.isnan(sd):
                outs.append(F.lit(0.0).alias(prefix + c))
            else:
                outs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(prefix + c))
        return df.select(*keep, *outs)

    def save(self, spark, path: str) -> None:
        """Store the fitted numbers as a one-line JSON table at ``path``."""
        doc = json.dumps({"n": self.n, "stats": self.stats})
        spark.createDataFrame([(doc,)], "model STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> "StandardScale":
        doc = json.loads(spark.read.text(path).first()[0])
        return cls({k: tuple(v) for k, v in doc["stats"].items()}, doc["n"])


def standard_scale(df: DataFrame, model_path: str | None = None) -> DataFrame:
    rows = complete_rows(df)
    model = StandardScale.fit(rows)
    if model_path:
        model.save(df.sparkSession, model_path)
    return model.transform(rows)


def _nearest(centers: list[tuple[float, ...]], columns) -> F.Column:
    """Index of the nearest center (squared Euclidean distance; ties to the lower index)."""
    dists = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, center)), F.lit(0.0))
             for center in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def kmeans(points: DataFrame, columns: list[str], order: list[str], k: int = 4,
           max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means from the first ``k`` distinct points in ``order``.

    Each round is one distributed pass: assign by a column expression over
    the k centers, then a partially aggregated mean per cluster (k rows to
    the driver).  Sums of the whole-minute measures are exact in doubles, so
    unchanged assignments give bit-identical centers and the loop stops
    exactly when no assignment changes.
    """
    pts = points.select(*order, *columns).persist()
    firsts = (pts.groupBy(*columns).agg(F.min(F.struct(*order)).alias("_first"))
              .orderBy("_first").limit(k).collect())
    centers = [tuple(float(r[c]) for c in columns) for r in firsts]
    if not centers:
        pts.unpersist()
        return points.sparkSession.createDataFrame(
            [], "cluster INT, " + ", ".join(f"{c} DOUBLE" for c in columns) + ", n_points BIGINT")
    counts = {i: 0 for i in range(len(centers))}
    for _ in range(max_rounds):
        assigned = pts.select(_nearest(centers, columns).alias("cluster"), *columns)
        stats = (assigned.groupBy("cluster")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns])
                 .collect())
        new_centers = list(centers)
        counts = {i: 0 for i in range(len(centers))}
        for r in stats:
            counts[r["cluster"]] = r["n"]
            new_centers[r["cluster"]] = tuple(r[c] / r["n"] for c in columns)
        if new_centers == centers:
            break
        centers = new_centers
    pts.unpersist()
    rows = [(i, *centers[i], counts[i]) for i in range(len(centers))]
    schema = "cluster INT, " + ", ".join(f"{c} DOUBLE" for c in columns) + ", n_points BIGINT"
    return points.sparkSession.createDataFrame(rows, schema)


def kmeans_profiles(df: DataFrame, k: int = 4) -> DataFrame:
    columns = ["lie", "ruminate", "active", "highActive"]
    return kmeans(complete_rows(df, columns), columns, ROW_KEY, k=k)


def anomaly_scores(df: DataFrame, history_days: int = 14, min_history: int = 3) -> DataFrame:
    """Unsupervised unusualness of each animal-day against its herd and its own past.

    For lying, rumination and activity minutes: z against the same herd and
    day (other animals that day), and z against the animal's own previous
    ``history_days`` days.  ``score`` is the root mean square of the
    available z values, so 0 is typical and larger is stranger.
    """
    features = ["lie", "ruminate", "active"]
    rows = (distinct_readings(df, "day", "animal", *features)
            .withColumn("herd", F.substring_index("src_file", "/", 1))
            .withColumn("day", reading_day("day"))
            .where(F.col("animal").isNotNull() & F.col("day").isNotNull()))
    per_day = (rows.groupBy("herd", "animal", "day")
               .agg(*[F.avg(c).alias(c) for c in features])
               .withColumn("_d", F.unix_date("day")))
    herd = (per_day.groupBy("herd", "day")
            .agg(*[F.avg(c).alias(f"h_mean_{c}") for c in features],
                 *[F.stddev_samp(c).alias(f"h_sd_{c}") for c in features]))
    scored = per_day.join(herd, ["herd", "day"])
    own = Window.partitionBy("animal").orderBy("_d").rangeBetween(-history_days, -1)
    zs = []
    for c in features:
        scored = (scored.withColumn(f"o_mean_{c}", F.avg(c).over(own))
                        .withColumn(f"o_sd_{c}", F.stddev_samp(c).over(own))
                        .withColumn(f"o_n_{c}", F.count(c).over(own)))
        herd_z = F.when(F.col(f"h_sd_{c}") > 0, (F.col(c) - F.col(f"h_mean_{c}")) / F.col(f"h_sd_{c}"))
        own_z = F.when((F.col(f"o_n_{c}") >= min_history) & (F.col(f"o_sd_{c}") > 0),
                       (F.col(c) - F.col(f"o_mean_{c}")) / F.col(f"o_sd_{c}"))
        scored = scored.withColumn(f"herd_z_{c}", herd_z).withColumn(f"own_z_{c}", own_z)
        zs += [F.col(f"herd_z_{c}"), F.col(f"own_z_{c}")]
    sq = sum((F.coalesce(z * z, F.lit(0.0)) for z in zs), F.lit(0.0))
    cnt = sum((F.when(z.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for z in zs), F.lit(0))
    score = F.when(cnt > 0, F.sqrt(sq / cnt))
    return scored.select("herd", "animal", "day", *features,
                         *[F.col(f"herd_z_{c}") for c in features],
                         *[F.col(f"own_z_{c}") for c in features],
                         score.alias("score"))


#: Least deviation of an animal's share of the day spent in one behavior.
LEAST_SPREAD = 0.05


def unusual_days(df: DataFrame) -> DataFrame:
    """How far each animal's day is from its usual one: ``tag``, ``day`` and ``score``, higher for stranger days.

    Lying, rumination and activity are taken as shares of the minutes observed
    and compared with the animal's mean over all days, in standard deviations.
    Rows without these measures, a readable day or an assigned tag are left out.
    """
    measures = ("lie", "ruminate", "active")
    observed = F.greatest(F.coalesce(F.col("lie") + F.col("stand") + F.col("walk"), F.lit(MINUTES_PER_DAY)), F.lit(1))
    rows = distinct_readings(df, "day", "animal", "lie", "stand", "walk", "ruminate", "active").dropna(subset=list(measures))
    daily = (rows.select(normalize_tag("animal").alias("tag"), reading_day("day").alias("day"), *((F.col(m) / observed).alias(m) for m in measures))
             .where((F.col("tag") != UNASSIGNED_TAG) & F.col("day").isNotNull())
             .groupBy("tag", "day").agg(*(F.avg(m).alias(m) for m in measures)))
    own = Window.partitionBy("tag")
    far = (F.pow((F.col(m) - F.avg(m).over(own)) / F.greatest(F.stddev_samp(m).over(own), F.lit(LEAST_SPREAD)), 2) for m in measures)
    return daily.select("tag", "day", F.sqrt(sum(far, F.lit(0.0))).alias("score"))


def with_known_days(scored: DataFrame, abnormal: DataFrame) -> DataFrame:
    """Add whether the farm's log has the animal as ill or calving on that day (``known``)."""
    logged = abnormal.select(normalize_tag("animal").alias("tag"), "day").dropna().distinct()
    return scored.join(logged.withColumn("_logged", F.lit(True)), ["tag", "day"], "left").select("tag", "day", "score", F.col("_logged").isNotNull().alias("known"))


def ranking_precision(scored: DataFrame, *ties: str) -> dict:
    """Of as many top scores as there are known days (``n``), the share that is known; and the share among all rows."""
    rows, n = scored.agg(F.count("*"), F.count_if("known")).first()
    ties = ties or ("tag", "day")
    ranked = with_ordinal(scored.select("score", *ties, "known"), [F.desc("score"), *ties], "_rank")
    hits = ranked.where(F.col("_rank") < n).where("known").count()
    return {"n": n, "precision": hits / n if n else None, "share": n / rows if rows else None}
