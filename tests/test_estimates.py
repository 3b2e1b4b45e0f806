"""Sketches within their stated bounds, and the learning jobs against direct computations."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from herdlake.operators import learning, sketches
from herdlake.plans import behavior
from tests.conftest import data_root, duck


def test_distinct_animals_within_bound(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r["day"]: r["approx_animals"] for r in behavior.behavior_distinct_animals_approx(spark, folder).collect()}
    want = dict(duck(folder).sql(
        """SELECT d, count(DISTINCT animal) FROM (SELECT animal, CASE
             WHEN regexp_full_match(day, '[0-9]{8}') THEN try_strptime(day, '%Y%m%d')::DATE
             WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS d
           FROM behavior_daily) WHERE d IS NOT NULL AND animal IS NOT NULL GROUP BY d""").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] + 2 for d in want)


def test_quantiles_within_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = duck(folder).sql(
        """SELECT d, list(ruminate) FROM (SELECT DISTINCT ON (src_file, line_no) ruminate, CASE
             WHEN regexp_full_match(day, '[0-9]{8}') THEN try_strptime(day, '%Y%m%d')::DATE
             WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS d
           FROM behavior_daily) WHERE d IS NOT NULL AND ruminate IS NOT NULL GROUP BY d""").fetchall()
    values = {d: np.array(v) for d, v in rows}
    for r in behavior.behavior_quantiles_approx(spark, folder).collect():
        v = values[r["day"]]
        assert r["n"] == len(v)
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert p in v
            assert (v <= p).sum() >= (q - 0.01) * len(v) and (v < p).sum() <= (q + 0.01) * len(v)


def test_no_heavy_container_is_left_out(spark):
    rows = spark.range(3000).select((F.col("id") % 30).alias("k")).unionByName(spark.range(200).select((F.col("id") + 100).alias("k")))
    assert sorted(tuple(r) for r in sketches.heavy_hitters(rows, "k").collect()) == [(k, 100) for k in range(30)]


def test_kmeans_matches_direct_lloyd(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = pq.read_table(os.path.join(folder, "behavior_daily.parquet")).to_pandas()
    t = t.drop_duplicates(["src_file", "line_no"]).dropna(subset=["lie", "ruminate", "active", "highActive"])
    t = t.sort_values(["src_file", "line_no"])
    pts = t[["lie", "ruminate", "active", "highActive"]].to_numpy()
    centers = []
    for p in pts:
        if not any((p == c).all() for c in centers):
            centers.append(p.copy())
        if len(centers) == 4:
            break
    centers = np.array(centers)
    assign = None
    for _ in range(100):
        d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                centers[k] = pts[assign == k].mean(axis=0)
    got = sorted(tuple(r) for r in behavior.behavior_kmeans_profiles(spark, folder).collect())
    for r in got:
        k = r[0]
        assert np.allclose(r[1:5], centers[k]) and r[5] == (assign == k).sum()


def test_standard_scale_round_trip(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    model_path = os.path.join(scratch, "scaler")
    rows = behavior.behavior_standard_scale(spark, folder, model_path).collect()
    z = np.array([[r[c] for c in r.__fields__[2:]] for r in rows])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    sd = z.std(axis=0, ddof=1)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd == 0))
    from herdlake.operators.learning import StandardScale
    assert StandardScale.load(spark, model_path).n == len(rows)


def test_l2_rows_have_unit_length(spark):
    rows = behavior.behavior_l2_normalize(spark, os.path.join(data_root(), "sf0.001")).collect()
    for r in rows:
        s = sum(r[c] ** 2 for c in r.__fields__[2:])
        assert abs(s - 1) < 1e-9 or s == 0


def test_anomaly_scores_cover_every_animal_day(spark):
    folder = os.path.join(data_root(), "sf0.001")
    scored = behavior.behavior_anomaly_score(spark, folder)
    n_keys = scored.select("herd", "animal", "day").distinct().count()
    assert scored.count() == n_keys
    assert scored.where("score < 0").count() == 0


def test_unusual_days_find_ill_cows_without_their_labels(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = behavior.behavior_anomaly_score_labels(spark, folder).persist()
    report = learning.ranking_precision(scored)
    assert report["n"] >= 100 and report["precision"] >= 4 * report["share"]
    assert scored.where("score IS NULL OR isnan(score)").count() == 0 and scored.select("tag", "day").distinct().count() == scored.count()


def test_precision_counts_the_top_scores_over_many_tasks(spark):
    rows = [(i % 10 / 10, f"t{i:03}", i, i % 10 == 9 and i < 50 or i == 0) for i in range(100)]
    top = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))[:6]
    scored = spark.createDataFrame(rows, "score double, tag string, day int, known boolean").repartition(7)
    assert learning.ranking_precision(scored) == {"n": 6, "precision": sum(r[3] for r in top) / 6, "share": 0.06}
