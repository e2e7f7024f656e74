"""Scalers, metrics and the three regressors on data the tests build."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from barlab.models import training as TR
from barlab.plans import models as M

COLS = ["a", "b", "c"]


def _scaled_test_values(df, fn, **kw):
    out = fn(df, ["v"], **kw).where("split = 'test'").orderBy("v")
    return [r.v for r in out.collect()]


def _learnable(spark, n=400, seed=5):
    """A noisy linear target the models can learn; 80/20 split in time order."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 50 + 10 * x[:, 0] - 5 * x[:, 1] + 2 * x[:, 2] + rng.normal(scale=0.5, size=n)
    rows = [("S", i, *map(float, x[i]), float(y[i]), "train" if i < 0.8 * n else "test")
            for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, ts int, a double, b double, c double, "
                                     "label double, split string")
    return df


def test_forest_repeats_whatever_the_shuffle_partitions(spark, small_dir):
    dataset = M.load_trend_dataset(spark, small_dir)
    settings, found = TR.ForestSettings(trees=3, depth=4), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            model = TR.fit_random_forest(dataset, M.FEATURES, settings)
            found.append(sorted(map(tuple, TR.test_predictions(model, dataset).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_feature_importance_shares_sum_to_one(spark):
    ds = TR.persisted(_learnable(spark, n=200, seed=11))
    models = {"random_forest": TR.fit_random_forest(ds, COLS, TR.ForestSettings(trees=5,
                                                                                 depth=4))}
    imp = TR.importance_frame(spark, models, COLS).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert min(r.rank for r in imp) == 1 and {r.feature for r in imp} == set(COLS)
    top = min(imp, key=lambda r: r.rank)
    assert top.feature == "a"


def test_tree_training_gets_larger_partitions_rather_than_ever_more(spark):
    rows = spark.range(1000).selectExpr("string(id % 7) AS symbol", "id AS ts")
    assert [TR.in_fixed_order(rows, size).rdd.getNumPartitions() for size in (4096, 100, 2)] == [1, 10, TR.TREE_PARTITIONS]
    assert TR.in_fixed_order(rows, 2).count() == 1000


def test_a_level_of_a_tree_takes_few_tasks(spark):
    rows = spark.range(1000).selectExpr("string(id % 7) AS symbol", "id AS ts")
    assert TR.in_fixed_order(rows, 50).rdd.getNumPartitions() <= 12


def test_weekly_scoring_trains_on_the_features_that_it_scores(spark, small_dir, monkeypatch):
    built = []
    for name in ("load_feature_table", "load_trend_dataset"):
        monkeypatch.setattr(M, name, lambda *a, f=getattr(M, name): built.append(1) or f(*a))
    monkeypatch.setattr(M, "FOREST", TR.ForestSettings(trees=2, depth=2))
    monkeypatch.setattr(M, "BOOST", TR.BoostSettings(rounds=1, depth=2))
    monkeypatch.setattr(M, "NETWORK", TR.NetworkSettings(hidden=(4,), epochs=1))
    scored = M.run_score_latest_week(spark, small_dir).collect()
    assert len(built) == 1
    assert len(scored) == 3 * len({r.symbol for r in scored}) > 0
