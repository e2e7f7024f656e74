"""Model jobs on the trend dataset: statistics, scaling, fitting, history, comparison, scoring.

All three models are trained on the pooled trend dataset (every symbol, 80/20 time split per
symbol). The dataset is persisted once per job and shared by every fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.models import boosting, scaling
from barlab.models import training as TR
from barlab.models.joint import fit_joint_network
from barlab.operators.bars import latest_rows
from barlab.plans.features import (
    TREND_FEATURES,
    TREND_INDICATORS,
    TREND_TABLE_CTE,
    full_feature_columns,
    load_feature_table,
    load_trend_dataset,
    supervised,
    tree_feature_columns,
)
from barlab.session import new_run_dir
from barlab.sources.publish import publish_predictions

FEATURES = list(TREND_FEATURES)

FOREST = TR.ForestSettings()
BOOST = TR.BoostSettings()
NETWORK = TR.NetworkSettings()


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trend_dataset(spark, data_dir).where(F.col("split") == "train")


def run_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and row count of each trend feature over training rows."""
    return scaling.feature_moments(_train_rows(spark, data_dir), FEATURES)


def run_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each trend feature over training rows."""
    return scaling.feature_ranges(_train_rows(spark, data_dir), FEATURES)


def _scaled(df: DataFrame) -> DataFrame:
    return df.select("symbol", "ts", "split", "label", *FEATURES)


def run_zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend features standardised with the training rows' mean and population deviation."""
    return _scaled(scaling.zscore_scale(TR.persisted(load_trend_dataset(spark, data_dir)),
                                        FEATURES))


def run_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend features scaled to [0, 1] with the training rows' range."""
    return _scaled(scaling.minmax_scale(TR.persisted(load_trend_dataset(spark, data_dir)),
                                        FEATURES))


def run_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows with their 19 features packed, in order, into one array column."""
    df = TR.assemble_features(load_trend_dataset(spark, data_dir), FEATURES)
    return df.select("symbol", "ts", "split", "label", "features")


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.persisted(load_trend_dataset(spark, data_dir))


def run_fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row forecasts of a 30-tree, depth-10 bootstrap forest fitted on training rows."""
    ds = _dataset(spark, data_dir)
    return TR.test_predictions(TR.fit_random_forest(ds, FEATURES, FOREST), ds)


def run_fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row forecasts of squared-error boosted trees (step 0.67, depth 10)."""
    ds = _dataset(spark, data_dir)
    return TR.test_predictions(TR.fit_boosted_trees(ds, FEATURES, BOOST), ds)


def run_fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row forecasts of the 64-32-16-8-1 SELU network on standardised features."""
    ds = _dataset(spark, data_dir)
    return TR.test_predictions(TR.fit_network(ds, FEATURES, NETWORK), ds)


def run_train_joint_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row forecasts of the same network, trained with the gradients of all rows at every update."""
    ds = _dataset(spark, data_dir)
    return TR.test_predictions(fit_joint_network(ds.where("split = 'train'"), FEATURES), ds)


def run_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test MSE after every network epoch and every boosting round."""
    ds = _dataset(spark, data_dir)
    rows = [("neural_network", *h) for h in
            TR.network_history(TR.fit_network(ds, FEATURES, NETWORK))]
    rows += [("boosted_trees", *h) for h in
             TR.boosted_history(TR.fit_boosted_trees(ds, FEATURES, BOOST), ds)]
    ds.unpersist()
    return spark.createDataFrame(rows, TR.HISTORY_SCHEMA)


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance share and rank of each trend feature in the forest and the boosted trees."""
    ds = _dataset(spark, data_dir)
    models = {"random_forest": TR.fit_random_forest(ds, FEATURES, FOREST),
              "boosted_trees": TR.fit_boosted_trees(ds, FEATURES, BOOST)}
    ds.unpersist()
    return TR.importance_frame(spark, models, FEATURES)


def train_and_compare(spark: SparkSession, data_dir: str, model_dir: str,
                      features: DataFrame | None = None) -> DataFrame:
    """Fit the three models on one persisted split, save them, report holdout RMSE.

    A stored trend feature table may be given as ``features``; otherwise it is built from the trades.
    """
    if features is None:
        ds = _dataset(spark, data_dir)
    else:
        ds = TR.persisted(supervised(features, FEATURES))
    models = {
        "random_forest": TR.fit_random_forest(ds, FEATURES, FOREST),
        "boosted_trees": TR.fit_boosted_trees(ds, FEATURES, BOOST),
        "neural_network": TR.fit_network(ds, FEATURES, NETWORK),
    }
    TR.save_models(models, model_dir)
    predictions = {name: TR.test_predictions(m, ds) for name, m in models.items()}
    report = TR.compare(predictions, ds)
    rows = report.collect()
    ds.unpersist()
    return spark.createDataFrame(rows, report.schema)


def run_train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of forest, boosted trees and network against the mean-label baseline."""
    return train_and_compare(spark, data_dir, f"{new_run_dir(spark, 'models')}/models")


def train_and_compare_full(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """The three models on the full weekly feature table: the trees on the 53 features left
    after dropping the weak ones, the network on all 60. Same split rule, settings and report
    as ``train_and_compare``; the Hilbert warm-up makes the first 63 bars of a symbol
    incomplete, so the split starts later."""
    full, trees = full_feature_columns(), tree_feature_columns()
    ds = TR.persisted(supervised(load_feature_table(spark, data_dir), full))
    models = {
        "random_forest": TR.fit_random_forest(ds, trees, FOREST),
        "boosted_trees": TR.fit_boosted_trees(ds, trees, BOOST),
        "neural_network": TR.fit_network(ds, full, NETWORK),
    }
    TR.save_models(models, model_dir)
    report = TR.compare({name: TR.test_predictions(m, ds) for name, m in models.items()}, ds)
    rows = report.collect()
    ds.unpersist()
    return spark.createDataFrame(rows, report.schema)


def run_train_and_compare_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the three models trained on the full feature table (53 features for
    the trees, 60 for the network) against the mean-label baseline."""
    return train_and_compare_full(spark, data_dir, f"{new_run_dir(spark, 'full_models')}/models")


def fit_regularised_boosting(dataset: DataFrame, out_dir: str,
                             s: boosting.BoostingSettings = boosting.BoostingSettings()) -> DataFrame:
    """Boosted trees with penalised leaves on the 53 tree features, as a table of tree nodes.

    Saves the model to ``out_dir``/model, reads it back, and with the saved model writes the forecasts
    of the test rows (``out_dir``/predictions) and their error beside that of the mean training
    label (``out_dir``/error). Returns the saved table.
    """
    features = tree_feature_columns()
    boosting.fit_boosted_trees(dataset.where("split = 'train'"), features, s).save(f"{out_dir}/model")
    model = boosting.BoostedTrees.load(dataset.sparkSession, f"{out_dir}/model", features)
    predictions = model.transform(dataset.where("split = 'test'")).select("symbol", "ts", "label", "prediction")
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = dataset.sparkSession.read.parquet(f"{out_dir}/predictions")
    TR.compare({"boosted_trees": predictions}, dataset).write.mode("overwrite").parquet(f"{out_dir}/error")
    return model.nodes


def run_fit_regularised_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of 100 boosted trees with penalised leaves, fitted to the full weekly feature table."""
    out = new_run_dir(spark, "regularised_boosting")
    supervised(load_feature_table(spark, data_dir), full_feature_columns()).write.parquet(f"{out}/dataset")
    return fit_regularised_boosting(spark.read.parquet(f"{out}/dataset"), out)


def score_latest(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """Forecast next week's adjusted close from each symbol's newest complete feature row.

    One row per symbol and model: symbol, ts, target_ts (= ts + 7 days), model, prediction.
    """
    complete = features.na.drop("any", subset=FEATURES)
    newest = latest_rows(complete, k=1)
    models = TR.load_models(model_dir)
    parts = [
        TR.predict(model, newest, ["symbol", "ts"]).select(
            "symbol", "ts", (F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("target_ts"),
            F.lit(name).alias("model"), "prediction")
        for name, model in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_score_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly scoring: train and save the models, reload them, forecast each symbol's next
    week and publish the forecasts to a week-partitioned table. Training and scoring read one
    stored feature table."""
    run_dir = new_run_dir(spark, "score")
    load_feature_table(spark, data_dir, TREND_INDICATORS).write.parquet(f"{run_dir}/features")
    features = spark.read.parquet(f"{run_dir}/features")
    train_and_compare(spark, data_dir, f"{run_dir}/models", features)
    scored = score_latest(spark, features, f"{run_dir}/models")
    forecasts = scored.select(
        "symbol", "model", F.to_date("target_ts").alias("week"),
        F.current_timestamp().cast("timestamp_ntz").alias("made_at"), "prediction",
        F.lit(None).cast("bigint").alias("forecast_id"))
    publish_predictions(forecasts, f"{run_dir}/predictions")
    return scored


# Equivalent SQL (DuckDB) of the statistics, scaling and assembly jobs, built on the trend
# dataset's SQL in ``plans.features``.

FEATURE_MOMENTS_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS stddev, "
    f"count({c}) AS rows FROM train" for c in TREND_FEATURES)

FEATURE_RANGES_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min({c}) AS min, max({c}) AS max FROM train"
    for c in TREND_FEATURES)

ZSCORE_SCALE_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + """
SELECT symbol, ts, split, label, """ + ",\n       ".join(
    f"CASE WHEN (SELECT stddev_pop({c}) FROM train) = 0 THEN 0.0 ELSE ({c} - (SELECT avg({c}) "
    f"FROM train)) / (SELECT stddev_pop({c}) FROM train) END AS {c}" for c in TREND_FEATURES) + """
FROM dataset"""

MINMAX_SCALE_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + """
SELECT symbol, ts, split, label, """ + ",\n       ".join(
    f"CASE WHEN (SELECT max({c}) FROM train) = (SELECT min({c}) FROM train) THEN 0.5 "
    f"ELSE ({c} - (SELECT min({c}) FROM train)) / ((SELECT max({c}) FROM train) - "
    f"(SELECT min({c}) FROM train)) END AS {c}" for c in TREND_FEATURES) + """
FROM dataset"""

ASSEMBLE_FEATURES_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + """
SELECT symbol, ts, split, label, [""" + ", ".join(TREND_FEATURES) + """] AS features
FROM dataset"""
