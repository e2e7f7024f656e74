"""Experiments that compare ways to prepare the forest's features by the error on later weeks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.models import training as TR
from barlab.operators import labels as L
from barlab.operators.bars import weekly_bars_with_vwap
from barlab.operators.indicators import ALL_INDICATORS, INDICATOR_COLUMNS
from barlab.plans.bars import load_clean_trades
from barlab.plans.features import (
    drop_incomplete,
    feature_table,
    full_feature_columns,
    labelled,
    load_feature_table,
    supervised,
    tree_feature_columns,
)
from barlab.session import new_run_dir
from barlab.sources.tables import read_table

PERIODS = (5, 10, 20)
PRICE_SERIES = ("open", "close")


def compare_request_parameters(weekly: DataFrame, out_dir: str) -> DataFrame:
    """Holdout error of a forest for every pair of indicator period and price series.

    ``weekly`` comes from ``weekly_bars_with_vwap``. The feature tables are written to
    ``out_dir`` once; all forests then use the rows that are complete in every one of them.
    """
    spark = weekly.sparkSession
    cols = tree_feature_columns()
    names = [n for n in ALL_INDICATORS if any(c in cols for c in INDICATOR_COLUMNS[n])]
    settings = [(n, x) for n in PERIODS for x in PRICE_SERIES]
    for n, x in settings:
        complete = drop_incomplete(labelled(feature_table(weekly, names, n=n, x=x)),
                                   [*cols, "label"])
        (complete.select("symbol", "ts", *[F.col(c).cast("double").alias(c) for c in cols], "label")
         .write.mode("overwrite").parquet(f"{out_dir}/time_period={n}/series_type={x}"))
    tables = spark.read.parquet(out_dir)
    shared = (tables.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("settings"))
              .where(F.col("settings") == len(settings)))
    split = TR.persisted(L.time_split(shared).select("symbol", "ts", "split"))
    reports, baseline = [], None
    for n, x in settings:
        chosen = tables.where((F.col("time_period") == n) & (F.col("series_type") == x))
        dataset = TR.persisted(chosen.join(split, ["symbol", "ts"]))
        model = TR.fit_random_forest(dataset, cols)
        baseline = TR.baseline_error(dataset) if baseline is None else baseline
        report = TR.compare({"random_forest": TR.test_predictions(model, dataset)}, dataset, baseline).first()
        train_rows = dataset.where(F.col("split") == "train").count()
        reports.append((n, x, train_rows, report.test_rows, report.rmse, report.baseline_rmse))
        dataset.unpersist()
    split.unpersist()
    found = spark.createDataFrame(
        reports, "time_period int, series_type string, train_rows long, test_rows long, "
                 "rmse double, baseline_rmse double")
    return found.withColumn("rank", F.rank().over(Window.orderBy("rmse")).cast("int"))


def run_compare_request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which indicator period and price series forecast best: a forest's holdout RMSE for each."""
    out = new_run_dir(spark, "request_parameters")
    weekly = weekly_bars_with_vwap(load_clean_trades(spark, data_dir),
                                   read_table(spark, data_dir, "actions"))
    weekly.write.parquet(f"{out}/weekly")
    return compare_request_parameters(spark.read.parquet(f"{out}/weekly"), f"{out}/features")


def separately_scaled_predictions(model, test: DataFrame) -> DataFrame:
    """A scaled forest's forecasts of ``test`` rows that are scaled by their own range instead of
    the training rows' range."""
    unscaled = model.stages[0].transform(test)
    scaled = TR.range_scaler().fit(unscaled).transform(unscaled)
    return model.stages[-1].transform(scaled).select("symbol", "ts", "label", "prediction")


def compare_forest_inputs(dataset: DataFrame, model_dir: str) -> DataFrame:
    """Holdout error of forests with all or only the stronger features, unscaled or scaled.

    Scaled forests are saved with their assembly and scaler, and the saved ones are judged.
    """
    test = dataset.where(F.col("split") == "test")
    reports, baseline = [], TR.baseline_error(dataset)
    for cols in (full_feature_columns(), tree_feature_columns()):
        models = {
            f"none_{len(cols)}": TR.fit_random_forest(dataset, cols),
            f"scaled_{len(cols)}": TR.fit_random_forest(dataset, cols, TR.ForestSettings(scaled=True)),
        }
        TR.save_models(models, model_dir)
        plain, scaled = TR.load_models(model_dir, list(models)).values()
        predictions = {
            "none": TR.test_predictions(plain, dataset),
            "train": TR.test_predictions(scaled, dataset),
            "separate": separately_scaled_predictions(scaled, test),
        }
        reports.append(TR.compare(predictions, dataset, baseline).select(
            F.lit(len(cols)).alias("features"), F.col("model").alias("scaling"), "test_rows",
            "rmse", "baseline_rmse"))
    report = reduce(DataFrame.unionByName, reports)
    return dataset.sparkSession.createDataFrame(report.collect(), report.schema)


def run_compare_forest_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether dropping the weak features or scaling them lowers a forest's holdout RMSE."""
    table = load_feature_table(spark, data_dir)
    dataset = TR.persisted(supervised(table, full_feature_columns()))
    try:
        return compare_forest_inputs(dataset, f"{new_run_dir(spark, 'forest_inputs')}/models")
    finally:
        dataset.unpersist()
