"""Forecast publication, the error ledger and accuracy reports of logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.operators.metrics import regression_error
from barlab.plans.bars import (
    ADJUSTED_BARS_CTE,
    WEEKLY_BARS_CTE,
    load_adjusted_bars,
    load_weekly_bars,
)
from barlab.session import new_run_dir
from barlab.sources.publish import PREDICTION_COLUMNS, publish_predictions, valid_forecasts
from barlab.sources.tables import read_table

LEDGER_COLUMNS = ["symbol", "model", "week", "prediction", "actual", "error", "running_rmse"]


def run_publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid logged forecasts to a week-partitioned table (twice, to show the
    re-run leaves it unchanged) and return the table."""
    path = f"{new_run_dir(spark, 'predictions')}/predictions"
    forecasts = read_table(spark, data_dir, "forecasts")
    publish_predictions(forecasts, path)
    publish_predictions(forecasts, path)
    return spark.read.parquet(path).select(*PREDICTION_COLUMNS)


def error_ledger(predictions: DataFrame, weekly_bars: DataFrame) -> DataFrame:
    """Pair each forecast with the close of its week's bar and keep a running RMSE.

    ``actual`` is the close of the symbol's bar starting on the forecast week's Monday;
    forecasts without such a bar are dropped. ``running_rmse`` covers this and earlier weeks
    of the same (symbol, model) with a non-null error, NULL while there are none.
    """
    bars = weekly_bars.select("symbol", F.col("ts").cast("date").alias("week"),
                              F.col("close").alias("actual"))
    err = F.col("prediction") - F.col("actual")
    upto = (Window.partitionBy("symbol", "model").orderBy("week")
            .rowsBetween(Window.unboundedPreceding, 0))
    sq = F.col("error") * F.col("error")
    return (
        predictions.join(bars, ["symbol", "week"], "inner")
        .withColumn("error", err)
        .withColumn("running_rmse",
                    F.sqrt(F.try_divide(F.sum(sq).over(upto), F.count("error").over(upto))))
        .select(*LEDGER_COLUMNS)
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_ledger(valid_forecasts(read_table(spark, data_dir, "forecasts")),
                        load_weekly_bars(spark, data_dir))


def run_error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid forecast with the close that followed and the running RMSE."""
    return load_ledger(spark, data_dir)


def forecast_accuracy(ledger: DataFrame) -> DataFrame:
    """Per model: rows, MSE, RMSE and MAE of logged forecasts with a known error."""
    scored = ledger.where(F.col("error").isNotNull())
    return (regression_error(scored, by=["model"], label="actual", prediction="prediction")
            .select("model", "n", "mse", "rmse", "mae"))


def forecast_accuracy_by_symbol(ledger: DataFrame) -> DataFrame:
    """Per symbol and model: rows and RMSE, and which model did best for the symbol
    (lowest RMSE; ties to the alphabetically first model)."""
    scored = ledger.where(F.col("error").isNotNull())
    per = regression_error(scored, by=["symbol", "model"], label="actual",
                           prediction="prediction")
    best = Window.partitionBy("symbol").orderBy("rmse", "model")
    return per.select("symbol", "model", "n", "rmse",
                      (F.row_number().over(best) == 1).alias("best"))


def run_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, MSE, RMSE and MAE of the logged forecasts against the closes."""
    return forecast_accuracy(load_ledger(spark, data_dir))


def run_forecast_accuracy_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and model: rows and RMSE of the logged forecasts, and the best model."""
    return forecast_accuracy_by_symbol(load_ledger(spark, data_dir))


def trade_on_forecasts(forecasts: DataFrame, adjusted_bars: DataFrame) -> DataFrame:
    """Return of holding a stock only in weeks forecast to rise, and of holding it throughout.

    Of a week's forecasts, the latest made before the week began counts. The stock is held if it
    is above the previous close, restated for a split in the week; without a prediction it isn't.
    Weeks without a bar, or without a positive adjusted close before, are left out. No costs.
    """
    early = forecasts.where(F.col("made_at") < F.col("week").cast("timestamp_ntz"))
    in_order = Window.partitionBy("symbol").orderBy("ts")
    weeks = adjusted_bars.select(
        "symbol", F.col("ts").cast("date").alias("week"), "adjusted_close", "split_ratio",
        F.lag("close").over(in_order).alias("close_before"),
        F.lag("adjusted_close").over(in_order).alias("adjusted_before"),
    ).where(F.col("adjusted_before") > 0)
    held = F.coalesce(F.col("prediction") > F.col("close_before") / F.col("split_ratio"), F.lit(False))
    growth = F.col("adjusted_close") / F.col("adjusted_before")
    return (
        valid_forecasts(early).join(weeks, ["symbol", "week"])
        .withColumn("held", held).withColumn("growth", growth)
        .groupBy("symbol", "model")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            F.count_if("held").alias("weeks_held"),
            (F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))), F.lit(1.0)) - 1.0)
            .alias("strategy_return"),
            (F.product("growth") - 1.0).alias("hold_return"),
        )
    )


def run_trade_on_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether trading on the logged forecasts would have paid, per symbol and model."""
    return trade_on_forecasts(read_table(spark, data_dir, "forecasts"),
                              load_adjusted_bars(spark, data_dir))


# Equivalent SQL (DuckDB) of the jobs above, over tables registered under their own names.

VALID_FORECASTS_CTE = """
valid AS (
    SELECT symbol, model, week, made_at, prediction, forecast_id FROM (
        SELECT upper(trim(symbol)) AS symbol, lower(trim(model)) AS model, week, made_at,
               prediction, forecast_id,
               row_number() OVER (PARTITION BY upper(trim(symbol)), lower(trim(model)), week
                                  ORDER BY made_at DESC, forecast_id DESC) AS rn
        FROM forecasts
    ) WHERE rn = 1
)"""

PUBLISHED_PREDICTIONS_SQL = "WITH" + VALID_FORECASTS_CTE + "\nSELECT * FROM valid"

LEDGER_CTE = WEEKLY_BARS_CTE + "," + VALID_FORECASTS_CTE + """,
paired AS (
    SELECT v.symbol, v.model, v.week, v.prediction, b.close AS actual,
           v.prediction - b.close AS error
    FROM valid v JOIN weekly b ON b.symbol = v.symbol AND CAST(b.ts AS DATE) = v.week
),
ledger AS (
    SELECT *, sqrt(sum(error * error) OVER w / count(error) OVER w) AS running_rmse
    FROM paired
    WINDOW w AS (PARTITION BY symbol, model ORDER BY week
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

ERROR_LEDGER_SQL = "WITH" + LEDGER_CTE + "\nSELECT * FROM ledger"

FORECAST_ACCURACY_SQL = "WITH" + LEDGER_CTE + """
SELECT model, count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae
FROM ledger WHERE error IS NOT NULL GROUP BY model"""

FORECAST_ACCURACY_BY_SYMBOL_SQL = "WITH" + LEDGER_CTE + """,
per AS (
    SELECT symbol, model, count(*) AS n, sqrt(avg(error * error)) AS rmse
    FROM ledger WHERE error IS NOT NULL GROUP BY symbol, model
)
SELECT symbol, model, n, rmse,
       row_number() OVER (PARTITION BY symbol ORDER BY rmse, model) = 1 AS best
FROM per"""

TRADE_ON_FORECASTS_SQL = "WITH" + ADJUSTED_BARS_CTE + """,
early AS (
    SELECT upper(trim(symbol)) AS symbol, lower(trim(model)) AS model, week, prediction,
           row_number() OVER (PARTITION BY upper(trim(symbol)), lower(trim(model)), week
                              ORDER BY made_at DESC, forecast_id DESC) AS rn
    FROM forecasts WHERE made_at < CAST(week AS TIMESTAMP)
),
weeks AS (
    SELECT symbol, CAST(ts AS DATE) AS week, split_ratio, adjusted_close,
           lag(close) OVER w AS close_before, lag(adjusted_close) OVER w AS adjusted_before
    FROM adjusted WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
traded AS (
    SELECT e.symbol, e.model, w.adjusted_close / w.adjusted_before AS growth,
           coalesce(e.prediction > w.close_before / w.split_ratio, false) AS held
    FROM early e JOIN weeks w USING (symbol, week)
    WHERE e.rn = 1 AND w.adjusted_before > 0
)
SELECT symbol, model, count(*) AS weeks, count(*) FILTER (held) AS weeks_held,
       coalesce(product(growth) FILTER (held), 1) - 1 AS strategy_return,
       product(growth) - 1 AS hold_return
FROM traded GROUP BY symbol, model"""
