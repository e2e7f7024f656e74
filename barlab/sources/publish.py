"""The week-partitioned forecast table analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions import normalize_symbol
from barlab.operators.merge import table_exists
from barlab.session import work_root

PREDICTION_COLUMNS = ["symbol", "model", "week", "made_at", "prediction", "forecast_id"]


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (symbol, model, week): the latest logged, even with a NULL prediction.

    ``model`` is trimmed and lower-cased so case and stray spaces do not split a model; ties
    on ``made_at`` go to the larger ``forecast_id``. A hash aggregate on a high-cardinality
    key, combined map-side.
    """
    latest = F.max(F.struct("made_at", "forecast_id", "prediction"))
    return (
        forecasts.select(
            normalize_symbol("symbol").alias("symbol"),
            F.lower(F.trim("model")).alias("model"),
            "week", "made_at", "forecast_id", "prediction")
        .groupBy("symbol", "model", "week")
        .agg(latest.alias("f"))
        .select("symbol", "model", "week", F.col("f.made_at").alias("made_at"),
                F.col("f.prediction").alias("prediction"),
                F.col("f.forecast_id").alias("forecast_id"))
    )


def publish_predictions(forecasts: DataFrame, path: str) -> None:
    """Write the valid forecasts partitioned by week, replacing only the weeks present.

    Dynamic partition overwrite makes a re-run idempotent: publishing the same input twice
    leaves the same table, and other weeks are untouched.
    """
    (valid_forecasts(forecasts)
     .hint("rebalance", "week")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("week")
     .parquet(path))


def merge_publish(forecasts: DataFrame, path: str) -> None:
    """Merge forecasts into the published table: for each week present, the valid forecast
    per (symbol, model) over the stored and the new rows; other weeks are untouched.

    The merged weeks are checkpointed before their partitions are replaced, so the write
    never reads the files it overwrites.
    """
    spark = forecasts.sparkSession
    work_root(spark)
    rows = forecasts.select(*PREDICTION_COLUMNS)
    if table_exists(spark, path):
        weeks = rows.select("week").distinct()
        stored = (spark.read.parquet(path).select(*PREDICTION_COLUMNS)
                  .join(weeks, "week", "left_semi"))
        rows = stored.unionByName(rows).checkpoint(eager=True)
    publish_predictions(rows, path)
