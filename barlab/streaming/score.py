"""Streaming scores: every new complete feature row through the saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlab.sources.publish import merge_publish


def score_batch(rows: DataFrame, models: dict[str, PipelineModel],
                features: Sequence[str]) -> DataFrame:
    """Forecast rows (symbol, model, week, made_at, prediction, forecast_id) for complete
    feature rows: the week is the one after the bar's."""
    complete = rows.na.drop("any", subset=list(features))
    parts = []
    for name, model in models.items():
        parts.append(model.transform(complete).select(
            "symbol", F.lit(name).alias("model"),
            F.to_date(F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("week"),
            F.current_timestamp().cast("timestamp_ntz").alias("made_at"),
            "prediction", F.lit(None).cast("bigint").alias("forecast_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_scoring(spark: SparkSession, features_table: str, schema, models: dict[str, PipelineModel],
                  features: Sequence[str], predictions: str, checkpoint: str) -> StreamingQuery:
    """Score each micro-batch of new feature rows with every model and publish the forecasts
    (week-partitioned, replacing the batch's weeks, so a replayed batch changes nothing)."""
    stream = spark.readStream.schema(schema).parquet(f"{features_table}/batch-*")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_publish(score_batch(batch, models, features), predictions)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
