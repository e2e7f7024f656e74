"""The error ledger, updated as forecasts arrive and their weeks close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlab.functions import normalize_symbol
from barlab.operators.merge import table_exists
from barlab.plans.forecasts import LEDGER_COLUMNS, error_ledger
from barlab.schemas import FORECASTS
from barlab.sources.publish import merge_publish

# Folders of the ledger, whatever the number of symbols.
PARTS = 64


def with_part(df: DataFrame) -> DataFrame:
    """Adds ``part``, the ledger folder of a row's symbol."""
    return df.withColumn("part", F.pmod(F.hash(normalize_symbol("symbol")), F.lit(PARTS)))


def start_error_ledger(spark: SparkSession, landing: str, bars_table: str, valid_path: str,
                       ledger_path: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch of logged forecasts and newly closed bars: upsert the valid forecast per
    (symbol, model, week), then recompute the parts of the ledger whose symbols were touched and
    replace them. A forecast that came before its week closed enters with the bar.

    Running RMSE depends on every earlier week of a (symbol, model), so a late re-run
    restates the later rows of that pair; parts without the batch's symbols stay as they are. Closed
    weekly bars come from the bar stream's table. The valid forecast is the latest by
    ``made_at`` whatever the arrival order, so files may arrive in any order.
    """
    logged = spark.readStream.schema(FORECASTS).parquet(landing).withColumn("logged", F.lit(True))
    closed = spark.readStream.schema("symbol string").parquet(f"{bars_table}/batch-*")
    stream = logged.unionByName(closed, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        forecasts = batch.where("logged").drop("logged")
        if not forecasts.isEmpty():
            merge_publish(forecasts, valid_path)
        if not table_exists(spark, valid_path):
            return
        touched = with_part(batch).select("part").distinct()
        valid = with_part(spark.read.parquet(valid_path)).join(touched, "part", "left_semi").drop("part")
        bars = with_part(spark.read.parquet(f"{bars_table}/batch-*")).join(touched, "part", "left_semi").drop("part")
        (with_part(error_ledger(valid, bars).select(*LEDGER_COLUMNS)).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(ledger_path))

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.parquet(ledger_path).select(*LEDGER_COLUMNS).withColumn(
        "week", F.col("week").cast("date"))
