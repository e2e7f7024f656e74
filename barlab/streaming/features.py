"""Incremental features from a stream of closed weekly bars.

``applyInPandasWithState`` keeps for each symbol its last few bars and the running values of
its indicators (see ``running.py``), and emits one feature row for every new closed bar. Neither
the state nor the work for a bar grows with the history. Bars at or before the last one seen are
rejected, so a replayed file never duplicates a row. VWAP comes from the closed 15-minute
bars table and is attached per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from barlab.functions import week_start
from barlab.operators import bars as B
from barlab.operators.indicators import TREND_INDICATORS, indicator_columns
from barlab.schemas import BARS
from barlab.session import ship_package
from barlab.streaming.bars import batch_folder
from barlab.streaming.running import RunningIndicators

BAR_FIELDS = ["open", "high", "low", "close", "volume", "dividend"]

STATE_SCHEMA = "last timestamp_ntz, bars array<double>, running array<double>"


def feature_schema(names: Sequence[str] = TREND_INDICATORS) -> T.StructType:
    """Columns of the streamed feature table: those of the batch table but ``adjusted_close``,
    which later dividends restate."""
    fields = [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
    fields += [T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in BAR_FIELDS]
    return T.StructType(fields + [T.StructField(c, T.DoubleType()) for c in indicator_columns(names)])


FEATURE_TABLE_SCHEMA = feature_schema()
FEATURE_COLUMNS = FEATURE_TABLE_SCHEMA.names


def extend(names: Sequence[str]) -> Callable:
    """The stateful step of one symbol: a row of the named indicators for each new bar."""

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, bars, running = state.get if state.exists else (None, [], [])
        indicators = RunningIndicators(names, bars, running)
        new = pd.concat(list(batches), ignore_index=True).sort_values("ts").drop_duplicates("ts")
        if last is not None:
            new = new[new["ts"] > last]
        if new.empty:
            return
        values = [indicators.add(bar) for bar in new[BAR_FIELDS[:5]].to_numpy(dtype="float64")]
        found = pd.DataFrame(values, columns=indicator_columns(names), index=new.index)
        state.update((new["ts"].iloc[-1].to_pydatetime(), indicators.bars, indicators.running))
        yield pd.concat([new[["symbol", "ts", *BAR_FIELDS]], found], axis=1)

    return step


def read_bar_stream(spark: SparkSession, bars_table: str) -> DataFrame:
    return spark.readStream.schema(BARS).parquet(f"{bars_table}/batch-*")


def attach_vwap(features: DataFrame, intraday: DataFrame) -> DataFrame:
    """VWAP of each symbol's last closed 15-minute bar of the week, for the batch's weeks."""
    weeks = features.select("symbol", F.col("ts").alias("_wk")).distinct()
    needed = (intraday.withColumn("_wk", week_start("ts"))
              .join(weeks, ["symbol", "_wk"], "left_semi")
              .drop("_wk"))
    return B.weekly_vwap(needed, features)


def start_features(spark: SparkSession, bars_table: str, intraday_table: str, table: str,
                   checkpoint: str, names: Sequence[str] = TREND_INDICATORS) -> StreamingQuery:
    """Extend the feature table by one row per new closed weekly bar; stops when caught up.

    ``names`` are VWAP and any indicators in ``running.STEPS``; a checkpoint keeps to its names.
    """
    ship_package(spark)
    names = [name.upper() for name in names]
    stepwise = [name for name in names if name != "VWAP"]
    RunningIndicators(stepwise)  # refuses unknown names before the stream starts
    rows = (read_bar_stream(spark, bars_table)
            .select("symbol", "ts", *BAR_FIELDS)
            .groupBy("symbol")
            .applyInPandasWithState(extend(stepwise), feature_schema(stepwise), STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        if "VWAP" in names:
            batch = attach_vwap(batch, spark.read.parquet(f"{intraday_table}/batch-*"))
        batch = batch.select(*feature_schema(names).names)
        batch.write.mode("overwrite").parquet(batch_folder(table, batch_id))

    return (rows.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
