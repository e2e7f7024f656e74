"""Closed weekly and 15-minute bars from a streaming trade feed.

Event time is the trade's ``ts``; the watermark trails the greatest ``ts`` of every delivered
print (usable or not) by the allowed lateness. A bar is written once, when the watermark
passes the end of its period. Prints of periods that are still open are kept in files beside the
bars until then, so a micro-batch may hold years of the feed: it is deduplicated and summed up
by shuffles that spill, and nothing of it stays in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlab.functions import week_start_date
from barlab.operators import bars as B
from barlab.operators.merge import table_exists
from barlab.schemas import TRADES
from barlab.sources.trades import bar_trades

WEEK = "7 days"
QUARTER_HOUR = "15 minutes"

PRINT_COLUMNS = ["symbol", "ts", "seq", "received_at", "price", "size"]


def read_trade_stream(spark: SparkSession, landing: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The landed trade files as a stream, with the declared schema, oldest files first.

    By default a micro-batch takes every file landed since the last one; the watermark only
    advances between micro-batches, so late prints inside one batch are never dropped.
    """
    reader = spark.readStream.schema(TRADES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _wall_clock(moment: str) -> Column:
    return F.lit(moment).cast("timestamp_ntz")


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch-{batch_id:09d}"


def _open_prints(spark: SparkSession, path: str, batch_id: int, watermark: Column, length: str) -> DataFrame:
    """Prints kept by earlier micro-batches whose period may have been open at ``watermark``."""
    schema = T.StructType([TRADES[c] for c in PRINT_COLUMNS]).add("batch", T.IntegerType()).add("week", T.DateType())
    begin = watermark - F.expr(f"INTERVAL {length}")
    return (spark.read.schema(schema).parquet(path)
            .where((F.col("batch") < batch_id) & (F.col("week") >= week_start_date(begin)) & (F.col("ts") > begin))
            .select(*PRINT_COLUMNS))


def _start(spark: SparkSession, landing: str, table: str, checkpoint: str, lateness: str, length: str,
           make_bars: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Stream the bars that ``make_bars`` builds from clean trades into ``table``, each once it is closed.

    What a micro-batch reads and writes follows from its number, so one that is repeated after a
    failure replaces its own files and nothing is lost or written twice.
    """
    late, period = F.expr(f"INTERVAL {lateness}"), F.expr(f"INTERVAL {length}")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = datetime.min.isoformat()
        if batch_id:
            before = spark.read.text(f"{table}/newest/{batch_id - 1}").first()[0]
        found = batch.agg(F.max("ts")).first()[0]
        newest = max(before, (found or datetime.min).isoformat(timespec="microseconds"))
        closed, closes = _wall_clock(before) - late, _wall_clock(newest) - late
        prints = batch
        if table_exists(spark, f"{table}/open"):
            prints = batch.unionByName(_open_prints(spark, f"{table}/open", batch_id, closed, length))
        end = F.col("ts") + period
        make_bars(bar_trades(prints)).where((end > closed) & (end <= closes)).write.mode("overwrite").parquet(
            batch_folder(table, batch_id))
        (batch.where(end > closes).withColumn("week", week_start_date("ts"))
         .write.mode("overwrite").partitionBy("week").parquet(f"{table}/open/batch={batch_id}"))
        spark.createDataFrame([(newest,)], "newest string").write.mode("overwrite").text(f"{table}/newest/{batch_id}")

    return (read_trade_stream(spark, landing).select(*PRINT_COLUMNS).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_weekly_bars(spark: SparkSession, landing: str, actions: DataFrame, table: str,
                      checkpoint: str, lateness: str = "14 days") -> StreamingQuery:
    """Stream closed weekly bars, with dividends and splits from ``actions`` (a table), into
    ``table``; processes what has landed and stops."""
    return _start(spark, landing, table, checkpoint, lateness, WEEK, lambda trades: B.weekly_bars(trades, actions))


def start_intraday_bars(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        lateness: str = "14 days") -> StreamingQuery:
    """Stream closed 15-minute bars into ``table``; processes what has landed and stops."""
    return _start(spark, landing, table, checkpoint, lateness, QUARTER_HOUR, B.intraday_bars)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All batches written to a streamed table so far."""
    return spark.read.parquet(f"{table}/batch-*")
