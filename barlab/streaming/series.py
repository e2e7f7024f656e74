"""Current price and indicator series, kept up to date as vendor responses arrive.

Each micro-batch parses its own responses, once, and adds three things under its number: what came of
every response, the values of its usable lines, and its unusable lines with a reason. Nothing that an
earlier batch wrote is read or rewritten, so a new response costs the same however much is stored and
leaves other series alone. A batch that is repeated after a stop replaces its own folders.

Which response is current for a series is decided on reading, from the small log of responses. So the
order of arrival doesn't matter, and a repeated response changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlab.schemas import PAYLOADS
from barlab.sources import payloads as P

VALUE_COLUMNS = ["symbol", "series", "ts", "field", "value", "fetched_at", "stale"]

LINE_COLUMNS = [*P.RESPONSE_KEY, "line_no", "line", "reason", "ts", "field", "value"]

# As stored; declared, since a table may still be without any line.
LINES = ("symbol string, series string, fetched_at timestamp_ntz, line_no int, line string, reason string, "
         "ts timestamp_ntz, field string, value double, batch bigint, usable boolean")


def long_lines(responses: DataFrame) -> DataFrame:
    """Data lines of good responses: a row for each field of a good line, named as in the header, and
    one row with a ``reason`` for a bad line."""
    prices = P.parse_price_lines(responses).withColumn("series", F.lit(P.PRICE_SERIES))
    fields = P.PRICE_HEADER.split(",")[1:]
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).cast("double").alias("value"))
                      for field, c in zip(fields, P.PRICE_FIELDS, strict=True)])
    prices = (prices.withColumn("pair", F.explode_outer(F.when(F.col("good"), pairs)))
              .select("*", "pair.field", "pair.value"))
    return prices.select(*LINE_COLUMNS).unionByName(P.parse_indicator_lines(responses).select(*LINE_COLUMNS))


def start_landed_series(spark: SparkSession, landings: list[str], table: str,
                        checkpoint: str) -> StreamingQuery:
    """Take in the responses that have landed in any of the folders ``landings``, then stop."""
    streams = [spark.readStream.schema(PAYLOADS).parquet(landing) for landing in landings]

    def write(batch: DataFrame, batch_id: int) -> None:
        # Of several good responses for a series, only the newest can become current.
        newest = P.snapshot_keys(batch).select(*P.RESPONSE_KEY, F.lit(True).alias("newest"))
        lines = (long_lines(batch).join(newest, list(P.RESPONSE_KEY), "left")
                 .where(F.col("newest") | F.col("reason").isNotNull())
                 .withColumn("usable", F.col("reason").isNull()).drop("newest"))
        lines.write.mode("overwrite").partitionBy("usable").parquet(f"{table}/lines/batch={batch_id}")
        # The log comes last: readers see a batch only when its lines are complete.
        (P.response_flags(batch).drop("body")
         .write.mode("overwrite").parquet(f"{table}/responses/batch={batch_id}"))

    return (reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_landed_series(spark: SparkSession, table: str) -> DataFrame:
    """The values of each series' newest good response. ``stale`` marks series whose newest response of
    all was not usable. Of two lines for one time the upper counts."""
    log = spark.read.parquet(f"{table}/responses")
    current = P.newest_responses(log).where(F.col("good_fetched_at").isNotNull()).select(
        "symbol", "series", F.col("good_fetched_at").alias("fetched_at"), "stale")
    held = log.where("good").select(*P.RESPONSE_KEY, "batch").distinct().join(current, list(P.RESPONSE_KEY))
    lines = spark.read.schema(LINES).parquet(f"{table}/lines").where("usable AND field IS NOT NULL")
    return (
        lines.join(held, [*P.RESPONSE_KEY, "batch"])
        .groupBy("symbol", "series", "ts", "field")
        .agg(F.min(F.struct("line_no", "value", "fetched_at", "stale")).alias("r"))
        .select("symbol", "series", "ts", "field", "r.value", "r.fetched_at", "r.stale")
    )


def read_rejected(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Unusable responses and unusable lines, each with its reason, once however often they came."""
    responses = (spark.read.parquet(f"{table}/responses").where("NOT good")
                 .select(*P.RESPONSE_KEY, "status", "reason").distinct())
    lines = (spark.read.schema(LINES).parquet(f"{table}/lines").where("NOT usable")
             .select(*P.RESPONSE_KEY, "line_no", "line", "reason").distinct())
    return responses, lines
