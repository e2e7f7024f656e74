"""Data-quality reports on the trade feed and on listing coverage.

Both are plain aggregates: the feed report costs the same shuffle as trade deduplication
(keyed on symbol, ts, seq), the coverage report one aggregate of the weekly bars per symbol
joined with the listing master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions import normalize_symbol, week_start, week_start_date
from barlab.plans.bars import CLEAN_TRADES_CTE, WEEKLY_BARS_CTE, load_weekly_bars
from barlab.sources.tables import read_table
from barlab.sources.trades import LATE_AFTER, bar_trades

REASONS = ["null price", "non-positive price", "null size", "non-positive size"]


def trade_quality(trades: DataFrame) -> DataFrame:
    """Per normalised symbol: deliveries, distinct valid trades, re-deliveries, late trades,
    deliveries whose symbol was not sent clean, and unusable deliveries by reason.

    A re-delivery is any delivery of a (symbol, ts, seq) beyond its first; a trade is late
    when its earliest valid delivery came more than an hour after execution.
    """
    price, size = F.col("price"), F.col("size")
    reason = (F.when(price.isNull(), F.lit(REASONS[0]))
              .when(price <= 0, F.lit(REASONS[1]))
              .when(size.isNull(), F.lit(REASONS[2]))
              .when(size <= 0, F.lit(REASONS[3])))
    keyed = trades.select(
        normalize_symbol("symbol").alias("symbol"), "ts", "seq", "received_at",
        (F.col("symbol") != normalize_symbol("symbol")).alias("unclean"),
        reason.alias("reason"),
    ).where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("seq").isNotNull())
    per_trade = keyed.groupBy("symbol", "ts", "seq").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.when(F.col("reason").isNull(), F.col("received_at"))).alias("first_valid"),
        F.sum(F.col("unclean").cast("int")).alias("unclean"),
        *[F.sum((F.col("reason") == r).cast("int")).alias(f"r{i}") for i, r in enumerate(REASONS)],
    )
    valid = F.col("first_valid").isNotNull()
    return per_trade.groupBy("symbol").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.when(valid, F.lit(1))).alias("trades"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count(F.when(valid & (F.col("first_valid") > F.col("ts") + F.expr(LATE_AFTER)),
                       F.lit(1))).alias("late_trades"),
        F.sum("unclean").alias("unclean_symbols"),
        *[F.sum(f"r{i}").alias(r.replace(" ", "_").replace("-", "_"))
          for i, r in enumerate(REASONS)],
    )


def run_trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol quality of the trade feed: re-deliveries, late trades, rejected prints."""
    return trade_quality(read_table(spark, data_dir, "trades"))


def listing_coverage(listings: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per listed symbol: its first and last weekly bar, the weeks with a bar, the weeks it
    was listed within the feed's span (Monday weeks from listing to delisting, clipped to
    the first and last week of any bar), and the listed weeks without a bar. Bars from
    outside the listing make up for no missing week.

    The span is one aggregate (two dates) taken first; the listing master joins the
    per-symbol summary on symbol.
    """
    span = weekly.agg(F.min("ts").cast("date"), F.max("ts").cast("date")).first()
    span_start, span_end = F.lit(span[0]), F.lit(span[1])
    start = F.greatest(week_start_date("listed_on"), span_start)
    end = F.least(F.coalesce(week_start_date("delisted_on"), span_end), span_end)
    week = F.col("ts").cast("date")
    per_symbol = (
        weekly.join(listings.select("symbol", start.alias("start"), end.alias("end")), "symbol")
        .groupBy("symbol").agg(
            F.min("ts").alias("first_bar"), F.max("ts").alias("last_bar"),
            F.count(F.lit(1)).alias("weeks_with_bars"),
            F.count_if(week.between(F.col("start"), F.col("end"))).alias("weeks_covered")))
    listed_weeks = F.greatest(F.floor(F.datediff(end, start) / 7) + 1, F.lit(0))
    return (
        listings.select("symbol", "listed_on", "delisted_on")
        .join(per_symbol, "symbol", "left")
        .select("symbol", "listed_on", "delisted_on", "first_bar", "last_bar",
                F.coalesce("weeks_with_bars", F.lit(0)).alias("weeks_with_bars"),
                listed_weeks.cast("bigint").alias("listed_weeks"),
                (listed_weeks.cast("bigint") - F.coalesce("weeks_covered", F.lit(0)))
                .alias("missing_weeks"))
    )


def run_listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed symbol, how many of its listed weeks have a weekly bar."""
    return listing_coverage(read_table(spark, data_dir, "listings"),
                            load_weekly_bars(spark, data_dir))


# Equivalent SQL (DuckDB) of the two reports.

TRADE_QUALITY_REPORT_SQL = """
WITH keyed AS (
    SELECT upper(trim(symbol)) AS symbol, ts, seq, received_at,
           symbol <> upper(trim(symbol)) AS unclean,
           CASE WHEN price IS NULL THEN 'null price' WHEN price <= 0 THEN 'non-positive price'
                WHEN size IS NULL THEN 'null size' WHEN size <= 0 THEN 'non-positive size'
           END AS reason
    FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL AND seq IS NOT NULL
),
per_trade AS (
    SELECT symbol, ts, seq, count(*) AS deliveries,
           min(CASE WHEN reason IS NULL THEN received_at END) AS first_valid,
           sum(CAST(unclean AS INTEGER)) AS unclean,
           sum(CAST(reason = 'null price' AS INTEGER)) AS r0,
           sum(CAST(reason = 'non-positive price' AS INTEGER)) AS r1,
           sum(CAST(reason = 'null size' AS INTEGER)) AS r2,
           sum(CAST(reason = 'non-positive size' AS INTEGER)) AS r3
    FROM keyed GROUP BY symbol, ts, seq
)
SELECT symbol, sum(deliveries) AS deliveries, count(first_valid) AS trades,
       sum(deliveries - 1) AS redeliveries,
       count(CASE WHEN first_valid > ts + INTERVAL 1 HOUR THEN 1 END) AS late_trades,
       sum(unclean) AS unclean_symbols, sum(r0) AS null_price, sum(r1) AS non_positive_price,
       sum(r2) AS null_size, sum(r3) AS non_positive_size
FROM per_trade GROUP BY symbol"""

LISTING_COVERAGE_SQL = "WITH" + WEEKLY_BARS_CTE + """,
span AS (SELECT CAST(min(ts) AS DATE) AS span_start, CAST(max(ts) AS DATE) AS span_end
         FROM weekly),
per_symbol AS (SELECT symbol, min(ts) AS first_bar, max(ts) AS last_bar,
                      count(*) AS weeks_with_bars FROM weekly GROUP BY symbol),
inside AS (SELECT l.symbol, count(*) AS weeks_covered FROM listings l JOIN weekly w USING (symbol)
           WHERE w.ts >= date_trunc('week', l.listed_on)
             AND (l.delisted_on IS NULL OR w.ts <= date_trunc('week', l.delisted_on))
           GROUP BY l.symbol),
covered AS (
    SELECT l.symbol, l.listed_on, l.delisted_on, p.first_bar, p.last_bar,
           coalesce(p.weeks_with_bars, 0) AS weeks_with_bars,
           CAST(greatest(floor(datediff('day',
               greatest(CAST(date_trunc('week', l.listed_on) AS DATE), s.span_start),
               least(coalesce(CAST(date_trunc('week', l.delisted_on) AS DATE), s.span_end),
                     s.span_end)) / 7) + 1, 0) AS BIGINT) AS listed_weeks
    FROM listings l CROSS JOIN span s LEFT JOIN per_symbol p ON p.symbol = l.symbol
)
SELECT c.*, listed_weeks - coalesce(weeks_covered, 0) AS missing_weeks
FROM covered c LEFT JOIN inside USING (symbol)"""


def restated_weekly_bars(trades: DataFrame) -> DataFrame:
    """Weekly bars that trades received late changed, beside the bar known on the week's Saturday, 00:00.

    A trade is late if its first valid delivery came at that time or after. Known values are NULL if no
    trade of the week was known. Both bars come from one pass over the trades.
    """
    clean = bar_trades(trades).withColumn("week", week_start("ts"))
    known = F.col("received_at") < F.col("week") + F.expr("INTERVAL 5 DAYS")
    traded = F.struct("ts", "seq", "price")

    def bar(prefix: str, kept: Column) -> list[Column]:
        return [F.min(F.when(kept, traded))["price"].alias(f"{prefix}open"), F.max(F.when(kept, F.col("price"))).alias(f"{prefix}high"),
                F.min(F.when(kept, F.col("price"))).alias(f"{prefix}low"), F.max(F.when(kept, traded))["price"].alias(f"{prefix}close"),
                F.sum(F.when(kept, F.col("size"))).alias(f"{prefix}volume")]

    found = clean.groupBy("symbol", F.col("week").alias("ts")).agg(
        F.count_if(~known).alias("late_trades"), *bar("", F.lit(True)), *bar("known_", known))
    return found.where(F.col("late_trades") > 0)


def run_restated_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars that changed after the weekend's scoring had used them, and how."""
    return restated_weekly_bars(read_table(spark, data_dir, "trades"))


RESTATED_WEEKLY_BARS_SQL = "WITH" + CLEAN_TRADES_CTE + """,
dated AS (
    SELECT *, CAST(date_trunc('week', ts) AS TIMESTAMP) AS week,
           received_at < date_trunc('week', ts) + INTERVAL 5 DAY AS known
    FROM clean
)
SELECT symbol, week AS ts, count(*) FILTER (NOT known) AS late_trades,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume,
       first(price ORDER BY ts, seq) FILTER (known) AS known_open, max(price) FILTER (known) AS known_high,
       min(price) FILTER (known) AS known_low, last(price ORDER BY ts, seq) FILTER (known) AS known_close,
       CAST(sum(size) FILTER (known) AS BIGINT) AS known_volume
FROM dated GROUP BY symbol, week HAVING count(*) FILTER (NOT known) > 0"""
