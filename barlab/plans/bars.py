"""Jobs from the trade feed to weekly and intraday bars, labels and the moving-average baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators import bars as B
from barlab.operators import labels as L
from barlab.operators import metrics
from barlab.operators.indicators import window as wi
from barlab.schemas import BAR_COLUMNS
from barlab.session import new_run_dir
from barlab.sources.tables import read_table
from barlab.sources.trades import CLEAN_COLUMNS, bar_trades, write_clean_trades

ADJUSTED_COLUMNS = BAR_COLUMNS + ["adjusted_close"]
INTRADAY_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "trades"]


def load_clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades once each, with the fields bars need."""
    return bar_trades(read_table(spark, data_dir, "trades"))


def load_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weekly_bars(load_clean_trades(spark, data_dir), read_table(spark, data_dir, "actions"))


def load_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.adjusted_close(load_weekly_bars(spark, data_dir))


def load_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.intraday_bars(load_clean_trades(spark, data_dir))


def run_clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, write the clean table (partitioned by week) and the quarantine."""
    out = new_run_dir(spark, "clean_trades")
    write_clean_trades(read_table(spark, data_dir, "trades"), f"{out}/trades", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/trades").select(*CLEAN_COLUMNS)


def run_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLCV per symbol and Monday-start week with that week's dividends and splits."""
    return load_weekly_bars(spark, data_dir).select(*BAR_COLUMNS)


def run_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLCV and trade count per symbol and 15-minute interval."""
    return load_intraday_bars(spark, data_dir).select(*INTRADAY_COLUMNS)


def run_adjusted_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars with the close back-adjusted for every later dividend and split."""
    return load_adjusted_bars(spark, data_dir).select(*ADJUSTED_COLUMNS)


def run_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running VWAP over each day's 15-minute bars (indicator VWAP)."""
    return B.daily_vwap(load_intraday_bars(spark, data_dir))


def run_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest adjusted weekly bar per symbol, the row weekly scoring starts from."""
    return B.latest_rows(load_adjusted_bars(spark, data_dir), k=1).select(*ADJUSTED_COLUMNS)


def run_shift_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly bar labelled with the next bar's adjusted close."""
    return (L.shift_label(load_adjusted_bars(spark, data_dir), horizon=1)
            .select("symbol", "ts", "adjusted_close", "label"))


def run_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled weekly rows split 80/20 in time per symbol."""
    labelled = L.shift_label(load_adjusted_bars(spark, data_dir), horizon=1)
    return (L.time_split(labelled, 0.8)
            .select("symbol", "ts", "adjusted_close", "label", "split"))


def sma_forecast_error(adjusted: DataFrame, n: int = 10, ratio: float = 0.8) -> DataFrame:
    """How wrong the n-week moving average of the open is as a forecast of next week's
    adjusted close, per symbol, over its test weeks.

    The moving average and the label come from the same window pass over the bars, so no
    join is needed; rows without a moving average are dropped before the split.
    """
    rows = (
        L.with_label(wi.sma(adjusted, n=n, x="open", name="forecast"), horizon=1)
        .where(F.col("label").isNotNull() & F.col("forecast").isNotNull())
    )
    test = L.time_split(rows, ratio).where(F.col("split") == "test")
    return (
        metrics.regression_error(test, by=["symbol"], label="label", prediction="forecast",
                                 count_name="test_rows")
        .select("symbol", "test_rows", "rmse", "mae")
    )


def run_sma_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week RMSE and MAE of the 10-week moving average as next week's forecast."""
    return sma_forecast_error(load_adjusted_bars(spark, data_dir))


# Equivalent SQL (DuckDB) of the jobs above, over tables registered under their own names.
# The CTEs build on each other; each *_SQL constant is a complete query.

CLEAN_TRADES_CTE = """
clean AS (
    SELECT symbol, ts, seq, price, size, venue, cond, received_at,
           received_at > ts + INTERVAL 1 HOUR AS late
    FROM (
        SELECT upper(trim(symbol)) AS symbol, ts, seq, price, size, venue, cond, received_at,
               row_number() OVER (
                   PARTITION BY upper(trim(symbol)), ts, seq
                   ORDER BY received_at, price, size, venue NULLS FIRST, cond NULLS FIRST) AS rn
        FROM trades
        WHERE price > 0 AND size > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
          AND seq IS NOT NULL
    ) WHERE rn = 1
)"""

WEEKLY_PART = """,
counted AS (
    SELECT symbol, kind, ex_date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, kind, ex_date
                                     ORDER BY announced_at DESC, action_id DESC) AS rn
        FROM actions) WHERE rn = 1
),
week_actions AS (
    SELECT symbol, CAST(date_trunc('week', ex_date) AS TIMESTAMP) AS ts,
           sum(CASE WHEN kind = 'dividend' THEN value END) AS dividend,
           product(CASE WHEN kind = 'split' THEN value END) AS split_ratio
    FROM counted GROUP BY 1, 2
),
week_trades AS (
    SELECT *, CAST(date_trunc('week', ts) AS TIMESTAMP) AS wk FROM clean
),
week_ohlcv AS (
    SELECT symbol, wk, first(price ORDER BY ts, seq) AS open, max(price) AS high,
           min(price) AS low, first(price ORDER BY ts DESC, seq DESC) AS close,
           CAST(sum(size) AS BIGINT) AS volume
    FROM week_trades GROUP BY symbol, wk
),
weekly AS (
    SELECT w.symbol, w.wk AS ts, w.open, w.high, w.low, w.close, w.volume,
           coalesce(a.dividend, 0.0) AS dividend, coalesce(a.split_ratio, 1.0) AS split_ratio
    FROM week_ohlcv w LEFT JOIN week_actions a ON a.symbol = w.symbol AND a.ts = w.wk
)"""

WEEKLY_BARS_CTE = CLEAN_TRADES_CTE + WEEKLY_PART

ADJUSTED_PART = """,
factored AS (
    SELECT *, (CASE WHEN lag(close) OVER w IS NULL THEN 1.0
                    ELSE 1.0 - CASE WHEN lag(close) OVER w = 0 THEN 0.0
                                    ELSE dividend / lag(close) OVER w END
               END) / split_ratio AS factor
    FROM weekly WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
adjusted AS (
    SELECT symbol, ts, open, high, low, close, volume, dividend, split_ratio,
           close * coalesce(product(factor) OVER (
               PARTITION BY symbol ORDER BY ts
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS adjusted_close
    FROM factored
)"""

ADJUSTED_BARS_CTE = WEEKLY_BARS_CTE + ADJUSTED_PART

INTRADAY_PART = """,
quarter_trades AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS qt FROM clean
),
intraday AS (
    SELECT symbol, qt AS ts, first(price ORDER BY ts, seq) AS open, max(price) AS high,
           min(price) AS low, first(price ORDER BY ts DESC, seq DESC) AS close,
           CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
    FROM quarter_trades GROUP BY symbol, qt
)"""

INTRADAY_BARS_CTE = CLEAN_TRADES_CTE + INTRADAY_PART

DAILY_VWAP_PART = """,
daily_vwap AS (
    SELECT symbol, ts, CASE WHEN v = 0 THEN 0.0 ELSE pv / v END AS vwap
    FROM (
        SELECT symbol, ts,
               sum((high + low + close) / 3.0 * volume) OVER w AS pv,
               sum(volume) OVER w AS v
        FROM intraday
        WINDOW w AS (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
)"""

CLEAN_TRADES_SQL = "WITH" + CLEAN_TRADES_CTE + "\nSELECT * FROM clean"

WEEKLY_BARS_SQL = "WITH" + WEEKLY_BARS_CTE + "\nSELECT * FROM weekly"

ADJUSTED_WEEKLY_BARS_SQL = "WITH" + ADJUSTED_BARS_CTE + "\nSELECT * FROM adjusted"

INTRADAY_BARS_SQL = "WITH" + INTRADAY_BARS_CTE + "\nSELECT * FROM intraday"

DAILY_VWAP_SQL = "WITH" + INTRADAY_BARS_CTE + DAILY_VWAP_PART + "\nSELECT * FROM daily_vwap"

LATEST_ROWS_SQL = "WITH" + ADJUSTED_BARS_CTE + """
SELECT * FROM adjusted
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

SHIFT_LABEL_SQL = "WITH" + ADJUSTED_BARS_CTE + """
SELECT symbol, ts, adjusted_close, label FROM (
    SELECT symbol, ts, adjusted_close,
           lead(adjusted_close) OVER (PARTITION BY symbol ORDER BY ts) AS label
    FROM adjusted
) WHERE label IS NOT NULL"""

TIME_SPLIT_SQL = "WITH" + ADJUSTED_BARS_CTE + """,
labelled AS (
    SELECT symbol, ts, adjusted_close, label FROM (
        SELECT symbol, ts, adjusted_close,
               lead(adjusted_close) OVER (PARTITION BY symbol ORDER BY ts) AS label
        FROM adjusted
    ) WHERE label IS NOT NULL
)
SELECT symbol, ts, adjusted_close, label,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts)
                 <= floor(0.8 * count(*) OVER (PARTITION BY symbol))
            THEN 'train' ELSE 'test' END AS split
FROM labelled"""

SMA_FORECAST_ERROR_SQL = "WITH" + ADJUSTED_BARS_CTE + """,
pairs AS (
    SELECT symbol, ts,
           CASE WHEN row_number() OVER w >= 10 THEN avg(open) OVER (
               PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END
               AS forecast,
           lead(adjusted_close) OVER w AS label
    FROM adjusted WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM pairs WHERE forecast IS NOT NULL AND label IS NOT NULL
)
SELECT symbol, count(*) AS test_rows, sqrt(avg((label - forecast) * (label - forecast))) AS rmse,
       avg(abs(label - forecast)) AS mae
FROM kept WHERE rn > floor(0.8 * n) GROUP BY symbol"""
