"""Wide weekly feature tables and the supervised datasets built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators import bars as B
from barlab.operators import labels as L
from barlab.operators.align import align_asof
from barlab.operators.indicators import (
    ALL_INDICATORS,
    INDICATOR_COLUMNS,
    TREND_INDICATORS,
    add_indicators,
    indicator_columns,
)
from barlab.operators.indicators.blocks import add_indicators_in_blocks
from barlab.operators.projections import WEAK_TREE_FEATURES, drop_weak_features
from barlab.plans.bars import (
    ADJUSTED_PART,
    CLEAN_TRADES_CTE,
    DAILY_VWAP_PART,
    INTRADAY_PART,
    WEEKLY_PART,
    load_clean_trades,
)
from barlab.plans.indicators import AROON_CTE, MACD_CTE, ema_cte
from barlab.session import new_run_dir
from barlab.sources.tables import read_table
from barlab.sources.trades import write_clean_trades

BAR_FEATURES = ["open", "high", "low", "close", "volume", "dividend"]

INTRADAY_FIELDS = ["open", "high", "low", "close", "volume"]

TREND_COLUMNS = BAR_FEATURES + indicator_columns(TREND_INDICATORS)
TREND_FEATURES = TREND_COLUMNS  # the 19 model inputs of the trend dataset, in order



def feature_table(weekly: DataFrame, names: Sequence[str] = ALL_INDICATORS,
                  intraday: DataFrame | None = None, n: int = 10, x: str = "open",
                  settings: Mapping[str, Mapping[str, Any]] | None = None) -> DataFrame:
    """Wide weekly table: symbol, ts, six bar fields, the named indicators' columns, and
    ``adjusted_close`` last.

    VWAP is the ``vwap`` column of ``weekly`` (see ``weekly_bars_with_vwap``), or is found in
    ``intraday`` bars if these are given. ``n``, ``x`` and ``settings`` are those of
    ``add_indicators``. Back-adjustment and every window indicator share one shuffle by symbol;
    the recurrence pass reuses that partitioning.
    """
    names = [name.upper() for name in names]
    df = B.adjusted_close(weekly)
    if "VWAP" in names and intraday is not None:
        df = B.weekly_vwap(intraday, df.drop("vwap"))
    df = add_indicators(df, names, n, x, settings)
    return df.select("symbol", "ts", *BAR_FEATURES, *indicator_columns(names), "adjusted_close")


def _weekly(clean: DataFrame, actions: DataFrame, names: Sequence[str]) -> DataFrame:
    build = B.weekly_bars_with_vwap if "VWAP" in names else B.weekly_bars
    return build(clean, actions)


def load_feature_table(spark: SparkSession, data_dir: str,
                       names: Sequence[str] = ALL_INDICATORS, n: int = 10,
                       x: str = "open") -> DataFrame:
    clean = load_clean_trades(spark, data_dir)
    return feature_table(_weekly(clean, read_table(spark, data_dir, "actions"), names), names,
                         n=n, x=x)


def write_feature_table(df: DataFrame, path: str) -> None:
    """Write a feature table partitioned by year of ``ts``."""
    (df.withColumn("year", F.year("ts"))
     .write.mode("overwrite").partitionBy("year").parquet(path))


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str,
                        names: Sequence[str] = ALL_INDICATORS) -> DataFrame:
    """Whole job: trades -> clean table -> bars -> feature table, each stage written.

    The clean trade table is materialised first, which cuts the lineage of the widest stage;
    a lost executor later recomputes bars from that table, not from the raw feed.
    """
    write_clean_trades(read_table(spark, data_dir, "trades"), f"{out_dir}/clean_trades",
                       f"{out_dir}/quarantine")
    clean = spark.read.parquet(f"{out_dir}/clean_trades").select("symbol", "ts", "seq",
                                                                 "price", "size")
    table = feature_table(_weekly(clean, read_table(spark, data_dir, "actions"), names), names)
    write_feature_table(table, f"{out_dir}/features")
    columns = table.columns
    return spark.read.parquet(f"{out_dir}/features").select(*columns)


def run_build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 60-feature weekly table written for training, as read back."""
    return build_feature_table(spark, data_dir, new_run_dir(spark, "feature_table"))


def run_trend_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-indicator feature table (SMA, EMA, VWAP, MACD, AROON, BBANDS, AD, OBV), written
    partitioned by year and read back."""
    table = load_feature_table(spark, data_dir, TREND_INDICATORS)
    path = f"{new_run_dir(spark, 'trend_feature_table')}/features"
    write_feature_table(table, path)
    return spark.read.parquet(path).select(*table.columns)


def intraday_feature_table(intraday: DataFrame, actions: DataFrame) -> DataFrame:
    """Trend features of every 15-minute bar, with those of the last closed week beside them.

    The bar's own features count 15-minute bars across days and gaps. Columns that begin with
    ``weekly_`` are those of the symbol's newest week that had ended when the bar began, however
    long ago. No row depends on later trades. ``intraday`` is read several times, so pass a stored
    table.
    """
    bars = intraday.select("symbol", "ts", *INTRADAY_FIELDS)
    names = [name for name in TREND_INDICATORS if name != "VWAP"]
    features = (add_indicators_in_blocks(bars, names)
                .join(B.daily_vwap(bars), ["symbol", "ts"]))
    trend = indicator_columns(TREND_INDICATORS)
    weekly = feature_table(B.weekly_from_intraday(bars, actions), TREND_INDICATORS).select(
        "symbol", (F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"), F.col("ts").alias("weekly_ts"),
        *[F.col(c).alias(f"weekly_{c}") for c in trend])
    own = features.select("symbol", "ts", *INTRADAY_FIELDS, *trend)
    attached = ["weekly_ts", *[f"weekly_{c}" for c in trend]]
    return align_asof(own, weekly, attached, offset="INTERVAL 0 DAYS", other_ts="_week_end",
                      inclusive=True).drop("_week_end")


def build_intraday_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Whole job: trades -> 15-minute bars -> their features, each stage written.

    The feed is read once, for the bars; weeks are summed up from them.
    """
    B.intraday_bars(load_clean_trades(spark, data_dir)).write.parquet(f"{out_dir}/bars")
    table = intraday_feature_table(spark.read.parquet(f"{out_dir}/bars"),
                                   read_table(spark, data_dir, "actions"))
    write_feature_table(table, f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features").select(*table.columns)


def run_intraday_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend features of all 15-minute bars, for forecasts within the week, as written for training."""
    return build_intraday_feature_table(spark, data_dir, new_run_dir(spark, "intraday_features"))


def attach_labels(features: DataFrame, labels: DataFrame,
                  keys: Sequence[str] = ("symbol", "ts")) -> DataFrame:
    """Left equi-join of feature rows with their targets; every feature row is kept."""
    return features.join(labels.select(*keys, "label"), list(keys), "left")


def labelled(features: DataFrame, horizon: int = 1) -> DataFrame:
    """Feature rows with next week's adjusted close as ``label`` (NULL on the newest row).

    Equal to joining ``shift_label`` on (symbol, ts), computed in the same window pass.
    """
    return L.with_label(features, "adjusted_close", horizon)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any missing value (indicator warm-up, unlabelled newest rows)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def supervised(features: DataFrame, feature_cols: Sequence[str], ratio: float = 0.8) -> DataFrame:
    """Label, drop incomplete rows, split in time: symbol, ts, features (double), label, split."""
    complete = drop_incomplete(labelled(features))
    return (
        L.time_split(complete, ratio)
        .select("symbol", "ts", *[F.col(c).cast("double").alias(c) for c in feature_cols],
                "label", "split")
    )


def load_trend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return supervised(load_feature_table(spark, data_dir, TREND_INDICATORS), TREND_FEATURES)


def run_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend feature rows with next week's adjusted close attached (NULL on the newest)."""
    return labelled(load_feature_table(spark, data_dir, TREND_INDICATORS))


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trend rows without warm-up or unlabelled rows."""
    return drop_incomplete(labelled(load_feature_table(spark, data_dir, TREND_INDICATORS)))


def run_trend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised trend set: 19 features, label and an 80/20 time split per symbol."""
    return load_trend_dataset(spark, data_dir)


def full_feature_columns() -> list[str]:
    return BAR_FEATURES + indicator_columns(ALL_INDICATORS)


def tree_feature_columns() -> list[str]:
    """The 53 tree-model features: the full table without the weak ones."""
    return [c for c in full_feature_columns() if c not in WEAK_TREE_FEATURES]


def run_tree_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full weekly feature table restricted to the 53 tree-model features, adjusted close last.

    Only the indicators those columns need are computed.
    """
    cols = tree_feature_columns()
    names = [n for n in ALL_INDICATORS
             if any(c in cols for c in INDICATOR_COLUMNS[n])]
    table = load_feature_table(spark, data_dir, names)
    return drop_weak_features(table).select("symbol", "ts", *cols, "adjusted_close")


def build_training_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Whole job: full feature table -> label -> complete rows -> 80/20 split, written."""
    table = build_feature_table(spark, data_dir, f"{out_dir}/build", ALL_INDICATORS)
    dataset = supervised(table, full_feature_columns())
    path = f"{out_dir}/dataset"
    dataset.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*dataset.columns)


def run_build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 60-feature supervised set, split 80/20 in time and written."""
    return build_training_dataset(spark, data_dir, new_run_dir(spark, "training_dataset"))




# Equivalent SQL (DuckDB) of the trend table and everything built on it. VWAP is found with an
# as-of join on the running daily VWAP of the 15-minute bars, the rule the table states.

TREND_TABLE_CTE = (CLEAN_TRADES_CTE + WEEKLY_PART + ADJUSTED_PART + INTRADAY_PART
                   + DAILY_VWAP_PART + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc
    FROM adjusted
)""" + ema_cte("ema10", "numbered", "open", 10, 1) + MACD_CTE + AROON_CTE + """,
cuts AS (
    SELECT symbol, ts, ts + INTERVAL 7 DAY AS cut FROM numbered
),
week_vwap AS (
    SELECT c.symbol, c.ts, d.vwap
    FROM cuts c ASOF LEFT JOIN daily_vwap d ON c.symbol = d.symbol AND c.cut > d.ts
),
trend AS (
    SELECT n.symbol, n.ts, n.open, n.high, n.low, n.close, n.volume, n.dividend,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 END AS sma,
           e.v AS ema, v.vwap, m.macd, m.macd_signal, m.macd_hist,
           CASE WHEN n.rn > 10 THEN 100.0 * (10 - (n.rn - p.hi_rn)) / 10 END AS aroon_up,
           CASE WHEN n.rn > 10 THEN 100.0 * (10 - (n.rn - p.lo_rn)) / 10 END AS aroon_down,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 - 2.0 * stddev_pop(n.open) OVER f10
                END AS bb_lower,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 END AS bb_middle,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 + 2.0 * stddev_pop(n.open) OVER f10
                END AS bb_upper,
           sum(CASE WHEN n.high = n.low THEN 0.0
                    ELSE n.volume * ((n.close - n.low) - (n.high - n.close)) / (n.high - n.low)
               END) OVER upto AS ad,
           sum(CASE WHEN n.pc IS NULL THEN n.volume ELSE sign(n.close - n.pc) * n.volume END)
               OVER upto::DOUBLE AS obv,
           n.adjusted_close
    FROM numbered n
    LEFT JOIN ema10 e USING (symbol, rn)
    LEFT JOIN macd m USING (symbol, rn)
    LEFT JOIN positions p USING (symbol, rn)
    LEFT JOIN week_vwap v ON v.symbol = n.symbol AND v.ts = n.ts
    WINDOW f10 AS (PARTITION BY n.symbol ORDER BY n.ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           upto AS (PARTITION BY n.symbol ORDER BY n.ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
labelled AS (
    SELECT *, lead(adjusted_close) OVER (PARTITION BY symbol ORDER BY ts) AS label FROM trend
),
complete AS (
    SELECT * FROM labelled
    WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in
                             ["symbol", "ts", *TREND_COLUMNS, "adjusted_close", "label"]) + """
),
dataset AS (
    SELECT symbol, ts, """ + ", ".join(
        f"CAST({c} AS DOUBLE) AS {c}" for c in TREND_FEATURES) + """, label,
           CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts)
                     <= floor(0.8 * count(*) OVER (PARTITION BY symbol))
                THEN 'train' ELSE 'test' END AS split
    FROM complete
),
train AS (
    SELECT * FROM dataset WHERE split = 'train'
)""")

TREND_FEATURE_TABLE_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\nSELECT * FROM trend"

ATTACH_LABELS_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\nSELECT * FROM labelled"

DROP_INCOMPLETE_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\nSELECT * FROM complete"

TREND_DATASET_SQL = "WITH RECURSIVE" + TREND_TABLE_CTE + "\nSELECT * FROM dataset"

# The same features over 15-minute bars, then the newest closed week's beside them.

_TREND_VALUES = indicator_columns(TREND_INDICATORS)

INTRADAY_FEATURE_TABLE_SQL = """
WITH weeks AS (
    WITH RECURSIVE""" + TREND_TABLE_CTE + """
    SELECT * FROM trend
),
quarters AS (
    WITH RECURSIVE""" + CLEAN_TRADES_CTE + INTRADAY_PART + DAILY_VWAP_PART + """,
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
               lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc
        FROM intraday
    )""" + ema_cte("ema10", "numbered", "open", 10, 1) + MACD_CTE + AROON_CTE + """
    SELECT n.symbol, n.ts, n.open, n.high, n.low, n.close, n.volume,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 END AS sma, e.v AS ema, v.vwap,
           m.macd, m.macd_signal, m.macd_hist,
           CASE WHEN n.rn > 10 THEN 100.0 * (10 - (n.rn - p.hi_rn)) / 10 END AS aroon_up,
           CASE WHEN n.rn > 10 THEN 100.0 * (10 - (n.rn - p.lo_rn)) / 10 END AS aroon_down,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 - 2.0 * stddev_pop(n.open) OVER f10
                END AS bb_lower,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 END AS bb_middle,
           CASE WHEN n.rn >= 10 THEN avg(n.open) OVER f10 + 2.0 * stddev_pop(n.open) OVER f10
                END AS bb_upper,
           sum(CASE WHEN n.high = n.low THEN 0.0
                    ELSE n.volume * ((n.close - n.low) - (n.high - n.close)) / (n.high - n.low)
               END) OVER upto AS ad,
           sum(CASE WHEN n.pc IS NULL THEN n.volume ELSE sign(n.close - n.pc) * n.volume END)
               OVER upto::DOUBLE AS obv
    FROM numbered n
    LEFT JOIN ema10 e USING (symbol, rn)
    LEFT JOIN macd m USING (symbol, rn)
    LEFT JOIN positions p USING (symbol, rn)
    LEFT JOIN daily_vwap v ON v.symbol = n.symbol AND v.ts = n.ts
    WINDOW f10 AS (PARTITION BY n.symbol ORDER BY n.ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           upto AS (PARTITION BY n.symbol ORDER BY n.ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT q.*, w.ts AS weekly_ts, """ + ", ".join(f"w.{c} AS weekly_{c}" for c in _TREND_VALUES) + """
FROM quarters q ASOF LEFT JOIN weeks w ON q.symbol = w.symbol AND q.ts >= w.ts + INTERVAL 7 DAY"""
