"""Bars from trades, corporate actions on bars, back-adjustment, VWAP and latest rows.

Everything here is built-in DataFrame code. Aggregations from trades are partial (map-side
combine), so a symbol holding a large share of the feed is reduced inside each input split
before the shuffle; after that the data is one row per symbol and period.

Windows are always partitioned by ``symbol`` and ordered by ``ts``. A weekly series has one row
per week of the span, so a window partition is bounded by the span, not by trade volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions import quarter_hour_start, safe_div, week_start


def by_symbol() -> Window:
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("ts")


def _ohlcv(period: F.Column, trades: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    first = F.min(F.struct("ts", "seq", "price"))
    last = F.max(F.struct("ts", "seq", "price"))
    return (
        trades.select(*keys, period.alias("period"), "ts", "seq", "price", "size")
        .groupBy(*keys, "period")
        .agg(
            first.alias("f"),
            last.alias("l"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            *keys,
            F.col("period").alias("ts"),
            F.col("f.price").alias("open"),
            "high",
            "low",
            F.col("l.price").alias("close"),
            F.col("volume").cast("bigint").alias("volume"),
            "trades",
        )
    )


def counted_actions(actions: DataFrame) -> DataFrame:
    """Corporate actions that count: per (symbol, kind, ex_date) the latest announcement.

    A corrected re-announcement replaces the earlier one; ties on ``announced_at`` go to the
    larger ``action_id``. Unchanged repeats under a new id collapse into one.
    """
    latest = F.max(F.struct("announced_at", "action_id", "value"))
    return (
        actions.groupBy("symbol", "kind", "ex_date")
        .agg(latest.alias("a"))
        .select("symbol", "kind", "ex_date", F.col("a.value").alias("value"))
    )


def weekly_actions(actions: DataFrame) -> DataFrame:
    """Dividend sum and split-ratio product per symbol and Monday-start week of the ex-date."""
    counted = counted_actions(actions)
    return (
        counted.groupBy("symbol", week_start("ex_date").alias("ts"))
        .agg(
            F.sum(F.when(F.col("kind") == "dividend", F.col("value"))).alias("dividend"),
            F.product(F.when(F.col("kind") == "split", F.col("value"))).alias("split_ratio"),
        )
    )


def weekly_bars(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """OHLCV per symbol and Monday-start week, with that week's dividends and splits.

    ``clean`` is the output of ``clean_trades``. Weeks without trades have no row. Prices are
    as traded (not adjusted). The actions side is small after aggregation; the join strategy
    is left to adaptive execution, which broadcasts it only when its measured size is below
    the broadcast threshold.
    """
    return with_actions(_ohlcv(week_start("ts"), clean).drop("trades"), actions)


def with_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Weekly bars with the week's dividend sum (0 if none) and split ratio (1 if none)."""
    return (
        bars.join(weekly_actions(actions), ["symbol", "ts"], "left")
        .select(
            *bars.columns,
            F.coalesce("dividend", F.lit(0.0)).alias("dividend"),
            F.coalesce("split_ratio", F.lit(1.0)).alias("split_ratio"),
        )
    )


def weekly_bars_with_vwap(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """``weekly_bars`` and, in ``vwap``, the daily VWAP at the week's last 15-minute bar.

    Trades are read once: 15-minute bars are summed up into days, where they are, and days into
    weeks, a partial aggregate. Weeks and days start on a quarter hour, so the weekly prices and
    volumes are those of the trades themselves.
    """
    return weekly_from_intraday(_intraday_bars_by_day(clean), actions)


def weekly_from_intraday(intraday: DataFrame, actions: DataFrame) -> DataFrame:
    """``weekly_bars_with_vwap`` from 15-minute bars, which may have their ``day``."""
    if "day" not in intraday.columns:
        intraday = intraday.withColumn("day", F.to_date("ts"))
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    daily = (
        intraday
        .groupBy("symbol", "day")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum(tp * F.col("volume")).alias("traded"),
            F.sum("volume").alias("volume"),
        )
    )
    weekly = (
        daily.groupBy("symbol", week_start("day").alias("ts"))
        .agg(
            F.min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "day").alias("close"),
            F.sum("volume").alias("volume"),
            F.max_by(safe_div(F.col("traded"), F.col("volume")), F.col("day")).alias("vwap"),
        )
    )
    return with_actions(weekly, actions)


def _intraday_bars_by_day(clean: DataFrame) -> DataFrame:
    """``intraday_bars`` and their ``day``.

    An interval has few trades, and they come from many tasks, so partial bars would be about as
    many as the trades, and wider. The trades are dealt out by symbol and day instead.
    """
    dated = clean.withColumn("day", F.to_date("ts")).select("symbol", "day", "ts", "seq", "price", "size")
    return _ohlcv(quarter_hour_start("ts"), dated.repartition("symbol", "day"), ("symbol", "day"))


def intraday_bars(clean: DataFrame) -> DataFrame:
    """OHLCV and trade count per symbol and 15-minute clock interval [start, start + 15 min)."""
    return _intraday_bars_by_day(clean).drop("day")


def adjusted_close(bars: DataFrame) -> DataFrame:
    """Back-adjust each close for every later dividend and split of the same symbol.

    ``adjusted_close(t) = close(t) * prod_{b > t} (1 - dividend(b) / close(b - 1)) / split_ratio(b)``
    where ``b - 1`` is the previous bar in row order. A dividend on a symbol's first bar has
    no previous close and is ignored. The newest bar keeps its close.

    The product over later rows is a running product over a descending frame, so each
    partition is scanned once.
    """
    prev_close = F.lag("close").over(by_symbol())
    factor = (
        F.when(prev_close.isNull(), F.lit(1.0))
        .otherwise(1.0 - safe_div(F.col("dividend"), prev_close))
        / F.col("split_ratio")
    )
    later = (Window.partitionBy("symbol").orderBy(F.col("ts").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return (
        bars.withColumn("_factor", factor)
        .withColumn("_later", F.product("_factor").over(later))
        .withColumn("adjusted_close", F.col("close") * F.coalesce("_later", F.lit(1.0)))
        .drop("_factor", "_later")
    )


def daily_vwap(intraday: DataFrame) -> DataFrame:
    """Running volume-weighted typical price over each symbol's day, reset every date.

    ``TP = (high + low + close) / 3``; a running volume of 0 gives 0. Partitioned by
    (symbol, date), so a window partition is one trading day of one symbol.
    """
    day = Window.partitionBy("symbol", "_date").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    return (
        intraday.withColumn("_date", F.to_date("ts"))
        .withColumn("_pv", F.sum(tp * F.col("volume")).over(day))
        .withColumn("_v", F.sum("volume").over(day))
        .select("symbol", "ts", safe_div(F.col("_pv"), F.col("_v")).alias("vwap"))
    )


def weekly_vwap(intraday: DataFrame, bars: DataFrame) -> DataFrame:
    """Attach to each weekly bar the daily VWAP of the symbol's latest 15-minute bar before
    the next week starts (as of ``ts + 7 days``).

    The running VWAP at a day's last bar is that day's whole-day VWAP, so this needs no
    ordered window over intraday bars: one hash aggregate per (symbol, date), one per
    (symbol, week) keeping the latest day, and an equi-join. Weeks without intraday bars
    carry the previous week's value forward over the weekly window.
    """
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    daily = (
        intraday.groupBy("symbol", F.to_date("ts").alias("_day"))
        .agg(F.sum(tp * F.col("volume")).alias("_pv"), F.sum("volume").alias("_v"))
        .withColumn("_day_vwap", safe_div(F.col("_pv"), F.col("_v")))
    )
    last_in_week = (
        daily.groupBy("symbol", week_start("_day").alias("ts"))
        .agg(F.max_by("_day_vwap", "_day").alias("_wk_vwap"))
    )
    carried = F.last("_wk_vwap", ignorenulls=True).over(
        by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    return (
        bars.join(last_in_week, ["symbol", "ts"], "left")
        .withColumn("vwap", carried)
        .drop("_wk_vwap")
    )


def latest_rows(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` newest rows per symbol (all of them if fewer).

    Spark plans ``row_number() <= k`` as a window group limit, so each partition keeps only
    k rows per symbol before the final window.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return (
        df.withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= k)
        .drop("_rn")
    )
