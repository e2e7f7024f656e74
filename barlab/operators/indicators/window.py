"""Indicators that are plain window frames over a symbol's bars.

Each function takes a bars DataFrame (symbol, ts, open, high, low, close, volume, ...) and
returns it with indicator columns added. All expressions are built-in window aggregates over
``partitionBy("symbol").orderBy("ts")``; Spark evaluates every column that shares the spec in
one Window operator after a single shuffle by symbol, with no Python in the plan.

Rows are counted, not calendar weeks: "k bars ago" is k rows earlier. Before an indicator's
warm-up is complete the value is NULL; Spark would otherwise average a partial frame, so every
frame is masked by the row number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions import safe_div

RN = "_rn"


def by_symbol() -> Window:
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("ts")


def frame(n: int) -> Window:
    """The last ``n`` rows up to and including the current one."""
    return by_symbol().rowsBetween(-(n - 1), 0)


def running() -> Window:
    return by_symbol().rowsBetween(Window.unboundedPreceding, 0)


def _x(x: str) -> Column:
    return F.col(x)


def _rn() -> Column:
    return F.row_number().over(by_symbol())


def _from_row(first: int, value: Column) -> Column:
    """NULL before row ``first`` of the symbol (rows numbered from 1)."""
    return F.when(_rn() >= first, value)


def sma_col(x: str = "open", n: int = 10) -> Column:
    return _from_row(n, F.avg(_x(x)).over(frame(n)))


def sma(bars: DataFrame, n: int = 10, x: str = "open", name: str = "sma") -> DataFrame:
    """Mean of the last ``n`` values of ``x``, from row ``n``."""
    return bars.withColumn(name, sma_col(x, n))


def wma(bars: DataFrame, n: int = 10, x: str = "open", name: str = "wma") -> DataFrame:
    """Weights ``n .. 1`` from newest to oldest over the last ``n`` rows, divided by n(n+1)/2."""
    weighted = sum((n - k) * F.lag(_x(x), k).over(by_symbol()) for k in range(n))
    return bars.withColumn(name, _from_row(n, weighted / (n * (n + 1) / 2.0)))


def trima(bars: DataFrame, n: int = 10, x: str = "open", name: str = "trima") -> DataFrame:
    """Mean over ``floor((n+1)/2)`` rows of the mean over ``ceil((n+1)/2)`` rows, from row n."""
    a, b = math.ceil((n + 1) / 2), math.floor((n + 1) / 2)
    inner = "_trima_inner"
    return (
        bars.withColumn(inner, _from_row(a, F.avg(_x(x)).over(frame(a))))
        .withColumn(name, _from_row(a + b - 1, F.avg(inner).over(frame(b))))
        .drop(inner)
    )


def willr(bars: DataFrame, n: int = 10, name: str = "willr") -> DataFrame:
    """Williams %R: ``-100 * (HH - close) / (HH - LL)`` over ``n`` rows; 0 on a flat range."""
    hh = F.max("high").over(frame(n))
    ll = F.min("low").over(frame(n))
    return bars.withColumn(name, _from_row(n, -100.0 * safe_div(hh - F.col("close"), hh - ll)))


def apo(bars: DataFrame, fast: int = 12, slow: int = 26, x: str = "open",
        name: str = "apo") -> DataFrame:
    """Fast minus slow simple moving average, from row ``slow``."""
    value = F.avg(_x(x)).over(frame(fast)) - F.avg(_x(x)).over(frame(slow))
    return bars.withColumn(name, _from_row(max(fast, slow), value))


def ppo(bars: DataFrame, fast: int = 12, slow: int = 26, x: str = "open",
        name: str = "ppo") -> DataFrame:
    """APO as a percentage of the slow moving average; a zero denominator gives 0."""
    slow_ma = F.avg(_x(x)).over(frame(slow))
    value = 100.0 * safe_div(F.avg(_x(x)).over(frame(fast)) - slow_ma, slow_ma)
    return bars.withColumn(name, _from_row(max(fast, slow), value))


def mom(bars: DataFrame, n: int = 10, x: str = "open", name: str = "mom") -> DataFrame:
    """``x - x[n]``, from row n + 1."""
    return bars.withColumn(name, _x(x) - F.lag(_x(x), n).over(by_symbol()))


def roc(bars: DataFrame, n: int = 10, x: str = "open", name: str = "roc") -> DataFrame:
    """``100 * (x - x[n]) / x[n]``; 0 when ``x[n]`` is 0."""
    prev = F.lag(_x(x), n).over(by_symbol())
    return bars.withColumn(name, 100.0 * safe_div(_x(x) - prev, prev))


def rocr(bars: DataFrame, n: int = 10, x: str = "open", name: str = "rocr") -> DataFrame:
    """``x / x[n]``; 0 when ``x[n]`` is 0."""
    prev = F.lag(_x(x), n).over(by_symbol())
    return bars.withColumn(name, safe_div(_x(x), prev))


def bop(bars: DataFrame, name: str = "bop") -> DataFrame:
    """Balance of power ``(close - open) / (high - low)``; 0 for a bar with no range."""
    return bars.withColumn(
        name, safe_div(F.col("close") - F.col("open"), F.col("high") - F.col("low")))


def cmo(bars: DataFrame, n: int = 10, x: str = "open", name: str = "cmo") -> DataFrame:
    """Chande momentum: ``100 * (gains - losses) / (gains + losses)`` over ``n`` changes."""
    d = "_cmo_d"
    gains = F.sum(F.greatest(F.col(d), F.lit(0.0))).over(frame(n))
    losses = F.sum(F.greatest(-F.col(d), F.lit(0.0))).over(frame(n))
    return (
        bars.withColumn(d, _x(x) - F.lag(_x(x)).over(by_symbol()))
        .withColumn(name, _from_row(n + 1, 100.0 * safe_div(gains - losses, gains + losses)))
        .drop(d)
    )


def aroon(bars: DataFrame, n: int = 10, up: str = "aroon_up",
          down: str = "aroon_down") -> DataFrame:
    """Aroon up/down over the ``n + 1`` rows ending at the current one.

    ``100 * (n - j) / n`` where ``j`` is how many rows ago the highest high (lowest low)
    occurred; ties go to the newest row, which ``max(struct(value, row))`` gives directly.
    """
    window = frame(n + 1)
    hi = F.max(F.struct(F.col("high"), F.col(RN))).over(window)
    lo = F.max(F.struct(-F.col("low"), F.col(RN))).over(window)
    return (
        bars.withColumn(RN, _rn())
        .withColumn(up, F.when(F.col(RN) > n,
                               100.0 * (n - (F.col(RN) - hi[RN])) / n))
        .withColumn(down, F.when(F.col(RN) > n,
                                 100.0 * (n - (F.col(RN) - lo[RN])) / n))
        .drop(RN)
    )


def aroonosc(bars: DataFrame, n: int = 10, name: str = "aroonosc") -> DataFrame:
    """Aroon up minus aroon down."""
    return (
        aroon(bars, n, "_au", "_ad")
        .withColumn(name, F.col("_au") - F.col("_ad"))
        .drop("_au", "_ad")
    )


def mfi(bars: DataFrame, n: int = 10, name: str = "mfi") -> DataFrame:
    """Money flow index: ``100 * pos / (pos + neg)`` of typical-price flow over ``n`` rows."""
    tp, flow = "_mfi_tp", "_mfi_flow"
    prev_tp = F.lag(tp).over(by_symbol())
    pos = F.sum(F.when(F.col(tp) > prev_tp, F.col(flow)).otherwise(0.0)).over(frame(n))
    neg = F.sum(F.when(F.col(tp) < prev_tp, F.col(flow)).otherwise(0.0)).over(frame(n))
    return (
        bars.withColumn(tp, (F.col("high") + F.col("low") + F.col("close")) / 3.0)
        .withColumn(flow, F.col(tp) * F.col("volume"))
        .withColumn(name, _from_row(n + 1, 100.0 * safe_div(pos, pos + neg)))
        .drop(tp, flow)
    )


def ultosc(bars: DataFrame, periods: tuple[int, int, int] = (7, 14, 28),
           name: str = "ultosc") -> DataFrame:
    """Ultimate oscillator ``100 * (4 A_7 + 2 A_14 + A_28) / 7`` of buying pressure."""
    bp, tr = "_uo_bp", "_uo_tr"
    pc = F.lag("close").over(by_symbol())
    low_or_pc = F.least(F.col("low"), pc)
    p1, p2, p3 = periods

    def avg_k(k: int) -> Column:
        return safe_div(F.sum(bp).over(frame(k)), F.sum(tr).over(frame(k)))

    value = 100.0 * (4.0 * avg_k(p1) + 2.0 * avg_k(p2) + avg_k(p3)) / 7.0
    return (
        bars.withColumn(bp, F.when(pc.isNotNull(), F.col("close") - low_or_pc))
        .withColumn(tr, F.when(pc.isNotNull(), F.greatest(F.col("high"), pc) - low_or_pc))
        .withColumn(name, _from_row(max(periods) + 1, value))
        .drop(bp, tr)
    )


def bbands(bars: DataFrame, n: int = 10, k: float = 2.0, x: str = "open",
           names: tuple[str, str, str] = ("bb_lower", "bb_middle", "bb_upper")) -> DataFrame:
    """Bollinger bands: mean and mean -/+ ``k`` population standard deviations over ``n``."""
    lower, middle, upper = names
    sd = "_bb_sd"
    return (
        bars.withColumn(middle, sma_col(x, n))
        .withColumn(sd, F.stddev_pop(_x(x)).over(frame(n)))
        .withColumn(upper, F.col(middle) + k * F.col(sd))
        .withColumn(lower, F.col(middle) - k * F.col(sd))
        .drop(sd)
        .select(*[c for c in bars.columns], lower, middle, upper)
    )


def midpoint(bars: DataFrame, n: int = 10, x: str = "open", name: str = "midpoint") -> DataFrame:
    """``(max(x) + min(x)) / 2`` over the last ``n`` rows."""
    value = (F.max(_x(x)).over(frame(n)) + F.min(_x(x)).over(frame(n))) / 2.0
    return bars.withColumn(name, _from_row(n, value))


def midprice(bars: DataFrame, n: int = 10, name: str = "midprice") -> DataFrame:
    """``(highest high + lowest low) / 2`` over the last ``n`` rows."""
    value = (F.max("high").over(frame(n)) + F.min("low").over(frame(n))) / 2.0
    return bars.withColumn(name, _from_row(n, value))


def trange_col() -> Column:
    pc = F.lag("close").over(by_symbol())
    value = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc),
                       F.abs(F.col("low") - pc))
    return F.when(pc.isNotNull(), value)


def trange(bars: DataFrame, name: str = "trange") -> DataFrame:
    """True range ``max(H - L, |H - C[1]|, |L - C[1]|)``; NULL on a symbol's first row."""
    return bars.withColumn(name, trange_col())


def ad(bars: DataFrame, name: str = "ad") -> DataFrame:
    """Accumulation/distribution: running sum of ``V * ((C - L) - (H - C)) / (H - L)``."""
    h, lo, c = F.col("high"), F.col("low"), F.col("close")
    mfv = F.col("volume") * safe_div((c - lo) - (h - c), h - lo)
    return bars.withColumn(name, F.sum(mfv).over(running()))


def obv(bars: DataFrame, name: str = "obv") -> DataFrame:
    """On-balance volume: running sum of volume signed by the close's direction."""
    pc = F.lag("close").over(by_symbol())
    step = F.when(pc.isNull(), F.col("volume")).otherwise(
        F.signum(F.col("close") - pc) * F.col("volume"))
    return bars.withColumn(name, F.sum(step.cast("double")).over(running()))
