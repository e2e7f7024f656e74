"""Indicators: equivalent SQL, hand-computed cases, brute-force recurrences and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from barlab.operators.indicators import (
    ALL_INDICATORS,
    INDICATOR_COLUMNS,
    add_indicators,
    hilbert,
    recursive,
)
from barlab.operators.indicators import window as wi
from barlab.plans import indicators as PI
from frames import bars_frame, column, series_bars

SQL_INDICATORS = ["sma", "wma", "trima", "willr", "apo", "ppo", "mom", "roc", "rocr", "bop",
                  "cmo", "mfi", "ultosc", "bbands", "midpoint", "midprice", "trange", "ad",
                  "obv", "aroon", "aroonosc", "ema", "plus_dm", "minus_dm", "atr", "natr",
                  "plus_di", "minus_di", "macd", "dema", "tema", "t3", "trix", "adosc", "kama",
                  "dx", "adxr"]


@pytest.mark.parametrize("name", SQL_INDICATORS)
def test_indicator_matches_equivalent_sql(spark, small_dir, name):
    job = getattr(PI, f"run_{name}")
    sql = getattr(PI, f"{name.upper()}_SQL")
    assert oracle.compare(job(spark, small_dir), small_dir, sql) == []


X = [1.0, 2.0, 4.0, 8.0, 16.0]


@pytest.mark.parametrize("fn,expected", [
    (lambda b: wi.sma(b, n=3), [None, None, 7 / 3, 14 / 3, 28 / 3]),
    (lambda b: wi.wma(b, n=3), [None, None, 17 / 6, 17 / 3, 34 / 3]),
    (lambda b: wi.trima(b, n=3), [None, None, 2.25, 4.5, 9.0]),
    (lambda b: wi.midpoint(b, n=3), [None, None, 2.5, 5.0, 10.0]),
    (lambda b: wi.mom(b, n=3), [None, None, None, 7.0, 14.0]),
    (lambda b: wi.rocr(b, n=3), [None, None, None, 8.0, 8.0]),
], ids=["sma", "wma", "trima", "midpoint", "mom", "rocr"])
def test_window_hand_cases(spark, fn, expected):
    df = fn(series_bars(spark, X))
    got = column(df, df.columns[-1])
    assert [None if e is None else pytest.approx(e) for e in expected] == got


def test_ema_hand_case():
    got = recursive.ema(np.array(X), 3)
    assert np.isnan(got[:2]).all()
    assert got[2:] == pytest.approx([7 / 3, 31 / 6, 127 / 12])


def _plain_ema(values, n):
    """Independent EMA: seed with the mean of the first n values, then the recurrence."""
    out = [None] * len(values)
    seen = [i for i, v in enumerate(values) if v is not None and not math.isnan(v)]
    if len(seen) < n:
        return out
    start = seen[n - 1]
    e = sum(values[i] for i in seen[:n]) / n
    out[start] = e
    for r in range(start + 1, len(values)):
        e = e + 2.0 / (n + 1) * (values[r] - e)
        out[r] = e
    return out


def _nan_to_none(a):
    return [None if (v is None or math.isnan(v)) else v for v in a]


def test_nested_emas_match_plain_loops():
    rng = np.random.default_rng(1)
    x = list(100 + np.cumsum(rng.normal(size=120)))
    e1 = _plain_ema(x, 10)
    e2 = _plain_ema([v if v is not None else float("nan") for v in e1], 10)
    dema = [None if (a is None or b is None) else 2 * a - b for a, b in zip(e1, e2)]
    got = _nan_to_none(recursive.dema(np.array(x), 10))
    assert got.index(next(v for v in got if v is not None)) == 18
    assert [None if v is None else pytest.approx(v) for v in dema] == got


def test_macd_warmup_rows():
    x = np.linspace(10, 50, 60)
    line, sig, hist = recursive.macd(x)
    assert np.isnan(line[:25]).all() and not np.isnan(line[25])
    assert np.isnan(sig[:33]).all() and not np.isnan(sig[33])
    assert hist[40] == pytest.approx(line[40] - sig[40])


def test_wilder_smoothing_matches_loop():
    rng = np.random.default_rng(2)
    close = 50 + np.cumsum(rng.normal(size=80))
    high = close + rng.uniform(0, 2, size=80)
    low = close - rng.uniform(0, 2, size=80)
    u, _ = recursive.directional_moves(high, low)
    expected = [None] * 80
    s = sum(u[1:11])
    expected[10] = s
    for r in range(11, 80):
        s = s - s / 10 + u[r]
        expected[r] = s
    assert _nan_to_none(recursive.plus_dm(high, low, 10)) == [
        None if v is None else pytest.approx(v) for v in expected]
    atr = recursive.atr(high, low, close, 10)
    assert np.isnan(atr[:10]).all() and (atr[10:] >= 0).all()
    adxr = recursive.adxr(high, low, close, 10)
    assert np.isnan(adxr[:29]).all() and ((adxr[29:] >= 0) & (adxr[29:] <= 100)).all()


def test_kama_starts_at_row_eleven_and_tracks_a_trend():
    x = np.arange(1.0, 41.0)
    k = recursive.kama(x, 10)
    assert np.isnan(k[:10]).all()
    # an efficiency ratio of 1 gives the fast constant (2/3)^2 on a straight line
    assert k[10] == pytest.approx(10 + (2 / 3) ** 2 * (11 - 10))


def test_sar_follows_the_rules_on_a_reversal():
    high = np.array([10, 11, 12, 13, 12, 10, 9, 8], dtype=float)
    low = high - 1
    sar = recursive.sar(high, low)
    assert math.isnan(sar[0])
    assert sar[1] == pytest.approx(9.0)          # long: the stop starts at row 1's low
    assert (sar[2:5] < low[2:5]).all()            # stays below the lows while long
    assert (sar[5:] > low[5:]).all()              # after the reversal it sits above


def test_hilbert_recovers_a_sine_period():
    t = np.arange(300)
    for period in (12, 20, 32):
        x = 100 + 10 * np.sin(2 * np.pi * t / period)
        out = hilbert.hilbert_core(x)
        assert out["ht_dcperiod"][-1] == pytest.approx(period, rel=0.08)
        assert np.isnan(out["ht_dcperiod"][:32]).all()
        assert set(np.unique(out["ht_trendmode"][63:])) <= {0.0, 1.0}
        lead_ok = np.nanmax(np.abs(out["ht_sine"])) <= 1.0
        assert lead_ok


def test_full_indicator_set_has_54_columns(spark):
    assert sum(len(INDICATOR_COLUMNS[n]) for n in ALL_INDICATORS) == 54
    x = list(100 + 5 * np.sin(np.arange(80) / 3.0))
    bars = bars_frame(spark, {"S": [{"open": v, "close": v + 0.5, "high": v + 1,
                                     "low": v - 1} for v in x]})
    names = [n for n in ALL_INDICATORS if n != "VWAP"]
    df = add_indicators(bars, names)
    assert df.count() == 80
    last = df.orderBy(F.col("ts").desc()).first()
    assert all(last[c] is not None for n in names for c in INDICATOR_COLUMNS[n])


def test_symbols_do_not_affect_each_other_and_future_bars_change_nothing(spark):
    rng = np.random.default_rng(3)
    a = [{"open": float(v), "close": float(v) + 1, "high": float(v) + 2, "low": float(v) - 2}
         for v in 50 + np.cumsum(rng.normal(size=70))]
    b = [{"open": float(v), "close": float(v), "high": float(v) + 1, "low": float(v) - 1}
         for v in 20 + np.cumsum(rng.normal(size=40))]
    names = ["SMA", "EMA", "MACD", "AROON", "BBANDS", "ADXR", "SAR", "KAMA", "MFI", "OBV"]
    cols = [c for n in names for c in INDICATOR_COLUMNS[n]]
    both = add_indicators(bars_frame(spark, {"A": a, "B": b}), names)
    alone = add_indicators(bars_frame(spark, {"A": a}), names)
    shorter = add_indicators(bars_frame(spark, {"A": a[:50]}), names)

    def rows(df, limit=None):
        out = df.where(F.col("symbol") == "A").orderBy("ts").select(*cols).collect()
        return [tuple(r) for r in out][:limit]

    assert rows(both) == rows(alone)
    assert rows(alone, 50) == rows(shorter)


def test_bounded_oscillators_stay_in_range(spark, small_dir):
    checks = {"willr": (-100, 0), "cmo": (-100, 100), "mfi": (0, 100), "ultosc": (0, 100),
              "aroonosc": (-100, 100), "bop": (-1, 1)}
    for name, (lo, hi) in checks.items():
        df = getattr(PI, f"run_{name}")(spark, small_dir)
        bad = df.where((F.col(name) < lo - 1e-9) | (F.col(name) > hi + 1e-9)).count()
        assert bad == 0, name


def test_results_ignore_input_order_and_partitioning(spark, small_dir):
    from barlab.operators import bars as B
    from barlab.sources.tables import read_table
    from barlab.sources.trades import bar_trades

    trades = read_table(spark, small_dir, "trades")
    actions = read_table(spark, small_dir, "actions")
    names = ["SMA", "MACD", "AROON", "SAR", "HT_DCPERIOD", "OBV"]
    cols = ["symbol", "ts"] + [c for n in names for c in INDICATOR_COLUMNS[n]]

    def table(t):
        return add_indicators(B.weekly_bars(bar_trades(t), actions), names).select(*cols)

    base = table(trades)
    shuffled = table(trades.repartition(7).orderBy(F.rand(seed=3)))
    assert oracle.normalized(tuple(r) for r in base.collect()) == \
        oracle.normalized(tuple(r) for r in shuffled.collect())
