"""Indicators and bars on made-up trades with flat bars, ties, constant stretches and gaps,
compared with their equivalent SQL over the same files."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from barlab.plans import bars as PB
from barlab.plans import indicators as PI
from barlab.schemas import ACTIONS, FORECASTS, LISTINGS, PAYLOADS, TRADES

MONDAY = dt.datetime(2021, 1, 4, 10, 0)


def _week_prices(w: int, symbol: str) -> list[float]:
    """Prices of one week's trades: flat weeks, repeated highs, a constant stretch."""
    if symbol == "FLAT":
        return [20.0]                                 # every bar flat and equal
    if w % 7 == 3:
        return [50.0]                                 # a one-trade (flat) bar
    if 12 <= w < 20:
        return [40.0, 40.0]                           # constant stretch
    base = 30.0 + (w % 5) * 2.0
    return [base, base + 3.0, base - 1.0, base + 3.0, base + 1.0]   # tied highs


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    rows, seq = [], 0
    for symbol in ("EDGE", "FLAT"):
        for w in range(70):
            if symbol == "EDGE" and w in (25, 26, 40):
                continue                              # weeks without trades
            for k, price in enumerate(_week_prices(w, symbol)):
                seq += 1
                ts = MONDAY + dt.timedelta(weeks=w, hours=k)
                rows.append((symbol, ts, seq, price, 10 + k, "N", None, ts))
    spark.createDataFrame(rows, TRADES).coalesce(1).write.parquet(str(folder / "trades.parquet"))
    actions = [(1, "EDGE", "dividend", dt.date(2021, 3, 3), 0.5, dt.datetime(2021, 2, 1), "USD"),
               (2, "EDGE", "split", dt.date(2021, 6, 7), 2.0, dt.datetime(2021, 5, 1), None)]
    spark.createDataFrame(actions, ACTIONS).write.parquet(str(folder / "actions.parquet"))
    for name, schema in (("payloads", PAYLOADS), ("forecasts", FORECASTS),
                         ("listings", LISTINGS)):
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


BAR_JOBS = [(PB.run_weekly_bars, PB.WEEKLY_BARS_SQL),
            (PB.run_adjusted_weekly_bars, PB.ADJUSTED_WEEKLY_BARS_SQL),
            (PB.run_daily_vwap, PB.DAILY_VWAP_SQL),
            (PB.run_sma_forecast_error, PB.SMA_FORECAST_ERROR_SQL)]

INDICATORS = ["sma", "wma", "trima", "willr", "apo", "ppo", "mom", "roc", "rocr", "bop", "cmo",
              "mfi", "ultosc", "bbands", "midpoint", "midprice", "trange", "ad", "obv", "aroon",
              "aroonosc", "ema", "dema", "tema", "t3", "trix", "kama", "macd", "adosc",
              "plus_dm", "minus_dm", "atr", "natr", "plus_di", "minus_di", "dx", "adxr", "sar"]


@pytest.mark.parametrize("job,sql", BAR_JOBS, ids=[j.__name__ for j, _ in BAR_JOBS])
def test_bar_jobs_on_edge_rows(spark, edge_dir, job, sql):
    assert oracle.compare(job(spark, edge_dir), edge_dir, sql) == []


@pytest.mark.parametrize("name", INDICATORS)
def test_indicators_on_edge_rows(spark, edge_dir, name):
    df = getattr(PI, f"run_{name}")(spark, edge_dir)
    assert oracle.compare(df, edge_dir, getattr(PI, f"{name.upper()}_SQL")) == []


def test_flat_series_gives_the_documented_constants(spark, edge_dir):
    rows = {r.ts: r for r in PI.run_bbands(spark, edge_dir).where("symbol = 'FLAT'").collect()}
    last = rows[max(rows)]
    assert last.bb_lower == last.bb_middle == last.bb_upper == 20.0
    bop = PI.run_bop(spark, edge_dir).where("symbol = 'FLAT'").collect()
    assert {r.bop for r in bop} == {0.0}
    willr = PI.run_willr(spark, edge_dir).where("symbol = 'FLAT' AND willr IS NOT NULL")
    assert {r.willr for r in willr.collect()} == {0.0}
    dema = PI.run_dema(spark, edge_dir).where("symbol = 'FLAT' AND dema IS NOT NULL")
    assert {round(r.dema, 9) for r in dema.collect()} == {20.0}
