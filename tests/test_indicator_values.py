"""Indicators on six made-up bars against values worked out by hand from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from barlab.operators.indicators import add_indicators

SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long"
MONDAY = dt.datetime(2024, 1, 1)

# open, high, low, close, volume
BARS = [(10, 12, 8, 11, 100), (11, 14, 10, 13, 200), (13, 13, 9, 10, 300), (10, 16, 10, 15, 400), (15, 17, 13, 14, 100), (14, 15, 7, 8, 200)]

# Values at the sixth bar with two rows (n = 2) and the settings below.
BY_HAND = {
    "willr": -100 * (17 - 8) / (17 - 7),
    "midprice": (17 + 7) / 2,
    "bop": (8 - 14) / (15 - 7),
    "roc": 100 * (14 - 10) / 10,
    "cmo": 100 * (5 - 1) / (5 + 1),  # changes of the open: 5 and -1
    "mfi": 100 * (44 / 3 * 100) / (44 / 3 * 100 + 10 * 200),  # typical price: up to 44/3, then down to 10
    "aroonosc": 50 - 100,  # highest high one bar ago, lowest low now
    "trange": 15 - 7,
    "apo": 29 / 2 - 39 / 3,
    "ppo": 100 * (29 / 2 - 39 / 3) / (39 / 3),
    "ultosc": 100 * (4 * 1 / 8 + 2 * 2 / 12 + 7 / 18) / 7,  # pressure 5, 1, 1 of ranges 6, 4, 8
    "plus_dm": 1.5,  # moves 2, 0, 3, 1, 0: 2, then 4, 3, 1.5
    "minus_dm": 6.125,  # moves 0, 1, 0, 0, 6: 1, then 0.5, 0.25, 6.125
    "atr": 6.25,  # ranges 4, 4, 6, 4, 8: 4, then 5, 4.5, 6.25
    "natr": 100 * 6.25 / 8,
    "plus_di": 100 * 1.5 / 12.5,
    "minus_di": 100 * 6.125 / 12.5,
    "dx": 100 * (49 - 12) / (49 + 12),
    # DX 100/3, 700/9, 1100/13, 3700/61; ADX 500/9 at the fourth bar
    "adxr": ((((500 / 9 + 1100 / 13) / 2) + 3700 / 61) / 2 + 500 / 9) / 2,
    "tema": 3 * 13.858025 - 3 * 13.469136 + 13.036351,  # the three averages
    "trix": 100 * (13.036351 - 12.170782) / 12.170782,
    "adosc": 66.666667 - 113.580247,  # the line itself and its average over two bars
}
SETTINGS = {"APO": {"fast": 2, "slow": 3}, "PPO": {"fast": 2, "slow": 3}, "ULTOSC": {"periods": (1, 2, 3)}, "ADOSC": {"fast": 1, "slow": 2}}


def rows(bars):
    return [("A", MONDAY + dt.timedelta(weeks=k), *map(float, bar[:4]), bar[4]) for k, bar in enumerate(bars)]


def test_values_by_hand(spark):
    table = add_indicators(spark.createDataFrame(rows(BARS), SCHEMA), [name.upper() for name in BY_HAND], n=2, settings=SETTINGS)
    last = table.orderBy("ts").collect()[-1]
    assert {name: last[name] for name in BY_HAND} == {name: pytest.approx(value, rel=1e-6) for name, value in BY_HAND.items()}


def test_t3_trails_a_straight_line_by_its_lag(spark):
    # each average over two bars trails a line by half a bar, so T3 does by 3 * 0.5 * (1 - 0.7)
    line = [(k, k, k, k, 1) for k in range(1, 13)]
    table = add_indicators(spark.createDataFrame(rows(line), SCHEMA), ["T3"], n=2).orderBy("ts").collect()
    assert [r.t3 for r in table[6:]] == [pytest.approx(r.open - 0.45) for r in table[6:]]
