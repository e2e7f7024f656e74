"""Indicators brought forward bar by bar equal the batch indicators over the whole history."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from barlab.operators.indicators import add_indicators, indicator_columns
from barlab.streaming.running import KEPT, STEPS, RunningIndicators


def made_up_bars(seed, size):
    """Bars with flat ones, ties and zero volume."""
    random = np.random.default_rng(seed)
    price = np.round(20 + np.cumsum(random.normal(size=size)), 1)
    spread = np.round(random.random((2, size)) * (random.random(size) > 0.2), 1)
    close = np.round(price + (spread[0] - spread[1]) * random.random(size), 2)
    high, low = np.maximum(price, close) + spread[0], np.minimum(price, close) - spread[1]
    return np.column_stack([price, high, low, close, random.integers(0, 500, size)])


def test_every_step_equals_the_batch_indicator(spark):
    names, monday = list(STEPS), dt.datetime(2020, 1, 6)
    series = {"A": made_up_bars(1, 90), "B": made_up_bars(2, 15), "C": made_up_bars(3, 1)}
    rows = [(s, monday + dt.timedelta(weeks=k), *map(float, bar[:4]), int(bar[4])) for s, bars in series.items() for k, bar in enumerate(bars)]
    frame = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long")
    batch = {(r.symbol, r.ts): r for r in add_indicators(frame, names).collect()}
    for symbol, bars in series.items():
        state = ([], [])
        for k, bar in enumerate(bars):
            indicators = RunningIndicators(names, *state)  # as after a restart before every bar
            values = dict(zip(indicator_columns(names), indicators.add(bar), strict=True))
            state = (indicators.bars, indicators.running)
            assert len(state[0]) <= 5 * KEPT and len(state[1]) == len(RunningIndicators(names).running)
            expected = batch[symbol, monday + dt.timedelta(weeks=k)]
            for column, value in values.items():
                wanted = expected[column]
                missing = wanted is None or math.isnan(wanted)
                assert math.isnan(value) if missing else value == pytest.approx(wanted, abs=1e-8), (column, k)


def test_unknown_indicators_are_refused():
    with pytest.raises(KeyError, match="SAR"):
        RunningIndicators(["EMA", "SAR"])
