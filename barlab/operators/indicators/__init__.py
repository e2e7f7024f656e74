"""The 46 technical indicators and the wide feature table built from them.

Window indicators are plain window frames (``window.py``); recursive ones run in one grouped
pass per symbol (``scan.py``). ``add_indicators`` applies any list of indicator names: every
window indicator first (one shuffle by symbol), then a single recurrence pass, which reuses
that partitioning, so a full feature table costs one shuffle of the bars.

All indicators use ``n = 10`` rows and the bar's open as the price series by default, the
request parameters of the vendor whose landed series they line up with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame

from barlab.operators.indicators import window as wi
from barlab.operators.indicators.scan import KERNELS, OUTPUT_TO_KERNEL, scan

# Indicator names in the column order of the full feature table, with their columns.
INDICATOR_COLUMNS: dict[str, tuple[str, ...]] = {
    "SMA": ("sma",),
    "EMA": ("ema",),
    "WMA": ("wma",),
    "DEMA": ("dema",),
    "TEMA": ("tema",),
    "TRIMA": ("trima",),
    "KAMA": ("kama",),
    "MAMA": ("mama", "fama"),
    "VWAP": ("vwap",),
    "T3": ("t3",),
    "MACD": ("macd", "macd_signal", "macd_hist"),
    "WILLR": ("willr",),
    "ADXR": ("adxr",),
    "APO": ("apo",),
    "PPO": ("ppo",),
    "MOM": ("mom",),
    "BOP": ("bop",),
    "CMO": ("cmo",),
    "ROC": ("roc",),
    "ROCR": ("rocr",),
    "AROON": ("aroon_up", "aroon_down"),
    "AROONOSC": ("aroonosc",),
    "MFI": ("mfi",),
    "TRIX": ("trix",),
    "ULTOSC": ("ultosc",),
    "DX": ("dx",),
    "MINUS_DI": ("minus_di",),
    "PLUS_DI": ("plus_di",),
    "MINUS_DM": ("minus_dm",),
    "PLUS_DM": ("plus_dm",),
    "BBANDS": ("bb_lower", "bb_middle", "bb_upper"),
    "MIDPOINT": ("midpoint",),
    "MIDPRICE": ("midprice",),
    "SAR": ("sar",),
    "TRANGE": ("trange",),
    "ATR": ("atr",),
    "NATR": ("natr",),
    "AD": ("ad",),
    "ADOSC": ("adosc",),
    "OBV": ("obv",),
    "HT_TRENDLINE": ("ht_trendline",),
    "HT_SINE": ("ht_sine", "ht_lead_sine"),
    "HT_TRENDMODE": ("ht_trendmode",),
    "HT_DCPERIOD": ("ht_dcperiod",),
    "HT_DCPHASE": ("ht_dcphase",),
    "HT_PHASOR": ("ht_inphase", "ht_quadrature"),
}

ALL_INDICATORS = tuple(INDICATOR_COLUMNS)

# The trend-following subset, which has a feature table of its own.
TREND_INDICATORS = ("SMA", "EMA", "VWAP", "MACD", "AROON", "BBANDS", "AD", "OBV")

WINDOW_INDICATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "SMA": wi.sma,
    "WMA": wi.wma,
    "TRIMA": wi.trima,
    "WILLR": wi.willr,
    "APO": wi.apo,
    "PPO": wi.ppo,
    "MOM": wi.mom,
    "BOP": wi.bop,
    "CMO": wi.cmo,
    "ROC": wi.roc,
    "ROCR": wi.rocr,
    "AROON": wi.aroon,
    "AROONOSC": wi.aroonosc,
    "MFI": wi.mfi,
    "ULTOSC": wi.ultosc,
    "BBANDS": wi.bbands,
    "MIDPOINT": wi.midpoint,
    "MIDPRICE": wi.midprice,
    "TRANGE": wi.trange,
    "AD": wi.ad,
    "OBV": wi.obv,
}

HILBERT_INDICATORS = ("MAMA", "HT_TRENDLINE", "HT_SINE", "HT_TRENDMODE", "HT_DCPERIOD",
                      "HT_DCPHASE", "HT_PHASOR")

# VWAP needs intraday bars and is attached separately (see ``operators.bars.weekly_vwap``).
EXTERNAL_INDICATORS = ("VWAP",)


def indicator_columns(names: Iterable[str]) -> list[str]:
    return [c for name in names for c in INDICATOR_COLUMNS[name.upper()]]


def add_indicators(bars: DataFrame, names: Iterable[str], n: int = 10, x: str = "open",
                   settings: Mapping[str, Mapping[str, Any]] | None = None) -> DataFrame:
    """Add the columns of every named indicator (except VWAP) to weekly ``bars``.

    ``n`` (rows) and ``x`` (price series) go to every indicator that has them; ``settings``
    holds further arguments by indicator name, such as ``{"MACD": {"fast": 6, "slow": 13}}``.
    The Hilbert indicators are computed together, so they share the settings of ``MAMA``.
    """
    names = [name.upper() for name in names]
    settings = {name.upper(): dict(own) for name, own in (settings or {}).items()}
    unknown = [name for name in [*names, *settings] if name not in INDICATOR_COLUMNS]
    if unknown:
        raise KeyError(f"unknown indicators: {unknown}")
    df = bars
    for name in names:
        if name in WINDOW_INDICATORS:
            indicator = WINDOW_INDICATORS[name]
            shared = {k: v for k, v in (("n", n), ("x", x)) if k in signature(indicator).parameters}
            df = indicator(df, **(shared | settings.get(name, {})))
    recursive_outputs = [
        c for name in names
        if name not in WINDOW_INDICATORS and name not in EXTERNAL_INDICATORS
        for c in INDICATOR_COLUMNS[name]
    ]
    if recursive_outputs:
        own = {OUTPUT_TO_KERNEL[INDICATOR_COLUMNS[name][0]]: kwargs
               for name, kwargs in settings.items()
               if INDICATOR_COLUMNS[name][0] in OUTPUT_TO_KERNEL}
        df = scan(df, recursive_outputs, n, x, own)
    return df


__all__ = [
    "ALL_INDICATORS",
    "INDICATOR_COLUMNS",
    "KERNELS",
    "TREND_INDICATORS",
    "add_indicators",
    "indicator_columns",
    "scan",
]
