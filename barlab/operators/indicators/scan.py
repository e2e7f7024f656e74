"""The per-symbol recurrence pass.

Recursive indicators (EMA family, Wilder smoothing, KAMA, SAR, the Hilbert set) cannot be
written as window frames. They are computed together in one ``groupBy("symbol")
.applyInPandas`` pass: one shuffle by symbol, one Arrow batch per symbol, and every requested
kernel runs over the same sorted arrays. Only the requested outputs are computed, because
Catalyst cannot prune columns through a Python function.

Group size: a weekly bar series has one row per week of the span, so a group is bounded by
the span however many trades a symbol has. This pass is meant for weekly (or coarser) bars.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barlab.operators.indicators import hilbert, recursive
from barlab.session import ship_package

Arrays = dict[str, np.ndarray]


def _k_ema(a: Arrays, n: int, x: str):
    return {"ema": recursive.ema(a[x], n)}


def _k_dema(a, n, x):
    return {"dema": recursive.dema(a[x], n)}


def _k_tema(a, n, x):
    return {"tema": recursive.tema(a[x], n)}


def _k_t3(a, n, x, **own):
    return {"t3": recursive.t3(a[x], n, **own)}


def _k_kama(a, n, x, **own):
    return {"kama": recursive.kama(a[x], n, **own)}


def _k_macd(a, n, x, **own):
    line, sig, hist = recursive.macd(a[x], **own)
    return {"macd": line, "macd_signal": sig, "macd_hist": hist}


def _k_trix(a, n, x):
    return {"trix": recursive.trix(a[x], n)}


def _hlc(a):
    return a["high"], a["low"], a["close"]


def _k_adxr(a, n, x):
    return {"adxr": recursive.adxr(*_hlc(a), n)}


def _k_dx(a, n, x):
    return {"dx": recursive.dx(*_hlc(a), n)}


def _k_plus_di(a, n, x):
    return {"plus_di": recursive.plus_di(*_hlc(a), n)}


def _k_minus_di(a, n, x):
    return {"minus_di": recursive.minus_di(*_hlc(a), n)}


def _k_plus_dm(a, n, x):
    return {"plus_dm": recursive.plus_dm(a["high"], a["low"], n)}


def _k_minus_dm(a, n, x):
    return {"minus_dm": recursive.minus_dm(a["high"], a["low"], n)}


def _k_atr(a, n, x):
    return {"atr": recursive.atr(*_hlc(a), n)}


def _k_natr(a, n, x):
    return {"natr": recursive.natr(*_hlc(a), n)}


def _k_adosc(a, n, x, **own):
    return {"adosc": recursive.adosc(*_hlc(a), a["volume"], **own)}


def _k_sar(a, n, x, **own):
    return {"sar": recursive.sar(a["high"], a["low"], **own)}


def _k_hilbert(a, n, x, **own):
    return hilbert.hilbert_core(a[x], **own)


# kernel name -> (output columns, function(arrays, n, x, **settings) -> {column: array})
KERNELS: dict[str, tuple[tuple[str, ...], Callable]] = {
    "ema": (("ema",), _k_ema),
    "dema": (("dema",), _k_dema),
    "tema": (("tema",), _k_tema),
    "t3": (("t3",), _k_t3),
    "kama": (("kama",), _k_kama),
    "macd": (("macd", "macd_signal", "macd_hist"), _k_macd),
    "trix": (("trix",), _k_trix),
    "adxr": (("adxr",), _k_adxr),
    "dx": (("dx",), _k_dx),
    "plus_di": (("plus_di",), _k_plus_di),
    "minus_di": (("minus_di",), _k_minus_di),
    "plus_dm": (("plus_dm",), _k_plus_dm),
    "minus_dm": (("minus_dm",), _k_minus_dm),
    "atr": (("atr",), _k_atr),
    "natr": (("natr",), _k_natr),
    "adosc": (("adosc",), _k_adosc),
    "sar": (("sar",), _k_sar),
    "hilbert": (hilbert.OUTPUTS, _k_hilbert),
}

OUTPUT_TO_KERNEL = {col: k for k, (cols, _f) in KERNELS.items() for col in cols}

INT_OUTPUTS = {"ht_trendmode"}


def scan_columns(names: Iterable[str]) -> list[str]:
    """The output columns a list of scan outputs or kernel names resolves to, in order."""
    cols: list[str] = []
    for name in names:
        group = KERNELS[name][0] if name in KERNELS else (name,)
        for c in group:
            if c not in OUTPUT_TO_KERNEL:
                raise KeyError(f"unknown recursive indicator output: {c}")
            if c not in cols:
                cols.append(c)
    return cols


def scan(bars: DataFrame, outputs: Iterable[str], n: int = 10, x: str = "open",
         settings: Mapping[str, Mapping[str, Any]] | None = None) -> DataFrame:
    """Add recursive indicator columns to ``bars`` in one grouped pass per symbol.

    ``outputs`` lists output columns (``macd_signal``) or kernel names (``macd``,
    ``hilbert``). ``settings`` holds a kernel's own arguments by its name, ``n`` and ``x``
    included. All input columns pass through unchanged.
    """
    cols = scan_columns(outputs)
    kernels = list(dict.fromkeys(OUTPUT_TO_KERNEL[c] for c in cols))
    arguments = {k: {"n": n, "x": x} | dict((settings or {}).get(k, {})) for k in kernels}
    ship_package(bars.sparkSession)
    fields = list(bars.schema.fields) + [
        T.StructField(c, T.IntegerType() if c in INT_OUTPUTS else T.DoubleType()) for c in cols
    ]
    schema = T.StructType(fields)
    passthrough = list(bars.columns)
    numeric = [c for c in ("open", "high", "low", "close", "volume") if c in passthrough]

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        arrays = {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in numeric}
        for k in kernels:
            result = KERNELS[k][1](arrays, **arguments[k])
            for c in KERNELS[k][0]:
                if c in cols:
                    values = result[c]
                    if c in INT_OUTPUTS:
                        pdf[c] = pd.array(
                            [None if np.isnan(v) else int(v) for v in values], dtype="Int32")
                    else:
                        pdf[c] = values
        return pdf[passthrough + cols]

    return bars.groupBy("symbol").applyInPandas(per_symbol, schema)
