"""Kernels for indicators whose value feeds back into itself.

These are small NumPy/Python functions over one symbol's bars in time order. They run inside
the per-symbol grouped pass in ``scan.py``; a symbol's weekly history has one row per week of
the span, so each call sees a bounded array.

Conventions: arrays are float64 with NaN for missing; rows are numbered from 1 in docstrings
(index ``r - 1`` in code). ``EMA(s, n)`` uses weight ``2 / (n + 1)`` and starts from the mean of
the first ``n`` non-missing inputs, at the row of the n-th one. Wilder smoothing starts from a
plain sum or mean and then decays by ``1 / n``. After warm-up a zero denominator gives 0.
"""

from __future__ import annotations

import math

import numpy as np

NAN = float("nan")


def _nan_array(n: int) -> np.ndarray:
    return np.full(n, np.nan)


def ema(s: np.ndarray, n: int, alpha: float | None = None) -> np.ndarray:
    """Exponential moving average seeded with the mean of the first ``n`` present values."""
    a = 2.0 / (n + 1) if alpha is None else alpha
    out = _nan_array(len(s))
    present = np.flatnonzero(~np.isnan(s))
    if len(present) < n:
        return out
    start = int(present[n - 1])
    e = float(np.mean(s[present[:n]]))
    out[start] = e
    values = s.tolist()
    for r in range(start + 1, len(values)):
        v = values[r]
        if v == v:
            e = e + a * (v - e)
            out[r] = e
    return out


def dema(x: np.ndarray, n: int = 10) -> np.ndarray:
    e1 = ema(x, n)
    return 2.0 * e1 - ema(e1, n)


def tema(x: np.ndarray, n: int = 10) -> np.ndarray:
    e1 = ema(x, n)
    e2 = ema(e1, n)
    return 3.0 * e1 - 3.0 * e2 + ema(e2, n)


def t3(x: np.ndarray, n: int = 10, v: float = 0.7) -> np.ndarray:
    """Tillson T3: a weighted sum of the 3rd to 6th nested EMAs with volume factor ``v``."""
    e = [x]
    for _ in range(6):
        e.append(ema(e[-1], n))
    c1 = -v ** 3
    c2 = 3 * v ** 2 + 3 * v ** 3
    c3 = -6 * v ** 2 - 3 * v - 3 * v ** 3
    c4 = 1 + 3 * v + v ** 3 + 3 * v ** 2
    return c1 * e[6] + c2 * e[5] + c3 * e[4] + c4 * e[3]


def macd(x: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal line and histogram."""
    line = ema(x, fast) - ema(x, slow)
    sig = ema(line, signal)
    return line, sig, line - sig


def trix(x: np.ndarray, n: int = 10) -> np.ndarray:
    """One-bar percent change of the triple EMA; 0 when the previous value is 0."""
    e3 = ema(ema(ema(x, n), n), n)
    out = _nan_array(len(x))
    prev = e3[:-1]
    cur = e3[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        change = np.where(prev == 0, 0.0, 100.0 * (cur - prev) / prev)
    out[1:] = np.where(np.isnan(prev) | np.isnan(cur), np.nan, change)
    return out


def kama(x: np.ndarray, n: int = 10, fast: int = 2, slow: int = 30) -> np.ndarray:
    """Kaufman adaptive moving average; the state starts as ``x`` at row n, output from n+1."""
    out = _nan_array(len(x))
    if len(x) <= n:
        return out
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)
    xs = x.tolist()
    change = np.abs(np.diff(x, prepend=np.nan)).tolist()
    k = xs[n - 1]
    for r in range(n, len(xs)):
        noise = sum(change[r - n + 1:r + 1])
        er = 0.0 if noise == 0 else abs(xs[r] - xs[r - n]) / noise
        c = (er * (fast_sc - slow_sc) + slow_sc) ** 2
        k = k + c * (xs[r] - k)
        out[r] = k
    return out


def directional_moves(high: np.ndarray, low: np.ndarray):
    """Per-row plus and minus directional movement ``u`` and ``d`` (row 1 is NaN)."""
    up = np.diff(high, prepend=np.nan)
    down = -np.diff(low, prepend=np.nan)
    u = np.where((up > 0) & (up > down), up, 0.0)
    d = np.where((down > 0) & (down > up), down, 0.0)
    u[0] = d[0] = np.nan
    return u, d


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    pc = np.concatenate([[np.nan], close[:-1]])
    return np.maximum(high - low, np.maximum(np.abs(high - pc), np.abs(low - pc)))


def wilder_sum(v: np.ndarray, n: int) -> np.ndarray:
    """Row n+1: sum of rows 2..n+1; then ``s = s - s / n + v``."""
    out = _nan_array(len(v))
    if len(v) <= n:
        return out
    s = float(np.sum(v[1:n + 1]))
    out[n] = s
    vs = v.tolist()
    for r in range(n + 1, len(vs)):
        s = s - s / n + vs[r]
        out[r] = s
    return out


def wilder_mean(v: np.ndarray, n: int, first: int) -> np.ndarray:
    """Row ``first + n - 1``: mean of ``n`` rows from ``first`` (0-based); then
    ``m = m + (v - m) / n``."""
    out = _nan_array(len(v))
    start = first + n - 1
    if len(v) <= start:
        return out
    m = float(np.mean(v[first:start + 1]))
    out[start] = m
    vs = v.tolist()
    for r in range(start + 1, len(vs)):
        m = m + (vs[r] - m) / n
        out[r] = m
    return out


def plus_dm(high, low, n: int = 10) -> np.ndarray:
    return wilder_sum(directional_moves(high, low)[0], n)


def minus_dm(high, low, n: int = 10) -> np.ndarray:
    return wilder_sum(directional_moves(high, low)[1], n)


def atr(high, low, close, n: int = 10) -> np.ndarray:
    """Average true range: mean of rows 2..n+1, then Wilder smoothing."""
    return wilder_mean(true_range(high, low, close), n, first=1)


def _ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(den == 0, 0.0, num / den)
    return np.where(np.isnan(num) | np.isnan(den), np.nan, out)


def plus_di(high, low, close, n: int = 10) -> np.ndarray:
    return 100.0 * _ratio(plus_dm(high, low, n), n * atr(high, low, close, n))


def minus_di(high, low, close, n: int = 10) -> np.ndarray:
    return 100.0 * _ratio(minus_dm(high, low, n), n * atr(high, low, close, n))


def dx(high, low, close, n: int = 10) -> np.ndarray:
    p, m = plus_di(high, low, close, n), minus_di(high, low, close, n)
    return 100.0 * _ratio(np.abs(p - m), p + m)


def adx(high, low, close, n: int = 10) -> np.ndarray:
    """Mean of the first ``n`` DX values (rows n+1..2n), then Wilder smoothing."""
    return wilder_mean(dx(high, low, close, n), n, first=n)


def adxr(high, low, close, n: int = 10) -> np.ndarray:
    """``(ADX + ADX n rows earlier) / 2``, from row 3n."""
    a = adx(high, low, close, n)
    out = _nan_array(len(a))
    out[n:] = (a[n:] + a[:-n]) / 2.0
    return out


def natr(high, low, close, n: int = 10) -> np.ndarray:
    return 100.0 * _ratio(atr(high, low, close, n), close)


def ad_line(high, low, close, volume) -> np.ndarray:
    """Accumulation/distribution line (running sum from row 1)."""
    mfv = volume * _ratio((close - low) - (high - close), high - low)
    return np.cumsum(mfv)


def adosc(high, low, close, volume, fast: int = 3, slow: int = 10) -> np.ndarray:
    line = ad_line(high, low, close, volume)
    return ema(line, fast) - ema(line, slow)


def sar(high: np.ndarray, low: np.ndarray, step: float = 0.02, limit: float = 0.2) -> np.ndarray:
    """Parabolic stop and reverse (Wilder), emitted from row 2.

    Starts short when row 2 has a positive minus directional move, else long. Each bar: a
    touch of the stop reverses; otherwise a new extreme advances the acceleration factor. The
    next stop moves toward the extreme and is kept outside this and the previous bar's range.
    """
    size = len(high)
    out = _nan_array(size)
    if size < 2:
        return out
    hs, ls = high.tolist(), low.tolist()
    up, down = hs[1] - hs[0], ls[0] - ls[1]
    is_long = not (down > 0 and down > up)
    if is_long:
        stop, ext = ls[0], hs[1]
    else:
        stop, ext = hs[0], ls[1]
    f = step
    for r in range(1, size):
        h, lo = hs[r], ls[r]
        if is_long:
            if lo <= stop:
                is_long, stop, ext, f = False, max(ext, h), lo, step
            elif h > ext:
                ext, f = h, min(f + step, limit)
        else:
            if h >= stop:
                is_long, stop, ext, f = True, min(ext, lo), h, step
            elif lo < ext:
                ext, f = lo, min(f + step, limit)
        out[r] = stop
        nxt = stop + f * (ext - stop)
        if is_long:
            nxt = min(nxt, lo, ls[r - 1])
        else:
            nxt = max(nxt, h, hs[r - 1])
        stop = nxt
    return out


def is_finite(v: float) -> bool:
    return not (math.isnan(v) or math.isinf(v))
