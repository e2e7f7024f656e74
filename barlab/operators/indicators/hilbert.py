"""Hilbert-transform cycle indicators (Ehlers, "Rocket Science for Traders", 2001).

One pass over a symbol's series computes the shared core: a 4-bar weighted smoother, a
Hilbert discriminator whose gain adapts to the measured period, the in-phase and quadrature
components, the smoothed dominant cycle period, and from those the cycle phase, the sine
waves, the instantaneous trendline, the trend/cycle mode and the MESA adaptive averages.

Angles are in degrees. The recursion starts at row 4; earlier state is 0, except that the
adaptive averages start equal to the input.
"""

from __future__ import annotations

import math

import numpy as np

# Hilbert discriminator taps and the period-dependent gain (published constants).
HT_A, HT_B = 0.0962, 0.5769
GAIN_SLOPE, GAIN_BASE = 0.075, 0.54

# First row (numbered from 1) at which each output is reported.
FIRST_ROW = {
    "mama": 33, "fama": 33, "ht_dcperiod": 33, "ht_inphase": 33, "ht_quadrature": 33,
    "ht_trendline": 64, "ht_sine": 64, "ht_lead_sine": 64, "ht_trendmode": 64,
    "ht_dcphase": 64,
}

OUTPUTS = tuple(FIRST_ROW)


def _deg_atan(v: float) -> float:
    return math.degrees(math.atan(v))


def hilbert_core(x: np.ndarray, fast: float = 0.5, slow: float = 0.05) -> dict[str, np.ndarray]:
    """All Hilbert outputs for one series, NaN before each output's first row."""
    size = len(x)
    xs = [float(v) for v in x]
    out = {k: np.full(size, np.nan) for k in OUTPUTS}
    if size == 0:
        return out

    sm = [0.0] * size
    det = [0.0] * size
    q1 = [0.0] * size
    i1 = [0.0] * size
    ji = [0.0] * size
    jq = [0.0] * size
    i2 = [0.0] * size
    q2 = [0.0] * size
    re = [0.0] * size
    im = [0.0] * size
    period = [0.0] * size
    smooth_period = [0.0] * size
    phase = [0.0] * size
    mama = list(xs)
    fama = list(xs)
    it = [0.0] * size
    dc_phase = [0.0] * size
    sine = [0.0] * size
    lead = [0.0] * size
    days_in_trend = 0

    def at(series, i):
        return series[i] if i >= 0 else 0.0

    def ht(series, i, gain):
        return (HT_A * at(series, i) + HT_B * at(series, i - 2)
                - HT_B * at(series, i - 4) - HT_A * at(series, i - 6)) * gain

    for i in range(3, size):
        sm[i] = (4 * xs[i] + 3 * xs[i - 1] + 2 * xs[i - 2] + xs[i - 3]) / 10.0
        gain = GAIN_SLOPE * period[i - 1] + GAIN_BASE
        det[i] = ht(sm, i, gain)
        q1[i] = ht(det, i, gain)
        i1[i] = at(det, i - 3)
        ji[i] = ht(i1, i, gain)
        jq[i] = ht(q1, i, gain)
        i2[i] = 0.2 * (i1[i] - jq[i]) + 0.8 * i2[i - 1]
        q2[i] = 0.2 * (q1[i] + ji[i]) + 0.8 * q2[i - 1]
        re[i] = 0.2 * (i2[i] * i2[i - 1] + q2[i] * q2[i - 1]) + 0.8 * re[i - 1]
        im[i] = 0.2 * (i2[i] * q2[i - 1] - q2[i] * i2[i - 1]) + 0.8 * im[i - 1]

        prev_p = period[i - 1]
        raw = prev_p
        if im[i] != 0.0 and re[i] != 0.0:
            angle = _deg_atan(im[i] / re[i])
            if angle != 0.0:
                raw = 360.0 / angle
        raw = min(max(raw, 0.67 * prev_p), 1.5 * prev_p)
        raw = min(max(raw, 6.0), 50.0)
        period[i] = 0.2 * raw + 0.8 * prev_p
        smooth_period[i] = 0.33 * period[i] + 0.67 * smooth_period[i - 1]

        # MESA adaptive moving average
        phase[i] = _deg_atan(q1[i] / i1[i]) if i1[i] != 0.0 else phase[i - 1]
        delta = max(1.0, phase[i - 1] - phase[i])
        alpha = max(slow, fast / delta)
        mama[i] = alpha * xs[i] + (1 - alpha) * mama[i - 1]
        fama[i] = 0.5 * alpha * mama[i] + (1 - 0.5 * alpha) * fama[i - 1]

        # dominant cycle phase from a DFT of the smoothed series over one period
        sp = smooth_period[i]
        cycle = max(1, int(math.floor(sp + 0.5)))
        real_part = imag_part = 0.0
        for k in range(cycle):
            if i - k < 0:
                break
            ang = math.radians(360.0 * k / cycle)
            real_part += math.sin(ang) * sm[i - k]
            imag_part += math.cos(ang) * sm[i - k]
        if imag_part != 0.0:
            dc = _deg_atan(real_part / imag_part)
        else:
            dc = 90.0 * math.copysign(1.0, real_part) if real_part != 0.0 else 0.0
        dc += 90.0
        if sp > 0:
            dc += 360.0 / sp
        if imag_part < 0:
            dc += 180.0
        if dc > 315.0:
            dc -= 360.0
        dc_phase[i] = dc
        sine[i] = math.sin(math.radians(dc))
        lead[i] = math.sin(math.radians(dc + 45.0))

        # instantaneous trendline: mean over one period, then the 4-bar smoother
        start = max(0, i - cycle + 1)
        it[i] = sum(xs[start:i + 1]) / (i + 1 - start)
        trendline = (4 * it[i] + 3 * at(it, i - 1) + 2 * at(it, i - 2) + at(it, i - 3)) / 10.0

        # trend (1) versus cycle (0) mode
        trend = 1
        crossed = ((sine[i] > lead[i] and sine[i - 1] <= lead[i - 1])
                   or (sine[i] < lead[i] and sine[i - 1] >= lead[i - 1]))
        if crossed:
            days_in_trend = 0
            trend = 0
        days_in_trend += 1
        if days_in_trend < 0.5 * sp:
            trend = 0
        step = dc_phase[i] - dc_phase[i - 1]
        if sp > 0 and 0.67 * 360.0 / sp < step < 1.5 * 360.0 / sp:
            trend = 0
        if trendline != 0.0 and abs((sm[i] - trendline) / trendline) >= 0.015:
            trend = 1

        values = {
            "mama": mama[i], "fama": fama[i], "ht_dcperiod": sp,
            "ht_inphase": i1[i], "ht_quadrature": q1[i], "ht_trendline": trendline,
            "ht_sine": sine[i], "ht_lead_sine": lead[i], "ht_trendmode": float(trend),
            "ht_dcphase": dc,
        }
        for name, v in values.items():
            if i + 1 >= FIRST_ROW[name]:
                out[name][i] = v
    return out
