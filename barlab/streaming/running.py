"""Indicators brought forward by one bar at a time, from the last bars and a few running values.

What is kept for a symbol, and the work for a new bar, is the same after ten bars as after ten
thousand. Values equal those of the batch indicators, which see the whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

#: Bars kept for each symbol: the longest window of an indicator below, and one before it.
KEPT = 12
#: Rows of the kept bars.
OPEN, HIGH, LOW, CLOSE, VOLUME = range(5)

NAN = float("nan")
N = 10


class Average:
    """Exponential average with weight 2 / (n + 1), or ``weight``, that begins with the mean of the first
    ``n`` values. Missing values are passed over."""

    def __init__(self, n: int, weight: float | None = None):
        self.n, self.weight = n, weight or 2.0 / (n + 1)
        self.seen, self.value = 0.0, 0.0

    def add(self, v: float) -> float:
        if v != v:
            return NAN
        if self.seen >= self.n:
            self.value += self.weight * (v - self.value)
            return self.value
        self.seen += 1
        self.value += (v - self.value) / self.seen
        return self.value if self.seen == self.n else NAN


class Total:
    """Running sum; ``seen`` counts its values."""

    def __init__(self) -> None:
        self.seen, self.value = 0.0, 0.0

    def add(self, v: float) -> float:
        self.seen += 1
        self.value += v
        return self.value


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def _macd(b: np.ndarray, fast: Average, slow: Average, signal: Average) -> tuple[float, ...]:
    line = fast.add(b[OPEN, -1]) - slow.add(b[OPEN, -1])
    average = signal.add(line)
    return line, average, line - average


def _trix(b: np.ndarray, *averages: Average) -> tuple[float]:
    before = averages[-1].value if averages[-1].seen == N else NAN
    value = b[OPEN, -1]
    for average in averages:
        value = average.add(value)
    return (_ratio(100.0 * (value - before), before) if value == value and before == before else NAN,)


def _aroon(b: np.ndarray) -> tuple[float, float]:
    if b.shape[1] <= N:
        return NAN, NAN
    age = [int(np.argmax(side[: -N - 2 : -1])) for side in (b[HIGH], -b[LOW])]
    return tuple(100.0 * (N - k) / N for k in age)


def _bands(b: np.ndarray) -> tuple[float, float, float]:
    if b.shape[1] < N:
        return NAN, NAN, NAN
    mean, width = b[OPEN, -N:].mean(), 2.0 * b[OPEN, -N:].std()
    return mean - width, mean, mean + width


def _flow(b: np.ndarray) -> float:
    _, high, low, close, volume = b[:, -1]
    return volume * _ratio((close - low) - (high - close), high - low)


def _true_range(b: np.ndarray) -> float:
    if b.shape[1] < 2:
        return NAN
    high, low, before = b[HIGH, -1], b[LOW, -1], b[CLOSE, -2]
    return max(high - low, abs(high - before), abs(low - before))


def _volume_step(b: np.ndarray) -> float:
    return b[VOLUME, -1] * (np.sign(b[CLOSE, -1] - b[CLOSE, -2]) if b.shape[1] > 1 else 1.0)


def _oscillator(b: np.ndarray, line: Total, fast: Average, slow: Average) -> tuple[float]:
    value = line.add(_flow(b))
    return (fast.add(value) - slow.add(value),)


def _double(b: np.ndarray, first: Average, second: Average) -> tuple[float]:
    value = first.add(b[OPEN, -1])
    return (2.0 * value - second.add(value),)


def _triple(b: np.ndarray, first: Average, second: Average, third: Average) -> tuple[float]:
    one = first.add(b[OPEN, -1])
    two = second.add(one)
    return (3.0 * one - 3.0 * two + third.add(two),)


def _averages(*lengths: int) -> Callable[[], list]:
    return lambda: [Average(n) for n in lengths]


#: For each indicator, what it keeps running, and its values for the newest of the kept bars.
STEPS: dict[str, tuple[Callable[[], list], Callable[..., Sequence[float]]]] = {
    "SMA": (list, lambda b: (_bands(b)[1],)),
    "EMA": (_averages(N), lambda b, e: (e.add(b[OPEN, -1]),)),
    "DEMA": (_averages(N, N), _double),
    "TEMA": (_averages(N, N, N), _triple),
    "MACD": (_averages(12, 26, 9), _macd),
    "TRIX": (_averages(N, N, N), _trix),
    "MOM": (list, lambda b: (b[OPEN, -1] - b[OPEN, -1 - N] if b.shape[1] > N else NAN,)),
    "AROON": (list, _aroon),
    "AROONOSC": (list, lambda b: (_aroon(b)[0] - _aroon(b)[1],)),
    "BBANDS": (list, _bands),
    "TRANGE": (list, lambda b: (_true_range(b),)),
    "ATR": (lambda: [Average(N, 1.0 / N)], lambda b, e: (e.add(_true_range(b)),)),
    "NATR": (lambda: [Average(N, 1.0 / N)], lambda b, e: (100.0 * _ratio(e.add(_true_range(b)), b[CLOSE, -1]),)),
    "AD": (lambda: [Total()], lambda b, t: (t.add(_flow(b)),)),
    "ADOSC": (lambda: [Total(), Average(3), Average(N)], _oscillator),
    "OBV": (lambda: [Total()], lambda b, t: (t.add(_volume_step(b)),)),
}


class RunningIndicators:
    """The named indicators of one symbol. ``bars`` and ``running`` are all that has to be stored."""

    def __init__(self, names: Sequence[str], bars: Sequence[float] = (), running: Sequence[float] = ()):
        unknown = [name for name in names if name not in STEPS]
        if unknown:
            raise KeyError(f"indicators that can't be brought forward bar by bar: {unknown}")
        self.parts = [(STEPS[name][1], STEPS[name][0]()) for name in names]
        self._kept = np.array(bars, dtype="float64").reshape(5, -1)
        values = iter(running)
        for kept in (part for _, parts in self.parts for part in parts):
            kept.seen, kept.value = next(values, 0.0), next(values, 0.0)

    def add(self, bar: Sequence[float]) -> list[float]:
        """Open, high, low, close and volume of the next bar; returns its indicator values."""
        self._kept = np.column_stack([self._kept, bar])[:, -KEPT:]
        return [float(v) for step, parts in self.parts for v in step(self._kept, *parts)]

    @property
    def bars(self) -> list[float]:
        return self._kept.ravel().tolist()

    @property
    def running(self) -> list[float]:
        return [float(v) for _, parts in self.parts for part in parts for v in (part.seen, part.value)]

