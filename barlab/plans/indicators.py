"""One job per technical indicator over weekly bars from the trade feed.

Each job returns ``symbol, ts`` and the indicator's columns for every weekly bar (NULL during
warm-up). Bars are as traded; only the label uses adjusted prices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlab.operators.indicators import INDICATOR_COLUMNS, add_indicators
from barlab.plans.bars import WEEKLY_BARS_CTE, load_weekly_bars

IndicatorJob = Callable[[SparkSession, str], DataFrame]


def indicator_frame(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Weekly bars with one indicator's columns: ``symbol, ts, <columns>``."""
    cols = list(INDICATOR_COLUMNS[name.upper()])
    df = add_indicators(load_weekly_bars(spark, data_dir), [name])
    return df.select("symbol", "ts", *cols)


def _job(name: str) -> IndicatorJob:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return indicator_frame(spark, data_dir, name)

    cols = ", ".join(INDICATOR_COLUMNS[name])
    run.__name__ = f"run_{name.lower()}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Indicator {name} per symbol and weekly bar: symbol, ts, {cols}."
    return run


run_sma = _job("SMA")
run_ema = _job("EMA")
run_wma = _job("WMA")
run_dema = _job("DEMA")
run_tema = _job("TEMA")
run_trima = _job("TRIMA")
run_kama = _job("KAMA")
run_mama = _job("MAMA")
run_t3 = _job("T3")
run_macd = _job("MACD")
run_willr = _job("WILLR")
run_adxr = _job("ADXR")
run_apo = _job("APO")
run_ppo = _job("PPO")
run_mom = _job("MOM")
run_bop = _job("BOP")
run_cmo = _job("CMO")
run_roc = _job("ROC")
run_rocr = _job("ROCR")
run_aroon = _job("AROON")
run_aroonosc = _job("AROONOSC")
run_mfi = _job("MFI")
run_trix = _job("TRIX")
run_ultosc = _job("ULTOSC")
run_dx = _job("DX")
run_minus_di = _job("MINUS_DI")
run_plus_di = _job("PLUS_DI")
run_minus_dm = _job("MINUS_DM")
run_plus_dm = _job("PLUS_DM")
run_bbands = _job("BBANDS")
run_midpoint = _job("MIDPOINT")
run_midprice = _job("MIDPRICE")
run_sar = _job("SAR")
run_trange = _job("TRANGE")
run_atr = _job("ATR")
run_natr = _job("NATR")
run_ad = _job("AD")
run_adosc = _job("ADOSC")
run_obv = _job("OBV")
run_ht_trendline = _job("HT_TRENDLINE")
run_ht_sine = _job("HT_SINE")
run_ht_trendmode = _job("HT_TRENDMODE")
run_ht_dcperiod = _job("HT_DCPERIOD")
run_ht_dcphase = _job("HT_DCPHASE")
run_ht_phasor = _job("HT_PHASOR")


# Equivalent SQL (DuckDB) of the window indicators, over the input tables registered under
# their own names. Rows are numbered per symbol (rn); each indicator masks its warm-up.


NUMBERED_CTE = WEEKLY_BARS_CTE + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc
    FROM weekly
)"""


def _window_sql(select: str, extra_cte: str = "", source: str = "numbered") -> str:
    return ("WITH" + NUMBERED_CTE + extra_cte + "\nSELECT symbol, ts, " + select
            + f"\nFROM {source}\nWINDOW w AS (PARTITION BY symbol ORDER BY ts)")


def _frame(n: int) -> str:
    return f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


SMA_SQL = _window_sql(f"CASE WHEN rn >= 10 THEN avg(open) OVER {_frame(10)} END AS sma")

WMA_SQL = _window_sql(
    "CASE WHEN rn >= 10 THEN ("
    + " + ".join(f"{10 - k} * lag(open, {k}) OVER w" for k in range(10))
    + ") / 55.0 END AS wma")

TRIMA_SQL = _window_sql(
    f"CASE WHEN rn >= 10 THEN avg(inner_ma) OVER {_frame(5)} END AS trima",
    extra_cte=f""",
inner_avg AS (
    SELECT symbol, ts, rn, CASE WHEN rn >= 6 THEN avg(open) OVER {_frame(6)} END AS inner_ma
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)""", source="inner_avg")

WILLR_SQL = _window_sql(
    f"CASE WHEN rn >= 10 THEN CASE WHEN max(high) OVER {_frame(10)} = min(low) OVER {_frame(10)}"
    f" THEN 0.0 ELSE -100.0 * (max(high) OVER {_frame(10)} - close)"
    f" / (max(high) OVER {_frame(10)} - min(low) OVER {_frame(10)}) END END AS willr")

APO_SQL = _window_sql(
    f"CASE WHEN rn >= 26 THEN avg(open) OVER {_frame(12)} - avg(open) OVER {_frame(26)} END"
    " AS apo")

PPO_SQL = _window_sql(
    f"CASE WHEN rn >= 26 THEN CASE WHEN avg(open) OVER {_frame(26)} = 0 THEN 0.0 ELSE"
    f" 100.0 * (avg(open) OVER {_frame(12)} - avg(open) OVER {_frame(26)})"
    f" / avg(open) OVER {_frame(26)} END END AS ppo")

MOM_SQL = _window_sql("open - lag(open, 10) OVER w AS mom")

ROC_SQL = _window_sql(
    "CASE WHEN lag(open, 10) OVER w = 0 THEN 0.0"
    " ELSE 100.0 * (open - lag(open, 10) OVER w) / lag(open, 10) OVER w END AS roc")

ROCR_SQL = _window_sql(
    "CASE WHEN lag(open, 10) OVER w = 0 THEN 0.0"
    " ELSE open / lag(open, 10) OVER w END AS rocr")

BOP_SQL = _window_sql(
    "CASE WHEN high = low THEN 0.0 ELSE (close - open) / (high - low) END AS bop")

CMO_SQL = _window_sql(
    f"CASE WHEN rn > 10 THEN CASE WHEN sum(greatest(d, 0.0)) OVER {_frame(10)}"
    f" + sum(greatest(-d, 0.0)) OVER {_frame(10)} = 0 THEN 0.0 ELSE"
    f" 100.0 * (sum(greatest(d, 0.0)) OVER {_frame(10)} - sum(greatest(-d, 0.0)) OVER {_frame(10)})"
    f" / (sum(greatest(d, 0.0)) OVER {_frame(10)} + sum(greatest(-d, 0.0)) OVER {_frame(10)})"
    " END END AS cmo",
    extra_cte=""",
changes AS (
    SELECT *, open - lag(open) OVER (PARTITION BY symbol ORDER BY ts) AS d FROM numbered
)""", source="changes")

MFI_SQL = _window_sql(
    f"CASE WHEN rn > 10 THEN CASE WHEN sum(pos) OVER {_frame(10)} + sum(neg) OVER {_frame(10)} = 0"
    f" THEN 0.0 ELSE 100.0 * sum(pos) OVER {_frame(10)}"
    f" / (sum(pos) OVER {_frame(10)} + sum(neg) OVER {_frame(10)}) END END AS mfi",
    extra_cte=""",
typical AS (
    SELECT *, (high + low + close) / 3.0 AS tp FROM numbered
),
flows AS (
    SELECT *,
           CASE WHEN tp > lag(tp) OVER (PARTITION BY symbol ORDER BY ts) THEN tp * volume
                ELSE 0.0 END AS pos,
           CASE WHEN tp < lag(tp) OVER (PARTITION BY symbol ORDER BY ts) THEN tp * volume
                ELSE 0.0 END AS neg
    FROM typical
)""", source="flows")


def _ultosc_avg(k: int) -> str:
    return (f"CASE WHEN sum(tr) OVER {_frame(k)} = 0 THEN 0.0"
            f" ELSE sum(bp) OVER {_frame(k)} / sum(tr) OVER {_frame(k)} END")


ULTOSC_SQL = _window_sql(
    f"CASE WHEN rn >= 29 THEN 100.0 * (4.0 * {_ultosc_avg(7)} + 2.0 * {_ultosc_avg(14)}"
    f" + {_ultosc_avg(28)}) / 7.0 END AS ultosc",
    extra_cte=""",
pressure AS (
    SELECT *, CASE WHEN pc IS NOT NULL THEN close - least(low, pc) END AS bp,
           CASE WHEN pc IS NOT NULL THEN greatest(high, pc) - least(low, pc) END AS tr
    FROM numbered
)""", source="pressure")

BBANDS_SQL = _window_sql(
    f"CASE WHEN rn >= 10 THEN avg(open) OVER {_frame(10)} - 2.0 * stddev_pop(open) OVER {_frame(10)}"
    " END AS bb_lower,"
    f" CASE WHEN rn >= 10 THEN avg(open) OVER {_frame(10)} END AS bb_middle,"
    f" CASE WHEN rn >= 10 THEN avg(open) OVER {_frame(10)} + 2.0 * stddev_pop(open) OVER {_frame(10)}"
    " END AS bb_upper")

MIDPOINT_SQL = _window_sql(
    f"CASE WHEN rn >= 10 THEN (max(open) OVER {_frame(10)} + min(open) OVER {_frame(10)}) / 2.0"
    " END AS midpoint")

MIDPRICE_SQL = _window_sql(
    f"CASE WHEN rn >= 10 THEN (max(high) OVER {_frame(10)} + min(low) OVER {_frame(10)}) / 2.0"
    " END AS midprice")

TRANGE_SQL = _window_sql(
    "CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END"
    " AS trange")

AD_SQL = _window_sql(
    "sum(CASE WHEN high = low THEN 0.0 ELSE volume * ((close - low) - (high - close))"
    " / (high - low) END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad")

OBV_SQL = _window_sql(
    "sum(CASE WHEN pc IS NULL THEN volume ELSE sign(close - pc) * volume END)"
    " OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS obv")

AROON_CTE = """,
extremes AS (
    SELECT *, max(high) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS hh,
           min(low) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ll
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
positions AS (
    SELECT a.symbol, a.ts, a.rn,
           max(b.rn) FILTER (WHERE b.high = a.hh) AS hi_rn,
           max(b.rn) FILTER (WHERE b.low = a.ll) AS lo_rn
    FROM extremes a JOIN numbered b
      ON a.symbol = b.symbol AND b.rn BETWEEN a.rn - 10 AND a.rn
    GROUP BY a.symbol, a.ts, a.rn
)"""

AROON_SQL = ("WITH" + NUMBERED_CTE + AROON_CTE + """
SELECT symbol, ts,
       CASE WHEN rn > 10 THEN 100.0 * (10 - (rn - hi_rn)) / 10 END AS aroon_up,
       CASE WHEN rn > 10 THEN 100.0 * (10 - (rn - lo_rn)) / 10 END AS aroon_down
FROM positions""")

AROONOSC_SQL = ("WITH" + NUMBERED_CTE + AROON_CTE + """
SELECT symbol, ts,
       CASE WHEN rn > 10 THEN 100.0 * (10 - (rn - hi_rn)) / 10
                              - 100.0 * (10 - (rn - lo_rn)) / 10 END AS aroonosc
FROM positions""")

EMA_SQL = "WITH RECURSIVE" + NUMBERED_CTE + """,
seeded AS (
    SELECT symbol, rn, avg(open) OVER (PARTITION BY symbol ORDER BY rn
                                       ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS seed
    FROM numbered
),
ema_steps AS (
    SELECT symbol, rn, seed AS ema FROM seeded WHERE rn = 10
    UNION ALL
    SELECT n.symbol, n.rn, e.ema + 2.0 / 11.0 * (n.open - e.ema)
    FROM ema_steps e JOIN numbered n ON n.symbol = e.symbol AND n.rn = e.rn + 1
)
SELECT n.symbol, n.ts, e.ema FROM numbered n LEFT JOIN ema_steps e USING (symbol, rn)"""

_WILDER_CTE = """,
moves AS (
    SELECT *,
           CASE WHEN rn = 1 THEN NULL
                WHEN high - lag(high) OVER w > 0
                 AND high - lag(high) OVER w > lag(low) OVER w - low
                THEN high - lag(high) OVER w ELSE 0.0 END AS u,
           CASE WHEN rn = 1 THEN NULL
                WHEN lag(low) OVER w - low > 0
                 AND lag(low) OVER w - low > high - lag(high) OVER w
                THEN lag(low) OVER w - low ELSE 0.0 END AS d,
           CASE WHEN rn = 1 THEN NULL
                ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
seeds AS (
    SELECT symbol, rn, sum(u) OVER s AS u0, sum(d) OVER s AS d0, avg(tr) OVER s AS tr0
    FROM moves WINDOW s AS (PARTITION BY symbol ORDER BY rn
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
wilder AS (
    SELECT symbol, rn, u0 AS pdm, d0 AS mdm, tr0 AS atr FROM seeds WHERE rn = 11
    UNION ALL
    SELECT m.symbol, m.rn, w.pdm - w.pdm / 10.0 + m.u, w.mdm - w.mdm / 10.0 + m.d,
           w.atr + (m.tr - w.atr) / 10.0
    FROM wilder w JOIN moves m ON m.symbol = w.symbol AND m.rn = w.rn + 1
)"""

PLUS_DM_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, w.pdm AS plus_dm FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")

MINUS_DM_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, w.mdm AS minus_dm FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")

ATR_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, w.atr FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")

NATR_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, CASE WHEN w.atr IS NULL THEN NULL WHEN n.close = 0 THEN 0.0
                            ELSE 100.0 * w.atr / n.close END AS natr
FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")

PLUS_DI_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, CASE WHEN w.atr IS NULL THEN NULL WHEN w.atr = 0 THEN 0.0
                            ELSE 100.0 * w.pdm / (10.0 * w.atr) END AS plus_di
FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")

MINUS_DI_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _WILDER_CTE + """
SELECT n.symbol, n.ts, CASE WHEN w.atr IS NULL THEN NULL WHEN w.atr = 0 THEN 0.0
                            ELSE 100.0 * w.mdm / (10.0 * w.atr) END AS minus_di
FROM numbered n LEFT JOIN wilder w USING (symbol, rn)""")


def ema_cte(name: str, source: str, column: str, n: int, first_row: int) -> str:
    """Recursive CTE ``name(symbol, rn, v)``: EMA(column, n) over ``source(symbol, rn, ...)``
    whose ``column`` is present from row ``first_row``; seeded with the mean of its first n
    values at row ``first_row + n - 1``."""
    seed_row = first_row + n - 1
    return f""",
{name}_seed AS (
    SELECT symbol, rn, avg({column}) OVER (PARTITION BY symbol ORDER BY rn
                                           ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS seed
    FROM {source}
),
{name} AS (
    SELECT symbol, rn, seed AS v FROM {name}_seed WHERE rn = {seed_row}
    UNION ALL
    SELECT s.symbol, s.rn, e.v + 2.0 / {n + 1}.0 * (s.{column} - e.v)
    FROM {name} e JOIN {source} s ON s.symbol = e.symbol AND s.rn = e.rn + 1
)"""


def values_cte(name: str, ema: str) -> str:
    """``name(symbol, rn, x)``: every numbered row with the EMA ``ema`` as ``x`` (or NULL)."""
    return f""",
{name} AS (
    SELECT n.symbol, n.rn, e.v AS x FROM numbered n LEFT JOIN {ema} e USING (symbol, rn)
)"""


def _nested_emas(levels: int, n: int = 10) -> str:
    """E1..E<levels> of the open, each an EMA of the previous one."""
    parts = ema_cte("e1", "numbered", "open", n, 1)
    for k in range(2, levels + 1):
        parts += values_cte(f"e{k - 1}_x", f"e{k - 1}")
        parts += ema_cte(f"e{k}", f"e{k - 1}_x", "x", n, (k - 1) * (n - 1) + 1)
    return parts


def _join_emas(levels: int) -> str:
    return " ".join(f"LEFT JOIN e{k} AS e{k}v USING (symbol, rn)" for k in range(1, levels + 1))


DEMA_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _nested_emas(2) + """
SELECT symbol, ts, 2.0 * e1v.v - e2v.v AS dema FROM numbered """ + _join_emas(2))

TEMA_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _nested_emas(3) + """
SELECT symbol, ts, 3.0 * e1v.v - 3.0 * e2v.v + e3v.v AS tema FROM numbered """ + _join_emas(3))

_V = 0.7
T3_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _nested_emas(6) + f"""
SELECT symbol, ts,
       {-_V ** 3!r} * e6v.v + {3 * _V ** 2 + 3 * _V ** 3!r} * e5v.v
       + {-6 * _V ** 2 - 3 * _V - 3 * _V ** 3!r} * e4v.v
       + {1 + 3 * _V + _V ** 3 + 3 * _V ** 2!r} * e3v.v AS t3
FROM numbered """ + _join_emas(6))

TRIX_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _nested_emas(3) + """,
triple AS (
    SELECT n.symbol, n.ts, n.rn, e3v.v AS e3,
           lag(e3v.v) OVER (PARTITION BY n.symbol ORDER BY n.rn) AS prev
    FROM numbered n LEFT JOIN e3 AS e3v USING (symbol, rn)
)
SELECT symbol, ts,
       CASE WHEN e3 IS NULL OR prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
            ELSE 100.0 * (e3 - prev) / prev END AS trix
FROM triple""")

MACD_CTE = (ema_cte("fast", "numbered", "open", 12, 1) + ema_cte("slow", "numbered", "open", 26, 1)
            + """,
macd_line AS (
    SELECT n.symbol, n.rn, f.v - s.v AS line
    FROM numbered n LEFT JOIN fast f USING (symbol, rn) LEFT JOIN slow s USING (symbol, rn)
)""" + ema_cte("signal", "macd_line", "line", 9, 26) + """,
macd AS (
    SELECT n.symbol, n.ts, n.rn, m.line AS macd, g.v AS macd_signal, m.line - g.v AS macd_hist
    FROM numbered n LEFT JOIN macd_line m USING (symbol, rn) LEFT JOIN signal g USING (symbol, rn)
)""")

MACD_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + MACD_CTE
            + "\nSELECT symbol, ts, macd, macd_signal, macd_hist FROM macd")

ADOSC_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + """,
ad_line AS (
    SELECT symbol, rn, sum(CASE WHEN high = low THEN 0.0
                                ELSE volume * ((close - low) - (high - close)) / (high - low) END)
               OVER (PARTITION BY symbol ORDER BY rn
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad
    FROM numbered
)""" + ema_cte("ad_fast", "ad_line", "ad", 3, 1) + ema_cte("ad_slow", "ad_line", "ad", 10, 1) + """
SELECT n.symbol, n.ts, f.v - s.v AS adosc
FROM numbered n LEFT JOIN ad_fast f USING (symbol, rn) LEFT JOIN ad_slow s USING (symbol, rn)""")

KAMA_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + """,
changes AS (
    SELECT *, abs(open - lag(open) OVER (PARTITION BY symbol ORDER BY rn)) AS step,
           abs(open - lag(open, 10) OVER (PARTITION BY symbol ORDER BY rn)) AS move
    FROM numbered
),
efficiency AS (
    SELECT symbol, rn, open, move,
           sum(step) OVER (PARTITION BY symbol ORDER BY rn
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS noise
    FROM changes
),
kama_steps AS (
    SELECT symbol, rn, open AS k FROM efficiency WHERE rn = 10
    UNION ALL
    SELECT e.symbol, e.rn,
           s.k + power((CASE WHEN e.noise = 0 THEN 0.0 ELSE e.move / e.noise END)
                       * (2.0 / 3.0 - 2.0 / 31.0) + 2.0 / 31.0, 2) * (e.open - s.k)
    FROM kama_steps s JOIN efficiency e ON e.symbol = s.symbol AND e.rn = s.rn + 1
)
SELECT n.symbol, n.ts, CASE WHEN n.rn >= 11 THEN k.k END AS kama
FROM numbered n LEFT JOIN kama_steps k USING (symbol, rn)""")

_DX_CTE = _WILDER_CTE + """,
directional AS (
    SELECT n.symbol, n.ts, n.rn,
           CASE WHEN w.atr IS NULL THEN NULL WHEN w.atr = 0 THEN 0.0
                ELSE 100.0 * w.pdm / (10.0 * w.atr) END AS pdi,
           CASE WHEN w.atr IS NULL THEN NULL WHEN w.atr = 0 THEN 0.0
                ELSE 100.0 * w.mdm / (10.0 * w.atr) END AS mdi
    FROM numbered n LEFT JOIN wilder w USING (symbol, rn)
),
dx_values AS (
    SELECT symbol, ts, rn,
           CASE WHEN pdi IS NULL THEN NULL WHEN pdi + mdi = 0 THEN 0.0
                ELSE 100.0 * abs(pdi - mdi) / (pdi + mdi) END AS dx
    FROM directional
)"""

DX_SQL = "WITH RECURSIVE" + NUMBERED_CTE + _DX_CTE + "\nSELECT symbol, ts, dx FROM dx_values"

ADXR_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + _DX_CTE + """,
adx_seed AS (
    SELECT symbol, rn, avg(dx) OVER (PARTITION BY symbol ORDER BY rn
                                     ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS seed
    FROM dx_values
),
adx_steps AS (
    SELECT symbol, rn, seed AS adx FROM adx_seed WHERE rn = 20
    UNION ALL
    SELECT d.symbol, d.rn, a.adx + (d.dx - a.adx) / 10.0
    FROM adx_steps a JOIN dx_values d ON d.symbol = a.symbol AND d.rn = a.rn + 1
)
SELECT n.symbol, n.ts,
       (a.adx + lag(a.adx, 10) OVER (PARTITION BY n.symbol ORDER BY n.rn)) / 2.0 AS adxr
FROM numbered n LEFT JOIN adx_steps a USING (symbol, rn)""")


def _sar_update(is_long: str, stop: str, ext: str, f: str, high: str, low: str) -> str:
    """SQL for the state after one bar: is_long, stop (the emitted value), ext, f."""
    hit_long = f"(({is_long}) AND {low} <= {stop})"
    hit_short = f"(NOT ({is_long}) AND {high} >= {stop})"
    new_high = f"(({is_long}) AND {high} > {ext})"
    new_low = f"(NOT ({is_long}) AND {low} < {ext})"
    return f"""CASE WHEN {hit_long} OR {hit_short} THEN NOT ({is_long}) ELSE ({is_long}) END
               AS is_long,
           CASE WHEN {hit_long} THEN greatest({ext}, {high})
                WHEN {hit_short} THEN least({ext}, {low}) ELSE {stop} END AS stop,
           CASE WHEN {hit_long} THEN {low} WHEN {hit_short} THEN {high}
                WHEN {new_high} THEN {high} WHEN {new_low} THEN {low} ELSE {ext} END AS ext,
           CASE WHEN {hit_long} OR {hit_short} THEN 0.02
                WHEN {new_high} OR {new_low} THEN least({f} + 0.02, 0.2) ELSE {f} END AS f"""


_FIRST_SHORT = "((pl - low) > 0 AND (pl - low) > (high - ph))"

SAR_SQL = ("WITH RECURSIVE" + NUMBERED_CTE + f""",
sar_rows AS (
    SELECT symbol, rn, high, low, lag(high) OVER w AS ph, lag(low) OVER w AS pl
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
sar_start AS (
    SELECT symbol, rn, high, low, NOT {_FIRST_SHORT} AS l0,
           CASE WHEN NOT {_FIRST_SHORT} THEN pl ELSE ph END AS s0,
           CASE WHEN NOT {_FIRST_SHORT} THEN high ELSE low END AS e0
    FROM sar_rows WHERE rn = 2
),
sar_steps AS (
    SELECT symbol, rn, {_sar_update("l0", "s0", "e0", "0.02", "high", "low")}
    FROM sar_start
    UNION ALL
    SELECT x.symbol, x.rn, {_sar_update("s.is_long", "g.es", "s.ext", "s.f", "x.high", "x.low")}
    FROM sar_steps s
    JOIN sar_rows c ON c.symbol = s.symbol AND c.rn = s.rn
    JOIN sar_rows x ON x.symbol = s.symbol AND x.rn = s.rn + 1,
    LATERAL (SELECT CASE WHEN s.is_long
                         THEN least(s.stop + s.f * (s.ext - s.stop), c.low, c.pl)
                         ELSE greatest(s.stop + s.f * (s.ext - s.stop), c.high, c.ph)
                    END AS es) g
)
SELECT n.symbol, n.ts, s.stop AS sar FROM numbered n LEFT JOIN sar_steps s USING (symbol, rn)""")
