"""Trades to bars: equivalent SQL, hand cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from barlab.operators import bars as B
from barlab.operators import labels as L
from barlab.plans import bars as PB
from barlab.schemas import TRADES
from barlab.sources.tables import read_table
from barlab.sources.trades import clean_trades, quarantined_trades
from frames import bars_frame, column

BAR_QUERIES = [
    (PB.run_weekly_bars, PB.WEEKLY_BARS_SQL),
    (PB.run_adjusted_weekly_bars, PB.ADJUSTED_WEEKLY_BARS_SQL),
    (PB.run_intraday_bars, PB.INTRADAY_BARS_SQL),
    (PB.run_daily_vwap, PB.DAILY_VWAP_SQL),
    (PB.run_latest_rows, PB.LATEST_ROWS_SQL),
    (PB.run_shift_label, PB.SHIFT_LABEL_SQL),
    (PB.run_time_split, PB.TIME_SPLIT_SQL),
    (PB.run_sma_forecast_error, PB.SMA_FORECAST_ERROR_SQL),
]


@pytest.mark.parametrize("job,sql", BAR_QUERIES, ids=[j.__name__ for j, _ in BAR_QUERIES])
def test_bar_jobs_match_equivalent_sql(spark, small_dir, job, sql):
    assert oracle.compare(job(spark, small_dir), small_dir, sql) == []


@pytest.mark.parametrize("job,sql", BAR_QUERIES[:3], ids=[j.__name__ for j, _ in BAR_QUERIES[:3]])
def test_bar_jobs_match_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert oracle.compare(job(spark, odd_dir), odd_dir, sql) == []


def test_clean_trades_job_matches_equivalent_sql(spark, small_dir):
    assert oracle.compare(PB.run_clean_trades(spark, small_dir), small_dir,
                          PB.CLEAN_TRADES_SQL) == []


def _trade(symbol, ts, seq, price, size, received_at, venue="N", cond=None):
    return (symbol, ts, seq, price, size, venue, cond, received_at)


def test_clean_trades_normalises_dedups_and_quarantines(spark):
    t0 = dt.datetime(2024, 1, 2, 10, 0)
    # made-up prints for the test, one per rule
    rows = [
        _trade("abc ", t0, 1, 10.0, 5, t0 + dt.timedelta(seconds=1)),
        _trade("ABC", t0, 1, 10.0, 5, t0 + dt.timedelta(days=2)),      # re-delivery
        _trade(" Abc", t0, 2, 11.0, 5, t0 + dt.timedelta(hours=3)),    # late report
        _trade("ABC", t0, 3, None, 5, t0),                             # null price
        _trade("ABC", t0, 4, 12.0, 0, t0),                             # zero size
        _trade("ABC", t0, 5, -1.0, 5, t0),                             # negative price
    ]
    trades = spark.createDataFrame(rows, TRADES)
    clean = clean_trades(trades).orderBy("seq").collect()
    assert [(r.symbol, r.seq) for r in clean] == [("ABC", 1), ("ABC", 2)]
    assert clean[0].received_at == t0 + dt.timedelta(seconds=1)
    assert [r.late for r in clean] == [False, True]
    reasons = sorted(r.reason for r in quarantined_trades(trades).collect())
    assert reasons == ["non-positive price", "non-positive size", "null price"]


def test_clean_trades_ignores_repeated_rows(spark, odd_dir):
    trades = read_table(spark, odd_dir, "trades")
    once = clean_trades(trades)
    twice = clean_trades(trades.unionByName(trades))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("symbol", "ts", "seq").count().where("count > 1").count() == 0


def test_weekly_open_close_follow_ts_then_seq(spark):
    t = dt.datetime(2024, 1, 3, 10, 0)
    # made-up prints for the test
    rows = [
        _trade("X", t, 7, 2.0, 1, t),
        _trade("X", t, 3, 1.0, 1, t),       # same ts, lower seq: the open
        _trade("X", t + dt.timedelta(days=1), 9, 5.0, 1, t),
        _trade("X", t + dt.timedelta(days=1), 8, 4.0, 1, t),
    ]
    clean = clean_trades(spark.createDataFrame(rows, TRADES))
    actions = spark.createDataFrame([], "action_id long, symbol string, kind string, "
                                        "ex_date date, value double, announced_at timestamp_ntz, "
                                        "currency string")
    bar = B.weekly_bars(clean, actions).collect()[0]
    assert (bar.open, bar.close, bar.high, bar.low, bar.volume) == (1.0, 5.0, 5.0, 1.0, 4)
    assert bar.ts == dt.datetime(2024, 1, 1)


def test_latest_announcement_of_an_action_counts(spark):
    a = dt.datetime(2024, 1, 1)
    # made-up announcements for the test
    rows = [
        (1, "X", "dividend", dt.date(2024, 1, 10), 0.5, a, "USD"),
        (2, "X", "dividend", dt.date(2024, 1, 10), 0.7, a + dt.timedelta(days=1), "USD"),
        (3, "X", "split", dt.date(2024, 1, 8), 2.0, a, None),
        (4, "X", "split", dt.date(2024, 1, 8), 2.0, a, None),  # repeat under a new id
    ]
    actions = spark.createDataFrame(rows, "action_id long, symbol string, kind string, "
                                          "ex_date date, value double, "
                                          "announced_at timestamp_ntz, currency string")
    week = B.weekly_actions(actions).collect()[0]
    assert week.dividend == pytest.approx(0.7) and week.split_ratio == pytest.approx(2.0)


def test_adjusted_close_example(spark):
    bars = bars_frame(spark, {"S": [{"close": 100}, {"close": 100},
                                    {"close": 98, "dividend": 2.0}]})
    assert column(B.adjusted_close(bars), "adjusted_close") == pytest.approx([98, 98, 98])


def test_adjusted_close_applies_later_splits_and_ignores_first_dividend(spark):
    bars = bars_frame(spark, {"S": [{"close": 100, "dividend": 5.0}, {"close": 50,
                                    "split_ratio": 2.0}, {"close": 52}]})
    assert column(B.adjusted_close(bars), "adjusted_close") == pytest.approx([50, 50, 52])


def test_shift_label_and_time_split_examples(spark):
    bars = bars_frame(spark, {"S": [{"close": c} for c in (10, 20, 30, 40, 50, 60)]})
    adj = B.adjusted_close(bars)
    forward = L.shift_label(adj, horizon=1)
    assert column(forward, "label") == [20, 30, 40, 50, 60]
    split = column(L.time_split(forward), "split")
    assert split == ["train"] * 4 + ["test"]
    backward = L.shift_label(adj, horizon=-1)
    assert column(backward, "label") == [10, 20, 30, 40, 50]
    one = L.time_split(L.shift_label(bars_frame(spark, {"S": [{"close": 1}, {"close": 2}]})
                                     .withColumn("adjusted_close", F.col("close"))))
    assert column(one, "split") == ["test"]


def test_daily_vwap_resets_each_day(spark):
    rows = [
        ("X", dt.datetime(2024, 1, 2, 9, 30), 10.0, 12.0, 8.0, 10.0, 100, 1),
        ("X", dt.datetime(2024, 1, 2, 9, 45), 10.0, 13.0, 11.0, 12.0, 300, 1),
        ("X", dt.datetime(2024, 1, 3, 9, 30), 20.0, 21.0, 19.0, 20.0, 0, 1),
    ]
    intraday = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, "
                                           "high double, low double, close double, "
                                           "volume bigint, trades bigint")
    got = column(B.daily_vwap(intraday), "vwap")
    assert got == pytest.approx([10.0, (10.0 * 100 + 12.0 * 300) / 400, 0.0])


def test_intraday_volume_sums_to_weekly_volume(spark, small_dir):
    intraday = PB.run_intraday_bars(spark, small_dir)
    weekly = PB.run_weekly_bars(spark, small_dir)
    from barlab.functions import week_start

    summed = (intraday.groupBy("symbol", week_start("ts").alias("ts"))
              .agg(F.sum("volume").alias("v")))
    joined = weekly.join(summed, ["symbol", "ts"], "full")
    assert joined.where(F.col("v").isNull() | (F.col("v") != F.col("volume"))).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weeks_summed_up_from_quarter_hours_equal_weeks_of_trades(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean = PB.load_clean_trades(spark, data_dir)
    actions = spark.read.parquet(f"{data_dir}/actions.parquet")
    columns = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividend", "split_ratio"]
    summed = B.weekly_bars_with_vwap(clean, actions)
    weekly = B.weekly_bars(clean, actions)
    assert summed.select(columns).exceptAll(weekly.select(columns)).count() == 0
    assert weekly.select(columns).exceptAll(summed.select(columns)).count() == 0
    expected = B.weekly_vwap(B.intraday_bars(clean), weekly).select("symbol", "ts", F.col("vwap").alias("v"))
    off = summed.join(expected, ["symbol", "ts"]).where(~F.col("vwap").eqNullSafe(F.col("v")))
    assert off.where(F.abs(F.col("vwap") - F.col("v")) > 1e-9 * F.col("v")).count() == 0


def test_time_split_with_a_cutoff(spark):
    bars = bars_frame(spark, {"S": [{"close": c} for c in (1, 2, 3, 4)],
                              "T": [{"close": c} for c in (5, 6)]})
    split = L.time_split(bars, cutoff=dt.datetime(2020, 1, 20))
    got = sorted((r.symbol, str(r.ts.date()), r.split) for r in split.collect())
    assert got == [("S", "2020-01-06", "train"), ("S", "2020-01-13", "train"),
                   ("S", "2020-01-20", "test"), ("S", "2020-01-27", "test"),
                   ("T", "2020-01-06", "train"), ("T", "2020-01-13", "train")]
