"""Streaming jobs equal the batch jobs for closed periods, across a stop and restart."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barlab.operators import bars as B
from barlab.schemas import ACTIONS, FORECASTS, TRADES
from barlab.sources.trades import clean_trades
from barlab.streaming import bars as SB
from barlab.streaming import features as SF
from barlab.streaming import ledger as SL
from barlab.plans.forecasts import error_ledger
from barlab.sources.publish import valid_forecasts

START = dt.datetime(2024, 1, 1, 9, 30)


def _trades(spark, weeks=12, seed=4):
    """Made-up prints for two symbols, with a re-delivery, a late print and a bad print."""
    rng = np.random.default_rng(seed)
    rows, seq = [], 0
    for w in range(weeks):
        for d in range(5):
            for k in range(6):
                ts = START + dt.timedelta(weeks=w, days=d, minutes=13 * k)
                for sym in ("AAA", "bbb "):
                    seq += 1
                    price = float(round(50 + w + rng.normal(), 2))
                    rows.append((sym, ts, seq, price, int(rng.integers(1, 500)), "N", None,
                                 ts + dt.timedelta(seconds=1)))
    first = rows[10]
    rows.append(first[:7] + (first[7] + dt.timedelta(days=2),))           # re-delivery
    late = rows[200]
    rows[200] = late[:7] + (late[7] + dt.timedelta(days=5),)              # arrives late
    rows.append(("AAA", START, 10 ** 6, None, 5, "N", None, START))        # unusable print
    return spark.createDataFrame(rows, TRADES)


def _land(trades, landing, first_day, last_day):
    part = trades.where((F.col("received_at") >= F.lit(first_day))
                        & (F.col("received_at") < F.lit(last_day)))
    part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{first_day:%Y%m%d}")


def _cut(trades):
    return trades.agg(F.max("ts")).first()[0] - dt.timedelta(days=14)


def test_closed_bars_equal_batch_bars_across_a_restart(spark, tmp_path):
    trades = _trades(spark)
    actions = spark.createDataFrame(
        [(1, "AAA", "dividend", dt.date(2024, 1, 17), 0.5, dt.datetime(2024, 1, 2), "USD")],
        ACTIONS)
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "bars"), str(tmp_path / "ck")
    itable, ickpt = str(tmp_path / "ibars"), str(tmp_path / "ick")
    features = str(tmp_path / "features")
    edges = [START + dt.timedelta(weeks=w) for w in (0, 4, 8, 14)]
    for i in range(3):
        _land(trades, landing, edges[i], edges[i + 1])
        SB.start_weekly_bars(spark, f"{landing}/*", actions, table, ckpt).awaitTermination()
        SB.start_intraday_bars(spark, f"{landing}/*", itable, ickpt).awaitTermination()
        SF.start_features(spark, table, itable, features, str(tmp_path / "fck")).awaitTermination()
    cut = _cut(trades)
    clean = clean_trades(trades)
    batch = B.weekly_bars(clean, actions).where(
        F.col("ts") + F.expr("INTERVAL 7 DAYS") <= F.lit(cut))
    streamed = SB.read_table(spark, table).select(*batch.columns)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    ibatch = B.intraday_bars(clean).where(
        F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cut))
    istreamed = SB.read_table(spark, itable).select(*ibatch.columns)
    assert istreamed.count() == ibatch.count() and istreamed.exceptAll(ibatch).count() == 0

    feats = SB.read_table(spark, features)
    assert feats.count() == streamed.count()
    assert feats.groupBy("symbol", "ts").count().where("count > 1").count() == 0

    made = dt.datetime(2024, 1, 6)
    forecasts = spark.createDataFrame([
        (1, "AAA", "random_forest", made, dt.date(2024, 1, 8), 51.0),
        (2, "AAA", "Random_Forest ", made + dt.timedelta(days=1), dt.date(2024, 1, 8), 52.0),
        (3, "BBB", "boosted_trees", made, dt.date(2024, 1, 15), None),
    ], FORECASTS)
    flanding = str(tmp_path / "fin")
    forecasts.where("forecast_id < 3").write.parquet(f"{flanding}/a")
    SL.start_error_ledger(spark, f"{flanding}/*", table, str(tmp_path / "valid"),
                          str(tmp_path / "ledger"), str(tmp_path / "lck")).awaitTermination()
    forecasts.where("forecast_id = 3").write.parquet(f"{flanding}/b")
    SL.start_error_ledger(spark, f"{flanding}/*", table, str(tmp_path / "valid"),
                          str(tmp_path / "ledger"), str(tmp_path / "lck")).awaitTermination()
    ledger = SL.read_ledger(spark, str(tmp_path / "ledger"))
    expected = error_ledger(valid_forecasts(forecasts), streamed)
    assert ledger.count() == expected.count() == 2
    assert ledger.select(*expected.columns).exceptAll(expected).count() == 0
    aaa = ledger.where("symbol = 'AAA'").first()
    assert aaa.prediction == 52.0 and aaa.model == "random_forest"


def test_ledger_takes_a_forecast_when_its_week_closes_later(spark, tmp_path):
    bars = "symbol string, ts timestamp_ntz, close double"
    table, flanding = str(tmp_path / "bars"), str(tmp_path / "fin")
    weeks = [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15)]
    made = dt.datetime(2024, 1, 6)
    spark.createDataFrame(
        [(k, "AAA", "random_forest", made, w.date(), 50.0) for k, w in enumerate(weeks)],
        FORECASTS).write.parquet(f"{flanding}/a")
    for n, week in enumerate(weeks, 1):
        spark.createDataFrame([("AAA", week, 51.0)], bars).write.parquet(f"{table}/batch-{n}")
        SL.start_error_ledger(spark, f"{flanding}/*", table, str(tmp_path / "valid"),
                              str(tmp_path / "ledger"), str(tmp_path / "ck")).awaitTermination()
        assert SL.read_ledger(spark, str(tmp_path / "ledger")).count() == n


def test_ledger_folders_do_not_grow_with_the_number_of_symbols(spark, tmp_path):
    week, made = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 6)
    symbols = [f"S{k}" for k in range(300)]
    table, ledger = str(tmp_path / "bars"), tmp_path / "ledger"
    spark.createDataFrame([(s, week, 51.0) for s in symbols], "symbol string, ts timestamp_ntz, close double").write.parquet(
        f"{table}/batch-1")
    landing = str(tmp_path / "fin")
    for n, some in enumerate((symbols[:200], symbols[200:])):
        spark.createDataFrame([(1000 * n + k, s, "random_forest", made, week.date(), 50.0) for k, s in enumerate(some)],
                              FORECASTS).write.parquet(f"{landing}/{n}")
        SL.start_error_ledger(spark, f"{landing}/*", table, str(tmp_path / "valid"), str(ledger),
                              str(tmp_path / "ck")).awaitTermination()
    rows = SL.read_ledger(spark, str(ledger)).collect()
    assert sorted(r.symbol for r in rows) == sorted(symbols) and {r.error for r in rows} == {-1.0}
    assert len(list(ledger.glob("*=*"))) <= SL.PARTS


def test_rerun_on_the_same_checkpoint_changes_nothing(spark, tmp_path):
    trades = _trades(spark, weeks=6, seed=8)
    actions = spark.createDataFrame([], ACTIONS)
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "bars"), str(tmp_path / "ck")
    _land(trades, landing, START, START + dt.timedelta(weeks=6))
    SB.start_weekly_bars(spark, f"{landing}/*", actions, table, ckpt).awaitTermination()
    first = sorted(tuple(r) for r in SB.read_table(spark, table).collect())
    SB.start_weekly_bars(spark, f"{landing}/*", actions, table, ckpt).awaitTermination()
    again = sorted(tuple(r) for r in SB.read_table(spark, table).collect())
    assert first == again and len(first) > 0


def test_trades_of_a_long_feed_are_not_held_as_streaming_state(spark, tmp_path):
    _land(_trades(spark, weeks=6), str(tmp_path / "in"), START, START + dt.timedelta(weeks=6))
    landing, table, ckpt = str(tmp_path / "in/*"), str(tmp_path / "bars"), str(tmp_path / "ck")
    query = SB.start_intraday_bars(spark, landing, table, ckpt)
    query.awaitTermination()
    assert SB.read_table(spark, table).count() > 0
    assert not query.lastProgress["stateOperators"]


def test_stream_scoring_publishes_each_complete_row_once(spark, tmp_path):
    from barlab.models import training as TR
    from barlab.streaming import score as SS

    cols = [c for c in SF.FEATURE_COLUMNS if c not in ("symbol", "ts")]
    rng = np.random.default_rng(21)
    # made-up feature rows for the test; the last one lacks a feature and is not scored
    rows = []
    for i in range(40):
        values = [float(v) for v in rng.normal(50, 5, size=len(cols))]
        rows.append(("AAA", dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i),
                     *[int(v) if c == "volume" else v for c, v in zip(cols, values)]))
    last = list(rows[-1])
    last[2 + cols.index("vwap")] = None
    rows[-1] = tuple(last)
    features = spark.createDataFrame(rows, SF.FEATURE_TABLE_SCHEMA)
    train = (features.na.drop().withColumn("label", F.col("close") + 1.0)
             .withColumn("split", F.lit("train")))
    small = TR.ForestSettings(trees=3, depth=3)
    models = {"random_forest": TR.fit_random_forest(train, cols, small),
              "other_forest": TR.fit_random_forest(train, cols, TR.ForestSettings(trees=2,
                                                                                  depth=2))}
    table = str(tmp_path / "features")
    features.where("ts < '2024-06-01'").write.parquet(f"{table}/batch-000000001")
    out, ckpt = str(tmp_path / "published"), str(tmp_path / "ck")
    SS.start_scoring(spark, table, SF.FEATURE_TABLE_SCHEMA, models, cols, out,
                     ckpt).awaitTermination()
    features.where("ts >= '2024-06-01'").write.parquet(f"{table}/batch-000000002")
    SS.start_scoring(spark, table, SF.FEATURE_TABLE_SCHEMA, models, cols, out,
                     ckpt).awaitTermination()
    first = sorted((r.symbol, r.model, str(r.week), r.prediction)
                   for r in spark.read.parquet(out).collect())
    SS.start_scoring(spark, table, SF.FEATURE_TABLE_SCHEMA, models, cols, out,
                     ckpt).awaitTermination()
    again = sorted((r.symbol, r.model, str(r.week), r.prediction)
                   for r in spark.read.parquet(out).collect())
    assert first == again and len(first) == 2 * 39
    weeks = {w for _s, _m, w, _p in first}
    assert str((rows[-1][1] + dt.timedelta(weeks=1)).date()) not in weeks
