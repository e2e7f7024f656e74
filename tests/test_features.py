"""The trend feature table, the supervised dataset and the scalers against equivalent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from barlab.operators.indicators import add_indicators
from barlab.operators.labels import shift_label
from barlab.plans import bars as PB
from barlab.plans import features as PF
from barlab.plans import models as PM
from frames import column, series_bars

JOBS = [
    (PF.run_trend_feature_table, PF.TREND_FEATURE_TABLE_SQL),
    (PF.run_intraday_feature_table, PF.INTRADAY_FEATURE_TABLE_SQL),
    (PF.run_attach_labels, PF.ATTACH_LABELS_SQL),
    (PF.run_drop_incomplete, PF.DROP_INCOMPLETE_SQL),
    (PF.run_trend_dataset, PF.TREND_DATASET_SQL),
    (PM.run_feature_moments, PM.FEATURE_MOMENTS_SQL),
    (PM.run_feature_ranges, PM.FEATURE_RANGES_SQL),
    (PM.run_zscore_scale, PM.ZSCORE_SCALE_SQL),
    (PM.run_minmax_scale, PM.MINMAX_SCALE_SQL),
    (PM.run_assemble_features, PM.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_feature_jobs_match_equivalent_sql(spark, small_dir, job, sql):
    assert oracle.compare(job(spark, small_dir), small_dir, sql) == []


def test_indicators_take_other_settings(spark):
    bars = series_bars(spark, [1, 2, 4, 8, 16], close=3)
    out = add_indicators(bars, ["SMA", "MACD", "KAMA", "MOM"], n=2, settings={
        "macd": {"fast": 1, "slow": 2, "signal": 1}, "MOM": {"x": "close"},
        "KAMA": {"fast": 1, "slow": 1}})
    assert column(out, "sma") == [None, 1.5, 3, 6, 12]
    # fast average: the price; slow average: 1.5, then two thirds of the way to each new price
    assert column(out, "macd") == [None] + [pytest.approx(v) for v in (
        0.5, 4 - 19 / 6, 8 - 115 / 18, 16 - 691 / 54)]
    assert column(out, "mom") == [None, None, 0, 0, 0]
    assert column(out, "kama") == [None, None, 4, 8, 16]
    with pytest.raises(KeyError):
        add_indicators(bars, ["SMA"], settings={"unknown": {}})


def test_trend_table_on_odd_rows(spark, odd_dir):
    assert oracle.compare(PF.run_trend_feature_table(spark, odd_dir), odd_dir,
                          PF.TREND_FEATURE_TABLE_SQL) == []


def test_intraday_table_on_odd_rows(spark, odd_dir):
    assert oracle.compare(PF.run_intraday_feature_table(spark, odd_dir), odd_dir,
                          PF.INTRADAY_FEATURE_TABLE_SQL) == []


def test_later_trades_change_no_intraday_features(spark, small_dir):
    bars = PB.load_intraday_bars(spark, small_dir).cache()
    actions = spark.read.parquet(f"{small_dir}/actions.parquet")
    cut = "ts < '2019-06-05 12:00'"
    whole = PF.intraday_feature_table(bars, actions).where(cut)
    early = PF.intraday_feature_table(bars.where(cut), actions)
    assert oracle.normalized(map(tuple, whole.collect())) == oracle.normalized(map(tuple, early.collect()))
    bars.unpersist()  # plans of later tests would show the cached bars


def test_dataset_laws(spark, small_dir):
    ds = PF.run_trend_dataset(spark, small_dir)
    assert ds.columns[-2:] == ["label", "split"] and len(ds.columns) == 23
    last_train = ds.where("split = 'train'").groupBy("symbol").agg(F.max("ts").alias("t"))
    first_test = ds.where("split = 'test'").groupBy("symbol").agg(F.min("ts").alias("u"))
    assert last_train.join(first_test, "symbol").where("t >= u").count() == 0
    scaled = PM.run_zscore_scale(spark, small_dir).where("split = 'train'")
    means = scaled.agg(*[F.avg(c).alias(c) for c in PM.FEATURES]).first()
    assert all(abs(means[c]) < 1e-9 for c in PM.FEATURES if means[c] is not None)


def test_full_feature_table_has_sixty_features(spark, small_dir):
    table = PF.run_tree_feature_set(spark, small_dir)
    assert len(table.columns) == 2 + 53 + 1
    full = PF.load_feature_table(spark, small_dir)
    assert len(full.columns) == 2 + 60 + 1


def test_training_dataset_holds_the_values_of_its_parts(spark, small_dir, tmp_path):
    dataset = PF.build_training_dataset(spark, small_dir, str(tmp_path))
    rows = {(r.symbol, r.ts): r for r in dataset.collect()}
    trend = {(r.symbol, r.ts): r for r in PF.run_attach_labels(spark, small_dir).collect()}
    assert rows and len(rows) == dataset.count()
    for key, row in rows.items():
        assert [row[c] for c in (*PF.TREND_FEATURES, "label")] == [pytest.approx(trend[key][c]) for c in (*PF.TREND_FEATURES, "label")]
        assert None not in tuple(row)
    # complete rows begin with a symbol's 64th bar, the newest has no label, and the oldest 80 percent train
    for symbol in {s for s, _ in trend}:
        weeks = sorted(ts for s, ts in trend if s == symbol)[63:-1]
        split = [rows[symbol, ts].split for ts in weeks]
        assert split == ["train"] * int(0.8 * len(weeks)) + ["test"] * (len(weeks) - int(0.8 * len(weeks)))
        assert len(weeks) == sum(s == symbol for s, _ in rows)


def test_joined_labels_equal_those_of_the_same_pass(spark, small_dir):
    features = PB.load_adjusted_bars(spark, small_dir).select("symbol", "ts", "adjusted_close").cache()
    joined = PF.attach_labels(features, shift_label(features))
    assert joined.exceptAll(PF.labelled(features)).isEmpty() and joined.count() == features.count()
