"""Published forecasts, the error ledger and accuracy reports."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from barlab.plans import forecasts as PF
from barlab.schemas import FORECASTS
from barlab.sources.publish import publish_predictions

JOBS = [
    (PF.run_publish_predictions, PF.PUBLISHED_PREDICTIONS_SQL),
    (PF.run_error_ledger, PF.ERROR_LEDGER_SQL),
    (PF.run_forecast_accuracy, PF.FORECAST_ACCURACY_SQL),
    (PF.run_forecast_accuracy_by_symbol, PF.FORECAST_ACCURACY_BY_SYMBOL_SQL),
    (PF.run_trade_on_forecasts, PF.TRADE_ON_FORECASTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_forecast_jobs_match_equivalent_sql(spark, small_dir, job, sql):
    assert oracle.compare(job(spark, small_dir), small_dir, sql) == []


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_forecast_jobs_match_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert oracle.compare(job(spark, odd_dir), odd_dir, sql) == []


def test_publishing_replaces_only_the_weeks_present(spark, tmp_path):
    made = dt.datetime(2024, 1, 6)
    # made-up logged forecasts for the test
    first = spark.createDataFrame([
        (1, "AAA", "random_forest", made, dt.date(2024, 1, 8), 1.0),
        (2, "AAA", "random_forest", made, dt.date(2024, 1, 15), 2.0),
    ], FORECASTS)
    rerun = spark.createDataFrame([
        (3, "AAA", " RANDOM_forest", made + dt.timedelta(hours=1), dt.date(2024, 1, 8), None),
    ], FORECASTS)
    path = str(tmp_path / "published")
    publish_predictions(first, path)
    publish_predictions(rerun, path)
    publish_predictions(rerun, path)
    rows = sorted((str(r.week), r.model, r.prediction, r.forecast_id)
                  for r in spark.read.parquet(path).collect())
    assert rows == [("2024-01-08", "random_forest", None, 3),
                    ("2024-01-15", "random_forest", 2.0, 2)]


def test_accuracy_example(spark):
    ledger = spark.createDataFrame(
        [("S", "m", 1.0, 1.0, 0.0), ("S", "m", 2.0, 2.0, 0.0), ("S", "m", 5.0, 3.0, 2.0),
         ("S", "m", None, 3.0, None)],
        "symbol string, model string, prediction double, actual double, error double")
    row = PF.forecast_accuracy(ledger).first()
    assert row.n == 3 and row.mse == pytest.approx(4 / 3) and row.rmse == pytest.approx(1.154701,
                                                                                        abs=1e-6)
