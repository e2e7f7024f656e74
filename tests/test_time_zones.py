"""Results do not depend on the session time zone: timestamps are exchange wall-clock values."""

from __future__ import annotations

import pytest

import oracle
from barlab.plans import bars as PB
from barlab.plans import forecasts as PF
from barlab.plans import io as PIO

JOBS = [(PB.run_weekly_bars, PB.WEEKLY_BARS_SQL),
        (PB.run_intraday_bars, PB.INTRADAY_BARS_SQL),
        (PB.run_daily_vwap, PB.DAILY_VWAP_SQL),
        (PF.run_error_ledger, PF.ERROR_LEDGER_SQL),
        (PIO.run_write_read_csv, PIO.WRITE_READ_CSV_SQL)]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_agree_in_another_session_zone(new_york, small_dir, job, sql):
    assert oracle.compare(job(new_york, small_dir), small_dir, sql) == []


def test_stream_windows_fall_on_wall_clock_weeks(new_york, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from barlab.operators import bars as B
    from barlab.schemas import ACTIONS
    from barlab.sources.trades import clean_trades
    from barlab.streaming import bars as SB
    from test_streaming import START, _land, _trades

    trades = _trades(new_york, weeks=8, seed=11)
    actions = new_york.createDataFrame([], ACTIONS)
    landing, table = str(tmp_path / "in"), str(tmp_path / "bars")
    _land(trades, landing, START, START + dt.timedelta(weeks=8))
    SB.start_weekly_bars(new_york, f"{landing}/*", actions, table,
                         str(tmp_path / "ck")).awaitTermination()
    cut = trades.agg(F.max("ts")).first()[0] - dt.timedelta(days=14)
    batch = B.weekly_bars(clean_trades(trades), actions).where(
        F.col("ts") + F.expr("INTERVAL 7 DAYS") <= F.lit(cut))
    streamed = SB.read_table(new_york, table).select(*batch.columns)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
