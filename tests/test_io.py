"""CSV, folder and JDBC edges; the embedded database lives only inside this JVM."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from barlab.operators.merge import merge_snapshot, upsert_table
from barlab.plans import io


def _frame(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i), float(i) + 0.125, 100 + i)
            for i in range(20)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, value double, volume bigint")


def test_bar_csv_jobs_return_the_input(spark, small_dir):
    from barlab.plans.bars import run_adjusted_weekly_bars

    bars = run_adjusted_weekly_bars(spark, small_dir)
    for back in (io.run_write_read_csv(spark, small_dir), io.run_write_csv_gzip(spark, small_dir)):
        assert back.count() == bars.count()
        assert back.exceptAll(bars).count() == 0


def _folder(spark, tmp_path):
    """A made-up landed folder for the test: three top-level CSV files and a subfolder."""
    folder = tmp_path / "landed"
    (folder / "old").mkdir(parents=True)
    (folder / "stock.csv").write_text("ts,open,adjusted_close\n2024-01-01,1.5,1.4\n"
                                      "2024-01-08,1.6,1.5\n")
    (folder / "sma.csv").write_text("ts,sma\n2024-01-08,1.55\n")
    (folder / "pg_x.csv").write_text("ts,sma\n2024-01-08,1.55\n")
    (folder / "old" / "stock.csv").write_text("ts,open\n2020-01-01,1\n")
    return str(folder)


def test_merge_snapshot_upserts_or_appends(spark):
    old = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0)], "symbol string, ts int, v double")
    new = spark.createDataFrame([("A", 2, 20.0), ("A", 3, 30.0)], "symbol string, ts int, v double")
    merged = sorted(tuple(r) for r in merge_snapshot(old, new, ["symbol", "ts"]).collect())
    assert merged == [("A", 1, 1.0), ("A", 2, 20.0), ("A", 3, 30.0)]
    assert merge_snapshot(old, new).count() == 4


def test_upsert_replaces_only_partitions_with_new_rows(spark, tmp_path):
    schema = "symbol string, ts int, v double, year int"
    old = spark.createDataFrame([("A", 1, 1.0, 2023), ("A", 2, 2.0, 2024), ("B", 2, 5.0, 2024)],
                                schema)
    new = spark.createDataFrame([("A", 2, 20.0, 2024), ("A", 3, 30.0, 2025)], schema)
    merged = [("A", 1, 1.0, 2023), ("A", 2, 20.0, 2024), ("A", 3, 30.0, 2025), ("B", 2, 5.0, 2024)]
    path = tmp_path / "table"

    def upsert(rows):
        table = upsert_table(spark, str(path), rows, ["symbol", "ts"], "year")
        return sorted(tuple(r) for r in table.collect())

    assert upsert(old.limit(0)) == []
    assert upsert(old) == sorted(tuple(r) for r in old.collect())
    untouched = sorted(f.name for f in (path / "year=2023").iterdir())
    assert upsert(new) == merged
    assert upsert(new) == merged
    assert upsert(new.limit(0)) == merged
    assert sorted(f.name for f in (path / "year=2023").iterdir()) == untouched
