"""Round trips of the bar table through the CSV edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.plans.bars import ADJUSTED_COLUMNS, ADJUSTED_WEEKLY_BARS_SQL, load_adjusted_bars
from barlab.schemas import ADJUSTED_BARS
from barlab.session import new_run_dir
from barlab.sources.csv_io import read_csv, write_csv, write_csv_gzip


def run_write_read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted weekly bars written as CSV (header, overwrite, twice) and read back with the
    declared schema."""
    path = f"{new_run_dir(spark, 'bars_csv')}/bars"
    bars = load_adjusted_bars(spark, data_dir).select(*ADJUSTED_COLUMNS)
    write_csv(bars, path)
    write_csv(bars, path)
    return read_csv(spark, path, ADJUSTED_BARS)


def run_write_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted weekly bars exported as gzip CSV parts with headers, read back."""
    path = f"{new_run_dir(spark, 'bars_csv_gzip')}/bars"
    write_csv_gzip(load_adjusted_bars(spark, data_dir).select(*ADJUSTED_COLUMNS), path)
    return read_csv(spark, path, ADJUSTED_BARS)


# Equivalent SQL (DuckDB): a round trip returns the adjusted weekly bars unchanged.
WRITE_READ_CSV_SQL = ADJUSTED_WEEKLY_BARS_SQL
WRITE_CSV_GZIP_SQL = ADJUSTED_WEEKLY_BARS_SQL
