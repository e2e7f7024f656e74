"""The stream of landed responses: any order of arrival, repeats and restarts give the same series."""

from __future__ import annotations

import datetime as dt

import pytest

from barlab.schemas import PAYLOADS
from barlab.streaming.series import read_landed_series, read_rejected, start_landed_series

FIRST, SECOND, THIRD = (dt.datetime(2024, 1, day, 6) for day in (6, 13, 20))


def test_only_unusable_responses_give_an_empty_table(spark, tmp_path):
    spark.createDataFrame([("B", "SMA", FIRST, 500, None)], PAYLOADS).write.parquet(str(tmp_path / "landing"))
    table = str(tmp_path / "series")
    start_landed_series(spark, [str(tmp_path / "landing")], table, str(tmp_path / "ckpt")).awaitTermination()
    assert read_landed_series(spark, table).count() == 0
    assert read_rejected(spark, table)[0].count() == 1
