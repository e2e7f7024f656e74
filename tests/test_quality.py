"""Data-quality reports against equivalent SQL, on regular and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from barlab.plans import quality as Q
from barlab.schemas import TRADES

REPORTS = [(Q.run_trade_quality_report, Q.TRADE_QUALITY_REPORT_SQL),
           (Q.run_listing_coverage, Q.LISTING_COVERAGE_SQL),
           (Q.run_restated_weekly_bars, Q.RESTATED_WEEKLY_BARS_SQL)]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_reports_match_equivalent_sql(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert oracle.compare(job(spark, d), d, sql) == []


def test_trade_quality_counts(spark):
    t = dt.datetime(2024, 1, 2, 10)
    # made-up deliveries for the test
    rows = [("abc", t, 1, 1.0, 1, "N", None, t),
            ("ABC", t, 1, 1.0, 1, "N", None, t + dt.timedelta(days=1)),
            ("ABC", t, 2, 1.0, 1, "N", None, t + dt.timedelta(hours=2)),
            ("ABC", t, 3, 0.0, 1, "N", None, t)]
    row = Q.trade_quality(spark.createDataFrame(rows, TRADES)).first()
    assert (row.deliveries, row.trades, row.redeliveries, row.late_trades) == (4, 2, 1, 1)
    assert (row.unclean_symbols, row.non_positive_price) == (1, 1)


def test_restated_bars_show_what_was_known_on_saturday(spark):
    monday, saturday = dt.datetime(2024, 1, 8, 10), dt.datetime(2024, 1, 13)
    # made-up deliveries: a late high, a trade delivered again later, a week without late trades, one known only later
    rows = [("abc ", monday, 1, 5.0, 10, "N", None, monday), ("ABC", monday, 1, 5.0, 10, "N", None, saturday),
            ("ABC", monday, 2, 9.0, 3, "N", None, saturday), ("DEF", monday, 3, 1.0, 1, "N", None, monday),
            ("GHI", monday, 4, 2.0, 1, "N", None, saturday + dt.timedelta(days=2))]
    found = {r.symbol: tuple(r)[2:] for r in Q.restated_weekly_bars(spark.createDataFrame(rows, TRADES)).collect()}
    assert found == {"ABC": (1, 5.0, 9.0, 5.0, 9.0, 13, 5.0, 5.0, 5.0, 5.0, 10),
                     "GHI": (1, 2.0, 2.0, 2.0, 2.0, 1, None, None, None, None, None)}
