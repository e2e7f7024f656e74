"""Small DataFrames built inside the tests."""

from __future__ import annotations

import datetime as dt

from barlab.schemas import BARS

MONDAY = dt.datetime(2020, 1, 6)


def bars_frame(spark, series: dict[str, list[dict]]):
    """Weekly bars from per-symbol lists of dicts (missing fields default sensibly)."""
    rows = []
    for symbol, items in series.items():
        for i, item in enumerate(items):
            o = item.get("open", item.get("close", 10.0))
            c = item.get("close", o)
            rows.append((
                symbol,
                item.get("ts", MONDAY + dt.timedelta(weeks=i)),
                float(o),
                float(item.get("high", max(o, c))),
                float(item.get("low", min(o, c))),
                float(c),
                int(item.get("volume", 100)),
                float(item.get("dividend", 0.0)),
                float(item.get("split_ratio", 1.0)),
            ))
    return spark.createDataFrame(rows, BARS)


def series_bars(spark, xs, symbol="S", **fields):
    return bars_frame(spark, {symbol: [{"open": x, **fields} for x in xs]})


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]
