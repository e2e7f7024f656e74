"""Declared schemas of the input tables and of the main derived tables.

Inputs are always read with these schemas, never inferred: a drifting file fails loudly at the
scan instead of silently changing types downstream.
"""

from pyspark.sql import types as T

TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("cond", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("lot_size", T.IntegerType()),
])

ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("announced_at", T.TimestampNTZType()),
    T.StructField("currency", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("made_at", T.TimestampNTZType()),
    T.StructField("week", T.DateType()),
    T.StructField("prediction", T.DoubleType()),
])

INPUT_SCHEMAS = {
    "trades": TRADES,
    "listings": LISTINGS,
    "actions": ACTIONS,
    "payloads": PAYLOADS,
    "indicator_payloads": PAYLOADS,
    "forecasts": FORECASTS,
}

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividend", "split_ratio"]

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividend", T.DoubleType()),
    T.StructField("split_ratio", T.DoubleType()),
])

ADJUSTED_BARS = T.StructType(BARS.fields + [T.StructField("adjusted_close", T.DoubleType())])
