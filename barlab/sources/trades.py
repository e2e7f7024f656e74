"""Validation of the raw trade feed.

The feed re-delivers some trades, sends some symbols in odd case or with spaces, and carries a
few unusable prints. ``clean_trades`` turns it into one row per trade; ``quarantined_trades``
keeps the rejected prints with a reason so they can be inspected instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions import normalize_symbol, week_start

CLEAN_COLUMNS = ["symbol", "ts", "seq", "price", "size", "venue", "cond", "received_at", "late"]

LATE_AFTER = "INTERVAL 1 HOUR"


def _valid_print() -> F.Column:
    return (
        F.col("price").isNotNull() & (F.col("price") > 0)
        & F.col("size").isNotNull() & (F.col("size") > 0)
    )


def _reject_reason() -> F.Column:
    return (
        F.when(F.col("price").isNull(), F.lit("null price"))
        .when(F.col("price") <= 0, F.lit("non-positive price"))
        .when(F.col("size").isNull(), F.lit("null size"))
        .when(F.col("size") <= 0, F.lit("non-positive size"))
    )


def dedup_trades(trades: DataFrame, carry: tuple[str, ...] = ("price", "size", "venue", "cond")
                 ) -> DataFrame:
    """One row per valid trade: symbol, ts, seq, received_at and the ``carry`` columns.

    A trade is identified by (normalised symbol, ts, seq). Of its deliveries the earliest
    ``received_at`` is kept, with the other fields of that same delivery (ties broken by the
    carried values, so the result never depends on input order).

    Carry only what the caller needs: the fields ride inside one struct aggregate, which
    Catalyst cannot prune, so bar jobs carry price and size and the scan skips the rest.
    """
    first_delivery = F.min(F.struct("received_at", *carry))
    return (
        trades
        .select(normalize_symbol("symbol").alias("symbol"), "ts", "seq", "received_at", *carry)
        .where(_valid_print() & F.col("symbol").isNotNull() & F.col("ts").isNotNull()
               & F.col("seq").isNotNull())
        .groupBy("symbol", "ts", "seq")
        .agg(first_delivery.alias("d"))
        .select("symbol", "ts", "seq", F.col("d.received_at").alias("received_at"),
                *[F.col(f"d.{c}").alias(c) for c in carry])
    )


def bar_trades(trades: DataFrame) -> DataFrame:
    """Valid trades once each, with only the fields bars need (price and size)."""
    return dedup_trades(trades, carry=("price", "size"))


def clean_trades(trades: DataFrame) -> DataFrame:
    """The clean trade table: one row per valid trade with every field of its earliest
    delivery, and ``late`` for trades received more than an hour after execution.
    Extended-hours and late-report prints stay.

    Plan: one shuffle on the high-cardinality key (symbol, ts, seq); a hot symbol spreads over
    many keys, so it does not concentrate in one task. The aggregate is partial, so repeated
    deliveries inside an input split collapse before the shuffle.
    """
    return dedup_trades(trades).select(
        "symbol", "ts", "seq", "price", "size", "venue", "cond", "received_at",
        (F.col("received_at") > F.col("ts") + F.expr(LATE_AFTER)).alias("late"),
    )


def quarantined_trades(trades: DataFrame) -> DataFrame:
    """Every delivered print that is not usable, with the reason."""
    return (
        trades
        .withColumn("symbol", normalize_symbol("symbol"))
        .where(~_valid_print())
        .withColumn("reason", _reject_reason())
    )


def write_clean_trades(trades: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean trade table partitioned by week, and the quarantine beside it.

    Partitioning by week (not by symbol) keeps folder counts bounded by the span and lets bar
    jobs prune whole weeks; a hot symbol is split across many week folders. The rebalance hint
    lets adaptive execution cut a heavy week into advisory-sized files instead of one task
    per week.
    """
    clean = clean_trades(trades).withColumn("week", week_start("ts").cast("date"))
    (clean.hint("rebalance", "week")
     .write.mode("overwrite").partitionBy("week").parquet(clean_path))
    quarantined_trades(trades).write.mode("overwrite").parquet(quarantine_path)
