"""Forecast targets and the time-ordered train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def by_symbol() -> Window:
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("ts")


def with_label(df: DataFrame, col: str = "adjusted_close", horizon: int = 1,
               name: str = "label") -> DataFrame:
    """Add ``name`` = ``col`` of the row ``horizon`` rows later in the symbol's ts order.

    ``horizon=-1`` takes the previous row instead.
    Rows without such a neighbour get NULL; nothing is dropped.
    """
    if horizon == 0:
        raise ValueError("horizon must not be 0")
    neighbour = (F.lead(col, horizon) if horizon > 0 else F.lag(col, -horizon)).over(by_symbol())
    return df.withColumn(name, neighbour)


def shift_label(df: DataFrame, col: str = "adjusted_close", horizon: int = 1) -> DataFrame:
    """Label every row with the neighbouring row's ``col`` and drop rows that have none.

    The next existing row counts, even across a gap of weeks.
    """
    return with_label(df, col, horizon).where(F.col("label").isNotNull())


def time_split(df: DataFrame, ratio: float = 0.8, name: str = "split",
               cutoff=None) -> DataFrame:
    """Per symbol, the oldest ``floor(ratio * n)`` rows are 'train' and the rest 'test'.

    No shuffling of rows: every train row of a symbol is older than every test row. Both
    window functions share one partitioning, so this costs one shuffle by symbol.

    With ``cutoff`` (a timestamp), rows before it train and the rest test, for every symbol
    alike; use it when one model pools symbols with different histories, so no training row
    comes from after another symbol's test period began. No window is needed then.
    """
    if cutoff is not None:
        before = F.col("ts") < F.lit(cutoff)
        return df.withColumn(name, F.when(before, F.lit("train")).otherwise(F.lit("test")))
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rn = F.row_number().over(by_symbol())
    cut = F.floor(F.lit(ratio) * n)
    return df.withColumn(name, F.when(rn <= cut, F.lit("train")).otherwise(F.lit("test")))
