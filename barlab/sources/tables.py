"""Parquet scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filter pushdown reach the Parquet reader because nothing here is
    materialised; callers select and filter, Catalyst does the rest.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def wall_clock_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less timestamps as ``timestamp_ntz``: inference reads them in the session time
    zone, and converting back in the same zone restores the written wall-clock values."""
    return df.select(*[
        F.col(f.name).cast("timestamp_ntz").alias(f.name)
        if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ])
