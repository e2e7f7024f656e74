"""Merging a newer load into a stored table without duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlab.session import work_root


def merge_snapshot(old: DataFrame, new: DataFrame,
                   keys: Sequence[str] | None = None) -> DataFrame:
    """Without ``keys``: append (UNION ALL). With ``keys``: every new row, plus every old row
    whose key is not in ``new`` (an upsert). The anti join shuffles both sides once by key."""
    if not keys:
        return old.unionByName(new)
    kept = old.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new.select(*old.columns))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def upsert_table(spark: SparkSession, path: str, new: DataFrame, keys: Sequence[str],
                 partition_by: str) -> DataFrame:
    """Upsert ``new`` into the Parquet table at ``path`` and return the table.

    The table is partitioned by ``partition_by``, a column that follows from the keys (the year
    of a key's time, say), and only partitions with new rows are read and replaced. Spark writes
    them beside the table and moves them in once all are complete, so a job that fails while it
    writes leaves the table as it was. The merged rows are checkpointed first: the write never reads the files
    it replaces. Repeating the merge with the same rows leaves the table unchanged.
    """
    work_root(spark)
    merged = new
    if table_exists(spark, path):
        touched = new.select(partition_by).distinct()
        stored = (spark.read.schema(new.schema).parquet(path).select(*new.columns)
                  .join(touched, partition_by, "left_semi"))
        merged = merge_snapshot(stored, new, keys).checkpoint(eager=True)
    (merged.hint("rebalance", partition_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    return spark.read.schema(new.schema).parquet(path).select(*new.columns)
