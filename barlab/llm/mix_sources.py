"""Mix sources to target weights by Poisson replication.

A source's target share of the text, divided by the share that it has, is the mean number of times
that each of its documents is repeated. The number for one document is drawn from the Poisson
distribution with that mean, by inverting its distribution function at a hash of the seed and the
document's id. So every document is decided on its own, the same way in every run, and the shares
come out right on average. The copies are then spread and sorted by another hash.
"""

from __future__ import annotations

from math import ceil, lgamma, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from barlab.llm.graph import small_side, stored

#: Target weights are the shares of the sources to this power, which lifts small sources.
TEMPERING = 0.7


@F.pandas_udf(ArrayType(DoubleType()))
def _distribution(mean: pd.Series) -> pd.Series:
    """P(X <= 0), P(X <= 1), ... for a Poisson X, as far as a double can tell it from 1."""

    def cumulative(m: float) -> np.ndarray:
        if not m > 0:
            return np.ones(1)
        k = range(ceil(m + 12 * sqrt(m) + 30))
        return np.minimum(np.cumsum(np.exp([i * log(m) - m - lgamma(i + 1) for i in k])), 1.0)

    return mean.map(cumulative)


def tempered_weights(documents: DataFrame, power: float = TEMPERING) -> DataFrame:
    """``(source, weight)``: each source's bytes of text to ``power``."""
    return documents.groupBy("source").agg(F.pow(F.sum(_size("text")), F.lit(power)).alias("weight"))


def _size(text: str):
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1.0


def mix_sources(documents: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The columns of ``documents`` beside those of ``repeat_documents``; columns named ``replica`` or
    ``shuffle_key`` are replaced."""
    rows = repeat_documents(documents.drop("replica", "shuffle_key"), weights, epochs, seed)
    return rows.select("row.*", "replica", "shuffle_key")


def repeat_documents(documents: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat and drop documents so that sources have the shares given by ``weights``, in shuffled order.

    ``weights`` has ``source`` (each once, null for documents without one) and ``weight``, which need
    not sum to 1. The result has about ``epochs`` times the bytes of ``documents``; sources without a
    positive weight are left out. Returns each document as the struct ``row``, with ``replica`` (from 1)
    and ``shuffle_key``, the order within each partition. Documents that share an id are repeated
    equally often.
    """
    held = documents.groupBy("source").agg(F.sum(_size("text")).alias("bytes"))
    rates = held.join(
        weights.where("weight > 0").select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight")),
        F.col("source").eqNullSafe(F.col("of")),
    )
    rates = stored(rates.select("of", "bytes", "weight"), "source-rates")
    totals = rates.agg(F.sum("weight"), F.sum("bytes")).first()
    scale = epochs * (totals[1] or 0) / (totals[0] or 1)
    rates = stored(rates.select("of", _distribution(F.col("weight") * scale / F.col("bytes")).alias("upto")), "source-rates")

    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id")), 11) / float(1 << 53)
    copies = F.size(F.filter("upto", lambda p: p <= chance))
    rows = documents.select(F.struct("*").alias("row"))
    rows = rows.join(small_side(rates), F.col("row.source").eqNullSafe(F.col("of"))).select("row", copies.alias("copies"))
    rows = rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("replica"))
    key = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.col("replica"))
    return rows.withColumn("shuffle_key", key).repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all documents, with small sources lifted."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents, tempered_weights(documents))
