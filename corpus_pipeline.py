"""From raw documents to shards of training data.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes what a stage
returns as Parquet and reads it again for the next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.decontaminate import find_benchmark_items
from barlab.llm.graph import small_side, stored
from barlab.llm.kd_shards import shard_by_metadata
from barlab.llm.language_id import UNKNOWN, label_languages, train
from barlab.llm.mix_sources import repeat_documents, tempered_weights
from barlab.llm.ngram_join import similar_documents

SHARDS = 40


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without a letter.

    Other documents stay as they are, also where the prediction differs from ``lang``. If no document
    has a label, nothing can be learned, and all stay.
    """
    model = train(docs.select("text", F.col("lang").cast("string").alias("lang")))
    if not model.languages:
        return docs
    labelled = label_languages(docs.select(F.struct("*").alias("doc")), model)
    return labelled.where(F.col("lang_pred") != UNKNOWN).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a Jaccard similarity of 0.8 over five-word shingles, keep the one with the least id.

    Documents without words or without an id are linked with nothing and stay. Of rows that share an
    id, the one whose columns come first as JSON text stays.
    """
    groups = stored(similar_documents(docs, percent=80, size=5), "groups")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    once = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, also with other numbers, names or units."""
    items = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = stored(items.select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One epoch with small sources lifted; documents are repeated or left out by chance, in shuffled order."""
    return repeat_documents(docs, tempered_weights(docs)).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``."""
    return shard_by_metadata(docs, shards=SHARDS)


STAGES = [
    ("language", keep_texts_in_a_language),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_copies),
    ("source_mix", mix_by_source),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the shards."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
