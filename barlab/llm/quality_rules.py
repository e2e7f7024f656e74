"""Quality rules whose cutoffs come with a guarantee on clean documents.

Every text is measured (symbols, repeated words and lines, capitals, word length), and some fixed
limits drop what is broken beyond doubt. For the other rules, labelled documents choose the cutoffs,
separately in each stratum. Cutoffs may be used only if an exact binomial test on the good labelled
documents shows, with confidence ``CONFIDENCE`` for all strata together, that all rules at once reject
less than ``FALSE_REJECTIONS`` of the good ones.

For that, the cutoffs of all rules are put into one order, in which each further cutoff rejects more.
The order comes from the bad documents and a few good ones that are set aside for it, so the other good
documents can test it from lenient to strict without correction (fixed-sequence testing); only across
strata the level is divided (Bonferroni). Of the proven places in the order, the one that separates bad
from good best is taken. A stratum with too few labels proves nothing and keeps its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from barlab.llm.graph import small_side, stored
from barlab.llm.words import find_words, mix, span_hashes, text_blocks, whole_windows, window_hashes
from barlab.session import ship_package

CONFIDENCE = 0.95
FALSE_REJECTIONS = 0.05
#: Among proven cutoffs, what rejecting a share of the good documents costs against the same share of the bad.
GOOD_WEIGHT = 10
#: One in so many good documents helps to order the cutoffs, and is left out of the test.
GUIDES = 10
WINDOW = 8
#: Measure of each rule, mostly from 0 to 1, and cutoffs per unit of it.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "lines": "try_divide(n_dup_lines, n_lines)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "length": "try_divide(word_chars, 20 * n_words)",
}
STEPS = 200

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_SYMBOL, _CAPITAL = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it is a further copy of another."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    further, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    further[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, further


def measure(column: pa.Array) -> np.ndarray:
    """The counts of ``_COUNTS``, a row for each text."""
    out = []
    for block in text_blocks(column):
        data, bounds = block.data, block.bounds
        words = find_words(block)
        salt = mix(np.arange(block.n_texts, dtype=np.uint64) + np.uint64(1))

        def per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks)))[edges])

        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0

        begins = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
        ends = np.append(begins[1:], len(data))
        ends = np.where((ends > begins) & (data[np.maximum(ends, 1) - 1] == 10), ends - 1, ends) if len(data) else ends
        full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
        begins, ends = begins[full], ends[full]
        text_of_line = np.searchsorted(bounds, begins, side="right") - 1
        _, copied = _repeated(span_hashes(data, begins, ends) + salt[text_of_line])

        hashes = span_hashes(data, words.starts, words.ends)
        at = np.flatnonzero(whole_windows(words.first, WINDOW))
        twice, _ = _repeated(window_hashes(hashes, WINDOW)[at] + salt[words.text_of[at]])
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        cover[at[twice]] += 1
        cover[at[twice] + WINDOW] -= 1

        out.append(
            np.stack(
                [
                    np.diff(words.first),
                    per_text(inside & ((data & 0xC0) != 0x80), bounds),
                    per_text(_SYMBOL[data], bounds),
                    np.bincount(text_of_line[copied], minlength=block.n_texts),
                    per_text(np.cumsum(cover[:-1]) > 0, words.first),
                    np.bincount(text_of_line, minlength=block.n_texts),
                    per_text(_CAPITAL[data], bounds),
                ],
                axis=1,
            )
        )
    return np.concatenate(out) if out else np.zeros((0, len(_COUNTS)), dtype=np.int64)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = measure(batch.column(2)).astype(np.int64)
        columns = [pa.array(np.ascontiguousarray(counts[:, k])) for k in range(len(_COUNTS))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["id", "stratum", *_COUNTS])


@F.pandas_udf(DoubleType())
def _p_value(rejected: pd.Series, good: pd.Series, rate: pd.Series) -> pd.Series:
    """Chance of at most so many rejections if the true rate were ``rate``: the exact binomial tail."""

    def tail(k: int, n: int, p: float) -> float:
        if k >= n * p:
            return 1.0
        i = np.arange(1, k + 1)
        steps = np.log((n - i + 1) / i) + np.log(p / (1 - p))
        return float(np.exp(n * np.log1p(-p) + np.concatenate(([0.0], np.cumsum(steps)))).sum())

    return pd.Series([tail(int(k), int(n), p) for k, n, p in zip(rejected, good, rate, strict=True)])


def _order_cutoffs(labelled: DataFrame) -> DataFrame:
    """``(stratum, ladder)``: cutoffs as ``(place, rule, step)``, those first that reject many bad documents for each guide.

    Within a rule, stricter cutoffs come later, so that the documents rejected up to a place only grow.
    """
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES)))
    counts = (
        labelled.where("guide or not good")
        .select("stratum", "good", rules.alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    one = Window.partitionBy("stratum", "rule")
    above = one.orderBy(F.desc("step"))
    odds = (F.sum("bad").over(above) / F.sum("bad").over(one)) / ((F.sum("good").over(above) + 1) / (F.sum("good").over(one) + 1))
    ranked = counts.select("stratum", "rule", "step", "bad", odds.alias("odds")).where("bad > 0")
    ranked = ranked.withColumn("odds", F.max("odds").over(one.orderBy("step")))
    place = F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("odds"), "rule", F.desc("step")))
    return ranked.select("stratum", F.struct(place.alias("place"), "rule", "step").alias("cutoff")).groupBy("stratum").agg(F.collect_list("cutoff").alias("ladder"))


def choose_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, confidence: float = CONFIDENCE) -> DataFrame:
    """``(stratum, rule, cutoff)`` from ``(stratum, good, <a column for each rule>)``; a document at or above a cutoff is rejected.

    A stratum that proves nothing has no rows.
    """
    guide = F.col("good") & (F.pmod(F.xxhash64(*RULES), F.lit(GUIDES)) == 0)
    steps = (F.floor(F.col(r) * STEPS).alias(r) for r in RULES)
    labelled = stored(labelled.select("stratum", "good", guide.alias("guide"), *steps), "labelled")
    ladders = stored(_order_cutoffs(labelled), "ladders")

    def rejects(cutoff: Column) -> Column:
        return reduce(lambda other, r: F.when(cutoff["rule"] == r, F.col(r) >= cutoff["step"]).otherwise(other), RULES, F.lit(False))

    place = F.array_min(F.transform(F.filter("ladder", rejects), lambda cutoff: cutoff["place"]))
    counts = (
        labelled.where("not guide")
        .join(small_side(ladders), "stratum")
        .groupBy("stratum", place.alias("place"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    one = Window.partitionBy("stratum")
    tests = counts.select(
        "stratum",
        "place",
        *(F.sum(c).over(one.orderBy(F.asc_nulls_last("place"))).alias(c) for c in ("good", "bad")),
        *(F.sum(c).over(one).alias(f"all_{c}") for c in ("good", "bad")),
    )
    level = (1 - confidence) / max(labelled.select("stratum").distinct().count(), 1)
    tests = tests.withColumn("p", _p_value(F.col("good"), F.col("all_good"), F.lit(false_rejections)))
    gain = F.try_divide("bad", "all_bad") - GOOD_WEIGHT * F.try_divide("good", "all_good")
    proven = tests.where(F.col("place").isNotNull() & (F.col("p") <= level) & (gain > 0))
    best = proven.groupBy("stratum").agg(F.max_by("place", F.struct(gain.alias("gain"), -F.col("place"))).alias("best"))
    chosen = ladders.join(best, "stratum").select("stratum", "best", F.inline("ladder")).where("place <= best")
    return chosen.groupBy("stratum", "rule").agg((F.min("step") / STEPS).alias("cutoff"))


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Measure every text of ``documents`` and decide whether to keep it.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and ids without a document
    are ignored, and repeated labels count each. Returns one row per document: ``doc_id``, the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``broken_rules`` (names of the learned rules it breaks, or null if the labels of its
    stratum prove no cutoff). A null text counts as empty and fails. Documents without a stratum form
    one of their own.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(stratum).cast("string").alias("stratum"), F.col(text_column).alias("text")
    )
    schema = "id long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS)
    measured = stored(texts.mapInArrow(_measure_batches, schema), "measures")
    measured = measured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    measured = measured.withColumns({rule: F.coalesce(F.expr(value), F.lit(0.0)) for rule, value in RULES.items()})
    good = labels.where("quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(measured.where("not base_failed").join(good, "id").withColumn("stratum", F.coalesce("stratum", F.lit(""))))
    of_stratum = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    by_stratum = stored(cutoffs.groupBy(F.col("stratum").alias("of")).agg(of_stratum), "cutoffs")
    judged = measured.join(small_side(by_stratum), F.coalesce("stratum", F.lit("")) == F.col("of"), "left")
    broken = F.array_compact(F.array(*(F.when(F.col(r) >= F.col("cutoffs")[r], F.lit(r)) for r in RULES)))
    return judged.withColumn("broken_rules", F.when(F.col("cutoffs").isNotNull(), broken)).select(
        F.col("id").alias("doc_id"),
        *_COUNTS[:5],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(F.size("broken_rules") <= 0, F.lit(True))).alias("kept"),
        "broken_rules",
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with cutoffs per language learned from the table of labels."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
