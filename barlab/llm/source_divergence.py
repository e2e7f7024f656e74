"""How the vocabulary of each source differs from that of other sources in the same language.

A source's share of a term is smoothed and kept as a whole number of billionths, so all results are
exact. The divergence of two sources is the sum, over all terms, of the difference of their shares.

Comparing all pairs of sources needs every share of one source beside every share of the other. The work
is cut into a cube: a task owns one cell, made of two blocks of sources and one block of terms. It gets
the slices of the shares that its cell needs, each slice being sent to all cells that use it, and
returns the part of the divergences that its terms add. Spark then adds up these parts along the
axis of terms. So neither a large source nor a large vocabulary has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.llm.graph import small_side, stored
from barlab.llm.words import Block, find_words, span_hashes, text_blocks
from barlab.session import ship_package

#: Shares are counted in units of one in so many, after ``SMOOTHING`` is added to each count.
UNITS = 1_000_000_000
SMOOTHING = 5
#: Sources in a block of sources, and terms in a block of terms, on average.
SOURCES, TERMS = 64, 4096
#: Counts that a task keeps before it adds them up and passes them on.
PENDING = 1 << 19

#: ASCII letters in lower case and all bytes of other characters as they are; the rest separates terms.
_TERM_BYTE = np.arange(256, dtype=np.uint8)
_TERM_BYTE[65:91] += 32
_TERM_BYTE[[k for k in range(128) if not chr(k).isalpha()]] = 32

_COUNTS = "lang string, source string, term string, count long, documents long"
_PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("excess", pa.int64()), ("apart", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each group has each term, and in how many documents, for some texts at a time."""
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()

        def counted(found: list[pa.Table], lang=lang.dictionary, source=source.dictionary) -> list[pa.RecordBatch]:
            total = pa.concat_tables(found).group_by(["group", "term"], use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
            of_lang, of_source = np.divmod(total.column("group").to_numpy(), max(len(source), 1))
            groups = [lang.take(pa.array(of_lang)), source.take(pa.array(of_source))]
            columns = [*groups, *(total.column(c) for c in ("term", "count_sum", "documents_sum"))]
            return pa.table(columns, names=["lang", "source", "term", "count", "documents"]).to_batches()

        found = []
        for block in text_blocks(batch.column("text")):
            data = _TERM_BYTE[block.data]
            words = find_words(Block(block.first_row, data, block.bounds))
            hashes = span_hashes(data, words.starts, words.ends)
            _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
            text, times = np.unique(words.text_of * len(first) + term, return_counts=True)
            text, term = np.divmod(text, max(len(first), 1))
            key, place = np.unique(group[block.first_row + text] * len(first) + term, return_inverse=True)
            of, term = np.divmod(key, max(len(first), 1))
            raw = data.tobytes()
            terms = pa.array([raw[a:b] for a, b in zip(words.starts[first], words.ends[first], strict=True)], pa.binary()).cast(pa.string())
            count, documents = np.bincount(place, times, len(key)).astype(np.int64), np.bincount(place, minlength=len(key))
            found.append(pa.table({"group": of, "term": terms.take(pa.array(term)), "count": count, "documents": documents}))
            if sum(part.num_rows for part in found) > PENDING:
                yield from counted(found)
                found = []
        if found:
            yield from counted(found)


def _share(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term, from 1; exact for counts of any size."""
    exact = [F.coalesce(c, F.lit(0)).cast("decimal(19,0)") for c in (F.col(count) if isinstance(count, str) else count, F.col(total), F.col(terms))]
    units, base = (exact[0] + SMOOTHING) * F.lit(UNITS).cast("decimal(10,0)"), exact[1] + exact[2] * SMOOTHING
    return 1 + F.when(base > 0, F.call_function("div", units, base)).otherwise(0)


def _compare(table: pa.Table) -> pa.Table:
    """One cell: for each pair of sources, how much more they differ over its terms than on terms that both lack."""
    source = table.column("source").combine_chunks().dictionary_encode()
    row, shares = source.indices.to_numpy(), table.column("share").to_numpy()
    term = table.column("term").combine_chunks().dictionary_encode()
    has_term = term.is_valid().to_numpy(zero_copy_only=False)
    block, lacking = np.zeros(len(source.dictionary), dtype=np.int64), np.zeros(len(source.dictionary), dtype=np.int64)
    block[row] = table.column("block").to_numpy()
    lacking[row[~has_term]] = shares[~has_term]
    dense = np.repeat(lacking[:, None], len(term.dictionary), axis=1)
    dense[row[has_term], term.indices.drop_null().to_numpy()] = shares[has_term]

    left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
    here, there = np.flatnonzero(block == left), np.flatnonzero(block == right)
    pairs = []
    for a in here:
        others = there[there != a]
        apart = np.abs(lacking[others] - lacking[a])
        excess = np.abs(dense[others] - dense[a]).sum(axis=1) - apart * dense.shape[1]
        pairs.append((np.full(len(others), a), others, excess, apart))
    a, b, excess, apart = (np.concatenate(c) for c in zip(*pairs, strict=True)) if pairs else [np.zeros(0, np.int64)] * 4
    if left != right:
        a, b, excess, apart = np.append(a, b), np.append(b, a), np.append(excess, excess), np.append(apart, apart)
    names = source.dictionary
    lang = pa.array([table.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), excess, apart], schema=_PARTS)


def divergence(slices: DataFrame, groups: DataFrame, languages: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of each source from each other one of its language.

    ``slices`` holds the ``share`` of each ``term`` that a source has. ``groups`` holds, for each source,
    the share ``lacking`` of all other terms, and ``languages`` the numbers of ``sources`` and ``terms``.
    """
    cuts = small_side(
        languages.select(
            "lang",
            F.ceil(F.col("sources") / SOURCES).cast("int").alias("source_blocks"),
            F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).cast("int").alias("term_blocks"),
        )
    )
    having = slices.join(cuts, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int"))
    lacking = groups.join(cuts, "lang").select("*", F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"))
    lacking = lacking.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    columns = ["lang", "source", "term", "share", "term_block", "source_blocks"]
    rows = having.select(columns).union(lacking.select(columns))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    rows = rows.select("*", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    cells = rows.drop("other", "source_blocks").groupBy("lang", "left", "right", "term_block")
    parts = cells.applyInArrow(_compare, "lang string, source string, item string, excess long, apart long")
    found = parts.groupBy("lang", "source", "item").agg(F.sum("excess").alias("excess"), F.max("apart").alias("apart"))
    return found.join(small_side(languages), "lang").select(
        "lang", "source", "item", (F.col("excess") + F.col("apart") * F.col("terms")).alias("value")
    )


def audit_sources(documents: DataFrame, min_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """For each source, its divergence from the others of its language, and the terms it has too often.

    Reads ``text``, ``lang`` and ``source``; null counts as empty. Terms are runs of letters and of
    characters outside ASCII, with A-Z in lower case. A language's terms are those in ``min_documents`` of
    its documents; every row counts as a document. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1 in each part; of equal values, the first item in UTF-8 order):

    - ``pair``: ``item`` is another source, ``value`` the divergence in billionths, all of them;
    - ``term``: ``item`` is a term more common in the source than in its language, ``value`` by how
      many billionths; the first ``most_terms``.

    A source without terms is compared as well; if its language has none, all divergences are 0. Without
    documents, the result is empty.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by = ["lang", "source"]
    counts = texts.mapInArrow(_count_terms, _COUNTS).groupBy(*by, "term")
    counts = stored(counts.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("documents").alias("documents"))
    kept = stored(kept.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    had = stored(counts.join(kept, ["lang", "term"]).select(*by, "term", "count", "in_lang"), "source-terms")

    held = had.groupBy(by).agg(F.sum("count").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = stored(texts.select(by).distinct().join(held, by, "left"), "sources")
    languages = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(vocabulary, "lang", "left")
    languages = stored(languages.na.fill(0, ["terms", "lang_total"]), "languages")
    groups = groups.join(small_side(languages), "lang")
    groups = stored(groups.select(*by, "total", "terms", "lang_total", _share(F.lit(0), "total", "terms").alias("lacking")), "sources")

    shares = had.join(small_side(groups.drop("lacking")), by).select(
        *by, "term", _share("count", "total", "terms").alias("share"), _share("in_lang", "lang_total", "terms").alias("usual")
    )
    pairs = divergence(shares.drop("usual"), groups.select(*by, "lacking"), languages)
    terms = shares.where("share > usual").select(*by, F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("value"), "item"))
    columns = [*by, "part", "item", "value", "rank"]
    pairs = pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns)
    terms = terms.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= most_terms).select(columns)
    return pairs.union(terms)


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources of all documents, compared within each language."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same result from one table of all terms beside all sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS document,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT lang, source, document, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
  SELECT lang, term, count(*) AS in_lang FROM words GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words GROUP BY lang, source, term
), sources AS (
  SELECT DISTINCT lang, source FROM texts
), filled AS (
  SELECT s.lang, s.source, k.term, k.in_lang, coalesce(c.n, 0) AS n
  FROM sources s JOIN kept k ON s.lang = k.lang
  LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), shares AS (
  SELECT lang, source, term, n,
         1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER w + 5 * count(*) OVER w) AS p,
         1 + (1000000000 * (in_lang + 5)::HUGEINT) // (sum(in_lang) OVER w + 5 * count(*) OVER w) AS q
  FROM filled WINDOW w AS (PARTITION BY lang, source)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY x.lang, x.source, y.source
  ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50"""
