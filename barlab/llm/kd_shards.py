"""Shards of near-equal size from a k-d tree over document metadata.

Starting with all documents, each node of the tree is split at a weighted median along its widest
dimension, until there is a leaf for each shard. A shard then holds documents of similar size,
language and source, so readers that want only some of them skip most shards.

Medians come from histograms: sizes are summed up over the bins of every node's range at once, and
the bin in which the median lies is divided again until what it holds is negligible. Documents that
are equal in a dimension are ordered by text and id, so that a value held by many can be split as
well. Only bounds of bins reach Spark's driver, one row for each node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.llm.graph import stored

ROW_BYTES = 16
#: Bins of a histogram, and the share of a node's bytes that the last bin may hold.
BINS = 256
TOLERANCE = 0.002
#: About how many rows are numbered together.
RUN = 1000
_DIGITS = 31


def _positions(documents: DataFrame, by: tuple[str, ...]) -> dict[str, Column]:
    """Where a document stands in each dimension, from 0 to 2**31. Values of a text column have no order."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES
    places = {"at_0": F.floor(F.log2(size) * (1 << 25)).cast("long")}
    for k, column in enumerate(by, 1):
        places[f"at_{k}"] = F.pmod(F.xxhash64(F.col(column)), F.lit(1 << _DIGITS))
    return places


def _item(values: list[int], at: Column) -> Column:
    return F.get(F.lit(values), at.cast("int"))


def _split(nodes: DataFrame, leaves: list[int], dimensions: int, widths: list[int]) -> DataFrame:
    """Move every document from node n to 2n or 2n + 1; ``leaves`` has the number of shards below each node."""
    at = [f"at_{k}" for k in range(dimensions)]
    ranges = nodes.groupBy("node").agg(F.sum("size").alias("size"), *(f(c).alias(f"{f.__name__}_{c}") for c in at for f in (F.min, F.max)))
    chosen, low, high = ([0] * len(leaves) for _ in range(3))
    need = [0.0] * len(leaves)
    tolerance = [0.0] * len(leaves)
    for r in ranges.collect():
        if not widths:
            widths.extend(max(r[f"max_{c}"] - r[f"min_{c}"], 1) for c in at)
        n = r["node"]
        chosen[n] = max(range(dimensions), key=lambda k: ((r[f"max_at_{k}"] - r[f"min_at_{k}"]) / widths[k], -k))
        low[n] = r[f"min_at_{chosen[n]}"] << _DIGITS
        high[n] = (r[f"max_at_{chosen[n]}"] + 1 << _DIGITS) - 1
        need[n] = r["size"] * (leaves[n] // 2) / leaves[n]
        tolerance[n] = r["size"] * TOLERANCE

    key = F.shiftleft(F.get(F.array(*at), _item(chosen, F.col("node"))), _DIGITS) + F.col("tie")
    keyed = nodes.withColumn("key", key)
    open_nodes = {n for n, k in enumerate(leaves) if k > 1 and high[n] > low[n]}
    cut = [(1 << 62) if k == 1 else low[n] for n, k in enumerate(leaves)]
    while open_nodes:
        searched = keyed.where(F.array_contains(F.lit(sorted(open_nodes)), F.col("node")))
        first, last = _item(low, F.col("node")), _item(high, F.col("node"))
        step = [(b - a) // BINS + 1 for a, b in zip(low, high, strict=True)]
        bins = (
            searched.where(F.col("key").between(first, last))
            .groupBy("node", F.floor((F.col("key") - first) / _item(step, F.col("node"))).alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        )
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("low"))
        target = F.get(F.lit([float(x) for x in need]), F.col("node").cast("int"))
        found = bins.withColumn("upto", upto).where(F.col("upto") >= target).groupBy("node")
        for r in found.agg(F.min(F.struct("low", "high", "size", "upto")).alias("b")).collect():
            n, b = r["node"], r["b"]
            need[n] -= b["upto"] - b["size"]
            low[n], high[n] = b["low"], b["high"]
            if b["size"] <= tolerance[n] or b["low"] == b["high"]:
                cut[n] = b["high"] + 1 if need[n] * 2 >= b["size"] else b["low"]
                open_nodes.discard(n)
    right = F.when(F.col("key") >= _item(cut, F.col("node")), 1).otherwise(0)
    return keyed.withColumn("node", F.col("node") * 2 + right).drop("key")


def shard_by_metadata(
    documents: DataFrame, shards: int | None = None, target_bytes: int = 1 << 29, by: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Assign every document to a shard, and to a slot in it.

    The number of shards is given, or follows from ``target_bytes``. Returns one row per row of
    ``documents``: ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard). A null text counts as empty;
    null metadata is a value of its own. Rows that are equal in everything can't be told apart and
    share a shard. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    tie = F.shiftleft(crc.bitwiseAND(F.lit((1 << 19) - 1)), 12) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 12))
    nodes = documents.select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"), tie.alias("tie"), F.lit(0).alias("node"),
        *(c.alias(name) for name, c in _positions(documents, by).items()),
    )
    nodes = stored(nodes, "shard-metadata")
    rows, total = nodes.agg(F.count("*"), F.sum("size")).first()
    leaves, widths = [shards or max(-(-(total or 0) // target_bytes), 1)], []
    while rows and max(leaves) > 1:
        nodes = stored(_split(nodes, leaves, len(by) + 1, widths), "shard-nodes")
        leaves = [part for k in leaves for part in ((k // 2, k - k // 2) if k > 1 else (k, 0))]
    numbers, shard = [], 0
    for k in leaves:
        numbers.append(shard)
        shard += k
    run = F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(max(rows // len(leaves) // RUN, 1)))
    placed = nodes.select("doc_id", "size", "text_crc32", _item(numbers, F.col("node")).cast("int").alias("shard"), run.alias("run"))
    placed = stored(placed, "shards")
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("text_crc32", "doc_id"))
    return (
        placed.withColumn("place", place)
        .join(runs.select("shard", "run", before.alias("before")), ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def run_kd_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; ``grown_shard`` is null, as more shards would mean another tree."""
    shards = shard_by_metadata(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
