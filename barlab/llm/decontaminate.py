"""Benchmark questions inside documents, also with other numbers, names or units.

Texts are read as templates: a word with a digit becomes <number>, a unit of measure <unit>, a
capitalised word inside a sentence <name>; the rest stays as lower-case words without punctuation.
Windows of ``WINDOW`` template words are hashed, and the documents' windows joined with those of the
benchmark. What stood in the placeholders is then compared: at one place in a document, the same
value in the question must stand for the same value in the document, or the match is dropped. A
document contains a question if consistent windows near each other cover ``COVERAGE`` of the question's.
Fragments of a question that are strewn over a document don't add up.

A capitalised word that begins a sentence may be a name or not, so its windows are looked up in both
readings. Questions that are nearly all placeholders, such as sums, are looked up by their literal words.

Before the join, a bit table of the benchmark's windows removes windows that can't match. Its size
is fixed; on a full table, more windows go into the join, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.words import Block, find_words, mix, span_hashes, text_blocks, whole_windows, window_hashes
from barlab.session import ship_package

WINDOW = 5
COVERAGE = 0.8
#: Fewest plain words in a window that is looked up.
LEAST_PLAIN = 3
#: The same where words that begin a sentence are read as names.
LEAST_PLAIN_NAMED = 2
#: Units that read as <unit>, by quantity.
UNITS = """
mm cm dm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
mg g kg ton tons tonne tonnes gram grams kilogram kilograms ounce ounces pound pounds lb lbs
ml cl l litre litres liter liters gallon gallons pint pints cup cups
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees mph kmh
""".split()

_BITS = 1 << 26
_DIGIT, _UPPER, _PLAIN = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER[65:91] = True
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = _PLAIN[128:] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?:")] = True


def _hash_words(words: list[str]) -> np.ndarray:
    block = next(text_blocks(pa.array([" ".join(words)])))
    found = find_words(block)
    return span_hashes(block.data, found.starts, found.ends, lower=True)


_UNIT_HASHES = np.sort(_hash_words(UNITS))
_TEMPLATE, _NAMED, _LITERAL = range(3)
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))


def _without_accented_capitals(data: np.ndarray) -> np.ndarray:
    """Latin-1 capitals (0xC3 and 0x80 to 0x9E in UTF-8, but for the multiplication sign) as small letters."""
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    data = data.copy()
    data[second] += 32
    return data


class Templates:
    """Template words of a block: their hashes, the values behind placeholders, and where texts begin."""

    def __init__(self, block: Block) -> None:
        data = block.data
        found = find_words(block)
        plain = _PLAIN[data]
        values = span_hashes(_without_accented_capitals(data), found.starts, found.ends, lower=True, keep=plain)

        def count(marks: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(marks)))
            return total[found.ends] - total[found.starts]

        begins = np.zeros(len(values), dtype=bool)
        begins[found.first[:-1][np.diff(found.first) > 0]] = True
        ended = np.concatenate(([True], _STOP[data[found.ends[:-1] - 1]])) if len(values) else begins
        lines = np.concatenate(([0], np.cumsum(data == 10)))[found.starts]
        ended |= begins | np.concatenate(([1], np.diff(lines))).astype(bool)[: len(values)]
        capital = _UPPER[data[found.starts]]
        if len(data):
            second = data[np.minimum(found.starts + 1, len(data) - 1)]
            accented = (data[found.starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
            third = np.where(accented, data[np.minimum(found.starts + 2, len(data) - 1)], second)
            capital = (capital | accented) & (third >= 97) & (found.ends - found.starts > 1)
        number = count(_DIGIT[data]) > 0
        unit = np.isin(values, _UNIT_HASHES)
        name = capital & ~ended & ~unit
        hashes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
        use = count(plain) > 0
        self.slot = (number | unit | name)[use]
        self.initial = (capital & ended & ~unit & ~number)[use]
        self.hashes, self.values = hashes[use], values[use]
        self.first = np.concatenate(([0], np.cumsum(use)))[found.first]

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each reading: its number, first words and hashes of its windows, their hashes as templates, and which words are placeholders."""
        if len(self.hashes) < WINDOW:
            return
        at = np.flatnonzero(whole_windows(self.first, WINDOW))
        named = self.slot | self.initial

        def count(marks: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(marks)))
            return total[at + WINDOW] - total[at]

        few = count(self.slot) <= WINDOW - LEAST_PLAIN
        both = few & (count(self.initial) > 0) & (count(named) <= WINDOW - LEAST_PLAIN_NAMED)
        templates = window_hashes(self.hashes, WINDOW)
        names = window_hashes(np.where(self.initial, _NAME, self.hashes), WINDOW)
        yield _TEMPLATE, at[few], templates[at[few]], templates[at[few]], self.slot
        yield _NAMED, at[both], names[at[both]], templates[at[both]], named
        literal = window_hashes(self.values, WINDOW)[at[~few]]
        yield _LITERAL, at[~few], literal, literal, self.slot


def _windows(bits: np.ndarray | None):
    """Windows of each text; with ``bits``, only those that the table has, and else literal ones only of texts without templates."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = Templates(block)
                has_template = np.zeros(block.n_texts, dtype=bool)
                for reading, at, hashes, windows, slot in words.windows():
                    text = np.searchsorted(words.first, at, side="right") - 1
                    if bits is not None:
                        place = hashes % np.uint64(_BITS)
                        use = (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    else:
                        use = ~has_template[text] if reading == _LITERAL else np.ones(len(at), dtype=bool)
                        has_template[text] = True
                    at, hashes, windows, text = at[use], hashes[use], windows[use], text[use]
                    inside = at[:, None] + np.arange(WINDOW)
                    values = np.where(slot[inside], words.values[inside], np.uint64(0)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(block.first_row + text)),
                            pa.array(at - words.first[text]),
                            pa.array(hashes.view(np.int64)),
                            pa.array(windows.view(np.int64)),
                            pa.array(np.full(len(at), reading == _NAMED)),
                            pa.ListArray.from_arrays(np.arange(0, values.size + 1, WINDOW, dtype=np.int32), values.ravel()),
                        ],
                        names=["id", "position", "template", "window", "named", "slots"],
                    )

    return read


def _template_windows(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_windows(bits), f"id {id_type}, position long, template long, window long, named boolean, slots array<long>")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """``_BITS`` bits, of which those of the windows' hashes are set."""
    byte = F.shiftrightunsigned(F.pmod(F.col("template"), F.lit(_BITS)), 3)
    strip = F.floor(byte / 65536)

    def fill(table: pa.Table) -> pa.Table:
        part = np.zeros(65536 * 8, dtype=bool)
        part[table.column("template").to_numpy() % (65536 * 8)] = True
        return pa.table({"strip": table.column("strip")[:1], "bits": [np.packbits(part, bitorder="little").tobytes()]})

    found = windows.select(strip.alias("strip"), F.pmod("template", F.lit(_BITS)).alias("template")).distinct()
    bits = np.zeros(_BITS // 8, dtype=np.uint8)
    for strip_at, data in found.groupBy("strip").applyInArrow(fill, "strip long, bits binary").toLocalIterator():
        bits[strip_at * 65536 : (strip_at + 1) * 65536] = np.frombuffer(data, dtype=np.uint8)
    return bits


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``benchmark`` has ``item_id`` and ``text``. Returns a row for each pair, and none for clean
    documents: ``doc_id``, ``item_id``, ``coverage`` (share of the item's windows found) and
    ``changed`` (whether a number, name or unit differs from the item's). Null and empty texts match
    nothing; items of fewer than ``WINDOW`` words are too common to look for. Items with equal text
    are found each; items that share an id count as one.
    """
    ship_package(documents.sparkSession)
    items = _template_windows(benchmark.select(F.col("item_id").alias("id"), "text"))
    items = items.select(
        F.col("id").alias("item_id"),
        F.col("position").alias("item_position"),
        "template",
        "window",
        F.col("named").alias("item_named"),
        F.col("slots").alias("item_slots"),
    )
    sizes = items.groupBy("item_id").agg(
        F.count_distinct("window").alias("n_windows"), (F.max("item_position") + WINDOW).alias("n_words"))
    bits = _bit_table(items)
    found = _template_windows(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), bits)
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["slots"] != 0)

    def match(use: Column) -> Column:
        """Windows found and values compared at one place; null if a value of the question stands for several."""
        windows, values = F.collect_set(F.when(use, F.col("window"))), F.array_distinct(F.flatten(F.collect_set(F.when(use, pairs))))
        consistent = F.size(F.array_distinct(F.transform(values, lambda x: x["item_slots"]))) == F.size(values)
        return F.when(consistent & (F.size(windows) > 0), F.struct(windows.alias("windows"), values.alias("pairs")))

    places = (
        found.drop("window")
        .join(items, "template")
        .groupBy("id", "item_id", (F.col("position") - F.col("item_position")).alias("place"))
        .agg(F.coalesce(match(F.lit(True)), match(~F.col("named") & ~F.col("item_named"))).alias("match"))
    )
    # Where words were put in or left out, the places of one copy differ by their number. Each place counts in
    # two stretches that overlap by half, so places up to an item's length apart share at least one.
    stretch = F.floor(F.col("place") / F.col("n_words"))
    return (
        places.where("match is not null")
        .select("id", "item_id", "place", "match.*")
        .withColumn("changed", F.exists("pairs", lambda x: x["slots"] != x["item_slots"]))
        .join(sizes, "item_id")
        .withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
        .groupBy("id", "item_id", "stretch", "n_windows")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("n_found"), F.every("changed").alias("changed"))
        .where(F.col("n_found") >= coverage * F.col("n_windows"))
        .groupBy("id", "item_id", "n_windows")
        .agg(F.max("n_found").alias("n_found"), F.every("changed").alias("changed"))
        .select(F.col("id").alias("doc_id"), "item_id", (F.col("n_found") / F.col("n_windows")).alias("coverage"), "changed")
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
