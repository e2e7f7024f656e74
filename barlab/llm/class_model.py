"""Perplexity from a Brown class-based bigram model.

Words that occur three times or more in the training texts are put into classes by exchange clustering:
in each round, every word of one half of the core vocabulary moves to the class that raises the average
mutual information of neighbouring classes most, given the other words' classes (as in Uszkoreit and
Brants, 2008, where moves of a round are decided side by side). All other words then choose their class
in the same way. The model is

    P(text) = product of P(class | class before) * P(word | class),

where every text ends with an end token, which is also what stands before its first word. Words seen
once or twice form a class of their own, in which absolute discounting leaves room for unseen words.
Counts cover the whole training text.

Texts are read twice, to count words and to encode them. The most frequent words become numbers, whose
classes every task knows. Those of all other words stay in a Spark table keyed by word, however long it
gets: each of their occurrences is joined with it, along with the classes beside it. Only tables of
classes by classes, and of the core vocabulary by classes, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.graph import stored
from barlab.llm.words import find_words, span_hashes, text_blocks
from barlab.session import ship_package

#: Frequent words, with numbers below RARE, are known to every task. The first CORE of them shape the classes.
RARE = 65_535
CORE = 8_192
MIN_COUNT = 3
CLASSES = 64
ROUNDS = 5
#: Weight, in tokens, of the plain class frequencies in P(class | class before).
PRIOR = 50.0
_MERGED = 1 << 21
#: Files that one task reads to count neighbours, at most, and numbers that are added up together.
_SPLITS, _STRIP = 16, 1 << 16


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of a few million at a time."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for block in text_blocks(batch.column(0)):
            words = find_words(block)
            waiting.append(span_hashes(block.data, words.starts, words.ends, lower=True))
            if sum(map(len, waiting)) >= _MERGED:
                yield counted()
    if waiting:
        yield counted()


@dataclass
class Vocabulary:
    """Numbers of frequent words, 0 for the most frequent. Others get ``RARE``."""

    words: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(self.words)
        self.sorted = np.append(self.words[self.order], np.uint64(2**64 - 1))
        self.begin = np.searchsorted(self.sorted, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.longest = int(np.diff(np.append(self.begin, len(self.words))).max())

    def numbers(self, words: np.ndarray) -> np.ndarray:
        place = self.begin[(words >> np.uint64(46)).astype(np.int64)]
        found = np.full(len(words), RARE, dtype=np.uint16)
        for _ in range(self.longest):
            hit = np.flatnonzero(self.sorted[place] == words)
            found[hit] = self.order[place[hit]]
            place = np.minimum(place + 1, len(self.words))
        return found


def _encode(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, rare = [], []
            for block in text_blocks(batch.column(3)):
                words = find_words(block)
                hashes = span_hashes(block.data, words.starts, words.ends, lower=True)
                found = vocabulary.numbers(hashes)
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    numbers.append(found[a:b].tobytes())
                    rare.append(hashes[a:b][found[a:b] == RARE].tobytes())
            columns = [*batch.columns[:3], pa.array(numbers, pa.binary()), pa.array(rare, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "held_out", "numbers", "rare"])

    return encode


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of some texts with the end token (-1) before, between and after them; where each text begins."""
    texts = [np.frombuffer(x, dtype=np.uint16) for x in column.to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(x) + 1 for x in texts])))
    tokens = np.full(first[-1] + 1, -1, dtype=np.int64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[first] = False
    tokens[inside] = np.concatenate(texts) if texts else []
    return tokens, first


def _strips(texts: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray], None], strip: int = _STRIP) -> DataFrame:
    """The array to which ``add`` adds what it counts in the tokens of a few texts at a time, in strips.

    Each task has one such array, and passes it on in strips that are added up in many places.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 512):
                add(_joined(batch.column(0)[at : at + 512])[0], counts)
        for at in range(0, counts.size, strip):
            sums = counts.reshape(-1)[at : at + strip].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([sums])], names=["at", "sums"])

    def whole(table: pa.Table) -> pa.Table:
        total = np.zeros(len(table.column("sums")[0].as_py()) // 8, dtype=np.int64)
        for sums in table.column("sums"):
            total += np.frombuffer(sums.as_py(), dtype=np.int64)
        return pa.table({"at": table.column("at")[:1], "sums": [total.tobytes()]})

    texts = texts.select("numbers")
    files = texts.rdd.getNumPartitions()
    texts = texts.coalesce(max(texts.sparkSession.sparkContext.defaultParallelism, files // _SPLITS))
    return texts.mapInArrow(partial, "at long, sums binary").groupBy("at").applyInArrow(whole, "at long, sums binary")


def _sum_over(texts: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The whole array of ``_strips``, for shapes that Spark's driver can hold."""
    total = np.zeros(int(np.prod(shape)), dtype=np.int64)
    for at, sums in _strips(texts, shape, add).collect():
        total[at : at + _STRIP] = np.frombuffer(sums, dtype=np.int64)
    return total.reshape(shape)


def _count_neighbours(classes: np.ndarray, words: int) -> Callable[[np.ndarray, np.ndarray], None]:
    """Counts for ``[word, side, class]`` how often each of the first ``words`` words follows (0) and precedes (1) each class."""
    n = CLASSES + 2

    def add(tokens: np.ndarray, counts: np.ndarray) -> None:
        of = classes[tokens]
        for side, word, beside in ((0, tokens[1:], of[:-1]), (1, tokens[:-1], of[1:])):
            use = (word >= 0) & (word < words)
            places, times = np.unique((2 * word[use] + side) * n + beside[use], return_counts=True)
            counts.reshape(-1)[places] += times

    return add


def _best_classes(after: np.ndarray, before: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The class for each word that suits its neighbours best.

    ``after[w, c]`` and ``before[w, c]`` count word w following and preceding class c. ``steps`` holds the
    same two counts for all words of each class. Class CLASSES (words without a class) and CLASSES + 1 (ends of texts) are
    neighbours, but no word moves there.
    """

    def information(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:CLASSES] + 0.1
        return np.log(pairs * pairs.sum() / pairs.sum(axis=0) / pairs.sum(axis=1, keepdims=True))

    return np.argmax(after @ information(steps[0]).T + before @ information(steps[1]).T, axis=1)


def _add_steps(steps: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> None:
    """Add the neighbours of words, ``counts[word, side]``, to those of their classes."""
    for side in (0, 1):
        np.add.at(steps[side], classes, counts[:, side])


def exchange(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The best class of every word, the others' classes being as they are."""
    steps = np.zeros((2, CLASSES + 2, CLASSES + 2))
    _add_steps(steps, counts, classes)
    return _best_classes(counts[:, 0], counts[:, 1], steps)


def exchange_in_tasks(texts: DataFrame, classes: np.ndarray, words: int) -> np.ndarray:
    """As ``exchange`` for the first ``words`` words, whose neighbours are counted and stay on the executors."""
    n = CLASSES + 2
    width = 2 * n
    strips = _strips(texts, (words, 2, n), _count_neighbours(classes, words), _STRIP // width * width)
    strips = stored(strips, "neighbours")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for at, sums in zip(*batch.columns, strict=True):
                yield at.as_py() // width, np.frombuffer(sums.as_py(), dtype=np.int64).reshape(-1, 2, n)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros((2, n, n))
        for first, counts in read(batches):
            _add_steps(steps, counts, classes[first : first + len(counts)])
        yield pa.RecordBatch.from_arrays([pa.array([steps.tobytes()])], names=["steps"])

    steps = np.zeros((2, n, n))
    for (part,) in strips.mapInArrow(add_up, "steps binary").collect():
        steps += np.frombuffer(part).reshape(steps.shape)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, counts in read(batches):
            best = _best_classes(counts[:, 0], counts[:, 1], steps).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([best.tobytes()])], names=["first", "best"])

    best = np.zeros(words, dtype=np.int64)
    for first, chosen in strips.mapInArrow(choose, "first long, best binary").collect():
        best[first : first + len(chosen)] = np.frombuffer(chosen, dtype=np.uint8)
    return best


def cluster_words(texts: DataFrame, words: int) -> np.ndarray:
    """Class of every frequent word, of all other words (CLASSES) and of the end token (the last entry)."""
    classes = np.full(RARE + 2, CLASSES)
    classes[-1] = CLASSES + 1
    classes[: min(CLASSES, words)] = np.arange(min(CLASSES, words))
    core = min(CORE, words)
    for turn in range(ROUNDS if words else 0):
        best = exchange(_sum_over(texts, (core, 2, CLASSES + 2), _count_neighbours(classes, core)), classes[:core])
        moves = (np.arange(core) % 2 == turn % 2) | (classes[:core] == CLASSES)
        classes[:core][moves] = best[moves]
    if words > core:
        classes[core:words] = exchange_in_tasks(texts, classes, words)[core:]
    return classes


def _score(classes: np.ndarray, step: np.ndarray, emit: np.ndarray, plain: np.ndarray):
    """Score what lies between and in frequent words and ends of texts; the rest is left at 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                tokens, first = _joined(part.column(3))
                of, rare = classes[tokens], tokens == RARE
                model = np.where(rare[:-1] | rare[1:], 0, step[of[:-1], of[1:]]) + emit[tokens[1:]]
                totals = [np.add.reduceat(x, first[:-1]) for x in (model, plain[tokens[1:]], rare[1:])]
                columns = [*part.columns[:3], *map(pa.array, (np.diff(first), totals[2].astype(np.int64), totals[0], totals[1]))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "held_out", "n_tokens", "n_rare", "model", "plain"])

    return score


_OCCURRENCE = "row long, held_out boolean, word long, before int, after int, next long"


def _other_words(classes: np.ndarray):
    """Each occurrence of a word without a number, between the classes beside it.

    A neighbour without a number has class -1; if it follows, it is ``next``.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                tokens, first = _joined(part.column("numbers"))
                words = np.frombuffer(b"".join(part.column("rare").to_pylist()), dtype=np.int64)
                at = np.flatnonzero(tokens == RARE)
                text = pa.array(np.searchsorted(first, at, side="right") - 1)
                before, after = (np.where(tokens[beside] == RARE, -1, classes[tokens[beside]]) for beside in (at - 1, at + 1))
                following = pa.array(np.append(words[1:], 0)[: len(words)], mask=after >= 0)
                columns = [part.column("row").take(text), part.column("held_out").take(text), pa.array(words)]
                columns += [pa.array(before, pa.int32()), pa.array(after, pa.int32()), following]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "held_out", "word", "before", "after", "next"])

    return occurrences


def _choose(steps: np.ndarray):
    """The class of each word, from how often it stood between which classes."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                seen = part.column("seen")
                word = np.repeat(np.arange(len(part)), np.diff(seen.offsets.to_numpy()))
                places = seen.flatten()
                counts = np.zeros((2, len(part), CLASSES + 2))
                for side, name in zip(counts, ("before", "after"), strict=True):
                    beside = places.field(name).to_numpy()
                    np.add.at(side, (word, np.where(beside < 0, CLASSES, beside)), places.field("n").to_numpy())
                best = pa.array(_best_classes(*counts, steps), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("word"), best], names=["chosen", "class"])

    return choose


def class_model_scores(
    documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", frequent: int = RARE
) -> DataFrame:
    """Score every text by a class model and a plain add-one model, learned from those not ``held_out``.

    Returns one row per row of ``documents``: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end
    token), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``, the
    log10 probabilities under the plain and the class model. ``perplexity`` is per token, from
    ``score``. A null text reads as empty: only its end token is scored. With no training text at all,
    scores come from the priors alone. ``frequent`` is how many words every task knows by number.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).alias("text"),
    )
    training = texts.where("not held_out")
    counts = training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    top = counts.where(F.col("n") >= MIN_COUNT).orderBy(F.desc("n"), "word").limit(min(frequent, RARE)).toArrow()
    vocabulary = Vocabulary(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy())

    encoded = stored(
        texts.mapInArrow(_encode(vocabulary), "row long, id long, held_out boolean, numbers binary, rare binary"), "encoded"
    )
    learned = encoded.where("not held_out")
    ends = learned.count()
    words = len(vocabulary.words)
    classes = cluster_words(learned, words)
    # Shuffle files of the steps so far are deleted once the driver has collected its garbage.
    documents.sparkSession.sparkContext._jvm.System.gc()

    n = CLASSES + 2

    def add_steps(tokens: np.ndarray, counts: np.ndarray) -> None:
        known = (tokens[:-1] != RARE) & (tokens[1:] != RARE)
        pairs = classes[tokens[:-1]] * n + classes[tokens[1:]]
        for side, chosen in zip(counts, (pairs, pairs[known]), strict=True):
            side += np.bincount(chosen, minlength=n * n).reshape(n, n)

    so_far, steps = _sum_over(learned, (2, n, n), add_steps)

    others = encoded.mapInArrow(_other_words(classes), _OCCURRENCE)
    places = others.where("not held_out").groupBy("word", "before", "after").agg(F.count("*").alias("n"))
    places = places.groupBy("word").agg(F.collect_list(F.struct("before", "after", "n")).alias("seen"), F.sum("n").alias("n"))
    chosen = places.where(F.col("n") >= MIN_COUNT).select("word", "seen")
    chosen = stored(chosen.mapInArrow(_choose(np.stack([so_far.T, so_far])), "chosen long, class int"), "word-classes")
    lexicon = counts.join(chosen, F.col("word") == F.col("chosen"), "left").drop("chosen")
    lexicon = stored(lexicon.withColumn("class", F.coalesce("class", F.lit(CLASSES))), "lexicon")
    own = F.coalesce("class", F.lit(CLASSES)).alias("own")
    others = stored(others.join(lexicon, "word", "left").select("row", "held_out", "before", own, "after", "n", "next"), "other-words")
    ahead = others.where("next is not null").select("row", "held_out", F.col("own").alias("before"), F.col("next").alias("word"))
    ahead = stored(ahead.join(lexicon, "word", "left").select("row", "held_out", "before", own), "other-pairs")

    beside = others.select("held_out", F.explode(F.array(F.struct("before", "own"), F.struct(F.col("own").alias("before"), F.col("after").alias("own")))).alias("s"))
    beside = beside.select("held_out", "s.*").where("before >= 0 and own >= 0").union(ahead.drop("row"))
    for a, b, times in beside.where("not held_out").groupBy("before", "own").count().collect():
        steps[a, b] += times
    share = (steps.sum(axis=0) + 1) / (steps.sum() + n)
    step = np.log10((steps + PRIOR * share) / (steps.sum(axis=1, keepdims=True) + PRIOR))

    size = np.bincount(classes[:words], weights=vocabulary.counts, minlength=n)
    chosen_sizes = lexicon.where(F.col("class") < CLASSES).groupBy("class").agg(F.sum("n")).collect()
    for c, total in chosen_sizes:
        size[c] += total
    emit, plain = np.zeros(RARE + 2), np.zeros(RARE + 2)
    emit[:words] = np.log10(vocabulary.counts / size[classes[:words]])
    all_tokens, all_types = tokens + ends, distinct + (ends > 0)
    every = all_tokens + all_types + 1
    plain[:words] = np.log10((vocabulary.counts + 1) / every)
    plain[-1] = np.log10((ends + 1) / every)
    scored = encoded.select("row", "id", "held_out", "numbers").mapInArrow(
        _score(classes, step, emit, plain),
        "row long, id long, held_out boolean, n_tokens long, n_rare long, model double, plain double",
    )

    # words without a class: those seen once or twice, and a share for the unseen
    left, types = once + 2 * twice, once + twice
    off = once / (once + 2 * twice) if once else 0.5
    size[CLASSES] = left + 1
    weight = F.when(F.col("n").isNull(), off * types + 1).when(F.col("own") == CLASSES, F.col("n") - off).otherwise(F.col("n"))
    table = [(a, b, float(step[a, b])) for a in range(n) for b in range(n)]
    table = documents.sparkSession.createDataFrame(table, "a int, b int, step double")
    sizes = documents.sparkSession.createDataFrame([(c, float(size[c])) for c in range(CLASSES + 1)], "c int, size double")
    into, out_of = (F.broadcast(table.toDF(f"{side}_a", f"{side}_b", side)) for side in ("into", "out_of"))
    zero = F.lit(0.0)
    rare = (
        others.join(into, (F.col("before") == F.col("into_a")) & (F.col("own") == F.col("into_b")), "left")
        .join(out_of, (F.col("own") == F.col("out_of_a")) & (F.col("after") == F.col("out_of_b")), "left")
        .join(F.broadcast(sizes), F.col("own") == F.col("c"))
        .select(
            "row",
            F.col("n").isNotNull().cast("long").alias("known"),
            (F.coalesce("into", zero) + F.coalesce("out_of", zero) + F.log10(weight / F.col("size"))).alias("model"),
            F.log10((F.coalesce("n", F.lit(0)) + 1) / every).alias("plain"),
        )
    )
    between = ahead.join(into, (F.col("before") == F.col("into_a")) & (F.col("own") == F.col("into_b")))
    rare = rare.union(between.select("row", F.lit(0).cast("long"), "into", zero)).groupBy("row")
    rare = rare.agg(F.sum("known").alias("rare_known"), F.sum("model").alias("rare_model"), F.sum("plain").alias("rare_plain"))
    return (
        scored.join(rare, "row", "left")
        .select(
            F.col("id").alias("doc_id"),
            "held_out",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") - int(not ends) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(all_tokens).cast("long").alias("train_tokens"),
            (F.col("plain") + F.coalesce("rare_plain", zero)).alias("base_score"),
            (F.col("model") + F.coalesce("rare_model", zero)).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )


def run_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model of six sevenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return class_model_scores(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
