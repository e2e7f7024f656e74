"""Language of texts and of the spans inside them.

Words are runs of letters. The script of a word's first letter narrows the languages it may be in.
Each remaining language scores the word by its byte 4-grams, and Viterbi's algorithm, with a penalty
for switching, chooses the sequence of languages with the best total. The language of a text is the
one whose spans hold most of it.

The model is a table of 4-gram frequencies for each language, counted over all labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.graph import summed
from barlab.llm.words import Block, Words, find_words, text_blocks
from barlab.session import ship_package

#: First code points of the ranges of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
#: Indic and South-East Asian, Hangul, Greek again, symbols, kana, Han, Hangul, and the rest.
SCRIPTS = [0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x1100, 0x1F00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD800]
#: Least share of a language's words in a script for which it is a candidate.
LEAST_SHARE = 0.01
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
_GRAMS = 1 << 16
#: Texts that go through Viterbi's algorithm together, in bytes.
_TOGETHER = 1 << 22

_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_ANY_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Spelled:
    """Letter words of a block, the 4-grams around each of their bytes (one before, two after), and their scripts."""

    words: Words
    grams: np.ndarray
    first: np.ndarray
    script: np.ndarray


def spell(block: Block) -> Spelled:
    letters = _LETTER[block.data]
    words = find_words(Block(block.first_row, letters, block.bounds))
    padded = np.concatenate((letters, np.full(4, 32, np.uint8))).astype(np.uint32)
    starts, sizes = words.starts, words.ends - words.starts
    first = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)
    before = np.where(at == np.repeat(starts, sizes), np.uint32(32), padded[at - 1])
    a, b = padded[at], padded[at + 1]
    c = np.where(b == 32, np.uint32(32), padded[at + 2])
    grams = ((before << np.uint32(24)) | (a << np.uint32(16)) | (b << np.uint32(8)) | c) * np.uint32(0x9E3779B1)
    lead, two, three = padded[starts], padded[starts + 1] & 63, padded[starts + 2] & 63
    point = np.where(lead < 0xC0, lead, np.where(lead < 0xE0, (lead & 31) << 6 | two, (lead & 15) << 12 | two << 6 | three))
    point = np.where(lead >= 0xF0, 0x20000, point)
    return Spelled(words, (grams >> np.uint32(16)).astype(np.int64), first, np.searchsorted(SCRIPTS, point, side="right") - 1)


@dataclass
class LanguageModel:
    """Languages, log frequencies of 4-grams (by 4-gram and language), and candidates of each script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def scores(self, spelled: Spelled) -> np.ndarray:
        """Words by languages: log-likelihood, less that of the word's best candidate."""
        score = np.zeros((len(spelled.script), len(self.languages)), dtype=np.float32)
        if score.size:
            for k in range(len(self.languages)):
                score[:, k] = np.add.reduceat(self.grams[k][spelled.grams], spelled.first[:-1])
            candidates = self.scripts[spelled.script]
            score = np.where(candidates, score, score.min(axis=1, keepdims=True) - 2 * SWITCH_PENALTY)
            score[~candidates.any(axis=1)] = 0
            score -= score.max(axis=1, keepdims=True)
        return score


def train(documents: DataFrame) -> LanguageModel:
    """Learn from ``(text, lang)``. The languages are the distinct values of ``lang``, of which a table has few."""
    ship_package(documents.sparkSession)
    documents = documents.where("text is not null and lang is not null")
    languages = sorted(r[0] for r in documents.select("lang").distinct().collect())
    width = _GRAMS + len(SCRIPTS)

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        total = counts.reshape(-1)
        label = np.searchsorted(languages, np.array(batch.column(1).to_pylist(), dtype=object)) * width
        for block in text_blocks(batch.column(0)):
            spelled = spell(block)
            of_word = label[block.first_row + spelled.words.text_of]
            total += np.bincount(np.repeat(of_word, np.diff(spelled.first)) + spelled.grams, minlength=len(total))
            total += np.bincount(of_word + _GRAMS + spelled.script, minlength=len(total))

    if not languages:
        return LanguageModel([], np.zeros((0, _GRAMS)), np.zeros((len(SCRIPTS), 0), dtype=bool))
    counts = summed(documents.select("text", "lang"), (len(languages), width), add)
    grams, scripts = counts[:, :_GRAMS] + 0.5, counts[:, _GRAMS:]
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), (share >= LEAST_SHARE).T)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises the total score less ``penalty`` for each change within a text.

    Goes through all texts side by side, the longest first, word by word.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    label = np.zeros(len(scores), dtype=np.int64)
    if not len(active):
        return label
    stay = np.zeros(scores.shape, dtype=bool)
    top = np.zeros(len(scores), dtype=np.int64)
    value = np.zeros((active[0], scores.shape[1]), dtype=np.float32)
    for i, n in enumerate(active):
        at = begins[:n] + i
        value = value[:n]
        stay[at] = value >= -penalty
        value = np.maximum(value, -penalty) + scores[at]
        top[at] = value.argmax(axis=1)
        value -= value.max(axis=1, keepdims=True)
    last = (begins + lengths - 1)[: active[0]]
    label[last] = top[last]
    for i in range(len(active) - 2, -1, -1):
        at = begins[: active[i + 1]] + i
        after = label[at + 1]
        label[at] = np.where(stay[at + 1, after], after, top[at])
    return label


_SPAN = pa.struct([("lang", pa.string()), ("first_char", pa.int64()), ("n_chars", pa.int64())])


def _identify(model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    unknown = len(model.languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, carried = batch.column(0), batch.columns[1:]
            kept = batch.schema.names[1:]
            if pa.types.is_struct(text.type):
                text, carried, kept = text.field("text"), batch.columns, batch.schema.names
            for together in text_blocks(text, _TOGETHER):
                at, n = together.first_row, together.n_texts
                result = label(text.slice(at, n))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, n) for c in carried), *result], names=[*kept, "lang_pred", "score", "spans"])

    def label(texts: pa.Array) -> list[pa.Array]:
        """Language, score and spans of each text."""
        parts = []
        for block in text_blocks(texts):
            spelled = spell(block)
            words = spelled.words
            chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            begin, size = chars[words.starts], words.ends - words.starts
            begin_in_text = begin - chars[block.bounds[words.text_of]]
            ascii_letters = block.data[words.starts] < 128
            parts.append((np.diff(words.first), model.scores(spelled), size, begin_in_text, chars[words.ends] - begin, ascii_letters))
        counts, scores, size, begin, length, ascii_letters = map(np.concatenate, zip(*parts, strict=True))
        first = np.concatenate(([0], np.cumsum(counts)))
        text_of = np.repeat(np.arange(len(texts)), counts)
        labels = best_path(scores, first) if unknown else np.zeros(len(text_of), dtype=np.int64)

        held = np.bincount(text_of * (unknown + 1) + labels, weights=size, minlength=len(texts) * (unknown + 1)).reshape(len(texts), -1)
        best = held.argmax(axis=1)
        score = held.max(axis=1) / np.maximum(held.sum(axis=1), 1)
        for k in np.flatnonzero(np.bincount(text_of, weights=ascii_letters, minlength=len(texts)) == 0):
            if not _ANY_LETTER.search(texts[int(k)].as_py() or ""):
                best[k] = unknown
        score[best == unknown] = 0

        new = np.ones(len(labels), dtype=bool)
        new[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
        opens = np.flatnonzero(new & (best[text_of] != unknown))
        closes = np.append(np.flatnonzero(new)[1:], len(labels))[np.cumsum(new)[opens] - 1] - 1
        end = begin[closes] + length[closes]
        fields = [pa.array(names[labels[opens]], pa.string()), pa.array(begin[opens]), pa.array(end - begin[opens])]
        of_text = np.searchsorted(text_of[opens], np.arange(len(texts) + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(of_text, pa.StructArray.from_arrays(fields, fields=list(_SPAN)))
        return [pa.array(names[best], pa.string()), pa.array(score), spans]

    return identify


def label_languages(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to ``rows``.

    The first column is the text, which is left out of the result, or a struct with a field ``text``,
    which stays.
    """
    ship_package(rows.sparkSession)
    is_text = rows.schema[0].dataType.typeName() == "string"
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[is_text:])
    spans = "array<struct<lang:string,first_char:bigint,n_chars:bigint>>"
    return rows.mapInArrow(_identify(model), f"{kept}, lang_pred string, score double, spans {spans}")


def identify_languages(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Predict the language of every text, after learning from the labelled texts not ``held_out``.

    Returns one row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (share of the text's
    letters in spans of that language) and ``spans`` (language, first character, number of characters).
    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing is
    labelled. Labels, ids and other columns play no part in a prediction.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    labelled = documents.where(~held_out).select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    rows = documents.select(F.col(text_column).alias("text"), F.col(id_column).alias("doc_id"), held_out.alias("held_out"))
    return label_languages(rows, train(labelled))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with a model of three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(documents, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
