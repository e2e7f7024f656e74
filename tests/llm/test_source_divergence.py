"""The comparison of sources against plain counts, on made-up documents and on the small test tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import oracle
from barlab.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, share int"


def made_up_documents():
    """Eleven sources of one language with their own habits, and rows with nulls, no terms, copies and long runs."""
    rows = [(k, " ".join(f"{'xyz'[k * j % 3]}{'abcdefghijk'[j % (k % 11 + 1)]}É-W{j}" for j in range(k % 40)), "en", f"s{k % 11}") for k in range(330)]
    rows += [(400, None, None, None), (401, "", "", ""), (402, "12 34 !", "de", "s0"), (403, "Wort", "de", None), (404, "Wort", "de", "s0")]
    rows += [(405, "ÄÖ漢" * 20_000, "en", "s0")] * 3
    return [(i, text, lang, source, "x", 1) for i, text, lang, source in rows]


def compared_by_plain_counts(rows, min_documents, most_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()

    def shares(n, kept):
        total = sum(n[t] for t in kept)
        return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

    kept = {lang: [t for t, n in terms.items() if n >= min_documents] for lang, terms in documents.items()}
    p = {g: shares(n, kept[g[0]]) for g, n in counts.items()}
    q = {lang: shares(sum((n for g, n in counts.items() if g[0] == lang), Counter()), terms) for lang, terms in kept.items()}
    for lang, source in counts:
        mine = p[lang, source]
        pairs = [(-sum(abs(mine[t] - other[t]) for t in mine), name.encode()) for (of, name), other in p.items() if of == lang and name != source]
        terms = [(q[lang][t] - mine[t], t.encode()) for t in mine if counts[lang, source][t] and mine[t] > q[lang][t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("block", [2, 4096])
def test_sources_compared_by_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "SOURCES", block)
    monkeypatch.setattr(source_divergence, "TERMS", block)
    rows = made_up_documents()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = source_divergence.audit_sources(frame, min_documents=3, most_terms=4).collect()
    assert {tuple(r) for r in found} == compared_by_plain_counts(rows, 3, 4) and len(found) == len(set(found))


def test_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sources_compared_by_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = source_divergence.run_source_divergence(spark, data_dir)
    assert oracle.compare(result, data_dir, source_divergence.SOURCE_DIVERGENCE_SQL) == []
