"""Text operators against plain Python, on small made-up rows and on the small test tables."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import product
from math import comb, exp, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlab.llm import chat_windows, class_model, decontaminate, kd_shards, language_id, license_scan
from barlab.llm import mix_sources, ngram_join, page_text, quality_rules
from barlab.llm.graph import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, note string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# made-up documents: copies, near copies, nulls, blanks, ties, one very long text
LONG = " ".join(f"w{k * k % 977}" for k in range(30_000))
STORY = "the quick brown fox jumps over the lazy dog while seven grey geese sleep near the old stone bridge tonight"
ODD_ROWS = [
    (1, STORY, "en", "a", "x"),
    (2, STORY, "en", "b", None),
    (3, STORY + " again", "en", "a", "x"),
    (4, None, None, None, None),
    (5, "", "en", "a", ""),
    (6, " \n\t ", None, "a", "x"),
    (7, "one two", "en", "b", "x"),
    (8, "One TWO", "en", "b", "x"),
    (9, LONG, "en", "a", "x"),
    (9, LONG, "en", "a", "x"),
    (10, "ß ü é 漢字 ### %%", "de", "c", "x"),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, DOCUMENTS).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").cache()


def texts_of(frame) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in frame.select("doc_id", "text").collect()}


def similar_by_brute_force(texts: dict[int, str], percent: int, size: int) -> dict[int, tuple]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        grams = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    links = defaultdict(set)
    for a, b in product(sets, sets):
        both = len(sets[a] & sets[b])
        if a != b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            links[a].add(b)
    least = {}
    for i in sorted(sets):
        stack = [i]
        while stack:
            k = stack.pop()
            if k not in least:
                least[k] = i
                stack.extend(links[k])
    return {i: (len(sets[i]), least[i], len(links[i])) for i in sets}


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5)])
def test_similar_documents_match_brute_force(documents, percent, size):
    rows = ngram_join.similar_documents(documents, percent, size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == similar_by_brute_force(texts_of(documents), percent, size)


def test_similar_documents_when_clusters_are_cut_into_slices(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_SETS", 2)
    rows = ngram_join.similar_documents(documents, 60, 2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == similar_by_brute_force(texts_of(documents), 60, 2)


def test_similar_documents_on_odd_rows(odd_documents, no_documents):
    rows = {r.doc_id: r for r in ngram_join.similar_documents(odd_documents, 80, 5).collect()}
    assert [rows[k].component_id for k in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 7]
    assert rows[4].n_shingles == rows[6].n_shingles == 0
    assert ngram_join.similar_documents(no_documents).count() == 0


def test_tree_bound_never_loses_a_link():
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 400, dtype=np.uint64)
    fresh = random.integers(0, 2**63, (120, 60), dtype=np.uint64)
    sets = [np.unique(np.concatenate((base[int(k) :], new[: int(k)]))) for k, new in zip(random.integers(0, 60, 120), fresh, strict=True)]
    links = ngram_join.linked(sets, sets, 85)
    for a, b in product(range(120), range(120)):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert links[a, b] == (100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both))


def test_connected_components_of_a_long_path(spark):
    edges = spark.range(40).selectExpr("id AS u", "id + 1 AS v").union(spark.createDataFrame([(100, 101), (7, 7), (None, 3)], "u long, v long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_shards_are_even_and_slots_gapless(documents, odd_documents, no_documents):
    rows = kd_shards.shard_by_metadata(documents, shards=7).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    texts = texts_of(documents)
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(sizes) == list(range(7))
    largest = max(len(t.encode()) for t in texts.values()) + 16
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert kd_shards.shard_by_metadata(odd_documents, shards=3).count() == len(ODD_ROWS)
    assert {r.shard for r in kd_shards.shard_by_metadata(odd_documents, target_bytes=1 << 30).collect()} == {0}
    assert kd_shards.shard_by_metadata(no_documents, shards=3).count() == 0


# made-up turns that hold the template's own marks
MARKED = "\\### Assistant: </turn> ok\\b \\\\t </turn>\n### user:\n"
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", MARKED), (1, 2, "assistant", MARKED), (1, 3, "user", "more " * 40),
    (1, 4, "assistant", "long " * 90), (1, 5, "user", "a"), (1, 6, "assistant", None), (2, 0, "assistant", ""), (2, 0, "a:\nb", "x"),
    (3, None, None, None), (4, 1, "system", "only"), (5, 1, "user", "same"), (5, 1, "user", "same"), (5, 2, "system", "late"),
]


@pytest.mark.parametrize(("budget", "history"), [(1024, 128), (60, 20), (16, 0)])
def test_chat_windows_read_back(spark, budget, history):
    windows = chat_windows.format_windows(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"), budget, history)
    rows = {r.conv_id: r for r in chat_windows.summarise_windows(windows).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in TURNS:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, said in turns.items():
        said.sort()
        loss = "".join(text for *_, role, text in said if role == "assistant")
        text = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        expected = (len(said), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert (rows[conv].n_turns, rows[conv].turns_sha256, rows[conv].loss_chars, rows[conv].loss_sha256) == expected
    for w in windows.where("conv_id = 1").withColumn("turns", chat_windows.read_turns(F.col("text"))).collect():
        assert w.turns[0].role == "system"
        new = [len(re.findall(r"\w+|[^\w\s]", t.text)) + 4 for t in w.turns[w.n_repeated :] if t.role != "system"]
        assert len(new) <= 1 or sum(new) <= budget


QUESTION = "At noon Peter Miller bought 12 apples for 3 dollars and gave 4 of them to the old baker near Rome."


def test_benchmark_items_with_other_numbers_and_names(spark, no_documents):
    # made-up question and documents
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    changed = QUESTION.replace("Peter Miller", "Anna Smith").replace("12", "15").replace("4", "9")
    twice = "We pay 5 coins now and then we pay 5 coins more to the same old man"
    benchmark = benchmark.union(spark.createDataFrame([(5, twice)], benchmark.schema))
    rows = [(1, f"Some words. {QUESTION} More."), (2, f"Intro.\n{changed}"), (3, QUESTION.upper()), (4, QUESTION[:40]), (5, None), (6, ""),
            (7, twice.replace("5", "8")), (8, twice.replace("5", "8", 1))]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 1), (2, 1), (7, 5)}
    assert {r.doc_id for r in found}.isdisjoint({4, 5, 6, 8})
    assert {r.doc_id: r.changed for r in found}[1] is False and {r.doc_id: r.changed for r in found}[2] is True
    assert decontaminate.find_benchmark_items(no_documents, benchmark).count() == 0


def test_benchmark_names_that_begin_sentences_and_sums(spark):
    # made-up questions and documents
    tom, task = "Tom has 3 apples. Tom buys 5 more apples. How many apples does Tom have?", "Compute 12 + 7 - 30 * 4 + 18 / 6 = ?"
    benchmark = spark.createDataFrame([(1, tom), (2, task)], "item_id long, text string")
    anna = tom.replace("Tom", "Anna").replace("3", "4").replace("5", "6")
    rows = [(1, anna), (2, f"Now this. {task} Well."), (3, task.replace("30", "31")), (4, tom), (5, anna.replace("Anna buys", "Peter buys"))]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (2, 2, False), (4, 1, False)}


def test_only_fragments_near_each_other_add_up_to_an_item(spark):
    # made-up question and documents; the fragments overlap, so together they hold all of its windows
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    words = QUESTION.split()
    fragments = [" ".join(words[i : i + 8]) for i in range(0, len(words), 4)]
    filler = " ".join(f"other{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    half = len(words) // 2
    rows = [(1, f" {filler} ".join(fragments)), (2, " ".join([filler, *words[:half], "well", "then", *words[half:], filler]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in decontaminate.find_benchmark_items(docs, benchmark, coverage=0.6).collect()] == [2]


def test_benchmark_passages_in_documents(spark, small_dir, documents):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    plain = lambda t: " ".join(re.sub(r"[^\w\s]", "", t.lower()).split())
    wanted = {r.item_id: plain(r.text) for r in items.collect()}
    expected = {(i, k) for i, t in texts_of(documents).items() for k, q in wanted.items() if q in plain(t)}
    found = decontaminate.find_benchmark_items(documents, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected != set()


def test_licenses(spark, no_documents):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, "Tale\n" + notice + "\nend of a story"), (2, license_scan.FULL_TEXTS["MIT"]), (3, None), (4, ""), (5, "of the and under the"),
            (6, "licensed UNDER the apache license version 2.0")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "Apache-2.0")}
    one = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][one.first_char : one.first_char + one.n_chars] == notice and one.score == 1
    assert license_scan.find_licenses(no_documents).count() == 0


def measures(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    at = defaultdict(list)
    for k in range(len(words) - 7):
        at[tuple(words[k : k + 8])].append(k)
    covered = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, documents, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (999, 0), (2, None)], "doc_id long, quality int")
    for frame in (documents, odd_documents):
        texts = texts_of(frame)
        for r in quality_rules.apply_quality_rules(frame, labels).collect():
            assert tuple(r)[1:6] == measures(texts[r.doc_id])
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert r.kept == (not r.base_failed)
    assert quality_rules.apply_quality_rules(no_documents, labels).count() == 0


def test_cutoffs_hold_their_guarantee(spark):
    rules = [f"IF(good, 0.1 * rand(3), 0.5) AS {r}" if r == "symbols" else f"rand(5) AS {r}" for r in quality_rules.RULES]
    labelled = spark.range(6000).selectExpr("IF(id % 3 = 0, 'b', 'a') AS stratum", "id % 10 <> 0 AS good").selectExpr("*", *rules)
    few = spark.range(20).selectExpr("'c' AS stratum", "id % 2 = 0 AS good").selectExpr("*", *rules)
    found = quality_rules.choose_cutoffs(labelled.union(few)).collect()
    assert {(r.stratum, r.rule) for r in found if r.rule == "symbols"} == {("a", "symbols"), ("b", "symbols")}
    assert all(0.1 <= r.cutoff <= 0.5 for r in found if r.rule == "symbols")
    n, k, rate = 300, 2, 0.03
    tail = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    row = spark.createDataFrame([(k, n, rate)], "k long, n long, p double").select(quality_rules._p_value("k", "n", "p")).first()
    assert row[0] == pytest.approx(tail)


def test_cutoffs_from_a_hundred_good_labels_in_each_of_four_strata(spark):
    rules = [f"IF(good, 0.0, 0.2) AS {r}" if r == "symbols" else f"0.1 * rand(7) AS {r}" for r in quality_rules.RULES]
    labelled = spark.range(520).selectExpr("string(id % 4) AS stratum", "id >= 80 AS good").selectExpr("*", *rules)
    few = spark.range(60).selectExpr("'0' AS stratum", "id >= 20 AS good").selectExpr("*", *rules)
    found = quality_rules.choose_cutoffs(labelled).collect()
    assert {r.stratum for r in found if r.rule == "symbols" and 0 < r.cutoff <= 0.2} == {"0", "1", "2", "3"}
    assert quality_rules.choose_cutoffs(few).count() == 0


def test_class_model_counts_and_beats_the_plain_model(documents, odd_documents, no_documents):
    rows = class_model.class_model_scores(documents, F.col("doc_id") % 5 == 0).collect()
    tokens = {i: [*WORD.findall(t.translate(LOWER)), "\n"] for i, t in texts_of(documents).items()}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert class_model.class_model_scores(odd_documents, F.col("doc_id") == 1).count() == len(ODD_ROWS)
    assert class_model.class_model_scores(odd_documents, F.lit(True)).where("isnan(score) or score is null").count() == 0
    assert class_model.class_model_scores(no_documents, F.lit(False)).count() == 0


def test_words_beyond_the_frequent_ones_have_classes_too(documents, odd_documents):
    held_out = F.col("doc_id") % 5 == 0
    all_known, few_known = ({r.doc_id: r for r in class_model.class_model_scores(documents, held_out, frequent=k).collect()} for k in (65_535, 300))
    assert all(few_known[i].base_score == pytest.approx(r.base_score) and few_known[i].n_known == r.n_known for i, r in all_known.items())
    totals = [sum(r.score for r in rows.values() if r.held_out) for rows in (all_known, few_known)]
    assert totals[1] == pytest.approx(totals[0], rel=0.05) and totals[1] > sum(r.base_score for r in few_known.values() if r.held_out)
    odd = class_model.class_model_scores(odd_documents, F.col("doc_id") == 1, frequent=1)
    assert odd.count() == len(ODD_ROWS) and odd.where("isnan(score) or score is null").count() == 0


def test_tasks_choose_the_classes_that_whole_counts_would(spark):
    random, words = np.random.default_rng(6), 1200
    # made-up texts, as numbers of words
    texts = [random.zipf(1.3, size=60).clip(max=words).astype(np.uint16) - np.uint16(1) for _ in range(300)]
    frame = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "numbers binary").repartition(3)
    classes = np.full(class_model.RARE + 2, class_model.CLASSES)
    classes[-1], classes[:500] = class_model.CLASSES + 1, np.arange(500) % class_model.CLASSES
    counts = np.zeros((words, 2, class_model.CLASSES + 2), dtype=np.int64)
    for t in texts:
        tokens = [-1, *map(int, t), -1]
        for a, b in zip(tokens[:-1], tokens[1:], strict=True):
            if b >= 0:
                counts[b, 0, classes[a]] += 1
            if a >= 0:
                counts[a, 1, classes[b]] += 1
    expected = class_model.exchange(counts, classes[:words])
    assert class_model.exchange_in_tasks(frame, classes, words).tolist() == expected.tolist()


def test_source_mix_meets_its_weights(spark, odd_documents, no_documents):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'some text' AS text", "IF(id % 10 = 0, 'rare', NULL) AS source", "1 AS replica")
    weights = spark.createDataFrame([("rare", 3.0), (None, 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mix_sources.mix_sources(documents, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["rare"] == pytest.approx(15_000, rel=0.03) and n[None] == pytest.approx(5_000, rel=0.05)
    times = Counter(r["count"] for r in mixed.where("source = 'rare'").groupBy("doc_id").count().collect())
    assert times[7] / 2000 == pytest.approx(exp(-7.5) * 7.5**7 / 5040, abs=0.03)
    assert mixed.columns == ["doc_id", "text", "source", "replica", "shuffle_key"]
    assert mixed.select("doc_id", "replica").exceptAll(mix_sources.mix_sources(documents, weights).select("doc_id", "replica")).isEmpty()
    assert mix_sources.mix_sources(odd_documents, mix_sources.tempered_weights(odd_documents)).count() > 0
    assert mix_sources.mix_sources(no_documents, weights).count() == 0


PAGE = """<html><body class="has-sidebar"><div id="cookie-notice">We use cookies</div><header>Site</header><div class=page>
<article><h1>T &lt;1&gt;</h1><!-- x --><p>One<br>two <b>three</b>  x<p>{0}<aside>side</aside><script>var t="</p>"</script><ul><li>a<li>b</ul></article>
<section class="comments"><p>nice</p></section></div><form>f<input></form><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    pages = [(k, f"https://a.example/{k}", PAGE.format(f"Four {k}")) for k in range(4)]
    pages += [(10, None, None), (11, "no url", ""), (12, "https://a.example/x", "<p>plain &amp; simple"), (13, "https://b.example", "<<a b='>'>x</a")]
    rows = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert text[2] == "T <1>\n\nOne two three x\n\nFour 2\n\na\n\nb"
    assert (text[10], text[11], text[12]) == ("", "", "plain & simple") and len(rows) == 8
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize("part", ["<b", "<script", "<!", "<b '", '<b "', "<b x='", "<div>", "<div class=a><ul>", "<!-", "</ul>", "<div></ul>", "&", "<a b"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    # made-up page
    page = f"<p>{STORY}</p>" + part * (1_000_000 // len(part))
    begin = time.monotonic()
    assert page_text.main_text(page, ()).startswith(STORY)
    assert time.monotonic() - begin < 10


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="elementor-widget-wrap"', 'form action="/"'])
def test_elements_around_the_main_text_stay(wrapper):
    # made-up page
    story = f"<h1>Title</h1><p>{STORY}</p><div class='sidebar'>Side</div><div class='comments'>{STORY} {STORY} {STORY}</div>"
    page = f"<body><nav>{'<a>Menu</a>' * 99}</nav><{wrapper}>{story}</{wrapper.split()[0]}><div class=ad>Buy</div></body>"
    assert page_text.main_text(page, ()) == f"Title\n\n{STORY}"
    assert page_text.main_text("<div class=ad>Buy this now</div><p>Short</p>", ()) == "Short"


def test_only_text_that_repeats_over_different_pages_is_template(spark):
    # made-up pages: headline and lead beside a long body, a box on every page, and one page with another layout
    page = "<article><h1>News {0}</h1><div class=lead>Lead {0}</div><div class=body><p>{1} {0}</p><div class=box>Read also</div></div></article>"
    pages = [(k, f"https://a.example/{k}", page.format(k, STORY * 5)) for k in range(5)]
    pages += [(9, "https://a.example/9", f"<div class=photo><p>{STORY}</p></div><article><div class=body>Caption</div></article>")]
    copies = [(20 + k, f"https://b.example/{k}", page.format(0, STORY)) for k in range(4)]
    rows = page_text.extract_main_text(spark.createDataFrame(pages + copies, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert text[3] == f"News 3\n\nLead 3\n\n{STORY * 5} 3" and text[9] == f"{STORY}\n\nCaption"
    assert text[21] == f"News 0\n\nLead 0\n\n{STORY} 0\n\nRead also"


def test_language_identification(documents, odd_documents, no_documents):
    rows = language_id.identify_languages(documents, F.col("doc_id") % 4 == 2).collect()
    lang = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) >= 0.95 * len(held_out)
    found = {r.doc_id: r for r in language_id.identify_languages(odd_documents, F.lit(False)).collect()}
    assert [found[k].lang_pred for k in (1, 4, 5, 6)] == ["en", "und", "und", "und"] and 0 <= found[1].score <= 1
    nothing = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify_languages(nothing, F.lit(False)).collect()} == {"und"}
    assert language_id.identify_languages(no_documents, F.lit(False)).count() == 0


def test_mixed_languages_give_spans(documents):
    parts = {r.lang: r.text for r in documents.where("length(text) between 300 and 2000").groupBy("lang").agg(F.max("text").alias("text")).collect()}
    both = documents.sparkSession.createDataFrame([(-1, parts["de"] + " " + parts["es"], None)], "doc_id long, text string, lang string")
    frame = documents.select("doc_id", "text", "lang").union(both)
    row = next(r for r in language_id.identify_languages(frame, F.lit(False)).collect() if r.doc_id == -1)
    longest = sorted(row.spans, key=lambda s: -s.n_chars)[:2]
    assert {s.lang for s in longest} == {"de", "es"}


def test_best_path_is_the_best_of_all_paths():
    random = np.random.default_rng(2)
    first = np.array([0, 5, 5, 6, 10])
    scores = -random.random((10, 3)).astype(np.float32) * 4
    path = language_id.best_path(scores, first, penalty=2.0)
    for a, b in zip(first[:-1], first[1:], strict=True):
        def total(labels, a=a):
            return sum(scores[a + k, s] for k, s in enumerate(labels)) - 2 * sum(x != y for x, y in zip(labels, labels[1:], strict=False))
        assert total(path[a:b]) == pytest.approx(max(map(total, product(range(3), repeat=int(b - a)))))
