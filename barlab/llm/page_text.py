"""Main text of web pages, found by comparing the pages of a host.

Pages of one host are filled from a template, whose own text repeats from page to page. Every block
of text, told apart by its wording and the path of its element, is counted over the host's different
pages; blocks on at least half of them make up the template and are left out, and all other text stays.
Copies of an article aren't different pages: pages with the same longest block count once.

Parts that are never main text, such as navigation, forms, adverts or comments, are known by their
element, class, id or role and left out too. Elements around the main text may have such names as well
(``has-sidebar``), so one that holds most of a page's running text stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.graph import small_side, stored
from barlab.session import ship_package

#: Share of a host's different pages, and their least number, that a block of the template is on.
TEMPLATE_SHARE = 0.5
LEAST_PAGES = 3
#: Share of a page's running text with which a part stays in spite of its name.
MOST = 0.5

#: Paths of more characters, in very deep pages, are kept as a hash.
LONGEST_PATH = 1000

#: Elements whose content isn't text of the page.
HIDDEN = "script style noscript template iframe object svg canvas head title".split()
#: Elements that never hold main text.
OUTSIDE = "nav header footer aside button select textarea dialog menu".split()
#: Words in a class, id or role that mark such parts.
OUTSIDE_NAMES = """
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies reply responses search
share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
complementary contentinfo navigation
""".split()
#: Those of them for readers' answers, which may be longer than the main text.
ANSWERS = "comment comments disqus replies reply responses".split()
#: Elements that end a block of text.
BLOCKS = """
address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split()
#: Elements that make up the skeleton of a page.
SKELETON = "article aside blockquote body div fieldset figure footer form header html main menu nav ol section table td th tr ul".split()

_OUTSIDE, _NAMES, _ANSWERS, _BLOCKS = map(frozenset, (OUTSIDE, OUTSIDE_NAMES, ANSWERS, BLOCKS))
_NESTED = frozenset(SKELETON) | _OUTSIDE
#: A tag without an end stops at the next one, and nothing is tried twice, so a page of broken tags takes no longer.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(HIDDEN[:-2]) + r"|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


def _names(name: str, attributes: str) -> tuple[str, set[str]]:
    """An element's first class, and what in its name, classes, id or role puts it outside the main text."""
    label, marks = "", {"form"} if name == "form" else set()
    for kind, *values in _NAMED.findall(attributes):
        value = "".join(values)
        if kind.lower() == "class" and value.split():
            label = "." + value.split()[0]
        marks |= _NAMES.intersection(w.lower() for w in _WORD.findall(value))
    return label, marks


def wrappers(page: str) -> set[int]:
    """Where elements begin that are named like parts outside the main text, but hold most of the running text.

    Text of links, and of elements that never hold main text, doesn't count. Readers' answers, and
    elements with no block of text inside, stay only if there is no other text.
    """
    open_elements: list[tuple[str, int, float, int, int]] = []
    named: list[tuple[int, float, int]] = []
    names: Counter[str] = Counter()
    chars, blocks, outside, at, linked = 0, 0, 0, 0, False

    def close() -> str:
        nonlocal outside
        name, begin, least, before, blocks_before = open_elements.pop()
        names[name] -= 1
        outside -= name in _OUTSIDE
        if least:
            named.append((begin, least if blocks > blocks_before else 1.0, chars - before))
        return name

    for tag in _TAG.finditer(page):
        if not outside and not linked:
            chars += len(page[at : tag.start()].strip())
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a" or name in _BLOCKS:
            linked = name == "a" and not tag[2]
            blocks += name != "a" and not tag[2]
        if name not in _NESTED:
            continue
        if tag[2]:
            if names[name]:
                while close() != name:
                    pass
        elif not tag[4].endswith("/"):
            names[name] += 1
            marks = _names(name, tag[4])[1]
            open_elements.append((name, tag.start(), (1.0 if marks & _ANSWERS else MOST) if marks else 0.0, chars, blocks))
            outside += name in _OUTSIDE
    if not outside and not linked:
        chars += len(page[at:].strip())
    while open_elements:
        close()
    return {begin for begin, least, held in named if held and held >= least * chars}


def text_pieces(page: str) -> Iterator[tuple[str, str | None]]:
    """Go through a page: ``(path, None)`` where a skeleton element opens or a block ends, ``(path, text)`` for text.

    Parts outside the main text are passed over. Elements left open end with the one around them.
    """
    open_elements: list[tuple[str, str]] = []
    names: Counter[str] = Counter()
    path, outside, at = "", 0, 0
    stay = wrappers(page)
    for tag in _TAG.finditer(page):
        if tag.start() > at and not outside:
            yield path, page[at : tag.start()]
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in _NESTED:
            if tag[2]:
                if names[name]:
                    while open_elements:
                        closed, path = open_elements.pop()
                        names[closed] -= 1
                        outside = max(outside - 1, 0)
                        if closed == name:
                            break
            elif not tag[4].endswith("/"):
                label, marks = _names(name, tag[4])
                named = marks and tag.start() not in stay
                open_elements.append((name, path))
                names[name] += 1
                path = f"{path}/{name}{label}"
                if len(path) > LONGEST_PATH:
                    path = str(_hash(path))
                if outside or ((name in _OUTSIDE or named) and name not in ("html", "body")):
                    outside += 1
                else:
                    yield path, None
                    continue
        if not outside:
            if name in _BLOCKS:
                yield path, None
            elif name == "br":
                yield path, " "
    if at < len(page) and not outside:
        yield path, page[at:]


def page_blocks(page: str) -> list[tuple[int, str]]:
    """Blocks of text in a page, each with a hash of its path and wording."""
    blocks: list[tuple[str, list[str]]] = [("", [])]
    for path, text in text_pieces(page):
        if text is None:
            blocks.append((path, []))
        else:
            blocks[-1][1].append(text)
    texts = ((path, " ".join(html.unescape("".join(parts)).split())) for path, parts in blocks if parts)
    return [(_hash(f"{path} {text}"), text) for path, text in texts if text]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, its blocks and a null for the page itself, with a hash of the longest block."""
    for batch in batches:
        rows: list[tuple] = []
        for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if blocks := page_blocks(page or ""):
                longest = _hash(max((text for _, text in blocks), key=len))
                rows += ((host, block, longest) for block in {None, *(block for block, _ in blocks)})
        columns = list(zip(*rows, strict=True)) or [()] * 3
        types = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "block", "longest"])


def template_blocks(pages: DataFrame) -> DataFrame:
    """``(host, template)``: hashes of the blocks that repeat over each host's different pages, from ``(host, html)``."""
    blocks = pages.select("host", "html").mapInArrow(_count_blocks, "host string, block long, longest long").distinct()
    blocks = stored(blocks.groupBy("host", "block").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES), "page-blocks")
    hosts = blocks.where("block is null").select("host", F.col("pages").alias("host_pages"))
    repeated = blocks.where("block is not null").join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
    return repeated.groupBy("host").agg(F.collect_list("block").alias("template"))


def main_text(page: str, template: Collection[int]) -> str:
    """Blocks of text that aren't in the template, or all blocks if the page has no others."""
    blocks = page_blocks(page)
    return "\n\n".join([text for block, text in blocks if block not in template] or [text for _, text in blocks])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        texts = [main_text(page or "", frozenset(template or ())) for page, template in pages]
        columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` (blocks separated by an empty line) and ``n_chars``. A null
    or empty page has an empty text. Pages without a url are compared with one another. A page with
    nothing but template text gives all text that isn't left out by name.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = small_side(stored(template_blocks(pages), "page-templates"))
    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(_extract, f"page_id {id_type}, url string, text string, n_chars long")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
