"""Main text of web pages by the template that the pages of a host share.

A page is read as a row of tokens: tags (with their class, id and role) and text
blocks. Tokens that occur equally often on each page of a host form an equivalence
class. Classes of several tokens that most pages have are valid and make up the host's
template; the text between them fills its slots. The main text are the slots of the
article, without page furniture such as menus, adverts or comments. On pages
that mark no article, all slots count, but not the text that the template repeats.

Occurrences are summed as fingerprints, first by task and then by host, so a
host may hold any share of all pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.url_filter import url_host

#: Tokens that a valid class has at least, and the share of pages it is on.
CLASS_TOKENS = 3
CLASS_SHARE = 0.5
#: Pages of a host from which on repeated text counts as template.
TEXT_PAGES = 8

FURNITURE = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template textarea video audio canvas".split())
FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Words that say where or how furniture stands, not what it is: ``site-header`` is a
#: header of the site, but ``entry-header`` holds a title and ``share-price`` a number.
PLACE_NAMES = frozenset(
    "area bar block bottom box button buttons col column container content form group icons inner item left links list main "
    "mobile outer page posts primary right secondary section site slot top unit wrap wrapper".split())
#: Words that make a header one of the text below it.
TEXT_NAMES = frozenset("article entry post story".split())
ARTICLES = frozenset(("article", "main"))
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr br".split())
#: Elements whose class and id describe the page, not a part of it.
WHOLE = frozenset("html body main article".split())
#: What a head may hold; any other tag ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Start tags that end an open paragraph, and the elements that shield one outside them.
BLOCKS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hgroup hr main menu nav ol p pre section summary table ul".split())
SCOPES = frozenset("button caption html object table td template th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Marks that never end reach to the end of the page, as in browsers. So every match
# succeeds where it starts, and reading takes time in proportion to the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*+(?:>|\Z).*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_PARTS = re.compile(r"[a-z]+")


def page_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's tokens in order: kind (``open``, ``close`` or ``text``), tag name or raw
    text, and the names in a tag's class, id and role."""
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "text", page[at:found.start()], ""
        at = found.end()
        if found[3]:
            names = " ".join("".join(n) for n in _NAMES.findall(found[4])).lower() if found[4] else ""
            yield "close" if found[2] else "open", found[3].lower(), names
    if at < len(page):
        yield "text", page[at:], ""


def names_furniture(names: str, inside: bool) -> bool:
    """Whether one of an element's names is that of page furniture. A name of several
    words must consist of furniture and place words. A header inside an article is part of it."""
    for name in names.split():
        words = set(_PARTS.findall(name))
        found = words & FURNITURE_NAMES
        if inside:
            found.discard("header")
        if found and words <= FURNITURE_NAMES | PLACE_NAMES:
            return True
    return False


class _OpenElements:
    """The elements that are open at a place of a page.

    Each block element knows whether it lies in furniture or in an article, and where
    the paragraph that a new block would end is, so no step searches all open elements.
    Inline elements end alone, or with the block that they were opened in.
    """

    def __init__(self) -> None:
        self.blocks: list[tuple[str, bool, bool, int, list]] = [("", False, False, -1, [])]
        self._open: Counter[str] = Counter()
        self._inline: dict[str, list[list[bool]]] = defaultdict(list)
        self._inline_furniture = 0

    @property
    def furniture(self) -> bool:
        return self.blocks[-1][1] or self._inline_furniture > 0

    @property
    def article(self) -> bool:
        return self.blocks[-1][2]

    def push(self, tag: str, furniture: bool, article: bool) -> None:
        _, outer_furniture, outer_article, paragraph, _ = self.blocks[-1]
        paragraph = len(self.blocks) if tag == "p" else -1 if tag in SCOPES else paragraph
        self.blocks.append((tag, furniture or outer_furniture, article or outer_article, paragraph, []))
        self._open[tag] += 1

    def push_inline(self, tag: str, furniture: bool) -> None:
        element = [True, furniture]
        self._inline[tag].append(element)
        self.blocks[-1][4].append(element)
        self._inline_furniture += furniture

    def _end(self, element: list[bool]) -> None:
        self._inline_furniture -= element[0] and element[1]
        element[0] = False

    def cut(self, length: int) -> None:
        """Close blocks until ``length`` are left."""
        while len(self.blocks) > length:
            tag, *_, inline = self.blocks.pop()
            self._open[tag] -= 1
            for element in inline:
                self._end(element)

    def close(self, tag: str) -> None:
        if self._open[tag]:
            while self.blocks[-1][0] != tag:
                self.cut(len(self.blocks) - 1)
            self.cut(len(self.blocks) - 1)

    def inline_to_close(self, tag: str) -> list[bool] | None:
        """The innermost open inline element of this name."""
        elements = self._inline[tag]
        while elements and not elements[-1][0]:
            elements.pop()
        return elements.pop() if elements else None

    def close_inline(self, element: list[bool]) -> None:
        self._end(element)


def page_blocks(page: str, template: frozenset[int] = frozenset()) -> Iterator[tuple[str, bool]]:
    """The text blocks of a page with white space tidied, and whether each is main text."""
    opened = _OpenElements()
    blocks, text = [], []

    def finish() -> None:
        block = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if block:
            article = opened.article
            blocks.append((block, not opened.furniture and (article or token_key(block) not in template), article))
        text.clear()

    def leave_implied(value: str) -> None:
        if opened.blocks[-1][0] == "head" and value not in HEAD:
            finish()
            opened.cut(len(opened.blocks) - 1)
        if value in BLOCKS and opened.blocks[-1][3] >= 0:
            opened.cut(opened.blocks[-1][3])

    for kind, value, names in page_tokens(page):
        if kind == "text":
            if not value.isspace():
                leave_implied("")
            text.append(value)
            continue
        if value == "br":
            text.append(" ")
        inline = value in INLINE
        if not inline:
            finish()
        if kind == "open":
            leave_implied(value)
            if value in VOID:
                continue
            inside = opened.article
            furniture = value not in WHOLE and names_furniture(names, inside)
            if inline:
                if furniture:
                    finish()
                opened.push_inline(value, furniture)
                continue
            if value == "header" and not inside and TEXT_NAMES.isdisjoint(_PARTS.findall(names)):
                furniture = True
            opened.push(value, furniture or value in FURNITURE, value in ARTICLES or "main" in names.split())
        elif inline:
            element = opened.inline_to_close(value)
            if element:
                if element[1]:
                    finish()
                opened.close_inline(element)
        else:
            opened.close(value)
    finish()
    has_article = any(inside and main for _, main, inside in blocks)
    for block, main, inside in blocks:
        yield block, main and (inside or not has_article)


def token_key(token: str) -> int:
    return xxhash.xxh3_64_intdigest(token) >> 1


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By host and token: pages that have it, and a fingerprint of its number on each page."""
    for batch in batches:
        sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = page or ""
            counts = Counter(token_key(f"<{kind} {value} {names}>") for kind, value, names in page_tokens(page) if kind != "text")
            counts.update(token_key(block) for block, _ in page_blocks(page))
            mark = xxhash.xxh32_intdigest(page)
            for key, n in [*counts.items(), (0, 1)]:
                entry = sums[host, key]
                entry[0] += 1
                entry[1] += mark * n & 0xFFFFFFFF
        rows = [(host, key, *entry) for (host, key), entry in sums.items()]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "token", "pages", "vector"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The template tokens of each ``host`` as an array, from ``host`` and ``html``.

    A class is valid if it has ``CLASS_TOKENS`` tokens and is on ``CLASS_SHARE`` of the host's
    pages, so a template has no more tokens than a few pages. Hosts with fewer than
    ``TEXT_PAGES`` pages have none: there, two copies of an article would pass for one.
    """
    counted = stored(pages.select("host", "html").mapInArrow(_occurrences, "host string, token long, pages long, vector long")
                     .groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector")), "page-tokens")
    whole = counted.where("token = 0").select("host", F.col("pages").alias("host_pages")).where(F.col("host_pages") >= TEXT_PAGES)
    common = counted.where("token <> 0").join(whole, "host").where(F.col("pages") >= CLASS_SHARE * F.col("host_pages"))
    classes = common.groupBy("host", "pages", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") >= CLASS_TOKENS)
    return stored(classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")), "templates")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in the column ``name``.

    Character references are decoded, white space in a block is one space, and
    blocks are joined by line feeds. Null and empty pages, and pages without
    main text, give an empty text. A url without host counts as one more host.
    """
    @F.arrow_udf("string")
    def main_text(texts: pa.Array, templates: pa.Array) -> pa.Array:
        known: dict[tuple, frozenset[int]] = {}
        out = []
        for text, template in zip(texts.to_pylist(), templates.to_pylist()):
            template = tuple(template or ())
            tokens = known.setdefault(template, frozenset(template))
            out.append("\n".join(block for block, main in page_blocks(text or "", tokens) if main))
        return pa.array(out, pa.string())

    hosted = pages.withColumn("_host", url_host(F.col(url)))
    templates = host_templates(hosted.select(F.col("_host").alias("host"), F.col(page).alias("html")))
    joined = hosted.join(templates.select(F.col("host").alias("_host"), F.col("template").alias("_template")), "_host", "left")
    return joined.select(*[pages[c] for c in pages.columns if c != name], main_text(pages[page], "_template").alias(name))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the page table, with its length in characters."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
