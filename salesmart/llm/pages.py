"""Main text of web pages, found by agreement among the pages of a host.

Each page's containers are scored by how much running text they hold. A container's path is its
chain of tags and classes with numbers blanked, so pages made from one template share paths. Spark
counts the votes of all pages per host, and every page is extracted again from the path that won on
its host, or from its own best container if it lacks that path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored

TAG = re.compile(r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*)>""")
# Attributes are read one after another, so that nothing inside a value is taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Text inside these isn't markup, and never article text.
RAW = frozenset("script style title textarea noscript template iframe svg select object".split())
NOT_ARTICLE = frozenset("head nav header footer aside form button dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags within a line of text; any other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div td center".split())
# A start tag of these ends an open one of the same kind, unless the tags after it come in between.
ENDS_ITSELF = {"p": CONTAINERS, "li": frozenset(["ul", "ol"]), "dt": frozenset(["dl"]), "dd": frozenset(["dl"]),
               "tr": frozenset(["table"]), "td": frozenset(["table"]), "th": frozenset(["table"])}

# Class and id names of what surrounds or follows an article, alone or with words of layout.
SURROUNDINGS = re.compile(
    r"(?!has-|no-|with-|without-)(?:[a-z0-9]+[-_])*"
    r"(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|modal|promo|promotion|related|"
    r"recommended|replies|respond|share|sharing|sidebar|social|sponsored?|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|bar|block|bottom|box|container|content|inner|item|left|links?|list|right|section|top|wrap|wrapper|[0-9]+))*",
    re.I)
# Roles and names that authors give to the article itself, and what they multiply its score by.
FAVOURED = re.compile(r"(?:^|[-_ ])(?:article|content|entry|main|post|story|text)(?:$|[-_ ])", re.I)
TAG_FAVOUR = {"article": 4.0, "main": 3.0}
NAME_FAVOUR = 2.0
# A form with more than this share of a page's running text is the page itself, not a form to fill in.
FORM_SHARE = 0.5


class Container(NamedTuple):
    path: str
    favour: float
    start: int
    end: int


class Page(NamedTuple):
    """Blocks of text in page order, the characters of each that aren't links, and the containers."""

    blocks: list[str]
    prose: list[int]
    containers: list[Container]


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)}


def _is_surroundings(tag: str, given: dict[str, str], forms: bool) -> bool:
    if tag in ("html", "body", "main") or (forms and tag == "form"):
        return False
    names = f"{given.get('class', '')} {given.get('id', '')}".split()
    return (tag in NOT_ARTICLE or "hidden" in given or given.get("aria-hidden") == "true"
            or "display:none" in given.get("style", "").replace(" ", "").lower()
            or given.get("role") in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog")
            or any(SURROUNDINGS.fullmatch(name) for name in names))


def read(source: str) -> Page:
    """Read the whole page. Forms are left out, unless one is wrapped around most of the text."""
    page = parse(source)
    if re.search("<form", source, re.I):
        whole = parse(source, forms=True)
        if sum(page.prose) < (1 - FORM_SHARE) * sum(whole.prose):
            return whole
    return page


def parse(source: str, forms: bool = False) -> Page:
    """Blocks and containers, with what is in forms if asked; tags left open end with the page or a tag around them."""
    blocks, prose, containers = [], [], []
    line, line_links = [], 0
    # Open tags: name, whether text in it counts, path, favour, first block.
    open_tags: list[tuple[str, bool, str, float, int]] = [("", True, "", 1.0, 0)]
    links, at = 0, 0

    def end_block() -> None:
        nonlocal line, line_links
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text:
                blocks.append(text)
                prose.append(max(0, len(text) - line_links))
            line, line_links = [], 0

    def close(depth: int) -> None:
        nonlocal links
        while len(open_tags) > depth:
            name, counts, path, favour, start = open_tags.pop()
            links -= name == "a"
            if counts and name in CONTAINERS and len(blocks) > start:
                containers.append(Container(path, favour, start, len(blocks)))

    def within(name: str, borders: frozenset[str] = frozenset()) -> int:
        """Depth of the innermost open tag of this name, 0 if there is none before a border."""
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth][0] == name:
                return depth
            if open_tags[depth][0] in borders:
                break
        return 0

    while True:
        found = TAG.search(source, at)
        text = source[at:found.start() if found else len(source)]
        if text and open_tags[-1][1]:
            line.append(text)
            line_links += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if found[0] == "<!--":
            close_at = source.find("-->", at)
            at = close_at + 3 if close_at >= 0 else len(source)
            continue
        if found[2] is None:
            continue
        name = found[2].lower()
        if name in RAW and not found[1]:
            if name == "svg" and found[3].endswith("/"):
                continue
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = ending.end() if ending else len(source)
            continue
        if name not in INLINE:
            end_block()
        if found[1]:
            if depth := within(name):
                close(depth)
            continue
        if name in VOID:
            continue
        if name in ENDS_ITSELF and (depth := within(name, ENDS_ITSELF[name])):
            close(depth)
        _, counts, path, _, _ = open_tags[-1]
        given = _attributes(found[3]) if found[3] else {}
        favour = 1.0
        if name in CONTAINERS:
            classes = re.sub(r"[0-9]+", "#", ".".join(sorted(given.get("class", "").split())))
            path = f"{path}>{name}.{classes}" if classes else f"{path}>{name}"
            favour = TAG_FAVOUR.get(name, 1.0)
            if name != "body" and FAVOURED.search(f"{given.get('class', '')} {given.get('id', '')}"):
                favour *= NAME_FAVOUR
        links += name == "a"
        open_tags.append((name, counts and not _is_surroundings(name, given, forms), path, favour, len(blocks)))
    end_block()
    close(1)
    return Page(blocks, prose, containers)


def best_path(page: Page) -> str | None:
    """Path of the container with the most running text for its kind; None for a page without text.

    A container inside it is taken in its place if only blocks of links lie between the two.
    """
    if not page.containers:
        return None
    before = [0, *accumulate(page.prose)]
    best = max(page.containers, key=lambda c: (before[c.end] - before[c.start]) * c.favour)
    text = [0, *accumulate(2 * own > len(block) for own, block in zip(page.prose, page.blocks, strict=True))]
    # Containers are listed in the order in which they end, so inner ones come first.
    return next(c.path for c in page.containers if best.start <= c.start and c.end <= best.end
                and text[c.end] - text[c.start] == text[best.end] - text[best.start])


def text_at(page: Page, path: str | None) -> str:
    """Text of all containers with this path; of the best one if the page has none; else of the whole page."""
    chosen = [c for c in page.containers if c.path == path]
    if not chosen:
        own = best_path(page)
        chosen = [c for c in page.containers if c.path == own]
    if not chosen:
        return " ".join(page.blocks)
    taken, end = [], 0
    for c in sorted(chosen, key=lambda c: (c.start, -c.end)):
        taken += page.blocks[max(c.start, end):c.end]
        end = max(end, c.end)
    return " ".join(taken)


def host(url: str = "url") -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """host and path: the container path that most pages of a host chose (the first in order on a tie)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [best_path(read(source.as_py() or "")) for source in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(chosen, pa.string())], ["host", "path"])

    votes = pages.select(host().alias("host"), "html").mapInArrow(vote, "host string, path string")
    counts = votes.filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return counts.withColumn("place", F.row_number().over(order)).filter("place = 1").select("host", "path")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a null or textless page gives an empty text."""
    paths = stored(host_paths(pages), "host-paths")
    rows = pages.select("page_id", "url", "html", host().alias("host")).join(paths, "host", "left").drop("host")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(read(source.as_py() or ""), path.as_py())
                     for source, path in zip(batch["html"], batch["path"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    found = rows.mapInArrow(run, rows.select("page_id", "url").schema.add("text", "string"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in the folder."""
    return extract(read_table(spark, folder, "pages"))
