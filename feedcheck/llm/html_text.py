"""Main text of web pages, with what a site repeats on its pages removed."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.runtime import materialize

# Comments, tags and declarations. Possessive repeats keep the time in step with the page, and
# what the end of the page cuts off counts as finished, as in browsers.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S
)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that arrange others. Only they can be a site's template: a paragraph, heading or list
# item belongs to the text around it, however often a site repeats it.
CONTAINERS = set("address center details div dl fieldset figure form header ol section table ul".split())
DEEPEST = 256  # containers nested deeper are parts of the one at this depth
# An opening tag ends these open elements, if nothing of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
CONTROLS = set("button select dialog menu label legend datalist option optgroup output progress meter".split())
ASIDE = set("nav aside footer dialog".split())
DROPPED = set("head svg audio video object canvas map".split()) | ASIDE | CONTROLS | RAW
# Whole names in class, id or role that mark elements beside the article. "with-sidebar" or
# "comment-status-open" tell something about an element that holds the article itself.
REPLIES = re.compile(r"(?:(?:post|entry|article|page|user)[_-])?(?:comments?|replies|respond|disqus)(?:[_-](?:area|list|section|thread|form|wrapper|container))?", re.I)
MARKS = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|primary|secondary|post|entry|article|google)[_-])?"
    r"(?:ads?|advert|advertisements?|advertising|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo|promos|promotions?|related|share|sharing|sidebar|social|sponsors?|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|banner|block|box|buttons?|consent|icons?|items?|links?|list|menu|notice|posts?|articles|section|signup|slot|unit))?", re.I
)
ATTRIBUTE = re.compile(r"([^\s=/\"'<>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


@dataclass
class Element:
    tag: str
    dropped: bool = False
    article: bool = False
    main: bool = False
    aside: bool = False


@dataclass
class Container:
    """An open container: the hash of its source up to a place, and its text blocks."""

    element: Element
    at: int
    source: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    blocks: list = field(default_factory=list)


def _attributes(tag: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(tag))}


def parse(page: str) -> list[tuple[str, list[int]]]:
    """Text blocks of a page, in page order, with the hashes of the containers around them.

    If the page
    has an article (else a main) element, only its text counts, whatever it is named and
    whatever stands around it; only articles among comments, or in an element such as aside,
    are left out while the page has other text. A container's hash covers its whole subtree as
    written; inner containers enter it by their hashes, so each character is hashed once.
    Open elements and a cut-off tag end with the page.
    """
    blocks: list[dict] = []
    stack: list[Element] = []
    containers: list[Container] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    at, size = 0, len(page)

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            inner = stack[-1] if stack else Element("")
            block = {"text": text, "nodes": [], "article": inner.article, "main": inner.main, "aside": inner.aside}
            blocks.append(block)
            for container in containers:
                container.blocks.append(block)

    def hash_until(end: int) -> None:
        if containers:
            containers[-1].source.update(page[containers[-1].at : end].encode("utf-8", "surrogatepass"))
            containers[-1].at = end

    def close(until: int, end: int) -> None:
        while len(stack) > until:
            element = stack.pop()
            opened[element.tag] -= 1
            if containers and containers[-1].element is element:
                hash_until(end)
                done = containers.pop()
                for block in done.blocks:
                    block["nodes"].append(done.source.intdigest() - 2**63)
                if containers:
                    containers[-1].source.update(done.source.digest())
                    containers[-1].at = end

    while at < size:
        tag = TAG.search(page, at)
        if not (stack and stack[-1].dropped):
            pieces.append(page[at : tag.start() if tag else size])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if opened[name]:
                found = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == name)
                if name in BLOCK or any(e.tag in BLOCK for e in stack[found:]):
                    flush()
                close(found, at)
            continue
        if name == "br":
            pieces.append(" ")
        if name in BLOCK:
            flush()
            ended, within = ENDS.get(name, ({"p"}, {"table", "td", "th", "button"}))
            for i in range(len(stack) - 1, -1, -1) if any(opened[tag] for tag in ended) else ():
                if stack[i].tag in within:
                    break
                if stack[i].tag in ended:
                    close(i, tag.start())
                    break
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if name in VOID or tag[3].endswith("/") and name not in BLOCK:
            continue
        above = stack[-1] if stack else Element("")
        attributes = _attributes(tag[3]) if name not in ("html", "body") else {}
        names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split()
        replies = any(REPLIES.fullmatch(n) for n in names)
        if name in ("article", "main"):
            dropped, aside = False, above.aside and name == "article"
        else:
            hidden = "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or NOT_SHOWN.search(attributes.get("style", ""))
            marked = replies or any(MARKS.fullmatch(n) for n in names) or bool(hidden)
            dropped = above.dropped or name in DROPPED or marked or (name == "header" and not above.article)
            aside = above.aside or name in ASIDE or replies
        stack.append(Element(name, dropped, above.article or name == "article", above.main or name == "main", aside))
        opened[name] += 1
        if name in CONTAINERS and not dropped and len(containers) < DEEPEST:
            hash_until(tag.start())
            containers.append(Container(stack[-1], tag.start()))
    flush()
    close(0, size)
    blocks = [b for b in blocks if not b["aside"]] or blocks
    for region in ("article", "main"):
        if any(b[region] for b in blocks):
            return [(b["text"], b["nodes"]) for b in blocks if b[region]]
    return [(b["text"], b["nodes"]) for b in blocks]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            blocks, content = [], []
            for page in part.column("html").to_pylist():
                found = parse(page or "")
                blocks.append([{"text": text, "nodes": nodes} for text, nodes in found])
                content.append(xxhash.xxh64_intdigest("\n".join(t for t, _ in found).encode("utf-8", "surrogatepass")) - 2**63)
            kind = pa.list_(pa.struct([("text", pa.string()), ("nodes", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(blocks, kind), pa.array(content, pa.int64())],
                names=["page_id", "url", "blocks", "content"],
            )


def extract_text(pages: DataFrame, template_share: float = 0.5, least_pages: int = 5) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Menus, page
    headers and footers, sidebars, notices, adverts, comments, the controls of forms, scripts
    and styles go by their markup. Then the subtrees of containers are counted per host over
    pages of different content (copies of a page count once). One that recurs on at least
    ``least_pages`` of them and on ``template_share`` of the host's pages goes as part of the
    site's template. Sentences and paragraphs that articles share stay. White space in a
    block becomes one space; blocks are joined by an empty line. Null and empty pages give
    an empty text; pages without a host share one.
    """
    kind = dict(pages.dtypes)["page_id"]
    found = pages.select("page_id", "url", "html").mapInArrow(
        _parsed, f"page_id {kind}, url string, blocks array<struct<text: string, nodes: array<long>>>, content long"
    )
    found = materialize(found, "pages")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:\w+:)?//([^/?#]*)", 1), F.lit("")))
    nodes = F.array_distinct(F.flatten("blocks.nodes"))
    seen = found.select("page_id", host.alias("host"), "content", F.explode(nodes).alias("node"))
    sizes = found.select(host.alias("host"), "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = seen.select("host", "node", "content").distinct().groupBy("host", "node").agg(F.count("*").alias("n"))
    recurring = recurring.where(F.col("n") >= least_pages).join(sizes, "host")
    template = recurring.where(F.col("n") >= template_share * F.col("pages")).select("host", "node")
    removed = seen.join(template, ["host", "node"]).groupBy("page_id").agg(F.collect_set("node").alias("removed"))
    removed = materialize(removed, "removed")  # often small enough that the texts need not move
    kept = F.filter("blocks", lambda b: F.col("removed").isNull() | ~F.arrays_overlap(b["nodes"], F.col("removed")))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return found.join(removed, "page_id", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
