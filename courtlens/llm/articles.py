"""Main text of web pages by scoring the element tree.

Paragraphs earn points for their length and commas and pass them to the elements around them, less
for every level up; links count against them.  The element with most points lies in the article, which
is the `article` or `main` around it, or else what holds its heading and other parts.  All blocks of
the article stay, and its siblings where they score alike.  Elements that are page furniture by tag, role or name (menus,
headers, footers, sidebars, notices, adverts, forms, reader comments) are left out beforehand.  A name alone
is no proof: wrappers are called ``menu-open`` or ``has-sidebar`` too, so what holds the article stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from courtlens.session import ship_package

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|math|iframe|object|select|button|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside form menu dialog head fieldset".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in a class or id that name page furniture.
_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?
    |comments?|disqus|respond|replies|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|header|share|sharing|social
    |related|recommended|newsletter|subscribe|subscription|signup|login|popup|modal|overlay|pagination|pager|widget|toolbar|skip)
    (?:$|[\s_-])""", re.X | re.I)
_STATES = re.compile(r"(?:^|\s)(?:no|not|has|have|with|without|hide|is)[_-]\S+", re.I)  # say what a page has, not what the element is
_OF_READERS = re.compile(r"comment|disqus|respond|replies", re.I)
_HEADS = re.compile(r"header|masthead|banner", re.I)
_ATTRIBUTE = re.compile(r"""([a-z][a-z0-9-]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_LINK_END = re.compile(r"<(/?)a\b", re.I)
_LEVELS = 4  # elements around a paragraph that earn points
_BOXES = frozenset(("div", "td", "center", "article", "main", "body", "html", ""))  # can be an article; others are parts of one


class _Element:
    __slots__ = ("tag", "parent", "points", "chars", "linked", "dropped", "main", "own_text", "name", "holds")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, name: str = ""):
        self.tag, self.parent, self.dropped = tag, parent, dropped or bool(parent and parent.dropped)
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.own_text = False  # holds text beside its inner containers
        self.name = name  # if it names page furniture
        self.holds: set[str] = set()  # tags inside that an article has
        self.main = tag in ("article", "main") or bool(parent and parent.main)

    @property
    def mostly_links(self) -> bool:
        return self.linked > 0.5 * self.chars


def _furniture(tag: str, attributes: str, inside_article: bool) -> tuple[bool, str]:
    """Whether an element is page furniture for certain, and the class or id that says so by name only."""
    if tag in _FURNITURE or tag == "header" and not inside_article:
        return True, ""
    if not attributes.strip() or tag in ("html", "body"):
        return False, ""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    names = [_STATES.sub(" ", given.get(name, "")) for name in ("class", "id")]
    name = next((n for n in names if _NAMES.search(n)), "")
    if inside_article and _HEADS.search(name) and not _NAMES.search(_HEADS.sub("", name)):
        name = ""  # an article's own heading
    if tag in ("article", "main"):
        return False, name
    return ("hidden" in given or given.get("aria-hidden", "").lower() == "true" or given.get("role", "").lower() in _ROLES
            or "display:none" in given.get("style", "").replace(" ", "").lower()), name


def _around(element: _Element | None) -> Iterator[_Element]:
    while element is not None:
        yield element
        element = element.parent


def _without_named_furniture(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """``blocks`` but those in elements named like furniture, unless these hold the article."""
    from_readers = lambda e: e.name and _OF_READERS.search(e.name) and not e.holds & {"main", "h1"}
    blocks = [block for block in blocks if not any(map(from_readers, _around(block[0])))]
    held = {}
    for element, text, linked in blocks:
        for around in _around(element):
            if around.name:
                held[around] = held.get(around, 0) + len(text) - linked
    total = sum(len(text) - linked for _, text, linked in blocks)
    named = {e for e, chars in held.items() if "main" not in e.holds and chars <= (0.5 if e.holds else 0.8) * total}
    return [block for block in blocks if named.isdisjoint(_around(block[0]))] if named else blocks


def _blocks(page: str) -> tuple[list[tuple[_Element, str, int]], _Element]:
    """The page's blocks of text, each with its element and its characters in links, and the root."""
    root = _Element("", None)
    stack, blocks, text, links, at = [root], [], [], 0, 0
    in_link = closed = False  # closed: the open link has an end tag

    def finish() -> None:
        nonlocal links
        own = " ".join("".join(text).split())
        if own and not block.dropped:
            blocks.append((block, own, min(links, len(own))))
        text.clear()
        links = 0

    block = root  # the innermost open block
    for token in _TOKENS.finditer(page):
        if token.start() > at:
            own = html.unescape(page[at:token.start()])
            text.append(own)
            links += len(own) * in_link
        at = token.end()
        closing, tag, attributes = (token[2], token[3], token[4]) if token[3] else (token[5], token[6], token[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing and any(m[1].lower() == "href" for m in _ATTRIBUTE.finditer(attributes))
            closed = bool(in_link and (end := _LINK_END.search(page, at)) and end[1])
        elif tag == "br":
            text.append(" ")
        elif closing:
            ended = next((e for e in reversed(stack) if e.tag == tag), None)
            if ended:
                if tag in _BLOCKS or ended.dropped or ended.name:
                    finish()
                    in_link = in_link and closed
                while stack.pop().tag != tag:
                    pass
        elif tag not in _EMPTY or tag == "hr":
            furniture, name = _furniture(tag, attributes, stack[-1].main)
            if tag in _BLOCKS or furniture or name:
                finish()
                in_link = in_link and closed
                # A block ends an open paragraph, and list items and cells end the one before.
                ended = {"li": ("li", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("tr", "p"),
                         "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p")}.get(tag, ("p",))
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag in ended:
                        del stack[depth:]
                        break
                    if stack[depth].tag in _BLOCKS:
                        break
            if tag != "hr":
                if tag in ("h1", "main") or tag == "article" and not name:
                    for around in stack:
                        around.holds.add(tag)
                stack.append(_Element(tag, stack[-1], furniture, "" if tag in ("article", "main") else name))
        block = next(e for e in reversed(stack) if e.tag in _BLOCKS or e.dropped or e.name or e is root)
    if at < len(page):
        text.append(html.unescape(page[at:]))
    finish()
    return _without_named_furniture(blocks), root


def _article_around(best: _Element) -> _Element:
    """The whole article that ``best`` is in."""
    whole, around = None, best
    while around is not None:
        if around.tag == "article" or around.tag == "main" and not around.mostly_links:
            whole = around
        around = around.parent
    if whole is not None:
        return whole
    whole = best
    while (around := whole.parent) is not None and not around.mostly_links and (whole.tag not in _BOXES or around.own_text):
        whole = around
    return whole


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    blocks, root = _blocks(page)
    scored: dict[int, _Element] = {}
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        around = element if element.tag in ("div", "section", "article", "main", "body", "") else element.parent
        if linked <= 0.5 * len(text):
            around.own_text = True
            if element.tag == "h1" and around.parent is not None:  # a title often has a container of its own
                around.parent.own_text = True
        level = 1
        while around is not None:
            if level <= _LEVELS:
                around.points += points / level
            around.chars += len(text)
            around.linked += linked
            scored[id(around)] = around
            around, level = around.parent, level + 1
    if not scored:
        return ""

    def score(element: _Element) -> float:
        return (element.points + 10 * (element.tag in ("article", "main"))) * (1 - element.linked / max(1, element.chars))

    best = max(scored.values(), key=score)
    article = _article_around(best)
    limit = 0.2 * score(best)
    kept = {id(article)} | {i for i, e in scored.items() if e.parent is article.parent and score(e) >= limit}
    # Where the article is all of the page, containers that are mostly links are its menus.
    menus = {i for i, e in scored.items() if e.mostly_links} if article.tag in ("body", "html", "") else set()

    def stays(element: _Element, text: str, linked: int) -> bool:
        if element.parent is article.parent and linked <= 0.5 * len(text) and (element.tag == "h1" or element.tag == "p" and len(text) > 80):
            return True
        while element is not None:
            if id(element) in kept:
                return True
            if id(element) in menus:
                return False
            element = element.parent
        return False

    return "\n".join(text for element, text, linked in blocks if stays(element, text, linked))


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, the main ``text`` and its length ``n_chars`` for every page; NULL pages have
    an empty text.  Other columns are left out."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "") for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [key, url, "text", "n_chars"])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (key, url))
    return pages.select(key, url, page).mapInArrow(extract, f"{fields}, text string, n_chars long")
