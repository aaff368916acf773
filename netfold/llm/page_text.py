"""The main text of web pages, by templates inferred from pages of the same host.

A template is a union-free regular expression over the elements of a host's
pages.  It starts as one page.  Every further page is aligned with it, and
mismatches are resolved: neighbours of the same kind become a repeated group,
elements that only some pages have become optional, and texts become slots.
Aligning two templates works the same way, so each task infers templates from
its own pages and only these are gathered per host.

How much text and how many links a slot holds over all pages, and the names of
the elements around it, tell the article from menus, adverts and the like.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table
from netfold.llm.url_rules import host_of
from netfold.llm.words import slices

#: Elements that do not interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup or is not shown.
HIDDEN = set("script style noscript template iframe textarea title svg math object canvas".split())
#: An element that ends an open one of these kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
ITEMS = set("li dt dd td th".split())
CONTAINERS = set("ul ol dl table tbody thead select article section div body main".split())

#: Elements told apart around a text: of more, the outermost and innermost ones.  Deeper pages lose no text.
DEPTH = 60
#: A host whose template would have more elements has no common structure; its pages are judged one by one.
MAX_ELEMENTS = 1_000

#: Elements and names (of a class, id or role) that mark what is not the article.
BOILERPLATE_TAGS = set("nav header footer aside button select menu dialog head fieldset".split())
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "complementary contentinfo disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice "
    "notices overlay pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: Names of what readers add, which can be longer than the article.
REPLIES = set("comment comments disqus replies reply respond".split())
ARTICLE = re.compile(r"^(article|main)\b|^\w+\b.*[. ](articlebody|article-body|article-content|entry-content|post-content|post-body)\b")

#: An attribute as browsers read it: a quote opens a value only after "=", and elsewhere is a character like others.
_ATTRIBUTE = r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+)))?+"
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|" + _ATTRIBUTE + r")*+)>|<[!?/][^>]*>|<(?=[a-zA-Z/!?]).*", re.S)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
#: Marks the kind of an element that is not shown; no name in a kind holds "|".
UNSEEN = "|hidden"


def _signature(tag: str, attributes: str) -> str:
    """An element's kind: its tag and names, without numbers."""
    own: dict[str, str] = {}
    for m in _ATTRIBUTES.finditer(attributes):
        own.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    names = [n for a in ("class", "id", "role", "itemprop") for n in own.get(a, "").lower().split()]
    names = sorted({re.sub(r"[\d/|]+", "", n) for n in names} - {""})
    unseen = own.get("hidden", "false").lower() != "false" or _UNSEEN.search(unescape(own.get("style", "")))
    return " ".join([tag, *names, *[UNSEEN] * bool(unseen)])


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Blocks of text in page order: the elements around each, its text and how much of it is links."""
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()  # the tags in the stack
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        line = " ".join("".join(text).split())
        if line:
            near = stack if len(stack) <= DEPTH else stack[:DEPTH // 2] + stack[-DEPTH // 2:]
            yield tuple(s for _, s in near), line, min(linked, len(line))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def add(part: str) -> None:
        nonlocal linked
        if part:
            text.append(unescape(part))
            linked += len(text[-1]) if in_link else 0

    while m := _TAG.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in HIDDEN:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "a":
                in_link = not m[1]
            elif tag == "br":
                text.append(" ")
        else:
            yield from flush()
            if m[1]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
                continue
            if stack and stack[-1][0] == "p":  # a paragraph ends where another block begins
                close(len(stack) - 1)
            if any(opened[t] > 0 for t in CLOSES.get(tag, ())):
                for i in range(len(stack) - 1, max(len(stack) - DEPTH, 0) - 1, -1):
                    if stack[i][0] in CLOSES[tag]:
                        close(i)
                    elif stack[i][0] in CONTAINERS:
                        break
            if tag not in VOID:
                stack.append((tag, _signature(tag, m[3])))
                opened[tag] += 1
    add(html[at:])
    yield from flush()


class Template:
    """An element of a template: ``kind``, whether it repeats or is optional, what its slot holds, and its parts.

    ``main`` is the text outside links in and below it on pages where that is most of the page's, less that on others.
    """

    __slots__ = ("kind", "repeated", "optional", "text", "linked", "main", "parts")

    def __init__(self, kind: str, repeated: bool = False, optional: bool = False, text: int = 0, linked: int = 0,
                 main: int = 0, parts: list[Template] | None = None):
        self.kind, self.repeated, self.optional, self.text, self.linked, self.main = kind, repeated, optional, text, linked, main
        self.parts = parts or []

    def packed(self) -> list:
        return [self.kind, int(self.repeated), int(self.optional), self.text, self.linked, self.main, [p.packed() for p in self.parts]]

    @staticmethod
    def unpacked(x: list) -> Template:
        return Template(x[0], bool(x[1]), bool(x[2]), x[3], x[4], x[5], [Template.unpacked(p) for p in x[6]])

    def size(self) -> int:
        """Its elements."""
        return 1 + sum(p.size() for p in self.parts)

    def __str__(self) -> str:
        inner = " ".join(["#text"] * bool(self.text) + [str(p) for p in self.parts])
        return f"<{self.kind}>({inner})" + ("+" if self.repeated else "") + ("?" if self.optional else "")


#: Stands for a host without a common structure.
IRREGULAR = Template("irregular")


def page_template(found: list[tuple[tuple[str, ...], str, int]]) -> Template:
    """A page as a template, with runs of the same kind of element folded into repeated ones."""
    root = Template("page")
    for path, text, linked in found:
        node = root
        for kind in path:
            if not node.parts or node.parts[-1].kind != kind:
                node.parts.append(Template(kind))
            node = node.parts[-1]
        node.repeated = node.repeated or bool(node.text)
        node.text += len(text)
        node.linked += linked
    _weigh(root)
    _fold(root)
    return root


def _weigh(root: Template) -> None:
    """Set ``main`` of all elements of a page."""
    held: list[tuple[Template, int]] = []

    def below(node: Template) -> int:
        held.append((node, node.text - node.linked + sum(below(p) for p in node.parts if not p.kind.endswith(" " + UNSEEN))))
        return held[-1][1]

    total = below(root)
    for node, own in held:
        node.main = own if 2 * own > total else -own


def _fold(node: Template) -> None:
    """Where a group of parts follows itself, keep one that repeats."""
    for part in node.parts:
        _fold(part)
    parts, at = node.parts, 0
    while at < len(parts):
        for size in (1, 2, 3, 4):
            kinds = [p.kind for p in parts[at:at + size]]
            if len(kinds) == size and kinds == [p.kind for p in parts[at + size:at + 2 * size]]:
                for a, b in zip(parts[at:at + size], parts[at + size:at + 2 * size]):
                    merge(a, b)
                    a.repeated = True
                del parts[at + size:at + 2 * size]
                break
        else:
            at += 1


def merge(a: Template, b: Template) -> None:
    """Align ``b`` with ``a`` and make ``a`` fit both."""
    a.text += b.text
    a.linked += b.linked
    a.main += b.main
    a.repeated |= b.repeated
    a.optional |= b.optional
    out, at = [], 0
    for part in b.parts:
        match = next((i for i in range(at, len(a.parts)) if a.parts[i].kind == part.kind), None)
        if match is None:
            earlier = next((p for p in out if p.kind == part.kind), None)
            if earlier:  # in another order here: one group that may occur again
                merge(earlier, part)
                earlier.repeated = True
            else:
                part.optional = True
                out.append(part)
            continue
        for skipped in a.parts[at:match]:
            skipped.optional = True
        out += a.parts[at:match]
        merge(a.parts[match], part)
        out.append(a.parts[match])
        at = match + 1
    for rest in a.parts[at:]:
        same = next((p for p in out if p.kind == rest.kind), None)
        if same:
            merge(same, rest)
            same.repeated = True
        else:
            rest.optional = True
            out.append(rest)
    a.parts = out


def _has_headline(node: Template) -> bool:
    return node.kind.split(" ")[0] == "h1" or any(map(_has_headline, node.parts))


def _is_boilerplate(node: Template, replies: bool) -> bool:
    """Whether an element is not shown or no part of the article.

    A name or a form says nothing if the element holds most of the page: it then stands around the article, as in
    ``<body class="has-sidebar">``.  Replies can be most of a page too, so with ``replies`` they need a headline as well.
    """
    tag, *names = node.kind.split(" ")
    if tag in BOILERPLATE_TAGS or UNSEEN in names:
        return True
    words = {w for n in names for w in (n, *re.split(r"[-_:]+", n))}
    if tag != "form" and "hidden" not in names and not words & BOILERPLATE_NAMES:
        return False
    return node.main <= 0 or (replies and bool(words & REPLIES) and tag not in ("body", "main", "article") and not _has_headline(node))


def article_slots(template: Template) -> list[str]:
    """The paths of the slots that hold the article.

    Inside an article element these are all but those named as something else.  Without one, it is the
    element that holds most of the text outside links, with all below it.
    """
    slots: list[tuple[tuple[str, ...], int, int]] = []

    def walk(node: Template, path: tuple[str, ...], replies: bool) -> None:
        if node.text:
            slots.append((path, node.text, node.linked))
        for part in node.parts:
            if not _is_boilerplate(part, replies):
                walk(part, (*path, part.kind), replies)

    walk(template, (), True)
    if all(text == linked for _, text, linked in slots):  # what is named as replies is all there is
        slots.clear()
        walk(template, (), False)
    inside = [s for s in slots if any(map(ARTICLE.search, s[0]))]
    if not inside:
        # A list item or table cell that is only a link belongs to the text if the rest of its list or row does.
        around: dict[tuple[str, ...], list[int]] = {}
        for path, text, linked in slots:
            for depth in range(len(path)):
                own = around.setdefault(path[:depth], [0, 0])
                own[0] += text
                own[1] += linked
        plain = []
        for slot in slots:
            text, linked = around[slot[0][:-1]] if slot[0] and slot[0][-1].split(" ")[0] in ITEMS else slot[1:]
            if 2 * linked <= text:
                plain.append(slot)
        total, root = sum(s[1] - s[2] for s in plain), ()
        while True:  # go down as long as one part holds nearly all
            below: dict[tuple[str, ...], int] = {}
            for path, text, linked in plain:
                if path[:len(root)] == root and len(path) > len(root) + 1:
                    below[path[:len(root) + 1]] = below.get(path[:len(root) + 1], 0) + text - linked
            best = max(below, key=below.get, default=None)
            if best is None or below[best] < 0.7 * total:
                break
            root = best
        inside = [s for s in plain if s[0][:len(root)] == root]
    return ["/".join(path) for path, _, _ in inside]


def _fit(host: Template, page: Template) -> Template:
    """``host`` aligned with ``page``, or an empty template once a host has too many different elements."""
    if host.kind == IRREGULAR.kind or page.kind == IRREGULAR.kind:
        return IRREGULAR
    merge(host, page)
    return host if host.size() <= MAX_ELEMENTS else IRREGULAR


def infer_templates(pages: DataFrame) -> DataFrame:
    """One template per host from all of its pages: ``host``, ``template`` and ``slots`` of the article.

    ``pages`` has ``host`` and ``html``.  A host whose pages have no common structure, such as one with
    random class names, has no slots.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, Template] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if templates.get(host) is IRREGULAR:
                    continue
                page = page_template(list(blocks(html or "")))
                if page.size() > MAX_ELEMENTS:
                    page = IRREGULAR
                templates[host] = _fit(templates[host], page) if host in templates else page
            if len(templates) > 5_000:
                yield rows(templates)
                templates = {}
        yield rows(templates)

    def rows(templates: dict[str, Template]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(templates, pa.string()), pa.array(
            [json.dumps(t.packed()) for t in templates.values()], pa.string())], ["host", "packed"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = whole = None
        for batch in batches:
            for name, packed in zip(batch.column("host").to_pylist(), batch.column("packed").to_pylist()):
                part = Template.unpacked(json.loads(packed))
                if whole and name == host:
                    whole = _fit(whole, part)
                    continue
                if whole:
                    yield result(host, whole)
                host, whole = name, part
        if whole:
            yield result(host, whole)

    def result(host: str, whole: Template) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([host]), pa.array([str(whole)]), pa.array([article_slots(whole)], pa.list_(pa.string()))],
                                          ["host", "template", "slots"])

    return (pages.select("host", "html").mapInArrow(own, "host string, packed string")
            .repartition("host").sortWithinPartitions("host").mapInArrow(gather, "host string, template string, slots array<string>"))


def main_text(html: str, slots: set[str]) -> str:
    """The article's blocks, joined by empty lines.

    A page that has none of its host's article slots is judged by itself.
    """
    found = list(blocks(html))
    own = [text for path, text, _ in found if "/".join(path) in slots]
    if not own and found:
        slots = set(article_slots(page_template(found)))
        own = [text for path, text, _ in found if "/".join(path) in slots]
    return "\n\n".join(own)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null or empty html gives an empty text.  Pages without a host form a group of their own.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                        F.col(html_col).alias("html"))
    templates = saved(infer_templates(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(h or "", set(s or ())) for h, s in zip(part.column("html").to_pylist(), part.column("slots").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (rows.join(templates.select("host", "slots"), "host", "left").select("page_id", "url", "html", "slots")
            .mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract(table(spark, folder, "pages"))
