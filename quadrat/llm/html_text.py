"""Main text of web pages by wrappers inferred for each template of a host.

Pages of one template keep their text in the same place. Their token streams are aligned one
after another into a union-free regular expression, the template's wrapper: what only some
pages hold becomes an optional group, what follows itself becomes a repeated group, and text
becomes a slot. Slots sum the text that pages put there, so the wrapper shows which element
holds the whole article. That element is then read from each page of the template, without the
menus, adverts, forms and comments that may stand inside it.

Wrappers merge in any order, so each worker infers one per template from its own pages, and
these few are merged afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage

#: Elements that hold blocks; the others of the second line are blocks of text.
CONTAINERS = frozenset("body div section article main aside nav header footer form ul ol dl table figure blockquote fieldset details center".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre address figcaption summary legend hr tbody thead tfoot".split())
#: Elements that hold a part of a text, not its frame.
PARTS = frozenset("blockquote ul ol dl table figure".split())
#: Elements that never belong to the main text, and the class, id and role names that mark such elements.
OUTSIDE = frozenset("nav footer aside form fieldset dialog menu".split())
MARKS = """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu
breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead topbar toolbar comment comments disqus cookie
cookies consent gdpr notice notices alert popup modal dialog overlay newsletter subscribe subscription signup login share sharing
pagination pager widget""".split()
#: Names that articles use for sections of their own as well; there only what reads as a list of links or a label is outside.
HINTS = "reply replies respond social related recommended recommendations search".split()
#: Words of place and shape that a mark may be joined with, as in site-footer or comment-list; others, as in no-sidebar, tell of the layout.
PLACES = """site page main global primary secondary top bottom left right side header inner outer area block box bar list item items link links
wrap wrapper container section module panel form thread title body text unit slot space post posts article articles stories entry blog button
buttons""".split()
#: Elements around the main text, not marked as outside it, that a page's frame consists of.
HEADERS = frozenset("header banner logo brand branding tagline copyright legal site-header page-header main-header top-header site-title site-info".split())

_NAMED = r"(?:(?:{1}|\d\w*)[-_]+)*(?:{0})(?:[-_]+(?:{0}|{1}|\d\w*))*"
_MARKED = re.compile(_NAMED.format("|".join(MARKS), "|".join([*PLACES, *HINTS])) + "|(?:is-|visually-)?hidden|side-bar")
_HINTED = re.compile(_NAMED.format("|".join(HINTS), "|".join(PLACES)))
_SENTENCE = re.compile(r"[.!?…。！？]")
#: Whether an element is outside the main text: no, yes, or as its content tells.
_INSIDE, _OUTSIDE, _PERHAPS = 0, 1, 2
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|textarea|select|button|svg|iframe|object|title)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
#: Templates that a worker holds wrappers of before it hands them on; partial wrappers of a template that one worker merges.
_TEMPLATES, _SALTS = 5000, 32
#: Elements nested deeper have no node of their own in a wrapper; their text counts for the element above.
_DEEPEST = 100


def _name(tag: str, attributes: str) -> tuple[str, int]:
    """An element's name in a wrapper (tag, classes and id without digits), and whether it is outside the main text."""
    if not attributes.strip(" /"):
        return tag, int(tag in OUTSIDE)
    marks = [w for m in _NAMES.finditer(attributes) for w in (m[2] or m[3] or m[4] or "").lower().split()]
    outside = _INSIDE
    if tag not in ("body", "main", "article"):
        if tag in OUTSIDE or any(map(_MARKED.fullmatch, marks)) or _HIDDEN.search(attributes):
            outside = _OUTSIDE
        elif any(map(_HINTED.fullmatch, marks)):
            outside = _PERHAPS
    return ".".join([tag, *sorted({re.sub(r"\d+", "0", w) for w in marks})]), outside


def events(html: str) -> Iterator[tuple[str, str, int]]:
    """The token stream of a page: (open, name, outside), (close, name, False), (text, raw, in a link) and (break, the block's tag or "" at its end, False).

    Elements end where their end tag or that of an enclosing element stands; stray end tags
    are skipped.
    """
    at, in_link, stack = 0, False, []
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield "text", html[at : token.start()], in_link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            yield "text", " ", in_link
        block = tag in BLOCKS
        if token["end"]:
            if block:
                yield "break", "", False
            if any(tag == open_tag for open_tag, _ in stack):
                while stack:
                    open_tag, name = stack.pop()
                    yield "close", name, False
                    if open_tag == tag:
                        break
            continue
        name, outside = _name(tag, token["attributes"])
        if tag == "footer" and any(open_tag == "blockquote" for open_tag, _ in stack[-3:]):
            outside = _INSIDE  # names who is quoted
        if block or tag in CONTAINERS:
            in_link = False
            if stack and stack[-1][0] == "p":
                yield "close", stack.pop()[1], False
            yield "break", tag, False
        if tag in CONTAINERS or outside and not token["attributes"].endswith("/") and tag not in ("input", "img", "hr", "link", "meta"):
            stack.append((tag, name))
            yield "open", name, outside
    if at < len(html):
        yield "text", html[at:], in_link
    for _, name in reversed(stack):
        yield "close", name, False


def page_events(html: str | None) -> list[tuple[str, str, bool]]:
    """The events of a page, with what is outside the main text corrected by what the page holds.

    An element that holds most of the text isn't outside it, whatever its marks, unless it is a
    long comment section or advert beside a short article: a headline or article stands beside
    it, and it has neither headline nor main element. A header outside articles that has no
    headline is the site's, so it is outside. An element of an article that is outside only
    perhaps stays if it holds sentences and more text beside links than in them.
    """
    found = list(events(html or ""))
    size = links = sentences = heads = titles = articles = around = 0  # around: main elements and articles that are open
    path, closed = [], []
    for at, (kind, value, flag) in enumerate(found):
        if kind == "text":
            if flag:
                links += len(value)
            elif not value.isspace():
                size += len(value)
                sentences += bool(_SENTENCE.search(value))
        elif kind == "break":
            heads += value == "h1"
            titles += value in ("h1", "h2", "h3")
        elif kind == "open":
            tag = value.split(".")[0]
            header = not around and not HEADERS.isdisjoint(value.split("."))
            path.append((at, flag or header, flag, size, links, sentences, heads, titles, articles, around))
            heads += tag == "main"
            articles += tag == "article"
            around += tag in ("main", "article")
        elif path:
            start, marked, outside, held, linked, said, inner_heads, inner_titles, inner_articles, around = path.pop()
            if outside == _PERHAPS and around and sentences > said and size - held > links - linked:
                found[start] = ("open", found[start][1], False)
            elif marked:
                closed.append((start, outside, size - held, heads - inner_heads, titles - inner_titles, articles - inner_articles, around))
    for start, outside, held, inner_heads, inner_titles, inner_articles, above in closed:
        most = 2 * held > size and (inner_heads or heads + articles == inner_articles + above)
        found[start] = ("open", found[start][1], not most and (bool(outside) or not inner_titles))
    return found


# A wrapper node is [name, optional, repeated, outside, characters of text, nodes inside].


def page_wrapper(html: str | list) -> list:
    """The wrapper of a single page, given as HTML or as its events."""
    root = ["", False, False, False, 0, []]
    path, deeper = [root], 0
    for kind, value, flag in page_events(html) if isinstance(html, str) else html:
        if kind == "open" and len(path) > _DEEPEST:
            deeper += 1
        elif kind == "close" and deeper:
            deeper -= 1
        elif kind == "open":
            node = [value, False, False, flag, 0, []]
            path[-1][5].append(node)
            path.append(node)
        elif kind == "close" and len(path) > 1:
            _fold(path.pop())
        elif kind == "break" and value in BLOCKS:
            path[-1][5].append([value, False, False, False, 0, []])
        elif kind == "text" and not value.isspace():
            inside = path[-1][5]
            into = inside[-1] if inside and inside[-1][0] in BLOCKS else path[-1]
            into[4] += 0 if flag else len(value)
    _fold(root)
    return root


def _fold(node: list) -> None:
    """Turn runs of equal neighbours, or of equal pairs of them, into repeated groups."""
    folded: list[list] = []
    for child in node[5]:
        for back in (1, 2):
            if len(folded) >= back and folded[-back][0] == child[0]:
                merge(folded[-back], child)
                folded[-back][2] = True
                break
        else:
            folded.append(child)
    node[5] = folded


def merge(wrapper: list, other: list) -> None:
    """Align ``other`` with ``wrapper``: equal elements merge, the rest become optional groups."""
    wrapper[1], wrapper[2], wrapper[3] = wrapper[1] or other[1], wrapper[2] or other[2], wrapper[3] or other[3]
    wrapper[4] += other[4]
    ours, theirs = wrapper[5], other[5]
    if [n[0] for n in ours] == [n[0] for n in theirs]:
        for a, b in zip(ours, theirs, strict=True):
            merge(a, b)
        return
    # Longest common subsequence of the elements' names.
    best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in range(len(ours) - 1, -1, -1):
        for j in range(len(theirs) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if ours[i][0] == theirs[j][0] else max(best[i + 1][j], best[i][j + 1])
    aligned, i, j = [], 0, 0
    while i < len(ours) or j < len(theirs):
        if i < len(ours) and j < len(theirs) and ours[i][0] == theirs[j][0]:
            merge(ours[i], theirs[j])
            aligned.append(ours[i])
            i, j = i + 1, j + 1
        elif j == len(theirs) or i < len(ours) and best[i + 1][j] >= best[i][j + 1]:
            ours[i][1] = True
            aligned.append(ours[i])
            i += 1
        else:
            theirs[j][1] = True
            aligned.append(theirs[j])
            j += 1
    wrapper[5] = aligned
    _fold(wrapper)


def expression(node: list) -> str:
    """A wrapper as a regular expression; ``#`` is a text slot."""
    inside = " ".join(["#"] * bool(node[4]) + [expression(n) for n in node[5]])
    return f"{node[0]}({inside})" + "+" * node[2] + "?" * node[1]


def _held(node: list) -> int:
    """Characters of text in a node, without what is outside the main text."""
    return 0 if node[3] else node[4] + sum(map(_held, node[5]))


def _has(node: list, tags: tuple[str, ...]) -> bool:
    return node[0].split(".")[0] in tags or any(_has(n, tags) for n in node[5])


def template(wrapper: list) -> str:
    """The names of the elements, from the outermost in, that each hold most of a page's text: pages where they are equal share a template."""
    names, found = [], wrapper
    while True:
        inner = max((n for n in found[5] if n[0].split(".")[0] in CONTAINERS - PARTS), key=_held, default=None)
        if inner is None or 2 * _held(inner) <= _held(found):
            return " ".join(names)
        names.append(inner[0])
        found = inner


def main_level(wrapper: list, names: str) -> int:
    """How many elements of the template ``names`` enclose the whole article, itself included.

    Goes further in only while all text beside the next element is outside the main text or in
    headers, and never into an article.
    """
    level, found = 0, [wrapper]
    for name in names.split():
        if any(n[0].split(".")[0] == "article" or n[4] for n in found):
            break
        inner = [n for f in found for n in f[5] if n[0] == name]
        titled = any(_has(n, ("h1",)) for n in inner)
        if not all(_is_header(n, titled) for f in found for n in f[5] if n[0] != name and _held(n)):
            break
        level, found = level + 1, inner
    return level


def _is_header(node: list, titled: bool) -> bool:
    """Whether a node is the site's header; one with a headline is the article's own, unless that is ``titled`` itself."""
    return titled and not HEADERS.isdisjoint(node[0].split(".")) and _has(node, ("h1",))


def text_blocks(found: list, names: str) -> list[tuple[int, str]]:
    """The blocks of text in a page's events, each with the number of elements of the template ``names`` around it."""
    blocks, run, path = [], [], names.split()
    outside = level = depth = 0  # depth at which an outside element began
    for kind, value, flag in [*found, ("break", "", False)]:
        if kind == "text":
            if not outside:
                run.append(unescape(value))
            continue
        if run:
            block = " ".join("".join(run).split())
            if block:
                blocks.append((level, block))
            run = []
        if kind == "open":
            if flag and not outside:
                outside = depth + 1
            elif level == depth < len(path) and value == path[depth]:
                level += 1
            depth += 1
        elif kind == "close":
            outside, level = outside * (outside != depth), min(level, depth - 1)
            depth -= 1
    return blocks


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per template of a host: columns host, template, wrapper (JSON), main (the level of its main element)."""
    def handed_on(held: dict[tuple[str, str], list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "host": pa.array([host for host, _ in held], pa.string()), "template": pa.array([names for _, names in held], pa.string()),
            "worker": pa.array([TaskContext.get().partitionId() % _SALTS] * len(held), pa.int32()),
            "wrapper": pa.array(map(json.dumps, held.values()), pa.string()),
            "main": pa.array([main_level(wrapper, names) for (_, names), wrapper in held.items()], pa.int32())})

    def gather(rows: Iterable[tuple[str, str, list]], most: int | None) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list] = {}
        for *key, wrapper in rows:
            key = tuple(key)
            if key in held:
                merge(held[key], wrapper)
                continue
            if most and len(held) == most:
                yield handed_on(held)
                held.clear()
            held[key] = wrapper
        yield handed_on(held)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gather(((host, template(wrapper), wrapper) for b in slices(batches)
                       for host, wrapper in zip(b["host"].to_pylist(), map(page_wrapper, b["html"].to_pylist()), strict=True)), _TEMPLATES)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gather(((host, names, json.loads(wrapper)) for b in slices(batches)
                       for host, names, wrapper in zip(*(b[c].to_pylist() for c in ("host", "template", "wrapper")), strict=True)), None)

    schema = "host string, template string, worker int, wrapper string, main int"
    partial = map_batches(pages.where("html <> ''").select("host", "html"), infer, schema)
    merged = map_batches(partial.repartition("host", "template", "worker"), combine, schema)
    return map_batches(merged.repartition("host", "template"), combine, schema).select("host", "template", "wrapper", "main")


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url and text: its blocks in page order, joined by two line breaks, with
    character references decoded and white space in a block turned into single spaces. A null
    or empty page has an empty text; pages without a host count as one host's.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    hosted = columns(pages, page_id="long", url="string", html="string").withColumn("host", host)
    mains = stage(infer_wrappers(hosted), "wrappers").select(F.col("host").alias("of"), F.col("template").alias("like"), "main")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            templates, blocks = [], []
            for html in b["html"].to_pylist():
                found = page_events(html)
                templates.append(template(page_wrapper(found)))
                blocks.append(text_blocks(found, templates[-1]))
            yield pa.RecordBatch.from_pydict({
                "page_id": b["page_id"], "url": b["url"], "host": b["host"], "template": pa.array(templates, pa.string()),
                "blocks": pa.array(blocks, pa.list_(pa.struct([("level", pa.int32()), ("block", pa.string())])))})

    texts = map_batches(hosted, read, "page_id long, url string, host string, template string, blocks array<struct<level: int, block: string>>")
    joined = texts.join(mains, (texts["host"] == mains["of"]) & (texts["template"] == mains["like"]), "left")
    inside = F.filter("blocks", lambda b: b["level"] >= F.coalesce("main", F.lit(0)))
    return joined.select("page_id", "url", F.array_join(F.transform(inside, lambda b: b["block"]), "\n\n").alias("text"))
