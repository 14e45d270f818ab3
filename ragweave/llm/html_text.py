"""Main text of web pages, by the text ratios of their tag paths.

Every stretch of text hangs on a path of tags from the root. For each path of
a page, the length of its text and its punctuation are averaged over its
stretches; text of links hardly counts. A path's ratio is smoothed with those of
the paths under the same container, both ratios are fused into one, and
containers far below the page's best one are dropped. An article tag raises the
score of what it holds, the less the more such articles the page has, as
teasers come in numbers. Class names such as ``comments`` lower a score inside
an article. Beside the best text, headings and short sentences in containers of
their own are kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# quotes count only after an equals sign; an unfinished tag ends with the page
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
_SPACE = re.compile(r"\s+")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# tags of parts that never hold a page's own text
_OUTSIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"} | _RAW
# class names of such parts; each may join with others and with the plain words below, as in "comment-list"
_OUTSIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banners?|nav\w*|menu\w*|breadcrumbs?|sidebars?|footer|masthead|cookies?|consent|"
    r"notices?|newsletter|subscribe|popup|modal|share|sharing|social|related|comments?|disqus|respond|search|login|toolbar|"
    r"pagination|widgets?", re.I)
_PLAIN_NAMES = re.compile(
    r"area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|header|icons?|inner|items?|left|links?|lists?|main|"
    r"outer|overlay|page|posts?|readers?|right|section|site|slot|stories|thread|top|unit|users?|wrap|wrapper|\w*\d\w*", re.I)
_MAIN_TAGS = {"article", "main"}
_TABLE_TAGS = {"td", "th", "tr", "tbody", "table"}
_CONTAINERS = {"html", "body", "div", "section", "article", "main", "center"} | _TABLE_TAGS
_LISTS = {"ul", "ol", "dl"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BARRIERS = _CONTAINERS | {"header", "p"}
LINK_WEIGHT = 0.1
NAME_WEIGHT = 0.02
#: ratio of a sentence of 15 letters with its full stop
SHORT_SENTENCE = 30


def _unwanted(names: str) -> bool:
    """Whether one of the names is made of listed words only."""
    for name in names.split():
        parts = [part for part in re.split(r"[-_]+", name) if part]
        listed = [bool(_OUTSIDE_NAMES.fullmatch(part)) for part in parts]
        if any(listed) and all(ok or _PLAIN_NAMES.fullmatch(part) for ok, part in zip(listed, parts)):
            return True
    return False


@dataclass
class _Elements:
    """The elements of a page in page order, after a root: what each is and
    what it takes from the elements around it. ``path`` numbers the tag paths;
    elements of one path share it."""

    tag: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [0])
    path: list[int] = field(default_factory=lambda: [0])
    article: list[int] = field(default_factory=lambda: [0])
    link: list[bool] = field(default_factory=lambda: [False])
    heading: list[bool] = field(default_factory=lambda: [False])
    lowered: list[bool] = field(default_factory=lambda: [False])
    named: list[bool] = field(default_factory=lambda: [False])
    paths: dict[tuple[int, str], int] = field(default_factory=dict)

    def add(self, tag: str, parent: int, name: str, named: bool) -> int:
        number = len(self.tag)
        self.tag.append(tag)
        self.parent.append(parent)
        self.path.append(self.paths.setdefault((self.path[parent], name), len(self.paths) + 1))
        self.article.append(number if tag in _MAIN_TAGS else self.article[parent])
        self.link.append(self.link[parent] or tag == "a")
        self.heading.append(self.heading[parent] or tag in _HEADINGS)
        self.lowered.append(self.lowered[parent] or named)
        self.named.append(named)
        return number


def _scan(html: str) -> tuple[_Elements, list[tuple[int, bool, str]]]:
    """The page's elements, and (element, starts a new block, text) in page
    order. Parts that never hold the page's own text are left out; a header
    counts inside an article. One pass, whatever the nesting."""
    page, found = _Elements(), []
    stack, hidden, barriers, is_open = [0], [False], [], Counter()
    outside, at, block, size = 0, 0, True, len(html)

    def close(depth: int) -> int:
        gone = 0
        while len(stack) > depth:
            is_open[page.tag[stack.pop()]] -= 1
            gone += hidden.pop()
        while barriers and barriers[-1] >= depth:
            barriers.pop()
        return gone

    while at < size:
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else size]
        if text and not outside:
            found.append((stack[-1], block, text))
            block = False
        if not token:
            break
        at = token.end()
        closing, tag = token.group(1), (token.group(2) or "").lower()
        if not tag:
            continue
        block = block or tag not in _INLINE
        if closing:
            if is_open[tag]:
                depth = len(stack) - 1
                while page.tag[stack[depth]] != tag:
                    depth -= 1
                outside -= close(depth)
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else size
        elif tag not in _VOID and not token.group(3).endswith("/"):
            if tag == "p" and barriers and page.tag[stack[barriers[-1]]] == "p":  # a paragraph ends the one before it
                outside -= close(barriers[-1])
            values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(token.group(3))}
            inside = page.article[stack[-1]] > 0
            if inside and tag == "section" or tag in _HEADINGS:  # ids in a text are places to jump to
                values.pop("id", None)
            names = " ".join(values.values())
            named = tag not in _MAIN_TAGS | {"html", "body"} and _unwanted(names if not inside else values.get("class", ""))
            hid = tag in _OUTSIDE_TAGS or (not inside and (tag == "header" or named))
            stack.append(page.add(tag, stack[-1], f"{tag} {names}".strip() if named or tag in _CONTAINERS else tag, named))
            hidden.append(hid)
            is_open[tag] += 1
            if tag in _BARRIERS:
                barriers.append(len(stack) - 1)
            outside += hid
    return page, found


def _places(page: _Elements, stretches: list[tuple[int, bool, str]]) -> tuple[list[int], set[int]]:
    """Each element's last container, and the containers and lists whose text
    is mostly links. Those lists are containers too, and parts with an unwanted name;
    tables inside an article are not."""
    n = len(page.tag)
    size, linked = [0] * n, [0] * n
    for element, _, text in stretches:
        length = len(text.strip())
        size[element] += length
        linked[element] += length * page.link[element]
    for element in range(n - 1, 0, -1):
        size[page.parent[element]] += size[element]
        linked[page.parent[element]] += linked[element]
    menus = {e for e in range(1, n) if 2 * linked[e] > size[e] and page.tag[e] in _CONTAINERS | _LISTS}
    container = [0] * n
    for e in range(1, n):
        table = page.tag[e] in _TABLE_TAGS and page.article[page.parent[e]] > 0
        own = e in menus or page.named[e] or (page.tag[e] in _CONTAINERS and not table)
        container[e] = e if own else container[page.parent[e]]
    return container, menus


def main_text(html: str | None, keep_from: float = 0.1) -> str:
    """The page's main text: blocks in page order, joined by one space."""
    page, stretches = _scan(html or "")
    container, menus = _places(page, stretches)
    length, marks, count = defaultdict(float), defaultdict(int), defaultdict(int)
    elements, articles, headings, lowered = defaultdict(set), defaultdict(set), defaultdict(lambda: True), {}
    places = []
    for element, _, text in stretches:
        last = container[element]
        place = page.path[last], last in menus
        places.append(place)
        text = text.strip()
        if text:
            key = place, page.path[element]
            link = page.link[element]
            length[key] += len(text) * (LINK_WEIGHT if link else 1)
            marks[key] += 0 if link else len(_PUNCTUATION.findall(text))
            count[key] += 1
            elements[place].add(last)
            articles[place].update([page.article[element]] if page.article[element] else [])
            headings[place] &= page.heading[element]
            lowered[place] = page.lowered[last]
    ratio, fused = defaultdict(float), defaultdict(float)
    for (place, path), size in length.items():
        n = count[place, path]
        # smoothing: short paths, as of headings, gain from the text beside them
        each = size / n * (1 + marks[place, path] / n) * (NAME_WEIGHT if lowered[place] else 1)
        ratio[place] += each
        fused[place] += each * (n / len(elements[place])) ** 0.5
    for place, found in articles.items():
        fused[place] *= 1 + 1 / len(found) if found else 1
    best = max(fused, key=fused.get, default=(0, False))

    # what lies beside the best text: all under its outermost article, or else its own container
    above = [(0, "")] * (len(page.paths) + 1)
    for key, path in page.paths.items():
        above[path] = key
    top = at = best[0]
    while at:
        top = at if above[at][1].split()[0] in _MAIN_TAGS else top
        at = above[at][0]
    beside = [top == 0] * len(above)
    for path in range(1, len(above)):
        beside[path] = path == top or beside[above[path][0]]

    def keeps(place):
        if fused[place] >= keep_from * fused[best]:
            return True
        near = beside[place[0]] and not place[1] and not lowered[place]
        return near and (headings[place] or ratio[place] >= min(keep_from * ratio[best], SHORT_SENTENCE))

    kept = {place for place in fused if keeps(place)}
    out = [(" " if block else "") + text for (_, block, text), place in zip(stretches, places) if place in kept]
    return _SPACE.sub(" ", unescape("".join(out))).strip()


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep``, the main ``text`` of every whole page and its length
    ``n_chars`` in code points. Null and empty pages, and pages without text,
    give an empty text. Repeated rows are extracted one by one."""
    def extract(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*keep, "text", "n_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema)
    return pages.select(*keep, pages[html_col].alias("_html")).mapInArrow(extract, f"{schema}, text string, n_chars long")
