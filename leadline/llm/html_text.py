"""Main text of web pages, with containers agreed on by all pages of a host.

First each page votes: an article with half of the running text, or else the deepest container
with most of it, gives its path of tags, ids and classes, with numbers taken out of
the names so that pages of one template agree.  Spark counts the votes per host.  Then every
page is read again through the winning path of its host, which finds a short article beside a
long side column; a page that lacks the path uses its own best container.  An ``<article>`` is
the whole result.  With any other container come the title before it, what stands between the two,
and headings and running text directly in the containers around it.  Columns beside it, with a name
of their own, are left out.

Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts are
left out, by tag or by whole names in ``class``, ``id`` and ``role``.  A container with such a
name stays when it holds the article, as layout wrappers and forms around a whole page do.  Character references
are decoded and white space inside a block becomes one space.  Blocks are joined by line
feeds.  Null, empty and unparsable pages give an empty text; tags that are never closed
end with what holds them.  Pages without a host vote together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .words import prepare


TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>?|<[a-zA-Z][^>]*\Z""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math", "select", "option"}
HOLDERS = {"html", "body", "div", "section", "article", "main", "td", "table", "tbody", "tr", "ul", "ol", "li", "dl",
           "blockquote", "figure", "center", "nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
BLOCKS = HOLDERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "dt", "dd", "th", "address", "figcaption",
                    "caption", "fieldset", "details", "summary"}
LEFT_OUT = {"nav", "footer", "aside", "menu", "dialog", "head"}
# Holders that are part of the running text around them, and those that only lay out columns.
INNER = {"ul", "ol", "li", "dl", "blockquote", "figure", "center", "table", "tbody", "tr", "td"}
LAYOUT = {"table", "tbody", "tr"}
# Holders that the next one of their kind ends, within the list, row or table that they belong to.
ENDED_BY_NEXT = {"li": ("ul", "ol"), "td": ("tr", "table"), "tr": ("tbody", "table")}
# What stands beside an article, however long it is and even if it has articles of its own.
BESIDE = (r"ads?|advert[a-z]*|sponsor[a-z]*|cookies?|consent|comments?|disqus|respond|replies|reply|related|recommend[a-z]*")
MARKS = (rf"{BESIDE}|nav(?:bar|igation)?|menu|side-?bar|aside|footer|masthead|(?:site|page)-?header|banner|promo[a-z]*|notices?|"
         r"alerts?|pop-?up|modal|overlay|share|sharing|social|newsletter|subscribe|subscription|breadcrumbs?|pagination|pager|"
         r"widgets?|login|sign-?up|search|toolbar|skip-?link|copyright|complementary|contentinfo")
PLAIN = (r"site|page|main|top|bottom|left|right|primary|secondary|global|mobile|sticky|inner|outer|lists?|items?|links?|buttons?|"
         r"icons?|bar|box|area|block|section|wrap(?:per)?|container|group|panel|posts?|article|story|stories|form|media|slot|unit|wp|js")
# A whole name in class, id or role that marks what is not the article: such words and plain ones, nothing else.
MARKED = re.compile(rf"(?:(?:{PLAIN})[\W\d_]+)*(?:{MARKS})(?:[\W\d_]+(?:{PLAIN}|{MARKS}))*[\W\d_]*")
ASIDE = re.compile(rf"(?<![a-z])(?:{BESIDE})(?![a-z])")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
MOSTLY = 0.6
SALTS = 64


class Page:
    """Containers and text blocks of one page, in order."""

    def __init__(self, source: str):
        # Each container: parent, tag, names, left out, inside an article; each block: container, text, characters in links,
        # heading level or 0.  Paths are put together from the names only where one is asked for.
        self.nodes: list[tuple[int, str, str, bool, bool]] = [(-1, "", "", False, False)]
        self.blocks: list[tuple[int, str, int, int]] = []
        self.marked: dict[int, bool] = {}  # containers with a marked name; true for what stands beside an article
        stack, run, linked, in_link, heading, at = [(0, "")], [], 0, False, 0, 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join("".join(run).split())
            if text and not self.nodes[stack[-1][0]][3]:
                self.blocks.append((stack[-1][0], text, linked, heading))
            run.clear()
            linked = 0

        while at < len(source):
            token = TOKEN.search(source, at)
            stop = token.start() if token else len(source)
            if stop > at:
                piece = html.unescape(source[at:stop])
                run.append(piece)
                linked += len(piece) if in_link else 0
            if not token:
                break
            at, ends, tag = token.end(), token[1], (token[2] or "").lower()
            if tag in ("svg", "math") and (token[3] or "").endswith("/"):
                continue
            if tag in RAW and not ends:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = close.end() if close else len(source)
            elif tag == "a":
                in_link = not ends
            elif tag == "br":
                run.append(" ")
            elif tag in BLOCKS:
                close_block()
                in_link, heading = False, HEADINGS.index(tag) + 1 if tag in HEADINGS and not ends else 0
                if tag in HOLDERS and ends:
                    depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][1] == tag), 0)
                    del stack[depth or len(stack):]
                elif tag in HOLDERS:
                    if tag in ENDED_BY_NEXT:
                        last = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][1] in (tag, *ENDED_BY_NEXT[tag])), 0)
                        if stack[last][1] == tag:
                            del stack[last:]
                    elif tag == "body" and stack[-1][1] == "head":
                        stack.pop()
                    stack.append((self._open(stack[-1][0], tag, token[3] or ""), tag))
        close_block()
        if self.marked:
            self._leave_out_marked()
        self.weight = self._weights()

    def _open(self, parent: int, tag: str, attributes: str) -> int:
        *_, out, inside = self.nodes[parent]
        named: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(attributes):
            named.setdefault(name.lower(), "".join(values).lower())
        out = out or tag in LEFT_OUT or tag == "header" and not inside or "hidden" in named
        if tag == "form":
            self.marked[len(self.nodes)] = False
        elif not out and tag not in ("html", "body", "article", "main"):
            words = " ".join(named.get(k, "") for k in ("class", "id", "role")).split()
            names = [n for n in words if MARKED.fullmatch(n)]
            if names:
                self.marked[len(self.nodes)] = any(map(ASIDE.search, names))
        ids, kinds = (sorted(re.sub(r"[\d/]+", "", named.get(k, "")).split()) for k in ("id", "class"))
        names = "".join(["#" + n for n in ids] + ["." + n for n in kinds])
        self.nodes.append((parent, tag, names, out, inside or tag in ("article", "main")))
        return len(self.nodes) - 1

    def path(self, node: int) -> str:
        """Tags and names from the top of the page down to a container."""
        steps = []
        while node > 0:
            parent, tag, names, *_ = self.nodes[node]
            steps.append(f"/{tag}{names}")
            node = parent
        return "".join(reversed(steps))

    def at(self, path: str) -> set[int]:
        """Containers with a path."""
        steps = path.split("/")[1:]
        depth, found = [0] * len(self.nodes), set()  # steps that lead to a container, or -1 beside the path
        for node in range(1, len(self.nodes)):
            parent, tag, names, *_ = self.nodes[node]
            above = depth[parent]
            on_path = 0 <= above < len(steps) and steps[above] == tag + names
            depth[node] = above + 1 if on_path else -1
            if depth[node] == len(steps):
                found.add(node)
        return found

    def _weights(self, beside: list[bool] | None = None) -> list[int]:
        """Running text below each container, without blocks in containers that are ``beside`` the article."""
        weight = [0] * len(self.nodes)
        for node, text, linked, _ in self.blocks:
            if not (beside and beside[node]):
                weight[node] += max(len(text) - 2 * linked, 0)
        for node in range(len(self.nodes) - 1, 0, -1):
            weight[self.nodes[node][0]] += weight[node]
        return weight

    def _leave_out_marked(self) -> None:
        """Drop the blocks of marked containers, except of those that hold the article."""
        holds_main, holds_article, beside = ([False] * len(self.nodes) for _ in range(3))
        for node in range(len(self.nodes) - 1, 0, -1):
            parent, tag, _, out, _ = self.nodes[node]
            holds_main[parent] |= holds_main[node] or tag == "main" and not out
            aside = self.marked.get(node, False)
            holds_article[parent] |= not aside and (holds_article[node] or tag == "article" and not out)
        for node in range(1, len(self.nodes)):
            beside[node] = beside[self.nodes[node][0]] or self.marked.get(node, False) and not holds_main[node]
        weight, dropped = self._weights(beside), beside
        for node in range(1, len(self.nodes)):
            stays = holds_main[node] or holds_article[node] or 2 * weight[node] > weight[0]
            dropped[node] = dropped[node] or dropped[self.nodes[node][0]] or node in self.marked and not stays
        self.blocks = [b for b in self.blocks if not dropped[b[0]]]

    def best(self) -> int:
        """An article with half of the running text, or the deepest container with most of it."""
        weight = self.weight
        for node in range(len(self.nodes) - 1, 0, -1):
            if self.nodes[node][1] == "article" and 2 * weight[node] > weight[0]:
                return node
        return max((n for n in range(len(self.nodes)) if weight[n] >= MOSTLY * weight[0]), default=0) if weight[0] else 0

    def text(self, path: str | None) -> str:
        """The article at ``path``, or else in the best container."""
        chosen = {n for n in self.at(path) if self.weight[n]} if path else set()
        if not chosen:
            best = self.best()
            chosen = {n for n, node in enumerate(self.nodes) if node[:3] == self.nodes[best][:3]}
        inside = [False] * len(self.nodes)
        for n, node in enumerate(self.nodes):
            inside[n] = n in chosen or node[0] >= 0 and inside[node[0]]
        kept = [inside[b[0]] for b in self.blocks]
        if any(kept) and any(self.nodes[n][1] != "article" for n in chosen):
            around, first = self._around(chosen), kept.index(True)
            titles = [k for k, b in enumerate(self.blocks) if b[3] == 1]
            # A title outside the container begins the article, and so does what follows it.
            begin = first if any(kept[k] for k in titles) else max((k for k in titles if k < first), default=first)
            for k, (node, text, linked, heading) in enumerate(self.blocks):
                kept[k] = kept[k] or (heading or 2 * linked < len(text)) and (around[node] or begin <= k < first)
        return "\n".join(b[1] for b, keep in zip(self.blocks, kept, strict=True) if keep)

    def _around(self, chosen: set[int]) -> list[bool]:
        """For each container, whether its text runs directly around the ``chosen`` ones, not in a column beside them."""
        above = set()
        for node in chosen:
            while (node := self.nodes[node][0]) >= 0 and node not in above:
                above.add(node)
        runs = [False] * len(self.nodes)
        for n, (parent, tag, *_) in enumerate(self.nodes):
            runs[n] = tag not in LAYOUT if n in above else parent >= 0 and runs[parent] and tag in INNER
        return runs


def _vote(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        parsed = (Page(p) for p in (x.as_py() or "" for x in batch))
        yield pa.array([p.path(p.best()) if p.blocks else None for p in parsed], pa.string())


def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, paths in batches:
        yield pa.array([Page(p.as_py() or "").text(path.as_py()) for p, path in zip(pages, paths, strict=True)], pa.string())


def main_text(pages: DataFrame, url: str, source: str, out: str = "main_text") -> DataFrame:
    """Add the main text of each page as column ``out``, which replaces a column of that name."""
    prepare(pages.sparkSession)
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))
    votes = (pages.select(host.alias("_host"), F.arrow_udf(_vote, StringType())(source).alias("path"))
             .filter("path is not null").groupBy("_host", "path").count())
    winners = votes.groupBy("_host").agg(F.max(F.struct("count", "path")).alias("_best"))
    # A host with many pages is dealt out over SALTS tasks, each with its own copy of the host's path.
    winners = winners.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    salted = pages.withColumns({"_host": host, "_salt": F.pmod(F.xxhash64(url, source), F.lit(SALTS))})
    joined = salted.join(winners, ["_host", "_salt"], "left")
    found = joined.withColumn("_text", F.arrow_udf(_extract, StringType())(F.col(source), F.col("_best.path")))
    return found.select(*(found[c] for c in pages.columns if c != out), F.col("_text").alias(out))
