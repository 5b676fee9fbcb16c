"""Main text of web pages by a minimum cut between content and boilerplate.

Each text block is a node. A linear classifier turns its place in the page, its links and its form
into the costs of calling it content or boilerplate, which become the capacities to the two
terminals. Blocks next to each other, and blocks of one parent element, are joined by edges whose
capacity is the cost of labelling them differently. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.html_blocks import Block, Element, page_blocks
from tallyline.llm.tables import read_table

#: Names of elements, classes, ids and roles that hold no main text.
BOILERPLATE = frozenset(
    "nav navigation navbar menu menubar breadcrumb breadcrumbs footer aside sidebar complementary contentinfo form select "
    "button dialog modal popup banner ad ads advert adverts advertisement sponsored promo cookie cookies consent notice notices "
    "alert comment comments disqus replies share sharing social related recommended subscribe newsletter signup login search "
    "pagination pager toolbar widget".split()
)
#: Names that may also tell what an article is about. They cannot leave a page without any text.
AMBIGUOUS = frozenset("social related search share sharing notice notices alert form menu widget recommended banner".split())
#: Names of headers, which hold no main text outside of an article.
HEADERS = frozenset("header masthead".split())
#: Inline elements that are left out of the text around them.
HIDDEN = BOILERPLATE - AMBIGUOUS | {"label"}
CONTENT = frozenset("article main content post entry story articlebody".split())
#: Weights of the classifier, in log odds for content.
IN_BOILERPLATE, IN_CONTENT, LINKED, LONG, SENTENCE, BASE = -9.0, 5.0, -4.0, 1.5, 1.0, -1.0
NEXT_TO, SAME_PARENT = 0.4, 0.8


def _own_place(element: Element, above: float, ignored: frozenset[str]) -> float:
    """Log odds that an element's place gives its text, from those of its parent's place."""
    names = element.words - ignored | {element.name}
    if names & BOILERPLATE and element.name not in ("html", "body", "article", "main") or element.words & {"comment", "comments"}:
        return IN_BOILERPLATE
    if names & HEADERS and above <= 0 and element.name not in ("html", "body", "article", "main"):
        return IN_BOILERPLATE  # the page's header; an article's own header holds its title
    return IN_CONTENT if above >= 0 and names & CONTENT else above


def _place(element: Element, known: dict[int, float], ignored: frozenset[str]) -> float:
    """The same from all elements around it, at any depth: any boilerplate around it outweighs content."""
    inside = []
    while element.parent is not None and id(element) not in known:
        inside.append(element)
        element = element.parent
    found = known.get(id(element), 0.0)
    for element in reversed(inside):
        found = known[id(element)] = _own_place(element, found, ignored)
    return found


def content_odds(blocks: list[Block], ignored: frozenset[str] = frozenset()) -> list[float]:
    """The classifier: log odds of each block for being content, without regard to ``ignored`` class names."""
    known: dict[int, float] = {}
    return [
        BASE + _place(b.element, known, ignored) + LINKED * b.linked_chars / len(b.text) + LONG * min(1.0, len(b.text) / 100)
        + SENTENCE * (b.text[-1] in ".!?…\"'”»")
        for b in blocks
    ]


def minimum_cut(to_source: list[float], to_sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source's side of a minimum cut, found by maximum flow.

    Flow that can pass a node straight from source to sink is sent first. What is left of each
    node's capacities is an excess or a need, and the rest of the flow goes from excesses to needs
    along the edges, by shortest paths level by level.
    """
    spare = [a - b for a, b in zip(to_source, to_sink)]
    room: list[dict[int, float]] = [{} for _ in spare]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    tiny = 1e-9
    while True:
        level = {i: 0 for i, x in enumerate(spare) if x > tiny}
        queue, reached = deque(level), False
        while queue:
            i = queue.popleft()
            reached = reached or spare[i] < -tiny
            for j, capacity in room[i].items():
                if capacity > tiny and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level for i in range(len(spare))]
        left = [iter(list(r)) for r in room]
        for source in [i for i, depth in level.items() if depth == 0]:
            path = [source]
            while path and spare[source] > tiny:
                i = path[-1]
                if spare[i] < -tiny:
                    amount = min(spare[source], -spare[i], *(room[a][b] for a, b in zip(path, path[1:])))
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= amount
                        room[b][a] += amount
                    spare[source] -= amount
                    spare[i] += amount
                    path = [source]
                    left[source] = iter(list(room[source]))
                    continue
                onward = next((j for j in left[i] if room[i][j] > tiny and level.get(j) == level[i] + 1), None)
                if onward is None:
                    level[i] = -1
                    path.pop()
                else:
                    path.append(onward)


def main_text(html: str | None) -> str:
    """The page's main text: content blocks in page order, separated by an empty line."""
    blocks = page_blocks(html or "", HIDDEN)
    return _content(blocks, content_odds(blocks)) or _content(blocks, content_odds(blocks, AMBIGUOUS))


def _content(blocks: list[Block], odds: list[float]) -> str:
    """The blocks on the content side of the cheapest cut."""
    edges, last_of = [], {}
    for i, block in enumerate(blocks):
        parent = id(block.element.parent)
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if parent in last_of:
            edges.append((last_of[parent], i, SAME_PARENT))
        last_of[parent] = i
    cost = lambda x: math.log1p(math.exp(min(x, 30.0)))
    is_content = minimum_cut([cost(x) for x in odds], [cost(-x) for x in odds], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, is_content) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (code points).

    Null and empty pages, and pages without main text, give an empty text. Repeated rows are each
    extracted; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract(read_table(spark, folder, "pages"))
