"""Main-text extraction: a minimum cut separates the article's blocks from boilerplate."""

from __future__ import annotations

import re
from collections import deque
from math import log1p

from pyspark.sql import DataFrame

from vigil.llm.page_blocks import Block, blocks
from vigil.llm.text import map_texts

NEXT_TO = 0.3        # smoothness between neighbouring blocks
SAME_PARENT = 0.3    # more of it, by the share of ancestors that both blocks have
FURNITURE = -100.0   # more than all smoothness around a block
#: How a copyright line starts.
LEGAL = re.compile(r"(©|\(c\)|copyright (©|\(c\)|\d{4}))", re.I)


def content_cost(block: Block, with_article: bool) -> float:
    """Log-odds that a block belongs to the article: a linear classifier over its traits.

    Page furniture is never content. On a page with an article, standing in it
    weighs most; on any other page, text is content unless something speaks
    against it. Then long sentences speak for a block and links against it.
    """
    if block.in_frame:
        return FURNITURE
    words = block.text.count(" ") + 1
    score = -1.6 + 0.9 * log1p(words) - 4.0 * min(1.0, block.linked / len(block.text))
    score += 0.5 * (block.text[-1] in ".!?:\"'") + 0.5 * block.heading - 4.0 * bool(LEGAL.match(block.text))
    return score + (5.0 * block.in_article if with_article else 2.0)


def edges(found: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness between each block and the next, and to the next one with the same parent."""
    made, last = [], {}
    for k, block in enumerate(found):
        if k:
            a, b = found[k - 1].parent, block.parent
            deepest = max(a.depth, b.depth)
            while a is not b:
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            made.append((k - 1, k, NEXT_TO + SAME_PARENT * a.depth / max(1, deepest)))
        if last.get(block.parent, k - 1) != k - 1:
            made.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    return made


def minimum_cut(costs: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that cuts the least capacity: True for blocks on the content side.

    A positive cost is the capacity from the content terminal, a negative one
    that to the boilerplate terminal. A block whose own capacity is at least
    that of all its open edges is settled at once and passes its edges on to
    its neighbours, which leaves the optimum as it is; a maximum flow decides
    the rest.
    """
    around: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in links:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    costs, label = list(costs), [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        k = waiting.popleft()
        if label[k] is None and abs(costs[k]) >= sum(around[k].values()):
            label[k] = costs[k] > 0
            for other, capacity in around[k].items():
                costs[other] += capacity if label[k] else -capacity
                del around[other][k]
                waiting.append(other)
            around[k] = {}
    rest = [k for k, known in enumerate(label) if known is None]
    if rest:
        reached = flow(rest, costs, around)
        for k in rest:
            label[k] = k in reached
    return label


def flow(nodes: list[int], costs: list[float], around: list[dict[int, float]]) -> set[int]:
    """Push a maximum flow; returns the nodes still reached from the content terminal.

    Each round finds every node's distance from the content terminal and then
    fills all shortest paths at once, so there are as many rounds as there are
    lengths of paths, not as many as there are paths.
    """
    left = {k: max(costs[k], 0.0) for k in nodes}
    right = {k: max(-costs[k], 0.0) for k in nodes}
    tiny = 1e-9
    while True:
        distance = {k: 0 for k in nodes if left[k] > tiny}
        waiting, reached = deque(distance), False
        while waiting:
            k = waiting.popleft()
            reached = reached or right[k] > tiny
            for other, capacity in around[k].items():
                if capacity > tiny and other not in distance:
                    distance[other] = distance[k] + 1
                    waiting.append(other)
        if not reached:
            return set(distance)
        open_edges = {k: list(around[k]) for k in distance}
        for source in [k for k, far in distance.items() if far == 0]:
            path = [source]
            while path and left[source] > tiny:
                k = path[-1]
                if right[k] > tiny:
                    steps = list(zip(path, path[1:]))
                    amount = min([left[source], right[k], *(around[a][b] for a, b in steps)])
                    left[source] -= amount
                    right[k] -= amount
                    for a, b in steps:
                        around[a][b] -= amount
                        around[b][a] += amount
                    full = next((n for n, (a, b) in enumerate(steps) if around[a][b] <= tiny), len(steps))
                    del path[full + 1:]
                    continue
                edges_left = open_edges[k]
                while edges_left and not (around[k][edges_left[-1]] > tiny
                                          and distance.get(edges_left[-1]) == distance[k] + 1):
                    edges_left.pop()
                if edges_left:
                    path.append(edges_left[-1])
                else:
                    path.pop()
                    if path:
                        open_edges[path[-1]].pop()


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    found = blocks(html)
    with_article = any(b.in_article for b in found)
    kept = minimum_cut([content_cost(b, with_article) for b in found], edges(found))
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def extract(pages: DataFrame, html: str = "html", keep_html: bool = True) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to every page; a null page has empty text.

    Columns of ``pages`` with the names of the new ones are replaced, all
    others and all rows stay.
    """

    def compute(texts: list[bytes]) -> dict:
        found = [main_text(t.decode("utf-8", "replace")) for t in texts]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return map_texts(pages, html, compute, "text string, n_chars long", keep_html)
