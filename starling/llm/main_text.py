"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text.  A linear classifier over tags, class names,
link density, length and the text beside it gives each block a cost for either label,
content or boilerplate.  These costs are the capacities to the two terminals of a graph.
Neighbouring blocks, and blocks near each other in the document tree, are joined
by smoothness edges.  The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes
from starling.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
HINTS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template iframe object svg math canvas audio video title select textarea button".split())
# Those that run to the end of the page without an end tag, as markup in them is plain text.
RAW = frozenset("script style textarea title".split())
SILENT_TAGS = re.compile(rf"""<(?:!--.*?(?:-->|\Z)|({"|".join(sorted(RAW))})(?=[\s/>]).*?(?:</\1\s*>|\Z)|(/?)({"|".join(sorted(SILENT - RAW))})(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>)""", re.S | re.I)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPH_ENDS = frozenset("p li dt dd tr td th option".split())
# Elements, and words of class names, ids and roles, that mark boilerplate or content.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "comment comments disqus reply replies respond cookie cookies consent notice notices gdpr popup modal newsletter subscribe subscription signup login share sharing social related "
    "recommended widget toolbar pagination pager copyright complementary contentinfo search masthead".split()
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content main post entry story body text".split())
# Weights of the block classifier; positive speaks for content.
BIAS, CONTENT, BOILERPLATE, LINKS, LENGTH, HEADING, HEADER, COMPANY = -0.5, 4.0, -12.0, -3.0, 1.5, 0.5, -6.0, 0.8
BESIDE, SAME_PARENT = 0.3, 0.3
# Text in articles counts so many times in the shares of the page's text.
IN_ARTICLE = 4


class Block:
    """A run of text between block-level tags."""

    __slots__ = ("text", "score", "parent", "plain", "marks")

    def __init__(self, text: str, score: float, parent: int, plain: int, marks: tuple[int, ...]):
        self.text, self.score, self.parent, self.plain, self.marks = text, score, parent, plain, marks


def hint(tag: str, attributes: str, inside: float) -> tuple[float, bool]:
    """What an element says about the text in it, added to what its ancestors say, and whether its names mark boilerplate."""
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE, False
    names: set[str] = set()
    words: set[str] = set()
    for name, *values in HINTS.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
            return BOILERPLATE, False
        names.update(value.split())
        words.update(re.split(r"[^a-z]+", value))
    # A whole name such as "content" outweighs words in other names, such as "has-sidebar".
    marked = bool(words & BOILERPLATE_WORDS) and not names & CONTENT_WORDS and tag not in ("body", "html", "head")
    if tag == "header" and inside <= 0:
        return HEADER, marked
    return CONTENT if tag in CONTENT_TAGS or (words & CONTENT_WORDS and not marked) else 0.0, marked


def weigh_marks(found: list[Block], wrapped: dict[int, int]) -> None:
    """Lower the scores of blocks in elements whose names mark boilerplate.

    Names of layout wrappers hold the same words as names of boxes.  So a name
    counts less the more of the page's unlinked text its element holds, nothing
    from half of it, and nothing if the element wraps a single article.
    """
    held: dict[int, int] = {}
    for block in found:
        for mark in block.marks:
            held[mark] = held.get(mark, 0) + block.plain
    if not held:
        return
    total = max(1, sum(block.plain for block in found))
    cost = {mark: 0.0 if wrapped.get(mark) == 1 else BOILERPLATE * max(0.0, 1 - 2 * plain / total) for mark, plain in held.items()}
    for block in found:
        block.score += sum(cost[mark] for mark in block.marks)


def weigh_company(found: list[Block]) -> None:
    """Raise the scores of blocks in elements that hold much unlinked text, so that short lines can make up an article."""
    held: dict[int, int] = {}
    for block in found:
        held[block.parent] = held.get(block.parent, 0) + block.plain
    for block in found:
        block.score += COMPANY * min(1.0, held[block.parent] / 200)


def silent_ends(page: str) -> dict[int, int]:
    """Where each silent element that has an end tag ends, by the end of its start tag."""
    ends: dict[int, int] = {}
    starts: dict[str, list[int]] = {}
    for tag in SILENT_TAGS.finditer(page):
        if not tag[3]:
            continue
        same = starts.setdefault(tag[3].lower(), [])
        if not tag[2]:
            if not tag[4].endswith("/"):
                same.append(tag.end())
        elif same:
            ends[same.pop()] = tag.end()
    return ends


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, each with the classifier's score."""
    found: list[Block] = []
    # Element, hint so far, number, elements around it whose names mark boilerplate, and how many of those are around its article.
    open_: list[tuple[str, float, int, tuple[int, ...], int]] = [("", 0.0, 0, (), 0)]
    wrapped: dict[int, int] = {}  # articles in each marked element
    text: list[str] = []
    linked = links = number = 0
    heading = False
    ends: dict[int, int] | None = None

    def close(ended: bool) -> None:
        """End the block; ``ended`` if by an end tag."""
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            _, inside, parent, marks, around = open_[-1]
            # Any element that holds text alone is a line of the element around it, as paragraphs are.
            if len(open_) > 1 and (open_[-1][0] in PARAGRAPH_ENDS or (ended and parent == number)):
                parent = open_[-2][2]
            score = BIAS + inside + LINKS * min(1.0, linked / len(words)) + LENGTH * min(1.0, len(words) / 200) + HEADING * heading
            plain = max(0, len(words) - linked) if inside > BOILERPLATE else 0
            if inside >= CONTENT and len(marks) == around:
                plain *= IN_ARTICLE
            found.append(Block(words, score, parent, plain, marks))
        text.clear()
        linked = 0

    at, end = 0, len(page)
    while at < end:
        tag = MARKUP.search(page, at)
        piece = page[at : tag.start() if tag else end]
        if piece:
            text.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in SILENT:
            if not closing and not tag[3].endswith("/"):
                if name in RAW:
                    stop = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                    at = stop.end() if stop else end
                else:
                    ends = silent_ends(page) if ends is None else ends
                    at = ends.get(at, at)  # without an end tag, only the tag is left out
            text.append(" ")
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                text.append(" ")
            if closing or name in EMPTY or not tag[3].strip():
                continue
            own, marked = hint(name, tag[3], 0.0)
            if own != BOILERPLATE and not marked:
                continue
        close(closing)
        links = 0
        if closing:
            heading = False
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
        elif name not in EMPTY:
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            if open_[-1][0] == "p" or (open_[-1][0] == name and name in PARAGRAPH_ENDS):
                open_.pop()  # its end tag is left out
            _, inside, _, marks, around = open_[-1]
            number += 1
            own, marked = hint(name, tag[3], inside)
            if name in CONTENT_TAGS:
                if not marked:
                    for mark in marks[around:]:
                        wrapped[mark] = wrapped.get(mark, 0) + 1
                    around = len(marks)
                marked = False
            open_.append((name, inside + own if own < 0 else max(inside, own) if inside >= 0 else inside, number, (*marks, number) if marked else marks, around))
    close(False)
    weigh_marks(found, wrapped)
    weigh_company(found)
    return found


def edges(found: list[Block]) -> list[dict[int, float]]:
    """Smoothness edges: each block with the one before, and with the one before in the same element."""
    near: list[dict[int, float]] = [{} for _ in found]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        for j, weight in ((i - 1, BESIDE), (last.get(block.parent, -1), SAME_PARENT)):
            if j >= 0:
                near[i][j] = near[j][i] = near[i].get(j, 0.0) + weight
        last[block.parent] = i
    return near


def minimum_cut(scores: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Labels with the least total cost; true is content.

    A block whose own costs outweigh all its edges has that label in every
    minimum cut, so such blocks are settled first and their edges become costs of
    their neighbours.  Max-flow by shortest augmenting paths labels the rest.
    """
    # log(1 + e^s) - log(1 + e^-s) = s, so a score is the difference of the two costs.
    pull = list(scores)
    rest = [dict(x) for x in near]
    label: list[bool | None] = [None] * len(pull)
    queue = deque(range(len(pull)))
    while queue:
        i = queue.popleft()
        if label[i] is not None or abs(pull[i]) < sum(rest[i].values()):
            continue
        label[i] = pull[i] > 0
        for j, weight in rest[i].items():
            pull[j] += weight if label[i] else -weight
            del rest[j][i]
            queue.append(j)
        rest[i] = {}
    free = [i for i, x in enumerate(label) if x is None]
    source, sink = -1, -2
    flow: dict[int, dict[int, float]] = {source: {}, sink: {}} | {i: dict(rest[i]) for i in free}
    for i in free:
        a, b = (source, i) if pull[i] > 0 else (i, sink)
        flow[a][b], flow[b][a] = abs(pull[i]), 0.0
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            i = queue.popleft()
            for j, room in flow[i].items():
                if room > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if sink not in before:
            break
        path, j = [], sink
        while j != source:
            path.append((before[j], j))
            j = before[j]
        most = min(flow[i][j] for i, j in path)
        for i, j in path:
            flow[i][j] -= most
            flow[j][i] += most
    for i in free:
        label[i] = i in before
    return [bool(x) for x in label]


def extract(page: str) -> str:
    """Main text of one page: content blocks in page order, an empty line between them."""
    found = blocks(page)
    labels = minimum_cut([b.score for b in found], edges(found))
    return "\n\n".join(b.text for b, content in zip(found, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Null and empty pages, and pages without content, have an empty text.
    Repeated rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [extract(p.decode("utf-8", "replace") if p else "") for p in batch.column("html").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
