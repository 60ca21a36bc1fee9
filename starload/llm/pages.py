"""Main text of web pages by wrapper induction.

Pages of a host share a few layouts, each with a template. The trees of containers of some
pages of each layout are aligned by simple tree matching and merged; text that repeats in aligned places belongs to
the template. The content slot is the article or main element with the varying text, or
else the smallest container that holds all of it. Every page is then aligned with its
layout's wrapper and gives the text of that slot. Regions that say what they are (menus,
footers, adverts, forms, comments) are never content. Inside an article only a clear name
counts: a headline's ``post-header`` or a section about ``social-policy`` is text.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.words import add_columns
from starload.session import store

#: Pages of a layout that its wrapper is induced from, about. Layouts with fewer share one wrapper.
SAMPLE = 12
#: Containers nested deeper belong to the one at this depth, and levels that tell layouts apart.
DEPTH, LAYOUT_DEPTH = 150, 3
#: An article or main element is the slot if the containers down to it each hold this share of the varying text.
SLOT_SHARE = 0.9

CONTAINERS = set("html body div section article main header footer nav aside form table tbody ul ol dl td center".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr th pre blockquote figure figcaption hr address fieldset".split())
SILENT = set("head script style noscript template iframe svg select button textarea object canvas title".split())
REGIONS = set("nav footer aside form".split())
#: Elements that these contents end if their own end is missing.
OPEN_ENDED = set("svg select button object canvas".split())
ENDING = set("p h1 h2 h3 h4 h5 h6 article section main header footer nav ul ol dl table blockquote pre".split())
#: Words in a class, id or role that mark a region without content.
MARKS = set("""ad ads advert advertisement adverts banner promo sponsor sponsored menu nav navbar navigation breadcrumb
breadcrumbs sidebar header footer notice notices cookie cookies consent comment comments discussion popup modal share
social related newsletter subscribe login search widget""".split())

#: Marks that also name parts of an article's text: alone as a class they still mark a region, but for the first three.
UNCLEAR = set("header search discussion social comment login widget banner menu notice notices share related promo".split())
TEXT_NAMES = set("header search discussion".split())
#: First parts of names that mark a region even in an article, and those that make a ``header`` a headline.
CLEAR_STARTS = set("ads advert advertisement breadcrumbs comments cookie navbar newsletter sidebar sponsored".split())
HEADLINES = set("post entry article story headline title".split())


def marked(attrs: list, inside: bool) -> bool:
    """Whether class, id or role name a region without content; ``inside`` an article only clear names do."""
    for kind, value in attrs:
        for name in (value or "").lower().split() if kind in ("class", "id", "role") else ():
            parts = re.split(r"[^a-z]+", name)
            found = MARKS.intersection(parts)
            if not inside:
                if found - {"header"} or found and HEADLINES.isdisjoint(parts):
                    return True
            elif kind == "id":  # ids are also anchors of an article's sections
                if name in MARKS - UNCLEAR:
                    return True
            elif name in MARKS - TEXT_NAMES or parts[-1] in MARKS - UNCLEAR or parts[0] in CLEAR_STARTS or name.startswith("ad-"):
                return True
    return False


class Box:
    """A container: its own text blocks and inner containers in page order."""

    __slots__ = ("label", "tag", "parts", "boxes", "dropped")

    def __init__(self, tag: str, marks: str, dropped: bool):
        self.tag, self.label, self.dropped = tag, f"{tag}.{marks}" if marks else tag, dropped
        self.parts: list[str | Box] = []
        self.boxes: list[Box] = []


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Box("html", "", False)
        self.stack, self.text, self.silent = [self.root], [], []
        self.inner: Counter = Counter()  # containers open inside a silent element
        self.deep: list[str] = []  # containers open below the greatest depth

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text.clear()
        if words:
            self.stack[-1].parts.append(words)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent and self.silent[-1] in OPEN_ENDED and tag in ENDING:
            self.silent.clear()
        if tag in SILENT:
            if not self.silent:
                self.inner.clear()
            self.silent.append(tag)
        elif tag == "body" and not any(b.tag == "body" for b in self.stack):
            self.silent.clear()  # a head that was left open
        if self.silent:
            self.inner[tag] += 1
            return
        if tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag in CONTAINERS and tag != "html":
                marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
                inside = any(b.tag in ("article", "main") for b in self.stack)
                dropped = tag in REGIONS or (tag == "header" and not inside) or (
                    tag not in ("article", "main", "body") and marked(attrs, inside))
                if len(self.stack) > DEPTH and not (dropped and not self.deep):
                    self.deep.append(tag)
                    return
                box = Box(tag, re.sub(r"\d+", "", marks), dropped)
                self.stack[-1].parts.append(box)
                self.stack[-1].boxes.append(box)
                self.stack.append(box)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
                return
            self.inner[tag] -= 1
            if self.inner[tag] >= 0 or tag not in CONTAINERS or self.silent[-1] not in OPEN_ENDED:
                return
            self.silent.clear()  # the container around it ends
        if tag in BLOCKS:
            self.end_block()
            if tag in self.deep:
                while self.deep.pop() != tag:
                    pass
            elif tag in CONTAINERS and any(b.tag == tag for b in self.stack[1:]):
                while self.stack.pop().tag != tag:
                    pass
                self.deep.clear()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


def read_page(html: str | None) -> Box:
    """The container tree of a page; broken or missing markup gives what can be read."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.root


def number_shapes(root: Box, known: dict[tuple, int]) -> dict[int, int]:
    """A number for each container (by its ``id``), which those with equal labels throughout share."""
    found = {}

    def visit(box: Box) -> int:
        key = box.label, tuple(map(visit, box.boxes))
        found[id(box)] = known.setdefault(key, len(known))
        return found[id(box)]

    visit(root)
    return found


def compare_shapes(left: set[int], right: set[int], known: dict[tuple, int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """``scores, column of each shape``: the nodes, ``most`` at most, that any two shapes match in.

    A shape is compared with all of its label at once: their inner containers stand one
    after the other, and each shape's sums start above those of the shape before it.
    """
    shapes = list(known)
    column = np.zeros(len(shapes), np.int64)
    groups: dict[str, list[int]] = {}
    for k, shape in enumerate(sorted(right), 1):
        column[shape] = k
        groups.setdefault(shapes[shape][0], []).append(shape)
    rows = {}
    for label, members in groups.items():
        length = np.array([len(shapes[m][1]) + 1 for m in members])
        inner = np.concatenate([np.append(0, column[list(shapes[m][1])]) if shapes[m][1] else [0] for m in members])
        rows[label] = column[members], inner[1:], np.cumsum(length) - 1, np.repeat(np.arange(len(members)) * (most + 1), length)
    scores = np.zeros((len(shapes), len(right) + 1), np.int32)
    for shape in sorted(left):  # inner containers have smaller numbers
        label, boxes = shapes[shape]
        if label in rows:
            members, inner, ends, base = rows[label]
            best = base.copy()
            for box in boxes:
                best[1:] = np.maximum(best[1:], best[:-1] + scores[box][inner])
                best = np.maximum.accumulate(best)
            scores[shape, members] = (best - base)[ends] + 1
    return scores, column


def pair_boxes(left: list[Box], right: list[Box], scores: Iterable[np.ndarray]) -> list[tuple[Box, Box]]:
    """The order-preserving pairs with the greatest sum of ``scores``, one row for each box on the left."""
    best = np.zeros(len(right) + 1, np.int64)
    above, before = [], []  # whether a sum is also reached without the last box on the left, or on the right
    for row in scores:
        last, best = best, best.copy()
        best[1:] = np.maximum(last[1:], last[:-1] + row)
        best = np.maximum.accumulate(best)
        above.append(np.packbits(best[1:] == last[1:]).tobytes())
        before.append(np.packbits(best[1:] == best[:-1]).tobytes())
    pairs, i, j = [], len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        bit = 128 >> (j & 7)
        if above[i][j >> 3] & bit:
            i -= 1
        elif before[i][j >> 3] & bit:
            j -= 1
        else:
            pairs.append((left[i], right[j]))
            i, j = i - 1, j - 1
    return pairs


def align(a: Box, b: Box) -> list[tuple[Box, Box]]:
    """Pairs of nodes of the largest order-preserving match of two trees (simple tree matching)."""
    known: dict[tuple, int] = {}
    x_shapes, y_shapes = number_shapes(a, known), number_shapes(b, known)
    compared = None
    found, queue = [], [(a, b)]
    while queue:
        x, y = queue.pop()
        found.append((x, y))
        same = 0  # equal first boxes are always partners
        for p, q in zip(x.boxes, y.boxes):
            if x_shapes[id(p)] != y_shapes[id(q)]:
                break
            queue.append((p, q))
            same += 1
        left, right = x.boxes[same:], y.boxes[same:]
        if left and right:
            if compared is None:
                compared = compare_shapes(set(x_shapes.values()), set(y_shapes.values()), known, len(x_shapes))
            scores, column = compared
            columns = column[[y_shapes[id(q)] for q in right]]
            queue += pair_boxes(left, right, (scores[x_shapes[id(p)]][columns] for p in left))
    return found


def induce(pages: list[Box]) -> dict:
    """A host's wrapper: its tree with each node's template texts, and the content slot."""
    template, texts = Box("html", "", False), {}
    for page in pages:
        partner = {id(y): x for x, y in align(template, page)}

        def merge(box: Box, into: Box) -> None:
            texts.setdefault(id(into), Counter()).update({p for p in box.parts if isinstance(p, str)})
            after = 0
            for inner in box.boxes:
                if (mate := partner.get(id(inner))) is None:  # seen for the first time: add it behind its neighbour
                    mate = Box(inner.tag, inner.label.partition(".")[2], inner.dropped)
                    into.boxes.insert(after, mate)
                after = into.boxes.index(mate, after) + 1
                merge(inner, mate)

        merge(page, template)
    often = max(2, len(pages) // 2 + 1)

    def varying(box: Box) -> int:
        if box.dropped:
            return 0
        return sum(len(t) * n for t, n in texts[id(box)].items() if n < often) + sum(map(varying, box.boxes))

    def innermost(share: float) -> Box:
        box = template
        while box.tag not in ("article", "main"):
            least = share * varying(box)
            inner = [b for b in box.boxes if least and varying(b) >= least and b.tag in ("body", "div", "section", "article", "main", "center")]
            if not inner:
                break
            box = inner[0]
        return box

    slot = innermost(SLOT_SHARE)
    if slot.tag not in ("article", "main"):
        slot = innermost(1)

    def record(box: Box) -> dict:
        repeated = [t for t, n in texts[id(box)].items() if n >= often]
        return {"l": box.label, "d": box.dropped, "s": box is slot, "t": repeated, "b": [record(b) for b in box.boxes]}

    return record(template)


@functools.lru_cache(256)
def _wrapper(definition: str) -> tuple[Box, Box, dict[int, set[str]]]:
    slot, texts = [], {}

    def build(node: dict) -> Box:
        tag, _, marks = node["l"].partition(".")
        box = Box(tag, marks, node["d"])
        box.boxes = [build(b) for b in node["b"]]
        texts[id(box)] = set(node["t"])
        if node["s"]:
            slot.append(box)
        return box

    root = build(json.loads(definition))
    return root, slot[0], texts


def main_text(html: str | None, definition: str | None) -> str:
    """Text blocks of a page's content slot, one a line; without a wrapper, of the page."""
    page = read_page(html)
    start, template = page, {}
    if definition:
        root, slot, texts = _wrapper(definition)
        for x, y in align(root, page):
            template[id(y)] = texts[id(x)]
            if x is slot:
                start = y
    lines: list[str] = []

    def gather(box: Box, content: bool) -> None:
        content = content or box.tag in ("article", "main")  # what an article repeats is still its text
        for part in box.parts:
            if isinstance(part, str):
                if content or part not in template.get(id(box), ()):
                    lines.append(part)
            elif not part.dropped:
                gather(part, content)

    gather(start, False)
    return "\n".join(lines)


def layout(html: str | None) -> str:
    """The labels of a page's upper containers, repeated siblings once."""
    def outline(box: Box, levels: int) -> str:
        inner = dict.fromkeys(outline(b, levels - 1) for b in box.boxes if not b.dropped) if levels else ()
        return f"{box.label}({' '.join(inner)})"

    return outline(read_page(html), LAYOUT_DEPTH)


def _induce_host(table: pa.Table) -> pa.Table:
    pages = [read_page(html) for html in dict.fromkeys(table["html"].to_pylist())]
    return pa.table({"_host": table["_host"][:1], "_wrapper": pa.array([json.dumps(induce(pages))], pa.string())})


def extract_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages with ``url, html``.

    Pages without markup or content give an empty text, pages without a URL are a host of
    their own. Columns of the same names are replaced, all others stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))

    def layouts():
        return lambda batch: [[layout(h) for h in batch.column("html").to_pylist()]]

    place = F.xxhash64("url", "html")
    laid_out = add_columns(pages, T.StructType([T.StructField("_layout", T.StringType())]), layouts)
    laid_out = laid_out.withColumn("_layout", F.concat_ws(" ", host, F.xxhash64("_layout").cast("string")))
    outlines = store(laid_out.where("html is not null").select("_layout", host.alias("_host"), place.alias("_place")), "page-layouts")
    common = store(outlines.groupBy(F.col("_layout").alias("_common")).count().where(F.col("count") >= sample).select("_common"), "layouts")

    def grouped(rows: DataFrame, own: Column) -> DataFrame:
        return rows.join(common, F.col("_layout") == F.col("_common"), "left").withColumn("_host", F.coalesce("_common", own)).drop(
            "_layout", "_common")

    outlines = grouped(outlines, F.col("_host"))
    counts = store(outlines.groupBy(F.col("_host").alias("_h")).count(), "hosts")
    part = F.pmod("_place", F.lit(1 << 30)) / float(1 << 30)
    # about twice the sample is drawn by hash before the pages of a layout meet in a task
    drawn = outlines.join(counts, F.col("_host") == F.col("_h")).where(part < F.lit(2.0 * sample) / F.col("count"))
    ranked = store(drawn.withColumn("rank", F.dense_rank().over(Window.partitionBy("_host").orderBy("_place"))).where(
        F.col("rank") <= sample).select("_host", "_place").distinct(), "sampled-pages")
    ranked = pages.select("html", place.alias("_place")).join(ranked, "_place").select("_host", "html").distinct()
    pages = grouped(laid_out, host)
    wrappers = store(ranked.groupBy("_host").applyInArrow(_induce_host, "_host string, _wrapper string"), "wrappers")
    wrapped = pages.join(wrappers.withColumnRenamed("_host", "_h"), F.col("_host") == F.col("_h"), "left").drop("_h", "_host")

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            texts = [main_text(h, w) for h, w in zip(batch.column("html").to_pylist(), batch.column("_wrapper").to_pylist())]
            return [texts, [len(t) for t in texts]]
        return step

    added = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return add_columns(wrapped, added, compute).drop("_wrapper")
