"""Main text of web pages by wrapper induction.

Pages of one host come from one template. The trees of a few of its pages are aligned by simple tree
matching, which finds the largest set of nodes that keep order and nesting. Aligned nodes with the same
text everywhere are template; nodes whose text varies are slots. The wrapper keeps the lowest element
that holds all slots, and the template's texts. Every page of the host is then read there, without them.
Menus, adverts, comments and the like vary too: they are known by their tags and names, and left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.dom import Node, blocks, parse
from tabforge.llm.storage import broadcast_if_small, saved
from tabforge.llm.url_filter import host_and_path

REFERENCE_PAGES = 6
# Two pages with a common text may as well hold copies of one article.
LEAST_AGREEING = 3

# Elements that only arrange others. Those that hold running text are read whole, with their neighbours.
CONTAINERS = frozenset("html body main article section div form center table tbody tr td".split())

# Trees are aligned as far down as this; what lies deeper counts as text of the element there.
DEEPEST_ALIGNED = 60

# Elements and names that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
# Some sites put whole pages into a form, so that tag is judged by its text, as names are.
SIDE_TAGS = frozenset("""nav header footer aside script style head title noscript template iframe button select
textarea dialog menu svg""".split())
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar
navigation breadcrumb breadcrumbs sidebar complementary cookie cookies consent gdpr notice notices alert popup modal
comment comments disqus respond share sharing social related newsletter subscribe footer contentinfo header masthead
login signup search""".split())


HEADING = re.compile(r"/h[1-6](\.[^/]*)?$")

# Tags and names of elements that hold the content.
CONTENT_NAMES = frozenset("article main content".split())


def has_side_name(label: str) -> bool:
    tag, *names = label.split(".")
    return tag == "form" or not SIDE_NAMES.isdisjoint(names)


@dataclass
class Wrapper:
    """What the pages of a host share.

    path: labels from the page to the container of the content. spared: places of elements that hold
    content although their names speak of something else. template: places and texts of the blocks that
    are the same on every page.
    """
    path: list[str] = field(default_factory=list)
    spared: list[str] = field(default_factory=list)
    template: list[str] = field(default_factory=list)

    def is_side(self, node: Node, place: str) -> bool:
        return node.tag in SIDE_TAGS or (has_side_name(node.label) and f"{place}/{node.label}" not in self.spared)


@dataclass
class Slot:
    """Aligned nodes: neighbours with one label count as one repeated node."""
    label: str
    text: str
    repeated: bool = False
    varying: int = 0
    parts: list["Slot"] = field(default_factory=list)

    @property
    def volume(self) -> int:
        return self.varying + sum(part.volume for part in self.parts)

    def vary(self) -> None:
        """Count all text of this node and its parts as varying."""
        self.varying = max(self.varying, len(self.text))
        for part in self.parts:
            part.vary()


def outline(label: str, nodes: list[Node], depth: int = 0) -> Slot:
    """The element tree with repeated neighbours joined; elements with side tags are left out."""
    if depth == DEEPEST_ALIGNED:
        inner = [text for n in nodes for _, text in blocks(n, lambda node, _: node.tag in SIDE_TAGS)]
        return Slot(label, " ".join(inner), len(nodes) > 1)
    slot = Slot(label, " ".join(" ".join(i.split()) for n in nodes for i in n.items if isinstance(i, str)).strip(),
                len(nodes) > 1)
    groups: list[tuple[str, list[Node]]] = []
    for node in nodes:
        for item in node.items:
            if isinstance(item, Node) and item.tag not in SIDE_TAGS:
                if not groups or groups[-1][0] != item.label:
                    groups.append((item.label, []))
                groups[-1][1].append(item)
    slot.parts = [outline(*group, depth + 1) for group in groups]
    return slot


def matching(a: Slot, b: Slot) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: nodes matched between two trees with equal roots, and the pairs of parts."""
    if a.label != b.label:
        return 0, []
    best = [[0] * (len(b.parts) + 1) for _ in range(len(a.parts) + 1)]
    own = [[matching(x, y)[0] for y in b.parts] for x in a.parts]
    for i in range(len(a.parts)):
        for j in range(len(b.parts)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + own[i][j])
    pairs, i, j = [], len(a.parts), len(b.parts)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[-1][-1], pairs[::-1]


def align(wrapper: Slot, page: Slot) -> None:
    """Merge a page into the wrapper: differing texts become slots, parts that only one has are slots."""
    if page.text != wrapper.text:
        wrapper.varying += len(page.text) + len(wrapper.text)
    wrapper.repeated |= page.repeated
    _, pairs = matching(wrapper, page)
    for i, j in pairs:
        align(wrapper.parts[i], page.parts[j])
    common, met = {i for i, _ in pairs}, {j for _, j in pairs}
    for alone in [part for i, part in enumerate(wrapper.parts) if i not in common]:
        alone.vary()
    for alone in [part for j, part in enumerate(page.parts) if j not in met]:
        alone.vary()
        wrapper.parts.append(alone)


def has_content_name(slot: Slot) -> bool:
    """Whether the names of this node, or of one in it, speak of varying content."""
    if has_side_name(slot.label) or not slot.volume:
        return False
    return not CONTENT_NAMES.isdisjoint(slot.label.split(".")) or any(map(has_content_name, slot.parts))


def drop_sides(slot: Slot, total: int, place: str = "", elsewhere: bool = False) -> list[str]:
    """Take elements with side names out of the tree; returns the places of those that stay.

    One stays if it holds most of the ``total`` varying text, as a page layout named for its sidebar
    does. Long comments beside a short article hold most text too: they go if other elements are named
    as content.
    """
    kept, spared = [], []
    for part in slot.parts:
        inner = f"{place}/{part.label}"
        named = elsewhere or any(has_content_name(other) for other in slot.parts if other is not part)
        if has_side_name(part.label):
            if named or 2 * part.volume <= total:
                continue
            spared.append(inner)
        kept.append(part)
        spared += drop_sides(part, total, inner, named)
    slot.parts = kept
    return spared


def template_blocks(pages: list[list[tuple[str, str]]]) -> list[str]:
    """Blocks that stand on all pages that have the element around them. Headings stay: articles of one kind often
    share theirs."""
    different = {tuple(page): page for page in pages}.values()
    standing = Counter(key for page in different for key in {f"{place}\n{text}" for place, text in page})
    around: Counter[str] = Counter()
    for page in different:
        places = {place for place, _ in page}
        around.update({place[:i] for place in places for i, c in enumerate(place) if c == "/"})
    return sorted(key for key, n in standing.items()
                  if n >= LEAST_AGREEING and not HEADING.search(key.partition("\n")[0]) and n == around[key.partition("\n")[0].rpartition("/")[0]])


def induce(pages: list[str]) -> Wrapper:
    """The wrapper of a host's pages. If nothing varies, all their text counts as content."""
    parsed = [parse(page) for page in pages]
    trees = [outline("#page", [page]) for page in parsed]
    root = trees[0]
    for tree in trees[1:]:
        align(root, tree)
    varies = root.volume > 0
    if not varies:
        root.vary()
    wrapper = Wrapper(spared=drop_sides(root, root.volume))
    total, here = root.volume, root
    while varies and total:
        inner = max(here.parts, key=lambda part: part.volume, default=None)
        if inner is None or inner.volume < total or inner.repeated or inner.label.split(".")[0] not in CONTAINERS:
            break
        wrapper.path.append(inner.label)
        here = inner
    wrapper.template = template_blocks([blocks(page, wrapper.is_side) for page in parsed])
    return wrapper


def main_text(source: str, wrapper: Wrapper) -> str:
    """Blocks of the wrapper's container, one a line, without the template; if the page has no such
    container, of the whole page."""
    page = parse(source)
    found, place = [page], "".join(f"/{label}" for label in wrapper.path)
    for label in wrapper.path:
        found = [item for node in found for item in node.items if isinstance(item, Node) and item.label == label]
    if not found:
        found, place = [page], ""
    read = [block for node in found for block in blocks(node, wrapper.is_side, place)]
    if wrapper.template:
        template = set(wrapper.template)
        read = [(place, text) for place, text in read if f"{place}\n{text}" not in template]
    return "\n".join(text for _, text in read)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 reference_pages: int = REFERENCE_PAGES) -> DataFrame:
    """(id, url, text, n_chars): the main text of every page.

    A host's wrapper is learned from ``reference_pages`` of its different pages, picked by a hash;
    pages without a host share one. A page that does not fit its wrapper, and hosts whose pages all
    agree, give the whole page without its side elements. A text is template if it stands
    on all reference pages that have the element around it, and on LEAST_AGREEING of them at least. NULL or empty html gives ''. Repeated rows
    stay.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    pages = pages.withColumn("host", host_and_path(F.col("url"))[0])
    sums = pages.where("html <> ''").select("host", F.xxhash64("html").alias("sum")).distinct()
    turn = Window.partitionBy("host").orderBy("sum")
    chosen = saved(sums.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= reference_pages)
                   .select("host", "sum"), "reference-pages")
    references = (pages.withColumn("sum", F.xxhash64("html")).join(broadcast_if_small(chosen), ["host", "sum"], "left_semi")
                  .select("host", "sum", "html").dropDuplicates(["host", "sum"]))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("sum")
        wrapper = induce(ordered["html"].tolist())
        return pd.DataFrame({"host": ordered["host"].iloc[:1], "path": [wrapper.path], "spared": [wrapper.spared],
                             "template": [wrapper.template]})

    wrappers = saved(references.groupBy("host").applyInPandas(
        learn, "host string, path array<string>, spared array<string>, template array<string>"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", Wrapper(*(part.as_py() or [] for part in parts)))
                     for source, *parts in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [id_column, "url", "text", "n_chars"])

    kind = pages.schema["id"].dataType.simpleString()
    return (pages.join(broadcast_if_small(wrappers), "host", "left").select("id", "url", "html", "path", "spared", "template")
            .mapInArrow(read, f"{id_column} {kind}, url string, text string, n_chars long"))
