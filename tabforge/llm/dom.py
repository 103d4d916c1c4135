"""A small, forgiving HTML tree and its text blocks."""

from __future__ import annotations

import html
import re

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|[!?][^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title iframe noscript xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br""".split())
# Names on these elements describe the page, not a part of it.
_WHOLE = frozenset(("html", "body"))
# An opening tag ends these open elements first.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead"}}
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_LONGEST_PLACE = 2000


class Node:
    """An element: tag, names from class, id and role, and items (texts and elements in order)."""
    __slots__ = ("tag", "names", "items")

    def __init__(self, tag: str, names: tuple[str, ...] = ()):
        self.tag, self.names, self.items = tag, names, []

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


def parse(source: str) -> Node:
    """The tree of a page. Missing end tags are supplied, stray ones ignored. Ids of headings are no names: they
    repeat the heading's text."""
    root = Node("#page")
    stack, at = [root], 0

    def close(tags: set[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    while found := _TAG.search(source, at):
        if found.start() > at:
            stack[-1].items.append(source[at:found.start()])
        at = found.end()
        end, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            close({tag})
            continue
        if tag not in INLINE:
            close({"p"}, frozenset({"article", "section", "div", "td", "li", "body", "blockquote", "aside"}))
        if tag in _ENDS:
            close(_ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        names = tuple(sorted({word for attribute, value in _ATTRIBUTE.findall(rest)
                              if tag not in _HEADINGS or attribute.lower() != "id"
                              for word in re.findall(r"[a-z]+", value.lower())})) if "=" in rest and tag not in _WHOLE else ()
        node = Node(tag, names)
        stack[-1].items.append(node)
        if tag in _RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = stop.end() if stop else len(source)
        elif tag not in _VOID and not rest.endswith("/"):
            stack.append(node)
    if at < len(source):
        stack[-1].items.append(source[at:])
    return root


def blocks(node: Node, skip, place: str = "") -> list[tuple[str, str]]:
    """(place, text) of the blocks under ``node`` in page order: character references decoded, white space
    made single, trimmed. A place is the labels of the block elements from the page down, each after a
    slash, as far as _LONGEST_PLACE characters; ``place`` is that of ``node``. Elements for which ``skip(element, place around it)`` holds are
    left out."""
    found, open_text = [], []

    def flush(place: str) -> None:
        text = " ".join(html.unescape("".join(open_text)).split())
        open_text.clear()
        if text:
            found.append((place, text))

    waiting: list = [(node, place)]
    while waiting:
        item, place = waiting.pop()
        if item is None:
            flush(place)
        elif isinstance(item, str):
            open_text.append(item)
        elif item is not node and skip(item, place):
            continue
        elif item.tag == "br":
            open_text.append(" ")
        else:
            if item.tag not in INLINE:
                flush(place)
                if item is not node and len(place) < _LONGEST_PLACE:
                    place = f"{place}/{item.label}"
                waiting.append((None, place))
            waiting.extend([(inner, place) for inner in reversed(item.items)])
    flush(place)
    return found
