"""Layout-aware text of HTML pages.

A tree builder supplies the tags that authors leave out, and a page's visible text is laid
out as a reader sees it: blocks on lines of their own, blank lines around paragraphs and
headings, list items with markers and indents, table cells in aligned columns. An element
is laid out when it closes, so only the open elements are held and depth is no limit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlake.llm.texts import text_batches

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
#: Quotes delimit a value only directly after ``=``; anywhere else they are part of a name or value.
_VALUE = r"[ \t\n\r\f]*=[ \t\n\r\f]*(?:\"([^\"]*)\"|'([^']*)'|([^ \t\n\r\f>]*+))"
_ATTRIBUTE = re.compile(rf"([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:{_VALUE})?+")
_REST_OF_TAG = re.compile(rf"((?:[ \t\n\r\f/]++|{_ATTRIBUTE.pattern})*+)>")
_NEXT_END = re.compile(r"([^>]*)>")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
HIDDEN = frozenset("script style title head template noscript iframe noembed noframes datalist object svg math".split())
#: Elements that can stand in a head; anything else ends it.
IN_HEAD = frozenset("html head base link meta title style script template noscript noframes".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre
search section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks with a blank line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
_LISTS = frozenset(("ul", "ol", "menu", "dir"))

#: Start tags that end an open element: the elements that they end, and those that shield them.
_CELL, _ROW, _ROWS = ("td", "th"), ("tr",), ("thead", "tbody", "tfoot", "caption", "colgroup")
ENDS = {
    "li": (("li",), _LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)), "optgroup": (("option", "optgroup"), ("select",)),
    "td": (_CELL, ("table", "tr")), "th": (_CELL, ("table", "tr")), "tr": (_CELL + _ROW, ("table",)),
    "body": (("head",), ()),
    **{tag: (_CELL + _ROW + _ROWS, ("table",)) for tag in _ROWS},
}
_P_ENDS = BLOCK - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup"}
_P_SHIELDS = frozenset(("td", "th", "table", "li", "dd", "dt", "button", "caption", "object"))

#: A wider cell doesn't widen its column, so that one long text can't fill a table with blanks.
CELL_WIDTH = 60
_GAP = None  # a blank line, if text stands before and after it


class _Box:
    """Lines of a block so far, and the text of its open line."""

    def __init__(self) -> None:
        self.lines: list[str | None] = []
        self.open: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.items = 0


class _Element:
    __slots__ = ("tag", "box", "hidden", "pre", "columns")

    def __init__(self, tag: str, box: _Box, hidden: bool, pre: bool, columns: int = 1):
        self.tag, self.box, self.hidden, self.pre, self.columns = tag, box, hidden, pre, columns


def _end_line(box: _Box, pre: bool) -> None:
    if box.open:
        text = "".join(box.open)
        if pre:
            box.lines.extend(text.strip("\n").split("\n"))
        elif text := _SPACE.sub(" ", text).strip(" "):
            box.lines.append(text)
        box.open = []


def _tidy(lines: list[str | None]) -> list[str]:
    """Turn gaps between text into single blank lines."""
    out: list[str] = []
    gap = False
    for line in lines:
        if line is _GAP:
            gap = bool(out)
        else:
            if gap:
                out.append("")
            out.append(line)
            gap = False
    return out


def _table(rows: list[list[list[str]]]) -> list[str]:
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= CELL_WIDTH)])
    return ["  ".join((cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip()
            for row in rows for i in range(max(map(len, row), default=0))]


class _Page:
    def __init__(self) -> None:
        self.root = _Box()
        self.open = [_Element("", self.root, False, False)]
        self.count: Counter[str] = Counter()

    def _end_head(self) -> None:
        while self.open[-1].tag == "head":
            self._close()

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip(" \t\n\r\f"):
            self._end_head()
        here = self.open[-1]
        if text and not here.hidden:
            here.box.open.append(unescape(text) if "&" in text else text)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in _P_ENDS and self.count["p"]:
            self._end_until(("p",), _P_SHIELDS)
        if tag in ENDS:
            ended, shields = ENDS[tag]
            while any(self.count[t] for t in ended) and self._end_until(ended, shields):
                pass
        if tag in ("td", "th") and self.open[-1].tag in ("table", *_ROWS):
            self.start("tr", "")
        above = self.open[-1]
        if tag == "br":
            if not above.hidden:
                if above.pre:
                    above.box.open.append("\n")
                else:
                    _end_line(above.box, False)
            return
        hidden, columns = above.hidden or tag in HIDDEN, 1
        if attributes and not hidden:
            found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
            hidden = "hidden" in found or bool(_INVISIBLE.search(found.get("style", "")))
            if found.get("colspan", "").isdecimal():
                columns = min(max(int(found["colspan"][:5]), 1), 1000)
        block = tag in BLOCK
        if block and not hidden:
            _end_line(above.box, above.pre)
        element = _Element(tag, _Box() if block else above.box, hidden, above.pre or tag == "pre", columns)
        self.open.append(element)
        self.count[tag] += 1
        if tag in VOID:
            self._close()

    def end(self, tag: str) -> None:
        if self.count[tag]:
            self._end_until((tag,), ("table",) if tag != "table" else ())

    def _end_until(self, tags: tuple[str, ...], shields) -> bool:
        """Close elements up to the innermost of ``tags``, unless a shield stands before it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._close()
                return True
            if self.open[i].tag in shields:
                return False
        return False

    def _close(self) -> None:
        element = self.open.pop()
        self.count[element.tag] -= 1
        box, above = element.box, self.open[-1].box
        if box is above or element.hidden:
            return
        _end_line(box, element.pre)
        tag = element.tag
        if tag in ("td", "th"):
            above.rows = above.rows or [[]]
            above.rows[0] += [_tidy(box.lines)] + [[] for _ in range(element.columns - 1)]
            return
        if tag in ("tr", "thead", "tbody", "tfoot"):
            above.rows += box.rows
            above.lines += box.lines  # text that stands outside any cell
            return
        if tag == "table":
            box.lines += _table(box.rows)
        elif tag == "li":
            above.items += 1
            mark = f"{above.items}. " if self.open[-1].tag == "ol" else "- "
            lines = _tidy(box.lines)
            box.lines = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(lines)]
        elif tag == "dd":
            box.lines = ["  " + line if line else line for line in _tidy(box.lines)]
        gap = tag in SPACED and not (tag in _LISTS and self.count["li"])
        if gap:
            above.lines.append(_GAP)
        if above.lines:
            above.lines += box.lines
        else:
            above.lines = box.lines
        if gap:
            above.lines.append(_GAP)

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        _end_line(self.root, False)
        return "\n".join(_tidy(self.root.lines + _table(self.root.rows)))


def page_text(html: str) -> str:
    """The visible text of one page."""
    page, at = _Page(), 0
    while token := _TOKEN.search(html, at):
        page.text(html[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        rest = _REST_OF_TAG.match(html, at) or _NEXT_END.match(html, at)
        if not rest:  # the page ends inside a tag
            return page.finish()
        at = rest.end()
        if token[1]:
            page.end(tag)
            continue
        page.start(tag, rest[1].strip())
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.I).search(html, at)
            page.text(html[at:end.start()])
            at = end.start()
    page.text(html[at:])
    return page.finish()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if h is None else page_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text), one row per page; null pages have null text, and malformed ones what can be read."""
    text_batches(pages.sparkSession)
    rows = pages.select("page_id", "html")
    return rows.mapInArrow(_extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")
