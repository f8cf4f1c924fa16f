"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with the path of block elements that leads to it.  Per path, text length and
punctuation are summed and divided by the number of blocks.  The two ratios are smoothed in page order and fused, and
the paths above a threshold hold the article.  Short blocks beside or between them, such as headings, belong to it too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes up to the end of the tag.  A quote only opens a value right after an equals sign, as in browsers.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^>\s"'][^>\s]*+)?+)*+(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe)\b" + _ATTRIBUTES + r".*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<rest>" + _ATTRIBUTES + r")|<[!?][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that stand within a line of text; all others begin a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of the same row: a paragraph ends at any block, a list item at the next one.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that aren't the article, and names in class, id or role that mark what isn't.
_OTHER_TAGS = frozenset("head title nav aside footer button select textarea menu dialog".split())
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related reply "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside these in one name, such as site-footer; has-sidebar tells of something else.
_BESIDE_NAMES = frozenset(
    "area author bar block body bottom box buttons consent container inner item items label left links list main meta outer post "
    "posts reader readers respond right section signup site slot space text top unit user users wrapper".split()
)
# Headers of the page; those of an article have names such as post-header.
_PAGE_HEADER = re.compile(r"(?:(?:site|page|top|main|global)[-_]?)?header")
_NEVER_OTHER = frozenset("html body main article".split())
_SENTENCE = re.compile(r"[.!?…。！？]")
# Elements that are parts of a text; what stands around them belongs to the same text.
_PARTS = frozenset("section p pre blockquote figure ul ol li dl dt dd table caption thead tbody tfoot tr td th".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？；]")
_SMOOTH = np.array([0.25, 0.5, 0.25])


class _Page:
    """Blocks of text in page order.

    A block has the number of the element that it stands in and that of the innermost marked element around it, one whose
    name says that it isn't the article.  Elements with the same tags and names down to them share a path.  Elements, paths
    and marks know their parents, which have smaller numbers, so nothing is copied per block and any nesting is read in
    linear time.
    """

    def __init__(self, page: str) -> None:
        self.blocks: list[tuple[int, str, int]] = []
        self.tags, self.parents, self.declared = [""], [0], [0]  # per path; 0 is the page itself
        self.paths, self.around = [0], [0]  # per element, with the element around it
        self.marks = [0]
        self._numbers: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        # Open block elements: number, whether they are or lie in one that is never the article, and the mark.
        self._open: list[tuple[int, bool, int]] = [(0, False, 0)]
        self._read(page)

    def _path(self, parent: int, tag: str, names: str) -> int:
        number = self._numbers.setdefault((parent, f"{tag}.{names}"), len(self.tags))
        if number == len(self.tags):
            self.tags.append(tag)
            self.parents.append(parent)
            # The outermost article or main element on the path.
            self.declared.append(self.declared[parent] or (number if tag in ("article", "main") else 0))
        return number

    def tag(self, element: int) -> str:
        return self.tags[self.paths[element]]

    def _close(self) -> None:
        element, other, mark = self._open[-1]
        text = " ".join("".join(self._parts).split())
        if text and not other:
            self.blocks.append((element, text, mark))
        self._parts.clear()

    def _read(self, page: str) -> None:
        count: Counter[str] = Counter()  # open elements by tag
        hidden, depth = "", 0  # an inline element that isn't the article, such as an advertisement within a line

        def leave() -> None:
            count[self.tag(self._open.pop()[0])] -= 1

        for token in _TOKEN.finditer(page):
            if (text := token["text"]) is not None:
                if not hidden:
                    self._parts.append(html.unescape(text))
                continue
            if token["tag"] is None:
                continue
            tag = token["tag"].lower()
            if tag in _INLINE:
                if hidden:
                    if tag == hidden:
                        depth += -1 if token["end"] else 1
                        hidden = hidden if depth else ""
                elif tag == "br":
                    self._parts.append(" ")
                elif not token["end"] and tag not in _VOID and "=" in token["rest"] and _names_other(_names(token["rest"])):
                    hidden, depth = tag, 1
                continue
            hidden = ""
            self._close()
            if token["end"]:
                if count[tag]:
                    while self.tag(self._open[-1][0]) != tag:
                        leave()
                    leave()
                continue
            ends = _ENDS.get(tag, set()) | {"p"}
            while self.tag(self._open[-1][0]) in ends:
                leave()
            if tag in _VOID:
                continue
            names = _names(token["rest"])
            element, within, mark = self._open[-1]
            parent = self.paths[element]
            other = tag in _OTHER_TAGS or (tag == "header" and not self.declared[parent])
            named = _names_other(names) or (not self.declared[parent] and any(map(_PAGE_HEADER.fullmatch, names.split())))
            if tag == "form" or (tag not in _NEVER_OTHER and named):
                self.marks.append(mark)
                mark = len(self.marks) - 1
            self.paths.append(self._path(parent, tag, names))
            self.around.append(element)
            self._open.append((len(self.paths) - 1, other or within, mark))
            count[tag] += 1
        self._close()


def _names(attributes: str) -> str:
    return " ".join(x for m in _NAMES.findall(attributes) for x in m).lower()


def _names_other(names: str) -> bool:
    """Whether one of the names, as a whole, stands for what isn't the article."""
    found = (set(re.findall("[a-z]+", name)) for name in names.split())
    return any(words & _OTHER_NAMES and words <= _OTHER_NAMES | _BESIDE_NAMES for words in found)


def _without_marked(page: _Page) -> list[tuple[int, str]]:
    """Blocks outside marked elements, but for those elements that the article itself lies in.

    The article is taken to lie where most text has the same marked elements around it, in the main element if there
    is one.  An article element outside all marked elements settles it.
    Text outside marked elements counts four times, as an advertisement or comment can be longer than the article, and
    so does declared text.  Other marked text without a sentence, such as a menu or the labels of a form, doesn't count.
    """
    in_main, in_article = [False], [False]
    for tag, parent in zip(page.tags[1:], page.parents[1:]):
        in_main.append(in_main[parent] or tag == "main")
        in_article.append(in_article[parent] or tag == "article")
    inside = [block for block in page.blocks if in_main[page.paths[block[0]]]] or page.blocks
    sizes: dict[int, int] = {0: 0}
    for element, text, mark in inside:
        declared = page.declared[page.paths[element]]
        if not mark or declared or _SENTENCE.search(text):
            sizes[mark] = sizes.get(mark, 0) + len(text) * (1 if mark and not declared else 4)
    around = {0}
    if not any(not mark and in_article[page.paths[element]] for element, _, mark in inside):
        mark = max(sizes, key=sizes.__getitem__)
        while mark:
            around.add(mark)
            mark = page.marks[mark]
    return [(element, text) for element, text, mark in page.blocks if mark in around]


def fused_ratios(blocks: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Text length times punctuation per block of the same path: as they are, and with each smoothed in page order."""
    sums: dict[int, list[int]] = {}
    for path, text in blocks:
        total = sums.setdefault(path, [0, 0, 0])
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    ratios = np.array([[sums[path][0] / sums[path][2], 1 + sums[path][1] / sums[path][2]] for path, _ in blocks])
    smooth = [np.convolve(np.pad(r, 1, "edge"), _SMOOTH, "valid") for r in ratios.T]
    return ratios[:, 0] * ratios[:, 1], smooth[0] * smooth[1]


def main_text(html_page: str | None, strictness: float = 0.5) -> str:
    """The article of a page, one line per block; empty if there is none.

    A path counts as content if its fused ratio is at least ``strictness`` standard deviations, or the best there is.  The
    article lies around the path whose blocks have the highest ratios in all.  Its bounds are those of an article or main
    element, if there is one around, and otherwise those of the element that most of the content stands in.
    """
    page = _Page(html_page or "")
    places = _without_marked(page)
    if not places:
        return ""
    blocks = [(page.paths[element], text) for element, text in places]
    plain, fused = fused_ratios(blocks)
    least = min(strictness * fused.std(), fused.max())
    best, total = {}, Counter()
    for (path, _), value in zip(blocks, fused.tolist()):
        best[path] = max(best.get(path, 0.0), value)
        total[path] += value
    content = {path for path, value in best.items() if value >= least}
    most = max(content, key=total.__getitem__)
    if page.declared[most]:
        articles = {page.declared[path] for path in content} - {0}
        return "\n".join(text for path, text in blocks if page.declared[path] in articles)
    # The element around each element, apart from parts of a text such as lists and sections.
    holders = [0]
    for element, around in enumerate(page.around[1:], 1):
        holders.append(holders[around] if page.tag(around) in _PARTS else around)
    held: Counter[int] = Counter()
    for (element, _), (path, _), value in zip(places, blocks, fused.tolist()):
        if path == most:
            held[holders[element]] += value
    holder = max(held, key=held.__getitem__)
    inside = [holder == 0]
    for element, around in enumerate(page.around[1:], 1):
        inside.append(element == holder or inside[around])
    # Further away, a block must have the ratio by itself and not from its neighbours.
    kept = [i for i, (path, _) in enumerate(blocks) if inside[places[i][0]] or (path in content and plain[i] >= least)]
    return "\n".join(text for _, text in blocks[kept[0] : kept[-1] + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of the article of every page (page_id, url, html), one row per row of ``pages``.

    A null or empty page, or one without an article, has an empty text.  Nothing of an article is cut.  An empty table gives
    no row, and other columns are left out whatever their names.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        each, "page_id long, url string, text string, n_chars long"
    )
