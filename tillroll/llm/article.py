"""The main text of web pages.

Parser events cut a page into lines of text, one per block. Content has much text per
tag, and menus have little. The ratio is smoothed along the page, and a threshold between
menus and text finds where the content begins and ends. All that lies between stays,
however short its paragraphs are.
"""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import map_column, texts_of

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements that hold other blocks and end only with their own closing tag.
REGIONS = frozenset("article aside body details dialog div footer form header main menu nav section".split())
# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object script select "
    "style svg template textarea title".split()
)
# Words in class, id and role that name such parts of a page.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header login masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related reply share sharing sidebar social sponsored subscribe toolbar "
    "widget contentinfo complementary search".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SMOOTHING_LINES = 2.0


class _Lines(HTMLParser):
    """Collects lines: text, tags in it, its region, and the number and length of its links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.text: list[str] = []
        self.tags = 1
        self.links = self.linked = 0
        self.in_link = self.in_heading = False
        # Open elements that matter: name, region number, and whether they are skipped.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.regions = 0
        self.articles: set[int] = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            self.lines.append((text, self.tags, self.open[-1][1], self.links, self.linked))
        if self.text:
            self.text, self.tags = [], 1
        self.links, self.linked, self.in_link = 0, 0, False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
            self.in_heading = tag in HEADINGS
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        # A heading is no menu, even if it links to its own article.
        if tag == "a" and not self.in_heading:
            self.links, self.in_link = self.links + 1, True
        if tag in VOID:
            return
        _, region, skipped = self.open[-1]
        if tag in REGIONS or tag in SKIPPED:
            inside = region in self.articles
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            names = set(named.replace("-", " ").replace("_", " ").split())
            # A page's header is no content, but an article's own header is.
            skipped = skipped or tag in SKIPPED or tag == "header" and not inside or (
                tag not in ("article", "main", "body") and bool(names & SKIPPED_NAMES))
            if not inside:
                self.regions += 1
                region = self.regions
                if tag in ("article", "main"):
                    self.articles.add(region)
            self.open.append((tag, region, skipped))

    def handle_startendtag(self, tag, attrs):
        # A slash does not close an element in HTML unless it is a void one.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
            self.in_heading = False
        if tag == "a":
            self.in_link = False
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if self.open[depth][0] in ("article", "body") and tag not in REGIONS:
                break

    def handle_data(self, data):
        self.text.append(data)
        if self.in_link:
            self.linked += len(data.strip())


def _content(lines: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    """Which lines lie between the first and the last stretch of text, these included.

    Menus part the stretches: neighbouring lines that are mostly links, with two links at
    least. A page without menus, or with nothing else, is content as a whole.
    """
    mostly = np.array([2 * linked > len(text) for text, _, _, _, linked in lines])
    run = np.cumsum(np.diff(mostly, prepend=mostly[0]))
    menu = mostly & (np.bincount(run, [line[3] for line in lines])[run] >= 2)
    if menu.all() or not menu.any():
        return np.ones(len(lines), bool)
    ratio = np.array([len(line[0]) / line[1] for line in lines])
    reach = min(int(3 * SMOOTHING_LINES), (len(ratio) - 1) // 2)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(ratio, kernel, "same") / np.convolve(np.ones(len(ratio)), kernel, "same")
    between = np.sqrt(ratio[menu].mean() * ratio[~menu].mean())
    stretch = np.cumsum(np.diff(menu, prepend=menu[0]))
    found = stretch[~menu & (np.maximum(smooth, ratio) >= between)]
    return (stretch >= found.min()) & (stretch <= found.max()) if len(found) else ~menu


def main_text(html: str) -> str:
    """The blocks of a page's article, each on one line; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = [line for line in parser.lines if line[2] in parser.articles] or parser.lines
    if not lines:
        return ""
    # A region stays whole, so that an article keeps a list of links at its end.
    chosen = {line[2] for line, inside in zip(lines, _content(lines)) if inside}
    return "\n".join(line[0] for line in lines if line[2] in chosen)


def extract_articles(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the main text of each page.

    Null, empty and text-free pages give an empty text. All other columns pass
    through, except one named ``text``; repeated rows stay.
    """
    def prepare():
        return lambda column: [pa.array([main_text(p) for p in texts_of(column)], pa.string())]

    clean = pages if html_col == "text" else pages.drop("text")
    return map_column(clean, html_col, prepare, "text string")
