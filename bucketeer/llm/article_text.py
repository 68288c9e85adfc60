"""The main text of web pages, by scoring their element tree.

Each block of text passes points for its length and commas to the elements above
it, which lose points for text inside links. The best element, or the article
around it, is kept with those of its siblings that read like text. Beside an article
these are other articles, unless links make up three tenths of their text. Menus, page
headers and footers, sidebars, notices, adverts, forms, buttons, drawings, scripts and comments are
left out before scoring, by element, role, class or id. A form, or an element left
out for its name alone, stays if it holds most of the page's text outside links:
some sites wrap the whole page in one.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by one space. Broken markup is read as browsers do:
unclosed elements end with their parent, an unclosed comment with the page. A
null or empty page has an empty text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bucketeer.llm.common import prepare_python, table

# No alternative runs past the next "<", so that broken markup takes linear time.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^<>]*)>|<[!?/][^<>]*>""", re.S)
RAW = {x: re.compile(rf"</{x}\b[^<>]*>?", re.I) for x in (
    "script", "style", "title", "noscript", "template", "textarea", "iframe", "button", "svg")}
#: Elements that may lack an end, and then hold nothing.
MAY_LACK_END = frozenset({"button", "svg"})

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "option", "select"}
VOID = frozenset({"hr"})
UNWANTED = frozenset("aside dialog footer menu nav select".split())
UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Class names and ids of elements that aren't part of the article. Whole names count: "no-sidebar" is the layout of a page, not a sidebar.
UNWANTED_NAMES = re.compile(
    r"(?:(?:bottom|global|main|mobile|page|post|primary|secondary|site|top)[-_]?)?"
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|footer|masthead|menu|modal|nav[a-z]*|newsletter|notices?|pager|pagination|popup|promo[a-z]*|"
    r"recommend[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)(?:[-_0-9].*)?", re.I | re.S)
COMMENT_NAMES = re.compile(r"(?:(?:article|page|post|site|user)[-_]?)?(?:comments?|disqus|replies|reply)(?:[-_0-9].*)?", re.I | re.S)
CONSENT_NAMES = re.compile(r"(?:(?:eu|gdpr|site)[-_]?)?(?:consent|cookies?)(?:[-_0-9].*)?", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Whether an element is left out: never, unless it holds most of the text, or always.
WANTED, DOUBTFUL, UNWANTED_ALWAYS = range(3)
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote ul ol dl table figure".split())


def verdict(tag: str, attributes: str, in_article: bool) -> int:
    if tag in UNWANTED or tag == "header" and not in_article:
        return UNWANTED_ALWAYS
    least = DOUBTFUL if tag == "form" else WANTED
    if not attributes or tag in ("html", "body", "main"):
        return least
    values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    names = [*values.get("class", "").split(), values.get("id", "")]
    if any(COMMENT_NAMES.fullmatch(x) for x in names):
        return UNWANTED_ALWAYS
    if tag == "article":
        return WANTED
    if ("hidden" in values or values.get("role", "").lower() in UNWANTED_ROLES or any(CONSENT_NAMES.fullmatch(x) for x in names)
            or "display:none" in values.get("style", "").replace(" ", "").lower()):
        return UNWANTED_ALWAYS
    return DOUBTFUL if any(UNWANTED_NAMES.fullmatch(x) for x in names) else least


class Page:
    """Elements that hold blocks, in page order, and the blocks of text in them."""

    def __init__(self, html: str):
        self.tag, self.parent, self.unwanted, self.doubtful, self.in_article = ["page"], [0], [False], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters within links
        self.open, self.open_tags = [0], {}
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        at, never_ended = 0, set()
        while at < len(html):
            markup = MARKUP.search(html, at)
            self.add_text(html[at:markup.start() if markup else len(html)])
            if not markup:
                break
            at = markup.end()
            tag = (markup[2] or "").lower()
            if tag in MAY_LACK_END and (tag in never_ended or markup[3].endswith("/")):
                continue
            if tag in RAW and not markup[1]:
                end = RAW[tag].search(html, at)
                if end:
                    at = end.end()
                elif tag in MAY_LACK_END:
                    never_ended.add(tag)
                else:
                    at = len(html)
            elif tag:
                self.add_tag(tag, bool(markup[1]), markup[3])
        self.end_block()
        self.leave_out_doubtful()

    def add_text(self, text: str) -> None:
        if text and not self.unwanted[self.open[-1]]:
            text = unescape(text)
            self.pieces.append(text)
            self.linked += len(text) * self.in_link

    def add_tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closing
        elif tag == "br":
            self.add_text(" ")
        elif tag in BLOCKS:
            self.end_block()
            if closing:
                self.close(tag)
            else:
                if tag in ENDS_PARAGRAPH and self.tag[self.open[-1]] == "p":
                    self.close("p")
                if tag not in VOID:
                    self.open_element(tag, attributes)

    def open_element(self, tag: str, attributes: str) -> None:
        above = self.open[-1]
        self.open.append(len(self.tag))
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        self.tag.append(tag)
        self.parent.append(above)
        found = verdict(tag, attributes, self.in_article[above])
        self.unwanted.append(self.unwanted[above] or found == UNWANTED_ALWAYS)
        self.doubtful.append(found == DOUBTFUL)
        self.in_article.append(self.in_article[above] or tag in ("article", "main"))

    def close(self, tag: str) -> None:
        while self.open_tags.get(tag):
            closed = self.tag[self.open.pop()]
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, self.linked))
        self.pieces, self.linked = [], 0

    def leave_out_doubtful(self) -> None:
        """Drop the text of doubtful elements that hold no more than half of the text outside links.

        Beside an article, which may be shorter than an advert, they must hold four fifths.
        """
        if not any(self.doubtful):
            return
        size = [0] * len(self.tag)
        for element, text, linked in self.blocks:
            size[element] += max(len(text) - linked, 0)
        for element in range(len(size) - 1, 0, -1):
            size[self.parent[element]] += size[element]
        within = self.doubtful[:]
        for element in range(1, len(size)):
            within[element] |= within[self.parent[element]]
        beside = any(self.in_article[x] and not within[x] for x, _, _ in self.blocks)
        for element in range(1, len(size)):
            least = 0.8 if beside and not self.in_article[element] else 0.5
            self.unwanted[element] |= self.unwanted[self.parent[element]] or self.doubtful[element] and size[element] <= least * size[0]
        self.blocks = [x for x in self.blocks if not self.unwanted[x[0]]]


def best_elements(page: Page) -> set[int]:
    """The elements whose text is the article."""
    points, size, linked = ([0.0] * len(page.tag) for _ in range(3))
    for element, text, in_links in page.blocks:
        size[element] += len(text)
        linked[element] += in_links
        # A paragraph's points go to what contains it; text lying directly in a container is its own.
        above = page.parent[element] if page.tag[element] in TEXT_ELEMENTS else element
        given = min(len(text) / 100, 3) + text.count(",") + min(len(text) / 25, 1)
        for share in (1, 1 / 2, 1 / 6, 1 / 9):
            points[above] += given * share
            if not above:
                break
            above = page.parent[above]
    for element in range(len(page.tag) - 1, 0, -1):
        size[page.parent[element]] += size[element]
        linked[page.parent[element]] += linked[element]
    density = [b / a if a else 0 for a, b in zip(size, linked)]
    score = [a * (1 - min(b, 1)) for a, b in zip(points, density)]
    best = max(range(len(score)), key=lambda i: score[i])
    around, article = best, None
    while around:
        if page.tag[around] == "article" or page.tag[around] == "main" and article is None:
            article = around
        around = page.parent[around]
    if article is not None:
        return {article} | {i for i in range(1, len(score)) if page.tag[i] == "article" and page.parent[i] == page.parent[article] and density[i] < 0.3}
    siblings = {i for i in range(1, len(score)) if page.parent[i] == page.parent[best] and density[i] < 0.3
                and (score[i] >= 0.2 * score[best] or page.tag[i] in TEXT_ELEMENTS)}
    return siblings | {best}


def article_text(html: str) -> str:
    """The main text of one page."""
    page = Page(html)
    if not page.blocks:
        return ""
    kept = [False] * len(page.tag)
    for element in best_elements(page):
        kept[element] = True
    for element in range(1, len(kept)):
        kept[element] |= kept[page.parent[element]]
    return " ".join(text for element, text, _ in page.blocks if kept[element])


@F.arrow_udf(StringType())
def main_text(html: pa.Array) -> pa.Array:
    return pa.array([article_text(x or "") for x in html.to_pylist()], pa.string())


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its length for every page."""
    prepare_python(pages.sparkSession)
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(table(spark, tables_dir, "pages"))
