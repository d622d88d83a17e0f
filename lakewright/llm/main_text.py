"""Extract the main article text from a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors with
decreasing weights. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from lakewright.llm.html_tree import HEADINGS, Element, Page, parse_html
from lakewright.llm.workers import make_arrow_udf
from lakewright.sqltext import col

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Words in class names or ids that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Class names containing one of these words describe page state, e.g. "has-sidebar".
STATE_WORDS = frozenset("category closed has layout no tag with without".split())
# Text-formatting elements, which are never the container of a whole article.
TEXT_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary
    ul""".split()
)

MIN_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_TAG_POINTS = 25
ARTICLE_NAME_POINTS = 10
FULL_BONUS_POINTS = 12
SIBLING_SCORE_RATIO = 0.2
MAX_PROSE_LINK_DENSITY = 0.25
MAX_LIST_LINK_DENSITY = 0.8

# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(readers?'? )?(comments?|replies|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.I,
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class _Paragraph:
    element: int
    text: str
    link_chars: int


def _name_words(element: Element) -> set[str]:
    words: set[str] = set()
    for attribute in ("class", "id", "itemprop"):
        for name in element.attributes.get(attribute, "").split():
            parts = [word.lower() for word in _NAME_WORDS.findall(name)]
            if STATE_WORDS.isdisjoint(parts):
                words.update(parts)
    return words


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Return a mask of the elements that belong to a boilerplate or hidden subtree."""
    # Ancestors of the main content are not boilerplate, regardless of their tag or name.
    wraps_main = [False] * len(elements)
    in_article = [False] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        in_article[index] = in_article[element.parent] or _is_article(element)
        if element.tag == "main" or (element.tag == "h1" and in_article[index]):
            while index > 0 and not wraps_main[index]:
                wraps_main[index], index = True, elements[index].parent

    dropped = [False] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        flagged = element.tag in BOILERPLATE_TAGS or (
            element.tag == "header" and not in_article[index]
        )
        hidden = False
        if element.attributes and not dropped[element.parent]:
            hidden = _is_hidden(element)
            flagged |= element.attributes.get("role") in BOILERPLATE_ROLES
            if element.block == index:
                flagged |= not BOILERPLATE_WORDS.isdisjoint(_name_words(element))
        dropped[index] = (
            dropped[element.parent] or hidden or (flagged and not wraps_main[index])
        )
    return dropped


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    elements = page.elements
    dropped = _flag_boilerplate(page.elements)
    paragraphs = []
    for block in page.blocks:
        runs = [(elements[index], text) for index, text in block if not dropped[index]]
        if text := " ".join("".join([text for _, text in runs]).split()):
            link_chars = sum(
                [len(text.strip()) for element, text in runs if element.in_link]
            )
            paragraphs.append(
                _Paragraph(runs[0][0].block, text, min(link_chars, len(text)))
            )
    return _drop_comment_sections(elements, paragraphs)


def _drop_comment_sections(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop each comment section heading and everything after it in its parent element."""
    headings = {
        paragraph.element
        for paragraph in paragraphs[1:]
        if elements[paragraph.element].tag in HEADINGS
        and _COMMENTS_HEADING.fullmatch(paragraph.text)
    }
    if not headings:
        return paragraphs
    # For each element, the index of its first descendant that is part of a comment section.
    comments_start = [len(elements)] * len(elements)
    for index, element in enumerate(elements):
        if index in headings or (index and comments_start[element.parent] < index):
            comments_start[index] = index
            comments_start[element.parent] = min(comments_start[element.parent], index)
    return [p for p in paragraphs if comments_start[p.element] > p.element]


class _ScoredTree:
    """Text length, link density and content score for each element's subtree."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        self.elements = elements
        self.chars, link_chars, self.blocks = ([0] * len(elements) for _ in range(3))
        scores: Counter[int] = Counter()
        for paragraph in paragraphs:
            index = paragraph.element
            length = len(paragraph.text)
            self.chars[index] += length
            self.blocks[index] += 1
            link_chars[index] += paragraph.link_chars
            commas = sum(map(paragraph.text.count, ",，、،"))
            score = (
                min(length / MIN_PARAGRAPH_CHARS, 1) + commas + min(length // 100, 3)
            )
            for weight in ANCESTOR_WEIGHTS:
                index = self._containers[index]
                scores[index] += weight * score
                if (index := elements[index].parent) < 0:
                    break
        for index in range(len(elements) - 1, 0, -1):
            for totals in (self.chars, link_chars, self.blocks):
                totals[elements[index].parent] += totals[index]
        self.link_density = [
            links / (total or 1) for links, total in zip(link_chars, self.chars)
        ]
        self.prose = {
            i: score * (1 - self.link_density[i]) for i, score in scores.items()
        }

    def score(self, index: int) -> float:
        """Return a container's score, with a bonus if its tag or name indicates an article."""
        element = self.elements[index]
        bonus = ARTICLE_TAG_POINTS * _is_article(element)
        bonus += ARTICLE_NAME_POINTS * (
            not ARTICLE_WORDS.isdisjoint(_name_words(element))
        )
        # Teasers also use article markup, so scale the bonus by the content score.
        bonus_weight = min((self.prose[index] + 2) / FULL_BONUS_POINTS, 1)
        return self.prose[index] + bonus_weight * bonus * (1 - self.link_density[index])

    def best_container(self) -> int:
        """Return the top-scoring container (first on ties), or its ``<article>`` or wrapper."""
        best = max(self.prose, key=lambda index: (self.score(index), -index))
        ancestor = best
        while ancestor and self.elements[ancestor].tag != "article":
            ancestor = self.elements[ancestor].parent
        if ancestor:
            return ancestor
        while best and self.chars[self.elements[best].parent] == self.chars[best]:
            if _is_article(self.elements[best]):
                break
            best = self.elements[best].parent
        return best

    def continues(self, sibling: int, best: int) -> bool:
        """Return whether a sibling of the best container is part of the same article."""
        element = self.elements[sibling]
        best_element = self.elements[best]
        if (
            _is_article(best_element)
            or self.link_density[sibling] > MAX_PROSE_LINK_DENSITY
        ):
            return False
        css_class = element.attributes.get("class")
        return (
            element.tag in TEXT_TAGS
            or (
                css_class is not None
                and css_class == best_element.attributes.get("class")
            )
            or self._best_prose[sibling]
            >= max(5, SIBLING_SCORE_RATIO * self._best_prose[best])
        )

    def is_link_list(self, index: int) -> bool:
        """Return whether an element has multiple blocks and consists mostly of links."""
        return (
            self.blocks[index] > 1 and self.link_density[index] > MAX_LIST_LINK_DENSITY
        )

    @cached_property
    def _containers(self) -> list[int]:
        """Each element's nearest ancestor-or-self that is a candidate article container."""
        nearest = [0] * len(self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            is_formatting = element.tag in TEXT_TAGS or element.block != index
            nearest[index] = nearest[element.parent] if is_formatting else index
        return nearest

    @cached_property
    def _best_prose(self) -> list[float]:
        """The maximum content score in each element's subtree, including the element itself."""
        max_scores = [self.prose.get(index, 0.0) for index in range(len(self.elements))]
        for index in range(len(max_scores) - 1, 0, -1):
            parent = self.elements[index].parent
            max_scores[parent] = max(max_scores[parent], max_scores[index])
        return max_scores


def extract_article_text(html: str | None) -> str:
    """Return the article's text blocks in document order, one per line."""
    page = parse_html(html or "")
    paragraphs = _extract_paragraphs(page)
    if not paragraphs:
        return ""
    tree = _ScoredTree(page.elements, paragraphs)
    best = tree.best_container()
    selected = [False] * len(page.elements)
    selected[best] = not tree.is_link_list(best)
    for index, element in enumerate(page.elements[1:], 1):
        if selected[element.parent]:
            selected[index] = not tree.is_link_list(index)
        elif index != best and element.parent == page.elements[best].parent:
            selected[index] = tree.continues(index, best)
    return "\n".join(
        [paragraph.text for paragraph in paragraphs if selected[paragraph.element]]
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``: each page's article without menus, sidebars, notices, ads and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null, empty or has no article yields an empty string. Malformed
    HTML is parsed on a best-effort basis, with no length or depth limit. Ties between containers
    resolve to the first, so results are deterministic. Does not trigger a shuffle.
    """
    extract_udf = make_arrow_udf(pages.sparkSession, _extract_article_texts, "string")
    return pages.withColumn("text", extract_udf(make_valid_utf8(col(html_col))))


def _extract_article_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_article_text(html) for html in pages.to_pylist()], pa.string()
    )
