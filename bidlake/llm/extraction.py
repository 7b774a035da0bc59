"""Extract the main text of web pages by scoring each page's element tree.

Boilerplate such as menus, adverts and comments is removed first. Each remaining paragraph is scored
on its length and comma count, and the score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density, the fraction of its text inside links. The
top-scoring container is selected, along with any siblings that belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bidlake.llm.frames import valid_utf8_text
from bidlake.llm.html_tree import HEADINGS, Element, Page, collapse_space

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Tag, role, class or id keywords that identify an article, and a superset with weaker hints.
POST_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = POST_WORDS | frozenset("body content main text".split())

# Block elements treated as paragraphs, and those that only group paragraphs.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset("blockquote dl figure header hgroup ol ul".split())
# Section and table headings, which may be labelled 'header' without being the page header.
SUBHEADINGS = HEADINGS - {"h1"}
INNER_HEADERS = SUBHEADINGS | frozenset("th thead tr".split())

# Fraction of a paragraph's score given to its container, that container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 1.5
HEADLINE_BONUS = 2
SIBLING_SCORE_RATIO = 0.2
LINK_DENSITY_THRESHOLD = 0.5

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Boilerplate keywords that also match as substrings, as in 'commentlist'.
_JOINED_WORD = re.compile(
    r"advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar"
)
# Modifier classes that describe an element's topic or the surrounding layout.
_MODIFIER = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|comments-open)"
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|reader|user) (?:comments?|replies|responses)|comments \(\d+\)"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Paragraph(NamedTuple):
    box: Element
    text: str
    linked: int


def _hints(element: Element) -> set[str]:
    """Return the tag and class, id and role words. Skip subheading ids, which repeat the text."""
    if not element.attributes:
        return {element.tag}
    attr_names = (
        ("class", "role") if element.tag in SUBHEADINGS else ("class", "id", "role")
    )
    attr_text = _MODIFIER.sub(
        "", " ".join(element.attributes.get(name, "") for name in attr_names)
    )
    words = _WORD.findall(attr_text) + _JOINED_WORD.findall(attr_text)
    return {element.tag, *(word.lower() for word in words)}


def _is_definite_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or bool(
        attributes
        and (
            attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    )


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    elements = set(roots)
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _subtree_sums(page: Page, values: list[tuple[Element, float]]) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(page.elements):
        if element.parent and element in sums:
            sums[element.parent] += sums[element]
    return sums


def _find_comment_sections(page: Page) -> set[Element]:
    """Return subheadings such as '3 comments' and their following siblings."""
    sections = {
        block.box
        for block in page.blocks
        if block.box.tag in SUBHEADINGS
        and _COMMENTS_HEADING.fullmatch(
            collapse_space("".join(text for _, text in block.pieces))
        )
    }
    section_parents = set()
    for element in page.elements if sections else ():
        if element in sections or element.parent in section_parents:
            sections.add(element)
            section_parents.add(element.parent)
    return sections


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that are not part of the article.

    Some layouts wrap the whole article in a form or a class like 'sidebar-left', so these are
    retained if they contain the main element, or both the headline and paragraphs. For a form, a
    menu can stand in for the headline. Only the headings of an article's own header are retained.
    """

    def count_by_subtree(tag: str) -> Counter[Element]:
        return _subtree_sums(page, [(e, 1) for e in page.elements if e.tag == tag])

    main_counts, nav_counts, h1_counts, p_counts = map(
        count_by_subtree, ("main", "nav", "h1", "p")
    )
    in_article = _with_descendants(
        page, {e for e in page.elements if e.tag in ("article", "main")}
    )
    roots = _find_comment_sections(page)
    article_headers = set()
    for element in page.elements:
        hints = _hints(element)
        if _is_definite_boilerplate(element):
            roots.add(element)
        elif main_counts[element] or element.box.tag == "pre":
            continue
        elif "header" in hints and element.tag not in INNER_HEADERS:
            has_post_hint = not POST_WORDS.isdisjoint(hints | _hints(element.parent))
            (article_headers if has_post_hint or element in in_article else roots).add(
                element
            )
        elif "form" in hints or not hints.isdisjoint(BOILERPLATE_WORDS):
            wraps_page = h1_counts[element] or (
                element.tag == "form" and nav_counts[element]
            )
            if not (wraps_page and p_counts[element] > 1):
                roots.add(element)
    in_header = _with_descendants(
        page, {e for e in article_headers if e.tag != "article"}
    )
    return _with_descendants(page, roots) | {
        e for e in in_header if e.box.tag not in HEADINGS
    }


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    boilerplate = _find_boilerplate(page)
    paragraphs = []
    for block in page.blocks:
        pieces = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        text = collapse_space("".join(text for _, text in pieces))
        if text and not text.isspace():
            link_length = sum(
                len(text.strip()) for element, text in pieces if element.in_link
            )
            paragraphs.append(_Paragraph(block.box, text, min(link_length, len(text))))
    return paragraphs


def _points(text: str) -> float:
    """Score a paragraph: 1 for reaching 25 characters, 1 per comma, and up to 3 for length."""
    commas = text.count(",") + text.count("，") + text.count("、")
    return min(len(text) / 25, 1) + commas + min(len(text) / 100, 3)


class _ContainerScores:
    """Scores for each element of a page as a candidate article container."""

    def __init__(self, page: Page, paragraphs: list[_Paragraph]) -> None:
        self.length = _subtree_sums(page, [(p.box, len(p.text)) for p in paragraphs])
        self._linked = _subtree_sums(page, [(p.box, p.linked) for p in paragraphs])
        self._points: Counter[Element] = Counter()
        self._own_points: Counter[Element] = Counter()
        containers: dict[Element, Element] = {}
        for element in page.elements:
            is_text = element.tag in PARAGRAPH_TAGS or element.tag in GROUPING_TAGS
            is_inline = element.box is not element
            containers[element] = (
                containers[element.parent] if is_text or is_inline else element
            )
        for paragraph in paragraphs:
            score = _points(paragraph.text)
            container = containers[paragraph.box]
            self._own_points[container] += score
            for weight in ANCESTOR_WEIGHTS:
                self._points[container] += score * weight
                if not (container := containers.get(container.parent)):
                    break
        self._headed = {containers[p.box] for p in paragraphs if p.box.tag == "h1"}

    def link_density(self, element: Element) -> float:
        return self._linked[element] / max(self.length[element], 1)

    def of(self, element: Element) -> float:
        bonus = 1 if _hints(element).isdisjoint(ARTICLE_WORDS) else ARTICLE_BONUS
        bonus *= HEADLINE_BONUS if element in self._headed else 1
        return self._points[element] * bonus * (1 - self.link_density(element))

    def own(self, element: Element) -> float:
        """Return the score from the container's direct paragraphs only, without bonuses."""
        return self._own_points[element] * (1 - self.link_density(element))

    def best(self) -> Element:
        return max(self._points, key=self.of)


def _select_article_parts(
    page: Page, scores: _ContainerScores
) -> tuple[set[Element], Element | None]:
    """Return the best container and related siblings, plus the parent if its own text qualifies."""
    best = top = ancestor = scores.best()
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return {ancestor}, None
    while (
        best.tag != "main"
        and best.parent
        and scores.length[best.parent] == scores.length[best]
    ):
        best = best.parent
    if best.tag == "main" or not best.parent:
        return {best}, None

    # Parts of one article have paragraphs at a similar depth; comments and teasers nest deeper.
    threshold = SIBLING_SCORE_RATIO * max(
        map(scores.own, _with_descendants(page, {top}))
    )
    candidates = (
        e for e in page.elements if e.depth <= top.depth and scores.own(e) >= threshold
    )
    qualified = _subtree_sums(page, [(e, 1) for e in candidates])

    def is_article_part(sibling: Element) -> bool:
        is_text = sibling.tag in PARAGRAPH_TAGS or sibling.tag in GROUPING_TAGS
        return (is_text or sibling in qualified) and scores.link_density(
            sibling
        ) < LINK_DENSITY_THRESHOLD

    siblings = {
        e for e in page.elements if e.parent is best.parent and is_article_part(e)
    }
    return siblings | {best}, (
        best.parent if scores.own(best.parent) >= threshold else None
    )


def _find_detached_headline(
    paragraphs: list[_Paragraph], selected: set[Element]
) -> set[Element]:
    """Return the unlinked headline directly before an article that has no opening heading."""
    first_index = next(i for i, p in enumerate(paragraphs) if p.box in selected)
    if not first_index or paragraphs[first_index].box.tag in HEADINGS:
        return set()
    previous = paragraphs[first_index - 1]
    return {previous.box} if previous.box.tag == "h1" and not previous.linked else set()


def extract_main_text(markup: str) -> str:
    """Return a page's article text, one block per line, or an empty string if there is none."""
    page = Page(markup)
    if not (paragraphs := _extract_paragraphs(page)):
        return ""
    scores = _ContainerScores(page, paragraphs)
    if not scores.of(scores.best()):
        return ""
    parts, parent = _select_article_parts(page, scores)
    selected = _with_descendants(page, parts)
    link_lists = {
        element
        for element in selected - parts
        if element.tag in ("div", "ol", "section", "table", "ul")
        and scores.link_density(element) > LINK_DENSITY_THRESHOLD
    }
    in_link_list = _with_descendants(page, link_lists)
    selected |= _find_detached_headline(paragraphs, selected)
    return "\n".join(
        text
        for box, text, link_length in paragraphs
        if (box in selected or box is parent)
        and not (
            box in in_link_list and link_length > LINK_DENSITY_THRESHOLD * len(text)
        )
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from each row's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty text.
    Malformed markup is parsed on a best-effort basis, and duplicate rows get identical texts.
    """

    @arrow_udf("string")
    def extract(markups: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(markup.as_py()) for markup in markups), pa.string()
        )

    return pages.withColumn("text", extract(valid_utf8_text("html")))
