"""Extract the main content of web pages by scoring their DOM trees.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decreasing
weight. Each container's score is then discounted by its link density. The article consists of the
top-scoring container and any siblings that appear to continue it.
"""

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length

from bestiary.llm.page_tree import Element, Page
from bestiary.llm.tasks import make_text_udf

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog disclaimer footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Tags (with their base scores) and keywords that indicate article content.
_ARTICLE_TAGS = {"article": 25, "main": 5}
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
# Text elements, which propagate their score to a container and are not candidates themselves.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)

# Fraction of a paragraph's score added to each ancestor, starting with its nearest container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_PARAGRAPH = 25
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_NAME_BONUS, _HEADLINE_FACTOR = 5, 2
_LIKELY_SIBLING_SHARE = 0.2
_OTHER_SIBLING_SHARE = 0.5
_MAX_SIBLING_LINKS, _MAX_BLOCK_LINKS = 0.25, 0.5

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply ``main_text`` to ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Returns one row per input row, without a shuffle; null and duplicate ids and URLs pass through.
    Null, empty and boilerplate-only pages yield an empty string. Empty input returns no rows.
    Pages are never truncated, and other columns are ignored.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        lambda html_batch: pa.array(
            map(main_text, html_batch.to_pylist()), pa.string()
        ),
        "string",
    )
    html = expr("make_valid_utf8(coalesce(CAST(html AS string), ''))")
    extracted = pages.select("page_id", "url", extract_udf(html).alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed.

    If containers tie on score, the first in document order is selected.
    """
    tree = _ScoredTree(Page(html))
    content_indices = tree.article_parts()
    for element in tree.elements[1:]:
        if element.parent in content_indices:
            content_indices.add(element.number)
    return " ".join(
        paragraph.text
        for paragraph in tree.paragraphs
        if paragraph.element.number in content_indices
        and not tree.is_link_list(paragraph)
    )


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _AttributeHints(NamedTuple):
    hidden: bool
    clutter: bool
    article: bool


@lru_cache(maxsize=1024)
def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    """Parse an element's attributes into hidden, boilerplate and article flags."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(values.get("style", "").lower()))
    )
    return _AttributeHints(
        hidden, bool(words & _BOILERPLATE_NAMES), bool(words & _ARTICLE_NAMES)
    )


def _min_sibling_score_ratio(sibling: Element, best: Element) -> float:
    """Return the fraction of the top score that a sibling needs to be included.

    Text elements have no minimum, nor do non-``article`` siblings with the same tag and non-empty
    attributes as ``best``.
    """
    matches_best = (sibling.tag, sibling.attributes) == (best.tag, best.attributes)
    if (
        sibling.tag in _TEXT_TAGS
        or matches_best
        and best.attributes
        and best.tag != "article"
    ):
        return 0
    is_likely_content = (
        matches_best or _parse_attribute_hints(sibling.attributes).article
    )
    return _LIKELY_SIBLING_SHARE if is_likely_content else _OTHER_SIBLING_SHARE


class _ScoredTree:
    """A page's non-boilerplate paragraphs and the container scores computed from them."""

    def __init__(self, page: Page):
        self.elements = page.elements
        is_boilerplate = self._find_clutter(page)
        self.paragraphs = []
        for block in page.blocks:
            spans = [
                span for span in block.pieces if not is_boilerplate[span[0].number]
            ]
            if text := " ".join("".join([text for _, text in spans]).split()):
                link_text = " ".join(
                    "".join([text for el, text in spans if el.in_link]).split()
                )
                self.paragraphs.append(_Paragraph(block.element, text, len(link_text)))
        self._chars = self._totals(
            (para.element, len(para.text)) for para in self.paragraphs
        )
        self._link_chars = self._totals(
            (para.element, para.link_chars) for para in self.paragraphs
        )
        self._scores = self._score()

    def article_parts(self) -> set[int]:
        """Return the indices of the best container and the siblings that continue the article."""
        if not self._scores:
            return set()
        top_idx = min(self._scores, key=lambda idx: (-self._scores[idx], idx))
        best = self._widen(self.elements[top_idx])
        max_scores = [self._scores.get(element.number, 0) for element in self.elements]
        for element in reversed(self.elements):
            max_scores[element.parent] = max(
                max_scores[element.parent], max_scores[element.number]
            )
        h1_counts = self._totals(
            (el, 1) for el, _, _ in self.paragraphs if el.tag == "h1"
        )

        def should_include(sibling: Element) -> bool:
            if sibling.number < best.number and (
                h1_counts[best.number] or sibling.tag == "h1"
            ):
                # An article starts with its headline.
                return not h1_counts[best.number]
            if best.tag in _ARTICLE_TAGS and sibling.tag != best.tag:
                return False
            if self._link_density(sibling.number) > _MAX_SIBLING_LINKS:
                return False
            return (
                max_scores[sibling.number]
                >= _min_sibling_score_ratio(sibling, best) * self._scores[top_idx]
            )

        siblings = (
            element for element in self.elements[1:] if element.parent == best.parent
        )
        return {
            best.number,
            *(sibling.number for sibling in siblings if should_include(sibling)),
        }

    def is_link_list(self, paragraph: _Paragraph) -> bool:
        """Return whether both a paragraph and its enclosing element are mostly link text."""
        element = paragraph.element
        container = (
            element.parent
            if element.tag in _TEXT_TAGS | {"td", "th"}
            else element.number
        )
        return (
            paragraph.link_chars > _MAX_BLOCK_LINKS * len(paragraph.text)
            and self._link_density(container) > _MAX_BLOCK_LINKS
        )

    def _totals(self, values: Iterable[tuple[Element, int]]) -> list[int]:
        """Sum the values over each element's subtree, including the element itself."""
        totals = [0] * len(self.elements)
        for element, value in values:
            totals[element.number] += value
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element.number]
        return totals

    def _find_clutter(self, page: Page) -> list[bool]:
        """Flag each element that is boilerplate or a descendant of boilerplate.

        Some sites wrap the whole page in a form, or name a wrapper after its sidebar. Elements that
        contain the headline and most of the text are therefore exempt, as is an article's headline.
        """
        chars = self._totals(
            (el, len(text)) for block in page.blocks for el, text in block.pieces
        )
        landmark_counts = self._totals(
            (el, 1) for el in self.elements if el.tag in ("h1", "main")
        )
        content_counts = self._totals(
            (el, 1) for el in self.elements if el.tag in ("p", "article")
        )
        is_boilerplate = [False]
        for element in self.elements[1:]:
            idx = element.number
            hints = _parse_attribute_hints(element.attributes)
            is_wrapper = element.tag in ("html", "body", "main") or (
                landmark_counts[idx] > 0
                and content_counts[idx] > 1
                and 2 * chars[idx] > chars[0]
            )
            tags = element.tag, self.elements[element.parent].tag
            is_headline = landmark_counts[idx] > 0 and "article" in tags
            is_flagged = (
                hints.hidden or hints.clutter or element.tag in _BOILERPLATE_TAGS
            )
            is_exempt = is_wrapper or is_headline
            is_boilerplate.append(
                is_boilerplate[element.parent] or is_flagged and not is_exempt
            )
        return is_boilerplate

    def _score(self) -> dict[int, float]:
        containers = []
        for element in self.elements:
            is_text = element.tag in _TEXT_TAGS or element.block != element.number
            containers.append(containers[element.parent] if is_text else element.number)
        scores: dict[int, float] = {}
        for element, text, _ in self.paragraphs:
            score = (
                1
                + text.count(",")
                + min(len(text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
            )
            score *= min(len(text) / _SHORT_PARAGRAPH, 1)
            ancestor = containers[element.number]
            for weight in _ANCESTOR_WEIGHTS:
                scores[ancestor] = scores.get(ancestor, 0) + weight * score
                if ancestor == 0:
                    break
                ancestor = containers[self.elements[ancestor].parent]

        h1_containers = {
            containers[el.number] for el, _, _ in self.paragraphs if el.tag == "h1"
        }
        for idx in scores:
            element = self.elements[idx]
            scores[idx] += _ARTICLE_TAGS.get(element.tag, 0)
            scores[idx] += (
                _NAME_BONUS * _parse_attribute_hints(element.attributes).article
            )
            if idx in h1_containers and element.tag not in ("html", "body"):
                scores[idx] *= _HEADLINE_FACTOR
            scores[idx] *= 1 - self._link_density(idx)
        return scores

    def _widen(self, best: Element) -> Element:
        """Return the enclosing ``article``, or else the outermost element with the same text."""
        ancestor = best
        while ancestor.number and ancestor.tag != "article":
            ancestor = self.elements[ancestor.parent]
        if ancestor.number:
            return ancestor
        while best.number and self._chars[best.parent] == self._chars[best.number]:
            best = self.elements[best.parent]
        return best

    def _link_density(self, idx: int) -> float:
        return self._link_chars[idx] / max(self._chars[idx], 1)
