"""Classify a page's text blocks as article content or boilerplate using its HTML markup.

Blocks are never dropped based on their length or share of the page. When the markup is ambiguous,
the text is kept and left to site-level template removal.
"""

from collections.abc import Callable, Iterable
from itertools import accumulate

from railspark.llm.html_tree import HEADING_TAGS, Element, Page
from railspark.llm.markings import (
    COMMENT_WORDS,
    BOILERPLATE_WORDS,
    HEADER,
    AD_AND_COMMENT_WORDS,
    is_hidden,
    marks,
)

# Tags and ARIA roles that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

Test = Callable[[Element], bool]


class BlockLabels:
    """Per-block `content` and `in_article` flags for a page.

    Tags and roles are strong boilerplate signals; class names, ids, forms and the page header are
    weak ones. A weak signal never removes the article or its ancestors. After boilerplate is
    excluded, the content is the `main` and all `article` elements. It falls back to the whole page
    if there are none, or if there is no `main` and the title is outside the articles, since they
    may then be only teasers.
    """

    def __init__(self, page: Page):
        self._page = page
        self._chars = [0, *accumulate(len(block.text) for block in page.blocks)]
        elements = [
            element for element in page.elements if element.first < element.last
        ]
        self.holds_title = _contains_any_block(
            self.covered_by(filter(_is_title, elements))
        )

        confirmed = list(filter(_is_boilerplate, elements))
        in_landmark = self.covered_by(
            e for e in elements if _is_article(e) or _is_main(e)
        )
        candidates = [
            e for e in elements if _is_likely_boilerplate(e, in_landmark[e.first])
        ]
        wrappers = self._wrappers(confirmed, candidates)
        boilerplate = confirmed + [e for e in candidates if e not in wrappers]

        mains = self._outside(boilerplate, _is_main)
        articles = self._outside(boilerplate, _is_article)
        use_landmarks = mains or (
            articles and not self._outside(boilerplate + articles, _is_title)
        )
        use_landmarks = use_landmarks or any(map(self.holds_title, articles))
        in_scope = self.covered_by(
            mains + articles if use_landmarks else page.elements[:1]
        )
        self.in_article = self.covered_by(articles or mains)
        self.content = [
            a and not b for a, b in zip(in_scope, self.covered_by(boilerplate))
        ]

    def covered_by(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of the elements."""
        depth_deltas = [0] * (len(self._page.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.last] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def holds_most_text(self, element: Element) -> bool:
        return (
            2 * (self._chars[element.last] - self._chars[element.first])
            > self._chars[-1]
        )

    def _outside(self, excluded: list[Element], predicate: Test) -> list[Element]:
        """Return the elements that match `predicate` and have text outside `excluded`."""
        has_own_text = _contains_any_block(
            [not covered for covered in self.covered_by(excluded)]
        )
        return [e for e in self._page.elements if predicate(e) and has_own_text(e)]

    def _wrappers(
        self, confirmed: list[Element], candidates: list[Element]
    ) -> set[Element]:
        """Return the elements that wrap the content and are exempt from weak boilerplate signals.

        These enclose the `main`, and also the article if no article lies outside the `confirmed`
        boilerplate and the `candidates`. Reader comments are often `article` elements, so they
        count as the article only if nothing else remains. A candidate that spans the whole page is
        treated as a layout wrapper.
        """
        elements = self._page.elements
        n_blocks = len(self._page.blocks)
        content_roots = self._outside(confirmed, _is_main)
        if not self._outside(confirmed + candidates, _is_article):
            has_other_text = not all(self.covered_by(confirmed + candidates))
            excluded = confirmed + [
                e for e in candidates if has_other_text and _is_comment(e)
            ]
            content_roots += self._outside(excluded, _is_article)
            if (
                not self._outside(confirmed + candidates, _is_title)
                and not content_roots
            ):
                content_roots += self._outside(excluded, _is_title)
        wrappers = {e for e in candidates if e.last - e.first == n_blocks > 1}
        ancestors = set()
        for element in content_roots:
            while element not in ancestors:
                ancestors.add(element)
                element = elements[element.parent or 0]
        return wrappers | ancestors


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or (
        bool(attributes)
        and (attributes.get("role") in BOILERPLATE_ROLES or is_hidden(attributes))
    )


def _is_likely_boilerplate(element: Element, in_landmark: bool) -> bool:
    """Check for weak boilerplate signals.

    Fewer apply inside an article, where ids mostly mirror headings and a header holds the title.
    """
    if element.tag == "form" or (element.tag == HEADER and not in_landmark):
        return True
    if not element.attributes or element.tag in HEADING_TAGS or _is_main(element):
        return False
    if _is_article(element):
        return _is_comment(element)
    classes = marks(element.attributes, "class")
    ids = marks(element.attributes, "id")
    if in_landmark:
        return bool(classes & BOILERPLATE_WORDS or ids & AD_AND_COMMENT_WORDS)
    return bool((classes | ids) & BOILERPLATE_WORDS) or HEADER in classes | ids


def _is_comment(element: Element) -> bool:
    words = marks(element.attributes, "class", "id")
    return "comment" in words or bool(words & COMMENT_WORDS)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_title(element: Element) -> bool:
    return element.tag == "h1"


def _contains_any_block(block_mask: list[bool]) -> Test:
    """Return a predicate for whether an element contains any block set in `block_mask`."""
    prefix_sums = [0, *accumulate(block_mask)]
    return lambda element: prefix_sums[element.last] > prefix_sums[element.first]
