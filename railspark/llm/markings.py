"""Detect hidden and boilerplate HTML elements from their attributes.

A class name or id matches only if all of its words are known keywords, as in "ad-slot" or
"cookieNotice". Names such as "related-work", "share-price" and "comments-open" do not match.
"""

import re
from collections.abc import Mapping
from functools import lru_cache

# Keywords for content that is never article text, even when nested inside an article.
COMMENT_WORDS = frozenset("comments disqus replies".split())
AD_AND_COMMENT_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts popup promo sponsored".split()
)
# Keywords for the boilerplate surrounding an article.
BOILERPLATE_WORDS = AD_AND_COMMENT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment consent cookie cookies copyright footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination related reply share sharing
    sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
# Keywords that only describe an element's position or form.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form inline left links list main page
    posts reader right section site slot thread top unit user wrap wrapper""".split()
)
HEADER = "header"

_KNOWN_WORDS = BOILERPLATE_WORDS | LAYOUT_WORDS | {HEADER}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_hidden(attributes: Mapping[str, str]) -> bool:
    return "hidden" in attributes or bool(_HIDDEN.search(attributes.get("style", "")))


def marks(attributes: Mapping[str, str], *names: str) -> frozenset[str]:
    """Return the keywords from fully matching class names or ids in the attributes `names`."""
    return _extract_known_words(" ".join(attributes.get(name, "") for name in names))


@lru_cache(maxsize=4096)
def _extract_known_words(names: str) -> frozenset[str]:
    keywords = set()
    for name in names.split():
        words = {word.lower() for word in _WORD.findall(name)}
        if words <= _KNOWN_WORDS and not _GENERATED_NAME.search(name):
            keywords |= words
    return frozenset(keywords)
