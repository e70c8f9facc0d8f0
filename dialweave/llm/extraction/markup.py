"""Classify HTML elements by their tags and attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import IntEnum
from functools import lru_cache

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text. They belong to a region but never form one themselves.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
BODY_TEXT_TAGS = TEXT_BLOCK_TAGS | {"td"}
# Inside these elements, even a generic container counts as body text.
TEXT_CONTAINER_TAGS = frozenset("blockquote dd figure li pre".split())
# Elements that wrap the whole page. The root of the parsed page has an empty tag.
ROOT_TAGS = frozenset(["", "html", "body"])
# Inside these elements, class names are used for syntax highlighting.
CODE_TAGS = frozenset(["code", "pre"])
# Elements that begin and end a line.
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hr html legend main menu nav search "
    "section td".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements whose content is not readable page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts breadcrumb breadcrumbs byline commentlist consent cookie disqus "
    "footer gdpr masthead nav navbar newsletter pager pagination paywall popup promo sharing sidebar signup sponsored "
    "subscribe toolbar topbar widget".split()
)
# These words can also be article topics, so they are conclusive only on their own or combined with layout words.
_TOPIC_WORDS = frozenset(
    "advertising banner comment comments cookies copyright disclaimer foot header login menu modal navigation "
    "notice recommended related replies reply share side social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons col column container content entry form global inline "
    "inner item js left links list main page panel post posts primary reader right section site slot stories text "
    "thread top unit user wrap wrapper".split()
)
# These words label an article section as often as a comment thread.
_AMBIGUOUS_WORDS = frozenset("discussion responses reviews".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
# A class name with one of these words describes the page or its subject, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated name fragments, such as 1ad3f, must not be tokenized into words.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*"
)

Attributes = Mapping[str, str]


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate: a menu, header, footer, sidebar, notice, ad, form or comment."""

    NONE = 0
    SUSPECT = 1
    HEADER = 2
    FURNITURE = 3


def is_hidden(tag: str, attributes: Attributes) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def is_main(tag: str, attributes: Attributes) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def declares_article(tag: str, attributes: Attributes) -> bool:
    class_names = attributes.get("class", "").split()
    return (
        tag == "article"
        or is_main(tag, attributes)
        or (tag != "body" and not _ARTICLE_NAMES.isdisjoint(class_names))
    )


def classify_element(tag: str, attributes: Attributes) -> BoilerplateLevel:
    if tag in ROOT_TAGS or tag in HEADING_TAGS or is_main(tag, attributes):
        return BoilerplateLevel.NONE
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return BoilerplateLevel.FURNITURE
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    level = max(
        (_classify_by_name(name, tag in ("article", "section")) for name in names),
        default=BoilerplateLevel.NONE,
    )
    return max(level, BoilerplateLevel.HEADER) if tag == "header" else level


@lru_cache(maxsize=4096)
def _classify_by_name(name: str, may_name_a_topic: bool) -> BoilerplateLevel:
    """Classify a class name or id. For example, ``user-comments`` is boilerplate, but ``side-effects`` is only suspect."""
    words = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", name))
    }
    matched_keywords = words & (_BOILERPLATE_WORDS | _TOPIC_WORDS)
    if words & _MODIFIER_WORDS or not (matched_keywords or words & _AMBIGUOUS_WORDS):
        return BoilerplateLevel.NONE
    if words <= matched_keywords | _LAYOUT_WORDS or (
        words & _BOILERPLATE_WORDS and not may_name_a_topic
    ):
        return (
            BoilerplateLevel.HEADER
            if matched_keywords == {"header"}
            else BoilerplateLevel.FURNITURE
        )
    return BoilerplateLevel.SUSPECT
