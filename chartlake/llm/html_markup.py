"""Classify HTML elements by their tags, ARIA roles, classes and ids."""

import re
from dataclasses import dataclass

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object search select "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright crumbs disclaimer discussion foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond responses share sharing side "
    "sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
# Class name prefixes that describe a page's state or topic, as in "has-sidebar".
_STATE_WORDS = frozenset("category has is no tag with without".split())

_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Markup:
    """A start tag's first class, id, boilerplate markers, and visibility and semantic flags."""

    style_class: str
    identifier: str
    furniture: frozenset[str]
    is_hidden: bool
    is_link: bool
    is_article: bool
    is_main: bool


def parse_markup(tag: str, attributes: str) -> Markup:
    """Parse a lowercase tag name and its raw attribute string into a ``Markup``."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    role = attrs.get("role", "").lower()
    boilerplate_markers = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_ROLES & {role}
    if tag not in ("html", "body"):
        for name in [*classes, attrs.get("id", "")]:
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in _STATE_WORDS:
                boilerplate_markers |= _BOILERPLATE_WORDS.intersection(words)
    is_invisible = bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    return Markup(
        style_class=classes[0] if classes else "",
        identifier=attrs.get("id", ""),
        furniture=boilerplate_markers,
        is_hidden=is_invisible
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true",
        is_link=tag == "a" and "href" in attrs,
        is_article="article" in (tag, role),
        is_main="main" in (tag, role) or attrs.get("itemprop") == "articleBody",
    )
