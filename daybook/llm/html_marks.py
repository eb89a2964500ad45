"""Extract boilerplate signals from an HTML element's tag, classes, id, role and visibility."""

import re
from collections.abc import Mapping

AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored".split()
)
# Keywords that identify boilerplate around the main content.
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """aside banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo
    cookie cookies copyright dialog disqus footer form gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup related replies reply share sidebar social
    subscribe widget""".split()
)
# Classes such as "has-sidebar" or "tag-cookies" give an element's state or topic, not its purpose.
_STATE_OR_TOPIC_PATTERN = re.compile(
    r"(has|no|with|without|tag|category)[-_].*|.*[-_](open|closed|enabled|disabled|free)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


def extract_element_keywords(
    tag: str, attributes: Mapping[str, str | None]
) -> frozenset[str]:
    """Return the lowercase keywords that describe an element's purpose."""
    if not attributes:
        return frozenset(tag.split("-"))
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    tokens = [
        token
        for token in attribute_text.split()
        if not _STATE_OR_TOPIC_PATTERN.fullmatch(token)
    ]
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join([tag, *tokens]))
    # An aria-label may be an entire headline, so treat it as a single keyword.
    return frozenset(map(str.lower, [*words, attributes.get("aria-label") or tag]))


def is_hidden(attributes: Mapping[str, str | None]) -> bool:
    """Return whether an element is hidden by its ``hidden`` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
