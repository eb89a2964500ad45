"""Main content extraction from HTML pages using two-pass, rule-based block classification.

The first pass labels the clear cases. Long blocks with high stop word density are content.
Link-heavy blocks, long blocks without stop words, and blocks whose markup indicates boilerplate are
not. The second pass labels each ambiguous block based on its nearest labelled neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from daybook.llm.html_blocks import Block, Element, split_page
from daybook.llm.html_marks import (
    BOILERPLATE_KEYWORDS,
    is_hidden,
    extract_element_keywords,
)
from daybook.llm.text_functions import make_text_udf

# Common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or
    she that the their they this to was we were when which will with would you
    à au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur
    un une
    auch auf das dem den der die ein eine es für im ist mit nicht sich sie und von war zu
    al como con del el las lo los más no para por su una y""".split()
)
# Headings of sections that follow an article, such as comments, in the same languages.
TRAILING_SECTION_PATTERN = re.compile(
    r"(?i)(\d+ )?(reader |user )?(comments|commentaires|kommentare|comentarios)( \(\d+\))?:?"
    r"|1 comment|\d+ (replies|responses)|leave a (comment|reply)|related (articles|posts|stories)"
)
# Keywords that identify a header as part of an article, as in the class "entry-header".
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Tags intended for body text rather than layout.
TEXT_TAGS = HEADINGS | {"blockquote", "dd", "dt", "figcaption", "li", "p", "pre"}


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    min_length: int = 80
    min_stop_word_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML and pages without content yield an empty string. Pages are parsed in full
    regardless of length, depth or malformed markup, and duplicate blocks are retained. Only
    ``html`` is read, so null ids and duplicate rows get no special handling. Empty input returns no
    rows. Other columns are passed through; an existing ``text`` is overwritten. Requires no shuffle.
    """
    extract_udf = make_text_udf(
        lambda batch: [extract_page_text(html, thresholds) for html in batch], "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    blocks, elements = split_page(html)
    boilerplate = _find_boilerplate(blocks, elements)
    labels = {
        index: _classify_block(block, thresholds)
        for index, block in enumerate(blocks)
        if block.element not in boilerplate
    }
    containers = _find_content_containers(blocks, elements, labels)
    content_indices = [
        index
        for container in containers
        for index in _select_content_blocks(blocks, labels, container)
    ]
    return "\n".join(blocks[index].text for index in content_indices)


def _classify_block(block: Block, thresholds: BlockThresholds) -> bool | None:
    """First pass: return whether a block is content, ignoring context, or None if ambiguous."""
    if block.link_density > thresholds.max_link_density:
        # A headline often links to its own page.
        return None if block.element.tag == "h1" and block.element.in_article else False
    if len(block.text) < thresholds.min_length:
        return None
    words = block.text.lower().split()
    stop_word_count = sum(
        word.strip(".,;:!?") in thresholds.stop_words for word in words
    )
    if stop_word_count >= thresholds.min_stop_word_density * len(words):
        return True
    # A paragraph without stop words may be code, a list, or in another language.
    return None if block.element.tag in TEXT_TAGS else False


def _select_content_blocks(
    blocks: list[Block], labels: dict[int, bool | None], container: Element
) -> list[int]:
    """Second pass: return the indices of a container's content blocks, given first-pass labels.

    An ambiguous block takes its neighbours' label when they agree. When they differ, it is content
    if it is a heading for the content or has similar markup. The boundaries of an ``article`` count
    as content. Other containers fall back to their longest paragraph if they have no content.
    """
    labels = {
        index: labels[index]
        for index in range(container.start, container.end)
        if index in labels
    }
    is_article = _is_article(container)
    if not is_article and not any(labels.values()):
        ambiguous = [
            i
            for i in labels
            if labels[i] is None and blocks[i].element.tag in TEXT_TAGS
        ]
        if ambiguous:
            labels[max(ambiguous, key=lambda index: len(blocks[index].text))] = True

    def find_content_neighbours(indices: Iterable[int]) -> dict[int, Element | None]:
        neighbours = {}
        last_content = container if is_article else None
        for index in indices:
            neighbours[index] = last_content
            if labels[index] is not None:
                last_content = blocks[index].element if labels[index] else None
        return neighbours

    before = find_content_neighbours(labels)
    after = find_content_neighbours(reversed(labels))

    def is_content_by_context(index: int) -> bool:
        tag = blocks[index].element.tag
        if after[index] and (before[index] or tag in HEADINGS):
            return True
        neighbour = before[index] or after[index]
        if is_article:
            return tag in TEXT_TAGS or (
                neighbour is not None and not blocks[index].link_density
            )
        if neighbour is None or not (neighbour.parent or neighbour).holds(index):
            return False
        return tag in TEXT_TAGS or (
            tag == neighbour.tag and not blocks[index].link_density
        )

    return [
        i
        for i, label in labels.items()
        if label or (label is None and is_content_by_context(i))
    ]


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Find hidden elements, trailing sections and boilerplate markup, including descendants.

    A nested article is treated as a comment. Boilerplate keywords are ignored on elements that wrap
    the headline and most of the page's text, and on the headings in an article header.
    """
    wrappers = _find_page_wrappers(blocks, elements)
    trailing_elements = _find_trailing_sections(blocks, elements)
    boilerplate, article_headers = set(), set()
    for element in elements[1:]:
        parent = element.parent
        keywords = extract_element_keywords(element.tag, element.attributes)
        boilerplate_matches = keywords & BOILERPLATE_KEYWORDS
        is_excluded = (
            element in trailing_elements
            or is_hidden(element.attributes)
            or (element.tag == "article" and parent.in_article)
        )
        if parent in boilerplate:
            boilerplate.add(element)
        elif element in wrappers:
            continue
        elif is_excluded or boilerplate_matches - {"header"}:
            boilerplate.add(element)
        elif parent in article_headers or boilerplate_matches:
            belongs_to_article = (
                parent in article_headers or parent.in_article or parent.in_main
            )
            if not (belongs_to_article or keywords & ARTICLE_WORDS):
                boilerplate.add(element)
            elif element.tag not in HEADINGS:
                article_headers.add(element)
    return boilerplate | article_headers


def _find_page_wrappers(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Find elements that contain most of the page's text and either a headline or ``main``."""
    prefix_sums = [
        0,
        *accumulate(len(block.text) * (1 - block.link_density) for block in blocks),
    ]
    ancestors = set()
    for element in (e for e in elements if e.tag == "h1" or e.is_main):
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return {
        e
        for e in ancestors
        if prefix_sums[e.end] - prefix_sums[e.start] > prefix_sums[-1] / 2
    }


def _find_trailing_sections(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find headings like "3 Comments" and later siblings, up to an equal or higher-level heading."""
    trailing_elements = set()
    heading_tag_by_parent = {}
    for element in elements:
        is_heading = element.tag in HEADINGS and element.start < element.end
        if is_heading and element.tag <= heading_tag_by_parent.get(
            element.parent, "h6"
        ):
            heading_tag_by_parent.pop(element.parent, None)
            if element.tag != "h1" and TRAILING_SECTION_PATTERN.fullmatch(
                blocks[element.start].text
            ):
                heading_tag_by_parent[element.parent] = element.tag
        if element.parent in heading_tag_by_parent:
            trailing_elements.add(element)
    return trailing_elements


def _find_content_containers(
    blocks: list[Block], elements: list[Element], labels: dict[int, bool | None]
) -> list[Element]:
    """Find the main content containers, to exclude prose in unmarked comments and sidebars.

    Prefer the ``article`` containing the headline. Otherwise, find the element whose own paragraphs
    have the most candidate text. If it is inside an article, return all articles except teasers,
    which start with a link. If not, return the smallest element containing both it and the
    top-level headings, falling back to ``main``.
    """
    candidate_indices = [index for index, label in labels.items() if label is not False]

    def find_common_ancestors(tag: str) -> list[Element]:
        matches = [
            index for index in candidate_indices if blocks[index].element.tag == tag
        ]
        return (
            [e for e in elements if e.holds(matches[0]) and e.holds(matches[-1])]
            if matches
            else []
        )

    headline_ancestors = find_common_ancestors("h1")
    if headline_articles := list(filter(_is_article, headline_ancestors)):
        return headline_articles[:1]

    text_lengths = Counter()
    for index in candidate_indices:
        element, text = blocks[index].element, blocks[index].text
        text_lengths[element.parent if element.tag in TEXT_TAGS else element] += len(
            text
        )
    top_candidate = max(text_lengths, key=text_lengths.get, default=elements[0])

    def contains_top_candidate(element: Element) -> bool:
        return element.start <= top_candidate.start and top_candidate.end <= element.end

    articles = []
    for element in filter(_is_article, elements):
        if not articles or articles[-1].end <= element.start:
            articles.append(element)
    if any(map(contains_top_candidate, articles)):
        return [
            e
            for e in articles
            if contains_top_candidate(e) or labels.get(e.start) is not False
        ]
    containers = (
        headline_ancestors
        or find_common_ancestors("h2")
        or [e for e in elements if e.is_main]
    )
    return list(filter(contains_top_candidate, containers))[-1:] or elements[:1]
