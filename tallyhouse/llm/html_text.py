"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed along the page and split into a low and a high cluster, with the high cluster
marking the content. Its highest-scoring container determines which element holds the article. Every dense region in
that element is kept and extended to its container's boundaries, along with the lines between regions, so that headings
and short paragraphs are preserved.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyhouse.llm.batches import lengths_to_offsets, slice_batches_by_bytes
from tallyhouse.llm.html_lines import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    parse_lines,
)

# Multiplier applied to a line's ratio for each content hint from its element or the headline.
_HINT_WEIGHT = 4
_LINK_DENSITY_THRESHOLD = 0.6
_HTML_BYTES_PER_BATCH = 4 << 20


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Apply :func:`extract_article_text` to each page's full ``html``, without a shuffle.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Pages that are null, empty or have no article yield empty
    text. Null ids, null URLs and duplicate rows pass through. Invalid UTF-8 becomes U+FFFD. Other columns are not read.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html", _HTML_BYTES_PER_BATCH):
            sources = batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()
            texts = [
                extract_article_text(source.decode("utf-8-sig", "replace"), sigma)
                for source in sources
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(
        extract_batches, pages.toDF("page_id", "url", "text").schema
    ).withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Return the article's text blocks in order, joined by spaces. ``sigma`` is the smoothing width in lines.

    Character references are decoded and whitespace is collapsed. If articles tie on score, the first is used.
    """
    lines, elements = parse_lines(html)
    plain_chars = np.array(
        [len(line.text) - line.link_chars for line in lines], np.int64
    )
    is_boilerplate = _boilerplate_mask(lines, elements, plain_chars)
    containers = _find_line_containers(lines, elements)
    weights = (
        plain_chars
        * ~is_boilerplate
        * _HINT_WEIGHT ** _count_content_hints(lines, elements, containers)
    )
    if not weights.any():
        return ""
    tag_counts = np.array([max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(weights / tag_counts, sigma)
    is_dense = smoothed >= min(cluster_threshold(smoothed), smoothed[weights > 0].max())
    is_prose = _prose_mask(plain_chars * ~is_boilerplate / tag_counts, sigma)
    in_article = _article_mask(
        lines, elements, containers, weights * is_dense, is_prose, is_boilerplate
    )
    return " ".join(
        lines[i].text
        for i in _prepend_headline(lines, np.flatnonzero(in_article), is_boilerplate)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in an exact k-means clustering of ``values`` with k=2."""
    ordered = np.sort(values)
    lower_counts = np.arange(1, len(ordered))
    between_variance = np.cumsum(ordered[:-1] - ordered.mean()) ** 2 / (
        lower_counts * lower_counts[::-1]
    )
    return ordered[between_variance.argmax() + 1] if len(ordered) > 1 else ordered[0]


def _prose_mask(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Flag lines whose unsmoothed ratio, boosted by one hint, would reach the high cluster computed without hints.

    This recovers article sections that were pushed into the low cluster by hints on another section.
    """
    return (ratios > 0) & (
        ratios * _HINT_WEIGHT >= cluster_threshold(gaussian_smooth(ratios, sigma))
    )


def _coverage_mask(n_lines: int, elements: Iterable[Element]) -> np.ndarray:
    """Flag lines contained in any of the elements."""
    deltas = [0] * (n_lines + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.stop] -= 1
    return np.cumsum(deltas)[:-1] > 0


def _boilerplate_mask(
    lines: list[Line], elements: list[Element], plain_chars: np.ndarray
) -> np.ndarray:
    """Flag lines in boilerplate such as menus, ads and comments, based on markup or link density.

    Some pages wrap everything in a form, a container named after its sidebar or an unclosed menu. Such a wrapper is
    exempt if it contains the ``main`` element, or the headline and most of the text. Headings in an article's own
    header are preserved.
    """
    cum_plain = lengths_to_offsets(plain_chars).tolist()
    cum_links = lengths_to_offsets([line.link_chars for line in lines]).tolist()
    cum_h1 = lengths_to_offsets([line.element.tag == "h1" for line in lines]).tolist()
    h1_articles = [
        el
        for el in elements
        if el.tag == "article" and cum_h1[el.stop] > cum_h1[el.start]
    ]
    main_ancestors = _collect_with_ancestors(el for el in elements if el.tag == "main")
    article_ancestors = _collect_with_ancestors(h1_articles[:1])

    def is_boilerplate(element: Element) -> bool:
        n_plain, n_linked, n_h1 = (
            sums[element.stop] - sums[element.start]
            for sums in (cum_plain, cum_links, cum_h1)
        )
        has_most_text = 2 * n_plain > cum_plain[-1]
        if (
            element.tag in ("", "html", "body")
            or element in main_ancestors
            or (has_most_text and element in article_ancestors)
        ):
            return False
        if element.is_furniture:
            may_be_wrapper = element.tag == "article" or (
                element.tag in ("div", "section", "form") and n_h1
            )
            return not (may_be_wrapper and has_most_text)
        is_container = element.tag in (
            "ul",
            "ol",
        ) or element.tag not in TEXT_BLOCK_TAGS | {"td"}
        return (
            is_container
            and n_linked > _LINK_DENSITY_THRESHOLD * (n_plain + n_linked)
            and not has_most_text
        )

    mask = _coverage_mask(len(lines), filter(is_boilerplate, elements))
    for heading in (
        el
        for el in elements
        if el.tag in HEADING_TAGS and _is_article_header(el.parent)
    ):
        mask[heading.start : heading.stop] = mask[
            heading.parent.parent.start : heading.parent.parent.stop
        ].all()
    return mask | _nested_article_mask(lines, elements, plain_chars * ~mask)


def _nested_article_mask(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines in nested ``article`` elements, the HTML convention for reader comments.

    A nested article counts only if text precedes it in the outer article. A single nested article with most of the text
    is treated as the body instead. Containers with only comments and headings are also flagged.
    """
    char_counts = char_counts * np.array(
        [line.element.tag not in HEADING_TAGS for line in lines], bool
    )
    cum_chars = lengths_to_offsets(char_counts).tolist()
    outer_articles = {elements[0]: None}
    for element in elements[1:]:
        outer_articles[element] = (
            element.parent
            if element.parent.tag == "article"
            else outer_articles[element.parent]
        )
    nested = {
        el: outer
        for el, outer in outer_articles.items()
        if outer and el.tag == "article"
    }
    nested_counts = Counter(nested.values())

    def is_comment(element: Element) -> bool:
        outer = nested[element]
        n_chars = cum_chars[element.stop] - cum_chars[element.start]
        is_body = (
            nested_counts[outer] == 1
            and 2 * n_chars > cum_chars[outer.stop] - cum_chars[outer.start]
        )
        return cum_chars[element.start] > cum_chars[outer.start] and not is_body

    comments = list(filter(is_comment, nested))
    cum_non_comment = lengths_to_offsets(
        char_counts * ~_coverage_mask(len(lines), comments)
    ).tolist()
    containers = [
        el.parent
        for el in comments
        if cum_non_comment[el.parent.start] == cum_non_comment[el.parent.stop]
    ]
    return _coverage_mask(len(lines), comments + containers)


def _is_article_header(element: Element) -> bool:
    return (
        element.tag == "header" or "header" in element.classes
    ) and element.parent.is_content


def _find_line_containers(lines: list[Line], elements: list[Element]) -> list[Element]:
    """Return each line's nearest layout container, skipping paragraph-level elements."""
    containers = {}
    for element in elements:
        is_paragraph = (
            element.tag in TEXT_BLOCK_TAGS
            or _is_line_wrapper(element)
            or _follows_unclosed_div(lines, element)
        )
        containers[element] = containers[element.parent] if is_paragraph else element
    return [containers[line.element] for line in lines]


def _is_line_wrapper(element: Element) -> bool:
    return (
        element.tag == "div"
        and element.stop - element.start == 1
        and not element.is_content
    )


def _follows_unclosed_div(lines: list[Line], element: Element) -> bool:
    """Return whether a ``div`` spans all but the first line of a same-class parent ``div``, likely left unclosed."""
    parent = element.parent
    if (
        element.tag != "div"
        or (parent.tag, parent.classes) != ("div", element.classes)
        or element.start == element.stop
    ):
        return False
    spans_remainder = _span(element) == (parent.start + 1, parent.stop)
    return (
        spans_remainder
        and lines[parent.start].element is parent
        and lines[element.start].element is element
    )


def _count_content_hints(
    lines: list[Line], elements: list[Element], containers: list[Element]
) -> np.ndarray:
    """Count each line's hints: being in an element marked as content, in an ``article`` or in a headline's container."""
    h1_containers = {
        el
        for line, el in zip(lines, containers, strict=True)
        if line.element.tag == "h1"
    }
    in_content = _coverage_mask(len(lines), [el for el in elements if el.is_content])
    in_article = _coverage_mask(
        len(lines), [el for el in elements if el.tag == "article"]
    )
    return (
        np.array([el in h1_containers for el in containers], np.int64)
        + in_content
        + in_article
    )


def _article_mask(
    lines: list[Line],
    elements: list[Element],
    containers: list[Element],
    scores: np.ndarray,
    is_prose: np.ndarray,
    is_boilerplate: np.ndarray,
) -> np.ndarray:
    """Flag the lines of the article around the container with the most dense text, as measured by ``scores``.

    The core is the enclosing ``article`` element, or else the paragraphs of that container and its matching sibling
    sections. The article runs from the first to the last line in either the core or :func:`_extra_section_mask`.
    """
    dense_indices = np.flatnonzero(scores)
    container_scores = Counter()
    dense_counts = Counter(containers[i] for i in dense_indices)
    for i in dense_indices:
        container_scores[containers[i]] += scores[i]
    top_container = max(container_scores, key=container_scores.get)
    wrapper_classes = _get_wrapper_classes(lines, elements)
    body_classes = wrapper_classes[
        max(
            (i for i in dense_indices if containers[i] is top_container),
            key=scores.item,
        )
    ]
    # Lines wrapped differently from the article's paragraphs are outliers. Those with a link and little text are ads.
    is_outlier = np.array(
        [classes not in (None, body_classes) for classes in wrapper_classes]
    )
    is_ad = is_outlier & ~is_prose & np.array([line.link_chars > 0 for line in lines])
    is_boilerplate = is_boilerplate | is_ad
    if article := next(
        (el for el in _iter_self_and_ancestors(top_container) if el.tag == "article"),
        None,
    ):
        in_core = _coverage_mask(len(lines), [article]) & ~is_boilerplate
    else:
        *_, outer = (
            el
            for el in _iter_self_and_ancestors(top_container)
            if _span(el) == _span(top_container)
        )
        dense_spans = {_span(el) for el, count in dense_counts.items() if count > 1}
        sections = [
            el
            for el in elements
            if el is outer or _is_continuation(outer, el, dense_spans)
        ]
        dense_spans |= {_span(el) for el in sections}
        in_dense_container = np.array([_span(el) in dense_spans for el in containers])
        in_core = (
            _coverage_mask(len(lines), sections)
            & ~is_boilerplate
            & ~is_outlier
            & in_dense_container
        )
    if (in_core | is_boilerplate).all():
        return in_core

    in_content, in_scope, is_nearby = _article_scope_masks(
        lines, top_container, in_core, is_boilerplate
    )
    is_text = ~is_boilerplate & ~_byline_comment_mask(containers, is_prose, is_ad)
    is_body_text = is_text & (is_prose | (in_scope & (scores > 0)))
    is_paragraph = is_text & ~is_outlier & is_nearby
    selected = np.flatnonzero(
        in_core
        | _extra_section_mask(
            lines, containers, is_body_text, is_paragraph, in_content, in_scope
        )
    )
    mask = ~is_boilerplate
    mask[: selected[0]] = mask[selected[-1] + 1 :] = False
    return mask


def _article_scope_masks(
    lines: list[Line],
    top_container: Element,
    in_core: np.ndarray,
    is_boilerplate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three increasingly broad line masks around ``top_container``: marked as content, in scope, and nearby.

    The scope is the ``article`` element containing the headline, if any. Otherwise it is the wider of the headline's
    container and ``main`` (or the outermost container marked as content). Lines between the headline and the core are
    also in scope. Unless the markup shows where the article ends, the nearby mask extends to the end of the page.
    """
    ancestors = [
        el
        for el in _iter_self_and_ancestors(top_container)
        if el.tag not in ("", "html", "body")
    ]
    content_roots = [el for el in ancestors if el.tag == "main"][:1] or [
        el for el in ancestors if el.is_content
    ][-1:]
    h1_index, earliest_start = _find_article_start(
        lines, in_core, is_boilerplate, _coverage_mask(len(lines), content_roots)
    )
    h1_ancestors = [
        el
        for el in ancestors
        if h1_index is not None and el.start <= h1_index < el.stop
    ]
    # A container that spans every line, including those before the headline, is just the page body.
    is_body = _span(top_container) == (0, len(lines)) and h1_index != 0
    scope_roots = [el for el in h1_ancestors if el.tag == "article"][:1]
    scope_roots = scope_roots or content_roots + [
        el for el in h1_ancestors[:1] if not (el is top_container and is_body)
    ]

    in_scope = _coverage_mask(len(lines), scope_roots)
    if h1_index is not None:
        in_scope[h1_index : in_core.argmax()] = True
    is_nearby = in_scope.copy()
    if not any(
        el.tag in ("main", "article") or (el.is_content and el in h1_ancestors)
        for el in scope_roots
    ):
        is_nearby[earliest_start:] = True
    return (
        _coverage_mask(len(lines), [el for el in scope_roots if el.is_content]),
        in_scope,
        is_nearby,
    )


def _find_article_start(
    lines: list[Line],
    in_core: np.ndarray,
    is_boilerplate: np.ndarray,
    in_content: np.ndarray,
) -> tuple[int | None, int]:
    """Return the line index of the core's headline (or None) and the earliest index at which the article may start.

    An ``h1`` outside the marked content is treated as the site name if a menu and then another heading lead to the core.
    """
    start = int(in_core.argmax())
    is_headline = (
        np.array([line.element.tag == "h1" for line in lines]) & ~is_boilerplate
    )
    h1_index = next(
        iter(
            [
                *np.flatnonzero(is_headline & in_core),
                *np.flatnonzero(is_headline[:start])[::-1],
            ]
        ),
        None,
    )
    if h1_index is None:
        return None, 0
    menu_index = next(
        (
            i
            for i in range(h1_index, start)
            if is_boilerplate[i] and lines[i].link_chars
        ),
        None,
    )
    if menu_index is not None and not in_content[h1_index]:
        if any(
            lines[i].element.tag in HEADING_TAGS and not is_boilerplate[i]
            for i in range(menu_index, start + 1)
        ):
            return None, h1_index + 1
    while h1_index and is_headline[h1_index - 1]:
        h1_index -= 1
    return h1_index, int(is_headline.argmax())


def _byline_comment_mask(
    containers: list[Element], is_prose: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    """Flag lines in reader comments, detected as repeated containers with a linked byline and one paragraph."""
    paragraph_counts = Counter(
        el for el in compress(containers, is_prose) if is_linked[el.start]
    )
    signature_counts = Counter(
        (el.tag, el.classes) for el, count in paragraph_counts.items() if count == 1
    )
    comments = {
        el for el in paragraph_counts if signature_counts[el.tag, el.classes] > 1
    }
    return np.array([el in comments for el in containers])


def _extra_section_mask(
    lines: list[Line],
    containers: list[Element],
    is_body_text: np.ndarray,
    is_paragraph: np.ndarray,
    in_content: np.ndarray,
    in_scope: np.ndarray,
) -> np.ndarray:
    """Flag the paragraphs of article sections, plus any headlines and body text in the article's scope.

    A container with a body text paragraph is a section. Outside the scope it also needs a second paragraph or a heading,
    to rule out single-paragraph notices. Where the scope is marked as content, several short lines are enough.
    """
    is_heading = np.array([line.element.tag in HEADING_TAGS for line in lines])
    is_headline = np.array([line.element.tag == "h1" for line in lines]) & is_paragraph
    evidence_counts = Counter(
        compress(containers, is_paragraph & (is_body_text | is_heading | in_content))
    )
    is_certain = (is_body_text & in_scope) | (
        in_content & np.array([el.is_content for el in containers])
    )
    candidates = np.flatnonzero(
        is_paragraph & (is_body_text | in_content) & ~is_heading
    )
    sections = {
        containers[i]
        for i in candidates
        if is_certain[i] or evidence_counts[containers[i]] > 1
    }
    in_section = is_paragraph & np.array([el in sections for el in containers])
    return in_section | (in_scope & np.where(is_heading, is_headline, is_body_text))


def _span(element: Element) -> tuple[int, int]:
    return element.start, element.stop


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _get_wrapper_classes(
    lines: list[Line], elements: list[Element]
) -> list[str | None]:
    """Return the classes of each line's single-line wrapper ``div``, or None for headings and unwrapped lines."""
    classes = {}
    for element in elements:
        if _is_line_wrapper(element) and not _follows_unclosed_div(lines, element):
            classes[element] = element.classes
        elif element.tag in TEXT_BLOCK_TAGS:
            classes[element] = classes.get(element.parent)
    return [
        None if line.element.tag in HEADING_TAGS else classes.get(line.element)
        for line in lines
    ]


def _is_continuation(
    section: Element, other: Element, dense_spans: set[tuple[int, int]]
) -> bool:
    """Return whether ``other`` is a sibling section of the same article. If classless, it must be in ``dense_spans``."""
    is_matching_sibling = (other.parent, other.tag, other.classes) == (
        section.parent,
        section.tag,
        section.classes,
    )
    return is_matching_sibling and (
        bool(section.classes) or _span(other) in dense_spans
    )


def _prepend_headline(
    lines: list[Line], selected: np.ndarray, is_boilerplate: np.ndarray
) -> list[int]:
    """Return the selected line indices, prepending any headline just before them if they do not include one."""
    if not len(selected) or any(lines[i].element.tag == "h1" for i in selected):
        return selected.tolist()
    preceding = np.flatnonzero(~is_boilerplate[: selected[0]])[-2:]
    return [i for i in preceding if lines[i].element.tag == "h1"] + selected.tolist()
