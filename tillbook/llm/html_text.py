"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Articles have a high text-to-tag ratio. Per-line ratios are smoothed with a Gaussian kernel, and
two-means clustering finds the threshold above which lines count as dense. The dense lines identify
the page region containing the article, so its headings and short paragraphs are also retained.
"""

from collections import Counter
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame

from tillbook.llm.documents import decode_utf8, utf8
from tillbook.llm.html_lines import HEADINGS, Element, Line, parse_lines
from tillbook.llm.tasks import other_columns, with_computed_columns

_KERNEL_RADIUS = 2
_KERNEL = np.exp(-0.5 * np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) ** 2)
_ARTICLE_TAGS = ("article", "main")
# Score multiplier for a region that is tagged as the article or has its title.
_ARTICLE_BONUS = 8
# A non-paragraph line with at least this link density is treated as a menu entry.
_MENU_LINK_DENSITY = 0.6
# Text below this fraction of an article is treated as a short lead or an insert, not body text.
_MINOR_SHARE = 1 / 3
_LEAD_LINES = 2


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its main ``text`` and the text's length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed to a single
    space, and blocks are separated by a blank line.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Rows are processed independently, so duplicates are preserved.
    """

    def extract_page(html: bytes) -> tuple:
        text = extract_main_text(decode_utf8(html))
        return text, len(text)

    passthrough_cols = other_columns(pages, "html")
    return with_computed_columns(
        pages,
        extract_page,
        [utf8("html")],
        "text string, n_chars long",
        passthrough_cols,
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    is_content = _content_mask(lines, elements)
    if not is_content.any():
        return ""
    non_link_chars = (
        np.array([max(1, len(line.text) - line.link_chars) for line in lines])
        * is_content
    )
    ratios = non_link_chars / [max(1, line.tags) for line in lines]
    smoothed = gaussian_smooth(np.log1p(ratios))
    is_dense = is_content & (smoothed >= two_means_threshold(smoothed[is_content]))
    in_article = _article_region(lines, elements, non_link_chars * is_dense, is_content)
    return "\n\n".join(lines[i].text for i in np.flatnonzero(in_article & is_content))


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth values with a Gaussian kernel, zero-padding both ends."""
    return np.convolve(values, _KERNEL / _KERNEL.sum())[_KERNEL_RADIUS:-_KERNEL_RADIUS]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary, with the lower centroid fixed at zero."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _coverage_mask(elements: list[Element], n_lines: int) -> np.ndarray:
    """Return a mask of the lines contained in any of the given elements."""
    opened = np.bincount([element.first for element in elements] + [n_lines])
    closed = np.bincount([element.end for element in elements] + [n_lines])
    return (opened - closed).cumsum()[:-1] > 0


def _content_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines that are neither boilerplate nor menu entries."""
    tags = np.array([line.element.tag for line in lines], str)
    cum_titles, cum_paragraphs = (
        np.append(0, np.cumsum(tags == tag)) for tag in ("h1", "p")
    )
    in_article = _coverage_mask(
        [e for e in elements if e.tag in _ARTICLE_TAGS], len(lines)
    )

    boilerplate, article_headers = [], []
    for element in (e for e in elements if e.is_furniture and e.first < e.end):
        is_header = element.tag == "header" or "header" in element.classes
        has_title = cum_titles[element.end] > cum_titles[element.first]
        has_most_text = (
            2 * (cum_paragraphs[element.end] - cum_paragraphs[element.first])
            > cum_paragraphs[-1]
        )
        if is_header and in_article[element.first]:
            article_headers.append(element)
        # A form or a misleadingly named block may wrap the whole page.
        elif is_header or not (has_title and has_most_text):
            boilerplate.append(element)

    is_heading = np.isin(tags, list(HEADINGS))
    is_link_dense = np.array(
        [line.link_chars >= _MENU_LINK_DENSITY * len(line.text) for line in lines], bool
    )
    is_aside = (is_link_dense & (tags != "p")) | _coverage_mask(
        article_headers, len(lines)
    )
    return ~_coverage_mask(boilerplate, len(lines)) & (is_heading | ~is_aside)


def _article_region(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    is_content: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the region with the best dense-text score, including its intro."""
    regions = _assign_regions(elements)
    line_regions = [regions[line.element] for line in lines]
    content_indices = np.flatnonzero(is_content).tolist()
    scores = Counter()
    for i in content_indices:
        # An explicitly tagged article counts even if it is too short to be dense.
        has_article_tag = line_regions[i].tag in _ARTICLE_TAGS
        scores[line_regions[i]] += (
            len(lines[i].text) if has_article_tag else dense_chars[i]
        )
    intros = _find_intro_lines(lines, line_regions, content_indices, scores)

    def score_region(region: Element) -> int:
        n_signals = (
            (region.tag == "article")
            + (region.tag in _ARTICLE_TAGS)
            + (region in intros)
        )
        return scores[region] * _ARTICLE_BONUS**n_signals

    best_region = max(scores, key=score_region)
    in_region = np.array([region is best_region for region in line_regions])
    if best_region.tag not in _ARTICLE_TAGS:
        in_region = _infer_article_mask(
            lines, best_region, in_region & is_content, dense_chars
        )
    in_region[intros.get(best_region, [])] = True
    return in_region


def _find_intro_lines(
    lines: list[Line],
    line_regions: list[Element],
    content_indices: list[int],
    scores: Counter,
) -> dict[Element, list[int]]:
    """Map each region that follows a title to the line indices of the title and any short lead."""
    intros = {}
    for pos, title_idx in enumerate(content_indices):
        if lines[title_idx].element.tag != "h1":
            continue
        lookahead, title_region = (
            content_indices[pos : pos + _LEAD_LINES + 2],
            line_regions[title_idx],
        )
        intro = list(takewhile(lambda i: line_regions[i] is title_region, lookahead))
        body_region = (
            line_regions[lookahead[len(intro)]]
            if len(intro) < len(lookahead)
            else title_region
        )
        is_lead = (
            body_region.end <= title_region.end
            and scores[title_region] < _MINOR_SHARE * scores[body_region]
        )
        if len(intro) == 1 or is_lead:
            intros[body_region] = intro
        else:
            intros[title_region] = [title_idx]
    return intros


def _infer_article_mask(
    lines: list[Line], region: Element, in_region: np.ndarray, dense_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of a region's lines and the dense lines between them.

    Text directly inside another ``div`` is excluded if its class has only a minor share of the text.
    """
    indices = np.flatnonzero(in_region)
    is_candidate = in_region.copy()
    is_candidate[indices[0] : indices[-1]] |= dense_chars[indices[0] : indices[-1]] > 0
    div_classes = [
        e.classes if e.tag == "div" and e is not region else None for *_, e in lines
    ]
    chars_by_class = Counter()
    for i in np.flatnonzero(is_candidate):
        chars_by_class[div_classes[i]] += len(lines[i].text)
    min_chars = _MINOR_SHARE * chars_by_class.total()
    return is_candidate & [
        div_class is None or chars_by_class[div_class] >= min_chars
        for div_class in div_classes
    ]


def _assign_regions(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its region: its enclosing article, or else its container.

    Sections and containers with a class share a region if their parent region, tag and class match.
    """
    regions, first_by_key = {}, {}
    for element in elements:
        parent_region = regions.get(element.parent)
        starts_region = element.is_container and (
            element.has_blocks or element.end > element.first + 1
        )
        if parent_region is None or element.tag in _ARTICLE_TAGS:
            regions[element] = element
        elif parent_region.tag in _ARTICLE_TAGS or not starts_region:
            regions[element] = parent_region
        elif element.classes or element.tag == "section":
            key = parent_region, element.tag, element.classes
            regions[element] = first_by_key.setdefault(key, element)
        else:
            regions[element] = element
    return regions
