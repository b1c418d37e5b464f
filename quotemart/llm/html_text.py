"""Main-text extraction from HTML using text-to-tag ratios (Weninger et al., "CETR", 2010).

Content has a high text-to-tag ratio and boilerplate has a low one. The ratio is computed per line,
smoothed with a Gaussian kernel, and clustered to find the threshold above which a line is content.
The content region is then expanded to its enclosing elements, so that an article keeps its headings
and short paragraphs. Link text and text in elements marked as menus, adverts or comments do not
count towards the ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quotemart.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from quotemart.llm.words import map_chunks, prefix_sums

# Standard deviation of the Gaussian smoothing kernel, in lines.
SMOOTHING = 1.0
KMEANS_ITERATIONS = 20
# Elements that can contain an article, and the subset that explicitly marks main content.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
# These elements are treated as menus if their share of non-link text is below MENU_PROSE_SHARE.
LIST_TAGS = frozenset("div dl ol section table ul".split())
MENU_PROSE_SHARE = 0.2
# Content length, excluding the title, that counts as an article rather than a summary,
# regardless of page size.
ARTICLE_CHARACTERS = 400
# Minimum number of inline elements (author and timestamp) in the byline of a user post.
BYLINE_ELEMENTS = 2


def with_main_text(pages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Extract the main text of ``html`` into a ``text`` column, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, yield an empty string. Long
    pages are not truncated, and malformed markup is parsed on a best-effort basis. Rows are
    processed independently, so duplicates are preserved and empty input gives an empty result.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        texts = [extract_main_text(html or "", smoothing) for html in chunk.to_pylist()]
        return pa.array(texts, pa.string())

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return map_chunks(extract_chunk, html)

    return pages.withColumn("text", main_text_udf("html"))


def extract_main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    page = _Page(lines, elements)
    eligible = page.outside_furniture()
    eligible &= page.declared_content(*page.cluster(eligible, smoothing), eligible)
    content_chars, is_long = page.cluster(eligible, smoothing)
    if not content_chars.any():
        return ""
    region = page.region_around(content_chars, is_long, eligible) & eligible
    return "\n".join(line.text for line, in_region in zip(lines, region) if in_region)


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def content_threshold(ratios: np.ndarray) -> float:
    """Compute the content threshold using k-means with k=3 and one centroid fixed at 0.

    Lines closer to either of the other two centroids are content.
    """
    if not len(ratios):
        return 0.0
    centroids = np.array([ratios.mean(), ratios.max()])
    for _ in range(KMEANS_ITERATIONS):
        labels = np.searchsorted([centroids[0] / 2, centroids.mean()], ratios)
        counts = np.bincount(labels, minlength=3)[1:]
        sums = np.bincount(labels, ratios, 3)[1:]
        previous = centroids
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
        if (centroids == previous).all():
            break
    return centroids[0] / 2


class _Page:
    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines = lines
        self.elements = elements
        self.prose = np.array([line.prose for line in lines])
        self.is_title = np.array([line.block == "h1" for line in lines])
        self.tags = np.maximum([line.tags for line in lines], 1)
        self.containers = [
            e for e in elements if e.tag in CONTAINER_TAGS and e.end - e.first > 1
        ]

    def cluster(
        self, eligible: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the content character count per line and a mask of long lines.

        A line is long if its non-link length alone exceeds the content threshold.
        """
        non_link_chars = self.prose * eligible
        ratios = smooth(non_link_chars / self.tags, smoothing)
        threshold = content_threshold(ratios[eligible])
        return non_link_chars * (ratios >= threshold), non_link_chars > threshold

    def outside_furniture(self) -> np.ndarray:
        """Return a mask of the lines outside menus and elements marked as boilerplate.

        A marked container that holds the title or the ``main`` element and most of the non-link
        text is treated as a page wrapper (e.g. a form or a ``has-sidebar`` layout) and kept. A
        title in an article's header is also kept.
        """
        sum_non_link = _make_range_sum(self.prose)
        count_titles = _make_range_sum(self.is_title)
        sum_length = _make_range_sum(np.array([len(line.text) for line in self.lines]))
        mains = [e for e in self.elements if e.tag == "main"][:1]

        def is_boilerplate(element: Element) -> bool:
            if element.tag in LIST_TAGS and sum_non_link(
                element
            ) < MENU_PROSE_SHARE * sum_length(element):
                return not count_titles(element) or element.furniture
            if not (element.furniture and element.tag in CONTAINER_TAGS):
                return element.furniture
            has_main = any(
                element.first <= m.first and m.end <= element.end for m in mains
            )
            return not (
                (count_titles(element) or has_main)
                and 2 * sum_non_link(element) > self.prose.sum()
            )

        boilerplate = [e for e in self.elements if is_boilerplate(e)]
        in_article = self._inside([e for e in self.elements if e.tag == "article"])
        excluded = self._inside(
            [e for e in boilerplate if not count_titles(e) or e.tag == "aside"]
        )
        return ~self._inside(boilerplate) | (self.is_title & in_article & ~excluded)

    def declared_content(
        self, content_chars: np.ndarray, is_long: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the lines in ``article`` and ``main`` elements, excluding teasers.

        Falls back to all eligible lines if there are no such elements, or if clustering locates
        the main content elsewhere.
        """
        sum_non_link = _make_range_sum(self.prose * eligible)
        count_titles = _make_range_sum(self.is_title & eligible)
        min_chars = (self.prose * eligible).sum() / 4
        declared = [e for e in self.elements if e.tag in MAIN_CONTENT_TAGS]
        declared = [e for e in declared if sum_non_link(e) or e.first == e.end]
        if len(declared) > 1:
            declared = [
                e
                for e in declared
                if e.tag == "main" or count_titles(e) or sum_non_link(e) >= min_chars
            ]
        inside = self._inside(declared)
        use_declared = declared and not self._is_outdone(
            inside, eligible & ~inside, content_chars, is_long
        )
        return inside if use_declared else eligible

    def region_around(
        self, content_chars: np.ndarray, is_long: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a line mask of the container where the content starts and any that continue it."""
        sum_content = _make_range_sum(content_chars)
        count_titles = _make_range_sum(self.is_title & eligible)
        total = content_chars.sum()
        articles = [e for e in self.containers if e.tag == "article"]
        candidates = [
            e for e in articles if count_titles(e) or 2 * sum_content(e) > total
        ]
        if candidates:
            in_best = self._inside([max(candidates, key=sum_content)])
            outside = eligible & ~self._inside(articles)
            if not self._is_outdone(in_best, outside, content_chars, is_long):
                return in_best
            in_titled_article = self._inside([e for e in articles if count_titles(e)])
            if in_titled_article.any() and (self.is_title & outside).any():
                remaining = ~in_titled_article
                return (
                    self.region_around(
                        content_chars * remaining,
                        is_long & remaining,
                        eligible & remaining,
                    )
                    & remaining
                )

        sum_body = _make_range_sum(content_chars * ~self.is_title)
        min_chars = min(total / 4, ARTICLE_CHARACTERS)
        in_teaser = self._inside([e for e in articles if sum_content(e) < min_chars])
        for predicate in (
            lambda e: count_titles(e) and sum_body(e) >= min_chars,
            lambda e: 5 * sum_content(e) >= 4 * total,
        ):
            if core := next(filter(predicate, self.containers), None):
                allowed = self._inside([core]) | ~(in_teaser | self._in_threads())
                return self._widened(core, is_long & allowed, eligible) & allowed
        return self._run_around(np.flatnonzero(content_chars), eligible)

    def _is_outdone(
        self,
        inside: np.ndarray,
        outside: np.ndarray,
        content_chars: np.ndarray,
        is_long: np.ndarray,
    ) -> bool:
        """Check whether ``outside`` is a better main-content candidate than ``inside``.

        It is if it has the only title along with some body text, or a longer article. Comment
        threads do not count as body text.
        """
        if not (outside & is_long).any():
            return False
        body_chars = content_chars[
            outside & is_long & ~self.is_title & ~self._in_threads()
        ].sum()
        has_title = (self.is_title & outside).any()
        if has_title and not (self.is_title & inside).any():
            return body_chars > 0
        return body_chars > content_chars[inside].sum() and (
            has_title or body_chars >= ARTICLE_CHARACTERS
        )

    def _widened(
        self, core: Element, is_long: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Expand ``core`` to the containers of long lines outside it, plus adjacent paragraphs."""
        is_extra = is_long & ~self._inside([core])
        if not is_extra.any():
            return self._inside([core])
        count_extra = _make_range_sum(is_extra)
        disjoint = [
            e for e in self.containers if e.end <= core.first or core.end <= e.first
        ]
        indices = np.flatnonzero(
            is_extra | self._inside([core, *filter(count_extra, disjoint)])
        )
        enclosing = [
            e for e in self.containers if e.first <= indices[0] and indices[-1] < e.end
        ]
        region = self._run_around(indices, eligible)
        return region & self._inside(enclosing[:1]) if enclosing else region

    def _in_threads(self) -> np.ndarray:
        """Return a line mask of comment threads: containers of several posts with bylines."""

        def is_post(element: Element) -> bool:
            byline = self.lines[element.first]
            is_label = byline.block in CONTAINER_TAGS and not byline.text.endswith(
                (".", "!", "?")
            )
            return (
                element.tag != "section"
                and is_label
                and byline.inline >= BYLINE_ELEMENTS
            )

        innermost_posts = {e.first: e for e in reversed(self.containers) if is_post(e)}
        if len(innermost_posts) < 2:
            return self._inside([])
        count_posts = _make_range_sum(
            np.isin(np.arange(len(self.lines)), list(innermost_posts))
        )
        is_heading = np.array([line.block in HEADING_TAGS for line in self.lines])
        count_other_lines = _make_range_sum(
            self.is_title | ~(self._inside(list(innermost_posts.values())) | is_heading)
        )
        return self._inside(
            [
                e
                for e in self.containers
                if count_posts(e) > 1 and not count_other_lines(e)
            ]
        )

    def _run_around(
        self, content_lines: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask from the first content line to the last, plus adjacent paragraphs."""
        is_paragraph = np.isin(
            [line.block for line in self.lines], ["p", *HEADING_TAGS]
        )
        breaks = np.flatnonzero(eligible & ~(is_paragraph & (self.prose > 0)))
        first = breaks[breaks < content_lines[0]].max(initial=-1) + 1
        end = breaks[breaks > content_lines[-1]].min(initial=len(self.lines))
        return self._inside([Element("", first, end=end)])

    def _inside(self, elements: list[Element]) -> np.ndarray:
        mask = np.zeros(len(self.lines), bool)
        for element in elements:
            mask[element.lines] = True
        return mask


def _make_range_sum(line_values: np.ndarray):
    """Return a function that sums ``line_values`` over an element's lines in constant time."""
    totals = prefix_sums(line_values).tolist()
    return lambda element: totals[element.end] - totals[element.first]
