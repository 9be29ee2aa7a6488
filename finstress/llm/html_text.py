"""Main content extraction from web pages using text-to-tag ratios, based on Weninger, Hsu and Han (2010).

Article content has a high text-to-tag ratio. Per-line ratios are smoothed over neighbouring lines and clustered
into dense and sparse, and the page regions containing the dense text are selected as content. Link text and
boilerplate identified from the markup (menus, adverts, etc.) do not count towards the ratio.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from finstress.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Line, parse_html_lines
from finstress.llm.workers import map_texts

_SIGMA_LINES = 1.0
_RADIUS = 3
_KERNEL = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / _SIGMA_LINES) ** 2)

# Minimum dense text for a region to count as content, as a fraction of the highest-scoring region's.
_MIN_REGION_SHARE = 0.3
# Lines above this link density are treated as menu entries, except for paragraphs and headings.
_MAX_LINK_DENSITY = 0.8
# Number of lines before the content to search for a title, allowing for a byline or similar in between.
_TITLE_LOOKBACK = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each row's full ``html``, one block per line in page order.

    Null, empty and content-free pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, so duplicates are preserved and empty input returns no rows. An existing
    ``text`` column is overwritten; all other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text",
        map_texts(pages.sparkSession, make_valid_utf8("html"), extract_batch, "string"),
    )


def main_text(html: str) -> str:
    """Extract the main content of a single page."""
    lines = parse_html_lines(html)
    eligible = np.array(
        [not line.is_furniture and not _is_menu_entry(line) for line in lines], bool
    )
    if not eligible.any():
        return ""
    priorities = np.array([line.standing for line in lines])
    eligible &= priorities == priorities[eligible].max()
    ratios = eligible * [
        max(len(line.text) - line.link_chars, 1) / max(line.tags, 1) for line in lines
    ]
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    smoothed = gaussian_smooth(np.log1p(ratios))
    dense_mask = eligible & (
        smoothed >= min(find_cluster_threshold(smoothed), smoothed[eligible].max())
    )
    content_indices = np.flatnonzero(
        eligible & _build_content_mask(lines, dense_mask)
    ).tolist()
    return "\n".join(
        lines[i].text
        for i in _find_preceding_title(lines, content_indices) + content_indices
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, renormalising the weights at the edges."""
    centred = slice(_RADIUS, _RADIUS + len(values))
    return (
        np.convolve(values, _KERNEL)[centred]
        / np.convolve(np.ones(len(values)), _KERNEL)[centred]
    )


def find_cluster_threshold(values: np.ndarray) -> float:
    """Find the dense/sparse threshold using exact 1-D k-means (k=2) with the sparse centroid fixed at zero."""
    prefix_sums = np.cumsum(np.sort(values)[::-1])
    counts = np.arange(1, len(values) + 1)
    best_split = np.argmax(prefix_sums**2 / counts)
    return prefix_sums[best_split] / counts[best_split] / 2


def _is_menu_entry(line: Line) -> bool:
    return (
        line.link_chars > _MAX_LINK_DENSITY * len(line.text)
        and line.block != "p"
        and line.block not in HEADING_TAGS
    )


def _build_content_mask(lines: list[Line], dense_mask: np.ndarray) -> np.ndarray:
    """Expand the dense lines to their enclosing regions to recover headings and short paragraphs."""
    weights = Counter()
    first_index = {}
    last_index = {}
    for i in np.flatnonzero(dense_mask).tolist():
        line = lines[i]
        weights[line.region] += max(len(line.text) - line.link_chars, 1)
        first_index.setdefault(line.region, i)
        last_index[line.region] = i
    min_weight = _MIN_REGION_SHARE * max(weights.values())
    regions = {region for region, weight in weights.items() if weight >= min_weight}
    mask = np.array(
        [
            line.region in regions and (line.standing > 0 or line.block in PROSE_TAGS)
            for line in lines
        ]
    )
    for region in regions:
        mask[first_index[region] : last_index[region] + 1] = True
    return mask


def _find_preceding_title(lines: list[Line], content_indices: list[int]) -> list[int]:
    """Return the index of the ``h1`` just before the content as a list, unless the content has its own ``h1``."""
    if any(lines[i].block == "h1" for i in content_indices):
        return []
    lookback = range(max(content_indices[0] - _TITLE_LOOKBACK, 0), content_indices[0])
    return [
        i for i in lookback if lines[i].block == "h1" and not lines[i].is_furniture
    ][-1:]
