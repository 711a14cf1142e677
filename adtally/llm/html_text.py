"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path, and that path contains long blocks with frequent
punctuation (Wu et al., "Web news extraction via path ratios", 2013). Each path's text length and
punctuation count, in total and per block, are fused into one score. Smoothing propagates paragraph
scores to neighboring headings, lists and tables. Paths that reach a given fraction of the page's
highest score are kept as main content.
"""

from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.batches import map_arrow_batches, limit_arrow_batch_size
from adtally.llm.columns import null_to_empty
from adtally.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ParsedPage,
    PageParser,
    TagPath,
)

PUNCTUATION = ".,;:!?。，、；：！？"
THRESHOLD = 0.5
# Fraction of a container's score that propagates to the surrounding paths.
SCORE_DECAY = 0.1
# Weight of paths outside the article or main element, if the page has one.
OUTSIDE_ARTICLE_WEIGHT = 0.1
MAX_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``: the main content blocks of the full ``html``, in order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty or
    boilerplate-only HTML yields ``''``. Malformed markup never raises an error. Paths that tie, or
    score exactly ``threshold`` times the highest score, are all kept. No shuffle is needed,
    duplicate rows are preserved, and an existing ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(main_text, threshold=threshold), batch.to_pylist()), pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(
        "text",
        map_arrow_batches(null_to_empty("html"), lambda: extract_batch, "string"),
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page."""
    page = PageParser(PUNCTUATION).read(html)
    scores = _smooth_scores(page, _compute_fused_ratios(page))
    min_score = threshold * max(scores.values())
    return "\n\n".join(
        text
        for path, text in page.blocks
        if scores[path] > 0 and scores[path] >= min_score
    )


def _is_content_candidate(path: TagPath) -> bool:
    is_link_list = path.link_chars > MAX_LINK_DENSITY * path.chars and path.tag != "h1"
    in_form = path.form is not None and not path.form.wraps_page
    return path.blocks > 0 and not (path.is_furniture or in_form or is_link_list)


def _compute_fused_ratios(page: ParsedPage) -> dict[TagPath, float]:
    """Score each candidate by the geometric mean of its total and per-block text length and punctuation count."""
    candidates = list(filter(_is_content_candidate, page.paths))
    has_article = any(path.in_article for path in candidates)
    scores = {}
    for path in candidates:
        length = path.chars - path.link_chars + 1
        punctuation = path.punctuation + 1
        fused_score = (
            length * (length / path.blocks) * punctuation * (punctuation / path.blocks)
        ) ** 0.25
        scores[path] = fused_score * (
            OUTSIDE_ARTICLE_WEIGHT if has_article and not path.in_article else 1
        )
    return scores


def _smooth_scores(
    page: ParsedPage, scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Raise each candidate's score to the highest nearby in the tree, and a heading's to that of the next block."""
    smoothed = {path: scores.get(path, 0.0) for path in page.paths}
    for path in reversed(page.paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * _get_decay_factor(path)
        )
    for path in page.paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    reversed_paths = (path for path, _ in reversed(page.blocks) if path in scores)
    for next_path, path in pairwise(reversed_paths):
        if path.tag in HEADING_TAGS and path.in_article == next_path.in_article:
            smoothed[path] = max(smoothed[path], smoothed[next_path])
    return {path: smoothed[path] if path in scores else 0.0 for path in page.paths}


def _get_decay_factor(path: TagPath) -> float:
    """Return the child-to-parent score multiplier. Paragraphs, lists and article sections have no decay."""
    is_article_section = (
        path.parent.in_article
        and path.tag in ("div", "section")
        and path.parent.tag != "main"
    )
    return SCORE_DECAY if path.tag in CONTAINER_TAGS and not is_article_section else 1.0
