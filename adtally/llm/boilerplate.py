"""Boilerplate line removal based on per-site document frequency.

Lines such as menus and copyright notices appear on a large fraction of a site's pages. A count that
indicates boilerplate on a small site may be noise on a large one, so counts are normalized by page count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from adtally.llm.columns import WHITESPACE, document_key, let, with_lookup
from adtally.operators.joins import join_lookup
from adtally.session import materialize_as_parquet

MAX_RATIO = 0.02
MIN_PAGES = 5


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has no host or cannot be parsed."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate_lines(
    docs_df: DataFrame,
    host: Column,
    *,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages for their ``host``.

    Text is split on LF, and lines are compared after trimming whitespace. A line is counted once per
    page, but all its occurrences on the host are dropped. It is kept if it is blank, exactly at the
    threshold, or on fewer than ``min_pages`` pages, which protects sites too small for a reliable ratio.

    Each row counts as a page, including duplicates and rows with null or empty text. Null hosts form
    one group. All rows and columns are returned, with ``n_lines_dropped`` added or overwritten. Null
    text stays null, and a page containing only boilerplate becomes ``''``.

    Counts and joins use only 64-bit line hashes, with map-side partial aggregation, so a very large
    host or a line that appears on all its pages does not cause skew.
    """
    page_key = struct(host.alias("host"), document_key().alias("document"))
    lines = split("text", "\n")
    hashed_df = docs_df.select(
        page_key.alias("page"), transform(lines, _line_hash).alias("lines")
    )
    pages_df = materialize_as_parquet(hashed_df, "line-hashes").withColumn(
        "site", struct("page.host")
    )
    exploded_df = pages_df.select(
        "page", "site", posexplode("lines").alias("position", "line")
    )
    matched_df = join_lookup(
        exploded_df,
        _find_boilerplate(pages_df, max_ratio, min_pages),
        ["site", "line"],
        "inner",
    )
    drop_positions_df = matched_df.groupBy("page").agg(collect_set("position"))

    def build_output_columns(positions: Column) -> dict[str, Column]:
        cleaned_text = array_join(_remove_positions(lines, positions), "\n")
        return {
            "text": when(positions.isNull(), col("text")).otherwise(cleaned_text),
            "n_lines_dropped": coalesce(array_size(positions), lit(0)).cast("bigint"),
        }

    return with_lookup(docs_df, page_key, drop_positions_df, build_output_columns)


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals_df = pages_df.groupBy("site").agg(count("*").alias("site_pages"))
    page_lines_df = pages_df.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna()
    line_counts_df = page_lines_df.groupBy("site", "line").agg(
        count("*").alias("pages")
    )
    candidates_df = join_lookup(
        line_counts_df.filter(col("pages") >= min_pages),
        site_totals_df,
        ["site"],
        "inner",
    )
    return candidates_df.filter(col("pages") / col("site_pages") > max_ratio).select(
        "site", "line"
    )


def _remove_positions(items: Column, positions: Column) -> Column:
    def select_remaining(array: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining_indices, lambda index: array[index])

    return let(items, select_remaining)
