"""Predefined queries that run each operator with default parameters on a full table in a data directory.

Large outputs, such as token ids and retained bytes, are returned as digests so that runs are easy
to compare. Call the operators directly for the full outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from adtally.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate_lines
from adtally.llm.bpe import Vocabulary, encode_and_decode
from adtally.llm.chat import render_per_participant
from adtally.llm.columns import null_to_empty
from adtally.llm.decontamination import WINDOW_WORDS, WORD_PATTERN, find_contamination
from adtally.llm.html_text import extract_main_text
from adtally.llm.quality import assess_quality
from adtally.llm.repeats import remove_repeats
from adtally.llm.simhash import find_near_duplicate_groups
from adtally.llm.tables import load_corpus_table
from adtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from adtally.llm.warc import read_warc, write_warc
from adtally.session import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_MODULUS = 5


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are used only for evaluation."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity(
        docs, load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it is kept, and the adaptive rules it fails."""
    return assess_quality(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that occur frequently on its site, identified by ``source``."""
    cleaned = drop_boilerplate_lines(
        load_corpus_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines_dropped")


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH split AS (
    SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages,
        bare <> '' AND pages >= {MIN_PAGES} AND pages / site_pages > {MAX_RATIO} AS dropped
    FROM trimmed
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS n_lines_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = load_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    return find_near_duplicate_groups(load_corpus_table(spark, data_dir, "documents"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the retained bytes."""
    n_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return remove_repeats(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory and read the records back."""
    archive_path = scratch_path(spark, "warc")
    write_warc(load_corpus_table(spark, data_dir, "pages"), archive_path)
    records = read_warc(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), {WINDOW_WORDS}) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
    FROM items WHERE n > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
    FROM docs JOIN (SELECT DISTINCT n FROM item_windows) ON n <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS position
    FROM doc_windows JOIN item_windows USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant, with the spans to train on."""
    return render_per_participant(
        load_corpus_table(spark, data_dir, "conversations")
    ).drop("messages")
