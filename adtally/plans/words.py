"""Word counts."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.words import frequent_words, explode_lines, word_count
from adtally.plans.sql_parts import split_line_sql, split_table_sql
from adtally.sources.tables import load_table

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest(f) AS word FROM {split_table_sql('word_lines')})
GROUP BY ALL
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in the documents table, splitting on single spaces."""
    return word_count(
        explode_lines(load_table(spark, data_dir, "documents")), separator=" "
    )


DOCUMENT_WORD_COUNT_SQL = f"""
WITH texts AS (SELECT regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS parts FROM documents),
lines AS (SELECT unnest(if(parts[-1] = '', parts[:-2], parts)) AS raw_line FROM texts)
SELECT word, count(*) AS n FROM (SELECT unnest({split_line_sql("' '")}) AS word FROM lines) GROUP BY ALL
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of all occurrences, without counting every word."""
    return frequent_words(load_table(spark, data_dir, "word_lines"), one_in=1000)


APPROX_FREQUENT_WORDS_SQL = f"""
SELECT *, sum(n) OVER ()::BIGINT AS total_words FROM ({WORD_COUNT_SQL})
QUALIFY n * 1000 >= total_words
"""
