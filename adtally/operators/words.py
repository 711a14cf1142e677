"""Word counts. Words are compared exactly: no trimming, case folding or Unicode normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, when

from adtally.functions.fields import TAB, split_fields, split_lines
from adtally.operators.frequent import build_frequent_key_predicate
from adtally.session import materialize


def words(
    lines: DataFrame, column: str = "raw_line", separator: str = TAB
) -> DataFrame:
    """Tokenize lines into one row per ``word``. Leading and interior empty tokens are kept as ``''``."""
    return lines.select(explode(split_fields(col(column), separator)).alias("word"))


def word_count(
    lines: DataFrame, column: str = "raw_line", separator: str = TAB
) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` in a batch or streaming DataFrame of lines."""
    return words(lines, column, separator).groupBy("word").agg(count("*").alias("n"))


def explode_lines(documents: DataFrame, column: str = "text") -> DataFrame:
    """Explode each document into one ``raw_line`` row per line. Null or empty text yields no rows."""
    return documents.select(explode(split_lines(col(column))).alias("raw_line"))


def frequent_words(
    lines: DataFrame, one_in: int = 1000, separator: str = TAB
) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in``, with ``n`` and ``total_words``.

    The first pass finds at most ``2 * one_in`` candidates, with no false negatives. The second pass
    counts the candidates exactly and all other words as one group. Neither pass stores or shuffles
    counts for the full vocabulary.
    """
    tokens = words(lines, separator=separator)
    is_candidate = build_frequent_key_predicate(tokens, ["word"], share=0.5 / one_in)
    candidate = when(is_candidate, col("word")).alias("word")
    counts = materialize(tokens.groupBy(candidate).agg(count("*").alias("n")))
    (total,) = counts.agg(F.sum("n")).first()
    return counts.withColumn("total_words", lit(total).cast("bigint")).filter(
        isnotnull("word") & (col("n") * one_in >= col("total_words"))
    )
