"""Word count job for text files."""

from pyspark.sql import SparkSession

from adtally.functions.fields import TAB, join_fields
from adtally.operators.ordering import order_by_key
from adtally.operators.words import word_count
from adtally.sinks.publish import publishing
from adtally.sinks.text import write_lines
from adtally.sources.layouts import WORD_COUNTS
from adtally.sources.text import Paths, read_lines


def count_words(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    separator: str = TAB,
    replace: bool = False
) -> None:
    """Count words in text files and write the counts, sorted by word in byte order.

    With a non-tab separator, words may contain tabs; the count is always the last field on the line.
    """
    with publishing(spark, output, source, replace) as staging_path:
        counts_df = order_by_key(
            word_count(read_lines(spark, source), separator=separator), ["word"]
        )
        write_lines(
            counts_df.select(join_fields(WORD_COUNTS.names).alias("raw_line")),
            staging_path,
        )
