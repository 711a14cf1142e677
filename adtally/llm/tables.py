"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's columns listed in :data:`SCHEMAS`, without casting their stored types."""
    column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return spark.read.parquet(table_path(data_dir, table)).select(*column_names)
