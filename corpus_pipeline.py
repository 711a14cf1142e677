"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the previous stage's output and materializes its result as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from adtally.llm.boilerplate import drop_boilerplate_lines
from adtally.llm.bpe import encode_and_decode
from adtally.llm.columns import null_to_empty
from adtally.llm.decontamination import find_contamination
from adtally.llm.queries import load_multilingual_vocabulary, build_toxicity_model
from adtally.llm.simhash import drop_near_duplicates
from adtally.llm.tables import load_corpus_table
from adtally.llm.toxicity import score_toxicity
from adtally.session import get_session, materialize_as_parquet
from adtally.sinks.publish import publishing

# Output columns of every stage except the last. Any other input columns are dropped.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Documents with null or empty text are kept."""
    scored_docs = score_toxicity(docs, build_toxicity_model(spark, docs, sf_dir))
    return scored_docs.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source and recompute ``n_chars``. All documents are kept."""
    cleaned_docs = drop_boilerplate_lines(docs, col("source"))
    return cleaned_docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Documents with null or empty text are kept."""
    checked_docs = find_contamination(
        docs, load_corpus_table(spark, sf_dir, "benchmark")
    )
    return checked_docs.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids (empty for null text), a token count and a byte-exact round-trip check."""
    return encode_and_decode(docs, load_multilingual_vocabulary()).select(
        *DOCUMENT_COLUMNS,
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == null_to_empty("text").cast("binary")).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and publish its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    spark = get_session("adtally corpus pipeline")
    with publishing(spark, args.output, args.data_dir) as staging_path:
        run(spark, args.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
