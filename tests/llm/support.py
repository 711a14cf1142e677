"""Synthetic texts and tables for the text operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from adtally.llm.tables import SCHEMAS
from adtally.sources.tables import table_path
from tests.support import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉTÉ İstanbul ẞ K x y\u0085z w",
    "汉字 😀😀 é \x00 nul\x1f",
    "it's we'll 12345 ... #$% <|endoftext|>   end  ",
]

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = "key Value split cut unwanted document words lines window spans sample size page a.b".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark, rows):
    return make_df(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *extra_columns]}
    )


def assert_input_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def write_tables(folder, **rows_by_table):
    for table, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, []), ddl),
            table_path(folder, table),
        )
    return str(folder)
