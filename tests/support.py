"""Helpers for building inputs and comparing results."""

import contextlib
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adtally.session import get_session
from adtally.sources.layouts import Layout
from adtally.sources.tables import SCHEMAS

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}
DEFAULT_EVENT = {
    "id": "1",
    "advertiser_id": "apple",
    "duration": "15",
    "ad_position": "1",
    "area_id": "11",
    "terminal_id": "1.1",
    "view_type": 1,
    "device_id": "d1",
    "log_date": "20190107",
    "file_date": "20190107",
}


def create_local_session(checkpoint_dir):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
    }
    spark = get_session("adtally-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def event(**changes):
    """Build a log row from the default impression, overriding the given fields."""
    return tuple({**DEFAULT_EVENT, **changes}.values())


def make_arrow_table(rows, ddl):
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in Layout.of(ddl).types.items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_log_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["ad_log"])


def write_parquet_table(path, table, rows):
    """Write rows to a Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)
    return str(path)


def write_text(path, lines):
    """Write lines to a text file, replacing each ``|`` with a tab."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines).replace("|", "\t"), encoding="utf-8"
    )
    return str(path)


def list_data_files(folder):
    """List files recursively in path order, skipping hidden and metadata paths (``.`` or ``_`` prefix)."""
    paths = sorted(path for path in Path(folder).rglob("*") if path.is_file())
    return [
        p
        for p in paths
        if all(part[0] not in "_." for part in p.relative_to(folder).parts)
    ]


@contextlib.contextmanager
def unreadable(files):
    """Temporarily corrupt files to verify that the enclosed block does not read them."""
    contents = {path: path.read_bytes() for path in files}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def read_text(folder):
    """Read a job's output lines in file order, replacing each tab with ``|``."""
    text = "".join(path.read_bytes().decode() for path in list_data_files(folder))
    return text.replace("\t", "|").split("\n")[:-1]


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def row_multiset(df):
    return Counter(collect_rows(df))


def physical_plan(df, mode="formatted"):
    """Return the ``explain`` output without redirecting stdout, as streams call this from their own threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        columns = [
            (name, SQL_TYPES[str(data_type)])
            for name, data_type, *_ in cursor.description
        ]
        return columns, cursor.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point rounding error."""
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_sort_key
    )
    differences = f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"
    assert len(unexpected) == len(missing), differences
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-13)
    return one == other
