"""Helpers for building input tables and comparing results."""

import math
import re
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flaretag.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def add_file(data_dir, table_name, rows):
    """Append rows to a table directory as a new Parquet file."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        column: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (column, data_type) in enumerate(fields)
    }
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, tables, num_files=2):
    for table_name, rows in tables.items():
        for file_index in range(num_files):
            add_file(data_dir, table_name, rows[file_index::num_files])
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def tuples(table):
    """Return the rows of an Arrow table or a DataFrame as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_table_rows(data_dir, table_name):
    return tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, datetime):
        return 1, value.timestamp()
    if isinstance(value, float):
        return 1, float(f"{value:.7f}")
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs (DataFrames, Arrow tables or lists of tuples) have the same rows, ignoring order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row!r:.400}, expected {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def tokenize_words(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged_columns(df):
    """Return the names of all columns that the query plan shuffles or broadcasts."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return {
        name
        for inputs in re.findall(r"Exchange\nInput(.*)", plan)
        for name in re.findall(r"(\w+)#", inputs)
    }


def shuffle_files(spark):
    """Return the paths of a local Spark session's shuffle data files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def total_bytes(files):
    """Return the total size of the files in bytes, skipping any that Spark has already deleted."""
    size = 0
    for file in files:
        with suppress(FileNotFoundError):
            size += file.stat().st_size
    return size


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
