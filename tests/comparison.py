"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from pathlib import Path

import duckdb
import pytest

# DuckDB-to-Spark type names, where they differ. DuckDB widens integer sums further than Spark does.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def _sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    assert sorted(collect_rows(df), key=_sort_key) == expected_rows


def _connect(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with _connect(data_dir) as connection:
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _to_spark_type(duckdb_type):
    name = str(duckdb_type).lower()
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else SPARK_TYPES.get(name, name)
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that the column names, types and rows match the DuckDB query result."""
    with _connect(data_dir) as connection:
        result = connection.execute(sql)
        assert df.dtypes == [
            (name, _to_spark_type(duckdb_type))
            for name, duckdb_type, *_ in result.description
        ]
        assert_same_rows(df, result.fetchall())


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scans. The plan must not contain shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffled_bytes(df):
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_exchange_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.longMetric("dataSize").value() if node.nodeName() == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
