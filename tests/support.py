"""Helpers for building small inputs and comparing results."""

import os
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources import schemas
from reelwise.sources.dataset import table_path
from reelwise.sources.tables import Table


def make_arrow_table(rows, schema):
    columns = [list(column) for column in zip(*rows)] or [[] for _ in schema]
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame from (user, movie, rating) or (user, movie, rating, ts) tuples."""
    return make_df(spark, [(*row, 0)[:4] for row in rows], schemas.RATING)


def make_movies_df(spark, rows):
    return make_df(spark, rows, schemas.MOVIE)


def write_dataset(data_dir, **tables):
    """Write a Parquet dataset from tuples. Omitted tables are written empty."""
    os.makedirs(data_dir, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables match in columns, types and rows (unordered)."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        flat_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            pa.types.is_nested(field.type) or actual_col.type == expected_col.type
        ), field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), field.name


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def plan_metric(df, operator, metric):
    """Sum a metric over all operators of one type. The DataFrame must already have been run."""

    def sum_metric(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(operator) else 0
        )
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_before_write(number):
    """Raise InjectedFailure just before the block's nth table write (``number`` is 1-based)."""
    original_write = Table._write
    write_counter = count(1)

    def failing_write(*args):
        if next(write_counter) == number:
            raise InjectedFailure
        original_write(*args)

    with patch.object(Table, "_write", failing_write):
        yield
