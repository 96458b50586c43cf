"""Helpers for comparing results and for building small inputs."""

import importlib
import importlib.util
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from draftlake.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def get_reference_sql(job) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and using a tolerance for doubles."""
    actual, expected = _normalize_schema(actual), _normalize_schema(expected)
    assert actual.schema == expected.schema
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]

    def sort_rows(table: pa.Table) -> tuple[list[str], pa.Table]:
        sort_keys = [
            repr(row) for row in table.drop_columns(double_columns).to_pylist()
        ]
        order = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        return [sort_keys[i] for i in order], table.take(pa.array(order, pa.int64()))

    (actual_keys, actual), (expected_keys, expected) = sort_rows(actual), sort_rows(
        expected
    )
    if actual_keys != expected_keys:
        extra = sorted(set(actual_keys) - set(expected_keys))
        missing = sorted(set(expected_keys) - set(actual_keys))
        raise AssertionError(
            f"{len(actual_keys)} rows for {len(expected_keys)}; unexpected {extra[:3]}; missing {missing[:3]}"
        )
    for name in double_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        values = [table[name].fill_null(0).to_numpy() for table in (actual, expected)]
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-11, equal_nan=False, err_msg=name
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or ["*"])
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def make_input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[name])


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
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


def _normalize_schema(data: DataFrame | pa.Table) -> pa.Table:
    """Normalize engine-specific schema details: nullability, time zones and list element names."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(normalize_type(dtype.value_type))
        return pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
