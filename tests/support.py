"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiermap.schemas import TABLES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLES["postal_areas"]["boundary"]: pa.list_(
        pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
    ),
}


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with null."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def frame(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with an explicit schema or the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[schema] if isinstance(schema, str) else schema, rows)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return list(
        zip(
            *(
                [normalize_timestamp(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run the query and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(
        df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    )


def miles_between(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in miles between two (lat, lon) points.

    Uses Vincenty's spherical formula, which is independent of the library's implementation.
    """
    lat_a, lat_b, delta_lon = map(math.radians, (a[0], b[0], b[1] - a[1]))
    north_component = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    return (
        math.atan2(
            math.hypot(math.cos(lat_b) * math.sin(delta_lon), north_component),
            cos_angle,
        )
        * 6_371_008.8
        / 1609.344
    )
