"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.sources import schemas
from cartwake.sources.schemas import TableSpec
from cartwake.sql import with_shared_views

TABLES = [value for value in vars(schemas).values() if isinstance(value, TableSpec)]

DAY = 86_400
START = datetime(2025, 3, 10)
START_MS = int(START.replace(tzinfo=timezone.utc).timestamp()) * 1000


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_action(
    session: str | None = "s", seconds: int = 0, page: int = 1, **columns
) -> dict:
    """Build an action table row. It has no action type unless ``columns`` sets one."""
    action_time = str(at(seconds))
    row = {
        "date": action_time[:10],
        "user_id": 1,
        "session_id": session,
        "page_id": page,
        "action_time": action_time,
    }
    return (
        row | {"click_category_id": -1, "click_product_id": -1, "city_id": 1} | columns
    )


def click(category: int, product: int = -1) -> dict:
    return {"click_category_id": category, "click_product_id": product}


def order(categories: str = "1", products: str | None = None) -> dict:
    return {"order_category_ids": categories, "order_product_ids": products}


def make_payment(categories: str = "1", products: str | None = None) -> dict:
    return {"pay_category_ids": categories, "pay_product_ids": products}


def ad_line(
    seconds: float,
    user: str = "1",
    ad: str = "1",
    area: str = "north",
    city: str = "ash",
) -> str:
    return f"{START_MS + round(seconds * 1000)} {area} {city} {user} {ad}"


def make_ad_log(records: Iterable[tuple[float, str | None]]) -> list[dict]:
    """Build ad log rows with consecutive offsets from (arrival time in seconds, line) pairs."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "arrived_at": at(seconds),
            "line": line,
        }
        for offset, (seconds, line) in enumerate(records)
    ]


def to_arrow(table_spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_spec.schema))


def make_table_df(
    spark: SparkSession, table_spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table_spec``. Columns missing from a row are null."""
    return spark.createDataFrame(to_arrow(table_spec, rows), table_spec.schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples, without starting Python workers."""
    table_spec = TableSpec("rows", StructType.fromDDL(schema))
    return make_table_df(
        spark, table_spec, (dict(zip(table_spec.schema.names, row)) for row in rows)
    )


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each source table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the source tables."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def query_rows(source: str, query: str) -> list[tuple]:
    """Run a query with the library's shared views available and return its rows as sorted tuples."""
    return to_sorted_tuples(run_sql(source, with_shared_views(query)))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the result equals the expected rows, ignoring order. Floats use a relative ``tolerance``."""
    actual = to_sorted_tuples(result)
    expected = sorted(expected, key=_sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, source: str, statement: str) -> None:
    expected = run_sql(source, statement)
    result = result.drop("task_id")
    assert result.columns == expected.column_names
    assert_rows(result, to_sorted_tuples(expected))
