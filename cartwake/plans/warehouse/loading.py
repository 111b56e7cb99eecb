"""Load the shop's source tables into a warehouse database."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cartwake.jobs import job
from cartwake.parallel import run_concurrently
from cartwake.sinks.targets import CatalogTarget
from cartwake.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from cartwake.sources.tables import read_table
from cartwake.workspace import materialize

DEFAULT_DATABASE = "cartwake_warehouse"
WAREHOUSE_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)


def profile_columns(rows: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column, with the table's row count and the column's null count."""
    non_null_counts = rows.agg(
        count("*").alias("row_count"),
        *(count(name).alias(name) for name in rows.columns),
    )
    return non_null_counts.unpivot(
        "row_count", rows.columns, "column_name", "filled"
    ).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )


def replace_warehouse_tables(
    spark: SparkSession,
    source: str,
    database: str,
    location: str | None = None,
    sort_by_date: bool = False,
) -> dict[str, DataFrame]:
    """Validate the four source schemas, then overwrite the warehouse tables and return the stored tables by name."""
    tables = {
        table.name: read_table(spark, source, table) for table in WAREHOUSE_TABLES
    }
    if sort_by_date:
        tables[ACTIONS.name] = tables[ACTIONS.name].orderBy(
            "date", "action_time", "user_id"
        )
    warehouse = CatalogTarget(spark, database, location)
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(warehouse.replace, *table) for table in tables.items())
            ),
        )
    )


@job
def load_warehouse_tables(
    spark: SparkSession,
    source: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    sort_by_date: bool = False,
    preview: int = 5,
) -> DataFrame:
    """Load the action table and its three dimensions into a catalog database, overwriting existing tables.

    All four schemas are validated before any write, and values are copied unchanged. Reports rely on date statistics
    for file skipping; the table is not partitioned by date, since partition directories cannot distinguish a null date
    from an empty one. ``sort_by_date`` costs a shuffle, which is worthwhile if the actions were not written in time
    order. Prints a preview of each stored table and returns its row and null counts per column.
    """
    stored_tables = replace_warehouse_tables(
        spark, source, database, location, sort_by_date
    )
    for name, df in stored_tables.items():
        print(f"{database}.{name}")
        df.show(preview)
    return materialize(
        reduce(
            DataFrame.unionByName,
            map(profile_columns, stored_tables.values(), stored_tables),
        )
    )
