"""Helpers for defining columns with SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_sql(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns like `withColumns`, using SQL expression strings."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def double_array_sql(values: Iterable[float]) -> str:
    """Build a SQL array of doubles. The `D` suffix stops Spark from parsing them as decimals."""
    return f"array({', '.join(f'{value}D' for value in values)})"
