"""Helpers for building column expressions and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def named_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs into aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a value as a SQL double with no loss of precision. A bare ``4.8`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float | None]) -> str:
    """Format values as a SQL ``array<double>`` literal."""
    return f"CAST(array({', '.join(map(double, values))}) AS array<double>)"


def string_array_sql(values: Iterable[str]) -> str:
    """Format values as a SQL ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(repr, values))}) AS array<string>)"


def bigint_array_sql(values: Iterable[int]) -> str:
    """Format values as a SQL ``array<bigint>`` literal."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
