"""Helpers for aliasing expressions, casting them and building structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``, e.g. ``named_columns(rows="count(*)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def select_list(**expressions: str) -> str:
    """Build a SQL SELECT list with one aliased expression per keyword, like ``named_columns``."""
    return ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )


def cast(value: str, data_type: DataType) -> str:
    """Cast ``value`` to ``data_type``."""
    return f"CAST({value} AS {data_type.simpleString()})"


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )
