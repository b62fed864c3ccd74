"""Column expressions.

Arguments typed `str` are column names or SQL expressions. Everything here runs in the JVM, except
the WKB encoders in `geometry`, and nothing depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def as_column(value: Column | str) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def named_columns(**expressions: Column | str) -> list[Column]:
    """Return columns for `select` or `agg`, each aliased to its keyword."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]
