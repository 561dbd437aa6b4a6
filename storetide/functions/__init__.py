"""Column expressions. All use built-in Spark functions, so they benefit from code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]
