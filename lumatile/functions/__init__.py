"""Column expressions. All use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnLike = Column | str | int | float


def column(value: ColumnLike) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)
