"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A column for a column name, or the column itself."""
    return value if isinstance(value, Column) else F.col(value)
