"""Helpers for safely handling arbitrary column names in caller-supplied DataFrames."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions."""
    return f"_{uuid.uuid4().hex}"


def quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
