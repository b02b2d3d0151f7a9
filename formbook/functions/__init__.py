"""Column expressions composed of Spark's built-in functions. Malformed input yields null rather than an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, as the built-in functions do; a ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up a column's values in a small literal map; a missing key yields null."""
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[
        as_column(key)
    ]
