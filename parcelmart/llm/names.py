"""Names for helper columns that no table of the caller uses."""

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column, whatever the case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
