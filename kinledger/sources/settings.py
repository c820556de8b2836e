"""Collect small configuration tables, such as dial plans and match rules, to the driver."""

from pyspark.sql import DataFrame, Row

MAX_SETTINGS_ROWS = 5_000


def read_settings(table: DataFrame) -> list[Row]:
    """Collect a configuration table, raising an error instead of truncating if it is too large."""
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"A table of {table.columns} has over {MAX_SETTINGS_ROWS} rows of settings"
        )
    return rows
