"""Batch previews printed to standard output."""

from pyspark.sql import DataFrame

PREVIEW_ROW_LIMIT = 20


def print_preview(df: DataFrame, label: str, record_count: int) -> None:
    """Print a batch's record count and first rows without truncating values."""
    print(f"{label}: {record_count} records")
    df.show(PREVIEW_ROW_LIMIT, truncate=False)
