"""Enrich series with instrument metadata."""

from pyspark.sql import DataFrame

UNKNOWN_SECTOR = "unknown"


def with_sector(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add a trimmed, lowercase `sector` column. `df` should have a bounded number of rows per series."""
    sectors = instruments.selectExpr(
        "series_id", "nullif(lower(trim(sector)), '') AS sector"
    )
    return df.join(sectors, "series_id", "left").fillna({"sector": UNKNOWN_SECTOR})
