"""Plans that compute market signals."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import smoothing
from barflow.reports import market
from barflow.sources.tables import read_table


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where the 5-bar and 20-bar simple moving averages cross."""
    return market.find_crossovers(read_table(spark, data_dir, "price_bars"))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten series by five-day momentum."""
    bars = read_table(spark, data_dir, "price_bars")
    return market.find_momentum_leaders(
        bars, read_table(spark, data_dir, "instruments")
    )


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and series above their moving average by day and sector."""
    return market.compute_sector_breadth(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "instruments"),
    )


def momentum_against_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's momentum relative to the market index."""
    bars = read_table(spark, data_dir, "price_bars")
    return market.compute_relative_momentum(
        bars, read_table(spark, data_dir, "index_ticks")
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar and 20-bar exponential moving averages of price."""
    return smoothing.exponential_averages(read_table(spark, data_dir, "price_bars"))
