"""Market signals and rankings based on the same moving averages and momentum that the model uses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lag, last, row_number

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_or_null, is_valid_price, percent_of
from barflow.functions.times import is_utc_midnight, utc_date
from barflow.operators.features import (
    LONG_WINDOW,
    MOMENTUM_LAG,
    SHORT_WINDOW,
    moving_average,
)
from barflow.operators.instruments import with_sector
from barflow.operators.joins import join_nearest
from barflow.operators.latest import last_per_key
from barflow.operators.ordered import OrderedRows, running_last, running_max
from barflow.operators.slices import WindowBounds
from barflow.schemas import BAR_ORDER, SERIES_KEY, TICK_ORDER

# Averages within this tolerance count as equal, so rounding noise on flat prices does not trigger a signal.
PRICE_TOLERANCE = 0.0001

_RANKING_DECIMALS = 6


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find crossovers of the short and long moving averages, with the number of bars since the previous crossover."""

    def build_price_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            "sma_5": moving_average("price", SHORT_WINDOW, window, full=True),
            "sma_20": moving_average("price", LONG_WINDOW, window, full=True),
        }

    direction_sql = f"CASE WHEN abs(sma_5 - sma_20) > {PRICE_TOLERANCE} THEN if(sma_5 > sma_20, 'up', 'down') END"
    prices = bars.select(
        "bar_id", "series_id", "bar_ts", finite_or_null("price").alias("price")
    )
    trends = (
        OrderedRows.rolling(
            prices,
            SERIES_KEY,
            BAR_ORDER,
            WindowBounds(before=LONG_WINDOW - 1),
            build_price_averages,
        )
        .numbered("position", counted_in=prices)
        .with_columns(direction=expr(direction_sql))
        .where("direction IS NOT NULL")
    )
    # Detect direction changes within each slice first; only a slice's first bar depends on earlier slices.
    crossovers = (
        trends.with_columns(previous_direction=lag("direction").over(trends.window))
        .where("direction IS DISTINCT FROM previous_direction")
        .stored()
        .running(previous_direction=running_last("direction", with_current_row=False))
        .where("direction <> previous_direction")
        .running(previous_position=running_max("position", with_current_row=False))
    )
    return crossovers.to_frame().selectExpr(
        "bar_id",
        "series_id",
        "bar_ts",
        "direction",
        "sma_5",
        "sma_20",
        "position - previous_position AS bars_since",
    )


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid price per series and UTC day. Even a high-frequency series yields at most one row a day."""
    prices = bars.select(
        "series_id", utc_date("bar_ts").alias("bar_date"), *BAR_ORDER, "price"
    )
    return last_per_key(
        prices.where(is_valid_price("price")), ("series_id", "bar_date"), BAR_ORDER
    ).drop(*BAR_ORDER)


def find_momentum_leaders(
    bars: DataFrame, instruments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` series by momentum over five closes, breaking ties by lowest series ID."""
    lagged_close = lag("price", MOMENTUM_LAG).over(_daily_close_window())
    rounded_momentum = F.round("momentum_5", _RANKING_DECIMALS)
    rank_window = Window.partitionBy("bar_date").orderBy(
        rounded_momentum.desc(), "series_id"
    )
    return (
        get_daily_closes(bars)
        .withColumn("momentum_5", percent_of("price", lagged_close))
        .dropna(subset="momentum_5")
        .withColumn("place", row_number().over(rank_window))
        .where(f"place <= {top_n}")
        .join(instruments, "series_id", "left")
        .select("bar_date", "place", "series_id", "symbol", "price", "momentum_5")
    )


def compute_sector_breadth(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the series that advanced, declined or closed above their 20-close moving average, per day and sector."""
    closes = with_sector(get_daily_closes(bars), instruments).withColumns(
        {
            "previous": lag("price").over(_daily_close_window()),
            "average": moving_average(
                "price", LONG_WINDOW, _daily_close_window(), full=True
            ),
        }
    )
    return closes.groupBy("bar_date", "sector").agg(
        *aliased_columns(
            n_series="count(*)",
            n_up="count_if(price > previous)",
            n_down="count_if(price < previous)",
            n_with_sma="count(average)",
            n_above_sma=f"count_if(price - average > {PRICE_TOLERANCE})",
        )
    )


def compute_relative_momentum(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each bar's momentum, the index momentum over the same period, and their ratio as a percentage.

    The index level comes from an as-of join to the last valid tick before the bar closed. Daily bars are timestamped
    at midnight and close one day later.
    """

    def build_momentum_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "momentum_5": percent_of("price", lag("price", MOMENTUM_LAG).over(window)),
            "index_momentum_5": percent_of(
                "index_level", lag("index_level", MOMENTUM_LAG).over(window)
            ),
        }

    prices = bars.select(
        "bar_id", "series_id", "bar_ts", finite_or_null("price").alias("price")
    )
    valid_ticks = ticks.where(is_valid_price("price"))
    is_daily = is_utc_midnight("bar_ts")
    intraday = join_nearest(
        prices.where(~is_daily),
        BAR_ORDER,
        valid_ticks,
        TICK_ORDER,
        values=["price"],
        side="before",
    )
    prices_with_index = _with_closing_level(
        prices.where(is_daily), valid_ticks
    ).unionByName(intraday.selectExpr(*prices.columns, "nearest.price AS index_level"))
    momentum = OrderedRows.rolling(
        prices_with_index,
        SERIES_KEY,
        BAR_ORDER,
        WindowBounds(before=MOMENTUM_LAG),
        build_momentum_columns,
        same_rows=bars,
    )
    return momentum.to_frame().select(
        "bar_id",
        "series_id",
        "index_level",
        "momentum_5",
        "index_momentum_5",
        percent_of("momentum_5", "index_momentum_5").alias("relative_momentum"),
    )


def _with_closing_level(daily_bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the end-of-day `index_level` to each bar. The global window and the broadcast hold only one row per day."""
    bars_with_day = daily_bars.withColumn("day", utc_date("bar_ts"))
    last_ticks = last_per_key(
        ticks.select(utc_date("tick_ts").alias("day"), *TICK_ORDER, "price"),
        ["day"],
        TICK_ORDER,
    )
    days = last_ticks.join(bars_with_day.select("day").distinct(), "day", "full")
    latest_level = last("price", ignorenulls=True).over(Window.orderBy("day"))
    return bars_with_day.join(
        broadcast(days.select("day", latest_level.alias("index_level"))), "day", "left"
    ).drop("day")


def _daily_close_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("bar_date")
