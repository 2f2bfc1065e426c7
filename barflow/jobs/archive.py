"""Bar archive maintenance: compaction, vendor download upserts and daily index bar aggregation."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_columns
from barflow.functions.times import utc_date, utc_midnight
from barflow.operators.cleaning import (
    get_valid_rows,
    parse_vendor_rows,
    get_rejected_rows,
)
from barflow.operators.joins import narrowed_for_join
from barflow.operators.latest import last_per_key
from barflow.operators.slices import Slices
from barflow.operators.versions import deduplicate_bars, with_stable_ids
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, LOAD_ORDER, TABLES
from barflow.session import run_concurrently
from barflow.sources.batch_table import BatchTable
from barflow.sources.scratch import cached
from barflow.sources.tables import replace_table


def compact(bars: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated bars sorted by series and time, so that reloads and corrections do not distort row windows.

    A single range shuffle covers both deduplication and sorting. If a hot key has too many versions for one task,
    the bars are deduplicated first, at the cost of a second shuffle.
    """
    has_hot_key = bool(Slices.find(bars, BAR_KEY, LOAD_ORDER).cuts)
    versions_df = bars if has_hot_key else bars.repartitionByRange(*BAR_KEY)
    return replace_table(deduplicate_bars(versions_df).orderBy(*BAR_KEY), output_dir)


def merge_downloads(
    vendor_rows: DataFrame, bars: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the latest vendor row for each series and date into `archive/`, and return the full archive.

    The first run initializes the archive from `bars`. Each merge is atomic and writes only the incoming rows.
    `outcome` records whether a row was 'kept' from the initial load, 'replaced' or 'inserted'. Unparseable vendor
    rows are quarantined in `rejected/`.
    """
    spark = bars.sparkSession
    archive = BatchTable(
        spark,
        f"{output_dir}/archive",
        f"{TABLES['price_bars']}, outcome string",
        BAR_KEY,
    )
    with cached(parse_vendor_rows(vendor_rows)) as parsed_df:
        rejected_df = get_rejected_rows(parsed_df)
        quarantine = BatchTable(
            spark,
            f"{output_dir}/rejected",
            rejected_df.schema.toDDL(),
            ("delivery_id", "row_id"),
        )
        initial_df = with_stable_ids(deduplicate_bars(bars)).selectExpr(
            "*", "'kept' AS outcome"
        )
        run_concurrently(
            spark,
            lambda: quarantine.write(rejected_df),
            lambda: archive.load_once(lambda: initial_df),
        )
        n_rows = parsed_df.count()
        metadata_cols = aliased_columns(
            bar_id="row_id", bar_ts=utc_midnight("bar_date"), loaded_at="delivered_at"
        )
        incoming_df = get_valid_rows(parsed_df).select(
            "series_id", *BAR_NUMERIC_COLUMNS, *metadata_cols
        )
        existing_df = archive.read(
            only=partial(
                narrowed_for_join, wanted=incoming_df.select(*BAR_KEY), max_keys=n_rows
            )
        )
        existing_keys_df = existing_df.selectExpr(*BAR_KEY, "'replaced' AS outcome")
        latest_df = with_stable_ids(last_per_key(incoming_df, BAR_KEY, LOAD_ORDER))
        archive.write(
            latest_df.join(existing_keys_df, list(BAR_KEY), "left").fillna(
                {"outcome": "inserted"}
            )
        )
    return archive.read()


def write_daily_bars(
    ticks: DataFrame, output_dir: str, series_id: int = 0
) -> DataFrame:
    """Aggregate priced ticks into one bar per UTC day, and write the series in date order for training and publishing."""
    valid_df = ticks.withColumns(finite_columns(("price", "volume"))).dropna(
        subset="price"
    )
    daily_df = valid_df.groupBy(utc_date("tick_ts").alias("bar_date")).agg(
        *aliased_columns(
            price="max_by(price, struct(tick_ts, tick_id))",
            open_price="min_by(price, struct(tick_ts, tick_id))",
            high_price="max(price)",
            low_price="min(price)",
            volume="coalesce(sum(volume), 0)",
            n_ticks="count(*)",
        )
    )
    # There is only one row per calendar day at this point, so an unpartitioned window is safe.
    bars = daily_df.withColumn(
        "previous", lag("price").over(Window.orderBy("bar_date"))
    ).select(
        "*",
        *aliased_columns(
            change_pct="try_divide(100 * (price - previous), previous)",
            bar_id="bigint(unix_date(bar_date))",
            series_id=f"{series_id}L",
            bar_ts=utc_midnight("bar_date"),
            loaded_at="now()",
        ),
    )
    return replace_table(bars.drop("previous").orderBy("bar_date"), output_dir)
