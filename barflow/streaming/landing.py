"""Jobs that ingest the live feed into bar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff

from barflow.functions.columns import aliased_columns
from barflow.functions.times import utc_date, utc_week
from barflow.operators.joins import narrowed_for_join
from barflow.operators.latest import first_per_key, last_per_key
from barflow.operators.versions import deduplicate_bars, with_stable_ids
from barflow.schemas import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    BAR_NUMERIC_DDL,
    TABLES,
)
from barflow.sources.batch_table import BatchTable
from barflow.sources.tables import read_bars
from barflow.streaming.job import (
    REJECTS_SCHEMA,
    Batch,
    TableChanges,
    MicroBatchJob,
    collect_months,
)

WEEK_CLOSES_AFTER_DAYS = 9

_ARRIVAL_SCHEMA = "series_id bigint, bar_ts timestamp, message_id bigint, received_at timestamp, price double, volume double"


class DecodeFeedJob(MicroBatchJob):
    """Appends deduplicated, best-effort decoded messages to `messages`, which also serves as the `received` table."""

    needs = ("decoded", "bar_ts", *BAR_NUMERIC_COLUMNS)
    works_by_series = False

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        record_schema = "message_id bigint, series_id bigint, received_at timestamp"
        self.output = self.table(
            "messages",
            f"{record_schema}, decoded boolean, bar_ts timestamp, {BAR_NUMERIC_DDL}",
        )
        self.received = self.output

    def changes(self, batch: Batch) -> TableChanges:
        return {self.output: batch.messages.distinct()}


class DeduplicateBarsJob(MicroBatchJob):
    """Appends the first valid message per series and timestamp to `bars`, and drops later duplicates.

    A watermark would drop late-arriving bars, so the output table itself serves as the deduplication state.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.table("bars", _ARRIVAL_SCHEMA, monthly=True)

    def changes(self, batch: Batch) -> TableChanges:
        return {self.output: _filter_new_bars(batch.usable, self.output, batch)}


class WeeklyBarsJob(MicroBatchJob):
    """Aggregates the first message for each bar into `weekly_bars`. A week closes nine days after its Monday."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.bars = self.table("bars", _ARRIVAL_SCHEMA, monthly=True)
        self.output = self.table(
            "weekly_bars",
            "series_id bigint, week_start date, open_price double, high_price double, low_price double, price double, "
            "volume double, n_bars bigint, first_ts timestamp, last_ts timestamp",
            ("series_id", "week_start"),
        )

    def changes(self, batch: Batch) -> TableChanges:
        week_start = utc_week("bar_ts")
        on_time_messages = batch.usable.where(
            datediff(utc_date("received_at"), week_start) < WEEK_CLOSES_AFTER_DAYS
        )
        new_bars = batch.keep(_filter_new_bars(on_time_messages, self.bars, batch))

        # Treat each new bar as a partial weekly aggregate, so one aggregation merges new bars with stored weeks.
        partial_weeks = new_bars.select(
            "series_id",
            "price",
            "volume",
            *aliased_columns(
                week_start=week_start,
                open_price="price",
                high_price="price",
                low_price="price",
            ),
            *aliased_columns(
                n_bars="1L", first_ts="bar_ts", last_ts="bar_ts", is_new="true"
            ),
        )
        is_open = col("week_start") > date_sub(batch.first_day, WEEK_CLOSES_AFTER_DAYS)
        stored_weeks = self.output.read(before=batch.number).where(is_open)
        aggregations = aliased_columns(
            open_price="min_by(open_price, first_ts)",
            high_price="max(high_price)",
            low_price="min(low_price)",
            price="max_by(price, last_ts)",
            volume="sum(volume)",
            n_bars="sum(n_bars)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            has_news="max(is_new)",
        )
        weekly_bars = (
            partial_weeks.unionByName(stored_weeks, allowMissingColumns=True)
            .groupBy(*self.output.keys)
            .agg(*aggregations)
        )
        return {self.bars: new_bars, self.output: weekly_bars.where("has_news")}


class ArchiveUpsertJob(MicroBatchJob):
    """Upserts valid messages into `archive`, which is seeded from `bars_path` and can be read for training.

    The latest message by arrival order is kept for each series and timestamp. Invalid messages go to `rejects`.
    """

    needs = ("fault", "bar_ts", *BAR_NUMERIC_COLUMNS, "payload")
    works_by_series = False

    def __init__(self, spark: SparkSession, output_dir: str, bars_path: str) -> None:
        super().__init__(spark, output_dir)
        self.rejects = self.table("rejects", REJECTS_SCHEMA)
        self.output = self.table(
            "archive",
            f"{TABLES['price_bars']}, origin string, message_id bigint",
            BAR_KEY,
        )
        self.output.load_once(
            lambda: with_stable_ids(
                deduplicate_bars(read_bars(spark, bars_path))
            ).selectExpr("*", "'archive' AS origin", "bigint(NULL) AS message_id")
        )

    def changes(self, batch: Batch) -> TableChanges:
        latest_messages = last_per_key(
            batch.usable.drop("payload"), BAR_KEY, ARRIVAL_ORDER
        )
        bars = with_stable_ids(latest_messages).selectExpr(
            "*", "received_at AS loaded_at", "'feed' AS origin"
        )
        return {self.output: bars, self.rejects: batch.unusable}


def _filter_new_bars(
    messages: DataFrame, bars_table: BatchTable, batch: Batch
) -> DataFrame:
    """Return the first message for each bar that is not already in `bars_table`.

    The scan is pruned to the months and series in the messages, so replaying one old bar reads only one month of its
    series. For a small batch, the lookup needs no shuffle.
    """
    first_messages = first_per_key(messages, BAR_KEY, ARRIVAL_ORDER)
    if batch.number == 0:
        return first_messages
    stored_bars = bars_table.read(
        before=batch.number, only=batch.of_its_series, months=collect_months(messages)
    )
    candidates = narrowed_for_join(
        stored_bars, messages.select(*BAR_KEY), batch.extent.n_rows
    )
    return first_messages.join(candidates, list(BAR_KEY), "left_anti")
