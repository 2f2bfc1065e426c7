"""Serialize and deserialize bars as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, struct, to_json, when

from barflow.functions.columns import aliased_columns, with_costly
from barflow.functions.numbers import finite_columns
from barflow.functions.payloads import (
    parse_tokens,
    parse_typed,
    parsed_object,
    token_value,
)
from barflow.functions.times import parse_message_date
from barflow.functions.vendor_text import suffixed_volume
from barflow.schemas import EXTERNAL_COLUMN_NAMES

# Message fields and their types. Legacy producers send Vol and Change instead of Volume and Change_Pct.
MESSAGE_SCHEMA = {
    "Date": "string",
    **dict.fromkeys(EXTERNAL_COLUMN_NAMES.values(), "double"),
    "Vol": "string",
    "Change": "double",
}

# All reasons that `_ERROR_REASON_SQL` can return.
ERROR_REASONS = ("not_json", "no_series", "bad_date", "bad_price")
_ERROR_REASON_SQL = """
    CASE WHEN NOT decoded THEN 'not_json'
         WHEN series_id IS NULL THEN 'no_series'
         WHEN bar_ts IS NULL THEN 'bad_date'
         WHEN price IS NULL THEN 'bad_price'
    END"""


def encode_bar_payload(date_text: Column, columns: Sequence[str]) -> Column:
    """Serialize a bar's date and numeric `columns` as one line of strict JSON. Missing or non-finite numbers are null."""
    numeric_fields = {
        EXTERNAL_COLUMN_NAMES[name]: value
        for name, value in finite_columns(columns).items()
    }
    return to_json(
        struct(*aliased_columns(Date=date_text, **numeric_fields)),
        {"ignoreNullFields": "false"},
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Add `decoded`, `bar_ts`, the six numeric columns and `fault` to batch or streaming topic records.

    A missing or wrongly typed field becomes null without affecting other fields; volume defaults to 0. `fault` is
    the message's first validation error, or null if it is a valid bar.
    """
    numeric_cols = [f"_{key}" for key in MESSAGE_SCHEMA if key != "Date"]
    parsed_df = _with_json_fields(records).withColumns(finite_columns(numeric_cols))
    bars = with_costly(
        parsed_df,
        decoded="_is_object",
        bar_ts=parse_message_date("_Date"),
        price="_Price",
        open_price="_Open",
        high_price="_High",
        low_price="_Low",
        volume="if(_is_object, coalesce(_Volume, _Vol, 0), NULL)",
        change_pct="coalesce(_Change_Pct, _Change)",
    )
    return bars.drop("_is_object", "_Date", *numeric_cols).selectExpr(
        "*", f"{_ERROR_REASON_SQL} AS fault"
    )


def _with_json_fields(records: DataFrame) -> DataFrame:
    """Add `_is_object` and a `_<key>` column per field. Reparse only if the typed parse fails or is ambiguous.

    A Vol with an exponent is ambiguous: it is valid as a JSON number but invalid as a quoted string.
    """
    fallback_parse = when(
        expr("_typed IS NULL OR _typed.Vol ILIKE '%e%'"),
        parse_tokens("payload", MESSAGE_SCHEMA),
    )
    parsed_df = (
        with_costly(records, _typed=parse_typed("payload", MESSAGE_SCHEMA))
        .withColumn("_typed", parsed_object("_typed"))
        .transform(with_costly, _tokens=fallback_parse)
        .withColumn("_tokens", parsed_object("_tokens"))
    )
    fields = {
        f"_{key}": coalesce(f"_typed.{key}", token_value("_tokens", key, data_type))
        for key, data_type in MESSAGE_SCHEMA.items()
    }
    fields["_Vol"] = coalesce(
        token_value("_tokens", "Vol", "double"), suffixed_volume("_vol_text")
    )
    parsed_df = parsed_df.withColumn(
        "_vol_text", coalesce("_typed.Vol", token_value("_tokens", "Vol", "string"))
    )
    return parsed_df.select(
        *records.columns,
        *aliased_columns(
            _is_object="_typed IS NOT NULL OR _tokens IS NOT NULL", **fields
        ),
    )
