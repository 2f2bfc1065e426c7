"""Test parsing of vendor-formatted dates, prices, percentages and volumes. The malformed values are synthetic."""

import datetime as dt

import pytest

from barflow.functions import vendor_text
from barflow.sources.tables import create_summary_df
from tests.comparing import as_tuples

PARSER_CASES = {
    vendor_text.parse_date: {
        "03/07/2023": dt.date(2023, 3, 7),
        " 3/7/2023 ": dt.date(2023, 3, 7),
        "2/29/2024": dt.date(2024, 2, 29),
        **dict.fromkeys(
            (
                "2/29/2023",
                "13/1/2024",
                "0/1/2024",
                "3/7/23",
                "3/7/0000",
                "2023-03-07",
                "3/7/2023\n",
                None,
            )
        ),
    },
    vendor_text.parse_price: {
        "1,873.40": 1873.4,
        " +12 ": 12.0,
        "-.5": -0.5,
        **dict.fromkeys(
            (
                "1e3",
                "NaN",
                "Infinity",
                "12d",
                "0x10",
                "1 000",
                "−5",
                "٣",
                "\t5",
                ".",
                "",
                None,
            )
        ),
    },
    vendor_text.parse_percent: {
        "-0.37%": -0.37,
        "+1.20%": 1.2,
        "4": 4.0,
        "%": None,
        "1,000%": None,
        "1 %": None,
    },
    vendor_text.batch_volume: {
        "3.25M": 3_250_000.0,
        " 41.5k ": 41_500.0,
        "M2": 2_000_000.0,
        **dict.fromkeys(("8140", "1.3B", "-", " ", None), 0.0),
        **dict.fromkeys(("1,200K", "3MK", "unknown")),
    },
    vendor_text.stream_volume: {
        "3.25M": 3_250_000.0,
        "8140": 8140.0,
        " ": 0.0,
        None: 0.0,
        "1.3B": None,
        "-": None,
    },
    vendor_text.suffixed_volume: {
        " 2.5k ": 2_500.0,
        "70": 70.0,
        "M2": None,
        "1K5": None,
        "2MM": None,
    },
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parses_vendor_text(spark, reader):
    input_df = create_summary_df(
        spark, [(text,) for text in PARSER_CASES[reader]], "text string"
    )
    assert (
        dict(as_tuples(input_df.select("text", reader("text")))) == PARSER_CASES[reader]
    )
