"""Generate a small edge-case dataset. All data is synthetic, including the corrupted text and payloads.

The data is skewed: one series holds about a third of every table, with a burst of rows that share one timestamp.
IDs are not in chronological order.
"""

import datetime as dt
import json
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.schemas import TABLES

HOT_SERIES = 7
FLAT_SERIES = 2
FIRST_DAY = dt.datetime(2023, 11, 1)
FEED_START = dt.datetime(2024, 3, 1)

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)
EDGE_CASE_CELLS = (
    None,
    "",
    "  ",
    "-",
    "n/a",
    "1e3",
    "NaN",
    "−0.5",
    "12*",
    "1.2B",
    " 4.5k ",
    "3MK",
    "1,2M",
    "٣",
    "7.",
)
EDGE_CASE_DATES = (
    None,
    " ",
    "2024-01-05",
    "02/30/2024",
    "1/5/24",
    " 1/5/2024 ",
    "13/01/2024",
    "1/5/2024\n",
    "Date",
)
EDGE_CASE_PAYLOADS = (
    None,
    b"",
    b"null",
    b"42",
    b"{}",
    b'[{"Date": "2024-03-05", "Price": 1}]',
    b'{"Date": "2024-03-05", "Price": 1',
    b'{"Date": "2024-03-05", "Price": 1} trailing',
    b'{"Date": "2024-03-05", "Price": 1},{"Price": 2}',
    b"{'Date': '2024-03-05', 'Price': 1}",
    b'{"Date": "2024-03-05", "Price": 1, "Note": "\xff\xfe"}',
    b'{"Date": "2024-03-05", "Price": "12.5"}',
    b'{"Date": "2024-03-05", "Price": NaN, "Open": -Infinity, "High": 3}',
    b'{"date": "2024-03-05", "price": 5, "Bar": {"Date": "2024-03-05", "Price": 5}}',
    b'{"Date": "2024-02-30", "Price": 5}',
    b'{"Date": "2024-03-05T10:00:00", "Price": 5}',
    b'{"Date": "2024-03-05 24:00:00", "Price": 5}',
    b'{"Date": 20240305, "Price": true, "Open": [1], "Low": null}',
    b' {"Price": "x", "Price": 7e0, "Date": "2024-03-04 00:00:00", "Volume": "9", "Vol": " 1.5m "}\n',
    b'{"Date": "2024-03-03", "Price": 0, "Vol": 250, "Change_Pct": NaN, "Change": 2, "Note": "a \\"quote\\""}',
    b'{"Date": "2024-03-02", "Price": 3, "Open": 1, "High": 1, "Low": 1, "Vol": "1K5", "Change": null}',
    b'{"Date": "2024-03-02", "Price": 03, "Open": 1, "High": 1, "Low": 1, "Volume": 1, "Change_Pct": 1}',
)

HEADER = "Date,Price,Open,High,Low,Vol.,Change %"
EDGE_CASE_DOWNLOADS = (
    None,
    "",
    HEADER,
    "<html><body>Sign in</body></html>",
    "Date,Price,Open\n1/2/2024,1,2",
    f'\ufeff{HEADER}\r\n1/2/2024,"1,873.40",,"",4,3.27M,-0.37%\r\n\r\n1/3/2024,1,2\r\n',
    f'{HEADER}\n"1/2/2024","say ""hi""",2,3,4,5,6\n1/3/2024,1"x,2,3,4,5,6\n1/4/2024,"open,2,3,4,5,6\n,,,,,,\n \n',
    '"Change %",Note,Vol.,Low,High,Open,Price,Date,Price\n1%,x,2K, 3 ,4,5,6,1/2/2024,7\n1%,x,2K,3,4,5,6,1/2/2024,7,8',
)

_BAR_COUNTS_BY_SERIES = {
    -1: 135,
    0: 130,
    1: 120,
    FLAT_SERIES: 45,
    3: 21,
    4: 19,
    5: 1,
    6: 128,
    2**40: 133,
    HOT_SERIES: 380,
}


def write_table(data_dir: Path | str, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write rows to Parquet with the table's declared schema and return the path. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    path = Path(data_dir, f"{table_name}.parquet")
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    bars = _shuffle_and_assign_ids(rng, _generate_bars(rng))
    tables = {
        "price_bars": bars,
        "index_ticks": _shuffle_and_assign_ids(rng, _generate_ticks(rng)),
        "vendor_bars": _shuffle_and_assign_ids(rng, _generate_vendor_rows(rng)),
        "vendor_files": _shuffle_and_assign_ids(
            rng, ((1, FIRST_DAY, text) for text in EDGE_CASE_DOWNLOADS * 2)
        ),
        "feed_messages": _with_duplicates(
            rng, _shuffle_and_assign_ids(rng, _generate_messages(rng))
        ),
        "prediction_log": _with_duplicates(
            rng, _shuffle_and_assign_ids(rng, _generate_predictions(rng, bars))
        ),
        "instruments": _generate_instruments(),
        "stored_models": _generate_models(),
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)


def _shuffle_and_assign_ids(rng: random.Random, rows: Iterable[tuple]) -> list[tuple]:
    shuffled = list(rows)
    rng.shuffle(shuffled)
    return [(row_id, *row) for row_id, row in enumerate(shuffled, start=-10)]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [*rows, *rng.sample(rows, 30), *[rows[20]] * 150]


def _generate_price_walk(rng: random.Random, n_steps: int) -> Iterator[float]:
    """Yield prices with autocorrelated returns so that momentum features are predictive."""
    price, trend = rng.uniform(80, 2_000), 0.0
    for _ in range(n_steps):
        trend = 0.7 * trend + rng.gauss(0, 0.005)
        price *= 1 + trend
        yield round(price, 2)


def _maybe_corrupt(
    rng: random.Random, value: object, corrupt_values: Sequence, corruption_rate: float
) -> object:
    return rng.choice(corrupt_values) if rng.random() < corruption_rate else value


def _generate_bars(rng: random.Random) -> Iterator[tuple]:
    for series_id, n_bars in _BAR_COUNTS_BY_SERIES.items():
        bar_ts = FIRST_DAY
        for index, price in enumerate(_generate_price_walk(rng, n_bars)):
            if series_id != HOT_SERIES:
                bar_ts += DAY * rng.choices((0, 1, 4), (1, 30, 1))[0]
            elif not 100 < index < 190:
                bar_ts += 11 * HOUR + dt.timedelta(
                    microseconds=rng.choice((0, 0, 999_999))
                )
            price, volume = (
                (50.0, 0.0)
                if series_id == FLAT_SERIES
                else (price, float(rng.randrange(10**7)))
            )
            values = (
                price,
                price + 0.5,
                price + rng.uniform(0.3, 3),
                price - 1,
                volume,
                rng.gauss(0, 1),
            )
            loaded_at = bar_ts + DAY * rng.choices((1, 2, 100), (80, 20, 1))[0]
            yield series_id, bar_ts, *(
                _maybe_corrupt(rng, value, EDGE_CASE_NUMBERS, 0.008) for value in values
            ), loaded_at


def _generate_ticks(rng: random.Random) -> Iterator[tuple]:
    tick_ts = FIRST_DAY + 9 * DAY
    for index, price in enumerate(_generate_price_walk(rng, 400)):
        tick_ts += HOUR * (0 if 150 < index < 280 else rng.choice((0, 4, 12, 24)))
        yield tick_ts, *(
            _maybe_corrupt(rng, value, EDGE_CASE_NUMBERS, 0.02)
            for value in (price, float(index))
        )


def _generate_vendor_rows(rng: random.Random) -> Iterator[tuple]:
    for delivery_id, series_id in enumerate((0, 1, 1, 40, 41, HOT_SERIES)):
        for index, price in enumerate(
            _generate_price_walk(rng, 8 if series_id == 41 else 130)
        ):
            day = FIRST_DAY + (index - 40) * DAY
            cells = (
                f"{price:,.2f}",
                f"{price}",
                f"{price + 1:.2f}",
                f"{price - 1:.2f}",
                f"{index}.25K",
                "+0.37%",
            )
            corruption_rate = 0.02 * (delivery_id % 2)
            raw_date = _maybe_corrupt(
                rng,
                f"{day.month}/{day.day:02d}/{day.year}",
                EDGE_CASE_DATES,
                3 * corruption_rate,
            )
            raw_cells = (
                _maybe_corrupt(rng, cell, EDGE_CASE_CELLS, corruption_rate)
                for cell in cells
            )
            yield delivery_id, series_id, FEED_START + (
                delivery_id - 1
            ) * 11 * DAY, raw_date, *raw_cells
    for delivery_id in range(100, 400):
        price = rng.choice(("10", "10.0", "10", "11", "?"))
        yield delivery_id, HOT_SERIES, FEED_START + delivery_id // 2 * HOUR, "1/2/2024", price, *[
            None
        ] * 5


def _generate_messages(rng: random.Random) -> Iterator[tuple]:
    for series_id, n_bars in {
        0: 60,
        1: 55,
        5: 3,
        6: 50,
        99: 45,
        2**40: 60,
        HOT_SERIES: 170,
    }.items():
        bar_ts, sent_payloads = FEED_START, []
        for index, price in enumerate(_generate_price_walk(rng, n_bars)):
            bar_ts += (
                8 * HOUR
                if series_id == HOT_SERIES
                else DAY * rng.choices((1, 5), (15, 1))[0]
            )
            extra_fields = (
                {"Vol": f"{index}.5K", "Change": 0.1}
                if series_id == 1
                else {"Volume": index, "Change_Pct": -0.1}
            )
            bar = {
                "Date": str(bar_ts).removesuffix(" 00:00:00"),
                "Price": price,
                "Open": 1,
                "High": 2.5,
                "Low": 0.5,
            }
            sent_payloads.append(json.dumps(bar | extra_fields).encode())
            arrival_ts = (
                bar_ts + rng.choices((20 * HOUR, 3 * DAY, 12 * DAY), (30, 1, 1))[0]
            )
            if series_id == HOT_SERIES and 60 < index < 110:
                arrival_ts = FEED_START + 38 * DAY + dt.timedelta(seconds=index // 2)
            yield series_id, arrival_ts, sent_payloads[-1]
            if rng.random() < 0.1:
                yield series_id, arrival_ts + HOUR, rng.choice(sent_payloads)
                yield series_id, arrival_ts + 2 * HOUR, rng.choice(
                    sent_payloads[-3:]
                ).replace(b'"Price": ', b'"Price": 1')
    for index, payload in enumerate(EDGE_CASE_PAYLOADS):
        yield index % 2, FEED_START + 3 * index * DAY, payload
    yield 60, dt.datetime.min, b'{"Date": "0001-01-01", "Price": 1}'
    yield None, FEED_START, b'{"Date": "2024-03-01", "Price": 1}'
    yield from (
        (50, FEED_START + dt.timedelta(hours=80 * step, microseconds=step // 2), None)
        for step in range(3)
    )


def _generate_predictions(rng: random.Random, bars: list[tuple]) -> Iterator[tuple]:
    for _, series_id, bar_ts, price, *_ in bars:
        for deployment in ("amber", "Amber ", "gloomy"):
            if rng.random() < 0.4:
                probability = (
                    rng.choice((0.0, 0.29, 0.5, 0.7, 1.0))
                    if rng.random() < 0.3
                    else rng.random()
                )
                prediction = int(probability > 0.5 and deployment != "gloomy")
                scored_bar = (
                    _maybe_corrupt(rng, series_id, (None, 999), 0.02),
                    _maybe_corrupt(rng, bar_ts, (None,), 0.02),
                    price,
                )
                probabilities = (
                    1 - probability,
                    _maybe_corrupt(rng, probability, EDGE_CASE_NUMBERS, 0.03),
                )
                yield deployment, *scored_bar, _maybe_corrupt(
                    rng, prediction, (None, 2), 0.02
                ), *probabilities, bar_ts
    yield "one class", FLAT_SERIES, FIRST_DAY, 1e6, 0, 0.8, 0.2, FIRST_DAY


def _generate_instruments() -> list[tuple]:
    sectors = {
        0: "Banks",
        1: " banks ",
        3: "Énergie",
        4: " ",
        6: None,
        HOT_SERIES: "énergie",
        777: "Idle",
    }
    return [
        (series_id, "SAME" if series_id < 2 else f"S{series_id}", None, "share", sector)
        for series_id, sector in sectors.items()
    ]


def _generate_models() -> list[tuple]:
    valid_weights = [
        ("Momentum_5", 0.2),
        ("SMA_20", -0.01),
        ("Volume_SMA_20", 1e-8),
        ("SMA_5", 0.01),
    ]
    edge_case_weights = [
        ("SMA_5", 1e-4),
        ("sma_5", 9.0),
        ("Gap_3", 0.4),
        ("SMA_20", None),
        ("Momentum_5", math.nan),
        (None, 1.0),
    ]
    return [
        (1, FEED_START + 40 * DAY, 0.0, [], None),
        (2, FEED_START + 10 * DAY, -3.0, [("Volume_SMA_20", 5.0)], None),
        (3, FEED_START + 10 * DAY, -20.1, valid_weights, None),
        (
            9,
            FEED_START + 25 * DAY + 20 * HOUR,
            -20.05,
            [*valid_weights, *edge_case_weights, None],
            None,
        ),
    ]
