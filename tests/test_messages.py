"""Test message decoding against Python's JSON parser, and topic publishing. The corrupted payloads are synthetic."""

import datetime as dt
import json
import math
import os
import random
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barflow.jobs.publish import publish
from barflow.operators.messages import decode_messages
from barflow.plans import feed
from barflow.plans.archive import publish_bar_messages
from barflow.schemas import BAR_NUMERIC_COLUMNS, TABLES
from barflow.sources import topics
from barflow.sources.tables import create_summary_df
from barflow.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from barflow.streaming.history import RejectLogJob
from tests import brute_force
from tests.comparing import as_pandas, as_tuples
from tests.odd_tables import FEED_START, HOUR, EDGE_CASE_PAYLOADS, write_table

TYPICAL_PAYLOADS = (
    b'{"Date": "2024-04-03", "Price": 311.4, "Open": 309.85, "High": 313, "Low": 3e2, "Volume": 58, "Change_Pct": 0.4}',
    b'{"Date":"2024-12-31 23:59:10","Price":-0.5,"Open":null,"High":1.0E7,"Low":0,"Vol":"58.5K","Change":-1}',
)
_BAR_PAYLOAD_PREFIX = b'{"Date": "2024-04-03", "Price": 1, '
PARSER_EDGE_CASE_PAYLOADS = (
    *(
        _BAR_PAYLOAD_PREFIX + b'"Vol": %s}' % vol
        for vol in (
            b"9999999.5",
            b"12345678.5",
            b"15000000.0",
            b"1e3",
            b'"1e3"',
            b"true",
        )
    ),
    *(
        _BAR_PAYLOAD_PREFIX + b'"Open": %s}' % token
        for token in (b"+INF", b"-INF", b"INF", b"+Infinity", b'"+INF +Infinity"')
    ),
    _BAR_PAYLOAD_PREFIX + b'"Low": 1},{"barflow end of payload":""}',
    _BAR_PAYLOAD_PREFIX + b'"Low": 1},{"barflow end of payload":""}]}',
    _BAR_PAYLOAD_PREFIX + b'"Low": 1}],"items":[' + _BAR_PAYLOAD_PREFIX + b'"Low": 1}',
)


def plainly_decoded(payload: bytes | None) -> tuple:
    try:
        fields = json.loads((payload or b"").decode())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, *[None] * 7

    def get_number(*keys: str) -> float | None:
        values = (fields.get(key) for key in keys)
        return next(
            (
                float(value)
                for value in values
                if type(value) in (int, float) and math.isfinite(value)
            ),
            None,
        )

    def match_field(key: str, pattern: str) -> re.Match | None:
        return (
            re.fullmatch(pattern, fields[key], re.IGNORECASE)
            if isinstance(fields.get(key), str)
            else None
        )

    try:
        bar_ts = match_field(
            "Date", r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
        ) and dt.datetime.fromisoformat(fields["Date"])
    except ValueError:
        bar_ts = None
    volume = get_number("Volume", "Vol")
    if volume is None:
        vol_match = match_field("Vol", r" *([+-]?(?:\d+\.?\d*|\.\d+))([MK]?) *")
        volume = (
            float(vol_match[1]) * {"M": 1e6, "K": 1e3, "": 1}[vol_match[2].upper()]
            if vol_match
            else 0.0
        )
    return (
        True,
        bar_ts,
        *map(get_number, ("Price", "Open", "High", "Low")),
        volume,
        get_number("Change_Pct", "Change"),
    )


def generate_mutated_payload(rng: random.Random) -> bytes:
    """Return a typical payload with one byte randomly deleted, inserted or replaced."""
    payload = rng.choice(TYPICAL_PAYLOADS)
    position = rng.randrange(len(payload) + 1)
    replacement = rng.choice(
        [b"", *(bytes([byte]) for byte in b'0019 .,:"-+eK{}[]\\\n\xc3')]
    )
    return payload[:position] + replacement + payload[position + rng.randrange(2) :]


def test_decoding_matches_strict_json_parser(spark):
    rng = random.Random(3)
    payloads = [
        *TYPICAL_PAYLOADS,
        *EDGE_CASE_PAYLOADS,
        *PARSER_EDGE_CASE_PAYLOADS,
        *(generate_mutated_payload(rng) for _ in range(4_000)),
    ]
    records = create_summary_df(
        spark,
        [(0, 1, FEED_START, payload) for payload in payloads],
        TABLES["feed_messages"],
    )
    decoded = as_tuples(
        decode_messages(records.repartition(2)).select(
            "payload", "decoded", "bar_ts", *BAR_NUMERIC_COLUMNS
        )
    )
    assert len(decoded) == len(payloads)
    for payload, *fields in decoded:
        assert tuple(fields) == plainly_decoded(payload), payload


def test_decoded_bars_rejects_and_audit_agree_on_edge_case_payloads(spark, tmp_path):
    write_table(
        tmp_path,
        "feed_messages",
        [
            (n, n, FEED_START, payload)
            for n, payload in enumerate(PARSER_EDGE_CASE_PAYLOADS)
        ],
    )
    expected = pd.DataFrame(
        map(plainly_decoded, PARSER_EDGE_CASE_PAYLOADS),
        columns=["decoded", "bar_ts", *BAR_NUMERIC_COLUMNS],
    )
    decoded_bars = as_pandas(
        feed.stream_decode_bars(spark, str(tmp_path)), "message_id"
    )
    np.testing.assert_array_equal(decoded_bars["volume"], expected["volume"])
    rejects = as_pandas(feed.stream_rejects(spark, str(tmp_path)), "message_id")
    assert rejects["reason"].to_dict() == dict.fromkeys(
        expected.index[~expected["decoded"]], "not_json"
    )
    audit = as_pandas(
        feed.feed_schema_audit(spark, str(tmp_path)), ["field_name", "json_type"]
    )
    assert (
        audit.loc[("Date", "string"), "n_messages"]
        == decoded_bars["decoded"].sum()
        == expected["decoded"].sum()
    )


@pytest.mark.usefixtures("at_scale")
def test_published_messages_round_trip_to_original_bars(spark, odd_dir):
    bars = (
        brute_force.read_bars(odd_dir)
        .replace([np.inf, -np.inf], np.nan)
        .sort_values(["bar_ts", "bar_id"])
    )
    messages = as_pandas(publish_bar_messages(spark, odd_dir), "bar_id")
    assert len(messages) == len(bars)
    messages = messages.loc[bars["bar_id"]]

    parsed = pd.DataFrame(
        json.loads(payload, parse_constant=pytest.fail)
        for payload in messages["payload"]
    )
    assert parsed.columns.tolist() == [
        "Date",
        "Price",
        "Open",
        "High",
        "Low",
        "Volume",
        "Change_Pct",
    ]
    np.testing.assert_array_equal(
        parsed.drop(columns="Date"), bars[list(BAR_NUMERIC_COLUMNS)]
    )
    at_midnight = bars["bar_ts"] == bars["bar_ts"].dt.normalize()
    dates = (
        bars["bar_ts"]
        .dt.strftime("%F")
        .where(at_midnight, bars["bar_ts"].dt.strftime("%F %T"))
    )
    assert parsed["Date"].tolist() == messages["date_text"].tolist() == dates.tolist()
    assert (
        messages["seq_no"].tolist()
        == (bars.groupby("series_id").cumcount() + 1).tolist()
    )


@pytest.mark.usefixtures("at_scale")
def test_series_order_is_preserved_when_files_share_mtime(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "MAX_RECORDS_PER_FILE", 10)
    bars = [
        (-index, index % 2, FEED_START + index * HOUR, *[1.0] * 6, FEED_START)
        for index in range(200)
    ]
    source = write_table(tmp_path, "price_bars", bars)
    topic = FolderTopic(str(tmp_path / "topic"))
    assert [publish(spark, source, topic) for _ in range(2)] == [200, 0]

    (segment,) = Path(topic.path).glob("segment-*")
    files = list(segment.glob("part-*"))
    assert len(files) >= 20
    for file in files:
        os.utime(file, (1e9, 1e9))
    job = RejectLogJob(spark, str(tmp_path / "job"))
    assert job.catch_up(topic).isEmpty()
    assert job.received.read().count() == 200


def test_corrected_bar_is_republished_as_new_record(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    counts = []
    for price in (11.0, 55.0, 55.0, 11.0):
        bars = [
            (1, 1, FEED_START, *[price] * 6, FEED_START),
            (2, 1, FEED_START + HOUR, *[7.0] * 6, FEED_START),
        ]
        counts.append(publish(spark, write_table(tmp_path, "price_bars", bars), topic))
    assert counts == [2, 1, 0, 1]
    records = pq.read_table(topic.path).sort_by("received_at").to_pandas()
    assert [json.loads(payload)["Price"] for payload in records["payload"]] == [
        11,
        7,
        55,
        11,
    ]
    assert records["message_id"].is_unique


def test_kafka_batches_preserve_series_order_and_do_not_split_short_series(spark):
    positions = [
        (series, n) for series, size in enumerate((25, 4)) for n in range(size, 0, -1)
    ]
    rows = [(n, series, FEED_START + n * HOUR, b"%d" % n, n) for series, n in positions]
    records = create_summary_df(
        spark, rows, f"{TABLES['feed_messages']}, seq_no bigint"
    )
    batches = [
        as_tuples(batch)
        for batch in KafkaTopic("broker:9092", "bars").to_kafka(records, per_wave=10)
    ]
    assert list(map(len, batches)) == [14, 10, 5]
    for series, size in enumerate((25, 4)):
        assert [
            int(value)
            for batch in batches
            for key, value in batch
            if key == str(series)
        ] == list(range(1, size + 1))


def test_from_kafka_maps_message_keys_to_series_ids(spark):
    rows = [
        (b"12", b"{}", 0, 5, FEED_START),
        (None, b"{}", 1, 5, FEED_START),
        (b"x", None, 1, 6, FEED_START),
    ]
    kafka_df = create_summary_df(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records = as_pandas(
        resolve_topic("kafka://broker:9092/bars", unkeyed_series_id=3).from_kafka(
            kafka_df
        ),
        "message_id",
    )
    assert records["series_id"].fillna(-1).tolist() == [12, 3, -1]


def test_resolve_topic_parses_kafka_and_folder_addresses():
    assert resolve_topic("/shared/feed") == FolderTopic("/shared/feed")
    assert resolve_topic("/shared/feed", unkeyed_series_id=3).unkeyed_series_id == 3
    topic = resolve_topic("kafka://one:9092,two:9092/bars")
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "bars",
        "startingOffsets": "earliest",
    }
    assert topic.read_options(8).items() >= expected.items()
    assert topic.write_options()["topic"] == "bars"
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        resolve_topic("kafka://one:9092")
