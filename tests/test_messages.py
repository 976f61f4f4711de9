"""Tests for message decoding and archiving. The malformed payloads are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

from tallystream import schemas
from tallystream.operators.messages import decode, validate_messages
from tallystream.plans.medallion import topic_to_balances_job
from tallystream.reports.quality import missing_amount_origins
from tallystream.reports.topic import contract_breaches, shard_health
from tallystream.sources.archive import read_archive
from tallystream.sources.kafka import to_message_schema, kafka_options
from tallystream.streaming.ingest import ingest
from tests.comparison import to_records, to_tuples
from tests.samples import (
    NAN,
    FileStreamSource,
    create_df,
    make_message,
    make_payload,
    make_raw_row,
    write_data_dir,
)

VALID_PAYLOAD = make_payload(make_raw_row(1, "t"))


def create_messages_df(spark, payloads):
    return create_df(
        spark, [make_message(*args) for args in enumerate(payloads)], schemas.MESSAGE
    )


def test_payload_must_be_a_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "1",
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "x",
        VALID_PAYLOAD * 2,
        "{'a': 1}",
    ]
    # These try to inject extra values into the JSON wrapper used to parse the payload.
    suffixes = [
        ',"x":1',
        f',"body":{VALID_PAYLOAD}',
        ',"_closed":true} x',
        f",{VALID_PAYLOAD}",
        ",",
        "]",
        ',{"_seal":""}]',
    ]
    malformed += [
        f'null,"body":{VALID_PAYLOAD}',
        f"null,{VALID_PAYLOAD}",
        *(VALID_PAYLOAD + suffix for suffix in suffixes),
    ]
    decoded = decode(create_messages_df(spark, malformed))
    assert {row for row in to_tuples(decoded, "is_object", *schemas.EVENT)} == {
        (False, *[None] * 11)
    }
    assert {
        row["error_reason"]
        for row in to_records(validate_messages(create_messages_df(spark, malformed)))
    } == {"malformed_json"}


def test_amount_must_be_a_number_or_unquoted_nan(spark):
    amounts = {
        "12.5": 12.5,
        "7": 7.0,
        "-1e2": -100.0,
        "NaN": "NaN",
        '"NaN"': None,
        '"12.5"': None,
        "true": None,
        "[1]": None,
        "null": None,
    }
    payloads = [f'{{"amount": {literal}, "bank": "North"}}' for literal in amounts]
    decoded = to_tuples(
        decode(create_messages_df(spark, payloads)), "shard_offset", "amount", "bank"
    )
    assert decoded == [
        (i, amount, "North") for i, amount in enumerate(amounts.values())
    ]


def test_strings_are_unescaped_and_other_values_remain_json(spark):
    payload = r'{"user_name": " Aé\n\"", "account_number": 12, "bank": {"a": [true]}, "Type": "x"}'
    decoded = decode(create_messages_df(spark, [payload]))
    assert to_tuples(
        decoded, "user_name", "account_number", "bank", "type", "raw_payload"
    ) == [(' Aé\n"', "12", '{"a":[true]}', None, payload)]


def test_number_in_string_field_keeps_original_format(spark):
    numbers = [
        "12345678.0",
        "1.50",
        "1e2",
        "-0",
        "0",
        "1E400",
        "0.1000000000000000000001",
        "NaN",
    ]
    payloads = [
        f'{{"bank": "\\"1.0", "account_number": {n}, "amount": NaN}}' for n in numbers
    ]
    decoded = to_tuples(
        decode(create_messages_df(spark, payloads)),
        "shard_offset",
        "account_number",
        "bank",
    )
    assert decoded == [
        (offset, number, '"1.0') for offset, number in enumerate(numbers)
    ]


def test_date_only_timestamp_violates_contract(spark):
    payloads = [
        make_payload(make_raw_row(1, "t"), timestamp=ts)
        for ts in ("2025-01-01", "2025-01-01T00:00")
    ]
    assert to_tuples(contract_breaches(create_messages_df(spark, payloads))) == [
        (0, 0, "timestamp", "bad_value")
    ]


def test_extreme_amounts_and_injected_events_do_not_affect_other_balances(
    spark, tmp_path
):
    amounts = {"ada": 0.1, "large": 1e17, "absurd": 1e300}
    payloads = [
        make_payload(make_raw_row(0, user_id, user_id=user_id, amount=n))
        for user_id, n in amounts.items()
    ]
    messages = [
        make_message(*args)
        for args in enumerate([*payloads, f'null,"body":{VALID_PAYLOAD}'])
    ]
    balances = topic_to_balances_job(
        spark, write_data_dir(tmp_path, {"transaction_events": messages})
    )
    assert dict(to_tuples(balances, "user_id", "balance")) == amounts


def test_nested_keys_are_ignored(spark):
    payload = '{"client": {"type": "deposit", "amount": 5}, "type": "transfer"}'
    assert to_tuples(
        decode(create_messages_df(spark, [payload])), "type", "amount"
    ) == [("transfer", None)]


def test_ingest_assigns_sequence_ids_in_broker_order_across_runs(spark, lake, tmp_path):
    topic = FileStreamSource(spark, tmp_path / "topic", schemas.MESSAGE)
    ingest(
        lake,
        topic.deliver(
            make_message(9, VALID_PAYLOAD, 2),
            make_message(5, "?", 1, 1),
            make_message(8, VALID_PAYLOAD, 1),
        ),
    )
    ingest(lake, topic.deliver(make_message(10, None, 3)))
    ingest(lake, topic.stream)

    ingested_rows = lake.raw.read().orderBy("arrival_seq").collect()
    assert [row.shard_offset for row in ingested_rows] == [8, 5, 9, 10]
    assert [row.arrival_seq for row in ingested_rows] == [1, 2, 3, 4]
    assert all(
        datetime.fromisoformat(row.ingested_at).utcoffset().seconds == 0
        for row in ingested_rows
    )


def test_invalid_messages_are_archived_by_utc_date_despite_key_collisions(
    spark, lake, tmp_path
):
    invalid_payload = make_payload(make_raw_row(1, "t", amount=-1.0))
    topic = FileStreamSource(spark, tmp_path / "topic", schemas.MESSAGE)
    ingest(
        lake,
        topic.deliver(
            make_message(1, VALID_PAYLOAD),
            make_message(2, invalid_payload, 61),
            make_message(3, invalid_payload, 61.5),
        ),
    )
    ingest(lake, topic.deliver(make_message(4, "?", 2 * 86400)))

    archived = read_archive(spark, lake.archive)
    assert to_tuples(archived, "archive_date", "archive_key", "raw_event") == [
        (date(2024, 12, 30), "dlq/2024/12/30/t_000101.json", invalid_payload),
        (date(2024, 12, 30), "dlq/2024/12/30/t_000101.json", invalid_payload),
        (date(2025, 1, 1), "dlq/2025/01/01/unknown_000000.json", "?"),
    ]
    (file,) = Path(tmp_path, "lake/dlq/year=2025/month=01/day=01").glob("*.json")
    assert json.loads(file.read_text()).items() >= {
        ("raw_event", "?"),
        ("error_reason", "malformed_json"),
        ("failed_at", "2025-01-01T00:00:00.000000+00:00"),
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_records = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, timestamp_seconds(0) AS timestamp, "
        "encode('é', 'utf-8') AS value"
    )
    messages = to_message_schema(kafka_records)
    assert dict(messages.dtypes) == schemas.MESSAGE
    assert to_tuples(messages) == [(3, 7, datetime(1970, 1, 1), "é")]
    assert (
        kafka_options("broker:9092", "events", batch_size=10)["maxOffsetsPerTrigger"]
        == "10"
    )
    assert (
        kafka_options("broker:9092", "events", start="latest")["startingOffsets"]
        == "latest"
    )


def test_shard_health_counts_missing_offsets(spark):
    messages = [make_message(offset, VALID_PAYLOAD) for offset in (7, 8, 12)] + [
        make_message(3, VALID_PAYLOAD, shard=1)
    ]
    actual = shard_health(create_df(spark, messages, schemas.MESSAGE))
    assert to_tuples(actual) == [(0, 7, 12, 3, 3, 0.75), (1, 3, 3, 0, 1, 0.25)]


def test_missing_amount_is_traced_to_raw_payload(spark):
    payloads_by_origin = {
        "absent": "{}",
        "malformed_json": "[",
        "nan": '{"amount": NaN}',
    }
    payloads_by_origin |= {"null": '{"amount": null}', "string": '{"amount": "NaN"}'}
    rows = [
        make_raw_row(1, "t", amount=NAN, raw_payload=payload)
        for payload in payloads_by_origin.values()
    ]
    actual = missing_amount_origins(create_df(spark, [*rows, make_raw_row(2, "whole")]))
    assert to_tuples(actual) == [("nan", origin, 1) for origin in payloads_by_origin]
