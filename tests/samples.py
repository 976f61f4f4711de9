"""Test data builders. All names, accounts and payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas
from tallystream.schemas import Columns, to_ddl
from tallystream.sources.files import stream_files
from tallystream.sources.inputs import INPUT_TABLES

START_TIME = datetime(2024, 12, 30, tzinfo=UTC)
NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_raw_row(
    seq: int, transaction_id: str | None, seconds: float = 0, **overrides
) -> dict:
    """Build a valid deposit at event time ``seconds``, ingested a second later, then apply overrides."""
    return {
        "arrival_seq": seq,
        "transaction_id": transaction_id,
        "user_id": "ada",
        "user_name": "Ada",
        "account_number": "001",
        "bank": "North",
        "type": "deposit",
        "amount": 10.0,
        "currency": "NGN",
        "event_timestamp": at(seconds).isoformat(),
        "channel": "web",
        "description": "rent",
        "ingested_at": at(seconds + 1).isoformat(),
        "raw_payload": "{}",
    } | overrides


def make_payload(row: dict, **overrides) -> str:
    """Build the JSON message payload corresponding to a raw row."""
    return json.dumps(
        {key: row[name] for name, key in schemas.MESSAGE_KEYS.items()} | overrides
    )


def make_message(
    offset: int, payload: str | None, seconds: float = 0, shard: int = 0
) -> dict:
    """Build a topic message."""
    return {
        "shard_id": shard,
        "shard_offset": offset,
        "broker_time": at(seconds),
        "payload": payload,
    }


def arrow(rows: list[dict], columns: Columns) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(
    spark: SparkSession, rows: list[dict], columns: Columns = schemas.RAW
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(arrow(rows, columns), to_ddl(columns))


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            arrow(tables.get(name, []), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class FileStreamSource:
    """A streaming file source that tests feed by adding one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, columns: Columns = schemas.RAW
    ):
        folder.mkdir()
        self.folder, self.columns = folder, columns
        self.stream = stream_files(spark, str(folder), columns)
        self._files = 0

    def deliver(self, *rows: dict) -> DataFrame:
        self._files += 1
        temp_path = self.folder / f"_part-{self._files}.parquet"
        pq.write_table(arrow(list(rows), self.columns), temp_path)
        temp_path.rename(self.folder / f"part-{self._files}.parquet")
        return self.stream


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and its commit."""
    commits_dir = Path(checkpoint_dir.removeprefix("file:"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six input tables with edge cases that are rare in normal traffic.

    Keys are skewed: one transaction ID and one user each account for about a third of the rows.
    Timestamps and amounts are sampled from small sets of values to produce ties and hit every
    rule's exact boundaries. Ingestion time occasionally moves backwards, and rows are shuffled.
    """
    rng = random.Random(seed)
    raw_rows = _generate_edge_case_raw_rows(rng)
    tables = {
        "transactions_raw": raw_rows,
        "transaction_events": _generate_edge_case_messages(rng, raw_rows),
        "dlq_corrections": _generate_edge_case_corrections(rng, raw_rows),
        "fraud_reviews": _generate_edge_case_reviews(rng, raw_rows),
        "user_profiles": _generate_edge_case_profiles(rng),
        "opening_balances": _generate_edge_case_opening_balances(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


_USERS = [
    "",
    "Zed",
    "ada",
    "ada ",
    "ọba",
    "😀",
    "Ａ",
    *(f"user-{n}" for n in range(12)),
]
_AMOUNTS = [
    0.01,
    0.1,
    0.2,
    2500.0,
    44999.99,
    45000.0,
    50000.0,
    100000.0,
    100000.01,
    7654321.09,
]
_INVALID_AMOUNTS = [None, NAN, 0.0, -0.0, -5.0]
_INVALID_TYPES = [None, None, "", "Deposit", "deposit ", "refund"]
_ARRIVAL_GAPS_SECONDS = [0, 0, 0, 0, 0.000001, 0.5, 0.5, 1, 2, 600, 1800, 3600]
_DELAYS_SECONDS = [0] * 12 + [
    -600,
    3600,
    4 * 3600,
    4 * 3600 + 0.000001,
    86400,
    9 * 86400,
]
_SECONDS_PER_DAY = 86400


def _sample_with_default(
    rng: random.Random, default, alternatives: list, probability: float = 0.05
):
    return rng.choice(alternatives) if rng.random() < probability else default


def _generate_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    offset_iso = timestamp.astimezone(
        timezone(timedelta(hours=-5, minutes=-30))
    ).isoformat()
    invalid_values = [
        None,
        "",
        "n/a",
        "30/12/2024 10:00",
        "2024-13-01T00:00:00.000000+00:00",
    ]
    return _sample_with_default(
        rng,
        timestamp.isoformat(),
        [naive_iso, f"{naive_iso}Z", offset_iso] * 3 + invalid_values,
        0.15,
    )


def _generate_profile(rng: random.Random, user_id: str | None) -> dict:
    default_account = f"0{_USERS.index(user_id)}" if user_id in _USERS else None
    return {
        "user_name": _sample_with_default(
            rng, f"Name {user_id}", [None, "", "Amélie", "Amélie"]
        ),
        "bank": _sample_with_default(rng, "North", [None, "", "north", "South"]),
        "account_number": _sample_with_default(
            rng, default_account, [None, "", "1", "07", "08"], 0.03
        ),
    }


def _generate_edge_case_raw_rows(rng: random.Random) -> list[dict]:
    rows, arrival_seconds = [], 0.0
    for i in range(1200):
        arrival_seconds += _sample_with_default(
            rng,
            rng.choice(_ARRIVAL_GAPS_SECONDS),
            [_SECONDS_PER_DAY, 2 * _SECONDS_PER_DAY],
            0.005,
        )
        user_id = rng.choice(["ada", rng.choice(_USERS)])
        event_seconds = arrival_seconds - rng.choice(_DELAYS_SECONDS)
        for burst_index in range(_sample_with_default(rng, 1, [4, 14], 0.03)):
            row = make_raw_row(
                10**12 + 1000 * len(rows),
                _sample_with_default(
                    rng,
                    f"t-{i}-{burst_index}",
                    [None, "", "T-1-0", " t-2-0", "Hot "],
                    0.03,
                ),
                user_id=_sample_with_default(rng, user_id, [None]),
                **_generate_profile(rng, user_id),
                type=_sample_with_default(
                    rng, rng.choice(schemas.TRANSACTION_TYPES), _INVALID_TYPES
                ),
                amount=_sample_with_default(
                    rng,
                    rng.choice(_AMOUNTS[: 2 if burst_index else None]),
                    _INVALID_AMOUNTS,
                ),
                currency=_sample_with_default(rng, "NGN", [None, "ngn"]),
                event_timestamp=_generate_timestamp_string(
                    rng, at(event_seconds + burst_index / 4)
                ),
                channel=_sample_with_default(
                    rng, rng.choice(schemas.CHANNELS), [None, "", "WEB"]
                ),
                description=_sample_with_default(
                    rng, "rent", [None, "", 'say "hi"\n😀', "long " * 4000]
                ),
            )
            random_value = rng.random()
            if rows and random_value < 0.33:
                row["transaction_id"] = "hot"
            elif rows and random_value < 0.40:
                row = rng.choice(rows) | {"arrival_seq": row["arrival_seq"]}
            elif rows and random_value < 0.46:
                row["transaction_id"] = rng.choice(rows)["transaction_id"]
            row["ingested_at"] = at(
                _sample_with_default(rng, arrival_seconds, [event_seconds], 0.3)
            ).isoformat()
            extra_fields = rng.choice(
                [{}, {"device_id": 'd"é'}, {"device_id": 7}, {"Device_id": "x"}]
            )
            row["raw_payload"] = make_payload(
                row, client={"device_id": "nested"}, **extra_fields
            )
            rows.append(row)
    return rows


def _generate_edge_case_messages(
    rng: random.Random, raw_rows: list[dict]
) -> list[dict]:
    invalid_payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "text",
        "[]",
        '[{"a": 1}]',
        "{}",
        "{} {}",
    ]
    overrides = [
        {"amount": "12.5"},
        {"amount": "NaN"},
        {"amount": True},
        {"amount": 25},
        {"account_number": 1234567890},
        {"transaction_id": 17},
        {"description": ["a", 1]},
        {"client": {"type": "refund", "amount": "x"}},
        {"Amount": 3, "offline": False},
    ]
    messages = []
    for offset, row in enumerate(raw_rows[len(raw_rows) // 2 :], 500):
        if offset % 50 < 4 and row["transaction_id"]:
            row = row | {"transaction_id": f"lost-{row['transaction_id']}"}
        payload = make_payload(row, **_sample_with_default(rng, {}, overrides, 0.1))
        payload = _sample_with_default(
            rng,
            payload,
            [
                *invalid_payloads,
                payload[:-1],
                payload[:40],
                f" {payload}\n",
                f"{payload}x",
            ],
        )
        seconds = offset // 3 * 3150
        messages.append(
            make_message(offset, payload, seconds, shard=rng.choice([0, 0, 1, 2]))
        )
    return messages + _generate_malformed_messages(raw_rows[0])


def _generate_malformed_messages(existing_row: dict) -> list[dict]:
    """Generate repairable messages, plus similar ones that cannot be repaired."""

    def build_payload(transaction_id: object, **overrides) -> str:
        return make_payload(
            make_raw_row(0, None), transaction_id=transaction_id, **overrides
        )

    payloads = [
        f" [ {build_payload('wrapped')} ]",
        f"[{build_payload('all three', amount='7', type=' Withdrawal ')}]",
        build_payload("quoted", amount="100000.01"),
        build_payload("quoted", amount="2.5"),
        build_payload("recased", type="TRANSFER"),
        f"[{build_payload('pair')},{build_payload('pair')}]",
        f"[[{build_payload('nested')}]]",
        *(
            build_payload(f"amount {amount}", amount=amount)
            for amount in ("1.234", "-1", "0", "1e3", "5\n", "5.")
        ),
        build_payload("tab", type="\tdeposit"),
        *(
            build_payload(transaction_id, amount="1")
            for transaction_id in ("", 18, existing_row["transaction_id"])
        ),
    ]
    return [
        make_message(offset, payload, offset, shard=9)
        for offset, payload in enumerate(payloads)
    ]


def _generate_edge_case_corrections(
    rng: random.Random, raw_rows: list[dict]
) -> list[dict]:
    target_seqs = [
        row["arrival_seq"] for row in raw_rows if not (row["amount"] or 0) > 0.01
    ] + [1]
    rows = [
        {
            "correction_id": correction_id,
            "arrival_seq": rng.choice(target_seqs),
            "transaction_id": rng.choice(
                [None, None, None, "hot", "fixed", f"fixed-{correction_id}"]
            ),
            "user_id": rng.choice([None, "ada", "newcomer"]),
            "type": rng.choice([None, None, "withdrawal", "refund"]),
            "amount": rng.choice([None, 12.34, 12.34, 150000.0, NAN]),
            "submitted_at": at(rng.randrange(2)),
        }
        for correction_id in range(300)
    ]
    return rows + rows[:10]


def _generate_edge_case_reviews(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = [
        {
            "review_id": review_id,
            "transaction_id": rng.choice(raw_rows)["transaction_id"] or "unknown",
            "is_fraud": rng.choice([True, False, False, None]),
            "reviewed_at": at(rng.randrange(4) * 5 * _SECONDS_PER_DAY),
        }
        for review_id in range(900)
    ]
    return rows + rows[:10]


def _generate_edge_case_profiles(rng: random.Random) -> list[dict]:
    user_ids = ["ada"] * 10 + _USERS[:-3] * 2 + ["idle"]
    rows = [
        {
            "profile_id": profile_id,
            "user_id": user_id,
            "valid_from": at(rng.randrange(-1, 4) * _SECONDS_PER_DAY),
        }
        | _generate_profile(rng, user_id)
        for profile_id, user_id in enumerate(user_ids)
    ]
    return rows + rows[:3]


def _generate_edge_case_opening_balances(rng: random.Random) -> list[dict]:
    accounts = {
        (user_id, *_generate_profile(rng, user_id).values())
        for user_id in _USERS[2:] * 4 + ["idle"]
    }
    return [
        dict(zip(schemas.ACCOUNT_KEY, account))
        | {
            "balance": (balance := rng.choice([-0.3, 0.0, 0.3, 50000.0])),
            "total_deposits": balance + 100,
            "total_withdrawals": 100.0,
            "transaction_count": 2,
            "last_updated": rng.choice(
                [None, at(-_SECONDS_PER_DAY), at(400 * _SECONDS_PER_DAY)]
            ),
        }
        for account in sorted(accounts, key=repr)
    ]
