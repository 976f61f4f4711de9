"""Tests for the medallion pipeline across batches, crashes, redeliveries and repairs."""

import pytest
from pyspark.errors import StreamingQueryException

from tallystream import schemas
from tallystream.functions.rules import Policy
from tallystream.jobs import audits, backfills, balances, repairs
from tallystream.jobs.update import (
    build_dashboard,
    start_pipeline,
    get_dashboard_metrics,
    update,
)
from tallystream.sources.inputs import stream_input
from tallystream.sources.lakehouse import ChangedPolicyError
from tallystream.streaming import health, medallion
from tests.comparison import to_records, to_tuples
from tests.samples import (
    NAN,
    FileStreamSource,
    at,
    create_df,
    make_message,
    make_payload,
    make_raw_row,
    write_data_dir,
)

FIRST_BATCH = [
    make_raw_row(1, "a"),
    make_raw_row(2, "a", amount=99.0),
    make_raw_row(3, "b", amount=NAN),
    make_raw_row(4, "c", type="withdrawal", amount=4.0),
    make_raw_row(5, "d", type=None),
]
SECOND_BATCH = [
    make_raw_row(6, "b"),
    make_raw_row(7, "c"),
    make_raw_row(8, "e", -86400, amount=200_000.0),
]
EXPECTED_ROW_COUNTS = {
    "transactions_stream": 8,
    "dlq_transactions": 1,
    "transactions_clean": 3,
    "fraud_alerts": 2,
    "user_balances": 1,
}


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "raw")


def make_correction(seq: int, **overrides) -> dict:
    return {"correction_id": seq, "arrival_seq": seq, "submitted_at": at(0)} | overrides


def get_row_counts(lake) -> dict[str, int]:
    return dict(to_tuples(audits.summarize_tables(lake), "table_name", "row_count"))


def run_clean_stage(lake, raw_stream) -> list[tuple]:
    medallion.start_clean(lake, raw_stream).awaitTermination()
    return to_tuples(lake.clean.read(), "transaction_id", "amount")


def test_dedup_keeps_first_occurrence_across_batches_and_restarts(lake, feed):
    assert run_clean_stage(lake, feed.deliver(*reversed(FIRST_BATCH))) == [
        ("a", 10.0),
        ("c", 4.0),
    ]
    older_duplicate = make_raw_row(0, "a", amount=1.0)
    assert run_clean_stage(lake, feed.deliver(*SECOND_BATCH, older_duplicate)) == [
        ("a", 10.0),
        ("c", 4.0),
        ("e", 200_000.0),
    ]


def test_each_batch_reports_validation_failures_and_duplicates(lake, feed):
    run_clean_stage(lake, feed.deliver(*FIRST_BATCH))
    run_clean_stage(lake, feed.deliver(*SECOND_BATCH))
    metric_columns = [
        "rows_read",
        "rows_written",
        "duplicates_dropped",
        "remembered_ids",
    ]
    metric_columns += [
        "failed_valid_amount",
        "failed_valid_type",
        "failed_valid_user_id",
    ]
    assert to_tuples(health.batch_health(lake), "batch_id", *metric_columns) == [
        (0, 5, 2, 1, 4, 1, 1, 0),
        (1, 3, 1, 2, 5, 0, 0, 0),
    ]


def test_lossless_update_accepts_valid_retry_and_quarantines_null_type(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH), Policy(lossless=True))
    update(lake, feed.deliver(*SECOND_BATCH))
    assert to_tuples(lake.clean.read(), "transaction_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("e",),
    ]
    assert to_tuples(lake.quarantine.read(), "arrival_seq") == [(3,), (5,)]

    batches = health.batch_health(lake).filter("table_name = 'transactions_clean'")
    metric_columns = [
        "rows_read",
        "rows_written",
        "duplicates_dropped",
        "failed_valid_type",
    ]
    assert to_tuples(batches, "batch_id", *metric_columns) == [
        (0, 5, 2, 1, 1),
        (1, 3, 2, 1, 0),
    ]
    assert set(to_tuples(audits.reconcile(lake), "missing_rows", "surplus_rows")) == {
        (0, 0)
    }


@pytest.mark.parametrize("crashing", list(EXPECTED_ROW_COUNTS)[:4])
def test_crash_after_any_write_causes_no_duplicates_or_data_loss(lake, feed, crashing):
    def inject_crash(batch: dict) -> None:
        if batch["table_name"] == crashing:
            raise ConnectionError("made-up crash")

    update(lake, feed.deliver(*FIRST_BATCH))
    widgets_before = to_records(build_dashboard(lake))
    with pytest.raises(StreamingQueryException):
        update(lake, feed.deliver(*SECOND_BATCH), on_batch=inject_crash)
    assert to_records(build_dashboard(lake)) == widgets_before

    update(lake, feed.stream)
    assert get_row_counts(lake) == EXPECTED_ROW_COUNTS
    assert to_tuples(lake.balances.read(), "balance", "last_updated") == [
        (200_006.0, at(0).replace(tzinfo=None))
    ]


def test_routing_policy_change_is_rejected_before_any_write(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH))
    with pytest.raises(ChangedPolicyError, match="standard"):
        update(lake, feed.deliver(*SECOND_BATCH), Policy(lossless=True))
    assert lake.bronze.read().count() == len(FIRST_BATCH)
    assert set(to_tuples(audits.reconcile(lake), "missing_rows", "surplus_rows")) == {
        (0, 0)
    }


def test_incremental_update_merges_new_rows_once(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH, make_raw_row(0, "z", user_id="zed")))
    update(lake, feed.deliver(*SECOND_BATCH), incremental=True)
    update(lake, feed.stream, incremental=True)
    assert lake.balances.version() == 2
    assert to_tuples(lake.balances.read(), "user_id", "balance") == [
        ("ada", 200_006.0),
        ("zed", 10.0),
    ]


def test_redelivery_changes_only_bronze_and_quarantine(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH, *SECOND_BATCH))
    comparison = audits.run_update_and_compare(
        lake, feed.deliver(*FIRST_BATCH, *SECOND_BATCH)
    )
    doubled_tables = {"transactions_stream", "dlq_transactions"}
    assert to_tuples(comparison) == sorted(
        (name, count, count * (1 + (name in doubled_tables)), name in doubled_tables)
        for name, count in EXPECTED_ROW_COUNTS.items()
    )


def test_compare_contents_detects_null_swapped_between_columns(spark):
    before = {
        "t": create_df(
            spark, [make_raw_row(1, "a", user_name=None, account_number="x")]
        )
    }
    after = {
        "t": create_df(
            spark, [make_raw_row(1, "a", user_name="x", account_number=None)]
        )
    }
    assert to_tuples(audits.compare_contents(before, after)) == [("t", 1, 1, True)]


def test_rewritten_source_files_do_not_stop_the_stream(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH))
    (feed.folder / "part-1.parquet").unlink()
    update(lake, feed.deliver(*FIRST_BATCH, *SECOND_BATCH))
    assert get_row_counts(lake) == EXPECTED_ROW_COUNTS | {
        "transactions_stream": 13,
        "dlq_transactions": 2,
    }


def test_tables_are_registered_with_metadata_and_queryable_with_sql(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH, *SECOND_BATCH))
    for table in lake.medallion:
        name = f"{lake.database}.{table.spec.name}"
        quality = lake.spark.sql(f"SHOW TBLPROPERTIES {name} ('quality')").first().value
        assert (lake.spark.catalog.getTable(name).description, quality) == (
            table.spec.comment,
            table.spec.quality,
        )
        assert dict(lake.spark.table(name).dtypes) == table.spec.columns
        assert lake.spark.catalog.getTable(name).tableType != "VIEW"
    duplicates_sql = "SELECT transaction_id, count(*) AS n FROM {} GROUP BY transaction_id HAVING n > 1"
    assert lake.sql(duplicates_sql.format("transactions_clean")).isEmpty()
    assert lake.sql(duplicates_sql.format("transactions_stream")).count() == 3


def test_catalog_table_reflects_latest_update(lake, feed):
    for rows, expected in ((FIRST_BATCH, 2), (SECOND_BATCH, 3)):
        update(lake, feed.deliver(*rows))
        assert (
            lake.spark.table(f"{lake.database}.transactions_clean").count() == expected
        )


def test_reconciliation_detects_duplicate_row_and_downstream_mismatches(lake, feed):
    update(lake, feed.deliver(*FIRST_BATCH))
    lake.clean.append(lake.clean.read().filter("transaction_id = 'c'"), "mistake")
    assert to_tuples(audits.reconcile(lake)) == [
        ("dlq_transactions", 1, 0, 0),
        ("fraud_alerts", 2, 1, 0),
        ("transactions_clean", 2, 0, 1),
        ("user_balances", 1, 1, 1),
    ]


def test_idempotency_audit_reports_duplicate_ids(lake, feed):
    run_clean_stage(lake, feed.deliver(*FIRST_BATCH))
    lake.clean.append(lake.clean.read().filter("transaction_id = 'a'"), "mistake")
    report = audits.audit_idempotency(lake, create_df(lake.spark, FIRST_BATCH))
    assert to_tuples(report) == [
        ("transactions_clean", 3, 2, 1, 2),
        ("transactions_raw", 5, 4, 1, 2),
    ]
    assert to_tuples(lake.table(audits.DUPLICATE_CLEAN_IDS).read()) == [("a", 2)]


def test_streaming_pipeline_updates_gold_and_dashboard_and_resumes_after_restart(
    lake, feed
):
    with start_pipeline(
        lake, feed.deliver(*FIRST_BATCH), every="200 milliseconds"
    ) as queries:
        queries.catch_up()
        assert to_tuples(get_dashboard_metrics(lake)) == [(5, 1, 1, 2, 1, 1, 6.0, 6.0)]
        feed.deliver(*SECOND_BATCH)
        queries.catch_up()
        assert ("top_balances", 200_006.0) in to_tuples(
            build_dashboard(lake), "widget", "figure"
        )
        assert get_row_counts(lake) == EXPECTED_ROW_COUNTS and all(
            query.isActive for query in queries
        )

    with start_pipeline(
        lake,
        feed.deliver(make_raw_row(9, "a"), make_raw_row(10, "f")),
        "200 milliseconds",
    ) as queries:
        queries.catch_up()
        assert to_tuples(lake.sql("SELECT balance FROM user_balances")) == [
            (200_016.0,)
        ]


def test_stream_continues_from_batch_backfill(lake, tmp_path):
    backfills.backfill_clean(lake, create_df(lake.spark, FIRST_BATCH))
    data_dir = write_data_dir(
        tmp_path / "data", {"transactions_raw": FIRST_BATCH + SECOND_BATCH}
    )
    actual = run_clean_stage(
        lake, stream_input(lake.spark, data_dir, "transactions_raw")
    )
    assert actual == [("a", 10.0), ("c", 4.0), ("e", 200_000.0)]
    state = lake.spark.read.format("statestore").load(lake.clean.checkpoint)
    assert to_tuples(health.batch_health(lake), "remembered_ids") == [(state.count(),)]
    with pytest.raises(ValueError, match="not empty"):
        backfills.backfill_clean(lake, create_df(lake.spark, FIRST_BATCH))


def test_quarantine_replay_inserts_each_corrected_row_once(lake, feed):
    rows = [
        *FIRST_BATCH,
        make_raw_row(6, None),
        make_raw_row(7, "f", amount=-1.0),
        make_raw_row(8, None),
    ]
    corrections = [
        make_correction(3, amount=3.0),
        make_correction(6, transaction_id="new"),
        make_correction(7, amount=0.0),
        make_correction(8, transaction_id="a"),
    ]
    inputs = create_df(lake.spark, rows), create_df(
        lake.spark, corrections, schemas.CORRECTION
    )
    update(lake, feed.deliver(*rows))

    assert to_tuples(repairs.replay_quarantine(lake, *inputs), "transaction_id") == [
        ("b",),
        ("new",),
    ]
    balance_changes = balances.upsert_balances(lake, lake.balances)
    assert to_tuples(balance_changes, "applied", "balance_before", "balance_after") == [
        (2, 6.0, 19.0)
    ]
    assert to_tuples(repairs.get_unresolved_quarantine(lake), "arrival_seq") == [
        (7,),
        (8,),
    ]

    assert to_tuples(
        repairs.report_unresolved_quarantine(lake, inputs[1]),
        "status",
        "remaining_reason",
    ) == [
        ("id_taken", None),
        ("still_invalid", "invalid_amount"),
    ]

    version = lake.clean.version()
    assert (
        repairs.replay_quarantine(lake, *inputs).isEmpty()
        and lake.clean.version() == version
    )
    assert balances.upsert_balances(lake, lake.balances).isEmpty()
    update(lake, feed.deliver(make_raw_row(9, "new", amount=1000.0)))
    assert to_tuples(lake.balances.read(), "balance", "transaction_count") == [
        (19.0, 4)
    ]
    assert set(to_tuples(audits.reconcile(lake), "missing_rows", "surplus_rows")) == {
        (0, 0)
    }


def test_message_recovered_by_catch_up_is_not_duplicated_when_ingested(lake, feed):
    missing_row = make_raw_row(9, "lost", amount=7.0)
    messages = [
        make_message(i, make_payload(row))
        for i, row in enumerate([make_raw_row(0, "b"), missing_row, missing_row])
    ]
    inputs = create_df(lake.spark, FIRST_BATCH), create_df(
        lake.spark, messages, schemas.MESSAGE
    )
    run_clean_stage(lake, feed.deliver(*FIRST_BATCH))

    assert to_tuples(repairs.catch_up(lake, *inputs), "transaction_id") == [("lost",)]
    assert repairs.catch_up(lake, *inputs).isEmpty()
    assert run_clean_stage(lake, feed.deliver(missing_row)) == [
        ("a", 10.0),
        ("c", 4.0),
        ("lost", 7.0),
    ]


def test_merge_into_opening_balances_applies_each_transaction_once(lake, feed):
    opening_totals = {"balance": 1.0, "total_deposits": 1.0, "total_withdrawals": 0.0}
    accounts = [make_raw_row(0, None, user_id=user_id) for user_id in ("ada", "idle")]
    opening = create_df(
        lake.spark,
        [row | opening_totals | {"transaction_count": 1} for row in accounts],
        schemas.BALANCE,
    )

    def merge() -> list[tuple]:
        merged = balances.merge_into_opening_balances(lake, opening)
        return to_tuples(merged, "user_id", "balance", "merge_action")

    run_clean_stage(lake, feed.deliver(*FIRST_BATCH))
    expected_existing = [("ada", 7.0, "updated"), ("idle", 1.0, "unchanged")]
    assert merge() == merge() == expected_existing
    run_clean_stage(lake, feed.deliver(make_raw_row(9, "z", user_id="zed")))
    assert merge() == [*expected_existing, ("zed", 10.0, "inserted")]


def test_added_column_is_backfilled_once_then_populated_by_stream(lake, feed):
    rows = [
        make_raw_row(1, "a", type="withdrawal", raw_payload='{"device_id": "own"}'),
        make_raw_row(2, "b"),
        make_raw_row(3, "b", raw_payload='{"device_id": "of a copy"}'),
    ]
    update(lake, feed.deliver(*rows))
    before = to_records(lake.clean.read())

    backfilled = backfills.add_payload_column(
        lake, create_df(lake.spark, rows), "device_id"
    )
    version = lake.clean.version()
    assert to_records(backfilled.drop("device_id")) == before
    backfills.add_payload_column(lake, create_df(lake.spark, rows), "device_id")
    assert lake.clean.version() == version

    update(lake, feed.deliver(make_raw_row(4, "c", raw_payload='{"device_id": 5}')))
    devices = lake.sql("SELECT transaction_id, device_id FROM transactions_clean")
    assert to_tuples(devices) == [("a", "own"), ("b", None), ("c", "5")]
    assert lake.alerts.read().count() == 1


def test_accepted_retry_is_backfilled_from_its_own_payload(lake, feed):
    rows = [
        make_raw_row(
            1, "a", amount=None, raw_payload='{"device_id": "of the invalid copy"}'
        ),
        make_raw_row(2, "a", raw_payload='{"device_id": "own"}'),
    ]
    update(lake, feed.deliver(*rows, *rows), Policy(lossless=True))
    backfilled = backfills.add_payload_column(lake, lake.bronze.read(), "device_id")
    assert to_tuples(backfilled, "device_id") == [("own",)]


def test_rebuilds_overwrite_partitioned_output(lake, tmp_path):
    for rows in (
        FIRST_BATCH + SECOND_BATCH,
        FIRST_BATCH[:3] + [make_raw_row(9, "b", event_timestamp="n/a")],
    ):
        rebuilt = backfills.rebuild_clean(lake, create_df(lake.spark, rows))
        routed = backfills.write_routed_rows(lake, create_df(lake.spark, rows))
    assert to_tuples(rebuilt, "transaction_id", "event_date") == [
        ("a", at(0).date()),
        ("b", None),
    ]
    assert to_tuples(routed, "arrival_seq", "route", "duplicate_of") == [
        (1, "clean", None),
        (2, "duplicate", 1),
        (3, "quarantine", None),
        (9, "clean", None),
    ]
    assert len(list(tmp_path.glob("lake/routed_rows/v00000002/*/route=*"))) == 3
