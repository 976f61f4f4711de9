"""Test ingestion from bounded batches, incremental file sources and catalog tables."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallystream import schemas
from tallystream.jobs import catalog_update
from tallystream.jobs.update import update
from tallystream.operators import silver
from tallystream.plans import live, medallion
from tallystream.sources.catalog import read_raw_table, stream_raw_table
from tallystream.sources.lakehouse import ChangedSourceError, Lakehouse
from tallystream.streaming import health, ingest, intake
from tallystream.streaming.runner import StaleCheckpointError
from tests.comparison import to_records, to_tuples
from tests.samples import (
    FileStreamSource,
    at,
    remove_last_commit,
    create_df,
    make_message,
    make_payload,
    make_raw_row,
    write_data_dir,
)


@pytest.fixture
def source(spark, tmp_path) -> FileStreamSource:
    """Return a file stream source for the raw table in the ``tmp_path`` data directory."""
    return FileStreamSource(spark, tmp_path / "transactions_raw.parquet")


def get_bronze_batch_seqs(lake) -> list[list[int]]:
    batches = (
        lake.bronze.read_commits([commit]) for commit in lake.bronze.live_commits()
    )
    return [
        [row["arrival_seq"] for row in to_records(batch_df)] for batch_df in batches
    ]


def test_silver_processes_bounded_batches_in_order_and_resumes_after_crash(
    spark, source, tmp_path
):
    def inject_failure(batch: dict) -> None:
        if (batch["table_name"], batch["batch_id"]) == ("transactions_clean", 1):
            raise ConnectionError("made-up crash")

    lake = Lakehouse(spark, str(tmp_path / "lake"), batch_size=2)
    source.deliver(
        make_raw_row(5, "a", 50, amount=5.0), make_raw_row(4, "b", 40, amount=4.0)
    )
    source.deliver(
        make_raw_row(3, "c", 30), make_raw_row(2, "b", 20), make_raw_row(1, "a", 10)
    )
    with pytest.raises(StreamingQueryException):
        update(lake, source.stream, on_batch=inject_failure)
    update(lake, source.stream)
    assert to_tuples(lake.clean.read(), "arrival_seq") == [(1,), (2,), (3,)]

    batches = to_records(
        health.batch_health(lake).filter("table_name = 'transactions_clean'")
    )
    assert (
        sum(b["rows_read"] for b in batches) == 5
        and max(b["rows_read"] for b in batches) == 2
    )
    assert batches[0]["delay_seconds"] >= 30 and batches[-1]["delay_seconds"] == 0


def test_each_stream_starts_once_and_gold_is_computed_once(lake, tmp_path, monkeypatch):
    original_start = DataStreamWriter.start
    started_writers = []
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda w: started_writers.append(w) or original_start(w),
    )
    messages = (
        make_message(n, make_payload(make_raw_row(n, f"t{n % 3}", amount=n + 1.0)), n)
        for n in range(5)
    )
    FileStreamSource(
        lake.spark, tmp_path / "transaction_events.parquet", schemas.MESSAGE
    ).deliver(*messages)

    balances_df = medallion.topic_to_balances_job(
        lake.spark, str(tmp_path), target=lake.root, batch_size=2
    )
    assert to_tuples(balances_df, "balance") == [(6.0,)]
    assert (len(started_writers), lake.balances.version()) == (7, 1)
    assert (
        max(lake.raw.read_commits([commit]).count() for commit in lake.raw.history())
        == 2
    )
    assert to_tuples(lake.raw.read(), "shard_offset", "arrival_seq") == [
        (n, n + 1) for n in range(5)
    ]


def test_first_run_can_start_from_latest_offset(lake, tmp_path):
    topic = FileStreamSource(
        lake.spark, tmp_path / "transaction_events.parquet", schemas.MESSAGE
    )
    for offset, starting_position in enumerate(["latest", "latest", "earliest"]):
        topic.deliver(make_message(offset, "{}"))
        messages = intake.stream_topic_batches(lake, str(tmp_path), starting_position)
        ingest.start_landing(lake, messages).awaitTermination()
    assert to_tuples(lake.raw.read(), "shard_offset") == [(1,), (2,)]


def test_catalog_tables_ingest_exactly_once_across_updates_and_crashes(
    lake, source, tmp_path
):
    def run_update(*rows: dict) -> list[tuple]:
        source.deliver(*rows)
        return to_tuples(
            medallion.catalog_update_job(lake.spark, str(tmp_path), target=lake.root)
        )

    assert run_update(
        make_raw_row(1, "a", type="withdrawal"), make_raw_row(2, None)
    ) == [("ada", 2, 1, 1, 1, 1, -10.0)]
    for checkpoint in (tmp_path / "lake/catalog_checkpoints").iterdir():
        remove_last_commit(str(checkpoint))
    assert run_update(make_raw_row(3, "a"), make_raw_row(4, "b", bank="South")) == [
        ("ada", 4, 1, 2, 1, 2, 0.0)
    ]

    for table in lake.medallion:
        catalog_entry = lake.spark.catalog.getTable(
            catalog_update.build_catalog_layout(lake).name(table.spec)
        )
        assert (catalog_entry.tableType, catalog_entry.description) == (
            "EXTERNAL",
            table.spec.comment,
        )
    with pytest.raises(StaleCheckpointError):
        catalog_update.update_catalog(
            Lakehouse(lake.spark), catalog_update.build_catalog_layout(lake)
        )


def test_catalog_clean_table_loads_bounded_batches_in_order(lake, source, tmp_path):
    def run_update(*rows: dict) -> list[tuple]:
        source.deliver(*rows)
        audit_df = medallion.catalog_update_job(
            lake.spark, str(tmp_path), target=lake.root, batch_size=2
        )
        return to_tuples(audit_df, "received", "clean", "balance")

    checkpoint = tmp_path / "lake/catalog_checkpoints" / lake.clean.spec.name
    duplicate = make_raw_row(5, "a", amount=99.0)
    assert run_update(
        duplicate, *(make_raw_row(n, txn_id) for n, txn_id in enumerate("abcd", 1))
    ) == [(5, 4, 40.0)]
    assert len(list(checkpoint.glob("commits/[0-9]*"))) >= 3

    remove_last_commit(str(checkpoint))
    assert run_update(make_raw_row(6, "b", amount=99.0), make_raw_row(7, "e")) == [
        (7, 5, 50.0)
    ]


def test_rejects_source_change_that_would_duplicate_rows(spark, lake, tmp_path):
    tables = {
        "transactions_raw": [make_raw_row(1, None)],
        "transaction_events": [make_message(1, "?")],
    }
    original_dir, copy_dir = (
        write_data_dir(tmp_path / name, tables) for name in ("here", "copy")
    )
    medallion.quarantine_stream_job(spark, original_dir, target=lake.root)
    medallion.bad_event_archive_job(spark, original_dir, target=lake.root)

    with pytest.raises(ChangedSourceError, match="here"):
        medallion.quarantine_stream_job(spark, copy_dir, target=lake.root)
    with pytest.raises(ChangedSourceError, match="queue"):
        medallion.bad_event_archive_job(
            spark, original_dir, target=lake.root, batch_size=1
        )
    assert lake.quarantine.read().count() == 1
    assert to_tuples(
        live.stream_health_metrics(spark, copy_dir, target=lake.root), "rows_written"
    ) == [(1,), (1,)]


def test_standalone_jobs_resume_from_bronze_after_medallion_update(
    lake, source, tmp_path
):
    job_args = lake.spark, str(tmp_path)
    source.deliver(make_raw_row(1, None), make_raw_row(2, "a"))
    medallion.medallion_update_job(*job_args, target=lake.root)

    source.deliver(make_raw_row(3, None), make_raw_row(4, "b"))
    quarantined_df = medallion.quarantine_stream_job(*job_args, target=lake.root)
    assert to_tuples(quarantined_df, "arrival_seq") == [(1,), (3,)]
    assert to_tuples(
        live.stream_balance_upsert(*job_args, target=lake.root), "balance"
    ) == [(20.0,)]
    assert get_bronze_batch_seqs(lake) == [[1, 2], [3, 4]]


def test_catalog_table_without_arrival_seq_is_ordered_by_ingestion_time(lake, tmp_path):
    def append_rows(*rows: dict) -> None:
        raw_df = create_df(
            lake.spark, list(rows), schemas.omit_columns(schemas.RAW, "arrival_seq")
        )
        raw_df.write.saveAsTable(
            table_name, "parquet", "append", path=str(tmp_path / "landed")
        )

    lake.register()
    table_name = f"{lake.database}.landed"
    append_rows(
        make_raw_row(0, "a", amount=3.0, ingested_at="n/a"),
        make_raw_row(0, "a", amount=2.0, ingested_at=at(5.000001).isoformat()),
        make_raw_row(0, "a", amount=1.0, ingested_at=at(5).isoformat()),
    )
    update(lake, stream_raw_table(lake.spark, table_name))
    append_rows(make_raw_row(0, "a", 60), make_raw_row(0, "b", 60))
    update(lake, stream_raw_table(lake.spark, table_name))

    single_batch_df = silver.clean(read_raw_table(lake.spark, table_name))
    for clean_df in (lake.clean.read(), single_batch_df):
        assert to_tuples(clean_df, "transaction_id", "amount") == [
            ("a", 1.0),
            ("b", 10.0),
        ]
