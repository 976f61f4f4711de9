"""Tests for the command-line interface."""

import pytest

from tallystream import cli, schemas
from tallystream.cli import main
from tallystream.plans.catalog import PLANS
from tests.comparison import to_tuples
from tests.samples import (
    at,
    create_df,
    make_message,
    make_payload,
    make_raw_row,
    write_data_dir,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    rows = [make_raw_row(seq, id_, 60 * seq) for seq, id_ in enumerate("aab")]
    messages = [
        make_message(offset, make_payload(row)) for offset, row in enumerate(rows)
    ]
    return write_data_dir(
        tmp_path / "data", {"transactions_raw": rows, "transaction_events": messages}
    )


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a helper that runs a command with ``--output`` and reads the result as a DataFrame."""

    def run_command(*args: str):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_list_prints_all_plans(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_describe_prints_plan_options(capsys):
    main(["describe", "clean_stream_job"])
    assert "Options: --target --batch-size" in capsys.readouterr().out


def test_run_rejects_unsupported_plan_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_balances", "data", "--batch-size", "5"])
    assert "takes no --batch-size" in capsys.readouterr().err


def test_naive_timestamp_is_parsed_as_utc(result_of, data_dir):
    naive_timestamp = at(60).replace(tzinfo=None).isoformat()
    result_df = result_of(
        "run", "balances_as_of", data_dir, "--moment", naive_timestamp
    )
    assert to_tuples(result_df, "balance_then", "balance_now") == [(10.0, 20.0)]


def test_run_populates_lakehouse_queryable_with_sql(result_of, lake, data_dir, capsys):
    balances_df = result_of(
        "run", "topic_to_balances_job", data_dir, "--target", lake.root
    )
    assert to_tuples(balances_df, "user_id", "balance") == [("ada", 20.0)]
    main(["sql", lake.root, "SELECT count(*) AS landed FROM transactions_raw"])
    assert "|     3|" in capsys.readouterr().out


def test_dashboard_health_and_audit_reflect_update_from_topic(
    result_of, lake, data_dir
):
    main(["update", lake.root, "--data-dir", data_dir, "--threshold", "5"])
    assert ("alerts", 2.0) in to_tuples(
        result_of("dashboard", lake.root), "widget", "figure"
    )
    assert ("fraud_alerts", 2) in to_tuples(
        result_of("health", lake.root), "table_name", "rows_read"
    )

    main(["audit", lake.root])
    with pytest.raises(SystemExit, match="1"):
        main(["audit", lake.root, "--threshold", "100000"])


def test_update_reads_raw_table_from_catalog(result_of, lake, tmp_path):
    lake.register()
    table_name = f"{lake.database}.landed"
    columns = schemas.omit_columns(schemas.RAW, "arrival_seq")
    raw_df = create_df(
        lake.spark, [make_raw_row(0, "a"), make_raw_row(0, "b", type=None)], columns
    )
    raw_df.write.saveAsTable(table_name, "parquet", path=str(tmp_path / "landed"))

    main(
        ["update", lake.root, "--raw-table", table_name, "--lossless", "--incremental"]
    )
    summary_df = result_of("tables", lake.root)
    assert (
        dict(to_tuples(summary_df, "table_name", "row_count"))["dlq_transactions"] == 1
    )


def test_update_ingests_with_given_batch_size(lake, data_dir):
    main(["update", lake.root, "--data-dir", data_dir, "--batch-size", "1"])
    assert [
        lake.raw.read_commits([commit]).count() for commit in lake.raw.history()
    ] == [1, 1, 1]


def test_update_passes_starting_offsets_and_batch_size_to_kafka(lake, monkeypatch):
    def fake_stream_kafka(_, options: dict) -> None:
        raise ConnectionRefusedError(
            options["startingOffsets"], options["maxOffsetsPerTrigger"]
        )

    monkeypatch.setattr(cli, "stream_kafka", fake_stream_kafka)
    with pytest.raises(ConnectionRefusedError, match="latest.*10"):
        main(
            [
                "update",
                lake.root,
                "--kafka",
                "b:9092",
                "--start",
                "latest",
                "--batch-size",
                "10",
            ]
        )
