"""Tests that plans return the same results from stored lakehouse tables as from the source data."""

import shutil
from pathlib import Path

import pytest

from tallystream.plans.catalog import PLANS
from tallystream.plans.sql import load_statements
from tests.comparison import assert_results_equal, run_sql, to_tuples

STATEMENTS = load_statements()


def create_populated_lakehouse(spark, data_dir: str, root: Path) -> str:
    """Build a lakehouse from the raw rows in `data_dir`, copying the other inputs to its root."""
    shutil.copytree(
        data_dir, root, ignore=shutil.ignore_patterns("transactions_raw.parquet")
    )
    PLANS["medallion_update_job"](spark, data_dir, target=str(root))
    return str(root)


@pytest.fixture(scope="module")
def root(spark, folders, tmp_path_factory) -> str:
    return create_populated_lakehouse(
        spark, folders["awkward"], tmp_path_factory.mktemp("filled") / "lake"
    )


@pytest.mark.parametrize(
    "name",
    ["balances_as_of", "event_mix", "profile_mismatch_alerts", "running_balance"],
)
def test_reports_read_stored_tables(spark, folders, root, name):
    assert_results_equal(
        PLANS[name](spark, root), run_sql(folders["awkward"], STATEMENTS[name])
    )


def test_stored_transactions_are_not_deduplicated_again(spark, root, capsys):
    PLANS["fraud_alerts"](spark, root).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_live_table_streams_from_stored_clean_table(spark, folders, root):
    expected = run_sql(folders["awkward"], STATEMENTS["stream_hourly_volume"])
    assert_results_equal(
        PLANS["stream_hourly_volume"](spark, root, target=root), expected
    )


def test_dashboard_audit_and_health_report_run_in_place(spark, folders, root):
    expected = run_sql(folders["awkward"], STATEMENTS["dashboard_refresh_job"])
    assert_results_equal(
        PLANS["dashboard_refresh_job"](spark, root, target=root), expected
    )
    audit = PLANS["table_reconciliation"](spark, root, target=root)
    assert set(to_tuples(audit, "missing_rows", "surplus_rows")) == {(0, 0)}
    health = PLANS["stream_health_metrics"](spark, root, target=root)
    assert to_tuples(health, "batch_id", "delay_seconds") == [(0, 0.0)] * 4


def test_lossless_update_rebuilds_from_another_lakehouse(spark, folders, root):
    expected = run_sql(folders["awkward"], STATEMENTS["lossless_update_job"])
    assert_results_equal(PLANS["lossless_update_job"](spark, root), expected)


def test_in_place_repairs_appear_in_running_balance(spark, folders, tmp_path):
    root = create_populated_lakehouse(spark, folders["awkward"], tmp_path / "lake")
    expected_ids = to_tuples(PLANS["transactions_clean"](spark, root), "transaction_id")
    for name in ("quarantine_replay", "topic_catch_up"):
        inserted = PLANS[name](spark, root, target=root)
        assert_results_equal(inserted, run_sql(folders["awkward"], STATEMENTS[name]))
        expected_ids += to_tuples(inserted, "transaction_id")
    assert sorted(
        to_tuples(PLANS["running_balance"](spark, root), "transaction_id")
    ) == sorted(expected_ids)
