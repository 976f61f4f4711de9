"""Check physical plans for pruning and pushdown, with no cross joins or row-wise Python UDFs."""

import inspect
import re

import pytest

from tallystream.plans.catalog import PLANS

READ_ONLY_PLANS = [
    name
    for name, plan in PLANS.items()
    if "target" not in inspect.signature(plan).parameters
]


@pytest.fixture
def explained(spark, folders, capsys):
    def explain(name: str) -> str:
        PLANS[name](spark, folders["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_PLANS)
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(explained, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explained(name)
    )


def test_user_balances_prunes_unused_columns(explained):
    (read_schema,) = re.findall("ReadSchema: (.*)", explained("user_balances"))
    assert not re.search(
        "raw_payload|description|ingested_at|channel|currency", read_schema
    )


def test_partial_deduplication_runs_before_shuffle(explained):
    assert re.search(r"row_number\(\), 1, Partial", explained("transactions_clean"))


@pytest.mark.parametrize("name", ["velocity_alerts", "repeated_amount_alerts"])
def test_burst_detector_reuses_deduplication_shuffle(spark, folders, capsys, name):
    alerts_df = PLANS[name](spark, folders["awkward"])
    alerts_df.collect()
    alerts_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_validation_filters_are_pushed_down(explained):
    (filters,) = re.findall("PushedFilters: (.*)", explained("duplicate_rate"))
    assert "GreaterThan(amount,0.0)" in filters and "In(type" in filters


def test_each_payload_is_parsed_once(explained):
    assert explained("ingest_classify").count("from_json") == 1


def test_top_balances_avoids_global_sort(explained):
    assert "TakeOrderedAndProject" in explained("top_balances")
