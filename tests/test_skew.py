"""Check that hot keys are split across partitions, even with automatic broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import silver
from tallystream.plans.catalog import PLANS
from tallystream.streaming.pass_through import find_new_pairs
from tests.samples import create_df, make_raw_row, write_data_dir

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write a dataset where a third of the rows share an ID and another third differ only by ID."""

    def make_row(seq: int) -> dict:
        variants = [
            make_raw_row(seq, "hot"),
            make_raw_row(seq, f"twin-{seq}", type="withdrawal", amount=60_000.0),
            make_raw_row(seq, f"t-{seq}", 600 * seq, user_id=f"user-{seq % 500}"),
        ]
        return variants[seq % 3]

    rows = [make_row(seq) for seq in range(ROW_COUNT)]
    return write_data_dir(tmp_path_factory.mktemp("skewed"), {"transactions_raw": rows})


@pytest.fixture(scope="module")
def without_broadcasts(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_partition_sizes(df: DataFrame) -> list[int]:
    partition_ids_df = df.select(
        F.spark_partition_id().alias("partition"), F.hash(*df.columns)
    )
    return partition_ids_df.toPandas()["partition"].value_counts().tolist()


@pytest.mark.parametrize(
    "name",
    [
        "late_arrivals",
        "profile_mismatch_alerts",
        "repeated_amount_alerts",
        "running_balance",
        "split_outflow_alerts",
        "suspected_double_posts",
        "transaction_anomaly_scores",
        "velocity_alerts",
    ],
)
def test_hot_key_rows_are_spread_across_partitions(without_broadcasts, skewed, name):
    sizes = get_partition_sizes(PLANS[name](without_broadcasts, skewed))
    assert sum(sizes) > ROW_COUNT / 4
    assert max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(("deposits", "outflows"), [(1, 2000), (2000, 1), (60, 60)])
def test_pairs_with_same_timestamp_are_spread_across_partitions(
    without_broadcasts, deposits, outflows
):
    txn_types = ["deposit"] * deposits + ["transfer"] * outflows
    rows = [
        make_raw_row(seq, str(seq), type=txn_type, amount=60_000.0)
        for seq, txn_type in enumerate(txn_types)
    ]
    events_df = silver.cast_raw_columns(create_df(without_broadcasts, rows)).withColumn(
        "is_new", F.lit(True)
    )
    sizes = get_partition_sizes(find_new_pairs(events_df))
    assert sum(sizes) == deposits * outflows
    assert max(sizes) < sum(sizes) / 4
