"""Test table storage: atomic writes, versioning, upserts and catalog registration."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallystream.sources.tables import KeyedTable, TableSpec
from tallystream.streaming.runner import (
    StaleCheckpointError,
    get_checkpoint_path,
    write_batch_once,
)
from tests.comparison import to_tuples
from tests.samples import create_df

COLUMNS = {"name": "string", "size": "bigint"}
SPEC = TableSpec("things", COLUMNS, "gold", "It's a test", key=["name"])


@pytest.fixture
def things(spark):
    def build_df(*rows):
        return create_df(
            spark, [dict(zip(SPEC.columns, row)) for row in rows], SPEC.columns
        )

    return build_df


def test_new_table_is_empty_with_declared_schema(lake):
    df = lake.table(SPEC).read()
    assert dict(df.dtypes) == SPEC.columns
    assert df.isEmpty()


def test_earlier_versions_stay_readable(lake, things):
    table = lake.table(SPEC)
    table.append(things(("a", 1)), "first")
    snapshot_df = table.read()
    table.append(things(("b", 2)), "second")
    table.replace(things(("c", 3)), "third")
    table.append(things(("d", 4)), "fourth")

    assert to_tuples(snapshot_df) == to_tuples(table.read(version=1)) == [("a", 1)]
    assert to_tuples(table.read(version=2)) == [("a", 1), ("b", 2)]
    assert to_tuples(table.read()) == [("c", 3), ("d", 4)]
    assert to_tuples(table.read_added(after=1, through=4)) == [("b", 2), ("d", 4)]


@pytest.mark.parametrize("method", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(lake, things, method):
    table = lake.table(SPEC)
    table.append(things(("a", 1)), "first")
    failing_df = lake.spark.range(4, numPartitions=4).selectExpr(
        "'b' AS name", "IF(id = 3, raise_error('lost'), id) AS size"
    )
    with pytest.raises(PySparkException):
        getattr(table, method)(failing_df, "second")
    assert (table.version(), to_tuples(table.read())) == (1, [("a", 1)])


def test_rejects_column_type_mismatch(lake, things):
    table = lake.table(SPEC)
    with pytest.raises(TypeError, match="size"):
        table.append(things(("a", 1)).withColumn("size", F.lit("large")), "first")
    assert table.version() == 0


def test_replace_is_not_committed_when_verification_fails(lake, things):
    def fail_verification(written_df):
        raise ValueError(written_df.count())

    table = lake.table(SPEC)
    with pytest.raises(ValueError, match="2"):
        table.replace(things(("a", 1), ("b", 2)), "first", verify=fail_verification)
    assert table.version() == 0


def test_batch_writes_are_idempotent_across_table_rewrite(lake, things):
    table = lake.table(SPEC)
    write_batch_once(table, things(("a", 1)), 0, table.append)
    write_batch_once(table, things(("b", 2)), 1, table.append)
    table.replace(table.read(), "rewrite")
    write_batch_once(table, things(("b", 2)), 1, table.append)
    assert to_tuples(table.read()) == [("a", 1), ("b", 2)]

    with pytest.raises(StaleCheckpointError):
        write_batch_once(table, things(("c", 3)), 0, table.append)


def test_rejects_stream_restart_when_checkpoint_is_missing(lake, things):
    table = lake.table(SPEC)
    assert get_checkpoint_path(table) == table.checkpoint
    write_batch_once(table, things(("a", 1)), 0, table.append)
    with pytest.raises(StaleCheckpointError):
        get_checkpoint_path(table)


def test_upsert_updates_inserts_and_deletes_rows(lake, things):
    table = lake.keyed_table(SPEC)
    table.upsert(things(("a", 1), ("b", 2), (None, 3)), "first")
    commit = table.upsert(
        things(("b", 0), (None, 4), ("c", 5)), "next", removed=F.col("size") == 0
    )
    lake.register(table)

    expected = [("a", 1), ("c", 5), (None, 4)]
    assert to_tuples(table.read()) == expected
    assert to_tuples(lake.spark.table(f"{lake.database}.things")) == expected
    assert table.changes.read_commits([commit]).count() == 3


def test_change_log_is_compacted_once_it_outgrows_the_table(lake, things, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER", 2)
    table = lake.keyed_table(SPEC)
    for batch_id in range(3):
        write_batch_once(
            table, things(("a", batch_id), (str(batch_id), 0)), batch_id, table.upsert
        )
    assert len(table.changes.live_commits()) == 1
    assert table.last_batch() == 2
    assert to_tuples(table.read()) == [("0", 0), ("1", 0), ("2", 0), ("a", 2)]


def test_catalog_reflects_upserts_after_compaction(lake, things):
    table = lake.keyed_table(SPEC)
    last_batch_id = KeyedTable.FOLD_AFTER + 1
    lake.register(table)
    for batch_id in range(last_batch_id + 1):
        write_batch_once(table, things(("a", batch_id)), batch_id, table.upsert)
    assert len(table.changes.live_commits()) == 2
    lake.spark.catalog.refreshTable(f"{lake.database}.things_changes")
    assert to_tuples(lake.spark.table(f"{lake.database}.things")) == [
        ("a", last_batch_id)
    ]


def test_catalog_reflects_comment_quality_property_and_added_columns(lake, things):
    table = lake.table(SPEC)
    table_name = f"{lake.database}.things"
    lake.register(table)
    evolved_df = things(("a", 1)).withColumn("note", F.lit("x"))
    table.replace(evolved_df, "widened", new_columns={"note": "string"})
    lake.register(table)

    assert lake.spark.catalog.getTable(table_name).description == SPEC.comment
    assert (
        lake.spark.sql(f"SHOW TBLPROPERTIES {table_name} ('quality')").first().value
        == "gold"
    )
    assert to_tuples(lake.spark.table(table_name)) == [("a", 1, "x")]
