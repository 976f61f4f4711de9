"""Medallion update that reads and writes standard catalog tables in a configurable format.

The tables are written by Spark's built-in sinks, so they can be queried by name without this
library. The work directory holds only streaming progress. Write atomicity depends on the format:
with Parquet, readers may see partial writes to the clean and balance tables.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream import schemas
from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import AlertRule, is_valid
from tallystream.operators import gold, silver
from tallystream.operators.dedup import drop_known_ids
from tallystream.session import stage
from tallystream.sources.catalog import stream_raw_table
from tallystream.sources.files import HadoopFileSystem
from tallystream.sources.inputs import find_lakehouse
from tallystream.sources.journal import Journal
from tallystream.sources.lakehouse import (
    ALERTS,
    BALANCES,
    BRONZE,
    CLEAN,
    QUARANTINE,
    RAW,
    Lakehouse,
)
from tallystream.sources.tables import TableSpec, sql_literal
from tallystream.streaming.intake import rebatch_stream
from tallystream.streaming.memory import first_rows_of_new_keys, with_key_markers
from tallystream.streaming.runner import (
    StaleCheckpointError,
    running,
    start,
    start_foreach_batch,
)

_FILES_PER_BATCH = 1000
# The five tables written by an update, keyed by the per-user metric each one provides.
_TABLES_BY_METRIC = {
    "received": BRONZE,
    "quarantined": QUARANTINE,
    "clean": CLEAN,
    "alerts": ALERTS,
    "accounts": BALANCES,
}


@dataclass(frozen=True)
class CatalogLayout:
    """The catalog and schemas in which the tables are registered.

    Missing schemas and tables are created in ``format`` under ``location``. Both fall back to the
    session defaults.
    """

    catalog: str = "spark_catalog"
    raw: str = "raw"
    processed: str = "processed"
    serving: str = "serving"
    format: str | None = None
    location: str | None = None

    @property
    def schemas(self) -> dict[str, str]:
        """The schema name for each medallion layer."""
        return {"bronze": self.raw, "silver": self.processed, "gold": self.serving}

    def place(self, *subdirs: str) -> str:
        """Return a LOCATION clause for a path under ``location``, or an empty string if unset."""
        return (
            f"LOCATION {sql_literal('/'.join([self.location, *subdirs]))}"
            if self.location
            else ""
        )

    def name(self, table: TableSpec) -> str:
        return f"`{self.catalog}`.`{self.schemas[table.quality]}`.{table.name}"


def update_catalog(
    workspace: Lakehouse,
    layout: CatalogLayout = CatalogLayout(),
    rule: AlertRule = AlertRule(),
) -> None:
    """Append new rows from ``raw.transactions_raw`` to bronze and silver, and overwrite gold.

    Input is read using the batch size of ``workspace``. Reruns and restarts never duplicate or lose rows.
    """
    spark = workspace.spark
    create_tables(spark, layout)
    has_checkpoint = HadoopFileSystem(spark, workspace.root).exists(
        _checkpoint_path(workspace, BRONZE)
    )
    if (
        not has_checkpoint
        and not _read_latest_table(spark, layout.name(BRONZE)).isEmpty()
    ):
        raise StaleCheckpointError(
            f"{layout.name(BRONZE)} has rows, but {workspace.root} knows nothing of them"
        )

    def read_unordered_stream(table: TableSpec) -> DataFrame:
        return spark.readStream.option("maxFilesPerTrigger", _FILES_PER_BATCH).table(
            layout.name(table)
        )

    def start_append_stream(
        df: DataFrame, table: TableSpec, timestamp_col: str | None = None
    ) -> StreamingQuery:
        table_name = layout.name(table)
        df = (
            df.withColumn(timestamp_col, F.current_timestamp()) if timestamp_col else df
        )
        writer = df.select(*table.columns).writeStream.format(
            _get_table_format(spark, table_name)
        )
        return start(
            spark,
            writer,
            _checkpoint_path(workspace, table),
            every=None,
            table=table_name,
        )

    source_df = stream_raw_table(spark, layout.name(RAW))
    raw_df = rebatch_stream(workspace, "raw_queue", source_df, ["arrival_seq"])
    start_append_stream(raw_df, BRONZE).awaitTermination()
    # Bronze files are unordered, so size-limited batches must be read from the queue instead.
    bronze_df = (
        spark.readStream.table(layout.name(BRONZE)) if raw_df is source_df else raw_df
    )
    with running(
        start_append_stream(
            silver.select_invalid_rows(read_unordered_stream(BRONZE)),
            QUARANTINE,
            "failed_at",
        )
    ):
        _start_clean_stream(workspace, bronze_df, layout.name(CLEAN)).awaitTermination()
        alerts_df = silver.alerts(read_unordered_stream(CLEAN), rule)
        with running(start_append_stream(alerts_df, ALERTS, "flagged_at")):
            balances_df = gold.balances(_read_latest_table(spark, layout.name(CLEAN)))
            balances_df.write.insertInto(layout.name(BALANCES), overwrite=True)
    for table in _TABLES_BY_METRIC.values():
        spark.catalog.refreshTable(layout.name(table))


def create_tables(spark: SparkSession, layout: CatalogLayout) -> None:
    """Create the schemas and the five medallion tables if they don't exist."""
    _create_schemas(spark, layout)
    table_format = layout.format or spark.conf.get("spark.sql.sources.default")
    for table in _TABLES_BY_METRIC.values():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layout.name(table)} ({schemas.to_ddl(table.columns)}) "
            f"USING {table_format} {layout.place(table.quality, table.name)} {table.describe()}"
        )


def summarize_user_activity(
    spark: SparkSession, layout: CatalogLayout = CatalogLayout()
) -> DataFrame:
    """Return each user's row count in each of the five tables, along with their total balance."""
    metric_dfs = (
        spark.table(layout.name(table)).select(
            "user_id",
            F.lit(metric).alias("layer"),
            (to_cents("balance") if table is BALANCES else F.lit(0)).alias("held"),
        )
        for metric, table in _TABLES_BY_METRIC.items()
    )
    counts = (
        F.count_if(F.col("layer") == metric).alias(metric)
        for metric in _TABLES_BY_METRIC
    )
    total_balance = from_cents(F.sum("held")).alias("balance")
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("user_id")
        .agg(*counts, total_balance)
    )


def build_catalog_layout(workspace: Lakehouse) -> CatalogLayout:
    """Build a layout under the work directory, prefixing schema names if the defaults are taken."""
    layout = CatalogLayout(location=f"{workspace.root}/catalog")
    _create_schemas(workspace.spark, layout)
    registered_schemas = map(
        workspace.spark.catalog.getDatabase, layout.schemas.values()
    )
    if all(
        schema.locationUri.startswith(f"{layout.location}/")
        for schema in registered_schemas
    ):
        return layout
    return replace(
        layout,
        **{name: f"{workspace.database}_{name}" for name in layout.schemas.values()},
    )


def register_raw_table(
    spark: SparkSession, layout: CatalogLayout, data_dir: str
) -> None:
    """Register the raw data in ``data_dir`` as the layout's external raw table, unless one exists."""
    _create_schemas(spark, layout)
    if lake := find_lakehouse(spark, data_dir):
        table_dir = lake.bronze.path
        glob_pattern = "*.parquet"
    elif HadoopFileSystem(spark, data_dir).is_file(f"{data_dir}/{RAW.name}.parquet"):
        table_dir = data_dir
        glob_pattern = f"{RAW.name}.parquet"
    else:
        table_dir = f"{data_dir}/{RAW.name}.parquet"
        glob_pattern = "*"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layout.name(RAW)} ({schemas.to_ddl(schemas.RAW)}) USING parquet "
        f"OPTIONS (recursiveFileLookup true, pathGlobFilter {sql_literal(glob_pattern)}, maxFileAge '36500d') "
        f"LOCATION {sql_literal(HadoopFileSystem(spark, table_dir).absolute(table_dir))}"
    )


def _create_schemas(spark: SparkSession, layout: CatalogLayout) -> None:
    for layer, schema in layout.schemas.items():
        qualified_name = f"`{layout.catalog}`.`{schema}`"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified_name} {layout.place(layer)}")


def _start_clean_stream(
    workspace: Lakehouse, bronze_df: DataFrame, table_name: str
) -> StreamingQuery:
    """Append the first record per id, if valid. Only retried batches deduplicate against the table."""
    attempt_journal = Journal(workspace.spark, f"{workspace.root}/catalog_attempts")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = first_rows_of_new_keys(batch_df, ["transaction_id"]).filter(
            is_valid()
        )
        if not attempt_journal.record(CLEAN.name, batch_id, {}):
            valid_df = stage(
                drop_known_ids(
                    valid_df, _read_latest_table(batch_df.sparkSession, table_name)
                )
            )
        output_df = valid_df.withColumn("processed_at", F.current_timestamp())
        output_df.select(*CLEAN.columns).write.insertInto(table_name)

    stream_df = with_key_markers(
        silver.cast_raw_columns(bronze_df.drop("raw_payload")),
        bronze_df.select("transaction_id"),
    )
    return start_foreach_batch(
        stream_df,
        _checkpoint_path(workspace, CLEAN),
        append_batch,
        every=None,
        mode="update",
    )


def _checkpoint_path(workspace: Lakehouse, table: TableSpec) -> str:
    return f"{workspace.root}/catalog_checkpoints/{table.name}"


def _read_latest_table(spark: SparkSession, table_name: str) -> DataFrame:
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _get_table_format(spark: SparkSession, table_name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    return next(row.data_type for row in details if row.col_name == "Provider")
