"""Lakehouse tables for a single deployment, stored under one root directory."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas
from tallystream.session import scratch_path
from tallystream.sources.files import HadoopFileSystem
from tallystream.sources.journal import Journal
from tallystream.sources.tables import (
    DEFAULT_BATCH_SIZE,
    KeyedTable,
    Table,
    TableSpec,
    sql_literal,
)

RAW = TableSpec(
    "transactions_raw",
    schemas.RAW | schemas.TOPIC_POSITION,
    "bronze",
    "Every message of the topic, once and unfiltered",
    order=["arrival_seq"],
)
BRONZE = TableSpec(
    "transactions_stream",
    schemas.RAW,
    "bronze",
    "Landed rows as the silver jobs receive them",
    order=["arrival_seq"],
)
QUARANTINE = TableSpec(
    "dlq_transactions",
    schemas.QUARANTINE,
    "silver",
    "Invalid events and the first rule each broke",
)
CLEAN = TableSpec(
    "transactions_clean",
    schemas.CLEAN,
    "silver",
    "Typed and valid transactions, one row per id",
)
ALERTS = TableSpec(
    "fraud_alerts",
    schemas.ALERT,
    "silver",
    "Clean transactions that an analyst should look at",
)
BALANCES = TableSpec(
    "user_balances",
    schemas.BALANCE,
    "gold",
    "Balance, totals and last activity of each account",
)


class ChangedSourceError(ValueError):
    """Raised when a job's source differs from the one it has recorded progress for."""


class ChangedPolicyError(ValueError):
    """Raised when a job's routing policy differs from the one used to populate the silver tables."""


class Lakehouse:
    """The core tables and journals under ``root``, with ``database`` as their catalog database.

    ``root`` defaults to a new path in the session's shared directory. Set ``archive`` to store
    invalid messages outside the root. Streams read the tables in batches of at most
    ``batch_size`` rows, one billion by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        database: str | None = None,
        archive: str | None = None,
        batch_size: int | None = None,
    ):
        if batch_size is not None and batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        root = root or scratch_path(spark, "lakehouse")
        self.spark = spark
        self.root = HadoopFileSystem(spark, root).absolute(root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"tallystream_{digest[:12]}"
        self.archive = archive or f"{self.root}/dlq"
        self.batch_size = batch_size

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec, self.batch_size or DEFAULT_BATCH_SIZE)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.root, spec)

    @cached_property
    def raw(self) -> Table:
        return self.table(RAW)

    @cached_property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @cached_property
    def quarantine(self) -> Table:
        return self.table(QUARANTINE)

    @cached_property
    def clean(self) -> Table:
        return self.table(CLEAN)

    @cached_property
    def alerts(self) -> Table:
        return self.table(ALERTS)

    @cached_property
    def balances(self) -> Table:
        return self.table(BALANCES)

    @property
    def medallion(self) -> list[Table]:
        """The five tables maintained by an update, in dependency order."""
        return [self.bronze, self.quarantine, self.clean, self.alerts, self.balances]

    @cached_property
    def updates(self) -> Journal:
        """Journal of the table versions at the end of each completed update."""
        return Journal(self.spark, f"{self.root}/updates")

    @cached_property
    def batches(self) -> Journal:
        """Journal of what each streaming micro-batch read and wrote."""
        return Journal(self.spark, f"{self.root}/batches")

    @cached_property
    def _choices(self) -> Journal:
        return Journal(self.spark, f"{self.root}/choices")

    def settle(self, key: str, value: str) -> str:
        """Persist a write-once lakehouse setting if it is unset, and return the stored value."""
        return (
            value if self._choices.record(key, 0, {key: value}) else self.settled(key)
        )

    def settled(self, key: str) -> str | None:
        """Return the value of a write-once setting, or None if it is unset."""
        return (self._choices.latest(key) or {}).get(key)

    def keep_to_routing(self, routing: str) -> None:
        """Record the silver routing policy, or raise if a different one is already recorded."""
        if (stored_routing := self.settle("routing", routing)) != routing:
            raise ChangedPolicyError(
                f"The rows in {self.root} were given {stored_routing} routing. For {routing} routing, fill a"
                " new lakehouse, with this one as its data folder."
            )

    def keep_to_source(self, consumer: str, source: str) -> None:
        """Record a consumer's source, or raise if a different one is already recorded.

        Streaming checkpoints track processed files by path, so reading the same rows from different
        files would reprocess all of them.
        """
        if (stored_source := self.settle(consumer, source)) != source:
            raise ChangedSourceError(
                f"{consumer} in {self.root} is fed by {stored_source}, not {source}"
            )

    def register(self, *tables: Table | KeyedTable) -> None:
        """Register each table's current state in the catalog, with its comment and quality tier."""
        location = sql_literal(self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in tables:
            table.register(self.database)

    def sql(self, query: str, *extra_tables: Table | KeyedTable) -> DataFrame:
        """Run a query that references the raw, medallion and extra tables by unqualified name."""
        self.register(self.raw, *self.medallion, *extra_tables)
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)
