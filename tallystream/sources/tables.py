"""Parquet tables with atomic commits and support for idempotent retries.

Spark writes each batch to a staging directory, and a single rename makes it a numbered *commit*::

    transactions_clean/v00000000/commit=00000001.add.stream-0/
                                 commit=00000002.add.stream-1/
                       v00000003/commit=00000003.all.backfill/

An ``add`` commit appends. An ``all`` commit replaces the contents in a new version directory.
The trailing label identifies the source of a commit, so a retried job can detect that it has
already committed. Files are never overwritten or deleted, so a failed write leaves the table
unchanged. Concurrent writers are not supported.

Streams read a table in micro-batches bounded by ``maxFilesPerTrigger``. If a table has an
``order``, its files hold consecutive ranges of rows, so micro-batches preserve that sort order.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.dedup import last_per_key
from tallystream.schemas import Columns, to_ddl
from tallystream.sources.files import HadoopFileSystem, stream_files

DEFAULT_BATCH_SIZE = 1_000_000_000
_ROWS_PER_FILE = 1_000_000
_BATCH_PREFIX = "stream-"
# Dictionary encoding only adds overhead for these high-cardinality columns.
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("arrival_seq", "transaction_id", "event_timestamp", "raw_payload")
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, layout and catalog metadata."""

    name: str
    columns: Columns
    quality: str
    comment: str
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def describe(self) -> str:
        """Return the DDL clauses that set the table's comment and quality property."""
        return f"COMMENT {sql_literal(self.comment)} TBLPROPERTIES ('quality' = '{self.quality}')"


def sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return json.dumps(text, ensure_ascii=False)


def batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"{_BATCH_PREFIX}{batch_id}"


class Commit(NamedTuple):
    """Metadata for a completed write, parsed from its directory name."""

    number: int
    replaces: bool
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, commit_type, label = path.rpartition("/commit=")[2].split(".", 2)
        return cls(int(number), commit_type == "all", label, path)

    @property
    def version_folder(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def batch_id(self) -> int | None:
        """The commit's micro-batch ID, or ``None`` if a batch job wrote it."""
        is_streaming = self.label.startswith(_BATCH_PREFIX)
        return int(self.label.removeprefix(_BATCH_PREFIX)) if is_streaming else None


class Table:
    """A versioned table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        self.spark = spark
        self.spec = spec
        self._rows_per_file = min(batch_size, _ROWS_PER_FILE)
        self._files_per_batch = batch_size // self._rows_per_file
        self.path = f"{root}/{spec.name}"
        # Store the writer's checkpoint inside the table directory so they share a lifecycle.
        self.checkpoint = f"{self.path}/_checkpoint"
        self._files = HadoopFileSystem(spark, root)

    def history(self) -> Iterator[Commit]:
        """Yield commits, newest first. Older version directories are listed lazily."""
        for version_dir in self._files.glob_descending(f"{self.path}/v*"):
            yield from map(
                Commit.at, self._files.glob_descending(f"{version_dir}/commit=*")
            )

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        return next(self.history(), None)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        latest = self.latest()
        return latest.number if latest else 0

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits in the snapshot at ``version`` (default: latest), oldest first."""
        commits = []
        for commit in self.history():
            if version is None or commit.number <= version:
                commits.append(commit)
                if commit.replaces:
                    break
        return commits[::-1]

    def last_batch(self) -> int:
        """Return the last committed micro-batch ID, or -1 if there is none."""
        batch_ids = (commit.batch_id for commit in self.history())
        return next((batch_id for batch_id in batch_ids if batch_id is not None), -1)

    def size(self, commit: Commit) -> int:
        """Return the total size of a commit's files in bytes."""
        return self._files.size(commit.path)

    def columns(self) -> Columns:
        """Return the declared columns plus any added through schema evolution."""
        return self._columns_at(self.latest())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest), isolated from later commits."""
        return self.read_commits(self.live_commits(version))

    def read_added(self, after: int, through: int) -> DataFrame:
        """Read the rows appended in the version range ``(after, through]``."""
        newer = takewhile(lambda commit: commit.number > after, self.history())
        return self.read_commits(
            [c for c in newer if c.number <= through and not c.replaces]
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        latest = max(commits, default=None)
        columns = self._columns_at(latest)
        reader = self.spark.read.schema(to_ddl(columns))
        if latest and self.spec.partition_by:
            reader = reader.option("basePath", latest.version_folder)
        return reader.parquet(*(commit.path for commit in commits)).selectExpr(
            *_quote_columns(columns)
        )

    def stream(self) -> DataFrame:
        """Stream appended rows in bounded micro-batches, ignoring overwrites.

        In an unsorted table every partition writes files, so the limit scales by partition count.
        """
        file_multiplier = (
            1
            if self.spec.order
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return self.stream_labelled(
            "*", maxFilesPerTrigger=str(self._files_per_batch * file_multiplier)
        )

    def stream_labelled(self, label: str, **options: str) -> DataFrame:
        """Stream appends matching ``label``, by default reading all available files per trigger."""
        commit_glob = f"{self.path}/v*/commit=*.add.{label}"
        return stream_files(self.spark, commit_glob, self.spec.columns, **options)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort rows by the table's sort order, if it has one."""
        sort_cols = self.spec.order
        return (
            rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            if sort_cols
            else rows
        )

    def append(self, rows: DataFrame, label: str) -> Commit:
        """Append rows. For a sorted table, they must be partitioned and sorted as by ``arrange``."""
        latest = self.latest()
        next_version = latest.number + 1 if latest else 1
        path = f"{self._folder_of(latest)}/commit={next_version:08d}.add.{label}"
        staging_path = self._files.new_draft(self.path)
        self._write(rows, self._columns_at(latest), staging_path)
        if self.spec.order:
            self._files.date_in_order(staging_path, after=latest and latest.path)
        self._files.publish(staging_path, path)
        return Commit.at(path)

    def replace(
        self,
        rows: DataFrame,
        label: str,
        *,
        new_columns: Columns | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. Nothing is committed if ``verify`` raises on the staged data."""
        next_version = self.version() + 1
        columns = self.columns() | (new_columns or {})
        staged = Commit.at(
            f"{self._files.new_draft(self.path)}/commit={next_version:08d}.all.{label}"
        )
        self._write(rows, columns, staged.path)
        if columns != self.spec.columns:
            self._files.write_text(
                f"{staged.version_folder}/_columns.json", json.dumps(columns)
            )
        if verify:
            verify(self.read_commits([staged]))
        self._files.publish(staged.version_folder, f"{self.path}/v{next_version:08d}")

    def register(self, database: str) -> None:
        """Create or update the catalog entry for an unpartitioned table."""
        name = f"{database}.{self.spec.name}"
        latest = self.latest()
        columns = self._columns_at(latest)
        version_dir = self._folder_of(latest)
        location = f"LOCATION {sql_literal(version_dir)}"
        if not self.spark.catalog.tableExists(name):
            self._files.make_folder(version_dir)
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) {location} {self.spec.describe()}"
            )
            return
        self.spark.sql(f"ALTER TABLE {name} SET {location}")
        existing_cols = self.spark.table(name).columns
        if added_cols := {
            column: dtype
            for column, dtype in columns.items()
            if column not in existing_cols
        }:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(added_cols)})")
        # Reading the schema cached the table's file listing in this session, so invalidate it.
        self.spark.catalog.refreshTable(name)

    def _folder_of(self, commit: Commit | None) -> str:
        return commit.version_folder if commit else f"{self.path}/v{0:08d}"

    def _columns_at(self, commit: Commit | None) -> Columns:
        path = f"{self._folder_of(commit)}/_columns.json"
        if self._files.exists(path):
            return json.loads(self._files.read_text(path))
        return self.spec.columns

    def _write(self, rows: DataFrame, columns: Columns, path: str) -> None:
        rows = rows.selectExpr(*_quote_columns(columns))
        # A single file with a mismatched column type would make the whole table unreadable.
        if mismatched := {
            name: dtype for name, dtype in rows.dtypes if dtype != columns[name]
        }:
            raise TypeError(f"{self.spec.name} can't take {to_ddl(mismatched)}")
        writer = rows.write.options(**_WRITE_OPTIONS).partitionBy(
            *self.spec.partition_by
        )
        if self.spec.order:
            writer = writer.option("maxRecordsPerFile", self._rows_per_file)
        writer.parquet(path)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Changes are appended to the changelog table ``<name>_changes``, and reads return the latest row
    per key. The changelog is compacted once the changes are at least as large as the base, so
    amortized write cost scales with the changes and read cost scales with the table size.
    """

    FOLD_AFTER = 8

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        columns = spec.columns | {"_version": "bigint", "_removed": "boolean"}
        changelog_spec = replace(spec, name=f"{spec.name}_changes", columns=columns)
        self.changes = Table(spark, root, changelog_spec)
        self.checkpoint = self.changes.checkpoint
        self._listed_in: set[str] = set()

    def version(self) -> int:
        return self.changes.version()

    def last_batch(self) -> int:
        return self.changes.last_batch()

    def read(self, *, reached: Column | None = None) -> DataFrame:
        """Return the latest row for each key.

        Only changes since the last compaction are deduplicated; the base is just anti-joined
        against their keys. ``reached`` is a predicate pushed down to the scan. It must be
        monotonic: once true for a key, it must stay true for all later versions of that key.
        """

        def scan(commits: list[Commit]) -> DataFrame:
            df = self.changes.read_commits(commits)
            return df if reached is None else df.filter(reached)

        commits = self.changes.live_commits()
        df = scan(commits[:1])
        if len(commits) > 1:
            key = F.struct(*self.spec.key)
            changes_df = scan(commits[1:])
            unchanged_df = df.join(
                changes_df.select(key.alias("_key")), key == F.col("_key"), "left_anti"
            )
            df = unchanged_df.union(
                last_per_key(changes_df, self.spec.key, ["_version"])
            )
        return df.filter("NOT _removed").drop("_version", "_removed")

    def upsert(
        self, rows: DataFrame, label: str, *, removed: Column | None = None
    ) -> Commit:
        """Upsert rows, deleting the keys for which ``removed`` is true. Keys must be unique."""
        commit = self.changes.append(self._stamped(rows, removed), label)
        base, *deltas = self.changes.live_commits()
        size = self.changes.size
        if (
            len(deltas) % self.FOLD_AFTER == 0
            and deltas
            and sum(map(size, deltas)) >= size(base)
        ):
            self.changes.replace(self._stamped(self.read()), label)
            # The catalog still points to the old version directory, which gets no further commits.
            for database in self._listed_in:
                self.changes.register(database)
        return commit

    def register(self, database: str) -> None:
        """Register the changelog table, plus a view of the current rows under this table's name."""
        self.changes.register(database)
        self._listed_in.add(database)
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {database}.{self.spec.name} {self.spec.describe()} AS
            SELECT {", ".join(self.spec.columns)} FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.spec.key)} ORDER BY _version DESC) AS _place
                FROM {database}.{self.changes.spec.name})
            WHERE _place = 1 AND NOT _removed
        """)

    def _stamped(self, rows: DataFrame, removed: Column | None = None) -> DataFrame:
        return rows.withColumns(
            {
                "_version": F.lit(self.version() + 1).cast("bigint"),
                "_removed": F.lit(False) if removed is None else removed,
            }
        )


def _quote_columns(columns: Columns) -> list[str]:
    return [f"`{name}`" for name in columns]
