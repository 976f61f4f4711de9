"""The medallion pipeline: from the topic through the bronze and silver tables to the balances."""

from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas
from tallystream.functions.rules import Policy
from tallystream.jobs import audits, catalog_update
from tallystream.jobs.backfills import backfill_clean
from tallystream.jobs.balances import recompute_balances
from tallystream.jobs.update import build_dashboard, get_last_policy, update
from tallystream.reports.topic import archive_by_day
from tallystream.sources.archive import read_archive
from tallystream.sources.inputs import read_raw
from tallystream.sources.lakehouse import Lakehouse
from tallystream.streaming import ingest, medallion
from tallystream.streaming.intake import raw_rows, stream_topic_batches


def topic_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Ingest every message exactly once, archive the invalid ones, and return the raw table.

    Returns one row per shard and offset. Duplicate, invalid and malformed messages are all
    ingested, so that future rules can be applied to the full history. For a malformed message, the
    event columns are null and only ``raw_payload`` holds its content.
    """
    lake = Lakehouse(spark, target, archive=archive, batch_size=batch_size)
    ingest.ingest(lake, stream_topic_batches(lake, data_dir))
    return lake.raw.read().select(
        *schemas.TOPIC_POSITION, *schemas.EVENT, "raw_payload"
    )


def bad_event_archive_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Archive the messages that fail ingest validation, and return the archive's contents.

    Writes one JSON record per invalid message, with the original payload and the first failed
    check, partitioned by the UTC date of the broker timestamp.
    """
    lake = Lakehouse(spark, target, archive=archive, batch_size=batch_size)
    return _refresh_and_read_archive(lake, data_dir).drop("archive_date")


def archive_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Summarize archived messages and their senders by date, error reason and channel.

    The archive is refreshed first, then queried in place. Dates come from the partition paths.
    """
    return archive_by_day(
        _refresh_and_read_archive(Lakehouse(spark, target, archive=archive), data_dir)
    )


def bronze_stream_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream the raw table into bronze, and return the bronze table that the silver jobs read.

    Rows are appended unchanged. The copy isolates the silver jobs from rewrites of the source.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    refresh_bronze(lake, data_dir)
    return lake.bronze.read()


def quarantine_stream_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Quarantine each invalid event with the first rule it fails, and return the quarantine table.

    Invalid events are not deduplicated. Each row keeps its payload so that it can be repaired.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    refresh_quarantine(lake, data_dir)
    return lake.quarantine.read().drop("failed_at")


def clean_stream_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Update and return the clean table of typed, deduplicated and validated transactions.

    Deduplication keeps the first arrival of each id. Later duplicates are dropped regardless of
    their delay or content, even after a restart.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    refresh_clean(lake, data_dir)
    return lake.clean.read().select(*schemas.EVENT)


def fraud_alert_stream_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Flag withdrawals and large amounts as they reach the clean table, and return the alerts.

    The alert stream reads only the clean table, so invalid rows and duplicates never raise alerts.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    refresh_clean(lake, data_dir)
    medallion.start_alerts(lake, get_last_policy(lake).alert_rule).awaitTermination()
    return lake.alerts.read().drop("flagged_at")


def user_balances_job(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Recompute the balances serving table from the full clean table, and return it.

    Returns one row per user, name, bank and account number. The table is replaced atomically.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    recompute_balances(lake)
    return lake.balances.read()


def medallion_update_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Update all five tables from the raw table, and return a summary of each.

    Bronze, quarantine, clean and alerts are updated incrementally; balances are fully recomputed.
    Returns one row per table, with its quality tag, row count, user count and total amount.
    """
    return audits.summarize_tables(
        updated(Lakehouse(spark, target, batch_size=batch_size), data_dir)
    )


def lossless_update_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Update all five tables, dropping only true duplicates, and return a summary of each.

    Unlike ``medallion_update_job``, this quarantines rows with a null type and accepts a valid retry
    after an invalid first arrival. It rejects a target already loaded without the lossless policy.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    return audits.summarize_tables(updated(lake, data_dir, Policy(lossless=True)))


def catalog_update_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Update the five tables as regular catalog tables, and summarize each user's activity in them.

    Registers the raw table from ``data_dir`` in the catalog and creates the ``raw``, ``processed``
    and ``serving`` schemas under ``target``, prefixing the names if they conflict with other schemas.
    Returns one row per user, with their total balance and row count in each table, read by name.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    layout = catalog_update.build_catalog_layout(lake)
    catalog_update.register_raw_table(spark, layout, data_dir)
    catalog_update.update_catalog(lake, layout)
    return catalog_update.summarize_user_activity(spark, layout)


def topic_to_balances_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Run the pipeline end to end, applying each transaction to the balances exactly once.

    Ingests new messages, archives the invalid ones, updates all five tables from the ingested rows
    and returns the balances table. Rows with the same id are processed in broker arrival order.
    """
    lake = Lakehouse(spark, target, archive=archive, batch_size=batch_size)
    ingest.ingest(lake, stream_topic_batches(lake, data_dir))
    update(lake, ingest.stream_landed_rows(lake))
    return lake.balances.read()


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the stored tables, and return the five dashboard widgets from a consistent snapshot.

    The widgets are transactions processed, duplicate rate, quarantine by reason, alerts by category
    and the ten highest balances. Each row holds a widget, label, rank and value.
    """
    return build_dashboard(updated(Lakehouse(spark, target), data_dir))


def idempotency_proof(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Audit idempotency: ids may be duplicated in the raw table but must be unique in the clean one.

    Returns one row per table. ``repeated_clean_ids`` lists any duplicate ids in the clean table.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    return audits.audit_idempotency(lake, read_raw(spark, data_dir))


def table_reconciliation(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the stored tables, and reconcile each against its upstream table.

    Returns one row per silver and gold table. Missing or extra rows mean that data was lost,
    duplicated or modified in the pipeline.
    """
    return audits.reconcile(updated(Lakehouse(spark, target), data_dir))


def updated(lake: Lakehouse, data_dir: str, policy: Policy | None = None) -> Lakehouse:
    """Update all five tables from the raw table in ``data_dir``, and return the lakehouse."""
    update(lake, raw_rows(lake, data_dir), policy)
    return lake


def refresh_bronze(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Update the bronze table from the raw table in ``data_dir``, and return it as a stream."""
    if (raw_stream := raw_rows(lake, data_dir)) is not None:
        medallion.start_bronze(lake, raw_stream).awaitTermination()
    return lake.bronze.stream()


def refresh_clean(lake: Lakehouse, data_dir: str) -> None:
    """Run the clean stream over new rows from the raw table in ``data_dir``."""
    medallion.start_clean(
        lake, refresh_bronze(lake, data_dir), get_last_policy(lake)
    ).awaitTermination()


def refresh_quarantine(lake: Lakehouse, data_dir: str) -> None:
    """Run the quarantine stream over new rows from the raw table in ``data_dir``."""
    medallion.start_quarantine(
        lake, refresh_bronze(lake, data_dir), get_last_policy(lake)
    ).awaitTermination()


def ensure_clean_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> Lakehouse:
    """Backfill or incrementally update the clean table at ``target``, and return the lakehouse."""
    lake = Lakehouse(spark, target)
    if lake.clean.version() == 0 and not get_last_policy(lake).lossless:
        backfill_clean(lake, read_raw(spark, data_dir))
    else:
        refresh_clean(lake, data_dir)
    return lake


def refresh_archive(lake: Lakehouse, data_dir: str) -> None:
    """Archive new invalid messages from the topic in ``data_dir``."""
    ingest.start_archive(lake, stream_topic_batches(lake, data_dir)).awaitTermination()


def _refresh_and_read_archive(lake: Lakehouse, data_dir: str) -> DataFrame:
    refresh_archive(lake, data_dir)
    return read_archive(lake.spark, lake.archive)
