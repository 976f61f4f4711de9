"""Data quality reports: input profiling, validation failures and completeness checks."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.reports import backlog, duplicates, lateness, quality, topic
from tallystream.sources.inputs import read_clean, read_input, read_raw, read_topic


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each validation rule, before and after deduplication.

    Returns one row per rule. The ``raw_`` counts cover all rows; the others cover the first arrival
    of each id, which is what the clean job validates. A row can fail several rules.
    """
    return quality.expectation_metrics(read_raw(spark, data_dir))


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rows by routing outcome, so that none is dropped silently.

    Returns one row per UTC ingestion date. The outcomes are quarantined, unrouted (null type),
    clean, duplicate of a clean row, and shadowed (valid, but preceded by an invalid first arrival).
    """
    return quality.routing_audit(read_raw(spark, data_dir))


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of raw events in each category.

    Each row is assigned the first matching category: its quarantine reason, unrouted, duplicate,
    late by an hour or more, large, normal.
    """
    return quality.event_mix(read_raw(spark, data_dir))


def rule_set_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ingest and quarantine validation results, to explain why their counts differ.

    Returns one row per pair of results observed in the raw rows, including pairs that agree.
    """
    return quality.rule_set_disagreement(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each event column: nulls, NaNs and empty strings.

    Returns one row per column. The null, NaN, empty and present counts sum to the table's row
    count. The distinct count of present values is exact.
    """
    return quality.column_profile(read_raw(spark, data_dir))


def missing_amount_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace null and NaN amounts back to what the producer originally sent.

    Returns one row per combination of ingested and original representation. A missing amount
    ingested as NaN was converted by the loader, and is not caught by null checks.
    """
    return quality.missing_amount_origins(read_raw(spark, data_dir))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quarantine backlog by error reason and age.

    Returns one row per reason and status: a valid duplicate exists, a correction was submitted, or
    the row is open. The overdue cutoff is seven days before the latest ingestion time.
    """
    corrections = read_input(spark, data_dir, "dlq_corrections")
    return backlog.quarantine_backlog(read_raw(spark, data_dir), corrections)


def duplicate_ids_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids ingested more than once, as either identical or conflicting duplicates.

    Returns one row per duplicated id. ``versions`` counts its distinct combinations of user, type,
    amount and time, so 1 means that the duplicates agree.
    """
    return duplicates.summarize_resent_ids(read_raw(spark, data_dir))


def shadowed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid retries that never reach the clean table because the first arrival was invalid.

    Returns one row per affected id, with its invalid first arrival and its first valid retry.
    ``lossless_update_job`` accepts these retries.
    """
    return duplicates.shadowed_retries(read_raw(spark, data_dir))


def suspected_double_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments posted twice under different ids, which deduplication by id can't catch.

    Returns one row per clean transaction with the same user, type, amount and event timestamp as an
    earlier one, along with the id of the earliest match.
    """
    return duplicates.double_posts(read_clean(spark, data_dir))


def respelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that were accepted because their ids differ in case or padding.

    Deduplication compares ids exactly. Returns one row per clean transaction whose id matches an
    earlier one when case and surrounding spaces are ignored, along with the earliest variant.
    """
    return duplicates.respelled_ids(read_clean(spark, data_dir))


def dedup_horizon_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deduplication state retention periods by missed duplicates and rejected late rows.

    Returns one row each for 1, 3, 4, 24 and 168 hours. It counts duplicates ingested more than that
    long after the first arrival, and clean transactions whose ingestion lag exceeds the period.
    """
    return duplicates.horizon_sizing(read_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that arrived an hour or more behind the maximum event time seen so far.

    Returns one row per late clean transaction. The maximum covers earlier arrivals from all users,
    so these are the rows that a one-hour watermark could drop.
    """
    return lateness.late_arrivals(read_clean(spark, data_dir))


def landing_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than an hour, during which balances were not updated.

    Returns one row per gap, from the last ingestion time before it to the first one after it.
    """
    return lateness.landing_outages(read_raw(spark, data_dir))


def topic_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic transactions missing from the raw table, and classify them as lost or pending.

    Returns one row per missing id. It is ``lost`` if other rows have been ingested since its first
    broker timestamp, and ``pending`` otherwise.
    """
    return topic.unlanded_ids(read_topic(spark, data_dir), read_raw(spark, data_dir))


def topic_shard_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's share of the topic's messages and the gaps in its offsets.

    Returns one row per shard. A high share indicates skewed partition keys, and a missing offset
    indicates a message lost before ingestion.
    """
    return topic.shard_health(read_input(spark, data_dir, "transaction_events"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the keys and value types that producers send.

    Returns one row per top-level key and JSON type, with its message count, when it was first and
    last seen, and whether the message contract expects it.
    """
    return topic.schema_drift(read_topic(spark, data_dir))


def message_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations for each message, not just the first.

    Returns one row per message and key that is missing, has the wrong type or has an invalid value.
    A payload that is not a JSON object produces a single row. Extra keys are allowed.
    """
    return topic.contract_breaches(read_topic(spark, data_dir))
