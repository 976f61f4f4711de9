"""Update the five medallion tables, once or continuously, and read their per-update snapshots."""

from contextlib import ExitStack
from dataclasses import asdict

from pyspark.sql import DataFrame

from tallystream.functions.rules import AlertRule, Policy
from tallystream.jobs.balances import upsert_balances, recompute_balances
from tallystream.reports.dashboard import summary_metrics, build_widgets
from tallystream.sources.lakehouse import Lakehouse
from tallystream.streaming import ingest, medallion
from tallystream.streaming.health import Listener, log_batch
from tallystream.streaming.runner import Chain, running

_SERIES = "update"


def update(
    lake: Lakehouse,
    raw: DataFrame | None,
    policy: Policy | None = None,
    *,
    incremental: bool = False,
    on_batch: Listener = log_batch,
) -> int:
    """Process the new rows of a raw stream through all five tables, and return the update number.

    Each table reads from its persisted upstream table, and independent tables are updated
    concurrently. Each stream starts once, regardless of the number of micro-batches. After a failure,
    the next call resumes the pending work, even without a raw stream. ``policy`` defaults to that of
    the last update. Balances are recomputed once from the full clean table; an ``incremental`` update
    produces the same result from the new rows only.
    """
    policy = _resolve_policy(lake, policy)
    if raw is not None:
        medallion.start_bronze(lake, raw, on_batch=on_batch).awaitTermination()
    bronze = lake.bronze.stream()
    with running(medallion.start_quarantine(lake, bronze, policy, on_batch=on_batch)):
        medallion.start_clean(
            lake, bronze, policy, on_batch=on_batch
        ).awaitTermination()
        with running(
            medallion.start_alerts(lake, policy.alert_rule, on_batch=on_batch)
        ):
            if incremental:
                upsert_balances(lake, lake.balances)
            else:
                recompute_balances(lake)
    return _record_update(lake, policy)


def get_last_policy(lake: Lakehouse) -> Policy:
    """Return a policy with the lakehouse's stored routing and the last completed update's alert rule."""
    last_update = lake.updates.latest(_SERIES)
    rule = (
        AlertRule(**last_update["policy"]["alert_rule"]) if last_update else AlertRule()
    )
    return Policy(
        rule, lossless=lake.settled("routing") == Policy(lossless=True).routing
    )


def start_pipeline(
    lake: Lakehouse, raw: DataFrame, every: str, policy: Policy | None = None
) -> Chain:
    """Continuously update all five tables and the dashboard until the queries are stopped.

    Each bronze micro-batch is one update. Before starting the next batch, the bronze stream waits for
    the silver streams to process the current one, upserts the balances and records the update.
    """
    policy = _resolve_policy(lake, policy)
    silver_queries = Chain()

    def publish_update(_: dict | None = None) -> None:
        silver_queries.catch_up()
        upsert_balances(lake, lake.balances)
        for table in lake.medallion:
            lake.spark.catalog.refreshByPath(table.path)
        _record_update(lake, policy)

    with ExitStack() as cleanup_on_failure:
        cleanup_on_failure.enter_context(silver_queries)
        silver_queries.append(
            medallion.start_quarantine(lake, lake.bronze.stream(), policy, every=every)
        )
        silver_queries.append(
            medallion.start_clean(lake, lake.bronze.stream(), policy, every=every)
        )
        silver_queries.append(
            medallion.start_alerts(lake, policy.alert_rule, every=every)
        )
        publish_update()
        bronze_query = medallion.start_bronze(
            lake, raw, every=every, on_batch=publish_update
        )
        cleanup_on_failure.pop_all()
    return Chain([bronze_query, *silver_queries])


def start_pipeline_from_topic(
    lake: Lakehouse, messages: DataFrame, every: str, policy: Policy | None = None
) -> Chain:
    """Land and archive incoming messages, and run ``start_pipeline`` on the landed rows."""
    pipeline_queries = start_pipeline(
        lake, ingest.stream_landed_rows(lake), every, policy
    )
    landing_query = ingest.start_landing(lake, messages, every=every)
    return Chain(
        [
            landing_query,
            ingest.start_archive(lake, messages, every=every),
            *pipeline_queries,
        ]
    )


def read_update_snapshots(
    lake: Lakehouse, count: int
) -> dict[int, dict[str, DataFrame]]:
    """Return snapshots of the last ``count`` completed updates, keyed by update number and table name."""
    return {
        entry["number"]: {
            table.spec.name: table.read(entry["versions"][table.spec.name])
            for table in lake.medallion
        }
        for entry in lake.updates.recent(_SERIES, count)
    }


def read_latest_snapshot(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the five tables by name as of the last completed update, ignoring later writes."""
    for tables in read_update_snapshots(lake, 1).values():
        return tables
    raise LookupError(f"no update has finished in {lake.root}")


def build_dashboard(lake: Lakehouse) -> DataFrame:
    """Build the five dashboard widgets from the last completed update."""
    return build_widgets(*read_latest_snapshot(lake).values())


def get_dashboard_metrics(lake: Lakehouse) -> DataFrame:
    """Return a single row of dashboard counts and totals from the last completed update."""
    return summary_metrics(*read_latest_snapshot(lake).values())


def _resolve_policy(lake: Lakehouse, policy: Policy | None) -> Policy:
    """Return the effective policy. Fail before any write if it conflicts with the stored rows."""
    policy = policy or get_last_policy(lake)
    lake.keep_to_routing(policy.routing)
    return policy


def _record_update(lake: Lakehouse, policy: Policy) -> int:
    last_update = lake.updates.latest(_SERIES)
    update_number = last_update["number"] + 1 if last_update else 1
    versions = {table.spec.name: table.version() for table in lake.medallion}
    entry = {"number": update_number, "versions": versions, "policy": asdict(policy)}
    lake.updates.record(_SERIES, update_number, entry)
    return update_number
