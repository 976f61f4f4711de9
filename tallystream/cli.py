"""The command line: ``python -m tallystream --help``, also under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallystream.functions.rules import Policy
from tallystream.jobs.audits import reconcile, summarize_tables
from tallystream.jobs.catalog_update import CatalogLayout, update_catalog
from tallystream.jobs.update import (
    build_dashboard,
    start_pipeline,
    start_pipeline_from_topic,
    get_last_policy,
    update,
)
from tallystream.plans.catalog import PLANS
from tallystream.session import build_session
from tallystream.sources.catalog import stream_raw_table
from tallystream.sources.kafka import kafka_options, stream_kafka
from tallystream.sources.lakehouse import Lakehouse
from tallystream.streaming import ingest, intake
from tallystream.streaming.health import batch_health
from tallystream.streaming.live_tables import LIVE_BALANCES

_PLAN_OPTIONS = ("target", "archive", "batch_size", "moment", "cutoff", "key")
_MAX_DISPLAY_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallystream").setLevel(logging.INFO)
    options.handle(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystream", description="Payment events on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(handle: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = handle.__name__.removeprefix("_").replace("_", "-")
        added = commands.add_parser(
            name, help=handle.__doc__, description=handle.__doc__
        )
        added.set_defaults(handle=handle, refuse=added.error)
        for add_options in option_groups:
            add_options(added)
        return added

    command(_list)
    command(_describe).add_argument("plan", choices=PLANS, metavar="plan")
    command(_run, _plan_options, _output_option)
    command(_update, _lake_option, _source_options, _policy_options).add_argument(
        "--incremental",
        action="store_true",
        help="merge the new rows into the balances",
    )
    command(_follow, _lake_option, _source_options, _policy_options).add_argument(
        "--every", default="10 seconds", help="the interval between batches"
    )
    command(_update_catalog, _catalog_options)
    command(_sql, _lake_option, _output_option).add_argument("query")
    command(_tables, _lake_option, _output_option)
    command(_dashboard, _lake_option, _output_option)
    command(_health, _lake_option, _output_option)
    command(_audit, _lake_option, _policy_options)
    return parser


def _plan_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("plan", choices=PLANS, metavar="plan")
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("--target", help="the lakehouse to write to, or to go on with")
    parser.add_argument(
        "--archive", help="where bad messages go, if outside the lakehouse"
    )
    parser.add_argument("--batch-size", type=int, help="the most rows in a batch")
    parser.add_argument(
        "--moment", type=_instant, help="the earlier moment of balances_as_of"
    )
    parser.add_argument(
        "--cutoff", type=_instant, help="where fraud_classifier stops learning"
    )
    parser.add_argument("--key", help="the payload key of payload_field_backfill")


def _lake_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("target", help="the root folder of the lakehouse")
    parser.add_argument("--database", help="the catalog database that lists its tables")


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="the topic's brokers")
    source.add_argument(
        "--data-dir", help="a folder whose transaction_events stand for the topic"
    )
    source.add_argument(
        "--raw-table", help="a catalog table in which the events have landed"
    )
    parser.add_argument("--topic", default="transaction_events", help="the Kafka topic")
    parser.add_argument("--batch-size", type=int, help="the most rows in a batch")
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="where in the topic a first run starts",
    )
    parser.add_argument(
        "--archive", help="where bad messages go, if outside the lakehouse"
    )


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "work_dir", help="the folder in which the streams keep their progress"
    )
    parser.add_argument("--catalog", help="the catalog of all tables")
    for layer in ("raw", "processed", "serving"):
        parser.add_argument(f"--{layer}", help=f"the schema that stands for {layer}")
    parser.add_argument(
        "--format", help="the format of new tables, if not the session's default"
    )
    parser.add_argument("--batch-size", type=int, help="the most rows in a batch")


def _policy_options(parser: argparse.ArgumentParser) -> None:
    policy = parser.add_argument_group(
        "policy", "What is not given stays as in the last update."
    )
    switch = argparse.BooleanOptionalAction
    policy.add_argument("--threshold", type=int, help="amounts above this are large")
    policy.add_argument(
        "--strict-alerts", action=switch, help="flag only large withdrawals"
    )
    policy.add_argument(
        "--lossless", action=switch, help="keep null types and valid retries"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def _list(_: argparse.Namespace) -> None:
    """List the plans and what they do."""
    for name, plan in PLANS.items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    """Say what a plan returns and which options it takes."""
    plan = PLANS[options.plan]
    print(inspect.getdoc(plan))
    if accepted := [
        name for name in _PLAN_OPTIONS if name in inspect.signature(plan).parameters
    ]:
        print("\nOptions:", *map(_flag, accepted))


def _run(options: argparse.Namespace) -> None:
    """Run one plan over a data folder."""
    plan = PLANS[options.plan]
    given = _drop_unset_options(
        **{name: getattr(options, name) for name in _PLAN_OPTIONS}
    )
    for name in given.keys() - inspect.signature(plan).parameters.keys():
        options.refuse(f"{options.plan} takes no {_flag(name)}")
    _output_result(plan(build_session(), options.data_dir, **given), options)


def _update(options: argparse.Namespace) -> None:
    """Carry what has arrived since the last update through all tables, and stop."""
    lake = _build_lakehouse(options)
    if not options.raw_table:
        ingest.ingest(lake, _read_message_stream(lake, options, every=None))
    update(
        lake,
        _read_raw_stream(lake, options),
        _build_policy(lake, options),
        incremental=options.incremental,
    )


def _follow(options: argparse.Namespace) -> None:
    """Keep all tables and the dashboard current until stopped."""
    lake = _build_lakehouse(options)
    policy = _build_policy(lake, options)
    if options.raw_table:
        start_pipeline(lake, _read_raw_stream(lake, options), options.every, policy)
    else:
        start_pipeline_from_topic(
            lake,
            _read_message_stream(lake, options, options.every),
            options.every,
            policy,
        )
    lake.spark.streams.awaitAnyTermination()


def _update_catalog(options: argparse.Namespace) -> None:
    """Carry the new rows of the catalog's raw table through five catalog tables, and stop."""
    names = ("catalog", "raw", "processed", "serving", "format")
    layout = CatalogLayout(
        **_drop_unset_options(**{name: getattr(options, name) for name in names})
    )
    work = Lakehouse(build_session(), options.work_dir, batch_size=options.batch_size)
    update_catalog(work, layout)


def _sql(options: argparse.Namespace) -> None:
    """Query the raw table, the five medallion tables and the live balances."""
    lake = _build_lakehouse(options)
    _output_result(lake.sql(options.query, lake.keyed_table(LIVE_BALANCES)), options)


def _tables(options: argparse.Namespace) -> None:
    """Count each table's rows, users and money as of the last finished update."""
    _output_result(summarize_tables(_build_lakehouse(options)), options)


def _dashboard(options: argparse.Namespace) -> None:
    """Show the five widgets as of the last finished update."""
    _output_result(build_dashboard(_build_lakehouse(options)), options)


def _health(options: argparse.Namespace) -> None:
    """Show what each batch read, rejected and wrote, newest first."""
    _output_result(
        batch_health(_build_lakehouse(options)).orderBy("batch_id", ascending=False),
        options,
    )


def _audit(options: argparse.Namespace) -> None:
    """Check each table against the one above it, and fail if any differs."""
    lake = _build_lakehouse(options)
    tables = reconcile(lake, _build_policy(lake, options)).collect()
    for name, expected, missing, surplus in tables:
        print(f"{name}: {expected} rows expected, {missing} missing, {surplus} surplus")
    if any(table.missing_rows or table.surplus_rows for table in tables):
        raise SystemExit(1)


def _build_lakehouse(options: argparse.Namespace) -> Lakehouse:
    settings = {
        name: getattr(options, name, None)
        for name in ("database", "archive", "batch_size")
    }
    return Lakehouse(build_session(), options.target, **settings)


def _read_message_stream(
    lake: Lakehouse, options: argparse.Namespace, every: str | None
) -> DataFrame:
    if options.data_dir:
        return intake.stream_topic_batches(lake, options.data_dir, options.start, every)
    lake.keep_to_source("transaction_events", f"the Kafka topic {options.topic}")
    settings = kafka_options(
        options.kafka, options.topic, options.batch_size, options.start
    )
    return stream_kafka(lake.spark, settings)


def _read_raw_stream(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    if not options.raw_table:
        return ingest.stream_landed_rows(lake)
    lake.keep_to_source("transactions_raw", f"the table {options.raw_table}")
    return stream_raw_table(lake.spark, options.raw_table)


def _build_policy(lake: Lakehouse, options: argparse.Namespace) -> Policy:
    last = get_last_policy(lake)
    alerts = _drop_unset_options(
        threshold=options.threshold, strict=options.strict_alerts
    )
    rule = replace(last.alert_rule, **alerts)
    return replace(
        last, **_drop_unset_options(alert_rule=rule, lossless=options.lossless)
    )


def _drop_unset_options(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value is not None}


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
