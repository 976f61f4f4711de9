"""Pass-through detection: large deposits followed by a matching outflow within minutes."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.money import to_cents, is_deposit, from_cents
from tallystream.functions.times import floor_div, to_micros
from tallystream.operators.skew import salted_many_to_many_join
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.activity import ActivityLog, stream_timestamped_events
from tallystream.streaming.runner import start_table_sink

PASS_THROUGHS = TableSpec(
    "pass_throughs",
    {
        "deposit_id": "string",
        "outflow_id": "string",
        "user_id": "string",
        "deposit_amount": "double",
        "outflow_amount": "double",
    },
    "silver",
    "Large deposits paired with the outflows that passed them on",
)


@dataclass(frozen=True)
class PassThroughRule:
    """Matches an outflow of ``min_percent`` to 100% of a large deposit, at most ``within`` later."""

    min_deposit: int = 50_000
    min_percent: int = 90
    within: timedelta = timedelta(minutes=10)

    def is_large_enough(self) -> Column:
        """Return whether a transaction meets the minimum amount for its side of a pair."""
        percent = F.when(is_deposit(), 100).otherwise(self.min_percent)
        return to_cents() >= percent.cast("bigint") * self.min_deposit


def start_pass_throughs(
    lake: Lakehouse,
    rule: PassThroughRule = PassThroughRule(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the clean table and append each pair once both events have arrived, however late."""
    table = lake.table(PASS_THROUGHS)
    activity_log = ActivityLog(lake, "pass_through_activity", rule.within)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.append(
            find_new_pairs(activity_log.with_neighbours(batch_df, label), rule), label
        )

    lake.register(table)
    return start_table_sink(
        table,
        stream_timestamped_events(lake).filter(rule.is_large_enough()),
        write_batch,
        every,
    )


def find_new_pairs(
    events_df: DataFrame, rule: PassThroughRule = PassThroughRule()
) -> DataFrame:
    """Join large deposits to matching outflows where at least one side has ``is_new`` set.

    This is a bucketed range join on the user, a time slot and an amount band, each bucket as wide
    as the rule's range. Deposits are exploded to every slot and band their range overlaps, so a hot
    user's rows are spread out and compared only with rows that match or nearly match.
    """
    window_micros = to_micros(rule.within)
    band_width = math.log(101 / rule.min_percent)

    def to_amount_band(cents: Column) -> Column:
        return F.floor(F.log1p(cents) / band_width)

    def select_join_side(condition: Column, prefix: str) -> DataFrame:
        return events_df.filter(condition & rule.is_large_enough()).select(
            "user_id",
            F.col("transaction_id").alias(f"{prefix}_id"),
            to_cents().alias(f"{prefix}_cents"),
            F.unix_micros("event_timestamp").alias(f"{prefix}_at"),
            F.col("is_new").alias(f"{prefix}_is_new"),
        )

    deposit_cents = F.col("deposit_cents")
    deposit_at = F.col("deposit_at")
    outflow_cents = F.col("outflow_cents")
    outflow_at = F.col("outflow_at")
    min_outflow_cents = F.ceil(deposit_cents * rule.min_percent / 100)
    first_slot = floor_div(deposit_at, window_micros)
    deposits_df = (
        select_join_side(is_deposit(), "deposit")
        .withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    to_amount_band(min_outflow_cents), to_amount_band(deposit_cents)
                )
            ),
        )
    )
    outflows_df = (
        select_join_side(~is_deposit(), "outflow")
        .withColumns(
            {
                "slot": floor_div(outflow_at, window_micros),
                "band": to_amount_band(outflow_cents),
            }
        )
        .withColumn("deposit_is_new", F.explode(F.lit([True, False])))
        .filter("deposit_is_new OR outflow_is_new")
    )
    join_keys = ["user_id", "slot", "band", "deposit_is_new"]
    return (
        salted_many_to_many_join(
            deposits_df, outflows_df, join_keys, "deposit_id", "outflow_id"
        )
        .filter(
            (outflow_at - deposit_at).between(0, window_micros)
            & outflow_cents.between(min_outflow_cents, deposit_cents)
        )
        .withColumns(
            {
                "deposit_amount": from_cents(deposit_cents),
                "outflow_amount": from_cents(outflow_cents),
            }
        )
        .select(*PASS_THROUGHS.columns)
    )
