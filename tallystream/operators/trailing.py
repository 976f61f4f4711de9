"""Aggregates over a trailing window that ends at each row's event time, with inclusive bounds.

Spark's sliding range frame processes a whole key in one task and recomputes every frame, which is
quadratic for a hot key. These operators run in linear time and split every key across tasks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.times import floor_div, to_micros
from tallystream.operators.dedup import window_by_key
from tallystream.operators.ordered import Ordering

_SPANS_PER_SLOT = 5
_SALT_BITS = 64


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    counts: Mapping[str, Column],
    filter_expr: str = "TRUE",
) -> DataFrame:
    """Add trailing-window counts of the rows matching each condition, dropping null event times.

    Rows are pre-aggregated per timestamp, and only timestamps whose counts satisfy ``filter_expr``
    are joined back. That join is salted, with at least as many salts as shuffle partitions. Each
    timestamp tracks its rows' salts in a bitmask, so a low-volume timestamp is replicated for only
    a few salts.
    """
    group_keys = [*keys, "event_timestamp"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = max(_SALT_BITS, 1 << (num_partitions - 1).bit_length())
    # Avoid modulo: it is nullable, and the null check would prevent shuffle reuse across the join.
    salt = F.hash("transaction_id").bitwiseAND(num_salts - 1)
    salted = df.filter("event_timestamp IS NOT NULL").withColumn("_salt", salt)
    timestamp_counts = salted.groupBy(*group_keys).agg(
        F.expr(f"bit_or(shiftleft(1L, _salt & {_SALT_BITS - 1})) AS _salts"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    salts = F.expr(f"""
        flatten(transform(
            filter(sequence(0, {_SALT_BITS - 1}), bit -> getbit(_salts, bit) = 1),
            bit -> sequence(bit, {num_salts - 1}, {_SALT_BITS})))
    """)
    window_counts = (
        with_trailing_totals(
            timestamp_counts, keys, duration, {name: name for name in counts}
        )
        .filter(filter_expr)
        .withColumn("_salt", F.explode(salts))
    )
    return salted.join(window_counts, [*group_keys, "_salt"]).select(
        *df.columns, *counts
    )


def with_trailing_totals(
    df: DataFrame, keys: Sequence[str], duration: timedelta, totals: Mapping[str, str]
) -> DataFrame:
    """Add trailing-window sums to a DataFrame with one row per key and event time.

    Intended for windows measured in seconds. Rows are grouped into time buckets five windows wide,
    each with a copy of the preceding window's rows, so a group's row count is bounded by the number
    of microseconds in six windows. A row with a null event time has an empty window.
    """
    window_micros = to_micros(duration)
    bucket_micros = window_micros * _SPANS_PER_SLOT
    event_micros = F.col("_instant")
    event_bucket = floor_div(event_micros, bucket_micros)
    bucket_window = window_by_key([*keys, "_slot"], [event_micros])
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -window_micros - 1
    )

    def sum_over_window(value_col: str) -> Column:
        expired_sum = F.coalesce(F.sum(value_col).over(expired_window), F.lit(0))
        return F.when(event_micros.isNull(), 0).otherwise(
            F.sum(value_col).over(running_window) - expired_sum
        )

    buckets = F.sequence(
        event_bucket, floor_div(event_micros + window_micros, bucket_micros)
    )
    return (
        df.withColumn("_instant", F.unix_micros("event_timestamp"))
        .withColumn("_slot", F.explode_outer(buckets))
        .withColumns(
            {name: sum_over_window(value_col) for name, value_col in totals.items()}
        )
        .filter(event_bucket.eqNullSafe(F.col("_slot")))
        .drop("_instant", "_slot")
    )


def trailing_sums(
    df: DataFrame, keys: Sequence[str], duration: timedelta, sums: Mapping[str, Column]
) -> DataFrame:
    """Return trailing-window sums of integer values for each transaction with an event time.

    Supports windows of any length. A row's values are added to a running sum at its event time and
    subtracted ``duration`` later. Each row reads the sum after all additions at its timestamp and
    before any subtractions.
    """
    add, read, subtract = range(3)
    timestamped = df.filter("event_timestamp IS NOT NULL")
    step = F.col("_step")
    deltas = timestamped.withColumn(
        "_step", F.explode(F.lit([add, read, subtract]))
    ).select(
        *keys,
        (
            F.unix_micros("event_timestamp")
            + F.when(step == subtract, to_micros(duration)).otherwise(0)
        ).alias("_instant"),
        step,
        F.hash("transaction_id").alias("_spread"),
        F.when(step == read, F.col("transaction_id")).alias("transaction_id"),
        *((value * (read - step)).alias(name) for name, value in sums.items()),
    )
    ordering = Ordering(keys, ["_instant", "_step", "_spread"])
    return (
        ordering.scan(ordering.split(deltas), sums={name: name for name in sums})
        .filter(step == read)
        .select(
            "transaction_id",
            *keys,
            F.timestamp_micros("_instant").alias("event_timestamp"),
            *sums,
        )
    )
