"""Deterministic deduplication: keep one row per key according to an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def window_by_key(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order_by``.

    A hash of the key is the first sort column. Spark compares an eight-byte sort prefix before
    comparing full rows, and that prefix cannot distinguish ids that all start the same way.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Null keys are grouped together.

    Spark plans this as a window group limit that also runs before the shuffle, so each map task
    emits at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(window_by_key(keys, order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def deduplicate_by_arrival(df: DataFrame) -> DataFrame:
    """Keep the earliest-arriving row for each transaction id."""
    return first_per_key(df, ["transaction_id"], ["arrival_seq"])


def drop_known_ids(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop the deduplicated candidates whose transaction id is already in ``existing``.

    Uses a left join because the optimizer would push an anti-join below the deduplication of the
    candidates, where an id may still have any number of duplicates.
    """
    known_ids = (
        existing.select("transaction_id").distinct().withColumn("is_known", F.lit(True))
    )
    joined = candidates.join(known_ids, "transaction_id", "left")
    return joined.filter("is_known IS NULL").drop("is_known")
