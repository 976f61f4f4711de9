"""Stateful deduplication across micro-batches that keeps the first record for each key.

``dropDuplicates`` keeps an arbitrary duplicate within a batch and sends all rows for a key to one
task. Here the state store holds the timestamps of the first and last batch that contained each
key, which Spark partially aggregates before the shuffle. A key is new while the two are equal.
That flag is emitted alongside the batch's rows as a *marker* row, which has a null ``arrival_seq``
and therefore sorts before them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.operators.dedup import first_per_key, window_by_key


def with_key_markers(
    df: DataFrame, sightings: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Add a marker row to the stream for each key in a batch. Write the result in update mode.

    All columns of ``sightings`` form the key. Keys from the ``known`` stream are never flagged as
    new. ``_entered`` flags the keys, known or not, that the batch adds to the state store. A
    replayed batch keeps its timestamp, so the flags are the same after a restart.
    """
    batch_time = F.unix_millis(F.current_timestamp())
    keys_df = sightings.withColumn("_batch_time", batch_time)
    if known is not None:
        keys_df = keys_df.unionByName(known.withColumn("_batch_time", -batch_time))
    markers_df = keys_df.groupBy(*sightings.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _marker"),
        F.expr("abs(min(_batch_time)) = abs(max(_batch_time)) AS _entered"),
    )
    return df.unionByName(markers_df, allowMissingColumns=True)


def first_rows_of_new_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row for each new key in a batch from ``with_key_markers``.

    Assumes that keys are never evicted from state. Only the markers of previously seen keys, which
    are usually few, are shuffled with the rows.
    """
    first_rows_df = first_per_key(
        batch_df.filter("_marker IS NOT TRUE"), keys, ["arrival_seq"]
    )
    return first_rows_df.filter("_marker IS NULL").drop("_marker", "_entered")


def first_rows_with_new_flag(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key in a batch from ``with_key_markers``, with an ``is_new`` flag.

    The flag is null for keys expired by the watermark, which get no marker. Each map task shuffles
    at most two rows per key.
    """
    arrival_window = window_by_key(keys, ["arrival_seq"])
    running_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        batch_df.withColumns(
            {
                "_place": F.row_number().over(arrival_window),
                "is_new": F.first("_marker").over(running_window),
            }
        )
        .filter("_place <= 2 AND _place = IF(is_new IS NULL, 1, 2)")
        .drop("_place", "_marker", "_entered")
    )
