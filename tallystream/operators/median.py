"""Exact per-key medians, without sorting all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BIN_WIDTH = 2**16


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, min_rows: int = 1
) -> DataFrame:
    """Return the lower ``median`` of an integer column for keys with at least ``min_rows`` rows.

    A histogram with a bin width of 65,536 locates the bin containing the median, then per-value
    counts within that bin locate the median itself. Both windows run on counts, not raw rows.
    """
    binned = df.withColumn(
        "_band", F.col(value_col) - F.pmod(value_col, F.lit(_BIN_WIDTH))
    )
    value_counts = binned.groupBy(*keys, "_band", value_col).agg(
        F.count("*").alias("_rows")
    )

    key_window = Window.partitionBy(*keys)
    median_bins = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_total": F.sum("_rows").over(key_window),
                "_below": F.sum("_rows").over(key_window.orderBy("_band"))
                - F.col("_rows"),
            }
        )
        .withColumn("_place", F.expr("(_total + 1) DIV 2 - _below"))
        .filter(f"_total >= {min_rows} AND _place BETWEEN 1 AND _rows")
        .select(*keys, "_band", "_place")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(median_bins, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .filter("_place BETWEEN _reached - _rows + 1 AND _reached")
        .select(*keys, F.col(value_col).alias("median"))
    )
