"""Totals of the outflows that would have been declined for insufficient funds.

Each decision depends on all earlier ones, so a user's outflows can't be evaluated in parallel.
Instead, the sequential work is minimised. An outflow's *shortfall* is how far below zero it would
leave the balance if nothing were ever declined, which is a plain running sum. An outflow is declined
if and only if its shortfall exceeds the total declined before it. Deposits and funded outflows can
therefore be filtered out, and the remaining rows sorted and grouped into segments in parallel.

Segments are folded in sequential passes of bounded size, each a job that resumes from the previous
pass's totals. Nearly all users finish in the first pass. A segment is skipped if its maximum
shortfall does not exceed the total already declined, since it cannot contain a decline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import stage

SEGMENT_LINES = 10_000
SEGMENTS_PER_PASS = 100

_INITIAL_TOTALS = (
    "struct(0L AS declined_count, CAST(0 AS DECIMAL(38)) AS declined_cents)"
)
_DECLINE_FOLD_SQL = """
    aggregate(segments, totals, (before, segment) -> IF(
        segment.greatest <= before.declined_cents,
        before,
        aggregate(segment.outflows, before, (so_far, outflow) -> IF(
            outflow.shortfall > so_far.declined_cents,
            struct(so_far.declined_count + 1 AS declined_count,
                   so_far.declined_cents + outflow.cents AS declined_cents),
            so_far))))
"""


def declined_totals(
    shortfalls: DataFrame,
    segment_lines: int = SEGMENT_LINES,
    segments_per_leg: int = SEGMENTS_PER_PASS,
) -> DataFrame:
    """Return ``declined_count`` and ``declined_cents`` per user.

    ``shortfalls`` must contain ``user_id``, ``line_no``, ``shortfall`` and ``cents`` for every
    outflow with a positive shortfall.
    """
    outflow = F.struct("line_no", "shortfall", "cents")
    segments = stage(
        shortfalls.groupBy(
            "user_id", F.expr(f"line_no DIV {segment_lines}").alias("segment")
        )
        .agg(
            F.max("shortfall").alias("greatest"),
            F.sort_array(F.collect_list(outflow)).alias("outflows"),
        )
        .withColumn("leg", F.expr(f"segment DIV {segments_per_leg}")),
        "leg",
    )
    pending_users = (
        segments.groupBy("user_id")
        .agg(F.max("leg").alias("last_leg"))
        .withColumn("totals", F.expr(_INITIAL_TOTALS))
    )
    completed_users = pending_users.limit(0)
    for pass_index in range((segments.agg(F.max("leg")).first()[0] or 0) + 1):
        updated_users = stage(
            _fold_segments(segments.filter(f"leg = {pass_index}"), pending_users)
        )
        completed_users = completed_users.union(
            updated_users.filter(f"last_leg = {pass_index}")
        )
        pending_users = updated_users.filter(f"last_leg > {pass_index}")
    return completed_users.select("user_id", "totals.*")


def _fold_segments(segments: DataFrame, users: DataFrame) -> DataFrame:
    """Fold one pass's segments, in order, into each user's ``totals``."""
    segment = F.struct("segment", "greatest", "outflows")
    candidate_segments = (
        segments.join(users, "user_id")
        .filter("greatest > totals.declined_cents")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    )
    return users.join(candidate_segments, "user_id", "left").selectExpr(
        "user_id", "last_leg", f"coalesce({_DECLINE_FOLD_SQL}, totals) AS totals"
    )
