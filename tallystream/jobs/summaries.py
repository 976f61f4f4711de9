"""Persisted summaries that later runs can query and update incrementally without rescanning history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.bloom import BloomFilter
from tallystream.reports.estimates import daily_user_sketches
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.runner import start_table_sink

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    {"event_date": "date", "transaction_count": "bigint", "users": "binary"},
    "gold",
    "Transactions and a mergeable sketch of their users, per day and batch",
)
SEEN_ID_FILTER = TableSpec(
    "seen_id_filter",
    dict.fromkeys(["word_no", "bits", "word_count", "room"], "bigint"),
    "gold",
    "A Bloom filter over the ids that have landed, and for how many more it has room",
)


def start_daily_users_stream(
    lake: Lakehouse, *, every: str | None = None
) -> StreamingQuery:
    """Stream the clean table and append one sketch per event date in each micro-batch."""
    table = lake.table(DAILY_USER_SKETCHES)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(daily_user_sketches(batch), label)

    return start_table_sink(
        table,
        lake.clean.stream().select("event_timestamp", "user_id"),
        write_batch,
        every,
    )


def update_seen_ids(lake: Lakehouse, raw: DataFrame, history: DataFrame) -> None:
    """Add the new ids from a raw stream to the stored Bloom filter.

    ``history`` holds all rows the stream has delivered. It is read only when the filter is full, to
    rebuild it at twice the size, so the amortized number of reads per row is constant.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        add_seen_ids(lake, batch, history, label)

    start_table_sink(
        lake.table(SEEN_ID_FILTER), raw.select("transaction_id"), write_batch, None
    ).awaitTermination()


def add_seen_ids(
    lake: Lakehouse, batch: DataFrame, history: DataFrame, label: str
) -> None:
    """Add the ids of newly landed rows to the stored Bloom filter. Adding an id twice is safe."""
    table = lake.table(SEEN_ID_FILTER)
    batch_size = batch.count()
    word_count, free_capacity = (
        table.read().agg(F.max("word_count"), F.min("room")).first()
    )
    if word_count and batch_size <= free_capacity:
        table.append(
            _build_filter_words(
                BloomFilter("transaction_id", word_count),
                batch,
                free_capacity - batch_size,
            ),
            label,
        )
        return
    ids = batch.select("transaction_id")
    if word_count:
        ids = ids.union(history.select("transaction_id"))
    id_count = ids.count()
    table.replace(
        _build_filter_words(
            BloomFilter.sized_for("transaction_id", 2 * id_count), ids, id_count
        ),
        label,
    )


def flag_maybe_seen_ids(lake: Lakehouse, ids: DataFrame) -> DataFrame:
    """Add a ``maybe_seen`` column to rows with distinct ids. False means the id has never landed."""
    table = lake.table(SEEN_ID_FILTER)
    commits = table.live_commits()
    words = table.read_commits(commits)
    bloom_filter = _get_stored_bloom_filter(words)
    if bloom_filter is None:
        return ids.withColumn("maybe_seen", F.lit(False))
    if len(commits) > 1:
        words = words.groupBy("word_no").agg(F.bit_or("bits").alias("bits"))
    return bloom_filter.probe(ids, words, "maybe_seen")


def _build_filter_words(
    bloom_filter: BloomFilter, ids: DataFrame, free_capacity: int
) -> DataFrame:
    return bloom_filter.build(ids).selectExpr(
        "*", f"{bloom_filter.word_count}L AS word_count", f"{free_capacity}L AS room"
    )


def _get_stored_bloom_filter(words: DataFrame) -> BloomFilter | None:
    first_row = words.select("word_count").first()
    return BloomFilter("transaction_id", first_row.word_count) if first_row else None
