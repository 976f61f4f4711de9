"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key claim size place winner copies text_sha256 origin epochs cut before shard position bucket"
    " chunk score part bytes host paths id cell rank repeat _salt _block matches value"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "a\xa0b c",
    "naïve 🙂 ΟΔΟΣ",
    "x\x0by\x0cz\r",
]


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows and column types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).repartition(3)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, plus the conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return ["".join(syllables[n // 19**i % 19] for i in range(3)) for n in word_ids]


def prose(rng: random.Random, num_sentences: int) -> str:
    lengths = (rng.randrange(3, 18) for _ in range(num_sentences))
    return " ".join(
        " ".join(random_words(rng, length)).capitalize() + "." for length in lengths
    )


def sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_sql(data_dir: str, table_name: str, query: str) -> list[tuple]:
    """Run a DuckDB query against one table in ``data_dir`` and return the sorted rows."""
    path = Path(data_dir, f"{table_name}.parquet")
    files = path / "*.parquet" if path.is_dir() else path
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return sorted_tuples(connection.sql(query).fetchall())
