"""Store token ids as Parquet list columns, optimized for selective reads.

A token directory contains two tables:

- ``tokens`` has one file per shard and one row per document, sorted by ascending ``doc_id``. Token ids
  are dictionary or delta encoded. Row groups and pages are small and have page indexes, so a filter on
  ``doc_id`` decodes only a few pages, and reading the other columns skips the token ids entirely.
- ``shards`` has one row per file with its global token offset. It is written last, so a directory
  without it is incomplete.

Null or blank text encodes to just the end id. Null document ids sort last, duplicate rows are kept as
separate documents, and other columns are ignored. Empty input produces empty tables.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.batches import Batches, as_bytes, map_batches, slice_text_batches
from tallystream.llm.shards import DEFAULT_SHARD_BYTES, shard_by_doc_id
from tallystream.llm.tokenizer import DEFAULT_END_ID, load_encoder, broadcast_tokenizer

_IDS = pa.list_(pa.field("element", pa.int32(), nullable=False))
_TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": _IDS,
    }
)


@dataclass(frozen=True)
class TokenFileLayout:
    """File sizing and encoding options. ``shard_bytes`` measures input text; other sizes, token data."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = DEFAULT_SHARD_BYTES
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 1024

    def writer_options(self) -> dict[str, str]:
        """Return Parquet writer options. Parquet v2 delta-encodes integers that have no dictionary."""
        use_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.dictionary.page.size": str(4 * 2**20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "4",
            "parquet.page.size.row.check.max": "64",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = DEFAULT_END_ID,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a token directory, which must be new."""
    spark = docs.sparkSession
    encode = partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_path), end_id)
    tokens = map_batches(
        shard_by_doc_id(docs, layout.shard_bytes), encode, _TOKENS_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    # The unpartitioned window is safe because it processes only one row per shard.
    cumulative_tokens = F.sum("shard_tokens").over(Window.orderBy("shard"))
    (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.count("*").alias("shard_docs"), F.sum("n_tokens").alias("shard_tokens"))
        .withColumn("shard_start", cumulative_tokens - F.col("shard_tokens"))
        .write.parquet(f"{path}/shards")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    shards = spark.read.parquet(f"{path}/shards")
    return (
        spark.read.parquet(f"{path}/tokens")
        .join(F.broadcast(shards), "shard")
        .selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )
    )


def _encode_shard(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    encoder = load_encoder(tokenizer.value)
    shard_offset = 0
    for batch in slice_text_batches(batches):
        flat_ids, offsets = encoder.encode(as_bytes(batch["text"]), end_id)
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_ids.view("<i4"), _IDS
        )
        columns = [
            batch["doc_id"],
            batch["shard"],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(columns, schema=_TOKENS_SCHEMA)
        shard_offset += offsets[-1]
