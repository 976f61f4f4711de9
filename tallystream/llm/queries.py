"""Queries that run the operators on full tables with production parameters.

Each query takes a Spark session and a data directory. Large outputs, such as token ids, are reported
as checksums. The SQL constants are DuckDB reference queries that the tests compare against.
"""

import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import (
    dedup,
    extraction,
    jaccard,
    mixing,
    neighbours,
    packing,
    quality,
)
from tallystream.llm.batches import Batches, map_batches, lengths_to_offsets
from tallystream.llm.byte_network import ByteNetwork
from tallystream.llm.corpus import read_table
from tallystream.llm.token_files import read_token_files, write_token_files
from tallystream.llm.word_cache import ID_TYPE
from tallystream.session import scratch_path

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)

_CHECKSUMS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
  FROM (SELECT DISTINCT * FROM usable WHERE vec_id % 100 = 0) q
  JOIN usable d ON d.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT n, shingle FROM (
    SELECT n, place, last_start, string_agg(word, ' ') OVER (
      PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                 greatest(len(words) - 4, 1) AS last_start FROM worded)
  ) WHERE place <= last_start
), sizes AS (
  SELECT n, count(*) AS size FROM shingles GROUP BY n
), links AS (
  SELECT one, other
  FROM (SELECT a.n AS one, b.n AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.n != b.n GROUP BY ALL)
  JOIN sizes x ON x.n = one JOIN sizes y ON y.n = other
  WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reached(n, id) AS (
  SELECT n, doc_id FROM worded
  UNION
  SELECT other, id FROM reached JOIN links ON one = n
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(id) FROM reached WHERE reached.n = worded.n) AS component_id,
       (SELECT count(*) FROM links WHERE one = worded.n) AS n_links
FROM worded LEFT JOIN sizes USING (n)
"""

EXACT_DUPLICATES_SQL = r"""
WITH digested AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digested
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", neighbours.quantize("embedding", 1024).alias("vector")
    )
    return neighbours.top_k_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document under ``MIX_CONFIG``."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, predicted label and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(docs, train_quality_network(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels in ``data_dir``, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_classifier(read_table(spark, data_dir, "documents"), labels)


def compute_token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to a new directory, then read them back and checksum each document."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    return map_batches(
        read_token_files(spark, output_dir), _checksum_ids, _CHECKSUMS_SCHEMA
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and degree (5-word shingles, Jaccard >= 0.75)."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def compute_packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment's position and checksum."""
    return compute_segment_checksums(
        packing.pack_sequences(read_table(spark, data_dir, "documents"))
    )


def compute_segment_checksums(sequences: DataFrame) -> DataFrame:
    """Return one row per segment of the packed sequences, with the checksum of its token ids."""
    id_bytes = ID_TYPE.itemsize
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(ids, int(offset * {id_bytes} + 1), int(length * {id_bytes}))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return dedup.mark_copies(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _checksum_ids(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().view(ID_TYPE)
        offsets = lengths_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch([*batch.columns[:3], checksums], schema=_CHECKSUMS_SCHEMA)
