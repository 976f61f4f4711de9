"""A distributed Bloom filter, stored as a table of 64-bit words so it need not fit on one machine.

All bits for a key fall in the same word, so building takes one aggregation and probing takes one
join on the uniformly distributed word index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """Parameters of a Bloom filter on the ``key`` column."""

    key: str
    word_count: int

    @classmethod
    def sized_for(cls, key: str, capacity: int) -> "BloomFilter":
        """Create a filter with a false positive rate of about 0.4% at ``capacity`` keys."""
        return cls(key, capacity // _KEYS_PER_WORD + 1)

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter from non-null keys, returning non-zero words as ``word_no`` and ``bits``."""
        return (
            df.filter(F.col(self.key).isNotNull())
            .groupBy(self._word_no().alias("word_no"))
            .agg(F.bit_or(self._mask()).alias("bits"))
        )

    def probe(self, df: DataFrame, words: DataFrame, output_col: str) -> DataFrame:
        """Add a membership flag to rows with distinct keys. False means definitely absent."""
        might_contain = F.col("bits").bitwiseAND(self._mask()).eqNullSafe(self._mask())
        return (
            df.withColumn("word_no", self._word_no())
            .join(words, "word_no", "left")
            .select(*df.columns, might_contain.alias(output_col))
        )

    def _word_no(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.word_count))

    def _mask(self) -> Column:
        hash_sql = f"xxhash64('bits', {self.key})"
        positions = (
            f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in positions)
        )
