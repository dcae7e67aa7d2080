"""Bloom filters stored as small DataFrames, used to prune non-matching rows before a shuffle.

The filter is blocked: a 64-bit hash selects one 64-bit word and one bit in each of its four
sectors. Only non-zero words are stored. Sizes are powers of two, so any filter can be folded down
to ``MAX_WORDS`` words to cap the broadcast size. A more saturated filter has more false positives,
but never false negatives. Clusters with spare memory can raise the cap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.skew import is_small

MAX_WORDS = 1 << 21
# Session config key that overrides MAX_WORDS. Each broadcast word uses about 32 bytes of memory.
MAX_FILTER_WORDS = "spark.careledger.maxFilterWords"
SECTORS, SECTOR_BITS = 4, 16
_KEYS_PER_WORD = 6


def required_word_count(keys: int, keys_per_word: int = _KEYS_PER_WORD) -> int:
    """Return the number of words needed to hold ``keys`` keys without saturating the filter."""
    return 1 << (keys // keys_per_word).bit_length()


def _max_broadcast_words(rows: DataFrame) -> int:
    """Return the session's filter size limit, rounded down to a power of two."""
    max_words = int(rows.sparkSession.conf.get(MAX_FILTER_WORDS, str(MAX_WORDS)))
    if max_words < 1:
        raise ValueError(f"{MAX_FILTER_WORDS} must be positive")
    return 1 << (max_words.bit_length() - 1)


def word_index(key_hash: Column, size: int) -> Column:
    return key_hash.bitwiseAND(size - 1)


def bit_mask(key_hash: Column) -> Column:
    """Build a word's bit mask from the high bits of the hash. The low bits select the word."""

    def get_sector_bit(sector: int) -> Column:
        offset = (
            F.shiftright(key_hash, 60 - 4 * sector)
            .bitwiseAND(SECTOR_BITS - 1)
            .cast("int")
        )
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), offset + sector * SECTOR_BITS
        )

    return reduce(
        lambda mask, sector: mask.bitwiseOR(get_sector_bit(sector)),
        range(1, SECTORS),
        get_sector_bit(0),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` words, stored as (``word``, ``bits``) rows. A word may appear repeatedly."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> BloomFilter:
        """Build a filter from the values of the ``key`` column."""
        size = required_word_count(rows.count())
        key_hash = F.xxhash64(key)
        words = rows.select(
            word_index(key_hash, size).alias("word"), bit_mask(key_hash).alias("bits")
        )
        return cls(words, size)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them."""
        size = min(self.size, _max_broadcast_words(rows))
        key_hash = F.xxhash64(rows[key])
        folded = self.words.groupBy(word_index(F.col("word"), size).alias("word")).agg(
            F.bit_or("bits").alias("bits")
        )
        probed = rows.join(
            F.broadcast(folded), word_index(key_hash, size) == folded["word"], "left"
        )
        might_contain = (
            folded["bits"].bitwiseAND(bit_mask(key_hash)).eqNullSafe(bit_mask(key_hash))
        )
        return probed.filter(might_contain).select(rows["*"]), probed.filter(
            ~might_contain
        ).select(rows["*"])


def prefilter_by_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``other`` without shuffling them. False positives may remain."""
    if is_small(other):
        keys = other.select(F.col(key).alias("partner"))
        return rows.join(F.broadcast(keys), rows[key] == keys["partner"], "left_semi")
    return BloomFilter.of(other, key).split(rows, key)[0]
