"""Look up a batch's keys in a much larger table without shuffling that table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.operators.frames import join_null_safe
from sparkmarts.runtime.scratch import checkpoint_dataframe

# 32 MB. The false positive rate is 1 in 10,000 at one key per word, and 1 in 250 at four.
_MAX_WORDS = 1 << 22
_BITS_PER_KEY = 6
_WORDS_PER_BLOCK = 1 << 12


class KeyBloomFilter:
    """A null-safe Bloom filter over the `keys` of a stored or checkpointed DataFrame.

    The size-bounded filter is applied at the scan of the other table, so only candidate rows reach
    the join, which removes false positives. More keys only let more candidates through.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], keys_per_word: int = 1):
        self._keys = list(keys)
        self._wanted = keys_df.select(*keys)
        num_words = min(keys_df.count() // keys_per_word + 1, _MAX_WORDS)
        word_index = F.pmod(F.xxhash64(*keys), F.lit(num_words))
        # Each bit position comes from six bits of a second hash.
        bit_hash = f"xxhash64(1, {', '.join(keys)})"
        bits = [
            f"shiftleft(1L, int(({bit_hash} >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        ]
        mask = F.expr(" | ".join(bits))
        zero_words = keys_df.sparkSession.range(num_words).selectExpr(
            "id AS place", "0L AS word"
        )
        words = (
            zero_words.union(keys_df.select(word_index, mask))
            .groupBy("place")
            .agg(F.bit_or("word"))
        )
        block_index = F.expr(f"place div {_WORDS_PER_BLOCK} AS block")
        blocks = (
            words.toDF("place", "word")
            .groupBy(block_index)
            .agg(_collect_sorted("word", "place"))
        )
        bitset = blocks.toDF("block", "words").select(
            F.flatten(_collect_sorted("words", "block"))
        )
        word = checkpoint_dataframe(bitset).scalar()[word_index.cast("int")]
        self.may_hold: Column = F.bitwise_not(word).bitwiseAND(mask) == 0

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return join_null_safe(
            df.filter(self.may_hold), self._wanted, self._keys, "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        false_positives = join_null_safe(
            df.filter(self.may_hold), self._wanted, self._keys, "left_anti"
        )
        return df.filter(~self.may_hold).union(false_positives)


def might_contain_uid(df: DataFrame) -> Column:
    """Build a predicate matching each `uid` in a stored `df`, even null, with few false positives."""
    return KeyBloomFilter(df, ["uid"], keys_per_word=4).may_hold


def _collect_sorted(value_column: str, order_by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, value_column)))[value_column]
