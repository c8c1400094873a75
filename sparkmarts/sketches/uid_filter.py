"""A Bloom filter of impression uids, stored as a table so it need not fit on a single machine.

This is a blocked Bloom filter (Putze et al., 2007): each uid sets eight bits in one four-word
block, and each block is a row. It uses under four bytes per uid, with a false positive rate of
about 1 in 5,000 and no false negatives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.schemas import BIGINT, schema_of
from sparkmarts.sources import files
from sparkmarts.sources.tables import Table

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_UIDS_PER_BLOCK = 10


class UidBloomFilter:
    """A Bloom filter stored in a folder, built once and reused across event deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = schema_of(block=BIGINT, **dict.fromkeys(_WORDS, BIGINT))
        self.blocks = Table(spark, f"{folder}/uid_filter", schema)
        self._size_note = f"{self.blocks.path}/_block_count.json"

    def build(self, impressions: DataFrame) -> None:
        """Rebuild the filter from `impressions`, sized by the approximate distinct uid count."""
        uids = impressions.select("uid").filter("uid IS NOT NULL")
        block_count = (
            uids.agg(F.approx_count_distinct("uid")).first()[0] // _UIDS_PER_BLOCK + 1
        )
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
            for index, word in enumerate(_WORDS)
        ]
        self.blocks.overwrite(
            _add_hash_columns(uids, block_count).groupBy("block").agg(*word_aggs)
        )
        files.write_json(self.blocks.spark, self._size_note, block_count)

    def orphans_by_tag(self, events: DataFrame) -> DataFrame:
        """Return `event_count` and `orphan_estimate` (a lower bound) per tag of cleaned events."""
        block_count = files.read_json(self.blocks.spark, self._size_note)
        if block_count is None:
            raise FileNotFoundError(f"No complete uid filter in {self.blocks.path}")
        # Pre-aggregate so a placeholder uid needs only one lookup per tag.
        event_counts = events.groupBy("uid", "tag").agg(row_count("event_count"))
        probed = _add_hash_columns(event_counts, block_count).join(
            self.blocks.read(), "block", "left"
        )
        bit_checks = [
            f"({_bit_mask_sql(index)}) & ~{word} = 0"
            for index, word in enumerate(_WORDS)
        ]
        might_contain = " AND ".join(["uid IS NOT NULL", *bit_checks])
        orphan_estimate = F.expr(
            f"sum(if({might_contain}, 0, event_count)) AS orphan_estimate"
        )
        return probed.groupBy("tag").agg(*sum_columns(["event_count"]), orphan_estimate)


def _add_hash_columns(rows: DataFrame, block_count: int) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64(uid), {block_count}) AS block",
        "xxhash64(1, uid) AS positions",
    )


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for the two bits a uid sets in one word, each selected by six bits of its hash."""
    offsets = (12 * word_index, 12 * word_index + 6)
    return " | ".join(
        f"shiftleft(1L, int(shiftright(positions, {offset}) & 63))"
        for offset in offsets
    )
