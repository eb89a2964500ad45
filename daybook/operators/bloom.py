"""A DataFrame-backed Bloom filter that scales beyond a single machine.

The filter is split into 256-bit blocks, one per row, and each key maps to a single block. Building
it is therefore an aggregation and probing it is an equi-join. At 32 bits per key, the false positive
rate is about 1 in 20,000. There are no false negatives.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from daybook.functions.money import null_to_zero

KEYS_PER_BLOCK = 8
MAX_BROADCAST_BLOCKS = 1_000_000
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter of ``block_count`` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, expected_keys: int) -> "BloomTable":
        """Build a filter from the values in the ``key`` column."""
        block_count = max(1, math.ceil(expected_keys / KEYS_PER_BLOCK))
        blocks_df = df.groupBy(_block_index(key, block_count).alias("block")).agg(
            *[bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
        )
        return cls(blocks_df, block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load a filter written by ``save``."""
        stored_df = spark.read.parquet(path)
        first_row = stored_df.select("block_count").first()
        return cls(
            stored_df.drop("block_count"), first_row.block_count if first_row else 1
        )

    def save(self, path: str) -> None:
        """Write the filter as Parquet, overwriting any existing one."""
        output_df = self.blocks.withColumn("block_count", lit(self.block_count))
        output_df.write.mode("overwrite").parquet(path)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast, so that probing needs no shuffle."""
        return self.block_count <= MAX_BROADCAST_BLOCKS

    def unknown(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        blocks_df = broadcast(self.blocks) if self.fits_broadcast else self.blocks
        missing_bit_checks = [
            null_to_zero(word).bitwiseAND(mask) != mask
            for word, mask in _bit_masks(key).items()
        ]
        return (
            df.withColumn("block", _block_index(key, self.block_count))
            .join(blocks_df, "block", "left")
            .filter(reduce(operator.or_, missing_bit_checks))
            .select(df.columns)
        )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a key's mask for each word: two bits, each selected by six bits of a second hash."""
    bit_hash = xxhash64(key, lit("bits"))

    def single_bit_mask(index: int) -> Column:
        position = shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: single_bit_mask(2 * index).bitwiseOR(single_bit_mask(2 * index + 1))
        for index, word in enumerate(_WORD_COLUMNS)
    }
