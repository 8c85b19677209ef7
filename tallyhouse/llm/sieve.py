"""A Bloom filter in plain SQL, which keeps rows without a partner out of a join's shuffle.

The filter is a table of blocks. A key's hash picks one block, and one bit in each of the block's
words (Putze et al., 2007), so building it is an aggregate and probing it is a broadcast join.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.sources.scratch import materialize

# This bounds the broadcast to 16 MB, however many keys there are.
MAX_BLOCKS = 200_000

_WORDS_PER_BLOCK = 8

# At the first load, about 1% of other keys pass. At the second, most do.
_USUAL_KEYS_PER_BLOCK = 48
_MOST_KEYS_PER_BLOCK = 160


@dataclass(frozen=True)
class Sieve:
    """Passes every row whose `key` is in a set, and a few others. It never shuffles the rows."""

    key: str
    key_type: DataType
    num_blocks: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, stored: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "Sieve | None":
        """The sieve of a stored table's keys, or None if so many would let most rows pass."""
        num_keys = stored.count()
        if num_keys > max_blocks * _MOST_KEYS_PER_BLOCK:
            return None
        num_blocks = min(max(ceil(num_keys / _USUAL_KEYS_PER_BLOCK), 1), max_blocks)
        block, bits = _bloom_positions(col(key), num_blocks)
        words = array(*map(bit_or, bits)).alias("words")
        blocks = materialize(stored.groupBy(block.alias("block")).agg(words), "sieve")
        return cls(key, stored.schema[key].dataType, num_blocks, blocks)

    def passed(self, rows: DataFrame) -> DataFrame:
        """The rows whose key may be in the set."""
        return self._probe(rows, "left_semi")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """All other rows. Their keys are certainly not in the set."""
        return self._probe(rows, "left_anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        block, bits = _bloom_positions(
            rows[self.key].cast(self.key_type), self.num_blocks
        )
        are_set = (
            self.blocks["words"][word].bitwiseAND(bit) != 0
            for word, bit in enumerate(bits)
        )
        found = reduce(and_, are_set, self.blocks["block"] == block)
        return rows.join(broadcast(self.blocks), found, how)


def _bloom_positions(key: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """A key's block, and its bit in each word. Every word takes six other bits of the hash."""
    hashed = xxhash64(key)
    one = lit(1).cast("long")
    parts = (shiftright(hashed, 58 - 6 * word) for word in range(_WORDS_PER_BLOCK))
    bits = [
        call_function("shiftleft", one, part.bitwiseAND(63).cast("int"))
        for part in parts
    ]
    return pmod(hashed, lit(num_blocks)), bits
