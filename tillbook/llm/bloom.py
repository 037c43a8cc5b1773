"""A size-bounded blocked Bloom filter (Putze et al., 2007) built with Spark."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tillbook.llm.hashing import deterministic_randoms
from tillbook.llm.tasks import prepare_session

MAX_FILTER_BYTES = 32 << 20

# Each key selects one of these masks, setting up to six bits within a single 64-bit block.
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (deterministic_randoms(6 << 14) >> 58).reshape(6, -1)
)


@dataclass(frozen=True)
class BlockedBloom:
    """An approximate set of 64-bit hashes with possible false positives but no false negatives."""

    blocks: np.ndarray

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the set, using one block lookup per hash."""
        block_indices, masks = _block_indices_and_masks(hashes, len(self.blocks))
        return self.blocks.take(block_indices) & masks == masks


def broadcast_bloom(
    hashes: DataFrame, bits_per_key: int = 16, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast:
    """Build and broadcast a :class:`BlockedBloom` from a single column of non-null 64-bit hashes.

    The filter is capped at ``max_bytes``. Keys beyond capacity only raise the false positive rate.
    """
    spark = hashes.sparkSession
    num_blocks = max(1, min(-(-hashes.count() * bits_per_key // 64), max_bytes // 8))

    def compute_block_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_indices, masks = _block_indices_and_masks(
                batch.column(0).to_numpy(), num_blocks
            )
            yield pa.record_batch(
                {"place": block_indices, "bits": masks.view(np.int64)}
            )

    prepare_session(spark)
    block_masks = hashes.toDF("hash").mapInArrow(
        compute_block_masks, "place long, bits long"
    )
    populated_blocks = (
        block_masks.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.uint64)
    blocks[populated_blocks["place"].to_numpy()] = (
        populated_blocks["bits"].to_numpy().view(np.uint64)
    )
    return spark.sparkContext.broadcast(BlockedBloom(blocks))


def _block_indices_and_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    block_indices = ((hashes.view(np.uint64) >> 32) * num_blocks) >> 32
    return block_indices.view(np.int64), _BIT_MASKS.take(
        hashes.view(np.int64) & (len(_BIT_MASKS) - 1)
    )
