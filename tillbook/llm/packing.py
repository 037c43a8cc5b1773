"""Pack documents into training sequences, splitting only those longer than one sequence.

Only the length histogram is collected to the driver. The resulting plan defines the number and
position of the slots for each length, and the k-th piece of a length is assigned to its k-th slot.
"""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillbook.llm.documents import utf8
from tillbook.llm.packing_plan import Plan, plan_packing
from tillbook.llm.tasks import other_columns, temp_column_name, with_computed_arrays
from tillbook.llm.tokenizing import SPLIT_BYTES, ByteLevelEncoder
from tillbook.session import materialize

_TOKEN_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize with byte-level BPE into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``eos_token_id``, stored as little-endian
    uint32 values. Documents longer than ``capacity`` are split into pieces of that length; only the
    first piece may be shorter.

    Null or empty text produces just the EOS token. Every row produces pieces, including rows with
    a null or duplicate id. Other columns are dropped.
    """
    encoder = ByteLevelEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = eos_token_id.to_bytes(_TOKEN_ID_BYTES, "little")
    capacity_bytes = capacity * _TOKEN_ID_BYTES

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        ends = range((len(ids) - 1) % capacity_bytes + 1, len(ids) + 1, capacity_bytes)
        return [
            (start // _TOKEN_ID_BYTES, ids[start:end])
            for start, end in zip([0, *ends], ends, strict=False)
        ]

    def tokenize(texts: pa.BinaryArray) -> list[pa.Array]:
        pieces = [
            split_ids(ids.as_py() + eos_bytes)
            for ids in broadcast_encoder.value.encode(texts)
        ]
        return [
            pa.array(
                pieces, pa.list_(pa.struct({"start": pa.int64(), "ids": pa.binary()}))
            )
        ]

    schema = "pieces array<struct<start: long, ids: binary>>"
    tokenized = with_computed_arrays(
        docs, tokenize, [utf8()], schema, ["doc_id"], SPLIT_BYTES
    )
    pieces = tokenized.select("doc_id", posexplode("pieces").alias("piece", "cut"))
    length = (F.length("cut.ids") / _TOKEN_ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids"
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously, and their count is close to the minimum.
    Every row gets its own slot, including duplicates. A null or out-of-range length raises
    ``ValueError``.
    """
    # Record the partition and row order so pieces can be numbered per length and partition.
    partition_col = temp_column_name()
    row_id_col = temp_column_name()
    rank_col = temp_column_name()
    pieces = materialize(
        pieces.withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    counts = pieces.groupBy("length", partition_col).count()
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"every length must be from 1 to {capacity}")
        histogram[length] = count
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _SlotRuns(plan_packing(histogram))
    )

    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> list[pa.Array]:
        return [
            pa.array(v)
            for v in broadcast_slots.value.find(lengths.to_numpy(), ranks.to_numpy())
        ]

    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(partition_col)
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy("length", partition_col).orderBy(row_id_col)
        )
        - 1
    )
    ranked = pieces.join(
        counts.select("length", partition_col, partition_offset.alias(rank_col)),
        ["length", partition_col],
    )
    ranked = ranked.withColumn(rank_col, col(rank_col) + local_rank)
    schema = "sequence_id long, offset long"
    passthrough_cols = other_columns(pieces, partition_col, row_id_col)
    return with_computed_arrays(
        ranked, assign_slots, ["length", rank_col], schema, passthrough_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class _SlotRuns:
    """Run-length encoded slots of a plan, with one run per distinct length in each configuration.

    The number of runs depends on the capacity, not on the corpus size.
    """

    def __init__(self, plan: Plan):
        runs, sequence_id = [], 0
        for lengths, count in sorted(plan.items()):
            offset = 0
            for length, slots_per_sequence in Counter(lengths).items():
                runs.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        slots_per_sequence,
                        slots_per_sequence * count,
                    )
                )
                offset += slots_per_sequence * length
            sequence_id += count
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._length, self._sequence, self._offset, self._each, run_sizes = columns
        self._first = run_sizes.cumsum() - run_sizes

    def find(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each slot's sequence id and offset by its length and rank within that length."""
        global_slots = self._first[self._length.searchsorted(lengths)] + ranks
        run = self._first.searchsorted(global_slots, "right") - 1
        sequence_idx, slot_idx = np.divmod(
            global_slots - self._first[run], self._each[run]
        )
        return (
            self._sequence[run] + sequence_idx,
            self._offset[run] + slot_idx * lengths,
        )
