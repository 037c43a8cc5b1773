"""Test that packing preserves all tokens, leaves no gaps and uses a near-minimal sequence count."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm import queries
from tillbook.llm.packing import assemble_sequences, tokenize_and_split, pack
from tillbook.llm.packing_plan import plan_packing, solve_configurations
from tillbook.llm.tokenizing import tokenizer_file


def reference_pieces(rows, capacity: int):
    """Yield each piece's document ID, index, start and bytes using only the tokenizer library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, ids[start:end].tobytes()


def histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@pytest.mark.parametrize("seed", range(12))
def test_plan_has_exactly_one_slot_per_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([1, 7, 100]))
    lengths = rng.integers(1, capacity + 1, rng.integers(40)).tolist()
    demand = Counter({length: int(10 ** rng.uniform(0, seed)) for length in lengths})
    slot_counts = Counter()
    for configuration, count in plan_packing(histogram(demand, capacity)).items():
        assert 0 < sum(configuration) <= capacity and count > 0
        for length in configuration:
            slot_counts[length] += count
    assert slot_counts == demand


def test_solver_finds_optimum_where_best_fit_is_suboptimal():
    # The configurations 51 + 26 + 23 and 27 + 27 + 23 + 23 pack these pieces without padding.
    # Best-fit alone needs 2/9 more sequences.
    demand = histogram({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(solve_configurations(demand.astype(float)).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert plan_packing(demand).total() <= 9005


def test_sample_corpus_packing_is_complete_and_near_optimal(spark, sample_shops):
    corpus_dir = sample_shops / "sf0.001"
    table = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    packed = queries.sequence_packing(spark, str(corpus_dir)).collect()
    assert row_multiset(row[:5] for row in packed) == row_multiset(
        (*piece_key, len(ids) // 4, crc32(ids))
        for *piece_key, ids in reference_pieces(
            zip(table["doc_id"], table["text"]), 2048
        )
    )
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        max(lengths.values()) <= 2048
        and len(lengths) < sum(lengths.values()) / 2048 + 2
    )


def test_sequences_preserve_all_pieces_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 3000)),
        *[(7, " a" * 31), (7, " a" * 32)] * 20,
    ]
    pieces = tokenize_and_split(
        create_df(spark, rows), tokenizer_file(queries.PACKING_TOKENIZER), 32
    )
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(pack(pieces, 32)).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    assert row_multiset(actual) == row_multiset(
        (doc_id, ids) for doc_id, _, _, ids in reference_pieces(rows, 32)
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack(create_df(spark, [(5,), (length,)], "length long"), 32)
