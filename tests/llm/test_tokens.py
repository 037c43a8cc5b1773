"""Test that pre-token lookups exactly match the tokenizer libraries' output for full texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizing import ByteLevelEncoder, tokenizer_file


def generate_whitespace_cases(count: int) -> list[str | None]:
    """Generate synthetic texts that combine every kind of whitespace with every kind of token."""
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "▁",
    ]
    parts = [
        *"  \n\n'.,é à7",
        " ",
        "the",
        "s",
        "ll",
        "<|endoftext|>",
        "<s>",
        "語",
        "😀",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts * 5 + spaces, k=rng.randrange(30)))
        for _ in range(count)
    ]
    return [*texts, *EDGE_CASE_TEXTS, generate_text(0, 40_000), "a" * 3000, " " * 3000]


def test_byte_level_ids_match_reference_tokenizer():
    path = tokenizer_file(PACKING_TOKENIZER)
    texts = [text or "" for text in generate_whitespace_cases(20_000)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = ByteLevelEncoder(path.read_text(encoding="utf-8"), cache_entries=500)
    for batch_slice in (slice(0, 3), slice(3, None)):
        actual = encoder.encode(pa.array(texts, pa.binary())[batch_slice]).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
            encoding.ids for encoding in expected[batch_slice]
        ]
    assert encoder.encode(pa.array([b"", b""])).to_pylist() == [b"", b""]


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(
            tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
        )


@pytest.mark.parametrize("tiers", [{}, {"table_slots": 7, "cache_entries": 10}])
def test_counts_match_reference_tokenizer_regardless_of_cache_sizes(spark, tiers):
    path = tokenizer_file(COUNTING_TOKENIZER)
    texts = generate_whitespace_cases(5000)
    model = SentencePieceProcessor(model_file=str(path))
    lengths = [len(model.encode(text or "")) for text in texts]
    counts_df = count_tokens(
        create_df(spark, enumerate(texts)), path, limit=12, **tiers
    )
    assert row_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    ) == row_multiset(
        (n, len((text or "").encode()), lengths[n], lengths[n] > 12)
        for n, text in enumerate(texts)
    )
