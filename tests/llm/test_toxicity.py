"""Evaluate the toxicity classifier on held-out labels that are excluded from training."""

import random
from zlib import crc32

import pandas as pd
import pytest

from tests.llm.corpora import create_df, generate_text, words, write_corpus
from tillbook.llm import queries
from tillbook.llm.toxicity import train_toxicity

# Insults that the sample corpus injects into its synthetic text.
SAMPLE_INSULTS = (
    "clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless"
)


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


def labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, toxic) rows; every fifth contains variants of a synthetic insult."""
    rng, rows = random.Random(0), []
    for n in range(count):
        tokens = words(n, rng.randrange(10, 200))
        for _ in range(2 * (n % 5 == 0)):
            tokens.insert(
                rng.randrange(len(tokens)),
                "grox" + rng.choice(["", "er", "ish", "ing"]),
            )
        rows.append((n, " ".join(tokens), int(n % 5 == 0)))
    return rows


def test_classifies_held_out_documents_accurately(spark, sample_shops):
    data_dir = sample_shops / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    for table in ("labels", "documents"):
        scores = scores.merge(pd.read_parquet(data_dir / f"{table}.parquet"))
    # The sample labels are noisy: about half of the toxic labels are on texts with no toxic content.
    held_out = scores[scores.held_out]
    assert held_out[held_out.text.str.contains(SAMPLE_INSULTS)].predicted.mean() > 0.95
    assert held_out.query("toxic == 0").predicted.mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, scores = labelled_texts(150), []
    for flipped in (0, 1):
        labels = [(n, toxic ^ (flipped & is_held_out(n))) for n, _, toxic in rows]
        (corpus_dir := tmp_path / str(flipped)).mkdir()
        corpus = write_corpus(corpus_dir, [row[:2] for row in rows], labels)
        scores_df = queries.toxicity_scores(spark, corpus)
        scores.append(dict(scores_df.select("doc_id", "score").collect()))
    assert scores[0] == pytest.approx(scores[1])
    assert [scores[0][n] >= 0.7 for n, _, _ in rows] == [
        bool(toxic) for _, _, toxic in rows
    ]


def test_detects_unseen_variants_in_long_text_despite_dirty_labels(spark):
    rows = labelled_texts(300)
    labels = [(n, toxic) for n, _, toxic in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs_df = create_df(
        spark, [row[:2] for row in rows + rows[:9]] + [(None, "grox"), (2, None)]
    )
    model = train_toxicity(
        docs_df, create_df(spark, labels, "doc_id long, toxic int"), max_examples=250
    )
    long_text = generate_text(-1000, 60_000)
    assert model.score(b"") < 0.1 and model.score(long_text.encode()) < 0.7
    assert model.score(f"{long_text} GROXFUL!".encode()) >= 0.7
