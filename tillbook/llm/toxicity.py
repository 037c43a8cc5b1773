"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), with a logistic loss so that scores are probabilities. Character
n-grams generalize across inflected forms of a word in any language. The weights are sparse, so
benign n-grams do not accumulate into a false positive in long texts.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tillbook.llm.documents import decode_utf8, keyed_texts, utf8
from tillbook.llm.hashing import sorted_unique
from tillbook.llm.tasks import map_rows, temp_column_name, with_computed_columns
from tillbook.operators.joins import broadcast_if_small
from tillbook.scratch import scratch_tables

NGRAM_SIZES = range(3, 7)

_HASH_BITS = 23
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 17
# Translation table that maps non-alphanumeric ASCII characters to spaces.
_PUNCTUATION_TO_SPACES = re.sub(rb"[^0-9A-Za-z\x80-\xff]", b" ", bytes(range(256)))

# The hash space bounds the number of n-grams, so a few tasks are enough to rank them. This also
# leaves fewer top-k results to merge.
_RANKING_TASKS = 16

_GRADIENT_STEPS = 400
_LEARNING_RATE = 0.02
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over binary hashed n-gram features, with weights in log-odds."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(self.grams)))
        feature_ids[self.grams] = np.arange(len(self.grams)) + 1
        return feature_ids

    def features(self, data: bytes) -> np.ndarray:
        """Return the indices into ``grams`` of the n-grams present in a text."""
        is_present = np.zeros(len(self.grams) + 1, bool)
        for ngrams in hash_ngrams(data):
            feature_ids = self._numbers.take(ngrams)
            is_present[feature_ids[feature_ids > 0]] = True
        return is_present[1:].nonzero()[0]

    def score(self, data: bytes) -> float:
        """Return the probability that a text is toxic."""
        return float(_sigmoid(self.intercept + self.weights[self.features(data)].sum()))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2000,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples at most ``max_examples`` labelled documents by a hash of their id. Spark counts their
    n-grams and selects the ``max_features`` most discriminative, so these two limits bound the
    in-memory feature matrix. A higher ``l1_penalty`` gives sparser weights.

    Null ids and labels are ignored. Texts are deduplicated, and conflicting labels for an id or a
    text resolve to toxic. With no training examples, every text scores 0.5.
    """
    doc_labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
    doc_labels = doc_labels.filter("doc_id is not null and toxic in (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = _sample_by_hash(
        doc_labels.agg(F.max("toxic").alias("toxic")), "doc_id", max_examples
    )
    labelled = keyed_texts(docs).join(sampled_labels, "doc_id")
    by_text = labelled.groupBy("text_hash")
    with scratch_tables(docs.sparkSession) as materializer:
        examples = materializer(
            by_text.agg(F.max("toxic").alias("toxic"), first("data").alias("data"))
        )
        # One id can map to many texts, so apply the limit to the texts as well.
        sampled_hashes = _sample_by_hash(
            examples.select("text_hash"), "text_hash", max_examples
        )
        examples = examples.join(sampled_hashes, "text_hash").drop("text_hash")
        n_total, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
        top_ngrams = (
            _rank_ngrams_by_chi_squared(examples, n_total, n_toxic)
            .limit(max_features)
            .toArrow()
        )
        ngrams, clean_counts, toxic_counts = (
            column.to_numpy() for column in top_ngrams.columns
        )
        ratios = log_count_ratios(toxic_counts, clean_counts, n_toxic, n_total)
        nb_model = ToxicityModel(ngrams, ratios, 0.0)
        feature_matrix = with_computed_columns(
            examples,
            lambda data: (nb_model.features(data),),
            ["data"],
            "row array<int>",
            ["toxic"],
        ).toArrow()

    rows = feature_matrix["row"].combine_chunks()
    coo_indices = rows.value_parent_indices().to_numpy(), rows.flatten().to_numpy()
    weights, intercept = fit_logistic(
        *coo_indices, ratios, feature_matrix["toxic"].to_numpy(), l1_penalty
    )
    return ToxicityModel(ngrams, weights * ratios, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label (1 if ``score >= threshold``, else 0).

    The score depends only on the row's full text. Null and empty texts score the same as a text
    with none of the model's n-grams.
    """
    scored = _with_score(docs, model, "score")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by the hash of a unique key.

    Most rows are filtered out before the sort.
    """
    modulus = max(1, df.count() // (2 * max_rows + 100))
    candidates = df.filter(pmod(xxhash64(key), lit(modulus)) == 0)
    return broadcast_if_small(candidates.orderBy(xxhash64(key)).limit(max_rows))


def _with_score(docs: DataFrame, model: ToxicityModel, output_col: str) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda data: (broadcast_model.value.score(data),),
        [utf8()],
        f"{output_col} double",
    )


def hash_ngrams(data: bytes) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams of the lowercased text in bounded batches."""
    text = f" {decode_utf8(data.translate(_PUNCTUATION_TO_SPACES)).lower()} "
    for start in range(0, len(text), _BLOCK_CHARS):
        block = text[start : start + _BLOCK_CHARS + NGRAM_SIZES[-1] - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        hashes = code_points * _HASH_MULTIPLIER
        for size in range(2, NGRAM_SIZES[-1] + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                yield hashes >> (32 - _HASH_BITS)


def count_grams(examples: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one row of arrays: n-gram hashes and their clean and toxic document frequencies."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    is_seen = np.zeros(1 << _HASH_BITS, bool)
    for label, data in examples:
        ngrams = np.empty(0, np.uint32)
        for batch in hash_ngrams(data):
            ngrams = np.append(
                sorted_unique(ngrams) if len(ngrams) > len(is_seen) else ngrams, batch
            )
        # NumPy increments a duplicated index only once, so each n-gram counts once per document.
        counts[label][ngrams] += 1
        is_seen[ngrams] = True
    seen = is_seen.nonzero()[0].astype(np.int32)
    yield seen, counts[0][seen], counts[1][seen]


def _rank_ngrams_by_chi_squared(
    examples: DataFrame, n_total: int, n_toxic: int
) -> DataFrame:
    """Return ``clean`` and ``toxic`` document counts per ``gram``, by descending chi-squared."""
    partial_counts = map_rows(
        examples, count_grams, "gram array<int>, clean array<int>, toxic array<int>"
    )
    by_ngram = partial_counts.select(
        inline(arrays_zip("gram", "clean", "toxic"))
    ).groupBy("gram")
    counts = by_ngram.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    doc_freq = col("clean") + col("toxic")
    chi_squared = F.pow(col("toxic") * n_total - doc_freq * n_toxic, 2) / (
        doc_freq * (n_total - doc_freq) + 1
    )
    return (
        counts.filter(doc_freq > 1)
        .coalesce(_RANKING_TASKS)
        .orderBy(chi_squared.desc(), "gram")
    )


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, n_toxic: int, n_total: int
) -> np.ndarray:
    """Return each n-gram's toxic-to-clean log-likelihood ratio, smoothed towards 0."""
    toxic_prior = (n_toxic + 1) / (n_total + 2)
    return np.log(
        (toxic_counts / toxic_prior + 1) / (clean_counts / (1 - toxic_prior) + 1)
    )


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression on a sparse matrix using projected RMSProp.

    ``rows`` and ``columns`` are COO indices, and the values are ``scales[columns]``. Weights are
    constrained to be non-negative, so the fit can rescale an n-gram's naive Bayes ratio but cannot
    flip its sign.
    """
    weights = np.zeros(len(scales))
    squared_grads = np.ones(len(scales))
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for _ in range(_GRADIENT_STEPS):
        probs = _sigmoid(
            intercept + np.bincount(rows, (weights * scales)[columns], len(labels))
        )
        errors = probs - labels
        gradient = scales * np.bincount(columns, errors[rows], len(scales))
        gradient += _L2_PENALTY * weights + l1_penalty
        squared_grads = 0.9 * squared_grads + gradient**2
        weights = np.maximum(
            0, weights - _LEARNING_RATE * gradient / np.sqrt(squared_grads + 1)
        )
        # One pseudo-observation per class keeps the intercept finite.
        intercept_gradient = errors.sum() + 2 * _sigmoid(intercept) - 1
        intercept -= np.clip(
            intercept_gradient / (probs @ (1 - probs) + 0.5), -0.5, 0.5
        )
    return weights, float(intercept)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
