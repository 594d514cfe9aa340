"""Score document quality with ordinal regression on hashed text features.

The model is a cumulative logit: P(grade >= k) = sigmoid(weights . features - threshold[k]). All
grades share the weights, and the thresholds increase with the grade.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    sigmoid,
    slice_batches,
)
from dayloom.llm.tables import sample_labelled_docs, select_texts
from dayloom.llm.words import split_words, hash_strings

# A word shape collapses each run of uppercase letters, other letters or digits to one symbol.
_WORD_SHAPE_SYMBOLS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}


class QualityModel(NamedTuple):
    """A weight for each hashed feature, and a threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    *,
    n_features: int = 2**14,
    max_examples: int = 8_000,
    l2_penalty: float = 0.3,
) -> QualityModel:
    """Fit a quality model on the documents in `ratings` (`doc_id`, `grade` from 0 to `grades - 1`).

    Spark extracts features from at most `max_examples` rated documents, and the model is fitted on
    the driver. Null and out-of-range grades are ignored, and a document with several grades uses
    the highest. With no ratings, the model gives every document the same mid-range score.
    """
    if grades < 2:
        raise ValueError(f"there must be at least two grades, not {grades}")

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes, indices, values = _extract_text_features(batch["text"], n_features)
            lists = [
                pa.ListArray.from_arrays(lengths_to_offsets(sizes), x)
                for x in (indices, values)
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *lists],
                ["doc_id", "label", "slots", "values"],
            )

    valid_ratings = ratings.filter(F.col("grade").between(0, grades - 1))
    examples = (
        sample_labelled_docs(docs, valid_ratings, "grade", max_examples)
        .mapInArrow(
            featurize, "doc_id long, label int, slots array<int>, values array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_cumulative_logit(examples, grades, n_features, l2_penalty)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `keep` for each document.

    `tail_probability` is P(grade >= `min_grade`), and `keep` is true when it is at least
    `min_probability`. Texts are scored in full, with null treated as empty. Each input row yields
    one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"min_grade must be from 1 to {len(model.thresholds)}, not {min_grade}"
        )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            margins = _margins(
                model.weights,
                *_extract_text_features(batch["text"], len(model.weights)),
            )
            tail_probs = sigmoid(margins - model.thresholds[:, None])
            yield pa.record_batch(
                [batch["doc_id"], tail_probs.sum(axis=0), tail_probs[min_grade - 1]],
                ["doc_id", "expected_grade", "tail_probability"],
            )

    return (
        select_texts(docs)
        .mapInArrow(
            score_batches, "doc_id long, expected_grade double, tail_probability double"
        )
        .withColumn("keep", F.col("tail_probability") >= min_probability)
    )


def _extract_text_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as the entry count per text, and flattened indices and values.

    Features are words, word shapes flagged if the word repeats the previous one, shape bigrams, and
    log-bucketed text length. Each value is the square root of a count normalized by text length.
    """
    words = split_words(texts)
    word_counts = words.counts()
    vocab_shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPE_SYMBOLS.items():
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, symbol)
    vocab_shapes = vocab_shapes.dictionary_encode()
    shapes = hash_strings(vocab_shapes.dictionary)[vocab_shapes.indices.to_numpy()][
        words.ids
    ]
    text_ids = lengths_to_run_ids(word_counts)
    has_previous = np.diff(text_ids, prepend=-1) == 0
    is_repeat = has_previous & (np.diff(words.ids, prepend=-1) == 0)
    groups = [
        (text_ids, hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]),
        (text_ids, mix64(shapes + is_repeat)),
        (text_ids, mix64(mix64(shapes) + np.roll(shapes, 1) * has_previous)),
        (
            np.arange(len(word_counts)),
            mix64(np.log2(word_counts + 1).astype(np.uint64)),
        ),
    ]
    keys = [
        rows * n_features + (hashes % n_features).astype(np.int64)
        for rows, hashes in groups
    ]
    keys[-1] = np.repeat(keys[-1], word_counts // 8 + 1)
    keys, feature_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, indices = np.divmod(keys, n_features)
    values = np.sqrt(feature_counts / (word_counts[rows] + 1)).astype(np.float32)
    return (
        np.bincount(rows, minlength=len(word_counts)),
        indices.astype(np.int32),
        values,
    )


def _margins(
    weights: np.ndarray, sizes: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(weights[indices] * values, lengths_to_offsets(sizes)[:-1])


def _fit_cumulative_logit(
    examples: pa.Table, grades: int, n_features: int, l2_penalty: float
) -> QualityModel:
    """Fit by L2-regularized maximum likelihood, with threshold gaps parameterized in log space."""
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["slots"]).to_numpy()
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )

    def unpack_params(params: np.ndarray) -> QualityModel:
        steps = np.concatenate(
            [params[n_features : n_features + 1], np.exp(params[n_features + 1 :])]
        )
        return QualityModel(params[:n_features], np.cumsum(steps))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        margins = _margins(weights, sizes, indices, values)
        p_ge = sigmoid(margins - edges[labels])
        p_gt = sigmoid(margins - edges[labels + 1])
        likelihood = np.maximum(p_ge - p_gt, 1e-12)
        lower = p_ge * (1 - p_ge) / likelihood
        upper = p_gt * (1 - p_gt) / likelihood
        weight_grad = np.bincount(
            indices, np.repeat(upper - lower, sizes) * values, n_features
        )
        edge_grad = np.bincount(labels, lower, grades + 1) - np.bincount(
            labels + 1, upper, grades + 1
        )
        step_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1.0, np.diff(thresholds)
        )
        loss = l2_penalty / 2 * params @ params - np.log(likelihood).sum()
        return loss, np.concatenate([weight_grad, step_grad]) + l2_penalty * params

    return unpack_params(
        _minimize_lbfgs(loss_and_grad, np.zeros(n_features + grades - 1))
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize `objective` with L-BFGS and a backtracking line search until the loss converges."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, grad = objective(params)
    while True:
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.linalg.norm(grad))
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        new_loss, new_grad = objective(params + direction)
        while (
            not new_loss <= loss + 1e-4 * grad @ direction
            and np.abs(direction).max() > 1e-12
        ):
            direction /= 2
            new_loss, new_grad = objective(params + direction)
        if not loss - new_loss > 1e-5 * (1 + loss):
            return params
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
