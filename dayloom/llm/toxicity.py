"""Score document toxicity by matching clauses against an abuse grammar.

Each matched clause has a probability from `abuse_grammar`, and a document is toxic if any clause
is (noisy-OR). Labelled data extends the insult lexicon, in any language, and calibrates the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.abuse_grammar import (
    BREAK,
    WORD_TO_CLASS,
    OTHER,
    compile_grammar,
    match_clauses,
)
from dayloom.llm.abuse_lexicon import (
    STEM_LENGTHS,
    WORD_PATTERN,
    learn_terms,
    normalize_texts,
)
from dayloom.llm.arrays import sigmoid, slice_batches
from dayloom.llm.tables import (
    sample_labelled_docs,
    repartition_small_input,
    select_texts,
)
from dayloom.operators.upserts import cached

_TOKEN_PATTERN = re.compile(rf'{WORD_PATTERN.pattern}|[.!?;\n"“”„«»]')
# Probability that a document with no matched clause is toxic, before calibration.
_BASE_RATE = 0.01
_MAX_LOG_ODDS = 12.0


class ToxicityModel(NamedTuple):
    """Learned terms with their word classes, and the weights that calibrate a document's log-odds.

    `calibration` holds the intercept and the coefficients for the grammar's log-odds and for
    dilution (log-scaled text length, or zero if nothing matched).
    """

    terms: Mapping[str, str] = {}
    calibration: tuple[float, ...] = (0.0, 1.0, 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    min_evidence: float = 9.0,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents with `labels` (`doc_id`, `toxic` 0 or 1).

    `max_terms` and `min_evidence` are passed to `learn_terms`. Null labels are ignored. Returns the
    default model unless the sample contains both classes.
    """
    with cached(sample_labelled_docs(docs, labels, "toxic", max_examples)) as examples:
        total_count, toxic_count = examples.selectExpr(
            "count(*)", "count_if(label > 0)"
        ).first()
        if not 0 < toxic_count < total_count:
            return ToxicityModel()
        model = ToxicityModel(
            learn_terms(examples, toxic_count / total_count, max_terms, min_evidence)
        )
        binned_counts = (
            _with_matches(examples.select(F.col("label").alias("row"), "text"), model)
            .groupBy(F.round("log_odds", 1), F.round("dilution", 1))
            .agg(F.count("*"), F.count_if(F.col("row") > 0))
            .collect()
        )
    return ToxicityModel(model.terms, _calibrate(*np.array(sorted(binned_counts)).T))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `matched_clauses` and top-weighted `pattern`.

    The score depends only on the text, which is never truncated. Null or empty text scores like any
    text with no match and has a null pattern. Returns one row per input row, including duplicates
    and null ids. Other columns are ignored.
    """
    scored = _with_matches(
        select_texts(docs).toDF("row", "text"), model or ToxicityModel()
    )
    return scored.select(
        F.col("row").alias("doc_id"), "score", "matched_clauses", "pattern"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None = None, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    other_cols = F.struct(*(docs[name] for name in docs.columns if name != "text"))
    packed_df = repartition_small_input(docs).select(other_cols.alias("row"), "text")
    return (
        _with_matches(packed_df, model or ToxicityModel(), carried=("row", "text"))
        .filter(F.col("score") < threshold)
        .select("row.*", "text")
        .select(*docs.columns)
    )


def _with_matches(
    df: DataFrame, model: ToxicityModel, carried: tuple[str, ...] = ("row",)
) -> DataFrame:
    """Match `text` against the grammar and return the `carried` columns, match results and score."""
    grammar = compile_grammar()

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_cache = _WordClassCache(model.terms)
        for batch in slice_batches(batches):
            texts = normalize_texts(batch["text"])
            matches = [[] for _ in range(len(texts))]
            for row in class_cache.rows_that_may_match(texts):
                symbols = map(
                    class_cache.__getitem__,
                    _TOKEN_PATTERN.findall(texts[row].as_py() + "\n"),
                )
                matches[row] = list(match_clauses(grammar, symbols))
            patterns = [
                max(clauses, key=itemgetter(1))[0] if clauses else None
                for clauses in matches
            ]
            dilution = np.log1p(np.array(pc.utf8_length(texts)) / 1000) * list(
                map(bool, matches)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in carried},
                    "log_odds": pa.array(
                        map(_noisy_or_log_odds, matches), pa.float64()
                    ),
                    "dilution": dilution,
                    "matched_clauses": pa.array(map(len, matches), pa.int64()),
                    "pattern": pa.array(patterns, pa.string()),
                }
            )

    match_cols = (
        "0D log_odds",
        "0D dilution",
        "0L matched_clauses",
        "string(NULL) pattern",
    )
    schema = df.selectExpr(*carried, *match_cols).schema
    calibrated_sql = "{}D + {}D * log_odds + {}D * dilution".format(*model.calibration)
    score = F.expr(f"1 / (1 + exp(-({calibrated_sql})))")
    return df.mapInArrow(match_batches, schema).withColumn("score", score)


def _noisy_or_log_odds(clauses: list[tuple[str, float]]) -> float:
    log_prob_nontoxic = math.log1p(-_BASE_RATE) - sum(
        math.log1p(math.exp(min(weight, _MAX_LOG_ODDS))) for _, weight in clauses
    )
    return min(
        math.log(-math.expm1(log_prob_nontoxic)) - log_prob_nontoxic, _MAX_LOG_ODDS
    )


class _WordClassCache(dict):
    """Size-bounded cache that maps tokens to word classes."""

    def __init__(self, learned_terms: Mapping[str, str]) -> None:
        self._terms = {**WORD_TO_CLASS, **learned_terms, "\n": BREAK}
        self._stems = {
            term[:-1]: word_class
            for term, word_class in learned_terms.items()
            if term.endswith("*")
        }

    def __missing__(self, token: str) -> str:
        if len(self) > 500_000:
            self.clear()
        word_class = self._terms.get(token)
        for length in STEM_LENGTHS:
            word_class = word_class or self._stems.get(token[:length])
        self[token] = word_class = word_class or OTHER
        return word_class

    def rows_that_may_match(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of texts that contain the terms required for a match.

        A clause needs an insult or slight, or both intent and harm, so this filters out most texts.
        """

        def contains_any(*word_classes: str) -> np.ndarray:
            alternatives = "|".join(
                (
                    re.escape(term[:-1])
                    if term.endswith("*")
                    else f"{re.escape(term)}([^a-z]|$)"
                )
                for term, word_class in self._terms.items()
                if word_class in word_classes
            )
            return np.array(
                pc.match_substring_regex(texts, f"(^|[^a-z])({alternatives})")
            )

        return np.flatnonzero(
            contains_any("insult", "slight")
            | (contains_any("intent") & contains_any("harm"))
        )


def _calibrate(
    log_odds: np.ndarray,
    dilution: np.ndarray,
    total_counts: np.ndarray,
    toxic_counts: np.ndarray,
) -> tuple[float, ...]:
    """Fit a logistic regression to the labels, L2-regularized towards the identity calibration."""
    design = np.stack([np.ones_like(log_odds), log_odds, dilution])
    prior_weights = np.array(ToxicityModel().calibration)
    weights = np.zeros(3)
    while True:
        predicted = sigmoid(weights @ design)
        gradient = (
            design @ (total_counts * predicted - toxic_counts) + weights - prior_weights
        )
        hessian = (
            design * total_counts * predicted * (1 - predicted)
        ) @ design.T + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step: changing each log-odds by at most 1 always lowers the loss.
        weights -= step / max(1.0, np.abs(step @ design).max())
        if not np.abs(step).max() > 1e-6:
            return tuple(weights.tolist())
