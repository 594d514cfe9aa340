"""Learn a language-agnostic lexicon of insults from labelled documents.

A learned term is either a word or a stem such as "idiot*". A stem matches every word with that
prefix, except words that occur in clean documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dayloom.llm.abuse_grammar import WORD_TO_CLASS, OTHER
from dayloom.llm.arrays import slice_batches

WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
STEM_LENGTHS = (6, 5, 4)

# Precision threshold per word class: the fraction of documents with the term that must be toxic.
_MIN_PRECISION = {"insult": 0.8, "slight": 0.5}
_SEED_INSULTS = {
    word for word, word_class in WORD_TO_CLASS.items() if word_class in _MIN_PRECISION
}
_MAX_CONTEXTS = 3


def learn_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int, min_evidence: float
) -> dict[str, str]:
    """Learn a term-to-class mapping from a bounded sample with `doc_id`, `text` and `label`.

    `base_rate` is the fraction of examples that are toxic. Words and stems are counted in Spark,
    and the `max_terms` most predictive become candidates. A candidate is added to the lexicon if
    its log-likelihood gain is at least `min_evidence` and it covers toxic examples that no
    higher-ranked term covers. Seed insults that prove benign are removed from the lexicon.
    """
    terms = _select_candidate_terms(examples_df, base_rate, max_terms) | _SEED_INSULTS
    return _classify_terms(
        _collect_word_stats(examples_df, terms), terms, base_rate, min_evidence
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, normalize apostrophes and replace nulls with empty strings."""
    return pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "’", "'")


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length),
    ]


def _select_candidate_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> set[str]:
    """Return the words and stems most strongly associated with toxic examples."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=2**23):
            total, toxic = Counter(), Counter()
            labels = batch["label"].to_pylist()
            for label, text in zip(
                labels, normalize_texts(batch["text"]).to_pylist(), strict=True
            ):
                words = set(WORD_PATTERN.findall(text))
                total.update(words)
                toxic.update(words if label > 0 else ())
            if total:
                columns = (
                    list(total),
                    list(total.values()),
                    [toxic.get(word, 0) for word in total],
                )
                yield pa.record_batch(list(columns), ["word", "total", "toxic"])

    stems = ", ".join(
        f"if(len(word) < {n}, NULL, left(word, {n}) || '*')" for n in STEM_LENGTHS
    )
    ranked_df = (
        examples_df.mapInArrow(count_words, "word string, total long, toxic long")
        .groupBy("word")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(total - toxic) AS clean"))
        .withColumn("term", F.expr(f"explode(array(word, {stems}))"))
        .filter("term = word OR clean <= 1")
        .withColumn("toxic", F.expr("if(term = word OR clean = 0, toxic, 0)"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.expr("sum(toxic + clean) AS total"))
        .filter(
            f"term IS NOT NULL AND toxic > 1 AND toxic >= total * {_MIN_PRECISION['slight']}"
        )
        .orderBy(
            F.desc(F.expr(f"(toxic - total * {base_rate}D) / sqrt(total)")), "term"
        )
    )
    return {row.term for row in ranked_df.take(max_terms)}


def _collect_word_stats(examples_df: DataFrame, terms: set[str]) -> list[Row]:
    """Collect toxic document ids, clean document counts and context counts for each matching word.

    A context is the preceding word. Duplicate texts add no new contexts, and contexts are capped
    per example, so neither duplicates nor a single example can supply enough evidence for a word.
    """

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = lru_cache(2**18)(
            lambda word: not terms.isdisjoint(_expand_terms(word))
        )
        for batch in slice_batches(batches):
            rows = []
            for row, text in enumerate(normalize_texts(batch["text"]).to_pylist()):
                contexts = defaultdict(set)
                for prev_word, word in pairwise(["", *WORD_PATTERN.findall(text)]):
                    if is_candidate(word) and word != prev_word:
                        contexts[word].add(prev_word)
                rows += [
                    (row, w, c)
                    for w in contexts
                    for c in sorted(contexts[w])[:_MAX_CONTEXTS]
                ]
            if rows:
                row_indices, *word_cols = zip(*rows, strict=True)
                doc_cols = (
                    batch.select(["doc_id", "label"])
                    .take(pa.array(row_indices))
                    .columns
                )
                yield pa.record_batch(
                    [*doc_cols, *word_cols], ["doc_id", "label", "word", "context"]
                )

    agg_exprs = [
        "collect_set(doc_id) FILTER (WHERE label > 0) AS toxic",
        "size(collect_set(doc_id) FILTER (WHERE label <= 0)) AS clean",
        "size(collect_set(context) FILTER (WHERE label > 0)) AS toxic_contexts",
        "size(collect_set(context) FILTER (WHERE label <= 0)) AS clean_contexts",
    ]
    contexts_df = examples_df.mapInArrow(
        extract_contexts, "doc_id long, label int, word string, context string"
    )
    return contexts_df.groupBy("word").agg(*map(F.expr, agg_exprs)).collect()


def _classify_terms(
    word_stats: list[Row], terms: set[str], base_rate: float, min_evidence: float
) -> dict[str, str]:
    """Greedily classify terms in descending order of evidence, using newly covered examples.

    Stems are scored with a leave-one-out estimate: words in no clean example count as true
    positives, and words in exactly one clean example count as false positives.
    """
    toxic_contexts = Counter()
    clean_contexts = Counter()
    false_positives = Counter()
    toxic_ids = defaultdict(set)
    exceptions = defaultdict(list)
    for stats in word_stats:
        for term in terms.intersection(_expand_terms(stats.word)):
            if term == stats.word or not stats.clean:
                toxic_contexts[term] += stats.toxic_contexts
                toxic_ids[term].update(stats.toxic)
            else:
                exceptions[term].append(stats.word)
            if term == stats.word or stats.clean == 1:
                clean_contexts[term] += stats.clean_contexts
                false_positives[term] += stats.clean

    def score_term(term: str) -> float:
        rate = max(
            (toxic_contexts[term] + base_rate)
            / (toxic_contexts[term] + clean_contexts[term] + 1),
            base_rate,
        )
        toxic_weight = math.log(rate / base_rate)
        clean_weight = math.log((1 - base_rate) / (1 - rate))
        return toxic_contexts[term] * toxic_weight - clean_contexts[term] * clean_weight

    term_to_class = {}
    excluded_words = set()
    covered_ids = set()
    for term in sorted(
        toxic_contexts,
        key=lambda term: (-score_term(term), "*" in term, -len(term), term),
    ):
        newly_covered = len(toxic_ids[term] - covered_ids)
        precision = newly_covered / max(newly_covered + false_positives[term], 1)
        classes = [
            name for name, threshold in _MIN_PRECISION.items() if precision > threshold
        ]
        if classes and score_term(term) >= min_evidence:
            term_to_class[term] = classes[0]
            excluded_words.update(exceptions[term])
            covered_ids |= toxic_ids[term]
    benign_seeds = _SEED_INSULTS.intersection(
        word
        for word in false_positives
        if false_positives[word] >= 3 and score_term(word) < 2
    )
    return (
        dict.fromkeys(excluded_words - WORD_TO_CLASS.keys() | benign_seeds, OTHER)
        | term_to_class
    )
