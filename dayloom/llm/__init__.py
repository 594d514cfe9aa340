"""Operators that turn a raw text corpus into training data for language models.

All operators process full texts of any length and return an empty result for empty input. Each
documents how it handles nulls, ties, duplicate rows and extra columns. Several scan their input
more than once, so pass materialized tables rather than DataFrames with a long lineage.
"""

import sys

from pyspark import cloudpickle

from dayloom.llm.decontamination import (
    MatchRule,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from dayloom.llm.html_extraction import extract_main_text
from dayloom.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from dayloom.llm.lines import LineSimilarity, dedup_lines, repeated_lines
from dayloom.llm.neighbours import nearest_neighbours
from dayloom.llm.packing import assemble_sequences, cut_pieces, place_pieces
from dayloom.llm.quality import fit_quality, score_quality
from dayloom.llm.substrings import remove_repeats, repeated_spans
from dayloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from dayloom.llm.urls import UrlRule, fit_url_model, judge_urls

__all__ = [
    "LineSimilarity",
    "MatchRule",
    "UrlRule",
    "assemble_sequences",
    "benchmark_matches",
    "contamination_report",
    "cut_pieces",
    "dedup_lines",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "extract_main_text",
    "fit_quality",
    "fit_toxicity",
    "fit_url_model",
    "jaccard_components",
    "jaccard_links",
    "judge_urls",
    "nearest_neighbours",
    "place_pieces",
    "remove_repeats",
    "repeated_lines",
    "repeated_spans",
    "score_quality",
    "score_toxicity",
]

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
