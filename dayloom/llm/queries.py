"""Corpus jobs, each applying one operator to full tables with its production settings.

Each job takes `(spark, data_dir)` and reads one or more of these tables:

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic: 0 or 1, for a subset of the documents
    benchmark   item_id, text
    pages       page_id, url, html
    embeddings  vec_id, embedding
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.decontamination import contamination_report
from dayloom.llm.html_extraction import extract_main_text
from dayloom.llm.jaccard import jaccard_components
from dayloom.llm.lines import dedup_lines
from dayloom.llm.neighbours import nearest_neighbours
from dayloom.llm.packing import cut_pieces, place_pieces
from dayloom.llm.quality import fit_quality, score_quality
from dayloom.llm.substrings import remove_repeats
from dayloom.llm.tables import read_corpus_table
from dayloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from dayloom.llm.urls import UrlRule

SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOD_TOKEN_ID = 1


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains a verbatim or edited passage of."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in earlier documents; hash the rest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining_words = F.regexp_extract_all(F.nvl("text", F.lit("")), F.lit(r"\S+"), 0)
    return (
        remove_repeats(docs, window=50)
        .withColumn("kept", remaining_words)
        .selectExpr(
            "doc_id",
            "size(kept) + words_removed AS n_words",
            "words_removed AS n_removed",
            "sha2(array_join(kept, ' '), 256) AS kept_sha256",
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, threshold=0.9, shingle_words=3)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and a keep flag for those likely to be well written.

    Labels map to three grades: 0 is badly written, 1 is well written but toxic, and 2 is well
    written and non-toxic.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality * (2 - coalesce(toxic, 0)) AS grade"
    )
    return score_quality(docs, fit_quality(docs, ratings, grades=3), min_grade=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a sequence of at most 4096 tokens."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces of `docs`, with token ids replaced by a checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    pieces = cut_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, _EOD_TOKEN_ID, by_word=True
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in characters."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "matched_clauses",
        "pattern",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model for `docs` on 75% of the labels, holding out the rest for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def get_reference_sql(job_name: str) -> str:
    """Return a job's reference DuckDB query, which is easy to verify but does not scale."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
