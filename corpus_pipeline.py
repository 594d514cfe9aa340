"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
All stages but the last preserve the `documents` schema. Each result is checkpointed as Parquet
under `spark.checkpoint.dir`, so losing an executor does not recompute earlier stages.

Every stage processes the full text, passes other columns through unchanged (including nulls, and
regardless of column name), and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.decontamination import drop_contaminated
from dayloom.llm.jaccard import drop_near_duplicates
from dayloom.llm.lines import dedup_lines
from dayloom.llm.queries import TOXICITY_THRESHOLD, packing_layout, train_toxicity_model
from dayloom.llm.tables import read_corpus_table
from dayloom.llm.toxicity import drop_toxic
from dayloom.session import build_session
from dayloom.sources import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    The score depends only on the text, so duplicate rows get the same result. Null and empty texts
    are scored like any other non-abusive text.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left.

    `n_chars` is recomputed for modified texts. Rows with a null id or an originally null or empty
    text are kept. Duplicate rows have the same lines removed.
    """
    removed_count_col = "_".join(["lost", *docs.columns])
    is_modified = F.col(f"`{removed_count_col}`") > 0
    return (
        dedup_lines(docs, count=removed_count_col)
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(removed_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on 5-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. All rows with a null id or a null or empty text are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows sharing an id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 4096 tokens.

    A null or empty text becomes a one-token chunk. Duplicate rows and null ids are also packed.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packing layout of the remaining documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
