"""Read corpus tables and prepare their text for distributed processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.sizing import estimate_size_bytes

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_TASK_BYTES = 2**18
_MIN_SPLIT_BYTES = 2**22


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string.

    Also lowers the session's Arrow batch size unless it is already configured. The default batch
    holds 64 MB of text, and the JVM and the Python worker each keep several copies.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4000000")
    return repartition_small_input(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across cores; leave larger inputs unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes < num_cores * _MIN_SPLIT_BYTES
        and 0 < len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` labelled ids, sampled by hash.

    Null labels are ignored, conflicting labels resolve to the maximum, and rows are deduplicated.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
