"""Persist a model's evaluation metrics alongside its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dayloom.sources import StoredTable

_log = logging.getLogger(__name__)


def quality_table(spark: SparkSession, warehouse: str, model_name: str) -> StoredTable:
    """Return the single-row table of holdout metrics from the model's latest run."""
    return StoredTable(spark, f"{warehouse}/{model_name}_quality")


def report_quality(metrics: DataFrame, warehouse: str, model_name: str) -> None:
    """Store and log the single row of `metrics`."""
    table = quality_table(metrics.sparkSession, warehouse, model_name)
    table.replace(metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s: %s, stored at %s",
            model_name,
            table.read().first().asDict(),
            table.path,
        )
