"""Predict, when a case is opened, whether it will miss its business-day target."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.business_days import BusinessCalendar
from dayloom.plans.facts import read_valid_cases
from dayloom.plans.models.quality import report_quality
from dayloom.sources import StoredTable, job_folder, materialize

_SCORING_START_DATE = date(2023, 4, 1)

# All features are categorical. Hashing needs no indexing pass and handles null and unseen values.
_FEATURES = [
    "office_id",
    "case_type",
    "target_days",
    "month",
    "day_of_week",
    "is_holiday",
]
_NUM_HASHED_FEATURES = 2**14
# L2 regularization strength, in units of cases. Shrinks rare categories towards the overall rate.
_PRIOR_STRENGTH = 4.0
# Number of probability bins used to approximate the area under the ROC curve.
_ROC_STEPS = 10_000


def case_delay_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    scored_from: date = _SCORING_START_DATE,
) -> DataFrame:
    """Train on closed cases opened before `scored_from` and score those opened on or after it.

    Persist the scores, the path of the model that produced them, and the evaluation metrics.
    """
    warehouse = warehouse or job_folder(spark, "delays")
    cases = _build_labelled_cases(spark, data_dir)
    is_training = F.col("opened_on") < scored_from
    model_path = f"{warehouse}/case_delay_models/{uuid.uuid4().hex}"
    scored = score_cases(
        cases.filter(is_training), cases.filter(~is_training), model_path
    )
    table = StoredTable(spark, f"{warehouse}/case_delays")
    table.replace(
        scored.select("case_id", "is_late", "late_probability"), {"model": model_path}
    )
    scores = table.read()
    report_quality(score_quality(scores), warehouse, "case_delays")
    return scores


def _build_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = BusinessCalendar(spark)
    return (
        read_valid_cases(spark, data_dir, calendar.span)
        .filter(F.expr("target_days >= 1") & calendar.span.holds("closed_on"))
        .transform(
            calendar.attach, "opened_on", opened="days_through", is_holiday="is_holiday"
        )
        .transform(calendar.attach, "closed_on", before_closing="days_before")
        .selectExpr(
            "*",
            "before_closing - opened >= target_days AS is_late",
            "month(opened_on) AS month",
            "dayofweek(opened_on) AS day_of_week",
        )
    )


def score_cases(training: DataFrame, cases: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic regression on `training` and add `late_probability` to `cases`.

    The probability defaults to 0.5 if `training` is empty. Cases with identical features and label
    are aggregated into one weighted row, so the cost per iteration does not grow with their count.
    """
    weighted_rows = training.groupBy(
        *_FEATURES, F.expr("double(is_late) AS label")
    ).count()
    weighted_rows = materialize(weighted_rows, "training")
    training_count = weighted_rows.agg(F.sum("count")).first()[0]
    if not training_count:
        return cases.withColumn("late_probability", F.lit(0.5))

    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_STRENGTH / training_count,
        standardization=False,
        tol=1e-4,
    )
    # Save and reload to keep only the coefficients. A freshly fitted model would serialize the
    # whole session with each task.
    regression.fit(hasher.transform(weighted_rows)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(hasher.transform(cases))
    probability = vector_to_array("probability")[1]
    return scored.select(*cases.columns, probability.alias("late_probability"))


def score_quality(scores: DataFrame) -> DataFrame:
    """Compute the metrics `scored_cases`, `late_share`, `brier_score` and `estimated_auc`.

    The ROC AUC is approximate because probabilities are binned first.
    """
    bins = scores.groupBy(
        F.round(F.col("late_probability") * _ROC_STEPS).alias("step")
    ).agg(
        F.expr("double(count_if(is_late)) AS late"),
        F.expr("double(count_if(NOT is_late)) AS punctual"),
        F.expr("sum(pow(late_probability - int(is_late), 2)) AS squared_error"),
    )
    negatives_below = (
        F.sum("punctual").over(Window.orderBy("step")) - F.col("punctual") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(late + punctual), 0)) AS scored_cases",
        "sum(late) / sum(late + punctual) AS late_share",
        "sum(squared_error) / sum(late + punctual) AS brier_score",
        "try_divide(sum(late * outranked), sum(late) * sum(punctual)) AS estimated_auc",
    )
