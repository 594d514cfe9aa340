"""Model daily demand as the product of a seasonal effect and a day-class effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.factors import fit_two_factors
from dayloom.operators.holidays import DAY_CLASSES, with_day_class
from dayloom.operators.joins import broadcast_days, join_days
from dayloom.operators.spine import build_date_spine, fill_missing_days
from dayloom.plans.facts import (
    aggregate_visits,
    read_office_ids,
    read_deduplicated_visits,
)
from dayloom.plans.models.quality import report_quality
from dayloom.policy import REPORTING_SPAN, Span
from dayloom.sources import StoredTable, job_folder

_FORECAST_START_DATE = date(2024, 4, 1)
# Half-life of the exponential decay used to estimate an office's current level.
_HALF_LIFE_DAYS = 270
# Traffic rises over the last days of a month.
_MONTH_END_DAYS = 3
# Pseudocount added to each day so that even a very sparse history can be fitted.
_PRIOR_VISITS = 0.01
# Decimal sums are deterministic regardless of row order.
_WEIGHT_DECIMAL_TYPE = "decimal(13, 12)"


def seasonal_profile_fit(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Estimate each office's expected daily visits by month and day class.

    The fit separates seasonal and holiday effects, which a monthly mean would confound (for
    example, in December).
    """
    factors = ["month", "day_class"]
    days = with_day_class(build_date_spine(spark, span), "dt", span=span).selectExpr(
        "dt", "tinyint(month(dt)) AS month", "day_class"
    )
    day_counts = days.groupBy(*factors).agg(F.count("*").cast("int").alias("day_count"))
    visits = read_deduplicated_visits(spark, data_dir, "office_id", span=span).filter(
        "office_id IS NOT NULL"
    )
    visit_counts = aggregate_visits(
        join_days(visits, "dt", days, span), "office_id", *factors
    )

    cells = (
        visit_counts.groupBy("office_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(((month, day_class), visit_count))) AS counts"
            )
        )
        .selectExpr("*", "explode(sequence(1Y, 12Y)) AS month")
        .withColumn("day_class", F.explode(F.lit(DAY_CLASSES)))
        .join(broadcast_days(day_counts, span), factors, "left")
        .selectExpr(
            "office_id",
            *factors,
            "day_count",
            "counts[(month, day_class)] AS visit_count",
        )
        .fillna(0, ["day_count", "visit_count"])
    )
    fitted = fit_two_factors(
        cells, ["office_id"], tuple(factors), "day_count", "visit_count"
    )
    return fitted.withColumnRenamed("fitted_rate", "expected_per_day")


def daily_visit_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    span: Span = REPORTING_SPAN,
    forecast_from: date = _FORECAST_START_DATE,
) -> DataFrame:
    """Forecast daily visits per office from `forecast_from` onwards, training on earlier days.

    Persist the forecast and its error metrics, along with those of two baselines.
    """
    warehouse = warehouse or job_folder(spark, "forecast")
    daily_visits = aggregate_visits(
        read_deduplicated_visits(spark, data_dir, "office_id", span=span),
        "office_id",
        "dt",
    )
    table = StoredTable(spark, f"{warehouse}/visit_forecast")
    table.replace(
        forecast_visits(
            daily_visits, read_office_ids(spark, data_dir), span, forecast_from
        )
    )
    forecast = table.read()
    report_quality(compute_forecast_errors(forecast), warehouse, "visit_forecast")
    return forecast.drop("training_mean")


def forecast_visits(
    daily_visits: DataFrame, offices: DataFrame, span: Span, forecast_from: date
) -> DataFrame:
    """Return `actual_visits`, `forecast_visits` and `training_mean` by office and forecast day.

    Few offices have enough visits to estimate seasonality, so it is fitted on pooled data and
    scaled by a per-office level. The level weights recent days more heavily, to track growth and
    offices that opened late or have closed.
    """
    office_days = fill_missing_days(daily_visits, offices, span)
    is_training = F.col("dt") < forecast_from
    network_forecast = _forecast_network_visits(office_days, span, forecast_from)

    window = Window.partitionBy("office_id").orderBy("dt")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    age_days = F.datediff(F.lit(forecast_from), "dt")
    weight = F.col("weight") * F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    actual = F.col("visit_count")
    expected = F.col("network_visits")
    level = F.try_divide(
        F.sum(weight * actual).over(window), F.sum(weight * expected).over(window)
    )
    return (
        join_days(office_days, "dt", network_forecast, span)
        .select(
            "office_id",
            "dt",
            actual.alias("actual_visits"),
            F.coalesce(level * expected, F.lit(0.0)).alias("forecast_visits"),
            F.avg(F.when(is_training, actual)).over(window).alias("training_mean"),
        )
        .filter(~is_training)
    )


def _forecast_network_visits(
    office_days: DataFrame, span: Span, forecast_from: date
) -> DataFrame:
    """Return the expected `network_visits` for each `dt` and the `weight` of each training day.

    The fit uses every day before the forecast, with pseudo-Huber weights that decrease smoothly
    with distance from the median for that month and day class. Annual peaks are captured by the
    median, while outliers such as a bulk upload under a single date are down-weighted.
    """
    daily_totals = office_days.groupBy("dt").agg(
        F.sum("visit_count").alias("visit_count")
    )
    observed = F.when(F.col("dt") < forecast_from, F.col("visit_count"))
    median = F.median(observed).over(Window.partitionBy(F.month("dt"), "day_class"))
    season = F.expr(
        f"month(dt) * 2 + int(datediff(last_day(dt), dt) < {_MONTH_END_DAYS})"
    )
    cells = (
        with_day_class(daily_totals, "dt", span=span)
        .withColumn(
            "weight",
            (1 / F.hypot(1.0, (observed - median) / (median + 1))).cast(
                _WEIGHT_DECIMAL_TYPE
            ),
        )
        .groupBy(season.alias("season"), "day_class")
        .agg(
            F.expr("double(nvl(sum(weight), 0)) AS day_count"),
            F.expr(
                f"double(nvl(sum(weight * (visit_count + {_PRIOR_VISITS})), 0)) AS visit_count"
            ),
            F.collect_list(F.struct("dt", "weight")).alias("days"),
        )
    )
    fitted = fit_two_factors(
        cells, [], ("season", "day_class"), "day_count", "visit_count", 1e-6
    )
    return fitted.selectExpr("inline(days)", "fitted_rate AS network_visits")


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute office- and network-level MSE for the forecast and the training-mean baseline."""
    daily_errors = forecast.groupBy("dt").agg(
        F.expr("avg(pow(forecast_visits - actual_visits, 2)) AS office_mse"),
        F.expr("avg(pow(training_mean - actual_visits, 2)) AS office_baseline_mse"),
        F.expr("pow(sum(forecast_visits - actual_visits), 2) AS network_mse"),
        F.expr("pow(sum(training_mean - actual_visits), 2) AS network_baseline_mse"),
    )
    return daily_errors.agg(
        *(F.avg(name).alias(name) for name in daily_errors.columns if name != "dt")
    )
