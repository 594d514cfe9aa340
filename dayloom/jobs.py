"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dayloom.plans.calendars.build import calendar_dimensions_by_spec
from dayloom.plans.calendars.corrections import constraint_report, update_from_lookup
from dayloom.plans.calendars.coverage import calendar_coverage_audit, calendar_extend
from dayloom.plans.calendars.previews import calendar_edit_impact, holiday_rule_audit
from dayloom.plans.calendars.requested import (
    business_day_ordinals,
    date_spine,
    easter_holidays,
    holiday_rule_expansion,
    long_weekends,
)
from dayloom.plans.cases.deadlines import (
    business_day_offset,
    business_day_roll,
    business_days_between,
    business_hours_elapsed,
)
from dayloom.plans.cases.schedule import case_chain_schedule
from dayloom.plans.cases.workload import (
    case_targets_by_quarter,
    month_end_case_aging,
    open_case_backlog,
)
from dayloom.plans.enrichment.columns import (
    custom_periods,
    date_arithmetic,
    date_labels,
    date_parts,
    fact_calendar_enrich,
    fiscal_calendar,
    local_date_keys,
    pay_periods,
    period_bounds,
    week_numbers,
    week_ranges,
)
from dayloom.plans.enrichment.presence import (
    observed_period_bounds,
    observed_week_of_month,
    weekday_occurrence,
)
from dayloom.plans.fiscal.revenue import (
    custom_fiscal_totals,
    fiscal_quarter_revenue,
    fiscal_to_date_totals,
    permit_fee_proration,
)
from dayloom.plans.fiscal.shipping import shipping_lead_times
from dayloom.plans.fiscal.visitors import (
    fiscal_cohort_retention,
    fiscal_rollup,
    fiscal_year_over_year,
)
from dayloom.plans.holidays.effects import (
    holiday_demand_effect,
    in_lieu_holidays,
    statutory_holidays,
)
from dayloom.plans.holidays.tagging import (
    holiday_proximity,
    holiday_tagging,
    local_holiday_tagging,
)
from dayloom.plans.loads.permits import conditional_update, widen_and_backfill
from dayloom.plans.loads.receipts import receipt_feed_load
from dayloom.plans.loads.timesheets import timesheet_merge
from dayloom.plans.loads.visits import fiscal_summary_refresh, visit_fact_load
from dayloom.plans.models.delays import case_delay_model
from dayloom.plans.models.demand import daily_visit_forecast, seasonal_profile_fit
from dayloom.plans.models.patterns import work_pattern_clusters
from dayloom.plans.payroll.attendance import (
    absence_spells,
    leave_by_pay_period,
    missing_timesheet_days,
    pay_period_headcount,
)
from dayloom.plans.payroll.hours import (
    late_timesheet_adjustments,
    pay_period_payroll,
    payroll_quarter_accrual,
    weekly_overtime,
)
from dayloom.plans.traffic.anomalies import business_day_gaps, unusual_business_days
from dayloom.plans.traffic.sketches import (
    approx_rolling_visitors,
    approx_visitors_by_period,
)
from dayloom.plans.traffic.volumes import (
    calendar_grid,
    rolling_28_day_visits,
    weekday_hour_profile,
    weekly_office_report,
)
from dayloom.plans.traffic.waits import approx_wait_percentiles, top_n_numbered
from dayloom.streaming.edits import stream_calendar_edits
from dayloom.streaming.timesheets import stream_pay_period_hours
from dayloom.streaming.visits import stream_calendar_enrich, stream_weekly_visits

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        calendar_dimensions_by_spec,
        constraint_report,
        update_from_lookup,
        calendar_extend,
        calendar_coverage_audit,
        holiday_rule_audit,
        calendar_edit_impact,
        date_spine,
        easter_holidays,
        holiday_rule_expansion,
        long_weekends,
        business_day_ordinals,
        date_parts,
        date_labels,
        week_numbers,
        fiscal_calendar,
        week_ranges,
        period_bounds,
        pay_periods,
        custom_periods,
        date_arithmetic,
        local_date_keys,
        fact_calendar_enrich,
        weekday_occurrence,
        observed_week_of_month,
        observed_period_bounds,
        statutory_holidays,
        in_lieu_holidays,
        holiday_demand_effect,
        holiday_tagging,
        local_holiday_tagging,
        holiday_proximity,
        conditional_update,
        widen_and_backfill,
        receipt_feed_load,
        timesheet_merge,
        visit_fact_load,
        fiscal_summary_refresh,
        fiscal_quarter_revenue,
        custom_fiscal_totals,
        fiscal_to_date_totals,
        permit_fee_proration,
        shipping_lead_times,
        fiscal_rollup,
        fiscal_year_over_year,
        fiscal_cohort_retention,
        business_day_gaps,
        unusual_business_days,
        approx_visitors_by_period,
        approx_rolling_visitors,
        calendar_grid,
        weekly_office_report,
        rolling_28_day_visits,
        weekday_hour_profile,
        top_n_numbered,
        approx_wait_percentiles,
        business_days_between,
        business_hours_elapsed,
        business_day_offset,
        business_day_roll,
        case_chain_schedule,
        case_targets_by_quarter,
        open_case_backlog,
        month_end_case_aging,
        pay_period_headcount,
        missing_timesheet_days,
        leave_by_pay_period,
        absence_spells,
        pay_period_payroll,
        weekly_overtime,
        payroll_quarter_accrual,
        late_timesheet_adjustments,
        case_delay_model,
        seasonal_profile_fit,
        daily_visit_forecast,
        work_pattern_clusters,
        stream_calendar_edits,
        stream_pay_period_hours,
        stream_calendar_enrich,
        stream_weekly_visits,
    )
}
