"""Calendar analytics for PySpark: date dimensions, holidays, fiscal years and business days."""

from dayloom.functions.holidays import STANDARD_HOLIDAYS, HolidayRule
from dayloom.operators.attributes import (
    with_date_labels,
    with_date_parts,
    with_fiscal,
    with_pay_period,
    with_period_bounds,
    with_week_numbers,
    with_week_range,
)
from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.constraints import Constraints, ConstraintViolation
from dayloom.operators.dimension import (
    CALENDAR_COLUMNS,
    CalendarSettings,
    build_calendar,
    build_calendars,
    with_calendar,
)
from dayloom.operators.holidays import (
    easter_holidays,
    holidays_in,
    with_business_day,
    with_holidays,
)
from dayloom.operators.observed import (
    with_observed_bounds,
    with_observed_week,
    with_weekday_occurrence,
)
from dayloom.operators.ranking import top_n
from dayloom.operators.spine import calendar_grid, date_spine
from dayloom.operators.updates import NewColumn, add_columns, update_from, update_where
from dayloom.policy import Span
from dayloom.session import build_session
from dayloom.sources import StoredTable, read_table
from dayloom.sql_access import register_sql

__all__ = [
    "CALENDAR_COLUMNS",
    "STANDARD_HOLIDAYS",
    "BusinessCalendar",
    "CalendarSettings",
    "ConstraintViolation",
    "Constraints",
    "HolidayRule",
    "NewColumn",
    "Span",
    "StoredTable",
    "add_columns",
    "build_calendar",
    "build_calendars",
    "build_session",
    "calendar_grid",
    "date_spine",
    "easter_holidays",
    "holidays_in",
    "read_table",
    "register_sql",
    "top_n",
    "update_from",
    "update_where",
    "with_business_day",
    "with_calendar",
    "with_date_labels",
    "with_date_parts",
    "with_fiscal",
    "with_holidays",
    "with_observed_bounds",
    "with_observed_week",
    "with_pay_period",
    "with_period_bounds",
    "with_week_numbers",
    "with_week_range",
    "with_weekday_occurrence",
]
