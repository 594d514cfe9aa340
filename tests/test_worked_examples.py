"""Tests for report jobs on a small warehouse with hand-calculated expected rows.

Pay periods start on 2021-12-05, 2023-06-18, 2024-06-16, 2024-07-14 and 2024-08-11.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from dayloom.jobs import JOBS
from tests.support import day, write_tables

at = datetime.fromisoformat


def make_visit(
    visit_id, office_id, person_id, arrived_at, channel=None, wait=None, fee=None
):
    fee = None if fee is None else Decimal(fee)
    return (
        visit_id,
        office_id,
        person_id,
        at(arrived_at),
        channel,
        None,
        wait,
        fee,
        None,
        at(arrived_at),
    )


def make_case(case_id, office_id, opened, closed, target_days):
    return (
        case_id,
        office_id,
        None,
        at(opened),
        closed and at(closed),
        target_days,
        None,
    )


def make_entry(entry_id, revision, work_date, hours, submitted_at, is_void=False):
    return (
        entry_id,
        revision,
        1,
        day(work_date),
        Decimal(hours),
        None,
        is_void,
        at(submitted_at),
    )


def rule(rule_id, kind, month, day_of_month):
    return rule_id, 1, "Founders' Day", kind, month, day_of_month, *[None] * 7


def make_edit(edit_id, date_key, holiday_name):
    return (
        edit_id,
        1,
        date_key,
        holiday_name is not None,
        holiday_name,
        None,
        at("2021-12-01"),
    )


OFFICES = [(1, "A", "A", "North", None, 1, 7), (2, "B", "B", None, None, None, 13)]
WAREHOUSE = {
    "offices": OFFICES,
    # Canada Day 2023 falls on a Saturday, so Friday June 30 is the in-lieu holiday.
    "visits": [
        *[make_visit(1, 1, 1, "2023-06-30 09:00", "Web ", 10, 5)] * 2,
        make_visit(2, 1, 2, "2023-07-01 09:30", "web", -1),
        make_visit(3, 1, 1, "2023-07-04 10:00", None, 30, 2),
        make_visit(4, 1, 1, "2024-07-02 10:00", "", 20, -1),
        make_visit(5, 2, None, "2023-07-04 11:00", " PHONE", None, 4),
        make_visit(6, None, 3, "2023-06-01 12:00"),
    ],
    # Wednesday 2025-03-05 is a local holiday for office 1.
    "service_cases": [
        make_case(1, 1, "2025-03-03", "2025-03-06", 2),
        make_case(2, 2, "2025-03-03", "2025-03-06", 2),
        make_case(3, 1, "2025-02-26", None, 30),
        make_case(4, 1, "2025-03-27", None, 1),
    ],
    "employees": [
        (
            1,
            1,
            day("2024-06-27"),
            day("2024-07-04"),
            Decimal(10),
            Decimal(20),
            None,
            None,
        ),
        (2, 1, day("2024-07-12"), day("2024-07-15"), None, None, None, None),
    ],
    # Entries for a Thursday (corrected late), a Saturday, Canada Day and a Tuesday (voided late).
    "timesheets": [
        make_entry(1, 1, "2024-06-27", 8, "2024-06-27"),
        make_entry(1, 2, "2024-06-27", 9, "2024-07-20"),
        make_entry(2, 1, "2024-06-29", 3, "2024-06-29"),
        make_entry(3, 1, "2024-07-01", 4, "2024-07-01"),
        make_entry(4, 1, "2024-07-02", 5, "2024-07-02"),
        make_entry(4, 2, "2024-07-02", 5, "2024-08-15", is_void=True),
    ],
    "leave_spans": [(1, 1, None, day("2024-07-03"), day("2024-07-03"))],
    "permits": [
        {"permit_id": permit_id, "valid_from": valid_from and day(valid_from)}
        for permit_id, valid_from in enumerate(
            [None, "2004-12-31", *["2005-01-01"] * 2, "2035-01-01"]
        )
    ],
    "calendar_specs": [
        {"calendar_id": 1, "start_date": day("2021-12-22"), "num_years": 1},
        {
            "calendar_id": 2,
            "start_date": day("2024-01-01"),
            "num_years": 2,
            "rule_set_id": 1,
        },
    ],
    "holiday_rules": [
        rule(1, "fixed", 3, 5),
        rule(2, "lunar", 3, 5),
        rule(3, "fixed", 13, 1),
        rule(4, "fixed", 2, 30),
    ],
    "calendar_edits": [
        make_edit(1, 20211222, "Snow day"),
        make_edit(2, 20211224, None),
        make_edit(3, 20211225, None),
        make_edit(4, 20211227, "Boxing Monday"),
        make_edit(5, 20211231, None),
    ],
    "orders": [{"o_orderkey": 1, "o_orderdate": at("2024-06-28")}],
    "lineitem": [
        {"l_orderkey": 1, "l_shipdate": at(ship_date)}
        for ship_date in ("2024-06-27", "2024-07-02", "2024-07-05")
    ],
}

# Maps each job to a filter predicate followed by the expected rows. Nulls are written as "?".
EXPECTED = {
    "holiday_rule_audit": [
        "true",
        "1|1|ok|1900-03-05|2099-03-05|1|2",
        "2|1|unknown_kind|?|?|0|0",
        "3|1|bad_field|?|?|0|0",
        "4|1|never_falls|?|?|0|0",
    ],
    "calendar_edit_impact": ["true", "1|5|1|3|1|1"],
    "shipping_lead_times": ["true", "FY2024-25 QTR1|3|1|2.5|4"],
    "calendar_coverage_audit": [
        "source_column LIKE 'permits%' OR source_column LIKE 'visits%'",
        "permits.valid_from|5|1|1|2|1|1|2004-12-31|2035-01-01",
        "visits.arrived_at|7|0|0|7|0|5|2023-06-01|2024-07-02",
    ],
    "long_weekends": [
        "first_date < '2022-02-01'",
        "1|2021-12-24|2021-12-27|4|4|Christmas Day(in lieu)",
        "1|2021-12-31|2022-01-02|3|2|New Year's Day(in lieu)",
    ],
    "business_day_ordinals": [
        "dt < '2022-01-04'",
        "1|2021-12-22|1|4|1|False",
        "1|2021-12-23|2|3|2|False",
        "1|2021-12-28|3|2|3|False",
        "1|2021-12-29|4|1|4|False",
        "1|2021-12-30|5|0|5|True",
        "1|2022-01-03|1|20|6|False",
    ],
    "in_lieu_holidays": [
        "actual_visits > 0",
        "2023-06-30|Canada Day(in lieu)|2023-07-01|1|1",
    ],
    "statutory_holidays": ["true", "1|2024-07-01|Canada Day|1|4"],
    "custom_fiscal_totals": [
        "true",
        "?|2024|1|2023-04-01|1|0",
        "1|2023|4|2023-04-01|1|5",
        "1|2024|1|2023-07-01|2|2",
        "1|2025|1|2024-07-01|1|-1",
        "2|2024|2|2023-07-01|1|4",
    ],
    "fiscal_to_date_totals": [
        "office_id = 1",
        "1|2023-06-30|5|5|5|5|5",
        "1|2023-07-01|0|5|0|0|5",
        "1|2023-07-04|2|7|2|2|7",
        "1|2024-07-02|-1|-1|-1|-1|-1",
    ],
    "fiscal_rollup": [
        "time_level = 'total' OR all_districts AND fiscal_year = 2024",
        "False|?|total|?|?|?|2|1|4",
        "False|North|total|?|?|?|4|2|6",
        "True|?|total|?|?|?|6|3|10",
        "True|?|year|2024|?|?|5|3|11",
        "True|?|quarter|2024|1|?|2|2|5",
        "True|?|quarter|2024|2|?|3|2|6",
        "True|?|month|2024|1|3|2|2|5",
        "True|?|month|2024|2|4|3|2|6",
    ],
    "fiscal_year_over_year": ["fiscal_year = 2025", "1|2025|4|1|2|22|21|0.5|0.4773"],
    "fiscal_cohort_retention": [
        "true",
        "FY2023-24 QTR1|0|2|2|1",
        "FY2023-24 QTR1|1|1|2|0.5",
        "FY2023-24 QTR1|5|1|2|0.5",
        "FY2023-24 QTR2|0|1|1|1",
    ],
    # 259 weekdays, of which 12 are holidays.
    "business_day_gaps": ["true", "1|2023-07-05|2024-06-28|247"],
    "weekly_office_report": [
        "true",
        "1|2023-06-25|Jun 25 - Jul  1 |4|2|10|2|1",
        "1|2023-07-02|Jul  2  - Jul  8 |5|1|30|-1|1",
        "1|2024-06-30|Jun 30 - Jul  6 |4|1|20|1|1",
        "2|2023-07-02|Jul  2  - Jul  8 |5|1|?|1|1",
    ],
    "rolling_28_day_visits": [
        "office_id = 1",
        "1|2023-06-30|1|1|1|0",
        "1|2023-07-01|1|2|2|0",
        "1|2023-07-04|1|3|3|0",
        "1|2024-07-02|1|1|1|3",
    ],
    # 417 Tuesdays, of which 5 are holidays.
    "weekday_hour_profile": [
        "day_class = 'Tuesday'",
        "phone|Tuesday|11|1|412|0.002427",
        "unknown|Tuesday|10|2|412|0.004854",
    ],
    "case_targets_by_quarter": [
        "true",
        "1|FY2024-25 QTR4|1|1|1|0.5",
        "2|FY2024-25 QTR4|0|1|0|0",
    ],
    "open_case_backlog": [
        "office_id = 1 AND opened_cases + closed_cases > 0",
        "1|2025-02-26|1|0|1",
        "1|2025-03-03|1|0|2",
        "1|2025-03-06|0|1|1",
        "1|2025-03-27|1|0|2",
    ],
    "month_end_case_aging": [
        "true",
        "1|2025-02-28|0-5|1|2",
        "1|2025-03-31|0-5|1|2",
        "1|2025-03-31|21-60|1|23",
    ],
    "pay_period_headcount": [
        "true",
        "1|2024-06-16|2|2|1|0.3571",
        "1|2024-07-14|1|0|1|0.07143",
    ],
    "missing_timesheet_days": [
        "true",
        "1|2024-06-28|2024-06-16",
        "1|2024-07-02|2024-06-16",
        "1|2024-07-04|2024-06-16",
        "2|2024-07-12|2024-06-16",
        "2|2024-07-15|2024-07-14",
    ],
    "pay_period_payroll": ["true", "1|2024-06-16|Jun 16 - Jul 13 2024|9|3|4|320"],
    "weekly_overtime": ["true", "1|2024-06-23|2024-06-16|12|2"],
    "payroll_quarter_accrual": ["true", "1|2024-06-30|2024-07-13|12|240|0"],
    "late_timesheet_adjustments": [
        "true",
        "1|2024-06-16|2024-07-14|1",
        "1|2024-06-16|2024-08-11|-5",
    ],
}


@pytest.fixture(scope="module")
def small_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), WAREHOUSE)


def format_rows(df):
    def format_value(value):
        if isinstance(value, Decimal | float):
            return f"{float(value):.4g}"
        return "?" if value is None else str(value)

    return sorted("|".join(map(format_value, row)) for row in df.collect())


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, small_data, name):
    predicate, *expected_rows = EXPECTED[name]
    assert format_rows(JOBS[name](spark, small_data).filter(predicate)) == sorted(
        expected_rows
    )


def test_detects_visit_spike_after_labour_day(spark, tmp_path):
    visit_dates = ["2024-09-02"] * 3 + ["2024-09-03"] * 3 + ["2024-09-10"] * 2
    visits = [
        make_visit(visit_id, 1, None, arrived_at)
        for visit_id, arrived_at in enumerate(visit_dates)
    ]
    data_dir = write_tables(tmp_path, {"offices": OFFICES, "visits": visits})
    assert format_rows(JOBS["unusual_business_days"](spark, data_dir)) == [
        "1|2024-09-03|3|0|high"
    ]
    effects_df = JOBS["holiday_demand_effect"](spark, data_dir).filter(
        "holiday_name = 'Labour Day'"
    )
    assert format_rows(effects_df) == [
        "2024-09-02|after|Labour Day|2024-09-03|3|0.25|12"
    ]
