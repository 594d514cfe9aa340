"""A small test warehouse made up mostly of edge-case values.

All of the data, including the malformed export lines, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tests.support import day

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
OPEN_END_DATE = day("9999-12-31")

EDGE_DAYS = [day(text) for text in """
        1900-01-01 1900-02-28 1970-01-01 1999-04-01 2000-02-29 2000-12-31 2004-12-25 2004-12-26
        2004-12-31 2005-01-01 2005-01-02 2005-01-03 2011-12-30 2017-03-19 2017-03-31 2017-04-01
        2018-11-04 2020-02-29 2021-01-31 2021-12-24 2021-12-31 2022-12-27 2023-03-31 2023-04-01
        2024-03-10 2024-03-29 2024-03-31 2024-04-01 2025-03-28 2025-03-31 2025-04-01 2028-12-31
        2034-12-29 2034-12-31 2035-01-01 2099-12-31
    """.split()]
EDGE_TIMES = [
    time(0, 0),
    time(2, 30),
    time(8, 29, 59, 999_999),
    time(8, 30),
    time(11, 0, 0, 750_000),
    time(14, 15, 1, 250_000),
    time(16, 30),
    time(23, 59, 59, 999_999),
]
OFFICE_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 404, None]
EMPLOYEE_IDS = [1, 1, 1, 1, 1, *range(2, 16), 404]
FEES = [
    None,
    *map(Decimal, ["0.01", "-0.01", "0.05", "-33.33", "100.00", "99999999.99"]),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    generator = _TestDataGenerator(seed)
    return {
        "calendar_specs": _make_calendar_specs(),
        "holiday_rules": generator.holiday_rules(),
        "calendar_edits": generator.calendar_edits(),
        "offices": _make_offices(),
        "visits": generator.visits(),
        "employees": generator.employees(),
        "timesheets": generator.timesheets(),
        "leave_spans": generator.leave_spans(),
        "service_cases": generator.service_cases(),
        "permits": generator.permits(),
        "receipt_feed": generator.receipt_feed(),
        "orders": generator.orders(),
        "lineitem": generator.lineitem(),
    }


def _make_calendar_specs() -> list:
    specs = [
        (None, None, None, None, None, None),
        (day("2005-08-15"), 1, None, None, None, None),
        (day("2020-02-29"), 1, 1, 1, day("2099-12-31"), 1),
        (day("2020-02-29"), 4, 12, 1000, day("1900-01-01"), 2),
        (day("2020-02-29"), 4, 12, 1000, day("1900-01-01"), 2),
        (day("1900-01-01"), 2, 2, 14, day("2021-06-19"), 1),
        (day("2098-01-01"), 2, 7, 30, None, 1),
        (day("2021-12-25"), 7, 10, 91, None, 3),
        (day("2021-01-01"), 1, 4, 28, None, 404),
        (day("1899-12-31"), 1, None, None, None, None),
        (day("2099-01-02"), 1, None, None, None, None),
        *(
            (None, years, None, None, None, 1)
            for years in (0, -1, 2030, INT_MAX, INT_MIN)
        ),
        *((None, 1, month, None, None, 1) for month in (0, 13, INT_MAX, INT_MIN)),
        *((None, 1, None, length, None, 1) for length in (0, INT_MIN)),
    ]
    return [
        (spec_id, "same name", *spec) for spec_id, spec in enumerate(specs, start=1)
    ]


def _make_offices() -> list:
    offices = [
        ("North", "America/Los_Angeles", 1, 4),
        ("North", "America/St_Johns", 2, 1),
        ("north", "Australia/Adelaide", 3, 12),
        ("North ", "America/Argentina/Buenos_Aires", None, 2),
        (None, "america/toronto", 404, 13),
        ("Île", " America/Toronto", 1, 0),
        ("", "UTC", 2, None),
        ("South", "+05:00", 3, INT_MIN),
        ("South", "Mars/Olympus", 1, 7),
        ("South", None, 1, 4),
        ("No visits", "Asia/Kathmandu", 1, 4),
    ]
    return [
        (office_id, f"C{office_id}", "Office", *fields)
        for office_id, fields in enumerate(offices, start=1)
    ]


class _TestDataGenerator(Random):
    def some_day(self) -> date | None:
        """Return None, an edge-case date, or a date in the weeks around a weekend Christmas."""
        near_christmas = day("2021-11-20") + timedelta(days=self.randrange(75))
        year_later = near_christmas + timedelta(days=364)
        return self.choices(
            [None, self.choice(EDGE_DAYS), near_christmas, year_later], [1, 8, 12, 4]
        )[0]

    def some_time(self, base_date: date | None) -> datetime | None:
        return base_date and datetime.combine(base_date, self.choice(EDGE_TIMES))

    def some_end(self, start: date | None) -> date | None:
        if start is None or self.random() < 0.15:
            return self.some_day()
        end = start + timedelta(days=self.choice([-3, 0, 0, 1, 2, 3, 9, 30, 400]))
        return max(day("1900-01-01"), min(end, day("2099-12-31")))

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows

    def holiday_rules(self) -> list:
        shifts = [None, 0, -1, 1, 2, 7, -400, INT_MAX, INT_MIN]
        random_rules = [
            (
                self.choice(
                    ["fixed", "fixed", "nth_weekday", "weekday_from", "easter", "Fixed"]
                ),
                self.choice([1, 2, 2, 4, 4, 12, 12, 0, 13, None]),
                self.choice([1, 9, 10, 28, 29, 31, 0, INT_MAX, None]),
                self.choice([1, 2, 2, 7, 0, 8, None]),
                self.choice([1, 2, 5, -1, -5, 0, 6, INT_MIN, None]),
                self.choice([0, 1, 8, -100, 300, 4000, INT_MIN, None]),
                self.choice(shifts),
                self.choice(shifts),
                self.choice([None, None, None, None, 2022, INT_MIN, INT_MAX]),
                self.choice([None, None, None, None, 2021, INT_MAX]),
            )
            for _ in range(120)
        ]
        year_boundary_rules = [
            ("fixed", 12, 31, None, None, None, 2, 1, None, None),
            ("fixed", 1, 2, None, None, None, -2, -3, None, None),
            ("weekday_from", 12, 29, 3, None, None, None, None, None, None),
        ]
        rules = [(self.randint(1, 3), rule) for rule in random_rules] + [
            (1, r) for r in year_boundary_rules
        ]
        return [
            (index - 50, rule_set, f" Fête {index} " * self.choice([1, 1, 9]), *rule)
            for index, (rule_set, rule) in enumerate(rules)
        ]

    def calendar_edits(self) -> list:
        date_keys = [
            20200229,
            20200229,
            20210227,
            20210228,
            20211225,
            20050815,
            20230229,
            20211301,
        ]
        date_keys += [0, -1, 9990101, 10000101, 99991231, INT_MAX, INT_MIN, None]
        names = [None, None, "", "Fair", "𝒳" * 64, "x" * 64 + " "]
        return [
            (
                edit_id,
                self.choice([1, 1, 2, 3, 4, 12, 404]),
                self.choice(date_keys),
                self.choice([True, True, False, None]),
                self.choice(names),
                self.choice([None, "", "short", "é" * 255, "é" * 256]),
                self.some_time(self.choice(EDGE_DAYS[-9:-5])),
            )
            for edit_id in self.sample(range(-300, 900), 900)
        ]

    def visits(self) -> list:
        rows = []
        for visit_id in range(1500):
            arrival_date = self.some_day()
            rows.append(
                (
                    visit_id,
                    self.choice(OFFICE_IDS),
                    self.choice([None, 0, self.randrange(200)]),
                    self.some_time(arrival_date),
                    self.choice(
                        [
                            None,
                            "",
                            "  ",
                            "web",
                            " WEB ",
                            "KIOSK",
                            "Büro",
                            "BÜRO",
                            "\tweb",
                        ]
                    ),
                    "S1",
                    self.choice(
                        [None, -1, 0, 5, 5, 86400, INT_MAX, self.randrange(900)]
                    ),
                    self.choice(FEES),
                    self.choice([None, "note"]),
                    self.some_time(self.some_end(arrival_date) or day("2024-04-01")),
                )
            )
        return self.with_copies(rows)

    def employees(self) -> list:
        rows = []
        for employee_id in range(1, 30):
            hire_date = self.some_day()
            rows.append(
                (
                    employee_id,
                    self.choice(OFFICE_IDS),
                    hire_date,
                    self.choice(
                        [
                            None,
                            OPEN_END_DATE,
                            self.some_end(hire_date),
                            self.some_end(hire_date),
                        ]
                    ),
                    self.choice([None, Decimal("-1"), Decimal("0"), Decimal("7.50")]),
                    self.choice(
                        [None, Decimal("0.50"), Decimal("33.33"), Decimal("99999.99")]
                    ),
                    self.choice([None, 1, 14, 30, 40_000, 0, INT_MIN]),
                    self.some_day(),
                )
            )
        return rows

    def timesheets(self) -> list:
        hours = [None, *map(Decimal, ["0", "-0.25", "0.01", "7.50", "7.50", "999.99"])]
        revisions = [1, 2, 3, 5, 4095, 4096, 65_535, 65_536, 200_000, INT_MAX]
        rows = []
        for entry_id in range(700):
            employee_id = self.choice(EMPLOYEE_IDS)
            work_date = self.some_day()
            for revision in self.sample(revisions, self.choice([1, 1, 2, 4])):
                rows.append(
                    (
                        entry_id,
                        revision,
                        self.choice(
                            [employee_id, employee_id, self.choice(EMPLOYEE_IDS)]
                        ),
                        self.choice([work_date, work_date, self.some_day()]),
                        self.choice(hours),
                        self.choice([None, "", "REG"]),
                        self.random() < 0.2,
                        self.some_time(self.some_end(work_date) or day("2022-01-15")),
                    )
                )
        return self.with_copies(rows)

    def leave_spans(self) -> list:
        rows = []
        for leave_id in range(200):
            start_date = self.some_day()
            end_date = (
                OPEN_END_DATE if leave_id % 50 == 0 else self.some_end(start_date)
            )
            rows.append(
                (
                    leave_id,
                    self.choice([1, self.randrange(60)]),
                    "sick",
                    start_date,
                    end_date,
                )
            )
        return rows

    def service_cases(self) -> list:
        targets = [None, 0, 0, 1, 1, 2, 5, 20, -1, -10, 260, INT_MAX, INT_MIN]
        rows = []
        for index in range(700):
            opened_date = self.some_day()
            rows.append(
                (
                    index,
                    self.choice(OFFICE_IDS),
                    self.choice([None, "appeal", "refund"]),
                    self.some_time(opened_date),
                    self.some_time(self.some_end(opened_date)),
                    self.choice(targets),
                    self.choice(
                        [None, None, None, -1, index, 1000, self.randrange(700)]
                    ),
                )
            )
        # A long dependency chain, one starting before the first business day, and a cycle with dependents.
        dependencies = [
            (1000 + n, 999 + n, day("2021-12-01") + timedelta(days=n))
            for n in range(70)
        ]
        dependencies += [(2000 + n, 1999 + n, day("2005-01-01")) for n in range(4)]
        dependencies += [
            (3000 + n, 3000 + (n + 1) % 5, day("2020-01-01")) for n in range(9)
        ]
        for case_id, predecessor_id, opened_date in dependencies:
            target = (
                0 if case_id in (2000, 2001) else self.choice([None, 0, -2, 0, 1, 2])
            )
            rows.append(
                (
                    case_id,
                    1,
                    "appeal",
                    self.some_time(opened_date),
                    None,
                    target,
                    predecessor_id,
                )
            )
        return rows

    def permits(self) -> list:
        rows = []
        for permit_id in range(400):
            start_date = self.some_day()
            end_date = (
                OPEN_END_DATE if permit_id % 20 == 0 else self.some_end(start_date)
            )
            rows.append(
                (
                    permit_id,
                    self.choice(OFFICE_IDS),
                    start_date,
                    end_date,
                    self.choice(FEES),
                )
            )
        return rows

    def receipt_feed(self) -> list:
        dates = [
            "20240229",
            " 2024-02-29 ",
            "02/29/2024",
            "20230229",
            "29/02/2024",
            "2024-2-29",
        ]
        dates += [
            "00000101",
            "00010101",
            "2004-12-31",
            "12/31/2034",
            "20350101",
            "20240229\n",
        ]
        dates += ["２０２４０２２９", "2024-0229", "\t20240229", "15821010", ""]
        amounts = [
            "1",
            " -0.5 ",
            "99999999.99",
            "123456789",
            "1.",
            ".5",
            "1.234",
            "+1",
            "1e3",
        ]
        amounts += ["1\n", "١", "-0", ""]
        lines = [
            f"{self.choice(['R1', 'r1', ' R1 ', f'R{index}', f'R{index}'])}|C1|{paid_on}|{amount}|"
            for index, (paid_on, amount) in enumerate(product(dates, amounts))
        ]
        lines += [
            None,
            "",
            "||||",
            " |C1|20240229|1|",
            "R1;C1;20240229;1;",
            "R2|C1|20240229|1",
        ]
        lines += [
            'R3|C1|20240229|1|"a|b"',
            "R4|C1|20240229|1|||||",
            "R5||20240229|1|two\nlines",
        ]
        lines += [
            " receipt_no |office_code|paid_on|amount|memo",
            "RECEIPT_NO|C1|20240229|1|",
        ]
        self.shuffle(lines)
        return [(index, "till.txt", line) for index, line in enumerate(lines)]

    def orders(self) -> list:
        prices = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.125,
            -0.125,
            1.005,
            19.99,
        ]
        prices += [0.004, -2.675, 1e15 + 0.5, 1e20]
        return [
            {
                "o_orderkey": order_key,
                "o_totalprice": self.choice(prices),
                "o_orderdate": self.some_time(self.some_day()),
            }
            for order_key in range(300)
        ]

    def lineitem(self) -> list:
        ship_dates = [
            *EDGE_DAYS,
            None,
            day("1899-12-31"),
            day("2100-01-01"),
            OPEN_END_DATE,
        ]
        rows = [
            {"l_orderkey": index % 9, "l_shipdate": self.some_time(ship_date)}
            for index, ship_date in enumerate(ship_dates)
        ]
        return self.with_copies(rows)
