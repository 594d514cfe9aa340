"""Annual holiday rules, the standard holiday list and the Easter date calculation."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass, replace

from dayloom.functions.dates import MONDAY

SUBSTITUTE_SUFFIX = "(in lieu)"

# Required fields for each rule kind.
RULE_FIELDS = {
    "fixed": ("rule_month", "rule_day"),
    "nth_weekday": ("rule_month", "day_of_week", "nth"),
    "weekday_from": ("rule_month", "rule_day", "day_of_week"),
    "easter": ("easter_offset",),
}


@dataclass(frozen=True)
class HolidayRule:
    """An annually recurring holiday. The fields match the rule table schema.

    `rule_kind` determines the date:

    - "fixed": `rule_month` and `rule_day`. On a Saturday or Sunday it remains a holiday, and a
      substitute day is added at an offset of `sat_shift` or `sun_shift` days, unless None or 0.
    - "nth_weekday": the `nth` `day_of_week` (Sunday is 1) of `rule_month`, counted from the end of
      the month if `nth` is negative.
    - "weekday_from": the first `day_of_week` on or after `rule_month` and `rule_day`.
    - "easter": `easter_offset` days after Gregorian Easter Sunday.

    The rule applies from `first_year` through `last_year`; both bounds are optional.
    """

    holiday_name: str
    rule_kind: str
    rule_month: int | None = None
    rule_day: int | None = None
    _: KW_ONLY
    day_of_week: int | None = None
    nth: int | None = None
    easter_offset: int | None = None
    sat_shift: int | None = None
    sun_shift: int | None = None
    first_year: int | None = None
    last_year: int | None = None

    def __post_init__(self) -> None:
        if self.rule_kind not in RULE_FIELDS:
            raise ValueError(
                f"rule_kind must be one of {list(RULE_FIELDS)}: {self.rule_kind!r}"
            )
        missing = [
            name for name in RULE_FIELDS[self.rule_kind] if getattr(self, name) is None
        ]
        if missing:
            raise ValueError(
                f"the {self.rule_kind} rule {self.holiday_name!r} lacks {missing}"
            )


# British Columbia holidays, using the warehouse's display names.
# They apply to every year, so this is a business calendar, not a historical legal record.
STANDARD_HOLIDAYS = (
    HolidayRule("New Year's Day", "fixed", 1, 1, sat_shift=-1, sun_shift=1),
    HolidayRule(
        "BC Family Day", "nth_weekday", 2, day_of_week=MONDAY, nth=2, last_year=2018
    ),
    HolidayRule(
        "BC Family Day", "nth_weekday", 2, day_of_week=MONDAY, nth=3, first_year=2019
    ),
    HolidayRule("Good Friday", "easter", easter_offset=-2),
    HolidayRule("Easter Sunday", "easter", easter_offset=0),
    HolidayRule("Easter Monday", "easter", easter_offset=1),
    HolidayRule("Victoria Day", "weekday_from", 5, 18, day_of_week=MONDAY),
    HolidayRule("Canada Day", "fixed", 7, 1, sat_shift=-1, sun_shift=1),
    HolidayRule("British Columbia Day", "nth_weekday", 8, day_of_week=MONDAY, nth=1),
    HolidayRule("Labour Day", "nth_weekday", 9, day_of_week=MONDAY, nth=1),
    HolidayRule("Thanksgiving", "nth_weekday", 10, day_of_week=MONDAY, nth=2),
    HolidayRule("Remembrance Day", "fixed", 11, 11, sat_shift=-1, sun_shift=1),
    HolidayRule("Christmas Day", "fixed", 12, 25, sat_shift=-1, sun_shift=2),
    HolidayRule("Boxing Day", "fixed", 12, 26, sat_shift=2, sun_shift=1),
)

EASTER_HOLIDAYS = tuple(
    rule for rule in STANDARD_HOLIDAYS if rule.rule_kind == "easter"
)

# Fixed-date and Monday holidays only, excluding Easter holidays and substitute days.
STATUTORY_HOLIDAYS = tuple(
    replace(rule, sat_shift=None, sun_shift=None)
    for rule in STANDARD_HOLIDAYS
    if rule not in EASTER_HOLIDAYS
)


def easter_sunday_sql(year: str) -> str:
    """Return Spark SQL for Gregorian Easter Sunday, given a SQL expression `year` (1 to 9999).

    Easter is the Sunday after the paschal full moon, computed here with Gauss's formula as
    amended by Lichtenberg (1997). The formula is valid for every century.
    """
    century = f"({year} div 100)"
    cycle_year = f"({year} % 19)"
    moon_shift = f"15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25"
    moon_offset = f"(19 * {cycle_year} + {moon_shift}) % 30"
    days_after_equinox = f"{moon_offset} - ({moon_offset} + {cycle_year} div 11) div 29"
    return f"next_day(date_add(make_date({year}, 3, 21), int({days_after_equinox})), 'Sunday')"
