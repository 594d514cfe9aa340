"""Tests for local time conversion around UTC offset transitions, checked against zoneinfo."""

from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from dayloom.operators.time_zones import with_local_time

# One-hour and half-hour DST transitions, forward and backward, plus the day Samoa skipped.
OFFSET_TRANSITIONS = [
    ("America/Los_Angeles", "2018-11-03"),
    ("America/St_Johns", "2006-03-31"),
    ("Australia/Lord_Howe", "2021-10-01"),
    ("America/Denver", "2021-11-05"),
    ("Pacific/Apia", "2011-12-28"),
]


@pytest.mark.parametrize("zones_are_given", [False, True])
def test_local_time_matches_zoneinfo_around_offset_transitions(spark, zones_are_given):
    values_sql = ", ".join(
        f"('{zone}', timestamp_ntz '{start_date}')"
        for zone, start_date in OFFSET_TRANSITIONS
    )
    timestamps_df = spark.sql(f"""
        SELECT zone, explode(sequence(start, start + INTERVAL 4 DAYS, INTERVAL 15 MINUTES)) AS at
        FROM VALUES {values_sql} AS changes(zone, start)
    """)
    rows = with_local_time(
        timestamps_df, "at", "zone", timestamps_df if zones_are_given else None
    ).collect()
    assert len(rows) == len(OFFSET_TRANSITIONS) * (4 * 96 + 1)
    for row in rows:
        instant = row.at.replace(tzinfo=timezone(timedelta(hours=-8)))
        expected_time = instant.astimezone(ZoneInfo(row.zone)).replace(tzinfo=None)
        assert row.local_time == expected_time
        assert row.local_date_key == int(f"{expected_time:%Y%m%d}")
        assert row.day_shift == (expected_time.date() - row.at.date()).days
