"""Check interval operators against a day-by-day Python reference, across the Unix epoch and block boundaries."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from martkit.operators import intervals
from tests.support import collect_multiset, day, make_df

SCHEMA = "key long, start date, end date, weight long"


def on(slot: int) -> date:
    return date(1970, 1, 1) + timedelta(slot)


def date_range(start, end) -> list[date]:
    return (
        [start + timedelta(n) for n in range((end - start).days + 1)]
        if start and end
        else []
    )


@pytest.fixture(scope="module")
def periods() -> list[tuple]:
    rng = random.Random(3)
    endpoints = [
        None,
        *map(on, (-129, -65, -64, -1, 0, 1, 30, 62, 63, 64, 127, 128, 200)),
    ]
    return [
        (
            rng.randrange(60),
            rng.choice(endpoints),
            rng.choice(endpoints),
            rng.randrange(4),
        )
        for _ in range(400)
    ]


def test_merged_periods_cover_same_days_and_are_not_adjacent(spark, periods):
    merged = intervals.merge_periods(
        make_df(spark, SCHEMA, periods), ["key"], "start", "end"
    ).collect()
    covered = {
        (key, d) for key, start, end, _ in periods for d in date_range(start, end)
    }
    assert Counter(
        (row.key, d) for row in merged for d in date_range(row.start, row.end)
    ) == Counter(covered)
    assert not any((row.key, row.end + timedelta(1)) in covered for row in merged)
    assert sum(row.merged_rows for row in merged) == sum(
        bool(date_range(row[1], row[2])) for row in periods
    )


def test_coverage_counts_active_periods_per_day(spark, periods):
    spans = intervals.compute_coverage(
        make_df(spark, SCHEMA, periods), ["key"], "start", "end", depth=lit(True)
    ).collect()
    depths = Counter(
        {
            (row.key, d): row.depth
            for row in spans
            for d in date_range(row.start, row.end)
        }
    )
    assert depths == Counter(
        (key, d) for key, start, end, _ in periods for d in date_range(start, end)
    )


@pytest.mark.parametrize(
    ("close_gaps", "first_end"), [(True, day(1, 31)), (False, day(1, 5))]
)
def test_versions_end_before_the_next_start(spark, close_gaps, first_end):
    unchanged = [
        (1, day(3, 1), None),
        (1, None, day(9, 9)),
        (None, day(1, 1), None),
        (None, day(2, 1), None),
    ]
    rows = [
        (1, day(1, 1), day(1, 5)),
        (1, day(2, 1), None),
        (1, day(2, 1), day(6, 1)),
        *unchanged,
    ]
    versions = make_df(spark, "key long, start date, end date", rows)
    closed = intervals.end_before_next_start(
        versions, ["key"], "start", "end", close_gaps=close_gaps
    )
    assert collect_multiset(closed) == Counter(
        [(1, day(1, 1), first_end), *[(1, day(2, 1), day(2, 28))] * 2, *unchanged]
    )
