"""Tests for archives that span many years. All test data is synthetic."""

from datetime import date

from formbook.plans.loads.steps import PAGES_PER_STEP, group_months_into_steps
from formbook.sources.archive import filter_by_months
from tests.support.rows import url

CENTURY_MONTHS = [
    date(year, month, 1) for year in range(1926, 2026) for month in range(1, 13)
]


def test_groups_century_into_few_steps_with_small_first_step():
    steps = list(
        group_months_into_steps(dict.fromkeys(CENTURY_MONTHS, 40), PAGES_PER_STEP)
    )
    assert sum(steps, []) == CENTURY_MONTHS
    assert [step[-1] for step in steps] == [
        date(year, 12, 1) for year in (1926, 1934, 1998, 2025)
    ]
    assert (
        max(map(len, group_months_into_steps(dict.fromkeys(CENTURY_MONTHS, 40), 800)))
        == 20
    )


def test_filters_hundreds_of_non_contiguous_months_in_one_scan(spark):
    rows = [(url(f"{month:%Y%m}150601", "root"), month) for month in CENTURY_MONTHS]
    captures_df = spark.createDataFrame(rows, "url string, race_month date")
    expected = [(page_url,) for page_url, _ in rows[::2]]
    for archive_df in (captures_df, captures_df.select("url")):
        assert (
            filter_by_months(archive_df, CENTURY_MONTHS[::2]).select("url").collect()
            == expected
        )
    assert filter_by_months(captures_df, []).isEmpty()
