"""Read the page archive, filtered to the dates and venues requested for a run."""

import re
from calendar import monthrange
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.files import Folder
from formbook.functions.keys import (
    PAGE_NAMES,
    VENUE_CODES,
    get_race_url_prefix,
    get_site_url,
    extract_venue_code,
)
from formbook.sources.tables import read_table, table_path

ROOT_PAGE_FILE = "index.html"
# Each URL is checked against every range in a scan, so non-contiguous months are merged into at most this many ranges.
MAX_RANGES = 8


def parse_day(text: str) -> date:
    """Parse a date in ``yyyyMMdd`` format.

    Raises:
        ValueError: If the format is wrong or the date is invalid.
    """
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"{text!r} is not a day written as yyyyMMdd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day") from error


@dataclass(frozen=True)
class RaceRange:
    """An inclusive date range and an ordered list of venues that select the races for a run."""

    first_day: date = date.min
    last_day: date = date.max
    venues: tuple[str, ...] = VENUE_CODES

    @classmethod
    def of(
        cls,
        year: int | None = None,
        start: str | None = None,
        end: str | None = None,
        venues: Sequence[str] | None = None,
    ) -> "RaceRange":
        """Validate run parameters and build a range. Omitted parameters apply no filter.

        Raises:
            ValueError: If a date is invalid, a venue is unknown, or ``year`` is combined with ``start`` or ``end``.
        """
        if year is not None:
            if start is not None or end is not None:
                raise ValueError("give either a year or a range of days")
            start, end = f"{year:04d}0101", f"{year:04d}1231"
        venue_codes = VENUE_CODES if venues is None else tuple(dict.fromkeys(venues))
        if unknown := [code for code in venue_codes if code not in VENUE_CODES]:
            raise ValueError(f"unknown venue codes {unknown}")
        return cls(
            date.min if start is None else parse_day(start),
            date.max if end is None else parse_day(end),
            venue_codes,
        )

    @classmethod
    def of_months(cls, first: date, last: date) -> "RaceRange":
        """Build a range from the start of the month of ``first`` to the end of the month of ``last``."""
        return cls(
            first.replace(day=1), last.replace(day=monthrange(last.year, last.month)[1])
        )

    def covers_url(self) -> Column:
        """Return a predicate for race URLs in range. URLs sort by date, so Parquet statistics allow data skipping."""
        prefix, url = get_race_url_prefix(), F.col("url")
        first, last = (
            day.isoformat().replace("-", "") for day in (self.first_day, self.last_day)
        )
        matches_venue = extract_venue_code(F.substr(url, F.lit(len(prefix) + 1))).isin(
            *self.venues
        )
        return url.between(f"{prefix}{first}", f"{prefix}{last}~") & matches_venue


def filter_by_ranges(captures: DataFrame, *ranges: RaceRange) -> DataFrame:
    """Filter captures to races in any of the ranges.

    If the archive is partitioned by ``race_year`` or ``race_month``, partitions outside the ranges are pruned.
    """
    year_bounds = [
        (race_range.first_day.year, race_range.last_day.year) for race_range in ranges
    ]
    month_bounds = [
        (
            race_range.first_day.replace(day=1).isoformat(),
            race_range.last_day.isoformat(),
        )
        for race_range in ranges
    ]
    conditions = [[race_range.covers_url() for race_range in ranges]]
    for column, data_type, bounds in [
        ("race_year", "int", year_bounds),
        ("race_month", "date", month_bounds),
    ]:
        if column in captures.columns:
            conditions.append(
                [
                    F.col(column).cast(data_type).between(*interval)
                    for interval in bounds
                ]
            )
    return captures.where(
        reduce(
            and_, (reduce(or_, predicates, F.lit(False)) for predicates in conditions)
        )
    )


def filter_by_months(captures: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter captures to races in any number of months, pruning partitions as :func:`filter_by_ranges` does."""
    if not (months := sorted({month.replace(day=1) for month in months})):
        return filter_by_ranges(captures)
    gaps = {
        i: gap_days
        for i in range(1, len(months))
        if (gap_days := (months[i] - months[i - 1]).days) > 31
    }
    boundaries = sorted(
        [0, *sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1], len(months)]
    )
    filtered_df = filter_by_ranges(
        captures,
        *(
            RaceRange.of_months(months[start], months[end - 1])
            for start, end in pairwise(boundaries)
        ),
    )
    if len(gaps) < MAX_RANGES:
        return filtered_df

    month_starts = [month.isoformat() for month in months]
    period_filters = {
        "url": (
            f"substr(url, {len(get_race_url_prefix()) + 1}, 6)",
            {day.replace("-", "")[:6] for day in month_starts},
        ),
        "race_year": ("int(race_year)", {month.year for month in months}),
        "race_month": ("string(trunc(race_month, 'month'))", month_starts),
    }
    for column, (period_expr, values) in period_filters.items():
        if column in captures.columns:
            filtered_df = filtered_df.where(
                f"{period_expr} IN ({', '.join(map(repr, sorted(values)))})"
            )
    return filtered_df


def _list_partition_folders(
    archive: Folder, race_range: RaceRange, kinds: Iterable[str]
) -> Iterator[str]:
    for kind in kinds:
        for name in archive.names(f"kind={kind}"):
            if period_match := re.fullmatch(
                r"race_(?:year|month)=(\d{4}(?:-\d\d)?)(?:-01)?", name
            ):
                first, last = (
                    day.isoformat()[: len(period_match[1])]
                    for day in (race_range.first_day, race_range.last_day)
                )
                if not first <= period_match[1] <= last:
                    continue
            if not name.startswith(("_", ".")):
                yield f"kind={kind}/{name}"


def scan_archive(
    spark: SparkSession, data_dir: str, race_range: RaceRange = RaceRange(), *kinds: str
) -> DataFrame:
    """Read the captures for the races in ``race_range``. A range always covers complete meetings.

    For a partitioned archive, file listing is limited to the partitions in range, and to ``kinds``
    if given. An unpartitioned archive is not filtered by ``kinds``.
    """
    folders = list(
        _list_partition_folders(
            Folder(spark, table_path(data_dir, "race_pages")),
            race_range,
            kinds or PAGE_NAMES,
        )
    )
    return filter_by_ranges(
        read_table(spark, data_dir, "race_pages", folders), race_range
    )


def scan_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a mirror of the site as raw captures with status 200.

    Each URL is built from the file path starting at ``db/race/``; ``index.html`` maps to its folder's URL.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    url_path = F.regexp_extract(
        "path", rf".*(/db/race/.*?)(?:(?<=/)\Q{ROOT_PAGE_FILE}\E)?\z", 1
    )
    return files.select(
        F.xxhash64("path").alias("capture_id"),
        F.concat(F.lit(get_site_url()), url_path).alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("content").alias("body"),
    )
