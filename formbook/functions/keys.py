"""Build and parse race keys and race URLs.

A race key has twelve digits: a valid ``yyyyMMdd`` date, a venue code (01-10) and a race number (01-12).
The first ten digits are the meeting key, which identifies one venue on one date.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName, as_column, map_lookup
from formbook.functions.text import extract_full_match

VENUE_CODES = tuple(f"{code:02d}" for code in range(1, 11))
RACES_PER_MEETING = 12

SITE_CONFIG_KEY = "spark.formbook.site"
DEFAULT_SITE = "https://races.example"
# URL suffix after the race directory for each page type.
PAGE_NAMES = {"root": "", "result": "raceresult.html", "card": "umabashira.html"}

_UP_TO_28TH_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_MONTH_END_PATTERN = r"(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_DATE_PATTERN = rf"(?:(?!0000)\d{{4}}(?:{_UP_TO_28TH_PATTERN}|{_MONTH_END_PATTERN})|(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)0229)"
_RACE_KEY_PATTERN = rf"{_DATE_PATTERN}(?:0[1-9]|10)(?:0[1-9]|1[0-2])"


def _parse_date_prefix(digits: ColumnOrName) -> Column:
    """Parse the first eight digits as a date. Casting is several times faster than using a format pattern."""
    parts = (
        F.substring(digits, start, length) for start, length in [(1, 4), (5, 2), (7, 2)]
    )
    return F.concat_ws("-", *parts).try_cast("date")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null unless it is exactly eight digits and a valid date."""
    return F.when(
        as_column(text).rlike(rf"^{_DATE_PATTERN}\z"), _parse_date_prefix(text)
    )


def format_day(day: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(as_column(day).cast("string"), F.lit("-"))


def build_meeting_key(day: ColumnOrName, venue_code: ColumnOrName) -> Column:
    """Build a ten-digit meeting key from a date and a venue code."""
    return F.concat(format_day(day), venue_code)


def build_race_key(meeting_key: ColumnOrName, race_no: ColumnOrName) -> Column:
    """Build a race key from a meeting key and a race number."""
    return F.concat(meeting_key, F.lpad(as_column(race_no).cast("string"), 2, "0"))


def is_race_key(race_id: ColumnOrName = "race_id") -> Column:
    """Return whether the value is a valid race key."""
    return as_column(race_id).rlike(rf"^{_RACE_KEY_PATTERN}\z")


def race_date(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the date from a race or meeting key."""
    return _parse_date_prefix(race_id)


def extract_year(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the year from a race or meeting key as a four-digit string."""
    return F.substring(race_id, 1, 4)


def race_year(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the year from a race or meeting key as an integer."""
    return extract_year(race_id).try_cast("int")


def race_month(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the date from a race or meeting key, truncated to the first day of the month."""
    return F.trunc(race_date(race_id), "month")


def extract_venue_code(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the venue code from a race or meeting key."""
    return F.substring(race_id, 9, 2)


def meeting_id(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the meeting key from a race key."""
    return F.substring(race_id, 1, 10)


def race_no(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the race number within the meeting from a race key."""
    return F.substring(race_id, 11, 2).try_cast("int")


def get_site_url() -> str:
    """Return the scheme and host that the archive was fetched from."""
    return SparkSession.active().conf.get(SITE_CONFIG_KEY, DEFAULT_SITE)


def get_race_url_prefix() -> str:
    """Return the URL prefix that precedes the race key."""
    return f"{get_site_url()}/db/race/"


def build_page_url(race_id: ColumnOrName, kind: ColumnOrName) -> Column:
    """Build the URL of a race's root, result or card page."""
    return F.concat(
        F.lit(get_race_url_prefix()), race_id, F.lit("/"), map_lookup(PAGE_NAMES, kind)
    )


def parse_page_url(url: ColumnOrName = "url") -> dict[str, Column]:
    """Parse a URL into ``kind`` and ``race_id``; ``kind`` is ``other`` unless it exactly matches a race URL."""
    url = as_column(url)
    page_pattern = "|".join(rf"\Q{page_name}\E" for page_name in PAGE_NAMES.values())
    race_id = extract_full_match(
        url, rf"\Q{get_race_url_prefix()}\E({_RACE_KEY_PATTERN})/(?:{page_pattern})"
    )
    kind = F.when(race_id.isNull(), "other")
    for page_kind, page_name in PAGE_NAMES.items():
        kind = kind.when(url.endswith(f"/{page_name}"), page_kind)
    return {"kind": kind, "race_id": race_id}
