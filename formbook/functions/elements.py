"""Extract values from the links, CSS classes and titles of HTML elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName, as_column
from formbook.functions.text import blank_to_null, extract_full_match, strip


def extract_link_text(cell: Column) -> Column:
    """Return the text of a cell's first link, even if empty, or the cell text if there is no link."""
    return F.coalesce(cell["link"], cell["text"])


def last_segment(href: ColumnOrName) -> Column:
    """Return a link's last path segment (its ID), ignoring outer slashes, or '' if the link is null."""
    return F.coalesce(F.substring_index(F.btrim(href, F.lit("/")), "/", -1), F.lit(""))


def second_last_segment(href: ColumnOrName) -> Column:
    """Return the path segment before a link's last slash, which is the ID only if a slash follows the ID."""
    return F.try_element_at(F.split(href, "/"), F.lit(-2))


def class_pattern(class_name: str) -> str:
    """Build a regex that matches ``class_name`` as a whole token in a class attribute."""
    return rf"(?U)(?<!\S)\Q{class_name}\E(?!\S)"


def has_class(classes: ColumnOrName, class_name: str) -> Column:
    """Return whether a class attribute contains ``class_name`` as a whole token; false if it is null."""
    return as_column(classes).rlike(class_pattern(class_name)).eqNullSafe(True)


def find_class_with_prefix(classes: ColumnOrName, prefix: str) -> Column:
    """Return the first class name that starts with ``prefix``."""
    return blank_to_null(F.regexp_extract(classes, rf"(?U)(?<!\S)\Q{prefix}\E\S*", 0))


def extract_class_index(classes: ColumnOrName, prefix: str) -> Column:
    """Return the suffix of the first class starting with ``prefix``, or null unless it is all digits."""
    return extract_full_match(
        find_class_with_prefix(classes, prefix), rf"\Q{prefix}\E(\d+)"
    )


def extract_odds_and_rank(spans: Column) -> tuple[Column, Column]:
    """Extract the odds and parenthesized betting rank; both are null if there are fewer than two spans."""
    valid_spans = F.when(F.array_size(spans) >= 2, spans)
    return valid_spans[0], F.btrim(valid_spans[1], F.lit("()"))


def extract_page_heading(title: Column, heading: Column, marker: str = "【") -> Column:
    """Return the page title up to ``marker``, falling back to the first heading if the marker is absent."""
    title_prefix = F.when(
        title.contains(marker), strip(F.substring_index(title, marker, 1))
    )
    return F.coalesce(title_prefix, heading, F.lit("Unknown"))
