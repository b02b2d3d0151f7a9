"""The ``Dataset`` specification and shared extraction helpers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.operators.elements import Find, ElementExtractor

# CSV headers of the two leading key columns in every yearly file.
KEY_HEADERS = {"race_id": "レースID", "race_date": "開催日"}


@dataclass(frozen=True)
class Dataset:
    """Specification of a table extracted from one type of race page.

    Attributes:
        name: Identifier used in requests and files; also the name of the column holding the selected elements.
        kind: The source page type.
        selection: Extractor for the HTML elements to select from a page.
        table: Returns the table's rows in page order from that column, or null if the page has no such table.
        read_rows: Parses the table into the dataset's rows, an array of structs with string fields.
        headers: The CSV header of each column, in column order.
        numeric: The data type each numeric column is cast to.
    """

    name: str
    kind: str
    selection: ElementExtractor
    table: Callable[[Column], Column]
    read_rows: Callable[[Column], Column]
    headers: Mapping[str, str]
    numeric: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def rows(self) -> Column:
        """Return the expression that parses a page's selected elements into rows. Cached because it is large."""
        return self.read_rows(self.table(F.col(self.name)))

    @property
    def fields(self) -> list[str]:
        """Return the names of the columns parsed from the page, excluding the race key columns."""
        return [name for name in self.headers if name not in KEY_HEADERS]


def select_table_body(
    table_class: str, row_extractor: ElementExtractor
) -> ElementExtractor:
    """Select the first ``table_class`` table and extract the rows of its first tbody, or its own rows if it has none."""
    return Find("table", table_class).first(
        Find("tbody").first_or_self(Find("tr", children=True).every(row_extractor))
    )
