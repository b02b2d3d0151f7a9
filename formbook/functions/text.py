"""Stripping and matching of text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName

# Unicode white space, which ends at the ideographic space, and the four ASCII separators.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def strip(text: ColumnOrName) -> Column:
    """Remove white space of every kind from both ends; ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Read empty text as null."""
    return F.nullif(text, F.lit(""))


def extract_full_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a group of ``pattern`` if it matches the whole text, else null."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"^(?:{pattern})\z"), group), 0)


def tokens(nodes: ColumnOrName) -> Column:
    """Strip each of an element's text nodes and keep those that are not empty."""
    return F.array_remove(F.transform(nodes, strip), "")
