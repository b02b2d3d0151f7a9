"""Strict number parsing and plain decimal formatting.

A bare cast is too lenient for scraped text: it parses ``12f`` as 12 and accepts ``NaN``.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName, as_column

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"


def _matches_number_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*(?:{pattern})\s*\z")


def number(text: ColumnOrName, minimum: float = -sys.float_info.max) -> Column:
    """Parse a finite number >= ``minimum``: ASCII digits with optional sign, decimal point, exponent and padding."""
    text = as_column(text)
    value = text.try_cast("double")
    in_range = value.between(minimum, sys.float_info.max)
    return F.when(
        _matches_number_pattern(text, f"{_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})?")
        & in_range,
        value,
    )


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a whole number that fits ``data_type``: ``3.0`` becomes 3 and ``3.5`` becomes null."""
    text = as_column(text)
    value = text.try_cast("double")
    # Cast plain digits directly, because going through a double would lose precision on large amounts.
    direct_cast = F.when(
        _matches_number_pattern(text, r"[+-]?\d++(?:\.0*+)?"),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
    is_integral_double = _matches_number_pattern(
        text, rf"{_MANTISSA_PATTERN}{_EXPONENT_PATTERN}|[+-]?\.0++"
    ) & (value % 1 == 0)
    return direct_cast.when(is_integral_double, value.try_cast(data_type))


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a ``double``, ``int`` or ``bigint``."""
    return number(text) if data_type == "double" else parse_integer(text, data_type)


def clean_money(price: ColumnOrName) -> Column:
    """Remove thousands separators and the yen sign from a price string."""
    return F.translate(price, ",円", "")


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as the shortest round-trip string with no exponent and at least one decimal place."""
    value = as_column(value)
    default_text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(
        default_text.contains("E"), F.concat(sign, _format_plain_decimal(F.abs(value)))
    ).otherwise(default_text)


def _format_plain_decimal(magnitude: Column) -> Column:
    """Format as a plain decimal a number that a string cast would render in scientific notation."""
    candidates = F.array(
        *(F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16))
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    return F.get(F.transform(lossless_candidates, _expand_scientific_notation), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|e.*", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    decimal_text = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    return F.regexp_replace(decimal_text, r"(\.\d+?)0*\z", "$1")
