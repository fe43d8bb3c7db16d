"""Strict number parsing, and deterministic sums and means that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimelake.sources.schemas import QUANTITY, TOTAL

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
_MANTISSA_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"([eE][+-]?\d{1,2})?\s*\z"
_LONG_EXPONENT_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d+\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"


def parse_number(text: Column, data_type: str = QUANTITY) -> Column:
    """Parse a decimal number as `data_type`, returning null if invalid or out of range.

    Numbers with long exponents are cast to double first, because rounding 1e-999999999 exactly takes hours.
    """
    as_double = text.try_cast("double")
    is_finite = text.rlike(_LONG_EXPONENT_PATTERN) & (F.abs(as_double) < float("inf"))
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type)).when(
        is_finite, as_double.try_cast(data_type)
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer as a bigint, returning null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_comma_number(text: Column) -> Column:
    """Parse a double with a comma or period as the decimal separator, returning null if invalid."""
    return parse_number(F.replace(text, F.lit(","), F.lit(".")), "double")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.zeroifnull(F.sum(value if where is None else F.when(where, value))).cast(
        TOTAL
    )


def exact_mean(value: Column | str, weight: Column | None = None) -> Column:
    """Compute the optionally weighted mean of non-null integer or decimal values as a decimal with scale 14.

    Unlike doubles, these means sum to the same result in any order, so a rerun reproduces
    stored values exactly.
    """
    value = F.col(value) if isinstance(value, str) else value
    if weight is None:
        return F.try_divide(F.sum(value).cast(TOTAL), F.count(value))
    return F.try_divide(
        F.sum(value * weight).cast(TOTAL), F.sum(F.when(value.isNotNull(), weight))
    )
