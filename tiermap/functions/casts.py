"""Numeric parsing that is stricter than CAST, which also accepts 'NaN', '1d' and tab padding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite_number(text: Column) -> Column:
    """Parse a finite decimal string (optional sign and exponent) as a double; return null otherwise."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def whole_number(text: Column) -> Column:
    """Parse an integer string as a bigint; return null if it is invalid or overflows 64 bits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast the value, failing the query on invalid input whether or not the session is in ANSI mode."""
    message = F.concat(F.lit(f"Cannot read as {data_type}: "), value.cast("string"))
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), F.raise_error(message))
    )
