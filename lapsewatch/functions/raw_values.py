"""Strict parsers for the raw string values of an import feed.

Values are not trimmed, and unparseable input returns null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_decimal(text: Column) -> Column:
    """Return whether the text is digits with an optional minus sign and fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_as_type(text: Column, sql_type: str) -> Column:
    """Parse the text as ``sql_type``.

    Booleans must be '0' or '1'. Integers may have up to 18 digits. Decimals are rounded half away
    from zero to the target scale, and become null on overflow.
    """
    if sql_type == "boolean":
        return F.when(text.isin("0", "1"), text == "1")
    if sql_type == "bigint":
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))
    if sql_type.startswith("decimal"):
        return F.when(is_decimal(text), text.try_cast(sql_type))
    return text.try_cast(sql_type)
