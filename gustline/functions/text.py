"""Column expressions for splitting text into lines and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split, substr, when

from gustline.functions.numeric import finite_or_null

# The sign, decimal point and exponent are optional. Possessive quantifiers prevent backtracking on long invalid input.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines. Null input yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), "\r?\n"), "")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse the entire string as an optionally signed integer; null if it is malformed or overflows `data_type`."""
    return when(text.rlike(r"\A[+-]?+[0-9]++\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse the entire string as a decimal number; null if it is malformed or not finite.

    A plain cast would also accept surrounding whitespace, "NaN", "inf", "1d" and hexadecimal forms.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def farm_number(name: Column) -> Column:
    """Parse the one to nine digits after a farm name's two-character prefix ("wp3" gives 3); null if malformed."""
    digits = substr(name, lit(3))
    return when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))
