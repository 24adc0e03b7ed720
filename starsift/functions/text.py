"""Expressions for splitting delimited text and strictly parsing its fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, replace, split, when

from starsift.functions.expressions import ColumnOrName, as_column

# Spark's casts also accept tabs, exponents, 'NaN', 'Inf' and suffixes such as '4d', all invalid in an input file.
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"


def split_fields(line: ColumnOrName, delimiter: str) -> Column:
    """Split a line on a literal delimiter. Quotes are treated as plain text, and empty fields are kept.

    The delimiter is first replaced with a newline, because a multi-character split compiles a regex for every row.
    """
    return split(replace(line, lit(delimiter), lit("\n")), "\n")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with optional sign and space padding as ``data_type``. Invalid text or overflow gives null."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double using the rules of ``parse_integer``, but allowing one decimal point."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))
