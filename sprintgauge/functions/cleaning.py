"""Cleaning and parsing of manually entered tracker and plan values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    concat,
    lit,
    lower,
    raise_error,
    upper,
    when,
)

# The characters with the Unicode White_Space property. Spark's trim() alone removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A cast alone would also accept "NaN", "Infinity", "3d" and hexadecimal.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_member_id(member_id: Column) -> Column:
    """Uppercase and trim a member id for comparison. The normalized id is called `person` throughout."""
    return strip(upper(member_id))


def normalize_address(email: Column) -> Column:
    """Lowercase and trim an email address for comparison."""
    return strip(lower(email))


def parse_points(text: Column, strict: bool = False) -> Column:
    """Parse story points as a finite double. Invalid text yields null, or raises an error if `strict`."""
    number = text.try_cast("double")
    points = when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)
    if strict:
        return points.when(
            text.isNotNull(),
            raise_error(concat(lit("Unreadable story_points: "), text)),
        )
    return points


def distinct_entries(values: Column) -> Column:
    """Deduplicate an array and drop nulls and empty strings."""
    return array_except(values, array(lit(""), lit(None)))
