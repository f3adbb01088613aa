"""String formatting and extraction helpers for prompts and report pages."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    instr,
    lit,
    lower,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, TimestampNTZType

from sprintgauge.functions.cleaning import WHITE_SPACE

# Replace the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def coalesce_string(text: Column) -> Column:
    """Replace null with an empty string so that it does not propagate through a concatenation."""
    return coalesce(text, lit(""))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number with exactly `decimals` decimal places, rounding half up and preserving nulls."""
    return when(
        number.isNotNull(), format_string(f"%.{decimals}f", F.round(number, decimals))
    )


def format_prompt_value(value: Column, data_type: DataType) -> Column:
    """Format a value for a prompt: doubles with two decimals, timestamps to the second, null as an empty string."""
    if isinstance(data_type, DoubleType):
        return coalesce_string(format_fixed_point(value, 2))
    if isinstance(data_type, TimestampNTZType):
        return coalesce_string(substring_index(value.cast("string"), ".", 1))
    return coalesce_string(value.cast("string"))


def escape_html(text: Column) -> Column:
    """Escape text for use in HTML content and quoted attributes."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def display_name(assignee: Column) -> Column:
    """Return an assignee's display name, dropping the domain if the value is an email address."""
    return substring_index(assignee, "@", 1)


def first_name(name: Column) -> Column:
    """Return the first word of a name, or an empty string if the name is blank."""
    return regexp_extract(name, f"[^{WHITE_SPACE}]+", 0)


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder with the matching string column, treating null as an empty string.

    The result is a single concatenation, so substituted values are never scanned for placeholders. Braces
    that do not match a key in `values` are left unchanged.
    """
    placeholders = {f"{{{name}}}": value for name, value in values.items()}
    parts = re.split(r"(\{\w+\})", template)
    return concat_ws(
        "",
        *(placeholders[part] if part in placeholders else lit(part) for part in parts),
    )


def extract_tag_content(text: Column, tag: str) -> Column:
    """Extract the text between the first `<tag>` and the next `</tag>`; null if there is no such pair."""
    open_tag, close_tag = f"<{tag}>", f"</{tag}>"
    start = instr(text, open_tag) + len(open_tag)
    end = position(lit(close_tag), text, start)
    return when(text.contains(open_tag) & (end > 0), text.substr(start, end - start))


def extract_words(text: Column, min_length: int) -> Column:
    """Extract lowercased words, defined as runs of at least `min_length` Unicode letters."""
    return regexp_extract_all(
        lower(coalesce_string(text)), lit(rf"\p{{L}}{{{min_length},}}"), 0
    )
