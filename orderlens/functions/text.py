"""Text clean-up expressions for titles, names and raw export cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decoration span starts at [ ( or * and runs through the next ] ) or *,
# or to the end of the text when none follows; stray ] and ) go as well.
DECORATION_PATTERN = r"[\[(*][^\])*]*[\])*]?|[\])]"

# Leading or trailing run of any Unicode white space.
EDGE_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"

NOT_FOUND_SUFFIX = "(Not found on Shopify)"


def normalize_title(title: Column) -> Column:
    """Clean a product title into a product name.

    Removes decoration spans, collapses runs of spaces, trims spaces and
    writes every space-separated word with an upper-case first letter and
    lower-case rest. A title that is all decoration becomes ''.
    """
    stripped = F.regexp_replace(title, DECORATION_PATTERN, "")
    collapsed = F.trim(F.regexp_replace(stripped, " {2,}", " "))
    return F.initcap(collapsed)


def strip_suffix(text: Column, suffix: str = NOT_FOUND_SUFFIX) -> Column:
    """Drop an exact trailing ``suffix``; nothing else is trimmed."""
    return F.when(text.endswith(suffix), F.left(text, F.length(text) - F.lit(len(suffix)))).otherwise(text)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too)."""
    return F.regexp_replace(text, EDGE_WHITESPACE_PATTERN, "")


def contains_any(text: Column, phrases: Sequence[str], ignore_case: bool = True) -> Column:
    """True when ``text`` contains any of ``phrases``; null text gives null."""
    subject = F.lower(text) if ignore_case else text
    out = F.lit(False)
    for phrase in phrases:
        out = out | subject.contains(phrase.lower() if ignore_case else phrase)
    return out


def capitalize_first(text: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))
