"""Parsing of text fields: integers, money and offset timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import trim_whitespace
from orderlens.schema import MONEY

INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# ISO date-time, optional fraction, then an optional offset or Z.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def parse_integer(text: Column) -> Column:
    """Whole number from trimmed text; ``123.0`` is accepted, anything else is null."""
    t = trim_whitespace(text)
    digits = F.regexp_extract(t, INTEGER_PATTERN, 1)
    return F.when(t.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(trim_whitespace(text).rlike(INTEGER_PATTERN), F.lit(False))


def parse_money(text: Column) -> Column:
    """Decimal(18,2) from trimmed text, rounded half-up to cents; invalid text is null."""
    t = trim_whitespace(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(MONEY))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(trim_whitespace(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_timestamp_text(text: Column) -> Column:
    t = trim_whitespace(text)
    local = F.regexp_extract(t, TIMESTAMP_PATTERN, 1)
    return F.coalesce(t.rlike(TIMESTAMP_PATTERN) & local.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def offset_minutes(offset: Column) -> Column:
    """Minutes east of UTC for ``Z``, ``+08:00`` or ``-0530``."""
    digits = F.regexp_replace(offset, ":", "")
    sign = F.when(F.left(digits, F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substr(digits, F.lit(2), F.lit(2)).cast("int")
    minutes = F.substr(digits, F.lit(4), F.lit(2)).cast("int")
    return F.when(offset == "Z", F.lit(0)).otherwise(sign * (hours * 60 + minutes))


def local_timestamp(text: Column, shop_offset_minutes: Column) -> Column:
    """Shop-local wall-clock time from ISO text.

    Text with an offset (or ``Z``) is an instant and is shifted to the shop's
    UTC offset; text without one is already local. Unparseable text is null.
    """
    t = trim_whitespace(text)
    matched = t.rlike(TIMESTAMP_PATTERN)
    local = F.regexp_extract(t, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(t, TIMESTAMP_PATTERN, 2)
    shift = shop_offset_minutes - offset_minutes(offset)
    shifted = F.timestamp_add("MINUTE", shift, local)
    return F.when(matched & (offset == ""), local).when(matched, shifted)


# The same parsers as SQL text, for building large nested conversions with one
# JVM-side parse instead of many small expression objects.

def _raw(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\'") + "'"


def trim_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_raw(r'(?U)\A\s+|\s+\z')}, '')"


def parse_integer_sql(expr: str) -> str:
    t = trim_whitespace_sql(expr)
    return (f"CASE WHEN {t} RLIKE {_raw(INTEGER_PATTERN)} "
            f"THEN try_cast(regexp_extract({t}, {_raw(INTEGER_PATTERN)}, 1) AS BIGINT) END")


def parse_money_sql(expr: str) -> str:
    t = trim_whitespace_sql(expr)
    return f"CASE WHEN {t} RLIKE {_raw(DECIMAL_PATTERN)} THEN try_cast({t} AS DECIMAL(18,2)) END"


def local_timestamp_sql(expr: str, shop_offset: str) -> str:
    """SQL text of ``local_timestamp``."""
    t = trim_whitespace_sql(expr)
    pat = _raw(TIMESTAMP_PATTERN)
    local = f"try_cast(regexp_extract({t}, {pat}, 1) AS TIMESTAMP_NTZ)"
    offset = f"regexp_extract({t}, {pat}, 2)"
    digits = f"replace({offset}, ':', '')"
    minutes = (f"CASE WHEN {offset} = 'Z' THEN 0 ELSE (CASE WHEN left({digits}, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({digits}, 2, 2) AS INT) * 60 + CAST(substr({digits}, 4, 2) AS INT)) END")
    return (f"CASE WHEN {t} RLIKE {pat} AND {offset} = '' THEN {local} "
            f"WHEN {t} RLIKE {pat} THEN timestampadd(MINUTE, {shop_offset} - ({minutes}), {local}) END")
