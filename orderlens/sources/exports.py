"""The per-shop text export: every column is text, nested cells are Python literals.

Decoding types every field with JVM expressions: integers may be written as
floats (``123.0``), money has stray white space, timestamps carry offsets
that are shifted to the shop's own UTC offset, and nested cells are rewritten
as JSON (see ``orderlens.functions.pyliteral``) and parsed with a schema of
string leaves. Cells that cannot be decoded give null and are listed in a
quarantine table with their shop, export row and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import (
    is_decimal_text,
    is_integer_text,
    is_timestamp_text,
    local_timestamp,
    local_timestamp_sql,
    parse_money_sql,
    parse_integer_sql,
    trim_whitespace_sql,
)
from orderlens.functions.pyliteral import (
    expand_code_points,
    finish_json,
    json_is_kind,
    literal_tokens,
    tokens_to_json,
)
from orderlens.functions.text import trim_whitespace
from orderlens.schema import MONEY_COLUMNS, NESTED_TYPES, ORDER_COLUMNS
from orderlens.sources.typed import TEXT_NESTED_TYPES, typed_column

EXPORT_COLUMNS = ("id", "order_number", "created_at", "processed_at", "financial_status", "total_price",
                  "current_total_price", "current_total_discounts", "tags", "referring_site", "customer",
                  "shipping_address", "line_items", "discount_codes", "discount_applications")
DICT_CELLS = ("customer", "shipping_address")
LIST_CELLS = ("line_items", "discount_codes", "discount_applications")


def _kind(column: str) -> str:
    return "dict" if column in DICT_CELLS else "list"


def with_decoded_cells(exports: DataFrame) -> DataFrame:
    """Add ``_json_<cell>`` (JSON text or null) and ``_bad_<cell>`` for every nested cell.

    Each step is its own projection, so every heavy expression is planned
    once per cell and later steps refer to it by column.
    """
    names = list(NESTED_TYPES)
    # A trimmed cell; 'nan' is how the export writes an empty one.
    df = exports.select("*", *[
        F.when(trim_whitespace(F.col(n)) != "nan", trim_whitespace(F.col(n))).alias(f"_cell_{n}") for n in names
    ])
    df = df.select("*", *[literal_tokens(F.col(f"_cell_{n}")).alias(f"_tok_{n}") for n in names])
    df = df.select("*", *[tokens_to_json(F.col(f"_tok_{n}"), F.col(f"_cell_{n}")).alias(f"_raw_{n}") for n in names])
    df = df.select("*", *[finish_json(F.col(f"_raw_{n}")).alias(f"_fin_{n}") for n in names])
    df = df.select("*", *[expand_code_points(F.col(f"_fin_{n}")).alias(f"_json_{n}") for n in names])
    df = df.select("*", *[
        (F.col(f"_cell_{n}").isNotNull() & ~json_is_kind(F.col(f"_json_{n}"), _kind(n))).alias(f"_bad_{n}")
        for n in names
    ])
    helpers = [f"_{step}_{n}" for step in ("tok", "raw", "fin") for n in names]
    return df.drop(*helpers)


def _with_offsets(exports: DataFrame, shops: DataFrame) -> DataFrame:
    # The shops table has one row per shop; it is broadcast to every task.
    return exports.join(F.broadcast(shops.select("shop", "utc_offset_minutes")), "shop", "left")


def decoded_export_rows(exports: DataFrame, shops: DataFrame) -> DataFrame:
    """Export rows with their shop's UTC offset and every nested cell decoded once."""
    return with_decoded_cells(_with_offsets(exports, shops))


def decode_order_exports(exports: DataFrame, shops: DataFrame) -> DataFrame:
    """Typed orders, one per export row, plus ``export_row``."""
    return typed_exports(decoded_export_rows(exports, shops))


def typed_exports(rows: DataFrame) -> DataFrame:
    """Typed orders from rows of ``decoded_export_rows``."""
    parsed = rows.select("*", *[
        F.when(~F.col(f"_bad_{n}"), F.from_json(F.col(f"_json_{n}"), TEXT_NESTED_TYPES[n])).alias(f"_parsed_{n}")
        for n in NESTED_TYPES
    ])
    off = "utc_offset_minutes"
    out = parsed.select(
        "shop",
        F.expr(parse_integer_sql("id")).alias("id"),
        F.expr(parse_integer_sql("order_number")).alias("order_number"),
        F.expr(local_timestamp_sql("created_at", off)).alias("created_at"),
        F.expr(local_timestamp_sql("processed_at", off)).alias("processed_at"),
        F.expr(trim_whitespace_sql("financial_status")).alias("financial_status"),
        *[F.expr(parse_money_sql(c)).alias(c) for c in MONEY_COLUMNS],
        "tags", "referring_site",
        *[typed_column(f"_parsed_{n}", t).alias(n) for n, t in NESTED_TYPES.items()],
        "export_row",
    )
    return out.select(*ORDER_COLUMNS, "export_row")


def export_quarantine(exports: DataFrame) -> DataFrame:
    """(shop, export_row, column) for every non-null nested cell that cannot be decoded."""
    return quarantined_cells(with_decoded_cells(exports))


def quarantined_cells(rows: DataFrame) -> DataFrame:
    """(shop, export_row, column) of the undecodable cells of already decoded rows."""
    flags = F.array(*[F.when(F.col(f"_bad_{n}"), F.lit(n)) for n in NESTED_TYPES])
    return rows.select("shop", "export_row", F.explode(F.filter(flags, lambda c: c.isNotNull())).alias("column"))


def validate_order_exports(exports: DataFrame) -> DataFrame:
    """One row per export row and failed check on its key fields and nested cells."""
    rows = with_decoded_cells(exports)
    checks = [
        ("id", ~is_integer_text(F.col("id"))),
        ("created_at", ~is_timestamp_text(F.col("created_at"))),
        ("total_price", ~is_decimal_text(F.col("total_price"))),
        *[(n, F.col(f"_bad_{n}")) for n in NESTED_TYPES],
    ]
    flags = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return rows.select("shop", "export_row", F.explode(F.filter(flags, lambda c: c.isNotNull())).alias("check"))


def parse_order_calendar(exports: DataFrame, shops: DataFrame) -> DataFrame:
    """Shop-local created and processed times, their dates and the order month."""
    rows = _with_offsets(exports, shops)
    off = F.col("utc_offset_minutes")
    out = rows.select(
        "shop", "export_row",
        local_timestamp(F.col("created_at"), off).alias("created_local"),
        local_timestamp(F.col("processed_at"), off).alias("processed_local"),
    )
    return out.select(
        "*", F.to_date("created_local").alias("order_date"), F.to_date("processed_local").alias("processed_date"),
        F.trunc(F.to_date("created_local"), "month").alias("order_month"),
    )
