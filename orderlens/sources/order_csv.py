"""Reading headed CSV exports, one folder per shop, without losing a character.

Cells in quotes may hold line breaks, so a line is not always a record. Files are
still read in splits: a line starts a record if the number of quotes before it in its
file is even, and that number is summed over splits first and over the lines of a
split second. Records are then taken apart with Spark functions, and each file's
first record names its columns.

The format is that of RFC 4180: cells with quotes, commas or line breaks stand in
quotes, and quotes in them are doubled. An empty cell is null, ``""`` is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.exports import EXPORT_COLUMNS
from orderlens.sources.tables import stored

SPLIT = ["file", "block"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files in ``path`` with its place and the number of quotes before it in its file."""
    read = spark.read.schema("value string, shop string").option("lineSep", "\n").text(path)
    lines = stored(read.select(
        "shop", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).cast("long").alias("quotes")), "export-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*SPLIT).agg(F.sum("quotes").alias("quotes")).select(
        *SPLIT, F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("first_quotes"))
    above = Window.partitionBy(*SPLIT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("inner_quotes", F.coalesce(F.sum("quotes").over(above), F.lit(0))).join(splits, SPLIT).select(
        "shop", *SPLIT, "line", "text", "quotes", (F.col("first_quotes") + F.col("inner_quotes")).alias("quotes_before"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the files in ``path`` (``shop``, ``file``, ``first``, ``text``, ``closed``); blank lines are left out.

    ``first`` marks a file's first record. Where a quote is never closed, nothing after it can be told
    apart: those lines are returned one by one, not ``closed``, so that no row grows with the file.
    """
    lines = _lines(spark, path).withColumn("starts", F.col("quotes_before") % 2 == 0)
    # The record that a line belongs to is the last start up to it: in its own split or an earlier one.
    start = F.when(F.col("starts"), F.struct("block", "line"))
    up_to = Window.partitionBy(*SPLIT).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*SPLIT).agg(F.max(start).alias("last_start"), F.sum("quotes").alias("quotes")).select(
        *SPLIT, F.max("last_start").over(earlier).alias("carried"), F.min(F.struct("block")).over(Window.partitionBy("file"))["block"].alias("top"),
        F.max("last_start").over(Window.partitionBy("file")).alias("tail"),
        (F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1).alias("open_end"))
    placed = lines.withColumn("own", F.max(start).over(up_to)).join(splits, SPLIT).withColumn("record", F.coalesce("own", "carried"))
    broken = F.col("open_end") & (F.col("record") == F.col("tail"))
    part = F.when(broken, F.struct("block", "line"))
    records = placed.groupBy("shop", "file", "record", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
    texts = records.select("shop", "file", "record", F.array_join(F.col("lines.text"), "\n").alias("text"), F.col("part").isNull().alias("closed"))
    firsts = placed.groupBy("file").agg(F.min("record").alias("first_record"))
    return texts.join(firsts, "file").select("shop", "file", (F.col("record") == F.col("first_record")).alias("first"), "text", "closed").where(
        ~F.rlike("text", F.lit(r"^\r?$")) | ~F.col("closed"))


def split_cells(text: Column) -> Column:
    """The cells of a record as they are written, quotes included."""
    # Commas between cells become a mark that no text can hold, since marks in texts are changed first.
    parts = F.split(F.replace(text, F.lit("\x01"), F.lit("\x01-")), '"', -1)
    marked = F.transform(parts, lambda part, n: F.when(n % 2 == 0, F.replace(part, F.lit(","), F.lit("\x01,"))).otherwise(part))
    return F.transform(F.split(F.array_join(marked, '"'), "\x01,", -1), lambda cell: F.replace(cell, F.lit("\x01-"), F.lit("\x01")))


def cell_value(cell: Column) -> Column:
    """The text in a cell; null for an empty one."""
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(F.startswith(cell, F.lit('"')), inner).when(cell != "", cell)


def _stray_quote(cell: Column) -> Column:
    """Whether quotes stand where the format has none."""
    quoted = F.startswith(cell, F.lit('"')) & F.endswith(cell, F.lit('"')) & (F.length(cell) > 1)
    inner = F.when(quoted, F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'))).otherwise(cell)
    return F.contains(inner, F.lit('"'))


def read_order_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All shops' exports below ``path`` in folders ``shop=<code>``: raw order rows, and the records that can't be read.

    Every column is text, exactly as written. Columns go by their names in each file's header (the row
    index has none): their order is free, unknown ones are ignored and missing ones null. The second
    table has ``shop``, ``text`` and a ``reason``: ``cells`` (more or fewer than the header has),
    ``open_quote`` or ``stray_quote``.
    """
    found = csv_records(spark, path)
    headers = found.where("first").select("file", F.endswith("text", F.lit("\r")).alias("crlf"), F.transform(
        split_cells(F.regexp_replace("text", "^﻿|\r$", "")), lambda c: F.coalesce(cell_value(c), F.lit(""))).alias("names"))
    rows = found.where(~F.col("first")).join(headers, "file").withColumn(
        "text", F.when(F.col("crlf") & F.col("closed"), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text"))).withColumn(
        "cells", F.when(F.col("closed"), split_cells(F.col("text"))))
    reason = (F.when(~F.col("closed"), F.lit("open_quote")).when(F.exists("cells", _stray_quote), F.lit("stray_quote"))
              .when(F.size("cells") != F.size("names"), F.lit("cells")))
    checked = stored(rows.select("shop", "text", "names", "cells", reason.alias("reason")), "export-records")

    def named(name: str) -> Column:
        return cell_value(F.get("cells", F.array_position("names", name).cast("int") - 1))

    good = checked.where(F.col("reason").isNull()).select(
        "shop", named("").alias("export_row"), *[named(c).alias(c) for c in EXPORT_COLUMNS])
    return good, checked.where(F.col("reason").isNotNull()).select("shop", "text", "reason")
