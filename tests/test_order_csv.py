"""CSV exports come back as written, whatever their cells hold and wherever files are split."""

import csv
import random

import pandas as pd
import pytest

from orderlens.sources.exports import decode_order_exports
from orderlens.sources.order_csv import read_order_csv

HEADER = ["", "id", "tags", "customer"]


def write(folder, shop, text):
    (folder / f"shop={shop}").mkdir(parents=True)
    (folder / f"shop={shop}" / "export.csv").write_bytes(text.encode())


def rows_of(df):
    return sorted(((r["shop"], r["export_row"], r["id"], r["tags"], r["customer"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_round_trip_of_odd_cells(spark, tmp_path, split_bytes):
    # Made-up cells with everything that the format has to protect.
    pieces = ['"', '""', ",", "\n", "\r\n", "\\", "\t", " ", "nan", "é😀", "\x01", "\x01,", "-", "a", "{'id': 5}"]
    rng = random.Random(3)
    rows = [[str(n), *("".join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(3))] for n in range(200)]
    lines = [HEADER, *rows]
    text = "\r\n".join(",".join('"' + cell.replace('"', '""') + '"' for cell in line) for line in lines) + "\r\n"
    assert list(csv.reader(text.splitlines(keepends=True)))[1:] == rows
    write(tmp_path, "01", text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        good, bad = read_order_csv(spark, str(tmp_path))
        assert rows_of(good) == sorted((("01", *row) for row in rows), key=str)
        assert bad.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_columns_go_by_name_and_broken_records_are_listed(spark, tmp_path):
    write(tmp_path, "A", ',id,tags\n0,,""\n\n1,7, x \n2,8\n3,9,a,b\n4,1,a"b"\n')
    write(tmp_path, "B", 'tags,extra,,id\n"a,b",?,0,5\nc,?,1,"6\nd,?,2,7\ne,?,3,8\n')
    write(tmp_path, "C", ",id,tags\n")
    good, bad = read_order_csv(spark, str(tmp_path))
    assert rows_of(good) == [("A", "0", None, "", None), ("A", "1", "7", " x ", None), ("B", "0", "5", "a,b", None)]
    assert {tuple(r) for r in bad.collect()} == {
        ("A", "2,8", "cells"), ("A", "3,9,a,b", "cells"), ("A", '4,1,a"b"', "stray_quote"),
        ("B", 'c,?,1,"6', "open_quote"), ("B", "d,?,2,7", "open_quote"), ("B", "e,?,3,8", "open_quote")}


def test_a_data_frame_export_is_read_and_decoded(spark, tmp_path):
    # Made-up export rows: an unnamed index column, nested cells as Python literals, a quoted newline.
    frame = pd.DataFrame({
        "id": ["4500000139895.0", "12"], "created_at": ["2022-02-28T16:30:00Z", "2022-03-01T00:30:00+08:00"],
        "tags": ['say "hi"', "a,\nb"], "customer": ["{'id': 5, 'first_name': \"O'Neil\"}", None],
        "line_items": ["[]", "[{'title': 'x, y'}]"]})
    write(tmp_path, "KT", frame.to_csv())
    rows, _ = read_order_csv(spark, str(tmp_path))
    got = rows.orderBy("export_row").collect()
    assert [r["export_row"] for r in got] == ["0", "1"]
    assert [r["tags"] for r in got] == ['say "hi"', "a,\nb"]
    assert [r["customer"] for r in got] == ["{'id': 5, 'first_name': \"O'Neil\"}", None]
    shops = spark.createDataFrame([("KT", 480)], "shop string, utc_offset_minutes int")
    assert sorted(r["id"] for r in decode_order_exports(rows, shops).collect()) == [12, 4500000139895]
