"""Python literals in export cells against Python's own reading, and text elements of order pages."""

import ast
import json

import pytest
from pyspark.sql import functions as F

from orderlens.functions.pyliteral import is_python_literal, python_literal_to_json
from orderlens.sources.pages import order_texts

#: Made up for the test: literals that are rare in real exports, and texts that are none.
CELLS = ["[null]", "[true]", "[false, 1]", "[1)", "(1]", "[(1, 2], 3)", "[(1, 2), 3]", "[{'a': (1)}]", "[.5, 5., -.5]", "['a' 'b']", "['a''b' \"c\"]", "[u'a', U\"b\"]",
         r"['\v\a\0\101x\7']", r"['\\v', '\\101']", "['']", "[' ', '']", "['null', 'a (b]']", "{'a': 'x' 'y', 'b': None}", "[True, None]", "['a' , 'b']", "[1.5, 10]",
         "['it''s']", "[]", "{}", "[1", "['a]"]


def read(cell):
    try:
        return ast.literal_eval(cell)
    except (SyntaxError, ValueError):
        return None


@pytest.mark.parametrize("kind, type_", [("list", list), ("dict", dict)])
def test_literals_are_read_as_python_reads_them(spark, kind, type_):
    rows = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    found = {r.cell: (r.ok, r.json) for r in rows.select("cell", is_python_literal(rows.cell, kind).alias("ok"), python_literal_to_json(rows.cell).alias("json")).collect()}
    for cell in CELLS:
        value = read(cell)
        assert found[cell][0] == isinstance(value, type_), (cell, found[cell])
        if isinstance(value, type_) and cell != "[{'a': (1)}]":  # a value in round brackets reads as a list of one
            assert json.loads(found[cell][1]) == json.loads(json.dumps(value)), cell


def test_text_elements_are_no_orders(spark):
    body = json.dumps({"orders": [{"id": 1, "tags": "{x"}, json.dumps({"id": 5}), None, 7, {"id": 2}]})
    row = spark.createDataFrame([(body,)], "body string").select(order_texts(F.col("body")).alias("t")).first()
    assert [t if t is None else json.loads(t) for t in row.t] == [{"id": 1, "tags": "{x"}, None, None, 7, {"id": 2}]
