"""Typing of order records that arrive as text (API JSON or export literals).

Both raw forms are first read into a struct whose leaves are all strings;
these helpers turn such a struct into the canonical typed order fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.parsing import parse_integer, parse_integer_sql, parse_money, parse_money_sql
from orderlens.schema import NESTED_TYPES


def as_text_type(dtype: T.DataType) -> T.DataType:
    """The same nesting with every leaf as a string."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, as_text_type(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(as_text_type(dtype.elementType))
    return T.StringType()


TEXT_NESTED_TYPES = {name: as_text_type(dtype) for name, dtype in NESTED_TYPES.items()}


def _leaf(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_integer(text)
    if isinstance(dtype, T.IntegerType):
        return parse_integer(text).try_cast("int")
    if isinstance(dtype, T.DecimalType):
        return parse_money(text)
    return text


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Convert a text-leaved value to ``dtype``; nulls stay null at every level."""
    if isinstance(dtype, T.StructType):
        fields = [typed_value(text[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(text.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(text, lambda x: typed_value(x, dtype.elementType))
    return _leaf(text, dtype)



def typed_value_sql(text: str, dtype: T.DataType, depth: int = 0) -> str:
    """SQL text converting the text-leaved value ``text`` to ``dtype`` (nulls stay null)."""
    if isinstance(dtype, T.StructType):
        fields = ", ".join(f"'{f.name}', {typed_value_sql(f'{text}.{f.name}', f.dataType, depth)}"
                           for f in dtype.fields)
        return f"CASE WHEN {text} IS NULL THEN NULL ELSE named_struct({fields}) END"
    if isinstance(dtype, T.ArrayType):
        var = f"e{depth}"
        return f"transform({text}, {var} -> {typed_value_sql(var, dtype.elementType, depth + 1)})"
    if isinstance(dtype, T.LongType):
        return parse_integer_sql(text)
    if isinstance(dtype, T.IntegerType):
        return f"try_cast({parse_integer_sql(text)} AS INT)"
    if isinstance(dtype, T.DecimalType):
        return parse_money_sql(text)
    return text


def typed_column(column: str, dtype: T.DataType) -> Column:
    """``typed_value`` of a named column, built as one SQL expression."""
    return F.expr(typed_value_sql(f"`{column}`", dtype))
