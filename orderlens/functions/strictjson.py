"""Strict checks of JSON text.

Spark's ``from_json`` ignores whatever follows the first complete value. To see
the rest of a text, it is placed in an array before an end mark: only if both come
out as the array's two elements is the text one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of text"


def one_json_value(text: Column) -> Column:
    """True if ``text`` is one complete JSON value; repeated member names are allowed."""
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _END), F.lit(False))
