"""Scopes: each shop on its own, and ``all`` shops together.

Two ways to build the ``all`` scope are used:

* additive measures (counts, sums, max, min) use grouping sets, so one scan
  feeds both the per-shop and the cross-shop groups and partial aggregation
  happens before the shuffle;
* non-additive measures (distinct customers, cohorts, itemsets) first reduce
  the rows to their distinct keys per shop and then duplicate those keys into
  the ``all`` scope, which keeps the duplicated data small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_SCOPE = "all"


def scoped_agg(df: DataFrame, keys: Sequence[str], *aggs: Column, scope_col: str = "shop") -> DataFrame:
    """Aggregate per (shop, keys) and per (keys) in one pass.

    The second grouping set is labelled ``all`` in ``scope_col``.
    """
    keys = list(keys)
    grouped = df.groupingSets([[scope_col, *keys], keys], scope_col, *keys)
    out = grouped.agg(*aggs, F.grouping(scope_col).alias("_all_scope"))
    return out.withColumn(
        scope_col,
        F.when(F.col("_all_scope") == 1, F.lit(ALL_SCOPE)).otherwise(F.col(scope_col)),
    ).drop("_all_scope")


def with_all_scope(df: DataFrame, scope_col: str = "shop") -> DataFrame:
    """Repeat every row once under its own shop and once under ``all``."""
    return df.withColumn(scope_col, F.explode(F.array(F.col(scope_col), F.lit(ALL_SCOPE))))


def union_shops(frames: Mapping[str, DataFrame], scope_col: str = "shop") -> DataFrame:
    """Concatenate per-shop order frames, tagging each row with its shop; duplicates stay.

    Columns are matched by name and a column missing from one frame is null there.
    """
    tagged = [df.withColumn(scope_col, F.lit(shop)) for shop, df in frames.items()]
    if not tagged:
        raise ValueError("no shop frames given")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
