"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a per-partition group
limit before the shuffle, so each map task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k per group; ties are broken by the full ``order_by`` list."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Parts that a range of values is cut into at each step of a selection.
PARTS = 1024


def values_at_ranks(counted: DataFrame, ranks: dict[str, Sequence[int]]) -> dict[tuple[str, int], int]:
    """Values at 0-based ranks of each key's sorted values, given as (key, value, weight) rows of whole numbers.

    Each step counts the values in ``PARTS`` equal parts of every range that holds a
    wanted rank and goes on with the part that has it, until the range is one value.
    Only one row per wanted rank reaches the driver.
    """
    ends = {r["key"]: (r["low"], r["high"]) for r in counted.groupBy("key").agg(
        F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    wanted = [(key, rank, *ends[key], rank) for key, own in ranks.items() for rank in own]
    found = {}
    while True:
        found |= {(key, rank): low for key, rank, low, high, _ in wanted if low == high}
        wanted = [row for row in wanted if row[2] < row[3]]
        if not wanted:
            return found
        ranges = counted.sparkSession.createDataFrame(sorted({(key, low, high) for key, _, low, high, _ in wanted}), "in string, low long, high long")
        inside = counted.join(F.broadcast(ranges), (F.col("key") == F.col("in")) & F.col("value").between(F.col("low"), F.col("high")))
        width = F.expr(f"(high - low) div {PARTS} + 1")
        parts = inside.groupBy("in", "low", "high", F.expr(f"(value - low) div ((high - low) div {PARTS} + 1)").alias("part")).agg(F.sum("weight").alias("held"))
        through = F.sum("held").over(Window.partitionBy("in", "low", "high").orderBy("part"))
        left = counted.sparkSession.createDataFrame(wanted, "in string, rank long, low long, high long, left long")
        picked = parts.withColumn("before", through - F.col("held")).join(F.broadcast(left), ["in", "low", "high"]).where(
            "before <= left AND left < before + held")
        start = F.col("low") + F.col("part") * width
        wanted = [tuple(r) for r in picked.select("in", "rank", start, F.least("high", start + width - 1), F.col("left") - F.col("before")).collect()]
