"""Data profile of the order table and cheap order-value quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import values_at_ranks
from orderlens.schema import MONEY_COLUMNS
from orderlens.scopes import scoped_agg
from orderlens.sources.tables import stored

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(orders: DataFrame, columns, quantiles=QUARTILES) -> dict[tuple[str, float], float]:
    """Exact quantiles with linear interpolation between the closest ranks.

    Amounts are counted per value, and the needed ranks are found by narrowing
    ranges of values. Returns {(column, q): value}; columns without values are absent.
    """
    stacked = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key"), (F.col(c) * 100).cast("long").alias("value")) for c in columns
    ])).alias("cv")).select("cv.key", "cv.value").where(F.col("value").isNotNull())
    counted = stored(stacked.groupBy("key", "value").agg(F.count(F.lit(1)).alias("weight")), "amount-counts")
    sizes = {r["key"]: r["n"] for r in counted.groupBy("key").agg(F.sum("weight").alias("n")).collect()}
    spots = {c: {q: (n - 1) * q for q in quantiles} for c, n in sizes.items()}
    picked = values_at_ranks(counted, {c: sorted({f(h) for h in hs.values() for f in (math.floor, math.ceil)}) for c, hs in spots.items()})
    out = {}
    for c, hs in spots.items():
        for q, h in hs.items():
            low, high = (picked[c, f(h)] / 100 for f in (math.floor, math.ceil))
            out[c, q] = low + (h - math.floor(h)) * (high - low)
    return out


def profile_orders(orders: DataFrame, numeric_columns=MONEY_COLUMNS) -> DataFrame:
    """Null counts for every column and summary statistics of the money columns.

    One aggregate computes the counts, means, deviations and extremes; the
    exact quartiles come from ``exact_quantiles`` and join the result as
    literals (nine numbers).
    """
    quart = exact_quantiles(orders, numeric_columns)
    stats = []
    for c in orders.columns:
        stats.append((c, "nulls", F.count_if(F.col(c).isNull()).cast("double")))
    for c in numeric_columns:
        x = F.col(c).cast("double")
        stats += [
            (c, "count", F.count(c).cast("double")),
            (c, "mean", F.avg(x)),
            (c, "std", F.stddev_samp(x)),
            (c, "min", F.min(c).cast("double")),
            *[(c, name, F.lit(quart.get((c, q))).cast("double")) for name, q in zip(("p25", "p50", "p75"), QUARTILES)],
            (c, "max", F.max(c).cast("double")),
        ]
    row = orders.agg(*[expr.alias(f"s{i}") for i, (_, _, expr) in enumerate(stats)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"), F.col(f"s{i}").cast("double").alias("value"))
        for i, (c, s, _) in enumerate(stats)
    ]))
    return row.select(cells.alias("cell")).select("cell.column", "cell.statistic", "cell.value")


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of order value per shop and across shops.

    Quantile sketches merge map-side, so the cost is one scan and a tiny
    shuffle; the rank error is at most 1/accuracy.
    """
    rows = orders.where(F.col("total_price").isNotNull()).select("shop", "total_price")
    q = F.percentile_approx("total_price", list(QUARTILES), accuracy)
    out = scoped_agg(rows, [], F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "shop", "orders",
        *[F.get(F.col("q"), i).cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


# Check statements for DuckDB: each restates one result over the stored tables.

_ORDER_TABLE_COLUMNS = ("shop", "id", "order_number", "created_at", "processed_at", "updated_at", "financial_status",
                        "total_price", "current_total_price", "current_total_discounts", "tags", "referring_site",
                        "customer", "shipping_address", "line_items", "discount_codes", "discount_applications")

ORDER_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", 'nulls' AS statistic, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) AS value "
     f"FROM shop_orders" for c in _ORDER_TABLE_COLUMNS]
    + [f"SELECT '{c}', '{name}', CAST({expr} AS DOUBLE) FROM shop_orders"
       for c in MONEY_COLUMNS
       for name, expr in (("count", f"COUNT({c})"), ("mean", f"AVG(CAST({c} AS DOUBLE))"),
                          ("std", f"STDDEV_SAMP(CAST({c} AS DOUBLE))"), ("min", f"MIN({c})"),
                          ("p25", f"quantile_cont(CAST({c} AS DOUBLE), 0.25)"),
                          ("p50", f"quantile_cont(CAST({c} AS DOUBLE), 0.5)"),
                          ("p75", f"quantile_cont(CAST({c} AS DOUBLE), 0.75)"), ("max", f"MAX({c})"))]
)
