"""How likely every customer is to order again soon.

What a customer did before a date is summed up in a few figures: how often, how
recently and since when they ordered. A logistic regression learns from windows
that have already ended what such figures meant for the days that followed, and is
then applied to the figures at the date of the forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.prepare import customer_orders
from orderlens.sources.tables import stored

RECENT_DAYS = (60, 180)
LEAST_CHANCE = 1e-4


def order_habits(orders: DataFrame, as_of: str, horizon: int, windows: int) -> DataFrame:
    """Each customer's history before ``as_of`` and before the starts of the ``windows`` - 1 windows before it.

    ``window`` 0 starts at ``as_of``, window 1 ``horizon`` days earlier and so on.
    ``reordered`` says whether the customer ordered within the window. All figures
    are counts and extremes, so a customer with very many orders is summed up
    before the shuffle.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    day = F.datediff(F.to_date("created_at"), F.to_date(start))
    # An order counts in the window that it falls in and as history of all later windows.
    own = F.greatest(F.lit(0), -F.floor(day / horizon)).cast("int")
    rows = customer_orders(orders).where(F.col("created_at") < start + F.make_dt_interval(F.lit(horizon))).select(
        "customer_id", day.alias("day"), F.explode(F.sequence(F.lit(0), F.least(own, F.lit(windows - 1)))).alias("window"))
    ago = -F.col("window") * horizon - F.col("day")  # days from the order to the start of the window
    before = ago > 0
    habits = rows.groupBy("window", "customer_id").agg(
        F.count_if(before).alias("orders"), F.min(F.when(before, ago)).alias("last_ago"), F.max(F.when(before, ago)).alias("first_ago"),
        *[F.count_if(before & (ago <= days)).alias(f"orders_{days}") for days in RECENT_DAYS],
        F.coalesce(F.bool_or(~before), F.lit(False)).alias("reordered"))
    return habits.where(F.col("orders") > 0)


def _features() -> dict[str, Column]:
    often = F.ln("orders")
    return {
        "often": often,
        "often_squared": often * often,
        "last": F.ln(F.col("last_ago") + 7),
        "pace": F.col("orders") / (F.col("first_ago") + 180) * 100,
        **{f"recent_{days}": F.ln(F.col(f"orders_{days}") + 1) for days in RECENT_DAYS},
    }


def predict_reorders(orders: DataFrame, as_of: str, horizon: int = 90, windows: int = 5) -> DataFrame:
    """``customer_id``, whether they ``reordered`` within ``horizon`` days from ``as_of``, and the ``probability`` of it.

    ``as_of`` is a date; a customer's orders count across shops. The probability rests
    on orders before ``as_of`` alone. The model learns from ``windows`` - 1 ended windows:
    about a year, so that all seasons count and old habits don't. Without both outcomes in the past windows, it is
    the same for everybody.
    """
    habits = stored(order_habits(orders, as_of, horizon, windows), "order-habits")
    past, now = habits.where(F.col("window") > 0), habits.where(F.col("window") == 0)
    seen = past.agg(F.count("*").alias("rows"), F.count_if("reordered").alias("reordered")).first()
    if 0 < seen["reordered"] < seen["rows"]:
        vectors = VectorAssembler(inputCols=list(_features()), outputCol="features")
        columns = ["customer_id", "reordered", F.col("reordered").cast("double").alias("label"),
                   *[value.cast("double").alias(name) for name, value in _features().items()]]
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.transform(past.select(*columns)))
        scored = model.transform(vectors.transform(now.select(*columns)))
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = now, F.lit((seen["reordered"] + 0.5) / (seen["rows"] + 1))
    # Rounded, since sums of the model's fit depend on how rows are dealt to tasks.
    bounded = F.greatest(F.lit(LEAST_CHANCE), F.least(F.lit(1 - LEAST_CHANCE), F.round(chance, 6)))
    return scored.select("customer_id", "reordered", bounded.alias("probability"))
