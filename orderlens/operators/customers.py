"""Customer rankings, recency, lifecycle, cohorts and retention.

The marketplace buyer account can hold a large share of all rows, so nothing
here uses a window partitioned by customer: per-customer figures are
aggregates (combined map-side before the shuffle), and the latest order is
the maximum of a ``(created_at, id, ...)`` struct rather than a row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.prepare import customer_orders
from orderlens.schema import MONEY
from orderlens.operators.sqltext import CUSTOMER_ELIGIBLE_CTE, elapsed_days
from orderlens.scopes import scoped_agg, with_all_scope
from orderlens.session import ensure_checkpoint_dir

LIFECYCLE_BOUNDS = (180, 365)
ACTIVE, DORMANT, EXTINCT = "Active", "Dormant", "Extinct"


def customer_ranking(orders: DataFrame) -> DataFrame:
    """Each shop's customers by the shop's own lifetime spend figure, highest first."""
    rows = orders.where(F.col("customer.id").isNotNull())
    ranked = rows.groupBy("shop", F.col("customer.id").alias("customer_id")).agg(
        F.max("customer.first_name").alias("name"),
        F.when(F.bool_or(F.coalesce(F.col("tags").contains("shopee"), F.lit(False))), F.lit("shopee"))
        .otherwise(F.lit("shopify")).alias("channel"),
        F.max("customer.total_spent").alias("total_spent"),
        F.count(F.lit(1)).alias("orders"),
    )
    return ranked.orderBy(F.desc_nulls_last("total_spent"), "customer_id")


def customer_ranking_by_name(orders: DataFrame) -> DataFrame:
    """The legacy ranking: customers grouped by first name, orders counted by phone.

    A row without a customer falls under the name '' with id and spend 0; a
    customer without a first name is dropped. Rows without an address count,
    rows whose address has no phone do not.
    """
    no_customer = F.col("customer").isNull()
    rows = orders.select(
        "shop", "tags", "shipping_address",
        F.when(no_customer, F.lit("")).otherwise(F.col("customer.first_name")).alias("name"),
        F.when(no_customer, F.lit(0).cast("long")).otherwise(F.col("customer.id")).alias("cid"),
        F.when(no_customer, F.lit(0).cast(MONEY)).otherwise(F.col("customer.total_spent")).alias("spent"),
    ).where(F.col("name").isNotNull())
    counted = F.col("shipping_address").isNull() | F.col("shipping_address.phone").isNotNull()
    return rows.groupBy("shop", "name").agg(
        F.max("cid").alias("customer_id"),
        F.when(F.bool_or(F.coalesce(F.col("tags").contains("shopee"), F.lit(False))), F.lit("shopee"))
        .otherwise(F.lit("shopify")).alias("channel"),
        F.max("spent").alias("total_spent"),
        F.count_if(counted).alias("orders"),
    ).select("shop", "name", "customer_id", "channel", "total_spent", "orders")


def order_frequency(orders: DataFrame) -> DataFrame:
    """Every eligible order with its customer's order count in the shop.

    The counts are written before they are joined back: adaptive execution can
    split the hot customer's partition only if both sides of the join are
    shuffled for the join alone.
    """
    rows = customer_orders(orders).select("shop", "id", "customer_id")
    ensure_checkpoint_dir(orders.sparkSession)
    counts = rows.groupBy("shop", "customer_id").agg(F.count(F.lit(1)).alias("frequency")).checkpoint()
    return rows.join(counts, ["shop", "customer_id"]).select("shop", "id", "customer_id", "frequency")


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """How many intervals between a customer's consecutive orders last how many whole days.

    Orders are compared within each month first, and the months of a customer
    by their first and last order, so no task holds all orders of one customer.
    """
    placed = customer_orders(orders).groupBy("shop", "customer_id", "id").agg(F.min("created_at").alias("at"))
    month = ["shop", "customer_id", "month"]
    rows = with_all_scope(placed).withColumn("month", F.trunc(F.to_date("at"), "month"))
    within = rows.select("shop", F.lag("at").over(Window.partitionBy(*month).orderBy("at")).alias("before"), "at")
    months = rows.groupBy(*month).agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = months.select("shop", F.lag("last").over(Window.partitionBy("shop", "customer_id").orderBy("month")).alias("before"), "at")
    return (within.union(between).where(F.col("before").isNotNull())
            .groupBy("shop", F.timestamp_diff("DAY", F.col("before"), F.col("at")).alias("days"))
            .agg(F.count(F.lit(1)).alias("intervals")))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Each customer's first order time and cohort month, per shop and across shops."""
    rows = customer_orders(orders).select("shop", "customer_id", "created_at")
    firsts = scoped_agg(rows, ["customer_id"], F.min("created_at").alias("first_order_at"))
    return firsts.select("shop", "customer_id", "first_order_at",
                         F.trunc(F.to_date("first_order_at"), "month").alias("cohort"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each customer's most recent eligible order in each shop (ties to the higher id)."""
    rows = customer_orders(orders)
    last = rows.groupBy("shop", "customer_id").agg(F.max(F.struct(
        "created_at", "id", "total_price",
        F.col("customer.email").alias("email"), F.col("shipping_address.first_name").alias("name"),
    )).alias("o"))
    return last.select("shop", "customer_id", "o.id", "o.created_at", "o.total_price", "o.email", "o.name")


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per scope and customer: first and last order time, frequency, revenue and recency.

    One grouping-sets hash aggregate produces the shop and ``all`` rows.
    Recency is counted in whole elapsed days to the scope's last order; the
    scope maxima are one row per scope and are broadcast.
    """
    rows = customer_orders(orders).select("shop", "customer_id", "created_at", "total_price")
    summary = scoped_agg(
        rows, ["customer_id"],
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").cast(MONEY).alias("revenue"),
    )
    scope_last = scoped_agg(rows, [], F.max("created_at").alias("scope_last_at"))
    return summary.join(F.broadcast(scope_last), "shop").withColumn(
        "recency", F.timestamp_diff("DAY", F.col("last_order_at"), F.col("scope_last_at"))
    )


def customer_profile(orders: DataFrame) -> DataFrame:
    """``customer_summary`` plus the latest order's id, name and email, in one aggregate."""
    rows = customer_orders(orders).select(
        "shop", "customer_id", "created_at", "id", "total_price",
        F.col("shipping_address.first_name").alias("name"), F.col("customer.email").alias("email"),
    )
    summary = scoped_agg(
        rows, ["customer_id"],
        F.min("created_at").alias("first_order_at"),
        F.max(F.struct("created_at", "id", "name", "email")).alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").cast(MONEY).alias("revenue"),
    ).select(
        "shop", "customer_id", "first_order_at", F.col("last.created_at").alias("last_order_at"),
        F.col("last.id").alias("last_order_id"), F.col("last.name").alias("name"),
        F.col("last.email").alias("email"), "frequency", "revenue",
    )
    scope_last = scoped_agg(rows, [], F.max("created_at").alias("scope_last_at"))
    return summary.join(F.broadcast(scope_last), "shop").withColumn(
        "recency", F.timestamp_diff("DAY", F.col("last_order_at"), F.col("scope_last_at"))
    )


def customer_recency(orders: DataFrame) -> DataFrame:
    """Whole days from each customer's last order to the scope's last order."""
    return customer_summary(orders).select("shop", "customer_id", "last_order_at", "recency")


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per scope and customer."""
    return customer_summary(orders).select("shop", "customer_id", "recency", "frequency", "revenue")


def lifecycle_label(recency, bounds: Sequence[int] = LIFECYCLE_BOUNDS):
    active, dormant = bounds
    return (F.when(recency < active, F.lit(ACTIVE)).when(recency < dormant, F.lit(DORMANT))
            .otherwise(F.lit(EXTINCT)))


def lifecycle_segments(orders: DataFrame, bounds: Sequence[int] = LIFECYCLE_BOUNDS) -> DataFrame:
    """Active, Dormant or Extinct per customer, with the contact details of the last order."""
    s = customer_profile(orders)
    return s.select(
        "shop", lifecycle_label(F.col("recency"), bounds).alias("lifecycle"), "customer_id", "name", "email",
        "last_order_id", "last_order_at", "recency", "frequency",
    )


def _distinct_orders_per_customer(orders: DataFrame) -> DataFrame:
    rows = customer_orders(orders).select("shop", "customer_id", "id")
    distinct = scoped_agg(rows, ["customer_id", "id"])
    return distinct.groupBy("shop", "customer_id").agg(F.count(F.lit(1)).alias("n"))


def reorder_rate(orders: DataFrame) -> DataFrame:
    """Percentage of customers with more than one distinct order, per scope."""
    per = _distinct_orders_per_customer(orders)
    agg = per.groupBy("shop").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("multi"))
    pct = F.round((F.col("multi") * 100).cast("decimal(20,0)") / F.col("customers").cast("decimal(20,0)"), 2)
    return agg.select("shop", "customers", pct.cast("decimal(5,2)").alias("reorder_pct"))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """How many customers placed each number of distinct orders, per scope."""
    per = _distinct_orders_per_customer(orders)
    return per.groupBy("shop", F.col("n").alias("orders")).agg(F.count(F.lit(1)).alias("customers"))


def _customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (scope, customer, order month) rows with each customer's cohort month.

    One aggregate per (scope, customer) gives the cohort and the set of
    months with an order. The set is bounded by the calendar (one entry per
    month of history), is built map-side, and needs no join back to orders.
    """
    rows = customer_orders(orders).select(
        "shop", "customer_id", F.trunc(F.to_date("created_at"), "month").alias("order_month")
    )
    per_customer = scoped_agg(
        rows, ["customer_id"],
        F.min("order_month").alias("cohort"), F.collect_set("order_month").alias("months"),
    )
    return per_customer.select("shop", "customer_id", "cohort", F.explode("months").alias("order_month"))


def cohort_counts(orders: DataFrame) -> DataFrame:
    """Distinct customers per cohort and calendar month, with months since the cohort."""
    cm = _customer_months(orders)
    counts = cm.groupBy("shop", "cohort", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select(
        "shop", "cohort", "order_month",
        F.months_between("order_month", "cohort").cast("int").alias("period"), "customers",
    )


def retention_matrix(orders: DataFrame) -> DataFrame:
    """Share of each cohort ordering N months later; empty cells are null, not 0.

    The grid is cohorts x periods 0..P per scope, a calendar-sized table.
    """
    customers = F.map_from_entries(F.collect_list(F.struct("period", "customers")))
    cohorts = cohort_counts(orders).groupBy("shop", "cohort").agg(
        customers.alias("customers"), F.max("period").alias("last_period"))
    # One row per cohort month, so a scope's window spans a calendar.
    last = F.max("last_period").over(Window.partitionBy("shop"))
    cells = cohorts.withColumn("last_period", last).select(
        "shop", "cohort", "customers", F.explode(F.sequence(F.lit(0), F.col("last_period"))).alias("period"))
    size = F.col("customers")[0]
    return cells.select("shop", "cohort", "period", size.alias("cohort_size"),
                        (F.col("customers")[F.col("period")].cast("double") / size).alias("retention"))


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Revenue of each first-order cohort by months since the first order, with its running value per customer.

    Orders are summed per customer and month first; what is kept per customer is
    bounded by the calendar.
    """
    rows = customer_orders(orders).select(
        "shop", "customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "total_price")
    monthly = scoped_agg(rows, ["customer_id", "month"], F.sum("total_price").alias("revenue"))
    per_customer = monthly.groupBy("shop", "customer_id").agg(
        F.min("month").alias("cohort"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    cells = per_customer.select("shop", "cohort", F.inline("months")).groupBy(
        "shop", "cohort", F.months_between("month", "cohort").cast("int").alias("period")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    so_far = Window.partitionBy("shop", "cohort").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    out = cells.select(
        "shop", "cohort", "period", F.first("customers").over(so_far).alias("cohort_size"), "revenue",
        F.sum("revenue").over(so_far).cast(MONEY).alias("cumulative_revenue"))
    return out.withColumn("value_per_customer", F.col("cumulative_revenue").cast("double") / F.col("cohort_size"))


def lifecycle_transitions(orders: DataFrame, bounds: Sequence[int] = LIFECYCLE_BOUNDS) -> DataFrame:
    """How many customers changed from one lifecycle state to another in each month, per scope.

    A customer's state at the end of a month follows from the days since their last
    order. It can only change in a month with an order, or in the months in which the
    days since an order pass one of the ``bounds``, so only these months are looked at.
    """
    rows = customer_orders(orders).select("shop", "customer_id", "created_at").withColumn(
        "month", F.trunc(F.to_date("created_at"), "month"))
    monthly = scoped_agg(rows, ["customer_id", "month"], F.max("created_at").alias("last_at"))
    of_customer = Window.partitionBy("shop", "customer_id").orderBy("month")  # one row per month
    spells = monthly.select("shop", "month", "last_at", F.lag("last_at").over(of_customer).alias("before_at"),
                            F.lead("month").over(of_customer).alias("next_month"))

    def passed_in(days: int):
        """The month by whose end so many days have passed since the last order."""
        return F.trunc(F.to_date(F.col("last_at") + F.expr(f"INTERVAL {days} DAYS - INTERVAL 1 MICROSECOND")), "month")

    def change(month, before, after):
        return F.struct(month.alias("month"), before.alias("from_state"), F.lit(after).alias("to_state"))

    active, dormant = bounds
    days_before = F.timestamp_diff("DAY", F.col("before_at"), F.col("month").cast("timestamp_ntz"))
    state_before = F.when(F.col("before_at").isNull(), F.lit("New")).otherwise(lifecycle_label(days_before, bounds))
    changes = F.array(change(F.col("month"), state_before, ACTIVE),
                      change(passed_in(active), F.lit(ACTIVE), DORMANT),
                      change(passed_in(dormant), F.lit(DORMANT), EXTINCT))
    happened = F.filter(changes, lambda c: (c["to_state"] == ACTIVE) | F.col("next_month").isNull()
                        | (c["month"] < F.col("next_month")))
    counts = spells.select("shop", F.inline(happened)).groupBy("shop", "month", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("customers"))
    # Customers who stay active still show which month has the scope's last order.
    last = F.max(F.when(F.col("to_state") == ACTIVE, F.col("month"))).over(Window.partitionBy("shop"))
    return counts.withColumn("last", last).where(
        (F.col("month") <= F.col("last")) & (F.col("from_state") != F.col("to_state"))).drop("last")


def approx_cohort_counts(orders: DataFrame) -> DataFrame:
    """Active customers per cohort and month, as the cheap cohort figure for long histories.

    The cost sits in assigning each customer a cohort, which must be exact
    (the set of cells is exact). After that one aggregate, every (scope,
    customer, month) row is distinct, so a plain count per cell is as cheap
    as a distinct-count sketch and has no error; it is returned as a double.
    """
    cm = _customer_months(orders)
    return cm.groupBy("shop", "cohort", "order_month").agg(F.count(F.lit(1)).cast("double").alias("customers"))


# Check statements for DuckDB: each restates one result over the stored tables.

CUSTOMER_SPEND_RANKING_SQL = """
SELECT shop, customer.id AS customer_id, MAX(customer.first_name) AS name,
       CASE WHEN bool_or(COALESCE(contains(tags, 'shopee'), false)) THEN 'shopee' ELSE 'shopify' END AS channel,
       MAX(customer.total_spent) AS total_spent, COUNT(*) AS orders
FROM shop_orders WHERE customer.id IS NOT NULL GROUP BY 1, 2
"""

FIRST_NAME_RANKING_SQL = """
WITH r AS (
  SELECT shop, tags, shipping_address,
         CASE WHEN customer IS NULL THEN '' ELSE customer.first_name END AS name,
         CASE WHEN customer IS NULL THEN 0 ELSE customer.id END AS cid,
         CASE WHEN customer IS NULL THEN 0 ELSE customer.total_spent END AS spent
  FROM shop_orders)
SELECT shop, name, MAX(cid) AS customer_id,
       CASE WHEN bool_or(COALESCE(contains(tags, 'shopee'), false)) THEN 'shopee' ELSE 'shopify' END AS channel,
       CAST(MAX(spent) AS DECIMAL(18,2)) AS total_spent,
       COUNT(*) FILTER (WHERE shipping_address IS NULL OR shipping_address.phone IS NOT NULL) AS orders
FROM r WHERE name IS NOT NULL GROUP BY 1, 2
"""

ORDER_FREQUENCY_SQL = "WITH " + CUSTOMER_ELIGIBLE_CTE + """
SELECT shop, id, customer_id, COUNT(*) OVER (PARTITION BY shop, customer_id) AS frequency FROM eligible
"""

_SCOPED_CTE = CUSTOMER_ELIGIBLE_CTE + """, scoped AS (
  SELECT * FROM eligible UNION ALL SELECT * REPLACE ('all' AS shop) FROM eligible)
"""

CUSTOMER_COHORTS_SQL = "WITH " + _SCOPED_CTE + """
SELECT shop, customer_id, MIN(created_at) AS first_order_at, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort
FROM scoped GROUP BY 1, 2
"""

LATEST_CUSTOMER_ORDERS_SQL = "WITH " + CUSTOMER_ELIGIBLE_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY shop, customer_id ORDER BY created_at DESC, id DESC,
                                   shipping_address.first_name DESC, customer.email DESC) AS rn FROM eligible)
SELECT shop, customer_id, id, created_at, total_price, customer.email AS email, shipping_address.first_name AS name
FROM r WHERE rn = 1
"""

_ORDERS_PER_CUSTOMER_CTE = _SCOPED_CTE + """, per AS (
  SELECT shop, customer_id, COUNT(DISTINCT id) AS n FROM scoped GROUP BY 1, 2)
"""

REORDER_RATE_SQL = "WITH " + _ORDERS_PER_CUSTOMER_CTE + """
SELECT shop, COUNT(*) AS customers,
       CAST(round(CAST(100 * COUNT(*) FILTER (WHERE n > 1) AS DECIMAL(20,0)) / COUNT(*), 2) AS DECIMAL(5,2)) AS reorder_pct
FROM per GROUP BY 1
"""

ORDERS_PER_CUSTOMER_SQL = "WITH " + _ORDERS_PER_CUSTOMER_CTE + """
SELECT shop, n AS orders, COUNT(*) AS customers FROM per GROUP BY 1, 2
"""

_COHORT_CTE = _SCOPED_CTE + """, d AS (
  SELECT DISTINCT shop, customer_id, CAST(date_trunc('month', created_at) AS DATE) AS order_month FROM scoped),
c AS (SELECT *, MIN(order_month) OVER (PARTITION BY shop, customer_id) AS cohort FROM d),
counts AS (
  SELECT shop, cohort, order_month, CAST(date_diff('month', cohort, order_month) AS INTEGER) AS period,
         COUNT(*) AS customers FROM c GROUP BY 1, 2, 3)
"""

COHORT_COUNTS_SQL = "WITH " + _COHORT_CTE + "SELECT * FROM counts"

RETENTION_MATRIX_SQL = "WITH " + _COHORT_CTE + """,
sizes AS (SELECT shop, cohort, customers AS cohort_size FROM counts WHERE period = 0),
maxp AS (SELECT shop, MAX(period) AS p FROM counts GROUP BY 1),
grid AS (SELECT s.shop, s.cohort, s.cohort_size, CAST(unnest(range(0, m.p + 1)) AS INTEGER) AS period
         FROM sizes s JOIN maxp m USING (shop))
SELECT g.shop, g.cohort, g.period, g.cohort_size, CAST(c.customers AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN counts c USING (shop, cohort, period)
"""

_SUMMARY_CTE = _SCOPED_CTE + """, s AS (
  SELECT shop, customer_id, MAX(created_at) AS last_order_at, COUNT(*) AS frequency,
         CAST(SUM(total_price) AS DECIMAL(18,2)) AS revenue,
         arg_max_null(id, (created_at, id)) AS last_order_id,
         arg_max_null(shipping_address.first_name, (created_at, id, shipping_address.first_name, customer.email)) AS name,
         arg_max_null(customer.email, (created_at, id, shipping_address.first_name, customer.email)) AS email
  FROM scoped GROUP BY 1, 2),
m AS (SELECT shop, MAX(last_order_at) AS scope_last FROM s GROUP BY 1),
f AS (SELECT s.*, """ + elapsed_days("s.last_order_at", "m.scope_last") + """ AS recency FROM s JOIN m USING (shop))
"""

CUSTOMER_RECENCY_SQL = "WITH " + _SUMMARY_CTE + "SELECT shop, customer_id, last_order_at, recency FROM f"

CUSTOMER_RFM_SQL = "WITH " + _SUMMARY_CTE + "SELECT shop, customer_id, recency, frequency, revenue FROM f"

LIFECYCLE_SEGMENTS_SQL = "WITH " + _SUMMARY_CTE + """
SELECT shop, CASE WHEN recency < 180 THEN 'Active' WHEN recency < 365 THEN 'Dormant' ELSE 'Extinct' END AS lifecycle,
       customer_id, name, email, last_order_id, last_order_at, recency, frequency
FROM f
"""

COHORT_LIFETIME_VALUE_SQL = "WITH " + _SCOPED_CTE + """, c AS (
  SELECT shop, total_price, customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         CAST(date_trunc('month', MIN(created_at) OVER (PARTITION BY shop, customer_id)) AS DATE) AS cohort FROM scoped),
sizes AS (SELECT shop, cohort, COUNT(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1, 2),
cells AS (SELECT shop, cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS period,
                 SUM(total_price) AS revenue FROM c GROUP BY 1, 2, 3),
run AS (SELECT *, SUM(revenue) OVER (PARTITION BY shop, cohort ORDER BY period) AS total FROM cells)
SELECT shop, cohort, period, cohort_size, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(total AS DECIMAL(18,2)) AS cumulative_revenue, CAST(total AS DOUBLE) / cohort_size AS value_per_customer
FROM run JOIN sizes USING (shop, cohort)
"""

LIFECYCLE_TRANSITIONS_SQL = "WITH " + _SCOPED_CTE + """, span AS (
  SELECT shop, unnest(generate_series(date_trunc('month', MIN(created_at)), MAX(created_at), INTERVAL 1 MONTH)) AS month
  FROM scoped GROUP BY 1),
ends AS (
  SELECT s.shop, m.month, s.customer_id,
         MAX(s.created_at) FILTER (WHERE s.created_at < m.month + INTERVAL 1 MONTH) AS last_at
  FROM scoped s JOIN span m USING (shop) GROUP BY 1, 2, 3),
states AS (
  SELECT *, CASE WHEN last_at IS NULL THEN 'New'
                 WHEN last_at + INTERVAL 180 DAY > month + INTERVAL 1 MONTH THEN 'Active'
                 WHEN last_at + INTERVAL 365 DAY > month + INTERVAL 1 MONTH THEN 'Dormant' ELSE 'Extinct' END AS state
  FROM ends),
steps AS (
  SELECT *, COALESCE(lag(state) OVER (PARTITION BY shop, customer_id ORDER BY month), 'New') AS before FROM states)
SELECT shop, CAST(month AS DATE) AS month, before AS from_state, state AS to_state, COUNT(*) AS customers
FROM steps WHERE before <> state GROUP BY 1, 2, 3, 4
"""
