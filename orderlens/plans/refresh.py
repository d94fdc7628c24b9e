"""Shop figures that are kept up to date run by run from the fetched order pages.

A store folder holds the orders that each run added (see ``orderlens.sources.resume``)
and, per run, what the figures rest on: customers seen for the first time, units sold
per product, and the figures themselves. A run reads its own new orders and the sums
of the run before it, never the whole order history. Its figures are written last, so
a run that stopped midway is done again from the sums before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import products
from orderlens.operators.ranking import top_k
from orderlens.schema import MONEY
from orderlens.scopes import ALL_SCOPE, with_all_scope
from orderlens.session import new_work_path
from orderlens.sources import resume, sinks
from orderlens.sources.tables import read_table

FIGURES = "run_no int, shop string, orders_added bigint, orders bigint, customers bigint, revenue decimal(18,2), top_product string"
CUSTOMERS = "shop string, customer_id bigint"
UNITS = "shop string, product string, quantity bigint"


def _stored(spark: SparkSession, store: str, run_no: int | None, table: str, schema: str) -> DataFrame | None:
    """A run's table; empty before the first run, None if the run has not stored it."""
    if run_no is None:
        return spark.createDataFrame([], schema)
    path = sinks.latest_version(spark, resume.run_path(store, run_no, table))
    return spark.read.schema(schema).parquet(path) if path else None


def _write(df: DataFrame, store: str, run_no: int, table: str, schema: str) -> DataFrame:
    path = sinks.write_new_version(df, resume.run_path(store, run_no, table))
    return df.sparkSession.read.schema(schema).parquet(path)


def update_figures(spark: SparkSession, store: str, run_no: int, earlier: list[int], scopes: DataFrame) -> DataFrame:
    """The figures after a run whose orders are stored, one row per scope; finished figures are left as they are.

    ``earlier`` lists all runs before it in order, each with its figures stored;
    ``scopes`` has one row per ``shop`` to report, ``all`` included.
    """
    if (done := _stored(spark, store, run_no, "figures", FIGURES)) is not None:
        return done
    last = earlier[-1] if earlier else None
    before = _stored(spark, store, last, "figures", FIGURES)
    if before is None:
        raise ValueError(f"run {last} has to be finished before run {run_no}")
    added = resume.read_stored_orders(spark, store, [run_no])

    known = spark.createDataFrame([], CUSTOMERS)
    if earlier:
        known = spark.read.schema(CUSTOMERS).parquet(
            *[sinks.latest_version(spark, resume.run_path(store, n, "customers")) for n in earlier])
    seen = with_all_scope(added.select("shop", F.col("customer.id").alias("customer_id")).where("customer_id IS NOT NULL").distinct())
    customers = _write(seen.distinct().join(known, ["shop", "customer_id"], "left_anti"), store, run_no, "customers", CUSTOMERS)

    sold = _stored(spark, store, last, "units", UNITS).unionByName(products.product_quantities(added))
    units = _write(sold.groupBy("shop", "product").agg(F.sum("quantity").alias("quantity")), store, run_no, "units", UNITS)

    paid = (F.col("financial_status") == "paid") & F.col("processed_at").isNotNull()
    new = with_all_scope(added.groupBy("shop").agg(F.count("*").alias("added"), F.sum(F.when(paid, F.col("total_price"))).alias("sales")))
    new = new.groupBy("shop").agg(F.sum("added").alias("added"), F.sum("sales").alias("sales"))
    best = top_k(units, ["shop"], [F.desc("quantity"), F.asc("product")], 1).select("shop", F.col("product").alias("top_product"))
    arrived = customers.groupBy("shop").agg(F.count("*").alias("arrived"))

    def total(old: str, more: str):
        return F.coalesce(old, F.lit(0)) + F.coalesce(more, F.lit(0))

    rows = scopes.join(before.drop("run_no", "orders_added", "top_product"), "shop", "left").join(new, "shop", "left").join(
        arrived, "shop", "left").join(best, "shop", "left")
    figures = rows.select(
        F.lit(run_no).cast("int").alias("run_no"), "shop", F.coalesce("added", F.lit(0)).cast("bigint").alias("orders_added"),
        total("orders", "added").cast("bigint").alias("orders"), total("customers", "arrived").cast("bigint").alias("customers"),
        total("revenue", "sales").cast(MONEY).alias("revenue"), "top_product")
    return _write(figures, store, run_no, "figures", FIGURES)


def refresh_runs(fetched: DataFrame, shops: DataFrame, store: str) -> DataFrame:
    """Bring orders and figures up to date with all runs in ``fetched`` (pages with ``run_no``); the figures after each run."""
    spark = fetched.sparkSession
    scopes = fetched.select("shop").distinct().unionByName(spark.range(1).select(F.lit(ALL_SCOPE).alias("shop")))
    # One number per refresh run reaches the driver.
    runs = [r["run_no"] for r in fetched.select("run_no").distinct().orderBy("run_no").collect()]
    for at, run_no in enumerate(runs):
        resume.ingest_run(fetched.where(F.col("run_no") == run_no), shops, store, run_no, runs[at - 1] if at else None)
        update_figures(spark, store, run_no, runs[:at], scopes)
    if not runs:
        return spark.createDataFrame([], FIGURES)
    return spark.read.schema(FIGURES).parquet(*[sinks.latest_version(spark, resume.run_path(store, n, "figures")) for n in runs])


def refresh_run_report(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Orders, customers, revenue and best seller per shop and across shops after every refresh run.

    With a lasting ``store`` folder, later calls only work on runs that are not finished there.
    """
    fetched = read_table(spark, base_dir, "order_page_runs").withColumnRenamed("fetch_id", "page_id")
    return refresh_runs(fetched, read_table(spark, base_dir, "shops"), store or new_work_path(spark, "refresh-runs"))
