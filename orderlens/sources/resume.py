"""Refreshing an order store run by run, each going on from the last stored order.

A store folder has one subfolder per run and, in it, versioned tables: the orders
that the run added, its quarantined pages, and the cursors after it. The cursors are
written last, so a run counts as finished only when everything else is stored. A run
that stopped midway is done again from the cursors before it, and its earlier, partial
tables are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.sources import pages, sinks

CURSOR_SCHEMA = "shop string, since_id bigint"


def run_path(store: str, run_no: int, table: str) -> str:
    """Folder of one run's versioned table."""
    return f"{store.rstrip('/')}/run-{run_no:08d}/{table}"


def read_cursors(spark: SparkSession, store: str, run_no: int) -> DataFrame | None:
    """Highest stored order id per shop after a run; None if the run is not finished."""
    path = sinks.latest_version(spark, run_path(store, run_no, "cursors"))
    return spark.read.schema(CURSOR_SCHEMA).parquet(path) if path else None


def ingest_run(run_pages: DataFrame, shops: DataFrame, store: str, run_no: int, before: int | None) -> None:
    """Store what one run adds to the orders known after the run ``before``; a finished run is left as it is.

    ``run_pages`` are the pages fetched in this run. Only orders above their shop's
    cursor are added, so a stored order never changes.
    """
    spark = run_pages.sparkSession
    if read_cursors(spark, store, run_no) is not None:
        return
    cursors = spark.createDataFrame([], CURSOR_SCHEMA) if before is None else read_cursors(spark, store, before)
    if cursors is None:
        raise ValueError(f"run {before} has to be finished before run {run_no}")
    sinks.write_new_version(pages.validate_order_pages(run_pages), run_path(store, run_no, "quarantine"))
    found = pages.page_orders(run_pages, shops).join(cursors, "shop", "left")
    new = found.where(F.col("since_id").isNull() | (F.col("id") > F.col("since_id"))).drop("since_id")
    added = pages.latest_fetch(new).select(*pages.ORDER_COLUMNS, F.lit(run_no).cast("int").alias("run_no"))
    path = sinks.write_new_version(added, run_path(store, run_no, "orders"))
    reached = cursors.unionByName(pages.resume_cursors(spark.read.schema(added.schema).parquet(path)))
    sinks.write_new_version(reached.groupBy("shop").agg(F.max("since_id").alias("since_id")),
                            run_path(store, run_no, "cursors"))


def ingest_runs(fetched: DataFrame, shops: DataFrame, store: str) -> DataFrame:
    """Bring a store up to date with all runs in ``fetched`` (pages with ``run_no``) and return its orders."""
    spark = fetched.sparkSession
    # One number per refresh run reaches the driver.
    runs = [r["run_no"] for r in fetched.select("run_no").distinct().orderBy("run_no").collect()]
    for before, run_no in zip([None, *runs], runs):
        ingest_run(fetched.where(F.col("run_no") == run_no), shops, store, run_no, before)
    return read_stored_orders(spark, store, runs)


def read_stored_orders(spark: SparkSession, store: str, runs: list[int]) -> DataFrame:
    """All orders that the finished ones of some runs added, with the run's number."""
    schema = StructType([*ORDER_SCHEMA.fields, StructField("run_no", IntegerType())])
    paths = [sinks.latest_version(spark, run_path(store, n, "orders")) for n in runs
             if read_cursors(spark, store, n) is not None]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select("shop", "id", "run_no", *ORDER_COLUMNS[2:])
