"""Continuous ingest of stored API page bodies into the typed order table.

Each micro-batch types the orders of its usable pages and appends them,
partitioned by shop, to a folder named after the batch id. A replayed batch
overwrites its own folder, so a restart from the checkpoint neither loses
nor duplicates orders. Unusable pages go to a quarantine folder the same
way. Reading the table keeps, per (shop, id), the version from the latest
fetch, whatever order the pages arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.sources.pages import latest_fetch, page_orders, validate_order_pages
from orderlens.sources.sinks import path_exists
from orderlens.sources.tables import read_by_shop, stream_source

BATCH_COLUMN = "batch"


def start_page_ingest(spark: SparkSession, pages_path: str, shops: DataFrame, table_root: str,
                      checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from Parquet page files at ``pages_path``."""
    reader, folder = stream_source(spark, pages_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(folder)
    shop_offsets = shops.select("shop", "utc_offset_minutes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            orders = page_orders(batch, shop_offsets)
            orders.write.mode("overwrite").partitionBy("shop").parquet(
                f"{table_root}/orders/{BATCH_COLUMN}={batch_id}")
            validate_order_pages(batch).write.mode("overwrite").parquet(
                f"{table_root}/quarantine/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    writer = pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed order table: latest fetch per (shop, id) over all ingested batches."""
    path = f"{table_root}/orders"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ORDER_SCHEMA)
    rows = read_by_shop(spark, path).drop(BATCH_COLUMN)
    return latest_fetch(rows).select(*ORDER_COLUMNS)


def read_page_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/quarantine").drop(BATCH_COLUMN).distinct()
