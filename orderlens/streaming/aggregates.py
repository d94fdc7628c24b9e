"""Live aggregates over orders arriving as a stream.

The running totals live in the streaming state store (checkpointed), and
each micro-batch emits the keys it changed with their new absolute values
(update mode). ``foreachBatch`` merges those rows into a versioned result
table, replacing the stored value per key, so replaying a batch after a
restart sets the same values again and nothing is counted twice.

No watermark is set: late orders must still count in their own day, and the
state is one row per (shop, day) or (scope, channel), which the calendar and
the channel list bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.channels import sales_channel
from orderlens.operators.prepare import eligible_discount_orders
from orderlens.operators.revenue import zero_money
from orderlens.schema import MONEY
from orderlens.scopes import with_all_scope
from orderlens.sources.sinks import merge_into_versioned
from orderlens.sources.tables import stream_source


def _order_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader, folder = stream_source(spark, source_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(agg: DataFrame, keys: list[str], table_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    spark = agg.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_versioned(spark, table_root, batch, keys, update=True)

    writer = agg.writeStream.outputMode("update").foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_daily_revenue(spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep (shop, date, revenue) of paid orders up to date in ``table_root``."""
    orders = _order_stream(spark, source_path, max_files_per_trigger)
    paid = orders.where((F.col("financial_status") == "paid") & F.col("processed_at").isNotNull())
    agg = paid.groupBy("shop", F.to_date("processed_at").alias("date")).agg(
        F.coalesce(F.sum("total_price"), zero_money()).cast(MONEY).alias("revenue")
    )
    return _start(agg, ["shop", "date"], table_root, checkpoint, available_now)


def start_orders_by_channel(spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep (scope, channel, orders) up to date in ``table_root``; scopes are shops and ``all``."""
    orders = _order_stream(spark, source_path, max_files_per_trigger)
    rows = eligible_discount_orders(orders).select("shop", sales_channel(F.col("tags")).alias("channel"))
    agg = with_all_scope(rows).groupBy("shop", "channel").agg(F.count(F.lit(1)).alias("orders"))
    return _start(agg, ["shop", "channel"], table_root, checkpoint, available_now)
