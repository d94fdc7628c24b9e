"""Streaming aggregates survive a restart from their checkpoint."""

from pyspark.sql import functions as F

from orderlens.operators import marketing, revenue
from orderlens.sources import sinks
from orderlens.streaming import aggregates, ingest


def _batch_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_revenue_stream_restarts_without_double_counting(spark, data_root, scratch_dir):
    orders = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    source = f"{scratch_dir}/incoming"
    early = orders.where(F.col("created_at") < F.lit("2021-06-01").cast("timestamp_ntz"))
    late = orders.where(~(F.col("created_at") < F.lit("2021-06-01").cast("timestamp_ntz")) | F.col("created_at").isNull())
    early.write.parquet(f"{source}/part=1")
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    aggregates.start_daily_revenue(spark, source, table, checkpoint).awaitTermination()
    late.write.parquet(f"{source}/part=2")
    aggregates.start_daily_revenue(spark, source, table, checkpoint).awaitTermination()
    aggregates.start_daily_revenue(spark, source, table, checkpoint).awaitTermination()
    expected = revenue.daily_revenue(orders)
    got = sinks.read_latest(spark, table).select("shop", "date", "revenue")
    assert _batch_rows(got) == _batch_rows(expected)


def test_channel_stream_matches_batch(spark, data_root, scratch_dir):
    path = f"{data_root}/sf0.001/shop_orders.parquet"
    query = aggregates.start_orders_by_channel(spark, path, f"{scratch_dir}/t", f"{scratch_dir}/c")
    query.awaitTermination()
    got = sinks.read_latest(spark, f"{scratch_dir}/t").select("shop", "channel", "orders")
    assert _batch_rows(got) == _batch_rows(marketing.orders_by_channel(spark.read.parquet(path)))


def test_page_stream_matches_batch_ingest(spark, data_root, scratch_dir):
    from orderlens.sources import pages
    base = f"{data_root}/sf0.001"
    shops = spark.read.parquet(f"{base}/shops.parquet")
    query = ingest.start_page_ingest(spark, f"{base}/order_pages.parquet", shops, f"{scratch_dir}/o",
                                     f"{scratch_dir}/c")
    query.awaitTermination()
    streamed = ingest.read_ingested_orders(spark, f"{scratch_dir}/o")
    batch = pages.ingest_order_pages(spark.read.parquet(f"{base}/order_pages.parquet"), shops)
    key = ["shop", "id", "updated_total"]
    a = streamed.select("shop", "id", F.col("total_price").alias("updated_total"))
    b = batch.select("shop", "id", F.col("total_price").alias("updated_total"))
    assert _batch_rows(a.select(*key)) == _batch_rows(b.select(*key))


def test_page_stream_restart_neither_loses_nor_duplicates(spark, data_root, scratch_dir):
    from orderlens.sources import pages
    base = f"{data_root}/sf0.001"
    shops = spark.read.parquet(f"{base}/shops.parquet")
    all_pages = spark.read.parquet(f"{base}/order_pages.parquet")
    source = f"{scratch_dir}/pages"
    cut = all_pages.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    all_pages.where(F.col("page_id") <= cut).write.parquet(f"{source}/part=1")
    out, ckpt = f"{scratch_dir}/o", f"{scratch_dir}/c"
    ingest.start_page_ingest(spark, source, shops, out, ckpt).awaitTermination()
    all_pages.where(F.col("page_id") > cut).write.parquet(f"{source}/part=2")
    ingest.start_page_ingest(spark, source, shops, out, ckpt).awaitTermination()
    ingest.start_page_ingest(spark, source, shops, out, ckpt).awaitTermination()
    streamed = ingest.read_ingested_orders(spark, out)
    batch = pages.ingest_order_pages(all_pages, shops)
    assert streamed.count() == batch.count()
    assert _batch_rows(streamed.select("shop", "id", "financial_status")) == _batch_rows(
        batch.select("shop", "id", "financial_status"))
