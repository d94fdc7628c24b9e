"""Reading the stored tables of an order data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.session import new_work_path

ORDERS_TABLE = "shop_orders"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back, so that it is computed once."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_by_shop(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by shop, with shop codes as text (``01`` and ``1`` are two shops)."""
    fields = [StructField(f.name, StringType()) if f.name == "shop" else f for f in spark.read.parquet(path).schema]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders, one row per fetched order version."""
    return read_table(spark, base_dir, ORDERS_TABLE)


def stream_source(spark: SparkSession, path: str):
    """A streaming Parquet reader for ``path``, which may be a folder or a single file.

    The file source watches folders, so a single file is read as its parent
    folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()), p.getParent().toString()
    return reader, path
