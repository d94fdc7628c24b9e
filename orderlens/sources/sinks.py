"""Result tables: overwrite, merge, versioned writes, CSV exports and JDBC.

Plain Parquet cannot be updated in place, so a merge writes the merged table
to a new version folder below the table root; readers take the newest
committed version (Spark's ``_SUCCESS`` marker). A run that stops before
committing leaves the previous version in force, and re-running the merge
gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers below ``root`` whose write finished."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None


def write_new_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version below ``root`` and return its path."""
    spark = df.sparkSession
    fs, p = file_system(spark, root)
    taken = []
    if fs.exists(p):
        taken = [int(s.getPath().getName()[len(VERSION_PREFIX):]) for s in fs.listStatus(p)
                 if s.getPath().getName().startswith(VERSION_PREFIX)]
    path = version_path(root, max(taken, default=0) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_result(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole result table; an empty input leaves an empty table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_result(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], update: bool = True) -> DataFrame:
    """Upsert by ``keys``: add new keys; with ``update`` the incoming row wins, else the stored one."""
    keys = list(keys)
    if update:
        kept = existing.join(incoming.select(*keys), keys, "left_anti")
        return incoming.unionByName(kept.select(*incoming.columns))
    added = incoming.join(existing.select(*keys), keys, "left_anti")
    return existing.select(*incoming.columns).unionByName(added)


def merge_into_versioned(spark: SparkSession, root: str, incoming: DataFrame, keys: Sequence[str],
                         update: bool = True, initial: DataFrame | None = None,
                         partition_by: Sequence[str] = ()) -> str:
    """Merge ``incoming`` into the newest version of ``root`` and commit a new version.

    ``initial`` seeds the table when ``root`` has no version yet. The table
    being read is never overwritten.
    """
    current = read_latest(spark, root)
    if current is None:
        current = initial if initial is not None else incoming.limit(0)
    merged = merge_result(current, incoming, keys, update)
    return write_new_version(merged, root, partition_by)


def read_result(spark: SparkSession, path: str, shop: str | None = None, past_days: int | None = None,
                order_by: Sequence[str] = ()) -> DataFrame:
    """Read a stored result, optionally for one shop (and horizon), in a given order."""
    df = spark.read.parquet(path)
    if shop is not None:
        df = df.where(F.col("shop") == shop)
    if past_days is not None:
        df = df.where(F.col("past_days") == past_days)
    return df.orderBy(*order_by) if order_by else df


def export_csv(df: DataFrame, path: str, headers: Mapping[str, str], partition_by: Sequence[str] = ()) -> None:
    """Headed CSV files, one folder per value of ``partition_by``.

    ``headers`` maps column names to the header text written in the files;
    array columns are written as JSON text.
    """
    cols = [F.col(c) for c in partition_by]
    for name, header in headers.items():
        field = df.schema[name]
        value = F.to_json(F.col(name)) if field.dataType.typeName() == "array" else F.col(name)
        cols.append(value.alias(header))
    writer = df.select(*cols).write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 mode: str = "overwrite") -> None:
    """Create (or replace) ``table`` in a relational database and load ``df`` into it."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
