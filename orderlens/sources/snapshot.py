"""Per-shop order snapshots holding the latest version of every order.

A snapshot folder has data folders, one per write, and small manifests. A manifest
lists for each shop and month of order creation the folders that hold it. The newest
manifest is the snapshot: it appears in one step after its data is complete, so a write
that stops midway changes nothing and readers always see a whole snapshot.

An update compares the incoming orders with the stored ones by key and time. Months that
hold a replaced order are written anew, months with only new orders get a further folder,
and all others stay as they are. Rows in a file are sorted by newest order first. Data that
no manifest lists any more can be removed by the storage's own clean-up rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import VERSIONED_ORDER_COLUMNS, VERSIONED_ORDER_SCHEMA
from orderlens.sources.sinks import file_system
from orderlens.sources.tables import stored

NO_MONTH = "none"
#: Folders of one month from which an update writes it anew as one.
MOST_FOLDERS = 8

#: (shop, month) -> data folders, relative to the snapshot folder.
Manifest = dict[tuple[str, str], list[str]]


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per (shop, id) with the greatest ``updated_at``; null ids or times are dropped."""
    rows = orders.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()).select(*VERSIONED_ORDER_COLUMNS)
    payload = F.struct(*[c for c in VERSIONED_ORDER_COLUMNS if c not in ("shop", "id")])
    latest = rows.groupBy("shop", "id").agg(F.max_by(payload, F.col("updated_at")).alias("p"))
    return latest.select("shop", "id", "p.*").select(*VERSIONED_ORDER_COLUMNS)


def _month():
    return F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(NO_MONTH))


def _manifest_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, folder = file_system(spark, f"{path}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_"))


def read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest manifest of a snapshot; None if there is no snapshot yet."""
    numbers = _manifest_numbers(spark, path)
    if not numbers:
        return None
    fs, newest = file_system(spark, f"{path}/manifests/{numbers[-1]:08d}.json")
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(newest), "UTF-8")
    return {(shop, month): folders for shop, month, folders in json.loads(text)}


def commit_manifest(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Make ``manifest`` the snapshot, in one step."""
    number = (_manifest_numbers(spark, path) or [0])[-1] + 1
    fs, draft = file_system(spark, f"{path}/manifests/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps([[*key, folders] for key, folders in sorted(manifest.items())]).encode()))
    out.close()
    if not fs.rename(draft, file_system(spark, f"{path}/manifests/{number:08d}.json")[1]):
        raise RuntimeError(f"another write to {path} finished first; repeat this one")


def write_data(rows: DataFrame, path: str) -> Manifest:
    """Write rows by shop and month into a new data folder and return where they are."""
    spark, folder = rows.sparkSession, f"data/{uuid.uuid4().hex}"
    placed = rows.select("*", F.col("shop").alias("in_shop"), _month().alias("in_month"))
    # Small months share a task and large ones are split over several.
    (placed.hint("rebalance", "in_shop", "in_month").sortWithinPartitions("in_shop", "in_month", F.desc_nulls_last("created_at"), F.desc("id"))
     .write.partitionBy("in_shop", "in_month").parquet(f"{path}/{folder}"))
    fs, top = file_system(spark, f"{path}/{folder}")
    found: Manifest = {}
    for shop in [s.getPath() for s in fs.listStatus(top) if s.isDirectory()]:
        for month in [m.getPath() for m in fs.listStatus(shop) if m.isDirectory()]:
            key = unquote(shop.getName().removeprefix("in_shop=")), month.getName().removeprefix("in_month=")
            found[key] = [f"{folder}/{shop.getName()}/{month.getName()}"]
    return found


def _read(spark: SparkSession, path: str, manifest: Manifest) -> DataFrame:
    folders = [f"{path}/{folder}" for own in manifest.values() for folder in own]
    if not folders:
        return spark.createDataFrame([], VERSIONED_ORDER_SCHEMA).select(*VERSIONED_ORDER_COLUMNS)
    return spark.read.schema(VERSIONED_ORDER_SCHEMA).parquet(*folders).select(*VERSIONED_ORDER_COLUMNS)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The orders of a snapshot, one row per shop and id; empty if there is none."""
    return _read(spark, path, read_manifest(spark, path) or {})


def snapshot_orders(orders: DataFrame, path: str, refresh: bool = False,
                    shops: Sequence[str] | None = None) -> DataFrame:
    """Write (or reuse) the per-shop snapshot and return it.

    An existing snapshot is reused unless ``refresh``; with ``shops`` only
    those shops are rebuilt and the others are left as they are.
    """
    spark = orders.sparkSession
    before = read_manifest(spark, path)
    if before is None or refresh:
        source = orders if shops is None else orders.where(F.col("shop").isin(list(shops)))
        kept = {key: folders for key, folders in (before or {}).items() if shops is not None and key[0] not in shops}
        commit_manifest(spark, path, kept | write_data(latest_versions(source), path))
    return read_snapshot(spark, path)


def upsert_order_snapshot(batch: DataFrame, path: str) -> DataFrame:
    """Merge one batch of fetched order rows into the snapshot at ``path``.

    Replaying a batch changes nothing, and an older version never replaces a newer
    one. A stopped update can be repeated.
    """
    spark = batch.sparkSession
    before = read_manifest(spark, path) or {}
    current = _read(spark, path, before)
    known = current.select("shop", "id", F.col("updated_at").alias("known_at"), _month().alias("known_month"))
    newer = stored(latest_versions(batch).join(known, ["shop", "id"], "left").where("known_at IS NULL OR updated_at > known_at"), "newer-orders")
    # One row per shop and month reaches the driver.
    replaced = {tuple(r) for r in newer.where("known_month IS NOT NULL").select("shop", "known_month").distinct().collect()}
    added = {tuple(r) for r in newer.select("shop", _month()).distinct().collect()}
    if not added:
        return current
    anew = {key: folders for key, folders in before.items() if key in replaced or (key in added and len(folders) >= MOST_FOLDERS)}
    rest = _read(spark, path, anew).join(newer.select("shop", "id"), ["shop", "id"], "left_anti")
    written = write_data(newer.select(*VERSIONED_ORDER_COLUMNS).unionByName(rest), path)
    kept = {key: folders for key, folders in before.items() if key not in anew}
    commit_manifest(spark, path, kept | {key: kept.get(key, []) + folders for key, folders in written.items()})
    return read_snapshot(spark, path)
