"""A table of current STAC items keyed by (bucket, item_key), upserted from event batches.

The table is two folders of Parquet files, both partitioned by a hash of the dataset's bucket and key:
``announced`` has a row for every message delivery that named a dataset, and ``items`` has the current
items.  A merge reads and replaces the partitions of its own datasets only.  Deliveries are told
apart by message, so a batch merged again, or events split into other batches, give the same table.
Datasets that do not convert keep the item they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.operators.catalog import dataset_key_test
from tilecat.plans.items import items_of_events
from tilecat.session import cut_lineage, folder_exists, new_work_dir
from tilecat.sources.dataset_docs import KEY_BUCKET, key_bucket
from tilecat.sources.events import decode_events
from tilecat.sources.tables import read_table

#: Partitions of a table; a table keeps the number it was made with.
PARTITIONS = 64

ITEM = "bucket string, item_key string, key string, id string, datetime string, parent_href string"
TABLE_SCHEMA = f"{ITEM}, first_seen timestamp, last_seen timestamp, deliveries bigint, body string"
ANNOUNCED = "bucket string, key string, message_id string, receive_count int, received_at timestamp, copies bigint"


def _partitions(spark: SparkSession, folder: str, schema: str, chosen: list[int] | None = None) -> DataFrame:
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {KEY_BUCKET} int").parquet(folder)
    return (rows if chosen is None else rows.where(F.col(KEY_BUCKET).isin(chosen))).drop(KEY_BUCKET)


def _replace_partitions(rows: DataFrame, folder: str) -> DataFrame:
    """Write the partitions that ``rows`` belong to in place of the old ones; returns the rows as written."""
    rows = cut_lineage(rows)
    (rows.withColumn(KEY_BUCKET, key_bucket(F.col("bucket"), F.col("key"), PARTITIONS)).repartition(KEY_BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(KEY_BUCKET).parquet(folder))
    return rows


def current_items(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows of an item table."""
    return _partitions(spark, f"{table_root}/items", TABLE_SCHEMA)


def merge_events(spark: SparkSession, table_root: str, messages: DataFrame, tables_root: str) -> None:
    """Convert the datasets that queue messages announce and upsert their items.

    Rows of one message and delivery are copies; as one batch has them together, each of them counts.
    """
    registry, site = Registry.load(spark, tables_root), Site.load(spark, tables_root)
    records = decode_events(messages)
    records = cut_lineage(records.where(F.col("reason").isNull() & dataset_key_test(F.col("key"), registry)))
    chosen = [r[0] for r in records.select(key_bucket(F.col("bucket"), F.col("key"), PARTITIONS)).distinct().collect()]
    if not chosen:
        return
    delivery = ["bucket", "key", "message_id", "receive_count"]
    new = records.groupBy(*delivery).agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    known = _partitions(spark, f"{table_root}/announced", ANNOUNCED, chosen)
    announced = _replace_partitions(known.unionByName(new).groupBy(*delivery).agg(
        F.min("received_at").alias("received_at"), F.max("copies").alias("copies")), f"{table_root}/announced")
    seen = announced.groupBy("bucket", "key").agg(
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"), F.sum("copies").alias("deliveries"))

    columns = ["bucket", "item_key", "key", "id", "datetime", "parent_href", "body"]
    items = items_of_events(records, read_table(spark, tables_root, "dataset_docs"), registry, site)
    items = cut_lineage(items.where("status = 'converted'").select(*columns))
    old = _partitions(spark, f"{table_root}/items", TABLE_SCHEMA, chosen).select(*columns)
    merged = old.join(items.select("bucket", "key"), ["bucket", "key"], "left_anti").select(*columns).unionByName(items)
    order = [c.split()[0] for c in TABLE_SCHEMA.split(", ")]
    _replace_partitions(merged.join(seen, ["bucket", "key"]).select(*order), f"{table_root}/items")


def item_table_upsert(spark: SparkSession, root: str, table_root: str | None = None, batches: int = 1) -> DataFrame:
    """Upsert the items announced by all queued events into the item table.

    The events are merged in ``batches`` slices (by message id) to bound the size of each merge;
    with no ``table_root`` a fresh table is created in the shared work folder.
    """
    table_root = table_root or new_work_dir(spark, "item-table")
    events = read_table(spark, root, "object_events")
    for i in range(batches):
        merge_events(spark, table_root, events.filter(F.pmod(F.xxhash64("message_id"), F.lit(batches)) == i), root)
    return current_items(spark, table_root)
