"""Item jobs: dataset documents and object-created events to STAC items, and their reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.paths import item_key
from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.operators import items as ops
from tilecat.operators.catalog import dataset_key_test
from tilecat.operators.percentiles import nearest_rank
from tilecat.plans.catalog import parent_key_expr
from tilecat.session import broadcast_if_small, cut_lineage, spread
from tilecat.sinks.objects import write_objects
from tilecat.sources.dataset_docs import decode_documents, distinct_documents
from tilecat.sources.events import decode_events
from tilecat.sources.reports import utc_date
from tilecat.sources.tables import read_table

LOG = logging.getLogger(__name__)

ITEM_OUTPUT = ["bucket", "key", "status", "error", "item_key", "id", "datetime", "bbox", "coordinates",
               "parent_href", "body"]


def _good_documents(spark: SparkSession, root: str) -> DataFrame:
    return decode_documents(distinct_documents(read_table(spark, root, "dataset_docs"))).filter(
        F.col("error").isNull())


# ---------------------------------------------------------------- document fields

def duplicate_dataset_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dataset ids held by two or more distinct documents."""
    docs = _good_documents(spark, root).select("id", "bucket", "key")
    return docs.groupBy("id").agg(F.count(F.lit(1)).alias("n_keys"), F.sort_array(F.collect_list("key")).alias(
        "keys")).filter(F.col("n_keys") >= 2)


def item_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Footprint of each dataset in its own projection."""
    return ops.footprint(_good_documents(spark, root))


def reproject_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Footprint vertices converted to longitude and latitude."""
    return ops.reproject(ops.footprint(_good_documents(spark, root), keep=("spatial_reference",)))


def item_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Item datetime of each dataset, keeping a stated offset."""
    return ops.datetimes(_good_documents(spark, root))


def item_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Item bounding box from the ll and ur corners of the stated geographic extent."""
    return ops.bbox(_good_documents(spark, root))


def item_assets(spark: SparkSession, root: str) -> DataFrame:
    """Bands of each dataset as item assets with relative links."""
    return ops.assets(_good_documents(spark, root))


# ---------------------------------------------------------------- items

def items_of_documents(docs: DataFrame, registry: Registry, site: Site, keep: tuple[str, ...] = ()) -> DataFrame:
    """STAC items of distinct ``(bucket, key, body)`` dataset documents (NULL body: not found)."""
    decoded = decode_documents(docs, keep)
    ordinal = registry.item_ordinal(F.col("key"))
    return ops.build_items(decoded, site, parent_key_expr(registry, F.col("key"), ordinal), item_key(F.col("key")),
                           keep)


def corpus_items(documents: DataFrame, registry: Registry, site: Site) -> DataFrame:
    """STAC items of the documents (``bucket``, ``key``, ``body``) whose key is a dataset key."""
    return items_of_documents(distinct_documents(documents).filter(dataset_key_test(F.col("key"), registry)), registry, site)


def write_items(items: DataFrame, output_root: str | None, error_root: str | None) -> None:
    """Write converted item bodies to their item keys; error rows to an error table."""
    if error_root:
        items.filter(F.col("status") == "error").select("bucket", "key", "error").write.mode("append").parquet(
            f"{error_root}/item_errors")
    if output_root:
        res = write_objects(items.filter(F.col("status") == "converted").select(
            F.col("item_key").alias("key"), "body"), output_root,
            f"{error_root}/write_errors" if error_root else None)
        LOG.info("items written: %s", res)


def stac_items_from_corpus(spark: SparkSession, root: str, output_root: str | None = None,
                           error_root: str | None = None, decoded_path: str | None = None) -> DataFrame:
    """STAC item of every dataset document whose key is a dataset key.

    ``decoded_path`` stores the decoded documents as Parquet for reuse; ``output_root`` writes
    each item body to its item key; ``error_root`` keeps failed documents with their reason.
    """
    registry = Registry.load(spark, root)
    site = Site.load(spark, root)
    docs = distinct_documents(read_table(spark, root, "dataset_docs")).filter(dataset_key_test(F.col("key"), registry))
    if decoded_path:
        decode_documents(docs).write.mode("errorifexists").parquet(decoded_path)
    items = items_of_documents(docs, registry, site)
    if output_root or error_root:
        items = cut_lineage(items)
        write_items(items, output_root, error_root)
    return items.select("bucket", "key", "status", "error", "item_key", "id", "datetime", "product_type", "bbox",
                        "coordinates", "self_href", "parent_href", "assets", "body")


def event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Queue messages unwrapped into one row per announced object."""
    return decode_events(read_table(spark, root, "object_events"))


def announced_dataset_keys(records: DataFrame, registry: Registry) -> DataFrame:
    """Distinct dataset (bucket, key) pairs announced by decoded records, with delivery counts."""
    return records.filter(F.col("reason").isNull() & dataset_key_test(F.col("key"), registry)).groupBy(
        "bucket", "key").agg(F.count(F.lit(1)).alias("deliveries"),
                             F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def announced_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Only the documents of ``keys``, so that no other body is shuffled when the keys are few."""
    return docs.join(broadcast_if_small(keys.select("bucket", "key")), ["bucket", "key"], "left_semi")


def event_document_join(spark: SparkSession, root: str) -> DataFrame:
    """Each announced dataset key with its document, or marked missing."""
    registry = Registry.load(spark, root)
    keys = cut_lineage(announced_dataset_keys(event_decode(spark, root), registry))
    docs = distinct_documents(announced_documents(read_table(spark, root, "dataset_docs"), keys))
    return keys.join(docs.withColumn("found", F.lit(True)), ["bucket", "key"], "left").select(
        "bucket", "key", F.coalesce("found", F.lit(False)).alias("found"), "body", "deliveries")


def items_of_events(records: DataFrame, docs: DataFrame, registry: Registry, site: Site) -> DataFrame:
    """Items of the distinct dataset keys announced by ``records``; missing documents are errors.

    The announced keys are stored, as they are read three times, and meet the documents in one left join.
    """
    keys = cut_lineage(spread(announced_dataset_keys(records, registry), "bucket", "key"))
    joined = keys.join(distinct_documents(announced_documents(docs, keys)), ["bucket", "key"], "left")
    return items_of_documents(joined, registry, site, keep=("deliveries", "first_seen", "last_seen"))


def stac_items_from_events(spark: SparkSession, root: str, output_root: str | None = None,
                           error_root: str | None = None) -> DataFrame:
    """One STAC item per queued dataset YAML event, however often it was announced.

    With ``output_root`` each converted body is written beside its YAML (overwriting), with
    ``error_root`` failed records go to an error table; counts by status are logged.
    """
    registry = Registry.load(spark, root)
    site = Site.load(spark, root)
    items = items_of_events(event_decode(spark, root), read_table(spark, root, "dataset_docs"), registry, site)
    if output_root or error_root:
        items = cut_lineage(items)
        write_items(items, output_root, error_root)
        LOG.info("records by status: %s", {r.status: r["count"] for r in items.groupBy("status").count().collect()})
    return items.select(*ITEM_OUTPUT)


def status_counts(records: DataFrame, items: DataFrame, registry: Registry) -> DataFrame:
    """Records by outcome: every decoded record is converted, error or skipped."""
    status = items.select("bucket", "key", F.col("status").alias("_item_status"))
    is_dataset = F.coalesce(F.col("reason").isNull() & dataset_key_test(F.col("key"), registry), F.lit(False))
    # records of no dataset have no item; many share a null key, so they stay out of the join
    kept = records.filter(is_dataset).join(status, ["bucket", "key"], "left").select(
        "bucket", "key", F.coalesce("_item_status", F.lit("error")).alias("status"))
    skipped = records.filter(~is_dataset).select("bucket", "key", F.lit("skipped").alias("status"))
    return kept.unionByName(skipped).groupBy("status").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("bucket", "key").alias("distinct_keys"))


def conversion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Announced records counted by outcome: converted, error or skipped."""
    registry = Registry.load(spark, root)
    site = Site.load(spark, root)
    records = cut_lineage(event_decode(spark, root))
    items = items_of_events(records, read_table(spark, root, "dataset_docs"), registry, site)
    return status_counts(records, items, registry)


def dead_letters(messages: DataFrame, records: DataFrame, items: DataFrame, max_deliveries: int = 5) -> DataFrame:
    """Messages whose conversion fails, with attempts; ``dead`` once they reach the limit."""
    errors = items.filter(F.col("status") == "error").select("bucket", "key")
    failing = records.filter(F.col("reason") == "malformed").select("message_id").unionByName(
        records.join(errors, ["bucket", "key"], "left_semi").select("message_id")).distinct()
    rows = messages.join(failing, "message_id", "left_semi")
    stats = rows.groupBy("message_id").agg(
        F.max("receive_count").alias("attempts"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    # Redeliveries repeat the same body, so one distinct (message_id, body) row per message.
    bodies = rows.select("message_id", "body").distinct()
    return stats.join(bodies, "message_id").select(
        "message_id", F.col("attempts").cast("int"), (F.col("attempts") >= max_deliveries).alias("dead"),
        "first_received_at", "last_received_at", "body")


def stac_dead_letters(spark: SparkSession, root: str, max_deliveries: int = 5) -> DataFrame:
    """Queue messages whose conversion keeps failing, dead once delivered ``max_deliveries`` times."""
    registry = Registry.load(spark, root)
    site = Site.load(spark, root)
    messages = read_table(spark, root, "object_events")
    records = cut_lineage(decode_events(messages))
    items = items_of_events(records, read_table(spark, root, "dataset_docs"), registry, site)
    return dead_letters(messages, records, items, max_deliveries)


def event_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month of sending: message count, exact p50/p95 arrival lag, maximum lag and late count."""
    ev = read_table(spark, root, "object_events").filter(F.col("receive_count") == 1).distinct()
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    rows = ev.select(F.trunc(utc_date(F.col("sent_at")), "month").alias("month"), lag.alias("lag"))
    rows = cut_lineage(rows)
    summary = rows.groupBy("month").agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag"),
                                        F.count(F.when(F.col("lag") > 3600, 1)).alias("late"))
    pct = nearest_rank(rows, ["month"], "lag", {"p50": 0.5, "p95": 0.95})
    return summary.join(pct, "month", "left").select("month", "messages", "p50", "p95", "max_lag", "late")


def converted_items(spark: SparkSession, root: str, registry: Registry) -> DataFrame:
    """Items of all dataset documents that convert, with their ``product_ordinal``."""
    docs = distinct_documents(read_table(spark, root, "dataset_docs")).filter(dataset_key_test(F.col("key"), registry))
    items = items_of_documents(docs, registry, Site.load(spark, root)).filter(F.col("status") == "converted")
    return items.withColumn("product_ordinal", registry.item_ordinal(F.col("key")))


def product_temporal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per product: converted datasets, distinct ids, time range and leaf catalogs."""
    registry = Registry.load(spark, root)
    items = converted_items(spark, root, registry)
    return items.groupBy("product_ordinal").agg(
        F.count(F.lit(1)).alias("datasets"), F.count_distinct("id").alias("distinct_ids"),
        F.min("datetime_utc").alias("first_at"), F.max("datetime_utc").alias("last_at"),
        F.count_distinct("parent_href").alias("leaves"),
    ).select("product_ordinal", registry.name_of(F.col("product_ordinal")).alias("product"), "datasets",
             "distinct_ids", "first_at", "last_at", "leaves")


def footprint_bounds(coordinates) -> "Column":
    """``[min lon, min lat, max lon, max lat]`` over every vertex of every ring."""
    pts = F.flatten(coordinates)
    lons = F.transform(pts, lambda p: p[0])
    lats = F.transform(pts, lambda p: p[1])
    return F.array(F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats))


def footprint_extent_check(spark: SparkSession, root: str, tolerance_deg: float = 0.01) -> DataFrame:
    """Converted items whose reprojected footprint bounds and stated bounding box disagree.

    For every converted item of the corpus: the bounds of its footprint in longitude and
    latitude, its bounding box as stated in the document, the largest gap between the two
    (degrees) and whether it exceeds ``tolerance_deg``.  A large gap points at a wrong CRS, a
    footprint in the wrong units, or a stated extent that was not derived from the grid.
    """
    items = stac_items_from_corpus(spark, root).filter(F.col("status") == "converted")
    bounds = footprint_bounds(F.col("coordinates"))
    rows = items.select("bucket", "key", "bbox", bounds.alias("footprint_bounds"))
    gap = F.array_max(F.transform(F.arrays_zip("bbox", "footprint_bounds"),
                                  lambda z: F.abs(z["bbox"] - z["footprint_bounds"])))
    return rows.withColumn("max_gap_deg", gap).withColumn("flagged", F.col("max_gap_deg") > float(tolerance_deg))
