"""Catalog jobs over the bucket inventory: selection, tree building, incremental updates,
clean-up plans and backfill messages."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.paths import base_name, item_key
from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.functions.times import parse_utc_literal
from tilecat.functions.urls import encode_event_key
from tilecat.operators import catalog as ops
from tilecat.operators.batches import request_batches as assign_batches
from tilecat.session import cut_lineage, folder_exists
from tilecat.sinks.objects import write_objects
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan, key_list_scan
from tilecat.sources.tables import read_table

LOG = logging.getLogger(__name__)


def _registry(spark: SparkSession, root: str) -> tuple[DataFrame, Registry]:
    products = read_table(spark, root, "products")
    return products, Registry.from_frame(products)


# ---------------------------------------------------------------- selection

def product_yaml_filter(spark: SparkSession, root: str) -> DataFrame:
    """Inventory keys ending in ``.yaml`` that start with a product prefix (all buckets)."""
    _, reg = _registry(spark, root)
    return ops.product_yaml_filter(inventory_scan(spark, root), reg)


def dataset_key_filter(spark: SparkSession, root: str) -> DataFrame:
    """Inventory keys that are dataset documents of a product, with its ordinal."""
    _, reg = _registry(spark, root)
    return ops.dataset_key_filter(inventory_scan(spark, root), reg)


def product_match(spark: SparkSession, root: str) -> DataFrame:
    """Registry product of every product YAML key, under the item and the catalog rule."""
    _, reg = _registry(spark, root)
    return ops.product_match(ops.product_yaml_filter(inventory_scan(spark, root), reg), reg)


def catalog_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog directory prefix of every template level of each product YAML key."""
    _, reg = _registry(spark, root)
    return ops.catalog_prefixes(ops.product_yaml_filter(inventory_scan(spark, root), reg), reg)


def catalog_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links of the catalog tree, collection down to item."""
    return ops.catalog_edges(catalog_prefixes(spark, root))


def catalog_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links of every mid-level and leaf catalog."""
    return ops.catalog_links(catalog_edges(spark, root))


def collection_children(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-level catalogs under each collection."""
    return ops.collection_children(catalog_edges(spark, root))


def catalog_parent_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogs that would get more than one parent."""
    return ops.catalog_parent_conflicts(catalog_edges(spark, root))


def catalog_documents(spark: SparkSession, root: str) -> DataFrame:
    """STAC 0.6.0 documents of every mid-level and leaf catalog."""
    products, reg = _registry(spark, root)
    return ops.catalog_documents(catalog_links(spark, root), products, reg, Site.load(spark, root))


def collection_documents(spark: SparkSession, root: str) -> DataFrame:
    """STAC collection documents of every collection."""
    products, reg = _registry(spark, root)
    return ops.collection_documents(collection_children(spark, root), products, reg, Site.load(spark, root))


# ---------------------------------------------------------------- tree

def _documents_from_edges(edges: DataFrame, products: DataFrame, reg: Registry, site: Site) -> DataFrame:
    # Both document kinds read the one aggregation; materialised, it is computed once.
    groups = cut_lineage(ops.catalog_groups(edges))
    catalogs = ops.catalog_documents(ops.catalog_links(edges, groups), products, reg, site)
    collections = ops.collection_documents(ops.collection_children(edges, groups), products, reg, site)
    return ops.tree_documents(collections, catalogs)


def write_tree(docs: DataFrame, output_root: str, error_path: str | None = None) -> dict:
    """Write each document body to its catalog key, children before parents.

    Leaves go first, then mid-level catalogs from the deepest level up, then collections,
    so a reader never sees a parent that links to a child not yet written.
    """
    totals = {"written": 0, "failed": 0}
    objects = docs.select(F.col("catalog_key").alias("key"), "body", "kind",
                          F.size(F.split("catalog_key", "/")).alias("_depth"))
    phases = [objects.filter(F.col("kind") == "leaf")]
    mids = objects.filter(F.col("kind") == "catalog")
    depths = sorted((r._depth for r in mids.select("_depth").distinct().collect()), reverse=True)
    phases += [mids.filter(F.col("_depth") == d) for d in depths]
    phases.append(objects.filter(F.col("kind") == "collection"))
    for phase in phases:
        res = write_objects(phase.select("key", "body"), output_root, error_path)
        totals = {k: totals[k] + res[k] for k in totals}
    return totals


def tree_keys(spark: SparkSession, root: str, list_name: str | None = None, keys: list[str] | None = None,
              bucket: str = DEFAULT_BUCKET, listing: DataFrame | None = None) -> DataFrame:
    """Keys to build a tree from, by precedence: a key-list file, then explicit keys, then the
    whole inventory (all buckets), or ``listing`` in its place."""
    if list_name is not None:
        rows = key_list_scan(spark, root).filter(F.col("list_name") == list_name).select(
            F.lit(bucket).alias("bucket"), "key", F.lit(None).cast("timestamp").alias("last_modified")).distinct()
    elif keys is not None:
        rows = spark.createDataFrame([(bucket, k.strip()) for k in keys], "bucket string, key string").select(
            "bucket", "key", F.lit(None).cast("timestamp").alias("last_modified")).distinct()
    else:
        rows = inventory_scan(spark, root, listing=listing)
    return rows


def catalog_tree_full(spark: SparkSession, root: str, output_root: str | None = None,
                      error_root: str | None = None, list_name: str | None = None,
                      keys: list[str] | None = None, listing: DataFrame | None = None) -> DataFrame:
    """The whole catalog tree of the bucket: one collection, mid-level or leaf document per catalog.

    The keys come from the inventory (or ``listing``, rows of its form), or from a key-list file (``list_name``) or explicit
    ``keys`` when given.  With ``output_root`` every body is written to its catalog key
    (children first); without it the run is dry and only returns the rows.  Keys whose
    templates do not match, and catalogs with more than one parent, are written to
    ``error_root`` when given; they never stop the job.
    """
    products, reg = _registry(spark, root)
    site = Site.load(spark, root)
    prefixes = ops.catalog_prefixes(ops.product_yaml_filter(tree_keys(spark, root, list_name, keys, listing=listing), reg), reg)
    edges = ops.catalog_edges(prefixes)
    docs = _documents_from_edges(edges, products, reg, site)
    if error_root:
        prefixes.filter(F.col("error").isNotNull()).select("bucket", "key", "error").write.mode(
            "errorifexists").parquet(f"{error_root}/template_errors")
        ops.catalog_parent_conflicts(edges).write.mode("errorifexists").parquet(f"{error_root}/parent_conflicts")
    if output_root:
        docs = cut_lineage(docs)
        result = write_tree(docs, output_root, f"{error_root}/write_errors" if error_root else None)
        LOG.info("catalog tree written: %s", result)
    return docs


def default_cutoff(spark: SparkSession, root: str):
    """The start of the month of the latest inventory change: the cut-off of a monthly update."""
    latest = read_table(spark, root, "bucket_inventory").agg(
        F.date_trunc("month", F.max("last_modified")).alias("t")).collect()[0].t
    return latest


def touched_catalogs(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Catalogs an update after ``cutoff`` must rewrite, with the number of changed keys reaching each.

    Without a cut-off the start of the month of the latest inventory change is used.
    """
    products, reg = _registry(spark, root)
    if cutoff is None:
        cutoff = default_cutoff(spark, root)
    new_rows = ops.product_yaml_filter(inventory_scan(spark, root, modified_after=cutoff), reg)
    edges = ops.key_edges(ops.catalog_prefixes(new_rows, reg))
    return (
        edges.select("kind", "prefix", "key").distinct()
        .groupBy("kind", "prefix").agg(F.count(F.lit(1)).alias("new_keys"))
        .select(F.concat(F.col("prefix"), F.lit("/catalog.json")).alias("catalog_key"), "kind", "new_keys")
    )


#: Partitions of a stored edge table, and the most files that one run adds to a partition.
EDGE_BUCKETS, EDGE_FILES = 256, 8


def _edge_bucket() -> Column:
    """The partition that holds all links of a catalog."""
    return F.pmod(F.xxhash64("kind", "prefix"), F.lit(EDGE_BUCKETS)).cast("int")


def add_edges(edges: DataFrame, edge_store: str) -> None:
    """Add links to a stored edge table: Parquet by catalog bucket, where repeated links count once."""
    rows = edges.withColumn("edge_bucket", _edge_bucket())
    (rows.repartition("edge_bucket", F.pmod(F.xxhash64("target"), F.lit(EDGE_FILES)))
     .write.mode("append").partitionBy("edge_bucket").parquet(edge_store))


def stored_edges(spark: SparkSession, edge_store: str, touched: DataFrame | None = None) -> DataFrame:
    """Links of a stored edge table; with ``touched`` catalogs only their partitions are read."""
    rows = spark.read.schema("kind string, prefix string, parent string, target string, edge_bucket int").parquet(edge_store)
    if touched is not None:
        buckets = [r[0] for r in touched.select(_edge_bucket()).distinct().collect()]
        rows = rows.where(F.col("edge_bucket").isin(buckets))
    return rows.select("kind", "prefix", "parent", "target").distinct()


def catalog_tree_incremental(spark: SparkSession, root: str, cutoff=None, edge_store: str | None = None,
                             output_root: str | None = None, mode: str = "merge",
                             listing: DataFrame | None = None, error_root: str | None = None) -> DataFrame:
    """Rewrite only the catalogs that keys changed after ``cutoff`` touch.

    The links that earlier runs left are in the edge table ``edge_store``; the first run makes it from the
    inventory rows up to the cut-off.  Later runs read the rows after the cut-off and the partitions of touched
    catalogs, and add their new links once the catalogs are written.  Without an edge table the old links come
    from the inventory each time.  ``mode='replace'`` renders touched catalogs from the new links only.  Without a
    cut-off the start of the month of the latest inventory change is used.  ``listing`` stands in for the
    inventory table.

    Catalogs that cannot be written go to ``error_root`` when given and are an error: the edge table then stays as
    it was, and a run with the same cut-off makes up for them.
    """
    if mode not in ("merge", "replace"):
        raise ValueError("mode must be 'merge' or 'replace'")
    products, reg = _registry(spark, root)
    site = Site.load(spark, root)
    if cutoff is None:
        cutoff = default_cutoff(spark, root)

    def edges(rows: DataFrame) -> DataFrame:
        return ops.catalog_edges(ops.catalog_prefixes(ops.product_yaml_filter(rows, reg), reg))

    def old_edges() -> DataFrame:
        return edges(inventory_scan(spark, root, listing=listing).filter(F.col("last_modified") <= parse_utc_literal(cutoff)))

    new = cut_lineage(edges(inventory_scan(spark, root, modified_after=cutoff, listing=listing)))
    touched = new.select("kind", "prefix").distinct()
    if edge_store and not folder_exists(spark, edge_store):
        add_edges(old_edges(), edge_store)
    old = stored_edges(spark, edge_store, touched) if edge_store else old_edges()
    merged = new if mode == "replace" else old.unionByName(new).distinct()
    docs = _documents_from_edges(merged.join(touched, ["kind", "prefix"], "left_semi"), products, reg, site)
    if output_root:
        docs = cut_lineage(docs)
        failed = write_tree(docs, output_root, f"{error_root}/write_errors" if error_root else None)["failed"]
        if failed:
            raise OSError(f"{failed} catalogs could not be written below {output_root}")
    if edge_store:
        docs = docs if output_root else cut_lineage(docs)
        add_edges(new.join(old, [new[c].eqNullSafe(old[c]) for c in new.columns], "left_anti"), edge_store)
    return docs


def catalog_inventory_diff(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Catalog documents the tree needs against the ``catalog.json`` objects the bucket holds."""
    needed = catalog_tree_full(spark, root).groupBy("catalog_key").agg(F.min("kind").alias("kind"))
    held = inventory_scan(spark, root).filter((F.col("bucket") == bucket) & ops.is_catalog_object(F.col("key"))).select(
        F.col("key").alias("catalog_key")).distinct().withColumn("_held", F.lit(True))
    joined = needed.withColumn("_needed", F.lit(True)).join(held, "catalog_key", "full_outer")
    status = (F.when(F.col("_needed") & F.col("_held"), F.lit("present"))
              .when(F.col("_needed"), F.lit("missing")).otherwise(F.lit("stale")))
    return joined.select("catalog_key", status.alias("status"), F.col("kind"))


def catalog_root_paths(spark: SparkSession, root: str) -> DataFrame:
    """Parent chain of every leaf catalog up to the root catalog.

    The chain follows ``parent_href`` with one join per tree level.  It stops at the root
    catalog, at a parent that is no document (``reaches_root`` false), or at the first
    repeated href (a cycle).  Every step adds a new href to a path, so the walk ends.
    """
    site = Site.load(spark, root)
    docs = catalog_tree_full(spark, root)
    nodes = cut_lineage(
        docs.select(F.element_at("link_hrefs", 1).alias("href"), F.col("parent_href").alias("next"))
        .groupBy("href").agg(F.min("next").alias("next")).withColumn("_doc", F.lit(True)))
    active = docs.filter(F.col("kind") == "leaf").select(
        "catalog_key", F.array(F.element_at("link_hrefs", 1)).alias("path"),
        F.col("parent_href").alias("cur"), F.lit(0).alias("depth"))
    root_href = F.lit(site.root_catalog)
    finished = []
    while True:
        step = active.join(nodes, active["cur"] == nodes["href"], "left")
        state = (F.when(F.col("cur").isNull(), F.lit("no_parent"))
                 .when(F.col("cur") == root_href, F.lit("root"))
                 .when(F.array_contains("path", F.col("cur")), F.lit("cycle"))
                 .when(F.col("_doc").isNull(), F.lit("dead_end"))
                 .otherwise(F.lit("continue")))
        appended = F.col("cur").isNotNull()
        step = cut_lineage(step.select(
            "catalog_key",
            F.when(appended, F.concat("path", F.array("cur"))).otherwise(F.col("path")).alias("path"),
            F.when(appended, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            state.alias("state"), "next"))
        finished.append(step.filter(F.col("state") != "continue").select(
            "catalog_key", "path", "depth", (F.col("state") == "root").alias("reaches_root")))
        active = step.filter(F.col("state") == "continue").select(
            "catalog_key", "path", F.col("next").alias("cur"), "depth")
        if active.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("catalog_key", "path", F.col("depth").cast("int"), "reaches_root")


# ---------------------------------------------------------------- inventory reports

def inventory_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes and modification range per bucket, product and file kind."""
    _, reg = _registry(spark, root)
    inv = inventory_scan(spark, root)
    key = F.col("key")
    kind = (
        F.when(ops.dataset_key_test(key, reg), F.lit("dataset_yaml"))
        .when(F.endswith(key, F.lit("_STAC.json")), F.lit("item"))
        .when(base_name(key) == "catalog.json", F.lit("catalog"))
        .when(F.endswith(key, F.lit(".tif")) | F.endswith(key, F.lit(".tiff")) | F.endswith(key, F.lit(".TIF")),
              F.lit("raster"))
        .otherwise(F.lit("other"))
    )
    return (
        inv.select("bucket", reg.name_of(reg.item_ordinal(key)).alias("product"), kind.alias("kind"), "size",
                   "last_modified")
        .groupBy("bucket", "product", "kind")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"),
             F.count(F.when(F.col("size").isNull(), 1)).alias("null_sizes"),
             F.min("last_modified").alias("first_modified"), F.max("last_modified").alias("last_modified"))
    )


def item_paths(spark: SparkSession, root: str) -> DataFrame:
    """Object key and absolute URL of the STAC item of every dataset key."""
    site = Site.load(spark, root)
    keys = dataset_key_filter(spark, root)
    ik = item_key(F.col("key"))
    return keys.select("bucket", "key", ik.alias("item_key"), site.href(ik).alias("item_href"))


def parent_key_expr(reg: Registry, key, ordinal):
    rendered = reg.last_template_prefix(key, ordinal)
    return F.when(rendered.isNotNull(), F.concat(rendered, F.lit("/catalog.json")))


def item_parent(spark: SparkSession, root: str) -> DataFrame:
    """Leaf catalog that must list each dataset's item, from its product's last key template."""
    _, reg = _registry(spark, root)
    keys = ops.dataset_key_filter(inventory_scan(spark, root), reg).select("bucket", "key")
    keys = keys.withColumn("product_ordinal", reg.item_ordinal(F.col("key")))
    pk = parent_key_expr(reg, F.col("key"), F.col("product_ordinal"))
    return keys.select("bucket", "key", "product_ordinal", pk.alias("parent_key"),
                       F.when(pk.isNull(), F.lit("catalog template does not match the key")).alias("error"))


def _dataset_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Inventory rows and its dataset keys with their item keys and modification times."""
    _, reg = _registry(spark, root)
    inv = inventory_scan(spark, root)
    datasets = inv.filter(ops.dataset_key_test(F.col("key"), reg)).select(
        "bucket", "key", item_key(F.col("key")).alias("item_key"), "last_modified")
    return inv, datasets


def unconverted_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Dataset YAML objects whose STAC item is not in the same bucket: backfill candidates."""
    inv, datasets = _dataset_rows(spark, root)
    held = inv.select("bucket", F.col("key").alias("item_key"))
    return datasets.join(held, ["bucket", "item_key"], "left_anti").select("bucket", "key", "item_key", "last_modified")


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """STAC item objects whose dataset YAML is no longer in the same bucket."""
    inv = inventory_scan(spark, root)
    items = inv.filter(F.endswith("key", F.lit("_STAC.json"))).select(
        "bucket", F.col("key").alias("item_key"),
        F.concat(F.expr("substring(key, 1, length(key) - 10)"), F.lit(".yaml")).alias("expected_yaml"))
    held = inv.select("bucket", F.col("key").alias("expected_yaml"))
    return items.join(held, ["bucket", "expected_yaml"], "left_anti").select("bucket", "item_key", "expected_yaml")


# ---------------------------------------------------------------- batches, clean-up, backfill

def request_batches(spark: SparkSession, root: str, batch_size: int = 10) -> DataFrame:
    """Product YAML keys split into numbered request groups of at most ``batch_size`` keys."""
    return assign_batches(product_yaml_filter(spark, root).select("bucket", "key").distinct(), batch_size)


def stale_catalog_select(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET, prefix: str = "",
                         mode: str = "prefix", listing: DataFrame | None = None) -> DataFrame:
    """``catalog.json`` objects of ``bucket`` under ``prefix`` that a clean-up would delete.

    ``mode='prefix'`` needs the key to start with the prefix; ``'substring'`` to contain it.
    """
    if mode not in ("prefix", "substring"):
        raise ValueError("mode must be 'prefix' or 'substring'")
    inv = inventory_scan(spark, root, listing=listing).filter(F.col("bucket") == bucket)
    key = F.col("key")
    match = F.startswith(key, F.lit(prefix)) if mode == "prefix" else F.contains(key, F.lit(prefix))
    return inv.filter(ops.is_catalog_object(key) & match).select("bucket", "key").distinct()


def stale_catalog_cleanup(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET, prefix: str = "",
                          mode: str = "prefix", batch_size: int = 1000, delete_batch=None,
                          failure_path: str | None = None, listing: DataFrame | None = None) -> DataFrame:
    """Plan (and optionally apply) bulk deletion of stale ``catalog.json`` objects.

    The plan assigns every selected key to a request batch of at most ``batch_size`` keys,
    the last partial batch included.  Without ``delete_batch`` nothing is deleted and the plan
    is returned.  With it, one request per batch is sent from the executors:
    ``delete_batch(bucket, keys) -> failed_keys``; failed keys are written to ``failure_path``.
    """
    plan = assign_batches(stale_catalog_select(spark, root, bucket, prefix, mode, listing), batch_size)
    if delete_batch is not None:
        failures = apply_batches(plan, delete_batch)
        if failure_path:
            failures.write.mode("append").parquet(failure_path)
        else:
            n = failures.count()
            if n:
                LOG.warning("%d keys could not be deleted", n)
    return plan


def apply_batches(plan: DataFrame, send_batch) -> DataFrame:
    """Send one request per ``batch_no`` group; returns the keys whose request failed."""
    grouped = plan.groupBy("bucket", "batch_no").agg(F.sort_array(F.collect_list(F.struct("position", "key"))).alias(
        "items"))

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out_b, out_n, out_k, out_e = [], [], [], []
            for bucket, batch_no, items in zip(pdf["bucket"], pdf["batch_no"], pdf["items"]):
                keys = [it["key"] for it in items]
                try:
                    failed = list(send_batch(bucket, keys) or [])
                    err = "request reported failure"
                except Exception as exc:
                    failed, err = keys, f"{type(exc).__name__}: {exc}"
                for k in failed:
                    out_b.append(bucket), out_n.append(batch_no), out_k.append(k), out_e.append(err)
            yield pd.DataFrame({"bucket": out_b, "batch_no": out_n, "key": out_k, "error": out_e})

    return grouped.mapInPandas(run, "bucket string, batch_no bigint, key string, error string")


def encode_bodies(keys: DataFrame) -> DataFrame:
    """Synthetic object-created message body of each (bucket, key)."""
    def js(c):
        return F.expr(f"substring(to_json(array({c})), 2, length(to_json(array({c}))) - 2)")

    body = F.concat(F.lit('{"Records": [{"s3": {"bucket": {"name": '), js("bucket"),
                    F.lit('}, "object": {"key": '), js("_enc"), F.lit("}}}]}"))
    return keys.withColumn("_enc", encode_event_key(F.col("key"))).select("bucket", "key", body.alias("body"))


def event_encode(spark: SparkSession, root: str) -> DataFrame:
    """Object-created message body for every product YAML key."""
    return encode_bodies(product_yaml_filter(spark, root).select("bucket", "key"))


def catalog_backfill_messages(spark: SparkSession, root: str, list_name: str | None = None, cutoff=None,
                              bucket: str = DEFAULT_BUCKET, queue_dir: str | None = None,
                              listing: DataFrame | None = None) -> DataFrame:
    """One object-created message per selected dataset key, in batches of ten.

    With ``list_name`` the keys are the ``.yaml`` lines of that key list; otherwise the product
    YAML keys of ``bucket`` modified after ``cutoff`` (all when None).  With ``queue_dir`` each
    batch is written as one JSON-lines file into the folder the item stream reads; failed
    writes are logged and kept, they do not stop the run.
    """
    if list_name is not None:
        keys = key_list_scan(spark, root).filter(
            (F.col("list_name") == list_name) & F.endswith("key", F.lit(".yaml"))).select(
            F.lit(bucket).alias("bucket"), "key")
    else:
        _, reg = _registry(spark, root)
        keys = ops.product_yaml_filter(inventory_scan(spark, root, modified_after=cutoff, listing=listing), reg).filter(
            F.col("bucket") == bucket).select("bucket", "key")
    keys = keys.distinct()
    msgs = assign_batches(keys, 10).join(encode_bodies(keys), ["bucket", "key"]).select(
        "bucket", "key", "body", "batch_no", "position")
    if queue_dir:
        write_queue_batches(msgs, queue_dir)
    return msgs


def write_queue_batches(msgs: DataFrame, queue_dir: str, run_id: str | None = None) -> dict:
    """Write each message batch as one JSON-lines file of queue messages into ``queue_dir``."""
    import uuid

    run = run_id or uuid.uuid4().hex[:12]
    now = F.current_timestamp()
    lines = msgs.select(
        "batch_no", "position",
        F.to_json(F.struct(
            F.concat(F.lit(run + "-"), F.col("batch_no").cast("string"), F.lit("-"),
                     F.col("position").cast("string")).alias("message_id"),
            now.alias("sent_at"), now.alias("received_at"), F.lit(1).alias("receive_count"),
            F.col("body"))).alias("line"))
    files = lines.groupBy("batch_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "line"))), lambda s: s["line"]),
                     "\n").alias("body"))
    files = files.select(F.format_string(f"backfill-{run}-%012d.json", F.col("batch_no")).alias("key"), "body")
    result = write_objects(files, queue_dir)
    if result["failed"]:
        LOG.warning("%d message batches could not be queued", result["failed"])
    return result


# ---------------------------------------------------------------- maintenance reports

def outdated_items(spark: SparkSession, root: str) -> DataFrame:
    """STAC items older than their dataset YAML in the same bucket: candidates for regeneration."""
    inv, datasets = _dataset_rows(spark, root)
    items = inv.select("bucket", F.col("key").alias("item_key"), F.col("last_modified").alias("item_modified"))
    return datasets.withColumnRenamed("last_modified", "yaml_modified").join(items, ["bucket", "item_key"]).filter(
        F.col("yaml_modified") > F.col("item_modified")).select(
        "bucket", "key", "item_key", "yaml_modified", "item_modified")


def inventory_growth(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per bucket, product and month of last modification (UTC)."""
    from tilecat.sources.reports import utc_date

    _, reg = _registry(spark, root)
    inv = inventory_scan(spark, root)
    return inv.select(
        "bucket", reg.name_of(reg.item_ordinal(F.col("key"))).alias("product"),
        F.trunc(utc_date(F.col("last_modified")), "month").alias("month"), "size",
    ).groupBy("bucket", "product", "month").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"))
