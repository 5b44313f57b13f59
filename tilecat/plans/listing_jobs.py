"""Catalog update, message backfill and clean-up started from a bucket listing's manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.plans import catalog
from tilecat.session import cut_lineage
from tilecat.sources.inventory import read_inventory_manifest, read_manifest


def listing_jobs(spark: SparkSession, root: str, manifest_path: str, files_root: str, prefix: str, cutoff=None,
                 output_root: str | None = None, queue_dir: str | None = None, delete_batch=None) -> DataFrame:
    """The distinct keys that each job writes (``catalog``), sends (``message``) or deletes (``delete``).

    Products and site settings come from ``root``, all objects from the manifest's files.  With a
    ``cutoff`` only keys modified after it count for catalogs and messages.  Catalogs are written
    to ``output_root``, messages to ``queue_dir``, and stale catalogs under ``prefix`` go to
    ``delete_batch``; a job without its argument is a dry run.  All files are read before any job
    starts, so a missing one stops the run before it has an effect.
    """
    listing = cut_lineage(read_inventory_manifest(spark, manifest_path, files_root))
    bucket = read_manifest(spark, manifest_path).first().sourceBucket
    if cutoff is None:
        documents = catalog.catalog_tree_full(spark, root, output_root, listing=listing)
    else:
        documents = catalog.catalog_tree_incremental(spark, root, cutoff, output_root=output_root, listing=listing)
    messages = catalog.catalog_backfill_messages(spark, root, cutoff=cutoff, bucket=bucket, queue_dir=queue_dir,
                                                 listing=listing)
    stale = catalog.stale_catalog_cleanup(spark, root, bucket, prefix, delete_batch=delete_batch, listing=listing)
    jobs = {"catalog": documents.select(F.col("catalog_key").alias("key")), "message": messages.select("key"),
            "delete": stale.select("key")}
    parts = [keys.distinct().select(F.lit(job).alias("job"), "key") for job, keys in jobs.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
