"""Item conversion, usage report and layer freshness straight from the archive's own files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.plans.items import corpus_items
from tilecat.plans.monitoring import freshness
from tilecat.plans.usage import monthly_report
from tilecat.session import cut_lineage
from tilecat.sources.capabilities import scan_layers
from tilecat.sources.files import capability_files, document_files, grid_files, report_files, unreadable_files
from tilecat.sources.reports import newest_good_snapshots


def file_jobs(spark: SparkSession, files_root: str, tables_root: str, rejects_path: str | None = None) -> DataFrame:
    """What the three jobs make of the files below ``files_root`` (see :mod:`tilecat.sources.files`).

    One row for each dataset (``job`` 'item': bucket, key, id), monthly download row ('usage': month, file,
    hits with latitude and longitude) and map layer ('layer': fetch, layer number, latest time).  Products and
    site settings come from the tables.  Files that cannot be read as their kind go to ``rejects_path`` with a
    reason.
    """
    items = corpus_items(document_files(spark, files_root), Registry.load(spark, tables_root), Site.load(spark, tables_root))
    layers, failed = scan_layers(capability_files(spark, files_root))
    if rejects_path:
        items = cut_lineage(items.select("bucket", "key", "id", "error"))
        unread = items.where(F.col("error").rlike("^(malformed YAML|document is|dataset document)"))
        unread.select(F.concat_ws("/", F.lit("objects"), "bucket", "key").alias("path"), F.col("error").alias("reason")).union(
            failed.select(F.format_string("capabilities/%s/%d.xml", "service", "fetch_id"), "reason")).union(
            unreadable_files(spark, files_root)).write.mode("errorifexists").parquet(rejects_path)
    pages = newest_good_snapshots(report_files(spark, files_root))
    counts = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("hits", "lat", "lon")])
    rows = [
        items.select(F.lit("item").alias("job"), F.col("bucket").alias("source"), "key", F.col("id").alias("value")),
        monthly_report(pages, grid_files(spark, files_root)).select(F.lit("usage"), "month", "folder", counts),
        freshness(layers).select(F.lit("layer"), F.col("fetch_id").cast("string"), F.col("layer_index").cast("string"), "latest"),
    ]
    return rows[0].union(rows[1]).union(rows[2])
