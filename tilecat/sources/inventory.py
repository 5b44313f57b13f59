"""Bucket inventory and backfill key lists."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.times import parse_utc, parse_utc_literal
from tilecat.functions.urls import decode_listing_key
from tilecat.session import spread
from tilecat.sources.tables import read_table

DEFAULT_BUCKET = "tilearchive-public"


def scan_inventory(inventory: DataFrame) -> DataFrame:
    """One row per distinct (bucket, decoded key); ``raw_key`` keeps the key as listed.

    Listing rows that agree on bucket and key are copies of one object, so de-duplication is a
    keys-only hash aggregate.
    """
    rows = inventory.select(
        "bucket", decode_listing_key(F.col("key")).alias("key"), F.col("key").alias("raw_key"), "size",
        "last_modified")
    # Partitioned on (bucket, key): the de-duplication and later per-key steps share one shuffle.
    return spread(rows, "bucket", "key").distinct()


def inventory_scan(spark: SparkSession, root: str, modified_after=None, listing: DataFrame | None = None) -> DataFrame:
    """Typed inventory rows with decoded keys, from the inventory table or from ``listing`` when given.

    ``modified_after`` keeps objects modified strictly after that time; it is applied to the
    listing rows before de-duplication (copies are identical), so it reaches the Parquet scan.
    """
    rows = read_table(spark, root, "bucket_inventory") if listing is None else listing
    if modified_after is not None:
        rows = rows.filter(F.col("last_modified") > parse_utc_literal(modified_after))
    return scan_inventory(rows)


#: Inventory manifest column names and the table columns they map to.
MANIFEST_COLUMNS = {
    "Bucket": "bucket",
    "Key": "key",
    "Size": "size",
    "LastModifiedDate": "last_modified",
    "ETag": "e_tag",
    "StorageClass": "storage_class",
}
MANIFEST = "sourceBucket string, fileSchema string, files array<struct<key: string>>"


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The one row of a listing's manifest: its bucket, column order and data files."""
    return spark.read.schema(MANIFEST).option("multiLine", "true").json(manifest_path)


def read_inventory_manifest(spark: SparkSession, manifest_path: str, files_root: str) -> DataFrame:
    """Listing rows from a bucket inventory delivered as a manifest of CSV files.

    The manifest (JSON) names the CSV column order in ``fileSchema`` and the data files in
    ``files[].key``, relative to ``files_root``.  The CSV files are read in parallel with an
    explicit all-text schema in that column order, then typed; gzip files are read as such.
    Returns the columns of the inventory table (unknown manifest columns are dropped).  Files
    without a bucket column list the manifest's bucket; a missing file is an error at once.
    """
    manifest = read_manifest(spark, manifest_path)
    info = manifest.select("sourceBucket", "fileSchema").collect()[0]
    names = [c.strip() for c in info.fileSchema.split(",")]
    files = [r.key for r in manifest.select(F.explode("files.key").alias("key")).collect()]
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    raw = spark.read.schema(schema).option("header", "false").option("escape", '"').csv(
        [f"{files_root.rstrip('/')}/{k}" for k in files])
    cols = {MANIFEST_COLUMNS[n]: F.col(f"c{i}") for i, n in enumerate(names) if n in MANIFEST_COLUMNS}
    typed = {
        "bucket": cols.get("bucket", F.lit(info.sourceBucket)), "key": cols.get("key"),
        "size": cols["size"].try_cast("bigint") if "size" in cols else None,
        "last_modified": parse_utc(cols["last_modified"]) if "last_modified" in cols else None,
        "e_tag": cols.get("e_tag"), "storage_class": cols.get("storage_class"),
    }
    return raw.select(*[(v if v is not None else F.lit(None).cast(t)).alias(k) for (k, v), t in zip(
        typed.items(), ["string", "string", "bigint", "timestamp", "string", "string"])])


def filter_modified_since(rows: DataFrame, cutoff=None) -> DataFrame:
    """Rows modified strictly after ``cutoff`` (a zone-less cut-off means UTC); None keeps all."""
    if cutoff is None:
        return rows
    return rows.filter(F.col("last_modified") > parse_utc_literal(cutoff))


def modified_since(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Inventory objects modified strictly after ``cutoff``; without a cut-off, all of them."""
    return inventory_scan(spark, root, modified_after=cutoff).select("bucket", "key", "last_modified")


def _trim_outer(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def scan_key_lists(key_lists: DataFrame, list_prefix: str = "backfill/contents-") -> DataFrame:
    """Keys of backfill content files, one per non-blank line, outer white space trimmed."""
    rows = key_lists.filter(F.startswith("list_name", F.lit(list_prefix)))
    rows = rows.distinct()
    return (
        rows.select("list_name", "line_no", _trim_outer(F.col("line")).alias("key"))
        .filter(F.col("key") != "")
    )


def key_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """Backfill key files read into keys."""
    return scan_key_lists(read_table(spark, root, "key_lists"))


def glob_to_regex(pattern: str) -> str:
    """``*`` is any text including ``/``, ``?`` one character; everything else is literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch) if not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + "$"


def listing_to_keys(key_lists: DataFrame, bucket: str = DEFAULT_BUCKET, prefix: str = "",
                    pattern: str = "*.yaml") -> DataFrame:
    """Object-URL listing lines to bare keys of one bucket; other lines get a reject reason."""
    rows = key_lists.filter(F.startswith("list_name", F.lit("backfill/listing-"))).distinct()
    line = _trim_outer(F.col("line"))
    head = f"s3://{bucket}/"
    rest = F.substring(line, len(head) + 1, 1 << 30)
    accepted = F.startswith(line, F.lit(head)) & F.startswith(rest, F.lit(prefix)) & rest.rlike(glob_to_regex(pattern))
    reject = (
        F.when(accepted, F.lit(None))
        .when(F.startswith(line, F.lit(head)), F.lit("no_match"))
        .when(F.startswith(line, F.lit("s3://")), F.lit("other_bucket"))
        .otherwise(F.lit("not_url"))
    )
    return rows.select(
        "list_name", "line_no",
        F.when(accepted, rest).alias("key"),
        reject.cast("string").alias("reject"),
    )


def url_to_key(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET, prefix: str = "",
               pattern: str = "*.yaml") -> DataFrame:
    """Listing lines (``s3://bucket/key``) turned into bare keys, rejects set aside with a reason."""
    return listing_to_keys(read_table(spark, root, "key_lists"), bucket, prefix, pattern)
