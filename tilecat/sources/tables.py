"""Explicit schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Spark DDL of every input table, as stored in ``<root>/<name>.parquet``.
SCHEMAS = {
    "products": (
        "ordinal bigint, name string, prefix string, description string, catalog_structure array<string>, "
        "product_suite string, extent struct<spatial: array<double>, temporal: array<string>>, "
        "keywords array<string>, version string, "
        "providers array<struct<name: string, url: string, roles: array<string>>>"
    ),
    "site_config": (
        "domain string, root_catalog string, homepage string, contact_name string, "
        "license struct<name: string, short_name: string, copyright: string>, "
        "default_extent struct<spatial: array<double>, temporal: array<string>>"
    ),
    "bucket_inventory": (
        "bucket string, key string, size bigint, last_modified timestamp, e_tag string, storage_class string"
    ),
    "dataset_docs": "bucket string, key string, body string",
    "object_events": (
        "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string"
    ),
    "access_reports": (
        "report_key string, period_kind string, period string, fetched_at timestamp, http_status int, "
        "page_id bigint, body string"
    ),
    "tile_grid": (
        "grid_name string, feature_no bigint, properties struct<label: string, MGRS: string>, "
        "geometry struct<type: string, coordinates: array<array<array<double>>>>"
    ),
    "capabilities": (
        "fetch_id bigint, service string, url string, fetched_at timestamp, http_status int, document string"
    ),
    "invocation_logs": (
        "invocation_id string, function_name string, memory_mb int, invoked_at timestamp, log string"
    ),
    "key_lists": "list_name string, line_no bigint, line string",
    "catalog_objects": "bucket string, key string, body string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
