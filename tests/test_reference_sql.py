"""Every query that has reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck, duck_rows, spark_rows
from tilecat.plans import catalog, items, monitoring, usage
from tilecat.plans.sql import reference_sql, reference_sql_all
from tilecat.sources import capabilities, dataset_docs, inventory, reports

JOBS = {
    "inventory_scan": inventory.inventory_scan,
    "modified_since": inventory.modified_since,
    "key_list_scan": inventory.key_list_scan,
    "url_to_key": inventory.url_to_key,
    "product_yaml_filter": catalog.product_yaml_filter,
    "dataset_key_filter": catalog.dataset_key_filter,
    "product_match": catalog.product_match,
    "catalog_prefixes": catalog.catalog_prefixes,
    "catalog_edges": catalog.catalog_edges,
    "catalog_links": catalog.catalog_links,
    "collection_children": catalog.collection_children,
    "catalog_parent_conflicts": catalog.catalog_parent_conflicts,
    "touched_catalogs": catalog.touched_catalogs,
    "catalog_inventory_diff": catalog.catalog_inventory_diff,
    "item_parent": catalog.item_parent,
    "item_paths": catalog.item_paths,
    "unconverted_datasets": catalog.unconverted_datasets,
    "orphan_items": catalog.orphan_items,
    "stale_catalog_select": catalog.stale_catalog_select,
    "inventory_product_summary": catalog.inventory_product_summary,
    "outdated_items": catalog.outdated_items,
    "inventory_growth": catalog.inventory_growth,
    "event_encode": catalog.event_encode,
    "event_decode": items.event_decode,
    "event_latency_stats": items.event_latency_stats,
    "report_snapshot_archive": reports.report_snapshot_archive,
    "usage_report_scan": reports.usage_report_scan,
    "report_periods": reports.report_periods,
    "raster_filter": usage.raster_filter,
    "completed_months": usage.completed_months,
    "usage_monthly": usage.usage_monthly,
    "usage_product": usage.usage_product,
    "tile_index": usage.tile_index,
    "usage_spatial_id": usage.usage_spatial_id,
    "usage_lat_lon": usage.usage_lat_lon,
    "usage_format": usage.usage_format,
    "tile_grid_scan": usage.tile_grid_scan,
    "tile_centroid": usage.tile_centroid,
    "usage_geolocate": usage.usage_geolocate,
    "tile_usage_totals": usage.tile_usage_totals,
    "usage_by_product_month": usage.usage_by_product_month,
    "usage_month_over_month": usage.usage_month_over_month,
    "invocation_durations": monitoring.invocation_durations,
    "invocation_cost_report": monitoring.invocation_cost_report,
    "dataset_yaml_scan": dataset_docs.dataset_yaml_scan,
    "wms_layer_scan": capabilities.wms_layer_scan,
}

NAMES = sorted(reference_sql_all())


def test_every_sql_has_a_job():
    assert set(NAMES) <= set(JOBS), set(NAMES) - set(JOBS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = JOBS[name](spark, root)
    cols = df.columns
    assert_same(duck_rows(duck(root), reference_sql(name), cols), spark_rows(df, cols), f"{name}@{which}")
