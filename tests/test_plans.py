"""Plan shape: no cartesian products, no row-at-a-time Python, filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from tilecat.plans import catalog, items, monitoring, usage
from tilecat.sources import inventory, reports

JOBS = [catalog.catalog_tree_full, catalog.catalog_links, catalog.inventory_product_summary, items.event_decode,
        items.stac_items_from_corpus, usage.usage_monthly_report, usage.usage_geolocate, reports.usage_report_scan,
        monitoring.layer_freshness_report, monitoring.invocation_cost_report, catalog.request_batches]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_and_no_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_cut_off_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(inventory.modified_since(spark, sf001, cutoff="2024-01-01T00:00:00Z"))
    assert "PushedFilters: [IsNotNull(last_modified), GreaterThan(last_modified" in plan


def test_monitoring_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(monitoring.invocation_durations(spark, sf001))
    assert "invoked_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


JVM_ONLY = [catalog.catalog_tree_full, catalog.catalog_tree_incremental, catalog.touched_catalogs,
            catalog.inventory_product_summary, catalog.request_batches, catalog.event_encode,
            items.event_decode, usage.usage_monthly_report, usage.tile_usage_totals, usage.usage_month_over_month,
            reports.report_snapshot_archive, monitoring.invocation_cost_report]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_jobs_without_documents_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan
