"""Odd input next to good input: every good row stays and no single row stops a job."""

from __future__ import annotations

import base64
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_items import DOC
from tilecat.operators.usage import gigabytes, spatial_id, tile_centroids
from tilecat.plans import items, monitoring
from tilecat.plans.monitoring import durations
from tilecat.session import finished_tries, read_finished, write_once
from tilecat.sources.dataset_docs import decode_document
from tilecat.sources.reports import archive_pages, flatten_reports

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_report_entries_are_read_one_by_one(spark):
    body = '{"Files": {"a.tif": [1, "2"], "b.tif": 7, "c.tif": null, "d.tif": ["n/a", 4.5]}}'
    pages = spark.createDataFrame([("stats/month/202401.json", "month", NOW, 1, body)],
                                  "report_key string, period_kind string, fetched_at timestamp, page_id long, body string")
    rows = {r.folder: (r.hits, r.bytes) for r in flatten_reports(pages).collect()}
    assert rows == {"a.tif": (1, 2), "b.tif": (None, None), "c.tif": (None, None), "d.tif": (None, None)}


def test_short_directory_names_have_no_spatial_id(spark):
    df = spark.createDataFrame([("L2/sentinel-2-nrt/NBAR/f.tif",), ("hltc/a/b_c_d.tif",)], "folder string")
    assert [r[0] for r in df.select(spatial_id(F.col("folder"))).collect()] == [None, "d.tif"]


def test_gigabytes_are_exact_for_large_sums(spark):
    sizes = [0, 4_999_999, 5_000_000, 10 ** 16 + 4_999_999, 10 ** 17 + 5_000_000]
    df = spark.createDataFrame([(b,) for b in sizes], "b long")
    assert [int(r[0] * 100) for r in df.select(gigabytes(F.col("b"))).collect()] == [(b + 5_000_000) // 10_000_000 for b in sizes]


def test_flat_tile_has_no_centroid_text(spark):
    ring = [[1.0, 1.0], [2.0, 2.0], [1.0, 1.0]]
    df = spark.createDataFrame([("albers", 1, 1, "1,1", ring)],
                               "grid_name string, feature_no long, ordinal long, name string, ring array<array<double>>")
    row = tile_centroids(df).first()
    assert (row.lat2, row.lon2) == (None, None)


def test_yaml_scalars_stay_as_written():
    doc = DOC.replace("BS:", "01:").replace("NPV:", "no:").replace("y: -2300000.0", "y: -2.3e6")
    rec = decode_document(doc)
    assert rec["error"] is None and set(rec["bands"]) == {"01", "no", "PV", "UE"}
    assert rec["geo_ref_points"][0] == [-500000.0, -2300000.0]
    assert decode_document(DOC.replace("id: 1111", "id: !!int abc 1111"))["error"].startswith("malformed YAML")


def test_log_tail_cut_inside_a_character(spark):
    log = b"\xa9 app line\nREPORT RequestId: 1\tDuration: 12.5 ms\tBilled Duration: 100 ms\t\n"
    df = spark.createDataFrame([("i", "f", 128, base64.b64encode(log).decode())],
                               "invocation_id string, function_name string, memory_mb int, log string")
    assert durations(df).first()[3:] == (12.5, 100.0)


def test_a_batch_counts_once_and_crashed_tries_do_not(spark, tmp_root):
    table, part = os.path.join(tmp_root, "t"), "batch_id=3"
    one = spark.range(3)
    one.write.parquet(f"{table}/{part}/try=0")
    os.remove(f"{table}/{part}/try=0/_SUCCESS")  # as a crash before the end leaves it
    assert not finished_tries(spark, table) and read_finished(spark, table, "id long, batch_id int").count() == 0
    assert write_once(one, table, part) and not write_once(one, table, part)
    assert sorted(map(tuple, read_finished(spark, table).collect())) == [(0, 3), (1, 3), (2, 3)]


def test_archived_pages_come_back(spark, tmp_root):
    pages = spark.createDataFrame([("month", "202401", i, "x") for i in range(40)],
                                  "period_kind string, period string, page_id long, body string")
    archive_pages(pages, f"{tmp_root}/archive")
    archive_pages(pages, f"{tmp_root}/archive")
    assert spark.read.parquet(f"{tmp_root}/archive").count() == 40


def test_documents_are_parsed_in_one_step(spark, sf001):
    jobs = [items.item_footprint, items.reproject_footprint, items.item_datetime, items.item_bbox, items.item_assets,
            items.duplicate_dataset_ids, monitoring.nrt_layer_freshness, monitoring.layer_freshness_report]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, job.__name__


def test_stray_percent_signs_stay_and_the_rest_is_decoded(spark):
    from tilecat.functions.urls import decode_event_key, decode_listing_key

    df = spark.createDataFrame([("a+b%20c 100%_x%C3%A9.yaml%",), ("%%41%zz+",), (None,)], "k string")
    got = [tuple(r) for r in df.select(decode_event_key(F.col("k")), decode_listing_key(F.col("k"))).collect()]
    assert got == [("a b c 100%_xé.yaml%", "a+b c 100%_xé.yaml%"), ("%A%zz ", "%A%zz+"), (None, None)]


def test_layers_nested_thousands_deep(spark):
    from tilecat.sources.capabilities import parse_layers

    text = "<C><G><Layer><Title>0</Title>" + "".join(f"<Layer><Title>{i}</Title>" for i in range(1, 5000)) + "</Layer>" * 5000 + "</G></C>"
    layers = parse_layers(text)["layers"]
    assert len(layers) == 4999 and [x["depth"] for x in layers] == list(range(1, 5000))
    assert [x["parent_title"] for x in layers] == [str(i) for i in range(4999)]
    siblings = "<C><Layer><Layer><Name>a</Name><Layer><Name>b</Name></Layer></Layer><Layer><Name>c</Name></Layer></Layer></C>"
    assert [(x["name"], x["depth"], x["parent_index"]) for x in parse_layers(siblings)["layers"]] == [("a", 1, None), ("b", 2, 0), ("c", 1, None)]


def test_quotes_in_published_csv_are_doubled(spark, tmp_root):
    import csv

    from tilecat.sinks.csv import publish_single_csv

    rows = [('say "hi", there', " "), ("back\\slash", "two\nlines"), ('"', "")]
    path = publish_single_csv(spark.createDataFrame(rows, "a string, b string").coalesce(1), f"{tmp_root}/x.csv", ["a", "b"], f"{tmp_root}/p")
    with open(path, newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("a", "b"), *rows]
    with pytest.raises(FileExistsError):
        publish_single_csv(spark.range(1), path, ["id"], f"{tmp_root}/q")
    assert not os.path.exists(f"{tmp_root}/q")
