"""Jobs on raw files; the files are made up for the test, some of them deliberately damaged."""

from __future__ import annotations

import json
import os

import pytest

from tests.test_items import DOC
from tilecat.plans.file_jobs import file_jobs
from tilecat.sources import files
from tilecat.sources.tables import SCHEMAS

LAYERS = "<C><Layer><Title>all</Title><Layer><Name>a é</Name><Dimension name='time'>2024-01-01,2024-04-30</Dimension></Layer></Layer></C>"
KEY = "test-prefix/dir/x_1/y_2/made up é%20.yaml"


@pytest.fixture()
def archive(spark, tmp_root):
    product = (0, "fc", "test-prefix/dir", None, ["x_{x}", "x_{x}/y_{y}"], None, None, None, None, None)
    spark.createDataFrame([product], SCHEMAS["products"]).write.parquet(f"{tmp_root}/products.parquet")
    site = ("https://x.org", "https://x.org/catalog.json", "https://x.org", "me", None, None)
    spark.createDataFrame([site], SCHEMAS["site_config"]).write.parquet(f"{tmp_root}/site_config.parquet")
    tile = {"type": "Feature", "properties": {"label": "1,2"}, "geometry": {
        "type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}}
    page = {"Files": {"WOfS/x_1/y_2/a.tif": ["7", 5]}}
    contents = {
        f"objects/b/{KEY}": DOC, "objects/b/test-prefix/dir/x_1/y_2/broken.yaml": "a: [", "objects/b/notes.txt": "no document",
        "reports/month/202401/20240131T000000.000000Z/1.json": json.dumps({"Files": {"WOfS/old.tif": [1, 1]}}),
        "reports/month/202401/20240201T000000.000001Z/1.json": json.dumps(page),
        "reports/month/202401/20240201T000000.000001Z/2.json": "<html>",
        "reports/month/202402/20240301T000000.000000Z/1.json": json.dumps(page),
        "grids/albers.geojson": json.dumps({"type": "FeatureCollection", "features": [tile]}, indent=2), "grids/mgrs.geojson": " ", "grids/empty.geojson": "",
        "capabilities/tiles/20240501T000000.000000Z/5.xml": LAYERS, "capabilities/tiles/20240501T000000.000000Z/6.xml": "<C>",
    }
    for name, text in contents.items():
        os.makedirs(os.path.dirname(f"{tmp_root}/files/{name}"), exist_ok=True)
        with open(f"{tmp_root}/files/{name}", "w") as f:
            f.write(text)
    with open(f"{tmp_root}/files/reports/month/202402/20240301T000000.000000Z/2.json", "wb") as f:
        f.write(b"\xff\xfe{}")
    return tmp_root


def test_jobs_run_on_files_and_set_damaged_ones_aside(spark, archive):
    got = {(r.job, r.source, r.key): r.value for r in file_jobs(spark, f"{archive}/files", archive, f"{archive}/rejects").collect()}
    item = got.pop(("item", "b", KEY))
    assert item and item in DOC
    assert got == {("item", "b", "test-prefix/dir/x_1/y_2/broken.yaml"): None,
                   ("usage", "202401", "WOfS/x_1/y_2/a.tif"): "7,1.00,1.00", ("layer", "5", "0"): "2024-04-30"}
    rejects = {r.path: r.reason for r in spark.read.parquet(f"{archive}/rejects").collect()}
    reasons = {p.split("/", 1)[1] if p.startswith("objects") else p: r.split(":")[0] for p, r in rejects.items()}
    assert reasons == {
        "b/test-prefix/dir/x_1/y_2/broken.yaml": "malformed YAML", "reports/month/202401/20240201T000000.000001Z/2.json": "no Files object",
        "reports/month/202402/20240301T000000.000000Z/2.json": "not UTF-8 text", "grids/mgrs.geojson": "no list of features",
        "capabilities/tiles/6.xml": "malformed XML"}


def test_missing_folders_have_no_files(spark, tmp_root):
    for read in (files.document_files, files.report_files, files.grid_files, files.capability_files, files.unreadable_files):
        assert read(spark, tmp_root).count() == 0


def test_executors_list_folders_in_rounds(spark, tmp_root):
    names = {f"objects/b/{i}/{j}/made up {i}.yaml" for i in range(3) for j in range(2)} | {"objects/top.yaml"}
    for name in names | {"objects/_hidden/a.yaml", "objects/.a.yaml", "objects/b/other.txt"}:
        os.makedirs(os.path.dirname(f"{tmp_root}/{name}"), exist_ok=True)
        with open(f"{tmp_root}/{name}", "w") as f:
            f.write("a: 1")
    for most in (1, 1000):
        rows = files.list_files(spark, f"{tmp_root}/objects", "*.yaml", most).collect()
        assert sorted(f"objects/{r.path}" for r in rows) == sorted(names)
    assert "binaryFile" not in files.read_files(spark, tmp_root, "objects", "*.yaml")._jdf.queryExecution().toString()
