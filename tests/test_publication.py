"""Links of stored catalogs, reachability, publication steps, demand and observation gaps."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.helpers import UTC
from tilecat.plans import coverage, publication
from tilecat.sources.catalog_objects import link_target
from tilecat.sources.tables import SCHEMAS, table_path

BUCKET = "tilearchive-public"
SITE = [("https://data.example.test", "https://data.example.test/catalog.json", "h", "c", None, None)]
T0 = dt.datetime(2024, 3, 5, tzinfo=UTC)


def save(spark, root, **tables):
    """Write the given rows as input tables; the others are not read by the jobs under test."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("errorifexists").parquet(table_path(root, name))


def document(key, *links):
    return BUCKET, key, json.dumps({"id": key, "links": [{"rel": r, "href": h} if r else {"href": h} for r, h in links]})


def listed(key, when=T0, size=5):
    return BUCKET, key, size, when, None, None


def test_links_resolve_like_urls(spark):
    domain = "https://data.example.test"
    cases = {"x_5/catalog.json": "a/b/x_5/catalog.json", "../catalog.json": "a/catalog.json", "./c d.json": "a/b/c d.json",
             "/top.json": "top.json", f"{domain}/é%20/k": "é%20/k", "https://other.test/a": None, "../../../../x": "x",
             "": "a/b/catalog.json", f"{domain}.evil/x": None}
    df = spark.createDataFrame([(h,) for h in cases], "href string")
    got = df.select("href", link_target(F.col("href"), F.lit("a/b/catalog.json"), domain)).collect()
    assert {h: t for h, t in got} == cases


def test_orphan_links_and_reachability(spark, tmp_root):
    root = f"{tmp_root}/tables"
    docs = [
        document("catalog.json", ("self", "catalog.json"), ("child", "b/catalog.json"), ("child", "a/catalog.json")),
        document("a/catalog.json", ("item", "1_STAC.json"), ("child", "https://data.example.test/a/c/catalog.json"), (None, "gone")),
        document("b/catalog.json", ("item", "../a/1_STAC.json"), ("child", "../catalog.json"), ("child", 7), ("item", "x_STAC.json")),
        document("a/c/catalog.json", ("item", "2_STAC.json"), ("parent", "https://elsewhere.test/x")),
        document("lost/catalog.json", ("item", "3_STAC.json")),
        (BUCKET, "cut/catalog.json", '{"links": [{"href": "a'), ("other", "z/catalog.json", docs_body := '{"links": []}'),
        (BUCKET, "none/catalog.json", None), (BUCKET, "plain/catalog.json", docs_body.replace("[]", "3"))]
    items = [listed(k) for k in ("a/1_STAC.json", "a/c/2_STAC.json", "lost/3_STAC.json")]
    save(spark, root, catalog_objects=docs + docs[:2], bucket_inventory=items + items[:1], site_config=SITE)
    gone = publication.catalog_orphan_links(spark, root, error_path=f"{tmp_root}/unreadable").collect()
    assert sorted((r.catalog_key, r.rel or "", r.href, r.target) for r in gone) == [
        ("a/catalog.json", "", "gone", "a/gone"), ("b/catalog.json", "item", "x_STAC.json", "b/x_STAC.json")]
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_root}/unreadable").collect()} == {
        ("cut/catalog.json", "malformed JSON"), ("none/catalog.json", "no body"), ("plain/catalog.json", "no links array")}
    reach = {r.key: (r.kind, r.depth, r.via) for r in publication.catalog_reachability(spark, root).collect()}
    assert reach == {
        "catalog.json": ("catalog", 0, None), "a/catalog.json": ("catalog", 1, "catalog.json"),
        "b/catalog.json": ("catalog", 1, "catalog.json"), "a/c/catalog.json": ("catalog", 2, "a/catalog.json"),
        "lost/catalog.json": ("catalog", None, None), "cut/catalog.json": ("catalog", None, None),
        "none/catalog.json": ("catalog", None, None), "plain/catalog.json": ("catalog", None, None),
        "a/1_STAC.json": ("item", 2, "a/catalog.json"), "a/c/2_STAC.json": ("item", 3, "a/c/catalog.json"),
        "lost/3_STAC.json": ("item", None, None)}


def test_publication_report_names_the_lacking_step(spark, tmp_root):
    root = f"{tmp_root}/tables"
    product = (0, "p", "p/v1", "d", ["x_{x}"], None, None, None, None, None)
    yaml = [listed(f"p/v1/x_1/{i}.yaml") for i in range(4)]
    made = [listed(f"p/v1/x_1/{i}_STAC.json", T0 + dt.timedelta(seconds=s)) for i, s in ((0, 10), (1, 30), (2, -5))]
    event = json.dumps({"Records": [{"s3": {"bucket": {"name": BUCKET}, "object": {"key": "p/v1/x_1/0.yaml"}}}]})
    save(spark, root, products=[product], bucket_inventory=yaml + made + yaml[:1], site_config=SITE,
         object_events=[("m", T0, T0, n, event) for n in (1, 2)],
         catalog_objects=[document("p/v1/x_1/catalog.json", ("item", "0_STAC.json"), ("item", "3_STAC.json"))])
    row, = publication.publication_report(spark, root, lacking_path=f"{tmp_root}/lacking").collect()
    assert tuple(row) == (0, "p", dt.date(2024, 3, 1), 4, 1, 3, 1, 10.0, 30.0)
    lacking = {r.key[-6:]: r.lacks for r in spark.read.parquet(f"{tmp_root}/lacking").collect()}
    assert lacking == {"1.yaml"[-6:]: "listing", "2.yaml"[-6:]: "listing", "3.yaml"[-6:]: "conversion"}


def test_demand_counts_stored_and_fetched_files(spark, tmp_root):
    root = f"{tmp_root}/tables"
    product = (0, "p", "p/v1", "d", ["x_{x}"], None, None, None, None, None)
    stored = [listed("p/v1/x_1/a.tif"), listed("p/v1/x_1/b.tif", size=None), listed("scratch/c.tif"), listed("p/v1/x_1/a.yaml")]
    months = [f"{y}{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    files = json.dumps({"Files": {"p/v1/x_1/a.tif": [2, 10], "p/v1/x_2/old.tif": [0, 1], "scratch/c.tif": [9, 9]}})
    pages = [(f"stats/month/{m}.json", "month", m, T0, 200, 1, files) for m in months]
    save(spark, root, products=[product], bucket_inventory=stored + stored[:1], access_reports=pages)
    got = {r[0]: tuple(r)[1:] for r in coverage.archive_demand_report(spark, root).collect()}
    assert got == {"p/v1/x_1/catalog.json": (2, 5, 46, 24, "202311"), "p/v1/x_2/catalog.json": (0, 0, 0, 0, None)}


def test_points_inside_polygons_with_holes(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]]
    hole = [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]
    points = {(0.5, 0.5): True, (2.0, 2.1): False, (3.5, 2.1): True, (5.0, 2.1): False, (-1.0, 2.1): False}
    tiles = spark.createDataFrame([(x, y) for x, y in points], "cx double, cy double")
    items = spark.createDataFrame([([square, hole],), ([[[9.0, 9.0]]],), (None,)], "coordinates array<array<array<double>>>")
    got = {(r.cx, r.cy) for r in coverage.observations(items, tiles).collect()}
    assert got == {p for p, seen in points.items() if seen}
    assert coverage.observations(items, tiles.filter("false")).count() == 0


def test_longest_gaps_match_sorted_times(spark):
    rng = random.Random(3)
    seen = [(g, T0 + dt.timedelta(hours=rng.randint(0, 24 * 20 if g < 3 else 5))) for g in range(5) for _ in range(30)]
    seen += [(8, T0), (9, T0), (9, T0)]
    want = {}
    for group in {g for g, _ in seen}:
        times = sorted(t for g, t in seen if g == group)
        gaps = [((b - a).total_seconds() / 86400, -a.timestamp()) for a, b in zip(times, times[1:])]
        best = max(gaps, default=(None, None))
        want[group] = (len(times), times[0].timestamp(), times[-1].timestamp(), best[0], best[1] and -best[1])
    df = spark.createDataFrame(seen, "g int, time timestamp")
    rows = coverage.longest_gaps(df, ["g"]).select(
        "g", "observations", *[F.unix_seconds(c).alias(c) for c in ("first_at", "last_at")], "gap_days",
        F.unix_seconds("gap_start").alias("gap_start")).collect()
    assert {r.g: tuple(r)[1:] for r in rows} == want
