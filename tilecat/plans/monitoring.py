"""Monitoring jobs: map-layer freshness from capabilities documents and invocation cost from logs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.functions.times import parse_utc, parse_utc_literal
from tilecat.session import cut_lineage
from tilecat.sinks.csv import publish_single_csv
from tilecat.sources.capabilities import scan_layers
from tilecat.sources.tables import read_table

#: Title of the layer group whose children are the near-real-time layers.
NRT_GROUP_TITLE = "Near Real-Time"

#: Price in dollars per 100 ms billing unit, by function memory size in MB.
PRICE_PER_UNIT = {
    128: 0.000000208,
    256: 0.000000417,
    512: 0.000000834,
    1024: 0.000001667,
    1536: 0.000002501,
    2048: 0.000003334,
    2560: 0.000004168,
    3008: 0.000004897,
}

COST_HEADER = ["Memory Size", "Duration (in ms)", "Price Per 1M Invocations (in $)"]


def _layers(spark: SparkSession, root: str) -> DataFrame:
    return scan_layers(read_table(spark, root, "capabilities"))[0]


def in_nrt_group() -> Column:
    """Whether a layer is a direct child of its document's first Near Real-Time group."""
    first = F.min(F.when(F.col("title") == NRT_GROUP_TITLE, F.col("layer_index"))).over(Window.partitionBy("fetch_id"))
    return F.coalesce(F.col("parent_index") == first, F.lit(False))


def nrt_children(layers: DataFrame) -> DataFrame:
    """Direct children of the first layer titled Near Real-Time in each document."""
    return layers.withColumn("_nrt", in_nrt_group()).filter("_nrt").drop("_nrt")


def nrt_layer_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Children of the first Near Real-Time layer group of each capabilities document."""
    return nrt_children(_layers(spark, root)).select("fetch_id", "service", "layer_index", "name", "dim_text")


def freshness(layers: DataFrame, as_of=None) -> DataFrame:
    """Age of the last listed time step of each published layer at fetch time, or at ``as_of``
    (a time without a zone means UTC) when given."""
    published = ((F.col("service") == "tiles") & F.col("name").isNotNull()) | ((F.col("service") == "ows") & F.col("_nrt"))
    selected = layers.withColumn("_nrt", in_nrt_group()).filter(published).drop("_nrt")
    latest = F.regexp_replace(F.element_at(F.split("dim_text", ","), -1), r"^\s+|\s+$", "")
    out = selected.withColumn("latest", latest).withColumn("latest_at", parse_utc(F.col("latest")))
    at = F.col("fetched_at") if as_of is None else parse_utc_literal(as_of)
    age = (F.unix_micros(at) - F.unix_micros("latest_at")) / F.lit(1_000_000.0)
    return out.withColumn("age_seconds", age)


def layer_freshness_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """For each capabilities fetch, how old each published layer's latest time step was at
    fetch time (or at ``as_of``)."""
    return freshness(_layers(spark, root), as_of).select("fetch_id", "service", "layer_index", "name", "latest",
                                                  "latest_at", "age_seconds")


def stale_layers(spark: SparkSession, root: str, max_age_days: float = 30.0) -> DataFrame:
    """Layers older than ``max_age_days`` (or without a time) at the latest fetch of their service."""
    # read three times below; the documents are parsed once
    rep = cut_lineage(freshness(_layers(spark, root)))
    newest = rep.groupBy("service").agg(F.max_by("fetch_id", "fetched_at").alias("fetch_id"))
    last = rep.join(newest, ["service", "fetch_id"], "left_semi")
    first = last.groupBy("service", "name").agg(F.min_by(F.struct("fetch_id", "latest_at", "age_seconds"),
                                                          "layer_index").alias("r"))
    return first.select("service", "name", "r.fetch_id", "r.latest_at", "r.age_seconds").filter(
        F.col("latest_at").isNull() | (F.col("age_seconds") > float(max_age_days) * 86400.0))


def durations(logs: DataFrame) -> DataFrame:
    """Run and billed duration of each invocation from its base64 log tail."""
    # tails are cut by size, so the first character may be incomplete
    text = F.make_valid_utf8(F.try_to_binary(F.col("log"), F.lit("base64")).cast("string"))
    report = F.regexp_extract(text, r"(?m)^(REPORT[^\r\n]*)", 1)
    pieces = F.split(report, "\t")

    def first_number(prefix: str):
        piece = F.try_element_at(F.filter(pieces, lambda p: F.startswith(p, F.lit(prefix))), F.lit(1))
        num = F.regexp_extract(piece, "^" + prefix + r":\s*([0-9]+(?:\.[0-9]+)?)", 1)
        return F.when(num != "", num.try_cast("double"))

    return logs.select("invocation_id", "function_name", "memory_mb",
                       first_number("Duration").alias("duration_ms"),
                       first_number("Billed Duration").alias("billed_ms"))


def invocation_durations(spark: SparkSession, root: str) -> DataFrame:
    """Run duration of every invocation, read from its log tail."""
    return durations(read_table(spark, root, "invocation_logs"))


def invocation_cost_report(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Mean duration and price per million invocations per memory size.

    Billing units are taken after averaging: ``ceil(mean_ms / 100)``.  With ``csv_path`` the
    three-column report is published as one CSV with two-decimal values, ascending size.
    """
    prices = F.create_map(*[x for k, v in PRICE_PER_UNIT.items() for x in (F.lit(k), F.lit(v))])
    rows = durations(read_table(spark, root, "invocation_logs")).filter(F.col("duration_ms").isNotNull())
    rep = rows.groupBy("memory_mb").agg(F.count(F.lit(1)).alias("invocations"), F.avg("duration_ms").alias("mean_ms"))
    rep = rep.withColumn("units", F.ceil(F.col("mean_ms") / 100).cast("bigint")).withColumn(
        "cost_per_million", F.col("units") * F.try_element_at(prices, F.col("memory_mb")) * F.lit(1e6))
    if csv_path:
        out = rep.orderBy("memory_mb").select(
            F.concat(F.col("memory_mb").cast("string"), F.lit("MB")).alias("m"),
            F.format_string("%.2f", "mean_ms").alias("d"),
            F.when(F.col("cost_per_million").isNotNull(), F.format_string("%.2f", "cost_per_million")).alias("c"))
        publish_single_csv(out, csv_path, COST_HEADER, f"{csv_path}.parts-{uuid.uuid4().hex[:8]}")
    return rep.select("memory_mb", "invocations", "mean_ms", "units", "cost_per_million")
