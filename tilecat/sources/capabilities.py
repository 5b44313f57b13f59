"""Map-service capabilities documents (WMS XML) to one row per nested layer.

Layers nest to any depth and are numbered in document order, which fixed-depth XML schemas
cannot express, so a vectorised pandas UDF walks each document once with ElementTree and
returns its layers as JSON; Spark explodes them.  Failed fetches and unparsable documents
get a reason and are set aside.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.sources.tables import read_table

LAYERS_SCHEMA = (
    "error string, layers array<struct<depth: int, parent_index: int, parent_title: string, name: string, "
    "title: string, dim_name: string, dim_text: string>>"
)


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _text(el):
    return None if el is None else (el.text or "")


def parse_layers(document: str | None) -> dict:
    """Every Layer nested in another Layer, in document order."""
    import xml.etree.ElementTree as ET

    if document is None:
        return {"error": "no document", "layers": None}
    try:
        root = ET.fromstring(document)
    except ET.ParseError as exc:
        return {"error": f"malformed XML: {exc}", "layers": None}
    layers = []
    # (element, number of layers around it, index and title of the layer around it), next one last
    waiting = [(root, 0, None, None)]
    while waiting:
        el, depth, parent_index, parent_title = waiting.pop()
        if _local(el.tag) != "Layer":
            waiting += [(c, 0, None, None) for c in reversed(el)]
            continue
        title, index = _text(_child(el, "Title")), None
        if depth:
            index = len(layers)
            dim = _child(el, "Dimension")
            layers.append({
                "depth": depth, "parent_index": parent_index, "parent_title": parent_title,
                "name": _text(_child(el, "Name")), "title": title,
                "dim_name": None if dim is None else dim.get("name"), "dim_text": _text(dim),
            })
        waiting += [(c, depth + 1, index, title) for c in reversed(el) if _local(c.tag) == "Layer"]
    return {"error": None, "layers": layers}


@F.pandas_udf(T.StringType())
def _layers_json(documents: pd.Series) -> pd.Series:
    return documents.map(lambda d: json.dumps(parse_layers(d)))


#: Marked non-deterministic so that Spark never copies this costly step, for example into a filter.
layers_json = _layers_json.asNondeterministic()


def scan_layers(caps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(layers, rejects)``: one row per nested layer of good documents; rejected fetches with a reason."""
    fetched = caps.withColumn(
        "_p", F.from_json(layers_json(F.when(F.col("http_status") == 200, F.col("document"))), LAYERS_SCHEMA))
    reason = F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string"))
                    ).otherwise(F.col("_p.error"))
    fetched = fetched.withColumn("reason", reason)
    rejects = fetched.filter(F.col("reason").isNotNull()).select("fetch_id", "service", "url", "fetched_at",
                                                                 "http_status", "reason")
    layers = fetched.filter(F.col("reason").isNull()).select(
        "fetch_id", "service", "fetched_at", F.posexplode("_p.layers").alias("layer_index", "l")).select(
        "fetch_id", "service", "fetched_at", F.col("layer_index").cast("int"), "l.depth", "l.parent_index",
        "l.parent_title", "l.name", "l.title", "l.dim_name", "l.dim_text")
    return layers, rejects


SCAN_COLUMNS = ["fetch_id", "service", "fetched_at", "layer_index", "depth", "parent_title", "name", "title",
                "dim_name", "dim_text"]


def wms_layer_scan(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Every nested layer of every fetched capabilities document, with parent and first dimension.

    With ``rejects_path`` failed fetches and unparsable documents are written there with a reason.
    """
    layers, rejects = scan_layers(read_table(spark, root, "capabilities"))
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
    return layers.select(*SCAN_COLUMNS)
