"""Dataset YAML documents to typed rows.

YAML is the one format Spark cannot parse, so an Arrow UDF turns each body into a typed record of
the fields the item needs (or an error).  It returns the record itself: a text that Spark parses
afterwards would be parsed again for every field that a filter reads.  Filter documents before this
step: Catalyst cannot push predicates through a Python function.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.session import spread
from tilecat.sources.tables import read_table

CORNERS = ("ll", "lr", "ul", "ur")

#: Numbers as YAML writes them; the text itself is what Python's float reads.
NUMBER = re.compile(r"[-+]?(\d[\d_]*(\.\d*)?|\.\d+)([eE][-+]?\d+)?")


#: Lines of a document in plain block form: indentation, list marks or a key, and a value that ends on its line.
LINES = re.compile(
    r"""^( *)(?:(?!null:|Null:|NULL:)([A-Za-z_]\w{0,99}):(?=$|\ .)|((?:-\ )+)(?=.))"""
    r"""\ ?('[ -&(-~]*'|"[ !#-\[\]-~]*"|\{\}|\[\]|-?[\w.][\w./+:-]*(?<!:)|)$""", re.ASCII | re.MULTILINE)

#: Deeper documents are left to the YAML library.
DEEPEST = 50


@lru_cache(maxsize=1)
def _loader():
    """A safe YAML loader that keeps every scalar as the text written; only nulls are resolved."""
    import yaml

    base = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

    class TextLoader(base):
        pass

    TextLoader.yaml_implicit_resolvers = {
        k: kept for k, v in base.yaml_implicit_resolvers.items()
        if (kept := [(tag, rx) for tag, rx in v if tag == "tag:yaml.org,2002:null"])}
    return TextLoader


def read_block_form(text: str) -> dict | None:
    """The mapping that ``text`` holds, as the YAML library reads it; None when it is not in plain block form.

    Archives write their documents in this form: nested mappings and lists by indentation, every value on one
    line and without escapes.  Reading it line by line costs a small part of what the YAML library takes.
    """
    text = text.rstrip("\n")
    lines = LINES.findall(text)
    if len(lines) != text.count("\n") + 1:
        return None
    levels: list[tuple[int, dict | list]] = [(0, {})]
    parent, parent_key, parent_column = None, None, 0  # a key whose value may follow on the next lines
    for spaces, key, marks, value in lines:
        column = len(spaces)
        if parent is not None and (column > parent_column or marks and column == parent_column):
            parent[parent_key] = inner = [] if marks else {}
            levels.append((column, inner))
        while levels[-1][0] > column or key and levels[-1][0] == column and type(levels[-1][1]) is list:
            levels.pop()
            if not levels:
                return None
        at, holder = levels[-1]
        if at != column or type(holder) is not (list if marks else dict) or len(levels) + len(marks) > DEEPEST:
            return None
        for depth in range(2, len(marks), 2):
            inner = []
            holder.append(inner)
            holder = inner
            levels.append((column + depth, inner))
        first = value[:1]
        if first == "'" or first == '"':
            found = value[1:-1]
        elif first == "{" or first == "[":
            found = {} if first == "{" else []
        else:
            found = None if value in ("", "null", "Null", "NULL") else value
        if marks:
            holder.append(found)
            parent = None
        else:
            holder[key] = found
            parent, parent_key, parent_column = (None if value else holder), key, column
    return levels[0][1]


class _Missing(Exception):
    pass


def _get(doc, *path):
    cur = doc
    for p in path:
        if not isinstance(cur, dict) or p not in cur or cur[p] is None:
            raise _Missing(".".join(path))
        cur = cur[p]
    return cur


def _num(v, path):
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v.replace("_", ""))
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise _Missing(path + " (not a number)")
    return float(v)


def _text(v):
    return v if isinstance(v, str) else str(v)


def _rings(coords):
    if not isinstance(coords, list):
        raise _Missing("valid_data.coordinates (not a list)")
    out = []
    for ring in coords:
        if not isinstance(ring, list):
            raise _Missing("valid_data.coordinates (ring is not a list)")
        pts = []
        for pt in ring:
            if not isinstance(pt, list) or len(pt) < 2:
                raise _Missing("valid_data.coordinates (vertex is not a pair)")
            pts.append([_num(pt[0], "valid_data"), _num(pt[1], "valid_data")])
        out.append(pts)
    return out


def decode_document(body: str | None) -> dict:
    """Extract the item fields of one dataset YAML document (or an ``error``)."""
    import yaml

    if body is None:
        return {"error": "dataset document not found"}
    try:
        doc = read_block_form(body)
        if doc is None:
            doc = yaml.load(body, Loader=_loader())
    except Exception as exc:  # explicit tags can raise anything; one document must not stop the others
        return {"error": f"malformed YAML: {type(exc).__name__}"}
    if not isinstance(doc, dict):
        return {"error": "document is not a YAML mapping"}
    try:
        proj = _get(doc, "grid_spatial", "projection")
        rec = {
            "id": _text(_get(doc, "id")),
            "product_type": _text(_get(doc, "product_type")),
            "center_dt": _text(_get(doc, "extent", "center_dt")),
            "spatial_reference": _text(_get(proj, "spatial_reference")),
            "geo_ref_points": [
                [_num(_get(proj, "geo_ref_points", c, "x"), c), _num(_get(proj, "geo_ref_points", c, "y"), c)]
                for c in CORNERS],
            "coord": [
                [_num(_get(doc, "extent", "coord", c, "lon"), c), _num(_get(doc, "extent", "coord", c, "lat"), c)]
                for c in CORNERS],
        }
        bands = _get(doc, "image", "bands")
        if not isinstance(bands, dict):
            raise _Missing("image.bands (not a mapping)")
        rec["bands"] = {
            _text(k): (_text(v["path"]) if isinstance(v, dict) and v.get("path") is not None else None)
            for k, v in bands.items()}
        # valid_data is optional: a malformed one is dropped (the corners are used) rather than
        # failing the document.
        vd = proj.get("valid_data") if isinstance(proj, dict) else None
        rec["valid_data"] = None
        if isinstance(vd, dict) and vd.get("coordinates") is not None:
            try:
                rec["valid_data"] = _rings(vd["coordinates"])
            except _Missing:
                rec["valid_data"] = None
        rec["error"] = None
        return rec
    except _Missing as exc:
        return {"error": f"missing field: {exc}"}


TEXTS = ("id", "product_type", "center_dt", "spatial_reference")
POINTS, ARROW_POINTS = T.ArrayType(T.ArrayType(T.DoubleType())), pa.list_(pa.list_(pa.float64()))

#: The record of one document, for Spark and for Arrow.
RECORD = T.StructType([T.StructField(name, kind) for name, kind in (
    *((name, T.StringType()) for name in TEXTS), ("geo_ref_points", POINTS), ("coord", POINTS),
    ("valid_data", T.ArrayType(POINTS)), ("bands", T.MapType(T.StringType(), T.StringType())), ("error", T.StringType()))])
ARROW_RECORD = pa.struct([
    *((name, pa.string()) for name in TEXTS), ("geo_ref_points", ARROW_POINTS), ("coord", ARROW_POINTS),
    ("valid_data", pa.list_(ARROW_POINTS)), ("bands", pa.map_(pa.string(), pa.string())), ("error", pa.string())])


@F.arrow_udf(RECORD)
def _decode(bodies: pa.Array) -> pa.Array:
    return pa.array([decode_document(b) for b in bodies.to_pylist()], ARROW_RECORD)


#: Marked non-deterministic so that Spark never copies this costly step, for example into a filter.
decode_bodies = _decode.asNondeterministic()


def decode_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(bucket, key, body)`` rows to typed columns; failures keep their row with an error.

    A NULL body (no document) gives the error 'dataset document not found'.  Columns named in
    ``keep`` are carried through.
    """
    parsed = docs.withColumn("_rec", decode_bodies(F.col("body")))
    return parsed.select("bucket", "key", *keep, "_rec.*")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per (bucket, key).

    Rows that agree on bucket and key are copies, so a keys-only hash de-duplication suffices.
    The shuffle gets an explicit partition count so the YAML decoding that follows runs on
    every core.
    """
    return spread(docs.select("bucket", "key", "body"), "bucket", "key").distinct()


def dataset_yaml_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw dataset YAML document as one typed row, failures kept with a reason."""
    return decode_documents(distinct_documents(read_table(spark, root, "dataset_docs")))


#: Column naming the hash bucket of a document's (bucket, key) in a clustered documents table.
KEY_BUCKET = "key_bucket"


def key_bucket(bucket, key, buckets: int):
    """Hash bucket of an object (bucket, key), stable across runs."""
    return F.pmod(F.xxhash64(bucket, key), F.lit(buckets)).cast("int")


def cluster_documents(spark: SparkSession, root: str, out_path: str, buckets: int = 256) -> int:
    """Store the distinct dataset documents partitioned by the hash bucket of (bucket, key) and
    sorted by key, so a lookup of a few keys reads only their buckets' files.

    Returns the number of buckets; pass it to the item stream with the table path.
    """
    docs = distinct_documents(read_table(spark, root, "dataset_docs"))
    (docs.withColumn(KEY_BUCKET, key_bucket(F.col("bucket"), F.col("key"), buckets))
     .repartition(KEY_BUCKET).sortWithinPartitions("key")
     .write.mode("errorifexists").partitionBy(KEY_BUCKET).parquet(out_path))
    return buckets
