"""Small in-memory inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def products_df(spark, rows):
    """Registry rows: (ordinal, name, prefix, templates) plus optional metadata dict."""
    full = []
    for r in rows:
        ordinal, name, prefix, templates = r[:4]
        meta = r[4] if len(r) > 4 else {}
        full.append((ordinal, name, prefix, meta.get("description", f"{name} description"), list(templates),
                     meta.get("product_suite"), meta.get("extent"), meta.get("keywords"), meta.get("version"),
                     meta.get("providers")))
    return spark.createDataFrame(full, SCHEMAS["products"])


def registry(spark, rows):
    df = products_df(spark, rows)
    return df, Registry.from_frame(df)


SITE = Site(
    domain="https://data.example.test", root_catalog="https://data.example.test/catalog.json",
    homepage="https://www.example.test/", contact_name="Example Operations", license_name="Example Licence",
    license_short_name="EX-1", copyright="Example Operations", default_spatial=(100.0, -50.0, 160.0, -5.0),
    default_temporal=(None, None))


def inventory_df(spark, keys, bucket="tilearchive-public", when=dt.datetime(2020, 1, 1, tzinfo=UTC)):
    rows = [(bucket, k, 100, when if not isinstance(k, tuple) else k[1], None, None) for k in keys]
    rows = [(b, k[0] if isinstance(k, tuple) else k, s, t, e, c) for (b, k, s, t, e, c) in rows]
    return spark.createDataFrame(rows, SCHEMAS["bucket_inventory"])
