"""Object-key path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_dir(key: Column) -> Column:
    """Text before the last ``/`` ('' for a key without one)."""
    return F.regexp_extract(key, r"^(.*)/[^/]*$", 1)


def base_name(key: Column) -> Column:
    """Last ``/``-segment."""
    return F.substring_index(key, "/", -1)


def item_key(key: Column) -> Column:
    """Key of a dataset's STAC item: ``<dir>/<stem>_STAC.json`` where stem drops the final ``.yaml``."""
    stem = F.regexp_replace(base_name(key), r"\.yaml$", "")
    return F.concat(parent_dir(key), F.lit("/"), stem, F.lit("_STAC.json"))
