"""The ordered product registry.

The registry is configuration: a handful of products, each with a key prefix and the key
templates of its catalog levels.  It is read once on the driver, and
every lookup becomes an ordered ``CASE`` chain, so the first product in registry order wins
and no join or shuffle is needed to match keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.templates import template_prefixes
from tilecat.sources.tables import read_table


@dataclass(frozen=True)
class Product:
    ordinal: int
    name: str
    prefix: str
    templates: tuple[str, ...]


@dataclass(frozen=True)
class Registry:
    products: tuple[Product, ...]

    @classmethod
    def from_frame(cls, products: DataFrame) -> "Registry":
        rows = products.select("ordinal", "name", "prefix", "catalog_structure").collect()
        items = sorted(
            (Product(int(r.ordinal), r.name, r.prefix, tuple(r.catalog_structure or ())) for r in rows
             if r.prefix),
            key=lambda p: p.ordinal,
        )
        return cls(tuple(items))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Registry":
        return cls.from_frame(read_table(spark, root, "products"))

    def _first(self, test) -> Column:
        expr = None
        for p in self.products:
            cond = test(F.lit(p.prefix))
            expr = F.when(cond, F.lit(p.ordinal)) if expr is None else expr.when(cond, F.lit(p.ordinal))
        return (expr if expr is not None else F.lit(None)).cast("bigint")

    def item_ordinal(self, key: Column) -> Column:
        """Item rule: the first product whose prefix is a substring of the key."""
        return self._first(lambda p: F.contains(key, p))

    def catalog_ordinal(self, text: Column) -> Column:
        """Catalog rule: the first product whose prefix contains the text or is contained in it."""
        return self._first(lambda p: F.contains(text, p) | F.contains(p, text))

    def dataset_ordinal(self, key: Column) -> Column:
        """Dataset-key rule: first product whose prefix is a substring of the key's parent
        directory without being equal to it."""
        parent = F.regexp_extract(key, r"^(.*)/[^/]*$", 1)
        has_dir = F.contains(key, F.lit("/"))
        return self._first(lambda p: has_dir & F.contains(parent, p) & (parent != p))

    def starts_with_any(self, key: Column) -> Column:
        cond = F.lit(False)
        for p in self.products:
            cond = cond | F.startswith(key, F.lit(p.prefix))
        return cond

    def name_of(self, ordinal: Column) -> Column:
        expr = None
        for p in self.products:
            expr = F.when(ordinal == p.ordinal, F.lit(p.name)) if expr is None else expr.when(
                ordinal == p.ordinal, F.lit(p.name))
        return expr if expr is not None else F.lit(None).cast("string")

    def _by_templates(self, make) -> Column:
        """One branch per distinct template list, shared by every product that uses it."""
        groups: dict[tuple[str, ...], list[int]] = {}
        for p in self.products:
            groups.setdefault(p.templates, []).append(p.ordinal)
        return groups

    def prefixes(self, key: Column, ordinal: Column) -> Column:
        """Catalog prefixes of every template level of the product ``ordinal``."""
        expr = None
        for templates, ordinals in self._by_templates(None).items():
            arr = template_prefixes(key, list(templates))
            cond = ordinal.isin(*ordinals)
            expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
        return expr if expr is not None else F.lit(None).cast("array<string>")

    def last_template_prefix(self, key: Column, ordinal: Column) -> Column:
        """The rendered prefix of the product's last template only."""
        expr = None
        lasts: dict[str, list[int]] = {}
        for p in self.products:
            if p.templates:
                lasts.setdefault(p.templates[-1], []).append(p.ordinal)
        for template, ordinals in lasts.items():
            val = template_prefixes(key, [template])[0]
            cond = ordinal.isin(*ordinals)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr if expr is not None else F.lit(None).cast("string")
