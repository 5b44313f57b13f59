"""Site settings (one row) as driver-side constants rendered into ``lit`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tilecat.sources.tables import read_table


def _array_lit(values, element_type: str) -> Column:
    if values is None:
        return F.lit(None).cast(f"array<{element_type}>")
    if not values:
        return F.array().cast(f"array<{element_type}>")
    return F.array(*[F.lit(v).cast(element_type) for v in values])


@dataclass(frozen=True)
class Site:
    domain: str
    root_catalog: str
    homepage: str
    contact_name: str
    license_name: str | None
    license_short_name: str | None
    copyright: str | None
    default_spatial: tuple | None
    default_temporal: tuple | None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Site":
        rows = read_table(spark, root, "site_config").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"site_config must hold exactly one row, found {len(rows)}")
        r = rows[0]
        lic = r.license
        ext = r.default_extent
        return cls(
            domain=r.domain.rstrip("/"),
            root_catalog=r.root_catalog,
            homepage=r.homepage,
            contact_name=r.contact_name,
            license_name=lic.name if lic else None,
            license_short_name=lic.short_name if lic else None,
            copyright=lic.copyright if lic else None,
            default_spatial=tuple(ext.spatial) if ext and ext.spatial is not None else None,
            default_temporal=tuple(ext.temporal) if ext and ext.temporal is not None else None,
        )

    def href(self, key: Column) -> Column:
        """Absolute URL of an object key in the public bucket."""
        return F.concat(F.lit(self.domain + "/"), key)

    def spatial_lit(self) -> Column:
        return _array_lit(self.default_spatial, "double")

    def temporal_lit(self) -> Column:
        return _array_lit(self.default_temporal, "string")
