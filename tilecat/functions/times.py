"""Time parsing and rendering as column expressions (independent of the session time zone)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_utc_literal(value) -> Column:
    """A cut-off given as text or datetime as a timestamp literal; no zone means UTC."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        value = value.isoformat()
    return parse_utc(F.lit(str(value)))


def parse_utc(text: Column) -> Column:
    """ISO date or date-time text to a timestamp; no zone means UTC, stated zones are honoured.

    Unparsable text gives NULL.
    """
    t = F.trim(text)
    t = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    t = F.when(t.rlike(_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return t.try_cast("timestamp")


_DT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def item_datetime(center_dt: Column) -> tuple[Column, Column, Column]:
    """Render a dataset centre time as a STAC datetime, keeping a stated offset.

    Returns ``(datetime_text, datetime_utc, error)``.  Fractions are dropped, a missing zone
    or ``Z`` becomes ``+00:00``.
    """
    ok = center_dt.rlike(_DT)
    date = F.regexp_extract(center_dt, _DT, 1)
    clock = F.regexp_extract(center_dt, _DT, 2)
    zone = F.regexp_extract(center_dt, _DT, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(date, F.lit("T"), clock, offset)
    utc = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    good = ok & utc.isNotNull()
    return (
        F.when(good, text),
        F.when(good, utc),
        F.when(~good | center_dt.isNull(), F.lit("unparsable datetime")),
    )
