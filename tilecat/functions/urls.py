"""URL coding of object keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escaped(key: Column) -> Column:
    """``key`` with every ``%`` that starts no ``%XX`` sequence made one that stands for itself."""
    return F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")


def decode_listing_key(key: Column) -> Column:
    """Decode an inventory key: ``%XX`` sequences are UTF-8 bytes, ``+`` and other ``%`` stay."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(_escaped(key), r"\+", "%2B")), key)


def decode_event_key(key: Column) -> Column:
    """Decode a key from an object-created event: ``+`` is a space, ``%XX`` are UTF-8 bytes, other ``%`` stay."""
    return F.coalesce(F.try_url_decode(_escaped(key)), key)


def encode_event_key(key: Column) -> Column:
    """Encode a key for an event body: space as ``+``; bytes other than ASCII letters,
    digits and ``/-_.~`` as upper-case ``%XX``."""
    enc = F.url_encode(key)
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
