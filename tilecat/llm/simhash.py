"""Near-duplicate documents by 64-bit SimHash fingerprints, found through a Golay code.

Two fingerprints are linked when at most two bits differ.  Each is cut into three segments; two
differing bits leave at least one segment untouched.  The next segment is looked up in the
binary Golay code, whose codewords' surroundings of three bits fill the space of 23-bit words
without overlap: the codewords nearest to the segment and to its one-bit changes are one or six,
and segments two bits apart always share one (that of the word halfway).  An exact segment with
such a codeword number makes a key, about fifteen for each fingerprint.

Fingerprints that meet under a key are then verified without comparing pairs: two of them differ
in at most two bits exactly if some word is within one bit of both.  Each names the 65 words
around it, and those that name the same word (65 at most) are linked to the smallest of them.
However many copies share a key, the work stays in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tilecat.llm.components import connected_components
from tilecat.llm.texts import map_texts, read_documents, stored, without

SHINGLE_WORDS = 3
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The Golay code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(0, np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper and lower half of a 23-bit word, and the error each remainder stands for."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
    return (np.array([remainder(i << 12) for i in range(2048)]), np.array([remainder(i) for i in range(4096)]), errors)


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the codeword within three bits of each 23-bit word."""
    upper, lower, errors = golay_tables()
    return (words ^ errors[upper[words >> 12] ^ lower[words & 4095]]) >> 11


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (unsigned 64-bit), and the row each key belongs to."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys, rows = [], []
    for s, exact in enumerate(parts):
        near, width = parts[(s + 1) % 3], SEGMENTS[(s + 1) % 3][1]
        around = near[:, None] ^ np.array([0, *(1 << b for b in range(width))])
        numbers = np.sort(nearest_codeword(around), axis=1)
        new = np.ones(numbers.shape, bool)
        new[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
        row, column = np.nonzero(new)
        keys.append((s << 40) + (exact[row] << 12) + numbers[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column(0).to_numpy()
        keys, rows = segment_keys(own.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], names=["key", "bits"])


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints (column ``bits``) of at most two differing bits."""
    keyed = distinct.select("bits").mapInArrow(_with_keys, "key long, bits long")
    keyed = stored(keyed, "fingerprint-keys")
    met = keyed.groupBy("key").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    candidates = keyed.join(met, "key", "left_semi").select("bits").distinct()
    around = F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")
    shared = candidates.select("bits", F.explode(around).alias("word")).groupBy("word").agg(
        F.array_sort(F.collect_set("bits")).alias("near")).where("size(near) > 1")
    return shared.select(F.col("near")[0].alias("a"), F.explode("near").alias("b")).where("a <> b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to documents; the text is left out.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most two bits.  Null and
    empty texts have fingerprint zero and are linked like others; null ids take no part in the
    smallest id.  Repeated rows stay.
    """
    fields = [T.StructField("_bits_of_text", T.LongType())]

    def one(text: bytes) -> tuple:
        value = fingerprint(text, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    rows = without(documents, ["fingerprint", "component_id"])
    marked = stored(map_texts(rows, fields, lambda: one, keep_text=False), "fingerprints")
    distinct = stored(marked.groupBy(F.col("_bits_of_text").alias("bits")).agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(close_fingerprints(distinct)).withColumnRenamed("node", "bits")
    linked = distinct.join(parts, "bits")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_first"))
    of_bits = distinct.join(linked.join(first, "component").select("bits", "component_first"), "bits", "left").select(
        "bits", F.coalesce("component_first", "first_id").alias("component_id"))
    kept = [marked[f"`{c}`"] for c in marked.columns if c != "_bits_of_text"]
    return marked.join(of_bits, marked["_bits_of_text"] == of_bits["bits"]).select(
        *kept, F.lower(F.lpad(F.hex("_bits_of_text"), 16, "0")).alias("fingerprint"), of_bits["component_id"])


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder).select("doc_id", "text"))
