"""Token ids as files of independent zstandard frames with a seek table.

A file holds a range of documents in ascending ``doc_id`` order.  Each frame is the token ids of
one document as little-endian unsigned 32-bit integers, the last frame the list of document ids.  After the frames comes a seek table in the layout of the public zstandard
seekable format: a skippable frame with the compressed size, plain size and checksum of each
frame, then the number of frames.  A reader fetches the end of a file, and after that only the
frames of the documents it wants; plain zstandard tools can read the files too.

Files are written by Spark tasks under names of their own, and a manifest lists the files of the
tasks that succeeded.  A repeated task leaves at most an unlisted file.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.llm.texts import ROWS_AT_ONCE, codes_of, read_documents, tokenizer_file
from tilecat.session import new_work_dir

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Stands for a null document id in a file.
NO_ID = -(2 ** 63)
#: A word of Latin letters, with ASCII marks other than the apostrophe after it: these never share a token.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts under a tokenizer that lower-cases and never joins across white space.

    Such a tokenizer gives a text the tokens of its words in turn, so each distinct word is
    encoded once and remembered.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.whole = Tokenizer.from_buffer(tokenizer)
        self.letters = None
        steps = json.loads(tokenizer)
        if "Lowercase" in json.dumps(steps["normalizer"]) and "ByteLevel" in json.dumps(steps["pre_tokenizer"]):
            # lower-cased Latin letters pass the other steps unchanged, so those can be left out
            self.letters = Tokenizer.from_buffer(tokenizer)
            self.letters.normalizer = None
            self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}
        self.known_letters: dict[str, bytes] = {}
        self.known_marks: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        return b"".join(codes_of(text.split(), self.known, self._encode_new))

    def _encode_new(self, new: list[bytes]) -> list[bytes]:
        words = [w.decode() for w in new]
        parts = [PLAIN_WORD.fullmatch(w) if self.letters else None for w in words]
        letters = iter(codes_of([m[1].lower() for m in parts if m], self.known_letters, partial(_packed, self.letters)))
        other = list({m[2] if m else w for w, m in zip(words, parts)})
        codes = dict(zip(other, codes_of(other, self.known_marks, partial(_packed, self.whole))))
        return [next(letters) + codes[m[2]] if m else codes[w] for w, m in zip(words, parts)]


def _packed(tokenizer, words: list[str]) -> list[bytes]:
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder of a tokenizer, made once in each Python worker."""
    return WordEncoder(tokenizer)


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address; a path without a scheme is a mounted one."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


class FrameWriter:
    """Compresses each frame by itself and ends the stream with the seek table."""

    def __init__(self, out):
        self.out, self.table, self.packer = out, bytearray(), zstandard.ZstdCompressor(level=1)

    def add(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.out.write(packed)
        self.table += struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)

    def close(self) -> None:
        self.table += struct.pack("<IBI", len(self.table) // 12, 0x80, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(self.table)) + self.table)
        self.out.close()


class FrameFile:
    """Random access to the frames of one open file; every frame read is checked."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a file of frames with a seek table")
        source.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, i: int) -> bytes:
        size, plain_size, checksum = (int(x) for x in self.table[i])
        if self.source.tell() != self.starts[i]:
            self.source.seek(int(self.starts[i]))
        plain = self.unpacker.decompress(self.source.read(size), max_output_size=max(plain_size, 1))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return plain

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """Document id, ids before it in this file, and its packed ids; only the ``wanted`` are decompressed."""
        doc_ids = np.frombuffer(self.frame(len(self.table) - 1), "<i8").tolist()
        before = np.concatenate([[0], np.cumsum(self.table[:-1, 1], dtype=np.int64)]) // 4
        for i, doc_id in enumerate(doc_ids):
            if wanted is None or doc_id in wanted:
                yield (None if doc_id == NO_ID else doc_id), int(before[i]), self.frame(i)


def write_token_files(documents: DataFrame, folder: str, tokenizer: bytes, end_id: int = 1) -> DataFrame:
    """Write the token ids of ``documents`` below ``folder`` and return the manifest.

    Each document gets ``end_id`` behind its ids, so a null or empty text is that id alone.
    Null document ids come first; repeated ids all stay, next to each other, ordered by text.
    The manifest (``shard``, ``path``, ``n_documents``, ``n_tokens``) is also stored below
    ``folder``, which all executors must share.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, n_tokens, writer = word_encoder(tokenizer), array("q"), 0, None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.zst"
        for batch in batches:
            if writer is None:
                store, place = located(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                writer = FrameWriter(store.open_output_stream(place, compression=None))
            doc_ids.extend(NO_ID if i is None else i for i in batch.column(0).to_pylist())
            for text in batch.column(1).cast(pa.binary()):
                ids = encoder.encode(text.as_py() or b"") + end
                n_tokens += len(ids) // 4
                writer.add(ids)
        if writer:
            writer.add(doc_ids.tobytes())
            writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n_documents": len(doc_ids),
                                               "n_tokens": n_tokens}])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    manifest = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "shard long, path string, n_documents long, n_tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """The documents in the files of ``manifest``: ``doc_id``, ``start`` (ids of all documents before) and ``ids``.

    ``wanted`` names document ids; the frames of all others are then neither fetched nor
    decompressed.  A damaged frame raises an error.
    """
    chosen = None if wanted is None else set(wanted)
    # one row for each file: the running total is over files, not documents
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("path", before.alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, place = located(file["path"])
                with store.open_input_file(place) as source:
                    documents = FrameFile(source).documents(chosen)
                    while rows := list(islice(documents, ROWS_AT_ONCE)):
                        doc_ids, starts, ids = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array([file["start"] + s for s in starts], pa.int64()),
                             pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    return files.repartition(max(manifest.count(), 1)).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, size and checksum."""
    manifest = write_token_files(read_documents(spark, folder), new_work_dir(spark, "token-files"),
                                 tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
