"""SentencePiece encoding that remembers where each piece stood in the source text, and decoding.

Encoding runs in two steps.  The model's compiled character map replaces the longest matching
prefix again and again and records which source character each normalised character came
from.  The normalised text is then cut into pieces, and the end of every piece is projected
back through that record to a byte offset of the source.

Where no piece of a model continues over a space mark, the normalised text is cut at the start of
each run of marks and each distinct stretch is encoded once and remembered, which gives the same
pieces.  Models without a map (many have none) leave a text as it is but for the marks, so that its
record need not be written down.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.llm.texts import codes_of, map_texts, read_documents, tokenizer_file

SPACE = "▁"
#: Settings that switch a model's own normalising off: no map, no added mark, spaces stay as they are.
AS_IT_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"
USER_DEFINED = 4


def fields_of(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Normalises texts as a model wants them, with a record of where every character came from."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer

        parts = list(fields_of(model))
        spec = {k: v for number, part in parts if number == 3 for k, v in fields_of(part)}
        trained = {k: v for number, part in parts if number == 2 for k, v in fields_of(part)}
        pieces = (dict(fields_of(part)) for number, part in parts if number == 1)
        own = [p[1].decode() for p in pieces if p.get(3) == USER_DEFINED]
        rules = SentencePieceNormalizer(model_proto=model).decompile() if spec.get(2) else []
        self.mark, self.squeeze, self.escape = (bool(spec.get(i, 1)) for i in (3, 4, 5))
        self.mark_last = bool(trained.get(24, 0))
        # pieces that users defined pass unchanged, before any rule is tried
        self.tables = [(table, self._longest(table)) for table in (dict(zip(own, own)), dict(rules)) if table]
        self.trivial = not self.tables and self.mark and self.escape and not self.squeeze and not self.mark_last

    @staticmethod
    def _longest(table: dict[str, str]) -> dict[str, int]:
        longest: dict[str, int] = {}
        for source in table:
            longest[source[0]] = max(longest.get(source[0], 0), len(source))
        return longest

    def replace(self, text: str, at: int) -> tuple[str, int]:
        """What the longest known prefix of the text from ``at`` becomes, and its length."""
        for table, longest in self.tables:
            for length in range(longest.get(text[at], 0), 0, -1):
                new = table.get(text[at:at + length])
                if new is not None and at + length <= len(text):
                    return new, length
        return text[at], 1

    def normalise(self, text: str) -> tuple[str, list[int]]:
        """The normalised text, and the source character at which each of its characters starts, and the end."""
        out: list[str] = []
        origin: list[int] = []
        at, space = 0, SPACE if self.escape else " "
        while self.squeeze and at < len(text):
            new, length = self.replace(text, at)
            if new != " ":
                break
            at += length
        if at == len(text):
            return "", [at]
        if self.mark and not self.mark_last:
            out.append(space)
            origin.append(at)
        after_space = self.squeeze
        while at < len(text):
            new, length = self.replace(text, at)
            if after_space:
                new = new.lstrip(" ")
            if new:
                out.extend(new.replace(" ", space))
                origin.extend([at] * len(new))
                after_space = self.squeeze and new[-1] == " "
            at += length
        while self.squeeze and out and out[-1] == space:
            out.pop()
            at = origin.pop()
        if self.mark and self.mark_last:
            out.append(space)
            origin.append(at)
        return "".join(out), [*origin, at]


class PieceCodec:
    """One model: texts to piece ids with source offsets, and ids back to text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(model)
        self.cutter = SentencePieceProcessor(model_proto=model + AS_IT_IS)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.by_stretch = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        # bytes of each piece in a normalised text, and in a source text whose spaces became marks
        self.sizes = np.array([1 if self.model.is_byte(i) else 0 if self.model.is_control(i) else len(p.encode())
                               for i, p in enumerate(pieces)], np.int64)
        self.lengths = self.sizes - np.array([2 * p.count(SPACE) for p in pieces])
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids (begin and end included) and the source byte offset at which each piece ends.

        Both are little-endian unsigned 32-bit integers.  A piece starts where the one before it
        ends; begin and end marks cover nothing.
        """
        if self.map.trivial and self.by_stretch and text and SPACE not in text:
            ids = self._cut(text, " ")
            ends = np.cumsum(self.lengths[np.frombuffer(ids, np.uint32)]) - 1
        else:
            normal, origin = self.map.normalise(text)
            if self.by_stretch and normal.startswith(SPACE):
                ids = self._cut(normal[1:], SPACE)
            else:
                ids = array("I", self.cutter.encode(normal)).tobytes()
            ends = self._project(text, normal, origin, np.frombuffer(ids, np.uint32))
        ends = np.maximum(ends, 0)
        last = ends[-1:] if len(ends) else np.zeros(1, np.int64)
        return self.begin + ids + self.end, np.concatenate([[0], ends, last]).astype("<u4").tobytes()

    def _cut(self, text: str, space: str) -> bytes:
        """Pieces of a text behind a first space, each stretch named by what follows its first space."""
        if space * 2 in text or text[:1] == space or text[-1:] == space:
            stretches = [s[1:].replace(space, SPACE) for s in re.findall(f"{space}+[^{space}]*", space + text)]
        else:
            stretches = text.split(space)
        return b"".join(codes_of(stretches, self.known, self._encode_new))

    def _encode_new(self, stretches: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.cutter.encode([SPACE + s for s in stretches], num_threads=1)]

    def _project(self, text: str, normal: str, origin: list[int], ids: np.ndarray) -> np.ndarray:
        """Ends of pieces in the source, through the record of the character map."""
        source_bytes = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text], dtype=np.int64)])
        starts = source_bytes[origin]
        width = np.array([len(c.encode()) for c in normal], np.int64)
        at_byte = np.concatenate([np.repeat(starts[:-1], width), starts[-1:]])
        return at_byte[np.minimum(np.cumsum(self.sizes[ids]), len(at_byte) - 1)]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, np.uint32).tolist())


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, made once in each Python worker."""
    return PieceCodec(model)


def encode_pieces(documents: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """Add ``piece_ids`` and ``piece_ends`` (packed unsigned 32-bit integers) to documents with a text.

    A null or empty text has the begin and end ids alone.  ``decoded=True`` also adds
    ``decoded_text``, which the model's decoder makes of the ids, and leaves the source text out.
    Repeated rows stay, and input columns with a new column's name are replaced.
    """
    fields = [T.StructField("piece_ids", T.BinaryType()), T.StructField("piece_ends", T.BinaryType())]
    if decoded:
        fields.append(T.StructField("decoded_text", T.StringType()))

    def start():
        own = codec(model)

        def one(text: bytes) -> tuple:
            ids, ends = own.encode(text.decode())
            return (ids, ends, own.decode(ids)) if decoded else (ids, ends)
        return one

    return map_texts(documents, fields, start, keep_text=not decoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded_text`` to rows that have ``piece_ids``; null ids decode to the empty text."""
    return map_texts(encoded, [T.StructField("decoded_text", T.StringType())],
                     lambda: lambda ids: (codec(model).decode(ids),), text_column="piece_ids")


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, digests of ids and of the decoded text, and source bytes covered."""
    ids = F.col("piece_ids")
    last = F.substring(F.col("piece_ends"), -4, 4)
    covered = F.conv(F.hex(F.concat(*[F.substring(last, i, 1) for i in (4, 3, 2, 1)])), 16, 10)
    return encode_pieces(documents.select("doc_id", "text"), model, decoded=True).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
        covered.cast("long").alias("n_source_bytes"))


def piece_encoding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's pieces under the 32k byte-fallback model."""
    return piece_digests(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))
