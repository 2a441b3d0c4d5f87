"""Questions about a whole corpus, asked by blocks of documents and answered by buckets of fingerprints.

Operators that look for text occurring elsewhere need two arrangements of the
same corpus: by document, to read and change texts, and by fingerprint, to see
all occurrences of a piece. Here documents are dealt once into *blocks* of
bounded size, with texts compressed. A block sends each *bucket* one packed
row of fingerprints; the bucket answers in the same order, so that neither
positions nor ids travel with them. The blocks' shuffle is the same in all
steps of a query, and Spark reuses it. A piece that occurs in a third of all
documents costs its bucket eight bytes for each occurrence and no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

BLOCK_BYTES = 8 << 20
BLOCK, PACKED = "_block", "_packed_text"
QUESTIONS = "block int, bucket int, body binary"


@dataclass(frozen=True)
class Blocks:
    """Documents in blocks: their columns without the text, the block and the compressed text."""

    frame: DataFrame
    n_blocks: int
    n_bytes: int

    def buckets(self, bytes_each: int) -> int:
        """How many buckets give each one about ``bytes_each`` bytes of text to answer for."""
        return max(1, -(-self.n_bytes // bytes_each))

    def grouped(self):
        return self.frame.groupBy(BLOCK)


def pack_text(text: bytes | None, packer: zstandard.ZstdCompressor) -> bytes | None:
    return None if text is None else packer.compress(text)


def in_blocks(docs: DataFrame, id_col: str, text_col: str, keep: list[str] | None = None) -> Blocks:
    """Deal documents into blocks of about 8 MB of text by a hash of id and text.

    ``keep`` names further columns to carry. Null texts stay null.
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = max(1, -(-n_bytes // BLOCK_BYTES))
    keep = [c for c in keep or [] if c not in (id_col, text_col)]
    slim = docs.select(
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), F.lit(n_blocks)).cast("int").alias(BLOCK),
        F.col(f"`{id_col}`").cast("long").alias("_id"), *[F.col(f"`{c}`") for c in keep],
        F.col(f"`{text_col}`").cast("binary").alias(PACKED))

    def packed(batches):
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            at = batch.schema.get_field_index(PACKED)
            texts = pa.array([pack_text(x.as_py(), packer) for x in batch.column(at)], pa.binary())
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.binary()), texts)

    return Blocks(slim.mapInArrow(packed, slim.schema), n_blocks, n_bytes)


def opened(block: pa.Table) -> tuple[pa.Table, list[int | None], list[bytes | None]]:
    """A block's rows in order of id and text (null ids last), with the ids and the texts."""
    unpacker = zstandard.ZstdDecompressor()
    ids = block.column("_id").to_pylist()
    texts = [None if x is None else unpacker.decompress(x) for x in block.column(PACKED).to_pylist()]
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] is not None, texts[i] or b""))
    return block.take(pa.array(order, pa.int64())), [ids[i] for i in order], [texts[i] for i in order]


def by_bucket(prints: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings fingerprints together by bucket, stable within one, and each bucket's first place."""
    bucket = (prints % np.uint64(n_buckets)).astype(np.uint16 if n_buckets <= 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(n_buckets + 1))


def questions(block: int, prints: np.ndarray, n_buckets: int) -> pa.Table:
    """One row for each bucket that the block has fingerprints for."""
    order, first = by_bucket(prints, n_buckets)
    dealt = prints[order]
    asked = [b for b in range(n_buckets) if first[b] < first[b + 1]]
    return pa.table({"block": pa.array([block] * len(asked), pa.int32()), "bucket": pa.array(asked, pa.int32()),
                     "body": pa.array([dealt[first[b]:first[b + 1]].tobytes() for b in asked], pa.binary())})


def aligned(prints: np.ndarray, n_buckets: int, answers: pa.Table) -> np.ndarray:
    """The yes or no for each fingerprint, from the rows that ``found_twice`` sent to the block."""
    order, first = by_bucket(prints, n_buckets)
    out = np.zeros(len(prints), bool)
    for bucket, body in zip(answers.column("bucket").to_pylist(), answers.column("body").to_pylist(), strict=True):
        places = order[first[bucket]:first[bucket + 1]]
        out[places] = np.unpackbits(np.frombuffer(body, np.uint8), count=len(places)).astype(bool)
    return out


def found_twice(bucket: pa.Table) -> pa.Table:
    """For each fingerprint that a bucket was sent: whether it was sent more than once."""
    bodies = [np.frombuffer(x, np.uint64) for x in bucket.column("body").to_pylist()]
    every = np.concatenate(bodies)
    order = np.argsort(every)
    ranked = every[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(every), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    parts = np.split(twice, np.cumsum([len(b) for b in bodies])[:-1])
    return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"),
                     "body": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def answered(asked: DataFrame, answer=found_twice) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(answer, QUESTIONS)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value, read by ``unpack_arrays`` with their types."""
    packer = zstandard.ZstdCompressor(level=3)
    parts = [packer.compress(np.ascontiguousarray(a).tobytes()) for a in arrays]
    return b"".join(len(p).to_bytes(4, "little") + p for p in parts)


def unpack_arrays(body: bytes, *kinds: type) -> list[np.ndarray]:
    unpacker, at, out = zstandard.ZstdDecompressor(), 0, []
    for kind in kinds:
        n = int.from_bytes(body[at:at + 4], "little")
        out.append(np.frombuffer(unpacker.decompress(body[at + 4:at + 4 + n]), kind))
        at += 4 + n
    return out


def without(schema: T.StructType, *names: str) -> list[T.StructField]:
    return [f for f in schema.fields if f.name.lower() not in {n.lower() for n in names}]
