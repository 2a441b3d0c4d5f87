"""Byte-pair encoding that encodes text shared by documents once.

Texts are cut into chunks where a rolling fingerprint of the last bytes has a
certain value, so that equal passages give equal chunks wherever they stand.
A chunk found in several places has one owner, whose block of documents encodes
it and sends the ids to the other blocks. Chunks of one place are encoded there.

Cuts fall inside words, so the ids around a cut differ from those of the whole
text. Each chunk is therefore encoded from its first to its last white space,
and the words at the joins are encoded again from the text on both sides. A
join grows over whole chunks until both of its ends stand at white space, where
either side's ids no longer depend on the other.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civicpulse.llm.blocks import QUESTIONS, answered, by_bucket, in_blocks, opened, questions, without
from civicpulse.llm.encoding import tokenizer_path, word_encoder
from civicpulse.llm.fingerprints import Stretches
from civicpulse.llm.names import reserving
from civicpulse.sources.tables import scan_table

ROLLING_BYTES = 16
CHUNK_BITS = 10  # a cut in 1,024 places on average
LARGEST_CHUNK = 1 << 16
BUCKET_BYTES = 128 << 20
ALONE, OWNED, SHARED = 0, 1, 2
RESULT = (("n_tokens", T.LongType()), ("token_ids", T.BinaryType()), ("decoded", T.BinaryType()))


def chunk_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text begin and end, and their fingerprints."""
    if not text:
        return np.zeros(1, np.int64), np.zeros(0, np.uint64)
    prints = Stretches(text)
    cuts = np.flatnonzero(prints.windows(ROLLING_BYTES) >> np.uint64(64 - CHUNK_BITS) == 0) + ROLLING_BYTES
    cuts = np.unique(np.concatenate(([0], cuts, [len(text)])))
    long = np.flatnonzero(np.diff(cuts) > LARGEST_CHUNK)
    if len(long):
        cuts = np.unique(np.concatenate([cuts, *(np.arange(cuts[i], cuts[i + 1], LARGEST_CHUNK) for i in long)]))
    return cuts, prints.between(cuts[:-1], cuts[1:])


def inner_stretch(chunk: bytes) -> tuple[int, int]:
    """The part of a chunk between its first and last white space; empty if it has none."""
    spaces = [i for i in (chunk.find(b" "), chunk.find(b"\n")) if i >= 0]
    return (min(spaces), max(chunk.rfind(b" "), chunk.rfind(b"\n")) + 1) if spaces else (0, 0)


def joined_ids(text: bytes, cuts: np.ndarray, ids_of, encode) -> bytes:
    """A text's ids from those of its chunks' inner stretches; the words at the joins are encoded anew."""
    out, at = [], 0
    for k in range(len(cuts) - 1):
        low, high = inner_stretch(text[cuts[k]:cuts[k + 1]])
        if high:
            out += [encode(text[at:cuts[k] + low].decode()), ids_of(k)]
            at = cuts[k] + high
    return b"".join([*out, encode(text[at:].decode())])


def roles(bucket: pa.Table) -> pa.Table:
    """For each chunk that a bucket was sent: alone in its block, owned, or shared and owned by an earlier block."""
    order = np.argsort(bucket.column("block").to_numpy(), kind="stable")
    bodies = [np.frombuffer(bucket.column("body")[int(i)].as_py(), np.uint64) for i in order]
    every = np.concatenate(bodies)
    blocks = np.repeat(np.arange(len(bodies)), [len(b) for b in bodies])
    ranked = np.argsort(every, kind="stable")
    head = np.concatenate(([True], every[ranked][1:] != every[ranked][:-1]))
    first = np.empty(len(every), np.int64)
    last = np.empty(len(every), np.int64)
    group = np.cumsum(head) - 1
    first[ranked] = blocks[ranked[head]][group]
    last[ranked] = blocks[ranked[np.append(np.flatnonzero(head)[1:], len(every)) - 1]][group]
    role = np.where(first == last, ALONE, np.where(blocks == first, OWNED, SHARED)).astype(np.uint8)
    parts = np.split(role, np.cumsum([len(b) for b in bodies])[:-1])
    return pa.table({"block": bucket.column("block").take(pa.array(order)), "bucket": bucket.column("bucket").take(pa.array(order)),
                     "body": pa.array([p.tobytes() for p in parts], pa.binary())})


def _by_place(prints: np.ndarray, n_buckets: int, answers: pa.Table) -> np.ndarray:
    order, first = by_bucket(prints, n_buckets)
    out = np.zeros(len(prints), np.uint8)
    for bucket, body in zip(answers.column("bucket").to_pylist(), answers.column("body").to_pylist(), strict=True):
        out[order[first[bucket]:first[bucket + 1]]] = np.frombuffer(body, np.uint8)
    return out


MESSAGES = "bucket int, block int, chunk long, body binary"


def delivered(bucket: pa.Table) -> pa.Table:
    """The owner's ids of each shared chunk, to every block that named it."""
    bodies = dict(kv for kv in zip(bucket.column("chunk").to_pylist(), bucket.column("body").to_pylist(), strict=True) if kv[1] is not None)
    at = bucket.schema.get_field_index("body")
    return bucket.set_column(at, "body", pa.array([bodies[c] for c in bucket.column("chunk").to_pylist()], pa.binary()))


@reserving("_id", "_block", "_packed_text")
def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """The columns of ``docs`` with each text's token ids, as little-endian unsigned 32-bit integers.

    Adds ``n_tokens``, ``token_ids`` and ``decoded`` (the UTF-8 text that the
    ids decode to, null unless ``decode``); input columns of these names are
    replaced. Ids equal those of the tokenizers library without special tokens
    added. The vocabulary must drop white space.

    Null and empty texts have no tokens. Rows given twice are each encoded.
    """
    if not word_encoder(path).by_word:
        raise ValueError("the vocabulary must encode space-separated words independently")
    names = [n for n, _ in RESULT]
    fields = without(docs.schema, *names)
    blocks = in_blocks(docs, id_col, text_col, [f.name for f in fields])
    n_buckets = blocks.buckets(BUCKET_BYTES)

    def chunked(block):
        rows, ids, texts = opened(block)
        bounds = [chunk_bounds(t or b"") for t in texts]
        return rows, ids, texts, [b for b, _ in bounds], np.concatenate([np.zeros(0, np.uint64), *(p for _, p in bounds)])

    def ask(key, block):
        return questions(key[0].as_py(), chunked(block)[4], n_buckets)

    def share(key, block, answers):
        """The block's shared chunks, with their ids if it owns them."""
        number, chunks, bodies = key[0].as_py(), [], []
        if block.num_rows and answers.num_rows:
            _, _, texts, cuts, prints = chunked(block)
            role, at, seen = _by_place(prints, n_buckets, answers), 0, set()
            marks, packer = prints.view(np.int64).tolist(), zstandard.ZstdCompressor(level=3)
            for text, bounds in zip(texts, cuts, strict=True):
                for k in range(len(bounds) - 1):
                    if role[at] != ALONE and marks[at] not in seen:
                        seen.add(marks[at])
                        chunks.append(marks[at])
                        bodies.append(packer.compress(_inner_ids(text, bounds, k, path)) if role[at] == OWNED else None)
                    at += 1
        return pa.table({"bucket": pa.array([c % n_buckets for c in chunks], pa.int32()), "block": pa.array([number] * len(chunks), pa.int32()),
                         "chunk": pa.array(chunks, pa.int64()), "body": pa.array(bodies, pa.binary())})

    def finish(block, received):
        rows, ids, texts, cuts, prints = chunked(block)
        unpacker, encoder = zstandard.ZstdDecompressor(), word_encoder(path)
        known = dict(zip(received.column("chunk").to_pylist(), received.column("body").to_pylist(), strict=True))
        marks, at, encoded = prints.view(np.int64).tolist(), 0, []
        again = {m for m, n in Counter(marks).items() if n > 1}  # within this block
        for text, bounds in zip(texts, cuts, strict=True):
            def ids_of(k, text=text, bounds=bounds, at=at):
                mark = marks[at + k]
                if mark in known:
                    return unpacker.decompress(known[mark])
                found = _inner_ids(text, bounds, k, path)
                if mark in again:
                    known[mark] = zstandard.compress(found, 1)
                return found

            encoded.append(joined_ids(text or b"", bounds, ids_of, encoder.encode))
            at += len(bounds) - 1
        out = {f.name: rows.column(f.name) for f in fields if f.name not in (id_col, text_col)}
        out |= {id_col: pa.array(ids, pa.int64()), text_col: pa.array(texts, pa.binary()), "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                "token_ids": pa.array(encoded, pa.binary()), "decoded": pa.array([encoder.decode(e) if decode else None for e in encoded], pa.binary())}
        return pa.table({n: out[n] for n in [f.name for f in fields] + names})

    binary = T.StructType([T.StructField(f.name, {id_col: T.LongType(), text_col: T.BinaryType()}.get(f.name, f.dataType)) for f in fields]
                          + [T.StructField(n, t) for n, t in RESULT])
    found = answered(blocks.grouped().applyInArrow(ask, QUESTIONS), roles)
    shared = blocks.grouped().cogroup(found.groupBy("block")).applyInArrow(share, MESSAGES)
    sent = shared.groupBy("bucket").applyInArrow(delivered, MESSAGES)
    out = blocks.grouped().cogroup(sent.groupBy("block")).applyInArrow(finish, binary)
    return out.withColumn(text_col, F.col(text_col).cast("string"))


def _inner_ids(text: bytes, cuts: np.ndarray, k: int, path: str) -> bytes:
    low, high = inner_stretch(text[cuts[k]:cuts[k + 1]])
    return word_encoder(path).encode(text[cuts[k] + low:cuts[k] + high].decode())


def token_digest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    docs = scan_table(spark, base_dir, "documents", ["doc_id", "text"])
    encoded = encode_texts(docs, tokenizer_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
