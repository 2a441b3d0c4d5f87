"""Removal of long word sequences that occur more than once in a corpus.

Every window of ``size`` words is an edge of a De Bruijn graph; its nodes are the
words that neighbouring windows share. The steps, each a shuffle of the corpus's
blocks or of what they ask:

1. Edges meet by fingerprint, and each block learns which of its edges are repeated.
2. Repeated edges meet again with their neighbours. An edge whose occurrences don't
   all have the same edge before (or after) them, or where one has none, is at a branch.
3. Between branches, edges compact into paths. All occurrences of an edge lie in
   occurrences of the same path, so a path is repeated as a whole or not at all.
4. Each occurrence of a path is verified at its source: its words are read there, and
   occurrences count as copies only if a 128-bit BLAKE2 digest of the words is equal.
   Fingerprints that are equal by accident lead to a branch, not to a removal.

A path travels once for each block, however often it occurs there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from civicpulse.llm.blocks import QUESTIONS, aligned, answered, by_bucket, in_blocks, opened, questions, without
from civicpulse.llm.fingerprints import spaced_words, word_bounds, word_windows
from civicpulse.llm.names import reserving
from civicpulse.sources.tables import scan_table

EDGE_WORDS = 35
BUCKET_BYTES = 16 << 20
FINGERPRINT_BITS = 64  # fewer cost time, not correctness
PATHS = "block int, path binary, copies long, places binary"
RESULT = (("n_words", T.LongType()), ("n_removed", T.LongType()))


def _edges(spaced: list[bytes], size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of edges of each text, and all edges."""
    found = [word_windows(s, size)[0] for s in spaced]
    return np.array([len(e) for e in found], np.int64), np.concatenate([np.zeros(0, np.uint64), *found]) >> np.uint64(64 - bits)


def linked_edges(edges: np.ndarray, n_edges: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the repeated edges, and the repeated edges right before and after them in their text (0: none)."""
    opening = np.zeros(len(edges) + 1, bool)
    opening[np.cumsum(n_edges)] = True
    linked = repeated[:-1] & repeated[1:] & ~opening[1:len(edges)]
    before, after = np.zeros(len(edges), np.uint64), np.zeros(len(edges), np.uint64)
    before[1:][linked] = edges[:-1][linked]
    after[:-1][linked] = edges[1:][linked]
    at = np.flatnonzero(repeated)
    return at, before[at], after[at]


def only_neighbours(edges: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """Each edge once, in order, with the edge before and after it, or 0 where its occurrences differ or one has none."""
    order = np.argsort(edges)
    ranked = edges[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(edges)), bool), ranked[1:] != ranked[:-1])))
    out = [ranked[starts]]
    for side in (before[order], after[order]):
        least, greatest = (f.reduceat(side, starts) if len(starts) else side for f in (np.minimum, np.maximum))
        out.append(np.where(least == greatest, least, np.uint64(0)))
    return out


def packed_links(edges: np.ndarray, before: np.ndarray, after: np.ndarray) -> bytes:
    """Edges in full and 48 bits of each neighbour, which are enough to tell neighbours apart."""
    return b"".join([edges.tobytes(), *(np.ascontiguousarray(side).view(np.uint16).reshape(-1, 4)[:, :3].tobytes() for side in (before, after))])


def unpacked_links(body: bytes) -> np.ndarray:
    n = len(body) // 20
    out = np.zeros((3, n), np.uint64)
    out[0] = np.frombuffer(body, np.uint64, n)
    out[1:].view(np.uint16).reshape(2, n, 4)[:, :, :3] = np.frombuffer(body, np.uint16, offset=8 * n).reshape(2, n, 3)
    return out


def branches(bucket: pa.Table) -> pa.Table:
    """For each edge that a bucket was sent with its neighbours: whether paths branch before it, then the same for after it."""
    sent = [unpacked_links(x) for x in bucket.column("body").to_pylist()]
    edges, *sides = only_neighbours(*np.concatenate(sent, axis=1))
    bodies = [np.packbits(np.concatenate([side[np.searchsorted(edges, s[0])] == 0 for side in sides])).tobytes() for s in sent]
    return bucket.set_column(bucket.schema.get_field_index("body"), "body", pa.array(bodies, pa.binary()))


def compacted(edges: np.ndarray, n_buckets: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Paths along repeated edges, from the answers of ``branches``: the first edge of each and its number of edges."""
    known, row = np.unique(edges, return_inverse=True)
    order, first = by_bucket(known, n_buckets)
    branching = np.ones((2, len(known)), bool)
    for bucket, body in zip(answers.column("bucket").to_pylist(), answers.column("body").to_pylist(), strict=True):
        places = order[first[-1 - bucket]:first[-bucket]]
        branching[:, places] = np.unpackbits(np.frombuffer(body, np.uint8), count=2 * len(places)).reshape(2, -1)
    before, after = branching[:, row]
    heads = np.flatnonzero(before | np.concatenate((np.ones(min(1, len(edges)), bool), after[:-1])))
    return heads, np.diff(np.append(heads, len(edges)))


def _cut(text: bytes | None, spaced: bytes, gone: np.ndarray, respace: bool) -> bytes | None:
    """A text without the words that are gone; white space between the rest stays unless ``respace``."""
    if text is None or not (respace or gone.any()):
        return text
    if respace:
        return spaced if not gone.any() else b" ".join(w for w, g in zip(spaced.split(b" "), gone, strict=True) if not g)
    codes = np.frombuffer(text, np.uint8)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    word = np.cumsum(np.bincount(starts, minlength=len(codes))) - 1  # white space belongs to the word before it
    return codes[(word < 0) | ~gone[np.maximum(word, 0)]].tobytes()


def _covered(first: np.ndarray, length: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie inside any of the stretches."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, first + length, 1)
    return np.cumsum(change[:-1]) > 0


@reserving("_id", "_block", "_packed_text")
def remove_repeated_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              size: int = EDGE_WORDS, respace: bool = False, keep_first: bool = False) -> DataFrame:
    """Documents without the words covered by a repeated window of ``size`` words.

    Returns the columns of ``docs`` with the changed text, plus ``n_words`` and
    ``n_removed`` (input columns of these names are replaced). Windows are
    judged on the input: all copies go, the first included unless ``keep_first``,
    and a window may repeat within one document. With ``respace`` the kept words are joined by
    single spaces; otherwise untouched texts stay as they are.

    Null texts stay null and have no words; texts shorter than a window lose
    nothing; rows given twice count as two documents; an empty table gives none.
    """
    names = [n for n, _ in RESULT]
    carried = [f.name for f in without(docs.schema, id_col, text_col, *names)]
    blocks = in_blocks(docs, id_col, text_col, carried)
    n_buckets, bits = blocks.buckets(BUCKET_BYTES), FINGERPRINT_BITS
    fields = without(docs.schema, *names)

    def ask(key, block):
        return questions(key[0].as_py(), _edges([spaced_words(t) for t in opened(block)[2]], size, bits)[1], n_buckets)

    def link(key, block, repeated):
        """Repeated edges with their neighbours, to buckets below zero."""
        n_edges, edges = _edges([spaced_words(t) for t in opened(block)[2]], size, bits)
        at, before, after = linked_edges(edges, n_edges, aligned(edges, n_buckets, repeated))
        sent = np.stack(only_neighbours(edges[at], before, after))
        order, first = by_bucket(sent[0], n_buckets)
        asked = [b for b in range(n_buckets) if first[b] < first[b + 1]]
        return pa.table({"block": pa.array([key[0].as_py()] * len(asked), pa.int32()), "bucket": pa.array([-1 - b for b in asked], pa.int32()),
                         "body": pa.array([packed_links(*sent[:, order[first[b]:first[b + 1]]]) for b in asked], pa.binary())})

    def compact(key, block, answers):
        """Each path of the block once, by the digest of its words, with the row, first word and number of words of each occurrence."""
        spaced = [spaced_words(t) for t in opened(block)[2]]
        n_edges, edges = _edges(spaced, size, bits)
        of_branches = np.array(answers.column("bucket").to_pylist(), np.int64) < 0
        at = np.flatnonzero(aligned(edges, n_buckets, answers.filter(pa.array(~of_branches))))
        heads, lengths = compacted(edges[at], n_buckets, answers.filter(pa.array(of_branches)))
        ends = np.cumsum(n_edges)
        rows = np.searchsorted(ends, at[heads], side="right")
        words, lengths = at[heads] - (ends - n_edges)[rows], lengths + size - 1
        found, bounds, bounds_of = defaultdict(list), None, None
        for row, word, length in zip(rows.tolist(), words.tolist(), lengths.tolist(), strict=True):
            if bounds_of != row:
                bounds, bounds_of = word_bounds(spaced[row]), row
            source = spaced[row][bounds[0][word]:bounds[1][word + length - 1]]
            found[hashlib.blake2b(source, digest_size=16).digest()].append((row, word, length))
        return pa.table({"block": pa.array([key[0].as_py()] * len(found), pa.int32()), "path": pa.array(list(found), pa.binary()),
                         "copies": pa.array([len(x) for x in found.values()], pa.int64()),
                         "places": pa.array([np.array(x, np.int64).tobytes() for x in found.values()], pa.binary())})

    def cut(key, block, copies):
        if not block.num_rows:
            return pa.table({f.name: [] for f in fields} | {n: [] for n in names})
        rows, ids, texts = opened(block)
        spaced = [spaced_words(t) for t in texts]
        n_words = [s.count(b" ") + 1 if s else 0 for s in spaced]
        places = [np.frombuffer(x, np.int64).reshape(-1, 3)[int(keep_first and first):]
                  for x, first in zip(copies.column("places").to_pylist(), copies.column("is_first").to_pylist(), strict=True)]
        places = np.concatenate([np.zeros((0, 3), np.int64), *places])
        places = places[np.argsort(places[:, 0], kind="stable")]
        by_row = np.split(places, np.searchsorted(places[:, 0], np.arange(1, len(texts))))
        gone = [_covered(p[:, 1], p[:, 2], n) for p, n in zip(by_row, n_words, strict=True)]
        kept = [_cut(*x, respace) for x in zip(texts, spaced, gone, strict=True)]
        out = {f.name: rows.column(f.name) for f in fields if f.name not in (id_col, text_col)}
        out |= {id_col: pa.array(ids, pa.int64()), text_col: pa.array(kept, pa.binary()),
                "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array([int(g.sum()) for g in gone], pa.int64())}
        return pa.table({n: out[n] for n in [f.name for f in fields] + names})

    binary = T.StructType([T.StructField(f.name, {id_col: T.LongType(), text_col: T.BinaryType()}.get(f.name, f.dataType)) for f in fields]
                          + [T.StructField(n, t) for n, t in RESULT])
    repeated = answered(blocks.grouped().applyInArrow(ask, QUESTIONS))
    branching = answered(blocks.grouped().cogroup(repeated.groupBy("block")).applyInArrow(link, QUESTIONS), branches)
    paths = blocks.grouped().cogroup(repeated.union(branching).groupBy("block")).applyInArrow(compact, PATHS)
    same = Window.partitionBy("path")
    copies = (paths.select("block", "places", F.sum("copies").over(same).alias("copies"), (F.col("block") == F.min("block").over(same)).alias("is_first"))
              .where("copies > 1"))
    out = blocks.grouped().cogroup(copies.groupBy("block")).applyInArrow(cut, binary)
    return out.withColumn(text_col, F.col(text_col).cast("string"))


def repeated_sequence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated sequences of 35 words leaves of each document, with a digest of the kept words."""
    docs = scan_table(spark, base_dir, "documents", ["doc_id", "text"])
    kept = remove_repeated_sequences(docs, respace=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
