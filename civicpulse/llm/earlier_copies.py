"""Removal of byte strings that already occur in an earlier document.

A byte string of ``size`` bytes goes where the same string also starts in a
document with a smaller id. The decision is that of a longest-previous-factor
array: sort all suffixes, and for each one look at the previous and the next
suffix in that order which comes from an earlier document. If the longer match
with these two reaches ``size``, the string is a copy.

One suffix array over a corpus can't be split, so suffixes are first brought
together by *anchors*. An anchor is the smallest fingerprint of any 20 bytes
within a window of ``size`` bytes. Equal windows have the same anchor at the
same place, so all suffixes that can match for ``size`` bytes meet in the
bucket of their anchor. Anchors that occur once are dropped before any text moves.

An anchor of a very common line would bring all its occurrences to one bucket.
For such anchors each block of documents names every distinct window once, with
the smallest and the largest id that hold it there, and windows are dealt by
their own fingerprint. A window then costs its bucket one entry for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civicpulse.llm.blocks import QUESTIONS, aligned, answered, by_bucket, in_blocks, opened, pack_arrays, questions, unpack_arrays
from civicpulse.llm.fingerprints import Stretches, covered
from civicpulse.llm.names import reserving
from civicpulse.sources.tables import scan_table

COPY_BYTES = 50
ANCHOR_BYTES = 20
ANCHOR_BUCKET_BYTES = 48 << 20
SUFFIX_BUCKET_BYTES = 4 << 20
COMMON_ANCHOR = 4096  # occurrences from which an anchor's windows are dealt one by one
NO_TEXT = 0xFF  # occurs in no UTF-8 text
NO_ID = np.iinfo(np.int64).max
RESULT = (("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType()))


def anchors(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``size`` bytes: fingerprints, places, and the first window of each (then the end)."""
    if len(text) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    prints = Stretches(text).windows(ANCHOR_BYTES)
    # The leftmost smallest wins: the low bits hold the place, beyond 16 MB relative to its stretch of text.
    place_bits = np.uint64(24)
    ranked = (prints >> place_bits << place_bits) | (np.arange(len(prints), dtype=np.uint64) & np.uint64((1 << 24) - 1))
    span, least = size - ANCHOR_BYTES + 1, ranked
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    low = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    places = starts + ((low - starts) & ((1 << 24) - 1))
    return prints[places], places, np.append(starts, len(least))


def _contexts(text: np.ndarray, places: np.ndarray, firsts: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    """For each chosen anchor the text of its own windows, a row of bytes around the anchor, blank elsewhere."""
    before = size - ANCHOR_BYTES
    at = (places[chosen] - before)[:, None] + np.arange(size + before)
    inside = (at >= firsts[chosen][:, None]) & (at < (firsts[chosen + 1] - 1 + size)[:, None])
    return np.where(inside, text[np.where(inside, at, 0)], np.uint8(NO_TEXT))


def previous_factors(contexts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each context a bit mask of its windows that also start in a document with a smaller id.

    Suffixes are put in order by their first ``size`` bytes (by a fingerprint of
    them, which names equal prefixes alike) and then by id. Within a run of
    equal names the previous smaller id stands at the run's start, so a longest
    previous factor of ``size`` bytes exists where that id is smaller than the own.
    """
    width = contexts.shape[1] - size + 1
    names, owners, offsets = [], [], []
    for at in range(0, len(contexts), 8192):
        part = contexts[at:at + 8192]
        row, col = np.nonzero((part[:, :width] != NO_TEXT) & (part[:, size - 1:] != NO_TEXT))
        start = row * part.shape[1] + col
        names.append(Stretches(part.tobytes()).between(start, start + size))
        owners.append((row + at).astype(np.int32))
        offsets.append(col.astype(np.uint8))
    name, owner, offset = map(np.concatenate, (names, owners, offsets))
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = np.arange(len(ids))
    masks = np.zeros(len(contexts), np.uint32)
    for part in range(8):  # equal names fall into the same part, which keeps the sort small
        some = np.flatnonzero(name >> np.uint64(61) == part)
        order = some[np.lexsort((rank[owner[some]], name[some]))]
        if len(order):
            head = np.concatenate(([True], name[order[1:]] != name[order[:-1]]))
            first = ids[owner[order[head]]][np.cumsum(head) - 1]
            copy = order[first < ids[owner[order]]]
            np.bitwise_or.at(masks, owner[copy], np.uint32(1) << offset[copy].astype(np.uint32))
    return masks


def _repeated_and_common(bucket: pa.Table, common: int) -> pa.Table:
    """For each anchor sent: whether it was sent more than once, and after these bits, whether ``common`` times or more."""
    bodies = [np.frombuffer(x, np.uint64) for x in bucket.column("body").to_pylist()]
    every = np.concatenate(bodies)
    order = np.argsort(every)
    ranked = every[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    counts = np.diff(np.append(starts, len(every)))
    ends, bits = np.cumsum([len(b) for b in bodies])[:-1], []
    for least in (2, common):
        enough = np.empty(len(every), bool)
        enough[order] = np.repeat(counts >= least, counts)
        bits.append([np.packbits(p).tobytes() for p in np.split(enough, ends)])
    return bucket.set_column(bucket.schema.get_field_index("body"), "body", pa.array([a + b for a, b in zip(*bits, strict=True)], pa.binary()))


def _second_bits(answers: pa.Table) -> pa.Table:
    bodies = [x[len(x) // 2:] for x in answers.column("body").to_pylist()]
    return answers.set_column(answers.schema.get_field_index("body"), "body", pa.array(bodies, pa.binary()))


def distinct_windows(prints: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each fingerprint once, in order, with its smallest and its largest id."""
    order = np.argsort(prints)
    ranked = prints[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(prints)), bool), ranked[1:] != ranked[:-1])))
    if not len(starts):
        return prints, least, greatest
    return ranked[starts], np.minimum.reduceat(least[order], starts), np.maximum.reduceat(greatest[order], starts)


def _first_holders(bucket: pa.Table) -> pa.Table:
    """To each block the windows that it sent and that a smaller id than its largest one holds, with the smallest id of all blocks."""
    sent = [unpack_arrays(x, np.uint64, np.int64, np.int64) for x in bucket.column("body").to_pylist()]
    prints, least, _ = distinct_windows(*(np.concatenate([s[i] for s in sent]) for i in range(3)))
    bodies = []
    for mine, _, greatest in sent:
        first = least[np.searchsorted(prints, mine)]
        bodies.append(pack_arrays(mine[first < greatest], first[first < greatest]))
    return bucket.set_column(bucket.schema.get_field_index("body"), "body", pa.array(bodies, pa.binary()))


def _copied_windows(texts: list[bytes | None], ids: list[int | None], prints: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Where in the joined texts a window starts that is among ``prints`` and whose first holder has a smaller id."""
    order = np.argsort(prints)
    prints, first = prints[order], first[order]
    low = np.uint64((1 << 20) - 1)
    sieve = np.zeros(1 << 20, bool)
    sieve[prints & low] = True
    found, offset = [np.zeros(0, np.int64)], 0
    for doc_id, text in zip(ids, texts, strict=True):
        if len(prints) and text and len(text) >= size:
            windows = Stretches(text).windows(size)
            at = np.flatnonzero(sieve[windows & low])
            row = np.minimum(np.searchsorted(prints, windows[at]), len(prints) - 1)
            found.append(at[(prints[row] == windows[at]) & (first[row] < (NO_ID if doc_id is None else doc_id))] + offset)
        offset += len(text or b"")
    return np.concatenate(found)


@reserving("_id", "_block", "_packed_text")
def remove_earlier_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = COPY_BYTES) -> DataFrame:
    """What is left of each document without byte strings that a document with a smaller id holds.

    Returns the id, ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans``
    (maximal removed runs) and the remaining bytes as ``kept`` (binary, since a
    cut may fall inside a character). Strings are judged on the input. ``size``
    may be up to 51 bytes.

    Null texts count as empty. A null id counts as larger than all others. Rows
    with the same id never remove each other's text. Texts under ``size`` bytes lose nothing.
    """
    if not ANCHOR_BYTES < size <= ANCHOR_BYTES + 31:
        raise ValueError(f"size must be from {ANCHOR_BYTES + 1} to {ANCHOR_BYTES + 31}")
    blocks = in_blocks(docs, id_col, text_col)
    anchor_buckets, suffix_buckets = blocks.buckets(ANCHOR_BUCKET_BYTES), blocks.buckets(SUFFIX_BUCKET_BYTES)
    before, common_anchor = size - ANCHOR_BYTES, COMMON_ANCHOR

    def ask(key, block):
        _, _, texts = opened(block)
        prints = np.concatenate([np.zeros(0, np.uint64), *(anchors(t or b"", size)[0] for t in texts)])
        return questions(key[0].as_py(), prints, anchor_buckets)

    def suffixes(key, block, answers):
        """Texts around repeated anchors, to the buckets of these anchors; windows of common ones to buckets below zero."""
        empty = pa.table({"block": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "body": pa.array([], pa.binary())})
        if not block.num_rows or not answers.num_rows:
            return empty
        _, ids, texts = opened(block)
        found = [anchors(t or b"", size) for t in texts]
        every, ends = np.concatenate([f[0] for f in found]), np.cumsum([len(f[0]) for f in found])[:-1]
        again, often = (np.split(aligned(every, anchor_buckets, a), ends) for a in (answers, _second_bits(answers)))
        windows, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        prints, rows, places, owners, offset = [], [], [], [], 0
        for doc_id, text, (mark, place, firsts), repeated, common in zip(ids, texts, found, again, often, strict=True):
            if common.any():
                windows.append(Stretches(text).windows(size)[np.repeat(common, np.diff(firsts))])
                holders.append(np.full(len(windows[-1]), NO_ID if doc_id is None else doc_id, np.int64))
            chosen = np.flatnonzero(repeated & ~common)
            if len(chosen):
                prints.append(mark[chosen])
                rows.append(_contexts(np.frombuffer(text, np.uint8), place, firsts, chosen, size))
                places.append(place[chosen] + offset)
                owners.append(np.full(len(chosen), NO_ID if doc_id is None else doc_id, np.int64))
            offset += len(text or b"")
        holders = np.concatenate(holders)
        windows, least, greatest = distinct_windows(np.concatenate(windows), holders, holders)
        order, first = by_bucket(windows, suffix_buckets)
        cuts = [(-1 - b, order[first[b]:first[b + 1]]) for b in range(suffix_buckets) if first[b] < first[b + 1]]
        dealt = pa.table({"block": pa.array([key[0].as_py()] * len(cuts), pa.int32()), "bucket": pa.array([b for b, _ in cuts], pa.int32()),
                          "body": pa.array([pack_arrays(windows[c], least[c], greatest[c]) for _, c in cuts], pa.binary())})
        if not prints:
            return dealt
        prints, rows, places, owners = map(np.concatenate, (prints, rows, places, owners))
        order, first = by_bucket(prints, suffix_buckets)
        cuts = [(b, order[first[b]:first[b + 1]]) for b in range(suffix_buckets) if first[b] < first[b + 1]]
        near = pa.table({"block": pa.array([key[0].as_py()] * len(cuts), pa.int32()), "bucket": pa.array([b for b, _ in cuts], pa.int32()),
                         "body": pa.array([pack_arrays(places[c], owners[c], rows[c]) for _, c in cuts], pa.binary())})
        return pa.concat_tables([near, dealt])

    def factors(bucket):
        if bucket.column("bucket")[0].as_py() < 0:
            return _first_holders(bucket)
        sent = [unpack_arrays(x, np.int64, np.int64, np.uint8) for x in bucket.column("body").to_pylist()]
        masks = previous_factors(np.concatenate([s[2] for s in sent]).reshape(-1, size + before), np.concatenate([s[1] for s in sent]), size)
        parts = np.split(masks, np.cumsum([len(s[0]) for s in sent])[:-1])
        return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"),
                         "body": pa.array([pack_arrays(s[0][m > 0], m[m > 0]) for s, m in zip(sent, parts, strict=True)], pa.binary())})

    def keep(key, block, answers):
        _, ids, texts = opened(block) if block.num_rows else (None, [], [])
        lengths = [len(t or b"") for t in texts]
        kinds, bodies = answers.column("bucket").to_pylist(), answers.column("body").to_pylist()
        sent = [unpack_arrays(x, np.int64, np.uint32) for b, x in zip(kinds, bodies, strict=True) if b >= 0]
        common = [unpack_arrays(x, np.uint64, np.int64) for b, x in zip(kinds, bodies, strict=True) if b < 0]
        windows, first = (np.concatenate([np.zeros(0, t), *(s[i] for s in common)]) for i, t in enumerate((np.uint64, np.int64)))
        places, masks = (np.concatenate([np.zeros(0, np.int64), *(s[i] for s in sent)]).astype(np.int64) for i in (0, 1))
        row, bit = np.nonzero((masks[:, None] >> np.arange(before + 1)) & 1)
        starts = np.concatenate((places[row] - before + bit, _copied_windows(texts, ids, windows, first, size)))
        gone = np.split(covered(starts, size, sum(lengths)), np.cumsum(lengths)[:-1])
        kept = [np.frombuffer(t or b"", np.uint8)[~g].tobytes() for t, g in zip(texts, gone, strict=False)]
        spans = [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g in gone]
        return pa.table({id_col: pa.array(ids, pa.int64()), "n_bytes": pa.array(lengths, pa.int64()),
                         "n_removed": pa.array([int(g.sum()) for g in gone][:len(ids)], pa.int64()),
                         "n_spans": pa.array(spans[:len(ids)], pa.int64()), "kept": pa.array(kept, pa.binary())})

    repeated = answered(blocks.grouped().applyInArrow(ask, QUESTIONS), lambda bucket: _repeated_and_common(bucket, common_anchor))
    near = blocks.grouped().cogroup(repeated.groupBy("block")).applyInArrow(suffixes, QUESTIONS)
    result = T.StructType([T.StructField(id_col, T.LongType()), *(T.StructField(n, t) for n, t in RESULT)])
    return blocks.grouped().cogroup(answered(near, factors).groupBy("block")).applyInArrow(keep, result)


def earlier_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when strings of 50 bytes stay only in the first document that has them."""
    kept = remove_earlier_copies(scan_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
