"""Benchmark passages in documents, found by a prefix-filtered containment join.

A benchmark item is cut into windows of ten words. A document holds a window
only if it holds all of its shingles, so it must hold the rarest one: that one
shingle is the window's necessary prefix. The documents' shingles are matched
against these few rare shingles. A match gives the place where the window would
have to start; what would begin before the document or end after it is out, and
the rest is compared word by word through the window's fingerprint and text.

Benchmarks are small beside a corpus, but nothing here assumes it: the windows
are sent to the documents in blocks of a fixed number, one pass for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civicpulse.llm.blocks import without
from civicpulse.llm.fingerprints import Stretches, covered, spaced_words, word_bounds
from civicpulse.llm.names import reserving
from civicpulse.sources.tables import scan_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
NO_ITEM = np.iinfo(np.int64).min  # stands for an item without an id
BLOCK_WINDOWS = 500_000  # about 60 MB in each executor process
#: ASCII letters in lower case, digits and all other characters are words; the rest of ASCII separates them.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
SPANS = "array<struct<start:int,length:int,item:bigint>>"


class _Windows:
    """Windows of one length in an index of prefix shingles."""

    def __init__(self, length: int, rows: list[tuple[int, int, int, bytes, int]]):
        self.length, self.shingle = length, min(SHINGLE_WORDS, length)
        rows = sorted(rows)
        self.prefix = np.array([r[0] for r in rows], np.uint64)
        self.offset = np.array([r[1] for r in rows], np.int64)
        self.window = np.array([r[2] for r in rows], np.uint64)
        self.texts = [r[3] for r in rows]
        self.items = np.array([r[4] for r in rows], np.int64)
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.prefix & np.uint64((1 << 20) - 1)] = True

    def find(self, spaced: bytes, starts: np.ndarray, ends: np.ndarray, prints: Stretches) -> list[tuple[int, int, int]]:
        """(first word, words, item) of each window that the document holds."""
        n = len(starts)
        if n < self.length:
            return []
        shingles = prints.between(starts[:n - self.shingle + 1], ends[self.shingle - 1:])
        hit = np.flatnonzero(self.sieve[shingles & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.prefix, shingles[hit], side=side) for side in ("left", "right"))
        many = high - low
        place = np.repeat(hit, many)
        row = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        first = place - self.offset[row]
        fits = (first >= 0) & (first + self.length <= n)
        first, row = first[fits], row[fits]
        same = prints.between(starts[first], ends[first + self.length - 1]) == self.window[row]
        return [(int(f), self.length, int(self.items[r])) for f, r in zip(first[same], row[same], strict=True)
                if spaced[starts[f]:ends[f + self.length - 1]] == self.texts[r]]


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The windows of all items: item, number of words, spaced text, and fingerprints of their shingles.

    An item shorter than a window is one window; an item without words has none.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                spaced = spaced_words(text, LETTERS)
                starts, ends = word_bounds(spaced)
                if not len(starts):
                    continue
                size = min(WINDOW_WORDS, len(starts))
                k = min(SHINGLE_WORDS, size)
                prints = Stretches(spaced)
                shingles = prints.between(starts[:len(starts) - k + 1], ends[k - 1:]).view(np.int64)
                whole = prints.between(starts[:len(starts) - size + 1], ends[size - 1:]).view(np.int64)
                rows += [(item, size, int(whole[i]), spaced[starts[i]:ends[i + size - 1]], shingles[i:i + size - k + 1].tolist()) for i in range(len(whole))]
            names = ["item", "length", "window", "words", "shingles"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)) if rows else [[]] * 5, strict=True)), pa.schema([
                ("item", pa.int64()), ("length", pa.int32()), ("window", pa.int64()), ("words", pa.binary()), ("shingles", pa.list_(pa.int64()))]))

    slim = items.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("binary"))
    return slim.mapInArrow(cut, "item long, length int, window long, words binary, shingles array<bigint>").distinct()


def with_prefix(windows: DataFrame) -> DataFrame:
    """Windows with their rarest shingle (by the number of windows that hold it, then by value) and its offset."""
    places = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    counts = places.groupBy("shingle").agg(F.count("*").alias("holders"))
    rarest = F.min(F.struct("holders", "shingle", "offset")).alias("rare")
    return (places.join(counts, "shingle").groupBy("item", "length", "window", "words").agg(rarest)
            .select("item", "length", "window", "words", F.col("rare.shingle").alias("prefix"), F.col("rare.offset").alias("offset")))


def _blocks(windows: DataFrame, n_blocks: int):
    """The windows in blocks of a bounded number, collected one block at a time."""
    for block in range(n_blocks):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(n_blocks)) == block).collect()
        by_length: dict[int, list] = {}
        for r in rows:
            by_length.setdefault(r.length, []).append((r.prefix % (1 << 64), r.offset, r.window % (1 << 64), bytes(r.words), NO_ITEM if r.item is None else r.item))
        yield [_Windows(length, found) for length, found in by_length.items()]


@reserving("_spans")
def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", mask: str | None = None) -> DataFrame:
    """The columns of ``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``, ``n_hit`` (words inside any passage) and ``hit_items``
    (sorted ids); input columns of these names are replaced. With ``mask`` the
    hit words are cut out of the text, each run replaced by ``mask``.

    Null and empty texts hold nothing. Items without words are ignored, as are
    repeated ones. Passages of items without an id count, too; only ``hit_items`` can't name them. An empty benchmark hits nothing.
    """
    windows = with_prefix(item_windows(items, item_id_col, item_text_col)).persist()
    n_blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("hit_items", T.ArrayType(T.LongType()))]
    fields = without(docs.schema, *(f.name for f in added))
    out = docs.select(*[F.col(f"`{f.name}`") for f in fields])
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("item", T.LongType())]))
    last = n_blocks - 1
    for number, index in enumerate(_blocks(windows, n_blocks)):
        schema = T.StructType(fields + (added if number == last else [T.StructField("_spans", spans)]))
        out = out.mapInArrow(_searcher(index, text_col, mask, number == last), schema)
    windows.unpersist()
    return out


def _searcher(index: list[_Windows], text_col: str, mask: str | None, finish: bool):
    """A pass over the documents that adds one block's passages to those found before, and sums up in the last one."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item", pa.int64())]))

    def search(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            before = batch.schema.get_field_index("_spans")
            known = batch.column(before).to_pylist() if before >= 0 else [[]] * batch.num_rows
            texts, found, n_words, n_hit, items = [], [], [], [], []
            for text, spans in zip(batch.column(at).cast(pa.binary()), known, strict=True):
                text = text.as_py()
                spaced = spaced_words(text, LETTERS)
                starts, ends = word_bounds(spaced)
                prints = Stretches(spaced)
                spans = [(s["start"], s["length"], s["item"]) for s in spans]
                for windows in index:
                    spans += windows.find(spaced, starts, ends, prints)
                if not finish:
                    found.append([dict(zip(("start", "length", "item"), s, strict=True)) for s in spans])
                    continue
                hit = np.zeros(len(starts), bool)
                for length in {s[1] for s in spans}:
                    hit |= covered(np.array([s[0] for s in spans if s[1] == length]), length, len(starts))
                n_words.append(len(starts))
                n_hit.append(int(hit.sum()))
                items.append(sorted({s[2] for s in spans} - {NO_ITEM}))
                texts.append(_masked(text, hit, mask) if mask is not None and hit.any() else text)
            columns = {f.name: batch.column(i) for i, f in enumerate(batch.schema) if f.name != "_spans"}
            if not finish:
                columns["_spans"] = pa.array(found, kind)
            else:
                if mask is not None:
                    columns[text_col] = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
                columns |= {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "hit_items": pa.array(items, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    return search


def _masked(text: bytes, hit: np.ndarray, mask: str) -> bytes:
    """A text with each run of hit words, and what stands between them, replaced."""
    inside = np.frombuffer(text.translate(LETTERS), np.uint8) > 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    out, at = [], 0
    for first, after in zip(runs[::2], runs[1::2], strict=True):
        out += [text[at:starts[first]], mask.encode()]
        at = ends[after - 1]
    return b"".join([*out, text[at:]])


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie inside benchmark passages, and the items they come from."""
    docs = scan_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = find_passages(docs, scan_table(spark, base_dir, "benchmark", ["item_id", "text"]))
    ids = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
