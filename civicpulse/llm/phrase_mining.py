"""Phrases that hold together: words that follow each other more often than chance, found by Toivonen's method.

A sample of the documents proposes phrases that may be frequent. One pass over
all documents then counts the proposed phrases and their negative border:
phrases that were not proposed although both parts that leave out one end word
were. A phrase of the border that turns out frequent shows what the sample
missed, so another pass counts what may grow from it, until nothing new
appears. The sample decides how much is counted, never the result.

These passes count fingerprints, which can only make a phrase look more frequent
than it is. A last pass counts the words themselves of all phrases that are left.
Tasks learn of a set of phrases through a bit filter, which never misses a member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.session import written_once
from civicpulse.sources.tables import scan_table

LONGEST = 5
MIN_COUNT = 100
SAMPLE = 0.1
BUFFER_BYTES = 8 << 20      # text counted at a time in a task; a longer text takes several pieces
BUCKET_BYTES = 16 << 20      # text whose phrases one task adds up
LEAST_BITS, MOST_BITS = 16, 27  # size of a filter: 16 bits for each member, and never more than 16 MB
BREAK = b"\xff"             # no byte of UTF-8 text
UPPER, LOWER, ENDS = bytes(range(65, 91)), bytes(range(97, 123)), b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(UPPER + ENDS + b"\t", LOWER + BREAK * len(ENDS) + b" ")


class Words:
    """The words of texts of one language, numbered, with breaks between pieces of text."""

    def __init__(self, lang: str, texts: list[bytes]):
        data = b"\n".join(texts).translate(FOLDED).replace(BREAK, b" \xff ")
        self.spaced = b" ".join(data.split()) + b" "
        self.bounds = np.concatenate(([0], np.flatnonzero(np.frombuffer(self.spaced, np.uint8) == 32) + 1)).astype(np.int64)
        if len(self.spaced) == 1:
            self.bounds = self.bounds[:1]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.bounds) - 1, [None, pa.py_buffer(self.bounds), pa.py_buffer(self.spaced)])
        numbered = words.dictionary_encode()
        self.ids = numbered.indices.to_numpy().astype(np.int64)
        known = numbered.dictionary.to_pylist()
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.prints = _of_length(np.array([xxhash.xxh64_intdigest(w, seed) for w in known], np.uint64), 1)
        self.real = np.array([w != BREAK + b" " for w in known], bool)

    def pieces(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Starts of phrases to count together (from, to) and the end of the words that they may reach."""
        for start in range(0, len(self.ids), size):
            stop = min(start + size, len(self.ids))
            yield start, stop, min(stop + LONGEST - 1, len(self.ids))

    def phrase(self, at: int, length: int) -> bytes:
        return self.spaced[self.bounds[at]:self.bounds[at + length] - 1]


def _longer(prints: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of phrases from those without the last word and those of the last words; three bits hold the length."""
    x = prints * np.uint64(0x9E3779B97F4A7C15) + last
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return _of_length(x ^ (x >> np.uint64(32)), length)


def _of_length(prints: np.ndarray, length: int) -> np.ndarray:
    return prints & ~np.uint64(7) | np.uint64(length)


def _places(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a fingerprint in a filter."""
    shift = np.uint64(64 - bits)
    return prints >> shift, (prints * np.uint64(0xD6E8FEB86659FD93)) >> shift


class Filter:
    """A set of fingerprints as bits: always true for members, rarely for others."""

    def __init__(self, bits: int, slices: list[tuple[int, bytes]]):
        self.bits = bits
        self.body = np.zeros(1 << bits - 3, np.uint8)
        size = 1 << LEAST_BITS - 3
        for number, body in slices:
            self.body[number * size:(number + 1) * size] = np.frombuffer(body, np.uint8)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        found = np.ones(len(prints), bool)
        for place in _places(prints, self.bits):
            found &= (self.body[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def filter_of(prints: DataFrame) -> Filter:
    """The filter of a column ``print``, put together from packed slices: at most 16 MB reach the driver."""
    prints = written_once(prints.select("print"), "proposed")
    bits = min(max((16 * prints.count()).bit_length(), LEAST_BITS), MOST_BITS)

    def places(batches):
        for batch in batches:
            both = np.unique(np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64), bits))).astype(np.int64)
            yield pa.record_batch({"slice": pa.array((both >> LEAST_BITS).astype(np.int32)), "place": pa.array((both & (1 << LEAST_BITS) - 1).astype(np.int32))})

    def packed(group: pa.Table) -> pa.Table:
        held = np.zeros(1 << LEAST_BITS, np.uint8)
        held[group.column("place").to_numpy()] = 1
        return pa.table({"slice": group.column("slice")[:1], "body": pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())})

    slices = prints.mapInArrow(places, "slice int, place int").distinct().groupBy("slice").applyInArrow(packed, "slice int, body binary")
    return Filter(bits, [(r["slice"], r["body"]) for r in slices.collect()])


def _buffers(batches, buffer_bytes: int) -> Iterator[tuple[str, Words]]:
    """The words of a task's documents, by language, a few megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                held.setdefault(lang, []).append(text)
                size += len(text)
            if size >= buffer_bytes:
                yield from ((lang, Words(lang, texts)) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, Words(lang, texts)) for lang, texts in held.items())


def _dealt(prints: list[np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Fingerprints with their number, one packed row for each bucket: first those that occur once."""
    every = np.concatenate(prints) if prints else np.zeros(0, np.uint64)
    codes, once = pd.factorize(every)
    n = np.bincount(codes, minlength=len(once))
    order = np.lexsort((n > 1, once % np.uint64(n_buckets)))
    once, n = once[order], n[order]
    bounds = np.searchsorted(once % np.uint64(n_buckets), np.arange(n_buckets + 1))
    buckets = np.flatnonzero(np.diff(bounds))
    parts = [(once[bounds[i]:bounds[i + 1]], n[bounds[i]:bounds[i + 1]]) for i in buckets]
    return pa.record_batch({"bucket": pa.array(buckets.astype(np.int32)), "prints": pa.array([p.tobytes() for p, _ in parts], pa.binary()),
                            "more": pa.array([c[c > 1].astype(np.uint32).tobytes() for _, c in parts], pa.binary())})


PACKED = "bucket int, prints binary, more binary"


def _frequent(least: int):
    """Fingerprints of a bucket that occur ``least`` times or more, with the phrase's length."""
    def summed(bucket: pa.Table) -> pa.Table:
        prints, numbers = [], []
        for body, more in zip(bucket.column("prints").to_pylist(), bucket.column("more").to_pylist()):
            prints.append(np.frombuffer(body, np.uint64))
            more = np.frombuffer(more, np.uint32)
            numbers.append(np.concatenate((np.ones(len(prints[-1]) - len(more), np.uint32), more)))
        codes, once = pd.factorize(np.concatenate(prints))
        found = once[np.bincount(codes, weights=np.concatenate(numbers)) >= least]
        return pa.table({"print": pa.array(found.view(np.int64)), "length": pa.array((found & np.uint64(7)).astype(np.int32))})
    return lambda counted: counted.groupBy("bucket").applyInArrow(summed, "print bigint, length int")


def _sample_phrases(batches, buffer_bytes: int, n_buckets: int):
    """All phrases of the sample."""
    for _, words in _buffers(batches, buffer_bytes):
        for start, stop, reach in words.pieces(buffer_bytes // 4):
            last, real = words.prints[words.ids[start:reach]], words.real[words.ids[start:reach]]
            prints, whole, out = last, real, []
            for length in range(1, LONGEST + 1):
                if length > 1:
                    prints = _longer(prints[:-1], last[length - 1:], length)
                    whole = whole[:-1] & real[length - 1:]
                out.append(prints[:stop - start][whole[:stop - start]])
            yield _dealt(out, n_buckets)


def _border_phrases(batches, proposed: Filter, grown: Filter | None, buffer_bytes: int, n_buckets: int):
    """All words, and phrases whose longest proper parts are both proposed.

    With ``grown``: only phrases of which one such part is in that filter, too.
    """
    for _, words in _buffers(batches, buffer_bytes):
        known = proposed.holds(words.prints) & words.real
        fresh = grown.holds(words.prints) & words.real if grown else None
        for start, stop, reach in words.pieces(buffer_bytes // 4):
            ids = words.ids[start:reach]
            last = words.prints[ids]
            prints, member, new = last, known[ids], fresh[ids] if grown else None
            out = [] if grown else [last[:stop - start][words.real[ids[:stop - start]]]]
            for length in range(2, LONGEST + 1):
                at = np.flatnonzero(member[:-1] & member[1:])
                if not len(at):
                    break
                longer = _longer(prints[at], last[at + length - 1], length)
                counts = at < stop - start
                if grown:
                    counts &= new[at] | new[at + 1]
                    new = np.zeros(len(member) - 1, bool)
                    new[at] = grown.holds(longer)
                out.append(longer[counts])
                prints, member = np.zeros(len(member) - 1, np.uint64), np.zeros(len(member) - 1, bool)
                prints[at], member[at] = longer, proposed.holds(longer)
            yield _dealt(out, n_buckets)


def _counted_phrases(batches, found: Filter, buffer_bytes: int, n_buckets: int):
    """Phrases in a filter with their words and their number, and the number of all words as the phrase of length 0."""
    for lang, words in _buffers(batches, buffer_bytes):
        known = found.holds(words.prints) & words.real
        yield _in_buckets(lang, [b""], np.zeros(1, np.uint64), words.real[words.ids].sum(keepdims=True), n_buckets)
        for start, stop, reach in words.pieces(buffer_bytes // 4):
            ids = words.ids[start:reach]
            last, member = words.prints[ids], known[ids]
            own, prints, at = ids, last, np.flatnonzero(member)
            for length in range(1, LONGEST + 1):
                if length > 1:
                    at = np.flatnonzero(member[:-1] & member[1:])
                    if not len(at):
                        break
                    longer = _longer(prints[at], last[at + length - 1], length)
                    held = found.holds(longer)
                    at, longer, size = at[held], longer[held], len(member) - 1
                    # phrases are told apart by the number of their first words and their last word
                    codes = pd.factorize(own[at] * len(known) + ids[at + length - 1])[0]
                    own, prints, member = np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, bool)
                    own[at], prints[at], member[at] = codes, longer, True
                here = at[at < stop - start]
                _, first, n = np.unique(own[here], return_index=True, return_counts=True)
                first = here[first]
                bounds = zip(words.bounds[first + start].tolist(), (words.bounds[first + start + length] - 1).tolist())
                yield _in_buckets(lang, [words.spaced[a:b] for a, b in bounds], prints[first], n, n_buckets)


COUNTS = "lang string, bucket int, phrases array<binary>, prints array<bigint>, n array<bigint>"


def _in_buckets(lang: str, phrases: list[bytes], prints: np.ndarray, n: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Counted phrases, one row for each bucket."""
    bucket = (prints % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    listed = lambda values: pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), values.take(pa.array(order)))
    return pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()), "phrases": listed(pa.array(phrases, pa.binary())),
                            "prints": listed(pa.array(prints.view(np.int64))), "n": listed(pa.array(n.astype(np.int64)))})


def _added_up(least: int):
    """The phrases of a bucket that occur ``least`` times or more, and the numbers of words."""
    def summed(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        rows = pa.table({"lang": bucket.column("lang").take(pc.list_parent_indices(bucket.column("phrases"))), "phrase": pc.list_flatten(bucket.column("phrases")),
                         "print": pc.list_flatten(bucket.column("prints")), "n": pc.list_flatten(bucket.column("n"))})
        sums = rows.group_by(["lang", "phrase", "print"]).aggregate([("n", "sum")])
        length = pc.bit_wise_and(sums.column("print"), 7)
        out = pa.table({"lang": sums.column("lang"), "phrase": sums.column("phrase").cast(pa.string()), "length": length.cast(pa.int32()), "n": sums.column("n_sum")})
        return out.filter(pc.or_(pc.equal(length, 0), pc.greater_equal(sums.column("n_sum"), least)))
    return lambda counted: counted.groupBy("bucket").applyInArrow(summed, "lang string, phrase string, length int, n bigint")


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                     sample: float = SAMPLE, buffer_bytes: int = BUFFER_BYTES) -> DataFrame:
    """All phrases of 1 to 5 words that occur ``min_count`` times or more in a language, with exact counts ``n``.

    Columns: lang (``und`` for null), phrase, length, n; the row of length 0 has the
    number of all words of the language. Phrases lie within pieces between
    ``. , ; : ! ?`` and line breaks; A-Z count as a-z; overlapping occurrences count.
    Null and empty texts have no words, repeated rows count again.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-n_bytes // BUCKET_BYTES))
    expected = min_count * sample
    least = max(1, math.floor(expected - 2 * math.sqrt(expected)))
    proposed = filter_of(_frequent(least)(texts.sample(sample, seed=1).mapInArrow(
        lambda batches: _sample_phrases(batches, buffer_bytes, n_buckets), PACKED)))
    grown, found = None, None
    while True:
        shared = spark.sparkContext.broadcast((proposed, grown))
        latest = written_once(_frequent(min_count)(texts.mapInArrow(
            lambda batches, shared=shared: _border_phrases(batches, *shared.value, buffer_bytes, n_buckets), PACKED)), "phrases")
        shared.destroy()
        missed = _outside(latest, proposed) if found is None else latest.join(found, "print", "left_anti")
        missed = missed.where(F.col("length") < LONGEST)
        found = latest if found is None else found.union(latest)
        proposed = filter_of(found)
        if missed.isEmpty():
            break
        grown = filter_of(missed)
    shared = spark.sparkContext.broadcast(proposed)
    counts = written_once(_added_up(min_count)(texts.mapInArrow(
        lambda batches: _counted_phrases(batches, shared.value, buffer_bytes, n_buckets), COUNTS)), "phrases")
    shared.destroy()
    return counts


def _outside(phrases: DataFrame, proposed: Filter) -> DataFrame:
    """Frequent phrases that the sample did not propose."""
    shared = phrases.sparkSession.sparkContext.broadcast(proposed)

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.holds(batch.column("print").to_numpy().view(np.uint64))))

    outside = written_once(phrases.mapInArrow(kept, phrases.schema), "missed")
    shared.destroy()
    return outside


def _joined(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language by how far they exceed chance, from ``frequent_phrases``.

    A phrase cut after its first words scores 1000 times its count times the
    number of all words, divided by the counts of both parts; its weakest cut
    counts (the first of equal ones). Phrases that occur only inside one longer
    phrase are left out. Ties go by count, then by the phrase's bytes.
    """
    counts = found.where("length > 0").select("lang", "phrase", "length", "n")
    words = F.split("phrase", " ", -1)
    longer = (counts.where("length > 2").select("lang", "n", F.explode(F.array(
        _joined(words, F.lit(1), F.col("length") - 1), _joined(words, F.lit(2), F.col("length") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    # a longer phrase is never more frequent than a shorter one inside it, so one more word decides
    candidates = (counts.where("length > 1").join(longer, ["lang", "phrase"], "left")
                  .where(F.col("within").isNull() | (F.col("within") < F.col("n"))).select("lang", "phrase", "length", F.col("n").alias("a")))
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("left", _joined(words, F.lit(1), F.col("cut")))
            .withColumn("right", _joined(words, F.col("cut") + 1, F.col("length") - F.col("cut"))))
    parts = counts.select("lang", "phrase", "n")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(found.where("length = 0").select("lang", "n"), "lang")
              .withColumn("score", F.expr("cast(1000 * a as decimal(20, 0)) * cast(n as decimal(17, 0)) "
                                          "div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")))
    weakest = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
               .select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def phrase_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    docs = scan_table(spark, base_dir, "documents", ["lang", "text"])
    rows = collocations(frequent_phrases(docs), 2000)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
