"""Groups of documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

Put all shingles of the corpus in one order. Two sets as similar as asked for
share a shingle among the first quarter of each. That holds for every order, so
candidates must share a prefix shingle under two of them: rarest first, and by
fingerprint. A shingle of one document matches nobody, comes first in both
orders and uses up the prefix; most documents end there and never become candidates.

Equal sets count once. Large groups of near copies are not compared pair by
pair: each set is first compared with the most central set that it shares a
prefix shingle with, and afterwards only pairs between different groups are left.
Of these, a sketch of each set drops nearly all that are not similar before they are stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civicpulse.llm.blocks import QUESTIONS, aligned, answered, by_bucket, in_blocks, opened, pack_arrays, questions, unpack_arrays
from civicpulse.llm.fingerprints import Stretches, spaced_words, word_windows
from civicpulse.llm.names import reserving
from civicpulse.operators.graph import connected_components
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import scan_table

SHINGLE_WORDS = 5
SET_BUCKET_BYTES, SHINGLE_BUCKET_BYTES = 256 << 20, 16 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PROFILE = ("doc_id long, n_shingles long, set_id long, n_shared int, centrality double, "
           "rarest array<bigint>, lowest array<bigint>, shared binary, sketch array<bigint>, block int, place int")
SKETCH_LONGS = 16
#: Two sets of a and b shingles are similar if 7 * common >= 3 * (a + b), which is common / union >= 3 / 4.
SIMILAR = "7 * {common} >= 3 * ({a} + {b})"


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct 5-word shingles of a text in lower case, sorted; with fewer words, the whole text as one."""
    spaced = spaced_words(text, LOWER)
    prints, n_words = word_windows(spaced, SHINGLE_WORDS)
    if n_words and not len(prints):
        prints = Stretches(spaced).between(np.array([0]), np.array([len(spaced)]))
    return np.unique(prints)


def set_print(shingles: np.ndarray) -> np.ndarray:
    """One fingerprint for a set, none for an empty one."""
    return Stretches(shingles.tobytes()).between(np.array([0]), np.array([shingles.nbytes])) if len(shingles) else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """1,024 bits, each flipped once for every shingle that falls on it.

    The sketches of two sets differ in at most as many bits as the sets differ in shingles.
    """
    places = (shingles & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * SKETCH_LONGS).astype(np.uint8) & 1).view(np.int64)


def _first_mentions(bucket: pa.Table) -> pa.Table:
    """For each fingerprint sent: whether no earlier block and no earlier place in its block has it."""
    bucket = bucket.take(pa.array(np.argsort(bucket.column("block").to_numpy(), kind="stable")))
    bodies = [np.frombuffer(x, np.uint64) for x in bucket.column("body").to_pylist()]
    every = np.concatenate(bodies)
    first = np.zeros(len(every), bool)
    first[np.unique(every, return_index=True)[1]] = True
    parts = np.split(first, np.cumsum([len(b) for b in bodies])[:-1])
    return bucket.set_column(bucket.schema.get_field_index("body"), "body", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()))


def _holders(bucket: pa.Table) -> pa.Table:
    """For each shingle sent: how many sets hold it, up to 65,535."""
    bodies = [np.frombuffer(x, np.uint32) for x in bucket.column("body").to_pylist()]
    _, place, counts = np.unique(np.concatenate(bodies), return_inverse=True, return_counts=True)
    parts = np.split(np.minimum(counts, 65535).astype(np.uint16)[place], np.cumsum([len(b) for b in bodies])[:-1])
    return bucket.set_column(bucket.schema.get_field_index("body"), "body", pa.array([pack_arrays(p) for p in parts], pa.binary()))


def profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: size and fingerprint of its set and, once for each set that may have a partner,
    the shingles that it shares with others and its prefixes under both orders. ``block`` and ``place`` name the row."""
    blocks = in_blocks(docs, id_col, text_col)
    set_buckets, shingle_buckets = blocks.buckets(SET_BUCKET_BYTES), blocks.buckets(SHINGLE_BUCKET_BYTES)

    def sets_of(block):
        _, ids, texts = opened(block)
        sets = [shingle_set(t) for t in texts]
        return ids, sets, [set_print(s) for s in sets]

    def first_sets(prints, answers):
        """Numbers of the documents that stand for their set."""
        filled = np.array([i for i, p in enumerate(prints) if len(p)], np.int64)
        return filled[aligned(np.concatenate([np.zeros(0, np.uint64), *prints]), set_buckets, answers)]

    def ask_sets(key, block):
        return questions(key[0].as_py(), np.concatenate(sets_of(block)[2]), set_buckets)

    def ask_shingles(key, block, answers):
        _, sets, prints = sets_of(block) if block.num_rows else ([], [], [])
        every = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in first_sets(prints, answers))])
        order, first = by_bucket(every, shingle_buckets)
        dealt = (every[order] >> np.uint64(32)).astype(np.uint32)  # enough within a bucket, and only for the order
        asked = [b for b in range(shingle_buckets) if first[b] < first[b + 1]]
        return pa.table({"block": pa.array([key[0].as_py()] * len(asked), pa.int32()), "bucket": pa.array(asked, pa.int32()),
                         "body": pa.array([dealt[first[b]:first[b + 1]].tobytes() for b in asked], pa.binary())})

    def profile(key, block, answers):
        ids, sets, prints = sets_of(block) if block.num_rows else ([], [], [])
        kinds = answers.column("bucket").to_numpy()
        mine = first_sets(prints, answers.filter(pa.array(kinds >= 0)))
        every = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in mine)])
        order, first = by_bucket(every, shingle_buckets)
        holders = np.ones(len(every), np.uint16)
        for bucket, body in zip(kinds, answers.column("body"), strict=True):
            if bucket < 0:
                holders[order[first[-1 - bucket]:first[-bucket]]] = unpack_arrays(body.as_py(), np.uint16)[0]
        rows = [[i, len(s), int(p.view(np.int64)[0]) if len(p) else None, *[None] * 6, key[0].as_py(), place]
                for place, (i, s, p) in enumerate(zip(ids, sets, prints, strict=True))]
        for i, held in zip(mine, np.split(holders, np.cumsum([len(sets[i]) for i in mine])[:-1]), strict=False):
            n, shared = len(sets[i]), held > 1
            common = sets[i][shared]
            prefix = n - -(-3 * n // 4) + 1 - (n - len(common))  # what single shingles leave of it
            if 4 * len(common) >= 3 * n and prefix > 0:
                by_rarity = common[np.lexsort((common, held[shared]))]
                rows[i][3:9] = [len(common), len(common) / n + float(np.log1p(held[shared]).mean()) / 1000, by_rarity[:prefix].view(np.int64).tolist(),
                                common[:prefix].view(np.int64).tolist(), common.tobytes(), parity_sketch(sets[i]).tolist()]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int32()]
        names = [c.split()[0] for c in PROFILE.split(", ")]
        return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(names, types, strict=True))})

    firsts = answered(blocks.grouped().applyInArrow(ask_sets, QUESTIONS), _first_mentions)
    held = answered(blocks.grouped().cogroup(firsts.groupBy("block")).applyInArrow(ask_shingles, QUESTIONS), _holders)
    both = firsts.union(held.select("block", (-1 - F.col("bucket")).alias("bucket"), "body"))
    return blocks.grouped().cogroup(both.groupBy("block")).applyInArrow(profile, PROFILE)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity is high enough, from the sets' shared shingles."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))

    def compare(batches):
        for batch in batches:
            a, b = (batch.column(f"shared_{x}") for x in "ab")
            common = [len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), assume_unique=True)) for x, y in zip(a, b, strict=True)]
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "n_a": batch.column("n_a"), "n_b": batch.column("n_b"), "common": pa.array(common, pa.int64())})

    compared = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long, n_a long, n_b long, common long")
    return compared.where(SIMILAR.format(common="common", a="n_a", b="n_b")).select("a", "b")


def _central_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the most central one that it shares prefix shingles with."""
    tokens = sets.select("set_id", "centrality", F.explode("rarest").alias("shingle"))
    centres = (tokens.groupBy("shingle").agg(F.max(F.struct("centrality", "set_id")).alias("centre"), F.count("*").alias("n"))
               .where("n > 1").select("shingle", "centre"))
    return (tokens.join(centres, "shingle").where("set_id != centre.set_id").groupBy(F.col("set_id").alias("a"))
            .agg(F.max("centre").alias("centre")).select("a", F.col("centre.set_id").alias("b")))


def _pairs_between(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets from different groups that share a prefix shingle under both orders and may be similar by size."""
    placed = (sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", "n_shingles", "n_shared", "centrality", "rarest", "lowest", "sketch", F.coalesce("component", "set_id").alias("group")))

    differing = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_LONGS))

    def under(order: str) -> DataFrame:
        tokens = placed.select("set_id", "n_shingles", "n_shared", "centrality", "sketch", "group", F.explode(order).alias("shingle"))
        # Of two groups, one is not the group of the shingle's most central set: it's enough to start from those.
        main = (tokens.groupBy("shingle").agg(F.max(F.struct("centrality", "set_id", "group")).alias("top"), F.min("group").alias("low"), F.max("group").alias("high"))
                .where("low != high").select("shingle", F.col("top.group").alias("main")))
        mixed = tokens.join(main, "shingle")
        a, b = mixed.where("group != main").alias("a"), mixed.alias("b")
        return a.join(b, F.expr(
            "a.shingle = b.shingle and a.group != b.group and 4 * least(a.n_shingles, b.n_shingles) >= 3 * greatest(a.n_shingles, b.n_shingles) and "
            + SIMILAR.format(common="least(a.n_shared, b.n_shared)", a="a.n_shingles", b="b.n_shingles")
            + f" and 7 * ({differing}) <= a.n_shingles + b.n_shingles")).select(
            F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()

    return under("rarest").join(under("lowest"), ["a", "b"])


def _grouped_sets(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The stored profiles, and for each set its group (``component``) and its ``first`` row: smallest id, null ids last."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingle-sets")
    profiles(docs, id_col, text_col).write.parquet(folder)
    stored = spark.read.parquet(folder)
    sets = stored.where("shared is not null")
    central = similar_pairs(_central_pairs(sets), sets)
    central.write.parquet(f"{folder}-central")
    central = spark.read.parquet(f"{folder}-central")
    between = similar_pairs(_pairs_between(sets, connected_components(central)), sets)
    groups = connected_components(central.union(between))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "block", "place")).alias("first")
    members = (stored.where("set_id is not null").groupBy("set_id").agg(first)
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    return stored, members


@reserving("_id", "_block", "_packed_text")
def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over similar documents.

    Words are separated by ASCII white space and compared in ASCII lower case.
    Null and blank texts have an empty set and are similar to nothing. Rows with
    equal ids count as one document for ``component_id``; a document without an
    id gets the smallest id of its group, or null.
    """
    stored, members = _grouped_sets(docs, id_col, text_col)
    smallest = members.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = members.join(smallest, "component").select("set_id", "component_id")
    return (stored.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


@reserving("_id", "_block", "_packed_text")
def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with exactly one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by their place, not by their id: of a row given twice
    one stays, also without an id, and rows that share an id but not a text are
    judged each for itself. Null and blank texts all stay.
    """
    stored, members = _grouped_sets(docs, id_col, text_col)
    chosen = (members.groupBy("component").agg(F.min("first").alias("first")).select("first.block", "first.place")
              .union(stored.where("set_id is null").select("block", "place")))
    names = docs.columns
    blocks = in_blocks(docs, id_col, text_col, names)

    def keep(key, block, chosen):
        if not block.num_rows:
            return pa.table({c: [] for c in names})
        places = np.sort(chosen.column("place").to_numpy())
        rows, ids, texts = opened(block)
        out = {id_col: pa.array([ids[i] for i in places], pa.int64()), text_col: pa.array([texts[i] for i in places], pa.binary())}
        rows = rows.take(pa.array(places, pa.int64()))
        return pa.table({c: out[c] if c in out else rows.column(c) for c in names})

    binary = T.StructType([T.StructField(f.name, {id_col: T.LongType(), text_col: T.BinaryType()}.get(f.name, f.dataType)) for f in docs.schema])
    kept = blocks.grouped().cogroup(chosen.groupBy("block")).applyInArrow(keep, binary)
    return kept.withColumn(text_col, F.col(text_col).cast("string"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_duplicate_groups(scan_table(spark, base_dir, "documents", ["doc_id", "text"]))
