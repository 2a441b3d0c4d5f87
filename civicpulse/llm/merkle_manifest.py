"""A dataset's Merkle manifest: one digest for all of it, and a short proof for each row.

Rows are leaves. Within a group, every 16 neighbouring nodes have a parent,
until one node is left; the groups' last nodes form one more tree, whose last
node is the root. A level is built by a slot pivot: conditional aggregates
spread each parent's children into 16 columns. All columns joined give the
parent's digest; the columns without the own slot are a child's siblings, which
together with the leaf lead back to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.llm.positions import with_positions
from civicpulse.session import written_once
from civicpulse.sources.tables import scan_table

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of the values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The pivoted parents of each level, bottom first, from ``nodes`` (tree, at, n: nodes in the tree, digest).

    Each level is a sixteenth of the one below and is stored in the shared folder.
    """
    levels: list[DataFrame] = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        slot = F.pmod("at", F.lit(FANOUT))
        pivoted = (nodes.where("n > 1").groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"))
                   .agg(F.max(F.expr(f"(n + {FANOUT - 1}) div {FANOUT}")).alias("n"),
                        *[F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(SLOTS)]))
        nodes = written_once(pivoted.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)), "manifest-level")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _with_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with ``path``: the siblings left and right of each node on the way up, empty for the last node of a tree."""
    if not levels:
        return nodes.withColumn("path", F.array().cast(PATH))
    above = _with_paths(levels[0], levels[1:]).select(
        "tree", F.col("at").alias("parent"), *[F.col(s).alias(f"up_{s}") for s in SLOTS], F.col("path").alias("above"))
    slot = F.pmod("at", F.lit(FANOUT))
    siblings = F.struct(F.concat_ws("", *[F.when(slot > i, F.col(f"up_{s}")) for i, s in enumerate(SLOTS)]).alias("left"),
                        F.concat_ws("", *[F.when(slot < i, F.col(f"up_{s}")) for i, s in enumerate(SLOTS)]).alias("right"))
    return (nodes.withColumn("parent", F.expr(f"at div {FANOUT}")).join(above, ["tree", "parent"], "left")
            .withColumn("path", F.when(F.col("above").isNotNull(), F.concat(F.array(siblings), "above")).otherwise(F.array().cast(PATH)))
            .drop("parent", "above", *[f"up_{s}" for s in SLOTS]))


def _last_nodes(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    tops = [x.where("n = 1").select("tree", "digest") for x in (nodes, *levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _grown(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Leaves (tree, digest and others) with their places and the number of leaves in their tree, and the levels above."""
    placed = with_positions(leaves, "tree", order, "at")
    nodes = placed.join(placed.groupBy("tree").agg(F.count("*").alias("n")), "tree")
    return nodes, _levels(nodes.select("tree", "at", "n", "digest"))


def manifest(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``, the siblings that lead from the leaf to the root.

    Leaves are in order of id within their group, nulls first; rows with the same id are
    in order of their digest. Groups are in byte order, the null group first. An
    empty table gives no rows. Columns named like the three results are replaced.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    held = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf_col}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    nodes, levels = _grown(held, ["id", "digest"])
    groups = _last_nodes(nodes, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    group_nodes, group_levels = _grown(groups, ["group"])
    root = _last_nodes(group_nodes, group_levels).select(F.col("digest").alias("root"), "tree")
    tops = written_once(_with_paths(group_nodes, group_levels).join(root, "tree")
                        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("group_path")), "manifest-groups")
    return (_with_paths(nodes, levels).join(tops, "tree")
            .select("row.*", "subroot", "root", F.concat("path", "group_path").alias("path")))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and a path lead to."""
    return F.aggregate(path, leaf, lambda digest, x: F.sha2(F.concat(x["left"], digest, x["right"]), 256))


def manifest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents by source, checked against a copy in which a fifth of the texts lost their capitals.

    Documents whose id has a checksum that 5 divides take the changed text. Their leaf no
    longer leads to the root, unless the text had no capitals.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = scan_table(spark, base_dir, "documents", columns)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_digest([F.col(c) for c in columns]).alias("leaf"),
                         row_digest([*[F.col(c) for c in columns[:-1]], changed]).alias("seen_leaf"))
    rows = manifest(leaves, "source", "doc_id").withColumn("folded_root", folded(F.col("seen_leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
