"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

Every row descends the tree by its key alone: at each level the children draw a
hash of their name and the key, weighted by the shards below them, and the
lowest draw wins. A child's draw depends on nothing but itself. Where a weight
rises, rows can only move into that subtree; where it falls, only out of it;
rows elsewhere stay. Placing a row needs no shuffle and no table of keys. All
steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.llm.names import unused
from civicpulse.llm.positions import with_positions
from civicpulse.sources.tables import scan_table


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands, and its share of the rows in proportion to the other shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


#: 16 equal shards: four regions of two racks with two shards each.
SIXTEEN = tuple(Shard(i, f"region{i // 4}", f"rack{i // 2 % 2}") for i in range(16))


def _children(shards: Sequence[Shard], depth: int) -> dict[tuple[str, ...], dict[tuple[str, ...], float]]:
    """The nodes of a level with the weight of their shards, by parent. Nodes without weight are left out."""
    levels: dict[tuple[str, ...], dict[tuple[str, ...], float]] = {}
    for shard in shards:
        path = (shard.region, shard.rack, str(shard.number))[:depth + 1]
        if shard.weight:
            siblings = levels.setdefault(path[:-1], {})
            siblings[path] = siblings.get(path, 0.0) + shard.weight
    return levels


def _checked(shards: Sequence[Shard]) -> None:
    if len({s.number for s in shards}) < len(shards):
        raise ValueError("shard numbers must differ")
    if any(not 0 <= s.weight < float("inf") for s in shards) or not any(s.weight for s in shards):
        raise ValueError("weights must be finite and not negative, and one of them positive")


def _lowest_draw(key: Column, siblings: dict[tuple[str, ...], float]) -> Column:
    """The last name of the node with the lowest draw: -ln(u) / weight, with u from the hash of path and key."""
    draws = []
    for path, weight in siblings.items():
        u = (F.shiftrightunsigned(F.xxhash64(F.lit("\x1f".join(path)), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(weight)).alias("draw"), F.lit(path[-1]).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def with_shards(rows: DataFrame, key_col: str, shards: Sequence[Shard] = SIXTEEN, prefix: str = "") -> DataFrame:
    """The rows with the columns ``region``, ``rack`` and ``shard`` (int), their names led by ``prefix``.

    Rows with the same key share a shard, and so do all rows without a key.
    Columns of the same names are replaced. An empty table stays empty.
    """
    _checked(shards)
    names = [f"{prefix}region", f"{prefix}rack", f"{prefix}shard"]
    key, *path = unused(rows, "_key", "_region", "_rack", "_shard")
    placed = rows.withColumn(key, F.col(f"`{key_col}`").cast("string"))
    for depth in range(len(path)):
        chosen = F.lit(None).cast("string")
        for parent, siblings in _children(shards, depth).items():
            here = F.lit(True)
            for node, name in zip(path, parent):
                here = here & (F.col(node) == name)
            chosen = F.when(here, _lowest_draw(F.col(key), siblings)).otherwise(chosen)
        placed = placed.withColumn(path[depth], chosen)
    return placed.withColumns({names[0]: F.col(path[0]), names[1]: F.col(path[1]), names[2]: F.col(path[2]).cast("int")}).drop(key, *path)


def placement(docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document lies: shard, its place there, its size and checksum, and its shard after growth.

    ``size`` is the text's length in UTF-8 bytes and one more. A null text counts
    as empty. ``slot`` counts the rows of a shard from 0, by id (null ids first);
    repeated rows take a slot each. ``grown_shard`` is the shard under the layout ``grown``.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    slim = docs.select(F.col(f"`{id_col}`").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    placed = with_shards(with_shards(slim, "doc_id", shards), "doc_id", grown, "grown_")
    return with_positions(placed.drop("grown_region", "grown_rack"), "shard", ["doc_id", "text_crc32", "size"], "slot")


def placement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards, and where they go when a new region brings a 17th: nowhere, or into it."""
    docs = scan_table(spark, base_dir, "documents", ["doc_id", "text"])
    rows = placement(docs, SIXTEEN, (*SIXTEEN, Shard(16, "region4", "rack0")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                       "grown_shard", "region", "rack")
