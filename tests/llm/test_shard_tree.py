"""Shard placement: counts, slots, weights, and which rows move when the tree changes."""

import collections
import zlib

import pytest

from civicpulse.llm.shard_tree import SIXTEEN, Shard, placement, with_shards

SCHEMA = "doc_id long, text string, shard string, _key int, slot int"


def homes(spark, shards, n=4000):
    return {r.id: r for r in with_shards(spark.range(n), "id", shards).collect()}


def test_slots_sizes_and_odd_rows(spark):
    rows = [(i, "é" * (i % 7), "mine", 1, 2) for i in range(300)] + [(5, "same", "x", 1, 1)] * 400 + [(None, None, "x", 1, 1)] * 3
    grown = (*SIXTEEN, Shard(16, "region4", "rack0"))
    out = placement(spark.createDataFrame(rows, SCHEMA).repartition(5), SIXTEEN, grown).collect()
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in out) == collections.Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = collections.defaultdict(list)
    for r in out:
        slots[r.shard].append((r.slot, r.doc_id))
        assert r.grown_shard in (r.shard, 16)
    for places in slots.values():
        places.sort()
        assert [s for s, _ in places] == list(range(len(places)))
        ids = [(i is not None, i or 0) for _, i in places]
        assert ids == sorted(ids)
    by_id = collections.defaultdict(set)
    for r in out:
        by_id[r.doc_id].add(r.shard)
    assert all(len(s) == 1 for s in by_id.values())


def test_weights_share_the_rows(spark):
    shards = [Shard(0, "a", "x", 1), Shard(1, "a", "y", 3), Shard(2, "b", "x", 4), Shard(3, "b", "x", 0)]
    count = collections.Counter(r.shard for r in homes(spark, shards, 20_000).values())
    assert [round(count[i] / 2500) for i in range(4)] == [1, 3, 4, 0]


def test_movement_stays_in_the_changed_subtree(spark):
    before = homes(spark, SIXTEEN)
    heavier = homes(spark, [s if s.number != 5 else Shard(5, s.region, s.rack, 3.0) for s in SIXTEEN])
    moved = [(before[i], heavier[i]) for i in before if before[i].shard != heavier[i].shard]
    assert moved
    for old, new in moved:
        assert new.region == "region1"  # rows of other regions move only into the changed one
        if old.region == "region1":
            assert new.rack == "rack0" and (old.rack != "rack0" or new.shard == 5)


def test_empty_table_and_wrong_layouts(spark):
    assert placement(spark.createDataFrame([], SCHEMA), SIXTEEN, SIXTEEN).count() == 0
    for shards in ([], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x", -1)], [Shard(0, "a", "x"), Shard(0, "b", "x")]):
        with pytest.raises(ValueError):
            with_shards(spark.range(1), "id", shards)
