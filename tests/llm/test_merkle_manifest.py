"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from civicpulse.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The last node of a tree, and for each leaf the siblings of every level as (left, right)."""
    paths, homes = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(homes):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            paths[leaf].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        homes = [at // 16 for at in homes]
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_report_matches_plain_python(spark, tmp_path):
    sources = [None, "", "b", "é", "a", *[f"s{i:02}" for i in range(14)]]
    sizes = [1, 2, 17, 16, 290, *[1 + i % 3 for i in range(14)]]
    rows, doc = [], 0
    for source, size in zip(sources, sizes):
        for _ in range(size):
            rows.append((doc * 7 % 5003, source, None if doc % 11 == 0 else "en", doc, None if doc % 13 == 0 else f"Ünit {doc} Text\n" * (doc % 4)))
            doc += 1
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in merkle_manifest.manifest_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([digest(*map(field, r)) for r in groups[s]]) for s in order}
    root, tops = climb([trees[s][0] for s in order])
    for source, top in zip(order, tops):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            path, out = path + top, got[row[0]]
            assert (out.leaf, out.subroot, out.root) == (digest(*map(field, row)), subroot, root)
            assert out.proof_sha256 == digest(*[x for pair in path for x in pair])
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if c < "\x80" else c for c in text)
            node = digest(*map(field, (*row[:4], text)))
            for left, right in path:
                node = digest(left, node, right)
            assert (out.folded_root, out.verified) == (node, node == root)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_repeated_rows_and_taken_names(spark, n):
    rows = spark.createDataFrame([(None, None, "x", "mine", 1, 2)] * n, "id long, tree string, leaf string, path string, at int, digest int")
    out = merkle_manifest.manifest(rows.withColumn("leaf", merkle_manifest.row_digest([F.col("leaf")])), "tree", "id").collect()
    assert len(out) == n
    leaf = digest("1:x")
    for r in out:
        assert r.root == r.subroot == (leaf if n == 1 else digest(*[leaf] * n))
        assert (r.at, r.digest, len(r.path)) == (1, 2, int(n > 1))
