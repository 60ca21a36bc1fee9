"""The manifest against trees worked out in plain Python, over rows made up for the test."""

import random
from collections import defaultdict

import pytest

from starload.llm.manifest import append_nodes, fold, height, log_place, node_hash, siblings, verify_rows


def levels_of(leaves):
    """All levels of a tree, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([node_hash("".join(levels[-1][k:k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


def proof(levels, index):
    path = []
    for level in levels[:-1]:
        first = index // 16 * 16
        path.append(("".join(level[first:index]), "".join(level[index + 1:first + 16])))
        index //= 16
    return path


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 273, 300, 4096])
def test_places_in_the_log_follow_from_sizes(n):
    leaves = [node_hash(str(k)) for k in range(n)]
    levels, log = levels_of(leaves), append_nodes(leaves, height(n))
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        assert [log[log_place(level, k, n, height(n))] for k in range(len(nodes))] == nodes
    for k in {0, n // 2, n - 1}:
        path = siblings("".join(log), k, n, height(n))
        assert path == proof(levels, k) and fold(leaves[k], path) == levels[-1][0]


def expected(rows):
    by_source, out = defaultdict(list), []
    for r in rows:
        by_source[r[1]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([r[2] for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    for place, s in enumerate(order):
        for k, r in enumerate(sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))):
            path = proof(trees[s], k) + proof(top, place)
            folded = fold(r[3], path)
            out.append((r[0], r[2], trees[s][-1][0], top[-1][0], node_hash("".join(a + b for a, b in path)), folded, folded == top[-1][0]))
    return out


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_plain_python(spark, levels):
    rng = random.Random(6)
    rows = []
    for k in range(900):
        source = "hot" if k % 3 else rng.choice([None, "", "é", "one", *(f"s{i}" for i in range(20))])
        leaf = node_hash(str(k))
        rows.append((k, source, leaf, node_hash("altered") if k % 7 == 0 else leaf))
    rows += [rows[1], (None, "hot", node_hash("x"), node_hash("x")), (5000, "alone", node_hash("y"), node_hash("y"))]
    got = verify_rows(spark.createDataFrame(rows, "doc_id long, source string, leaf string, shown string").repartition(5), levels).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string, shown string")
    assert verify_rows(none).collect() == []
