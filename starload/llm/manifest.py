"""A Merkle manifest of a dataset, kept as an append log, with proofs for its rows.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of 16, those
hashes again, and so on up to the group's root; the groups' roots give the dataset's root
likewise. Builders take aligned stretches of 4096 leaves and append each node to their part
of the log when it is complete: 16 leaves, then their parent. In such a log a node's place
follows from the sizes of the subtrees before it, so a proof reads the siblings it needs
by their places, without an index. The hashes that the builders end with are the leaves of
the next tier, which has its own builders.

Hashes are lower-case hex text, and a parent hashes the text of its children.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.numbering import dense_number
from starload.session import store

#: Nodes under one parent, and levels of one builder's part over its leaves.
RUN, LEVELS = 16, 3
DIGEST = 64
PATH = "array<struct<before: string, after: string>>"


def node_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while RUN ** levels < leaves:
        levels += 1
    return levels


def log_place(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of the node ``index`` of a level: how many nodes are complete before it.

    With ``end`` leaves written when it completes, these are all of those leaves, the nodes
    over them on the levels below, the earlier ones on its own, and the full ones above.
    """
    end = min((index + 1) * RUN ** level, leaves)
    if level == 0:
        return index + sum(index // RUN ** k for k in range(1, levels + 1))
    below = sum(-(-end // RUN ** k) for k in range(1, level))
    return end + below + index + sum((end - 1) // RUN ** k for k in range(level + 1, levels + 1))


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of a subtree: its nodes in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(node_hash("".join(run)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def siblings(log: str, leaf: int, leaves: int, levels: int) -> list[tuple[str, str]]:
    """For each level, the hashes before and after the node in its run, from the leaf up."""
    found, index, width = [], leaf, leaves
    for level in range(levels):
        first = index - index % RUN
        run = [log_place(level, k, leaves, levels) * DIGEST for k in range(first, min(first + RUN, width))]
        hashes = [log[at : at + DIGEST] for at in run]
        found.append(("".join(hashes[: index - first]), "".join(hashes[index - first + 1 :])))
        index, width = index // RUN, -(-width // RUN)
    return found


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in path:
        node = node_hash(before + node + after)
    return node


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value as its length in UTF-8 bytes, a colon and its text; NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _build(nodes: DataFrame, most: int) -> DataFrame:
    """One tier's log: ``tree, stretch, first, leaves, levels, width, log`` for each aligned stretch
    of ``tree, place, hash, width``, where ``width`` is the number of the tree's nodes here."""
    names, size = ["tree", "stretch", "first", "leaves", "levels", "width", "log"], RUN ** most

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves, width = table.column("hash").to_pylist(), table.column("width")[0].as_py()
        levels, first = most if width > size else height(width), table.column("place")[0].as_py()
        row = [table.column("tree")[0].as_py(), first // size, first, len(leaves), levels, width, "".join(append_nodes(leaves, levels))]
        return pa.table([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row], names)

    dealt = nodes.select("tree", "place", "hash", "width", F.floor(F.col("place") / size).alias("stretch")).repartition("tree", "stretch")
    return store(dealt.groupBy("tree", "stretch").applyInArrow(
        build, "tree string, stretch long, first long, leaves long, levels long, width long, log string"), "manifest-log")


def build_tiers(nodes: DataFrame, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all tiers, leaves first, and ``tree, hash`` of every tree's root."""
    size, tiers, widest = RUN ** levels, [], nodes.agg(F.max("width")).first()[0] or 0
    while True:
        log = _build(nodes, levels)
        tiers.append(log)
        top = F.substring(F.col("log"), -DIGEST, DIGEST).alias("hash")
        if widest <= size:
            return tiers, log.select("tree", top)
        widest = -(-widest // size)
        nodes = log.select("tree", F.col("stretch").alias("place"), top, F.ceil(F.col("width") / size).alias("width"))


def _with_path(log: DataFrame, above: DataFrame) -> DataFrame:
    """A tier's log with the path from the top of each stretch to the root."""
    return log.join(above.select("tree", F.col("place").alias("stretch"), "path"), ["tree", "stretch"])


def leaf_paths(log: DataFrame) -> DataFrame:
    """``tree, place, path`` of every leaf of a tier, from its log with paths."""
    def read(batches):
        for batch in batches:
            for r in batch.to_pylist():
                beyond = [(p["before"], p["after"]) for p in r["path"]]
                for start in range(0, r["leaves"], 256):
                    found = [[{"before": b, "after": a} for b, a in siblings(r["log"], k, r["leaves"], r["levels"]) + beyond]
                             for k in range(start, min(start + 256, r["leaves"]))]
                    places = [r["first"] + start + k for k in range(len(found))]
                    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
                    yield pa.RecordBatch.from_arrays([pa.array([r["tree"]] * len(found)), pa.array(places, pa.int64()),
                                                      pa.array(found, kind)], ["tree", "place", "path"])

    return store(log.mapInArrow(read, f"tree string, place long, path {PATH}"), "manifest-paths")


def with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier's log with each stretch's path to the root, read from the tiers over it.

    ``above`` has the path of each tree's root: ``tree, place`` (0) and ``path``.
    """
    for log in reversed(tiers[1:]):
        above = leaf_paths(_with_path(log, above))
    return _with_path(tiers[0], above)


def _read_proofs(rows: pa.Table, log: pa.Table) -> pa.Table:
    """Each row's proof digest, and the root that its ``shown`` leaf leads to."""
    stretch = log.to_pylist()[0]
    beyond = [(p["before"], p["after"]) for p in stretch["path"]]
    proofs, roots = [], []
    for place, shown in zip(rows.column("place").to_pylist(), rows.column("shown").to_pylist()):
        path = siblings(stretch["log"], place - stretch["first"], stretch["leaves"], stretch["levels"]) + beyond
        proofs.append(node_hash("".join(before + after for before, after in path)))
        roots.append(fold(shown, path))
    kept = rows.select(["doc_id", "tree", "leaf"])
    return kept.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(roots, pa.string()))


def verify_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``doc_id, source, leaf`` and check the leaf that each row ``shown`` has.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the root of the
    row's source and of the dataset, the digest of its siblings' hashes on the way up, and the
    root that the shown leaf leads to with them. Leaves are in order of ``doc_id`` (NULL first),
    repeated ids in order of their hashes; sources in order of their bytes, NULL first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    numbered = dense_number(rows.select(F.col("doc_id").cast("long"), tree, "leaf", "shown"),
                            [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("shown")], "place", [F.col("tree")])
    leaves = store(numbered.withColumn("place", F.col("place") - 1), "manifest-leaves")
    widths = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    tiers, subroots = build_tiers(leaves.select("tree", "place", F.col("leaf").alias("hash")).join(widths, "tree"), levels)

    sources = store(dense_number(subroots, [F.col("tree")], "place").withColumn("place", F.col("place") - 1), "manifest-sources")
    upper, root = build_tiers(sources.select(F.lit("").alias("tree"), "place", "hash", F.lit(sources.count()).alias("width")), levels)
    top = root.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(PATH).alias("path"))
    above = sources.join(leaf_paths(with_paths(upper, top)).select("place", "path"), "place").select(
        "tree", F.lit(0).cast("long").alias("place"), "path")

    log = with_paths(tiers, above)
    left = leaves.withColumn("stretch", F.floor(F.col("place") / RUN ** levels)).groupBy("tree", "stretch")
    found = left.cogroup(log.groupBy("tree", "stretch")).applyInArrow(
        _read_proofs, "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string")
    whole = root.first()  # one hash
    return found.join(subroots.withColumnRenamed("hash", "subroot"), "tree").withColumn(
        "root", F.lit(whole["hash"] if whole else None).cast("string")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
