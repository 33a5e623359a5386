"""A Merkle manifest of a dataset that proves or refutes single documents.

Documents of one group are the leaves of a tree in order of their ids; eight consecutive
nodes hash to the node above them, and the groups' roots form one more tree. Digests are
SHA-256, and a node hashes the hexadecimal digests below it.

Trees are stored as blocks, aligned subtrees of four levels of eight, one row each. A
block lies in van Emde Boas order: the upper half of its levels comes first as a subtree,
then each subtree that hangs below, all laid out by the same rule. Plain address
arithmetic finds every node, so building a tree and collecting siblings touch few distant
bytes at any cache size. The roots of blocks are the leaves of the next layer of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, saved
from .ordering import running_total

ARITY = 8
BLOCK_HEIGHT = 4
_BYTES = 32


def _nodes(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def addresses(levels: int, starts: np.ndarray | None = None) -> list[np.ndarray]:
    """For each depth, where the nodes lie of equal subtrees that begin at ``starts`` (by default one, at 0)."""
    starts = np.zeros(1, "int64") if starts is None else starts
    if levels == 1:
        return [starts]
    top = levels // 2
    below = (starts + _nodes(top))[:, None] + np.arange(ARITY**top) * _nodes(levels - top)
    return addresses(top, starts) + addresses(levels - top, below.ravel())


_places = cache(addresses)


def _parent(digests: list[bytes]) -> bytes:
    return sha256(b"".join(digests).hex().encode()).digest()


def build_block(leaves: list[bytes], height: int) -> bytes:
    """The nodes above and including ``leaves``; its first 32 bytes are the block's root."""
    where = _places(height + 1)
    nodes = np.zeros((_nodes(height + 1), _BYTES), "u1")
    for depth in range(height, -1, -1):
        nodes[where[depth][: len(leaves)]] = np.frombuffer(b"".join(leaves), "u1").reshape(-1, _BYTES)
        leaves = [_parent(leaves[i : i + ARITY]) for i in range(0, len(leaves), ARITY)] if depth else leaves
    return nodes.tobytes()


def leaf_paths(nodes: bytes, height: int, leaves: int, above: bytes) -> list[bytes]:
    """The path of each leaf of a block: for each level up to the root of all, its place among the siblings, their number and their digests."""
    where, paths = _places(height + 1), [above]
    for depth in range(1, height + 1):
        level = [nodes[_BYTES * a : _BYTES * (a + 1)] for a in where[depth][: -(-leaves // ARITY ** (height - depth))].tolist()]
        runs = [level[i : i + ARITY] for i in range(0, len(level), ARITY)]
        paths = [bytes((k, len(run) - 1)) + b"".join(run[:k] + run[k + 1 :]) + path for run, path in zip(runs, paths) for k in range(len(run))]
    return paths


def fold(leaf: bytes, path: bytes) -> tuple[bytes, str]:
    """The root that a leaf leads to with the siblings of a path, and the digest of those siblings."""
    at, seen = 0, []
    while at < len(path):
        cut, end = at + 2 + _BYTES * path[at], at + 2 + _BYTES * path[at + 1]
        seen.append(path[at + 2 : end])
        leaf = _parent([path[at + 2 : cut], leaf, path[cut:end]])
        at = end
    return leaf, _parent(seen).hex()


def record_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and itself, or ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _blocks(leaves: pd.Series, heights: pd.Series) -> pd.Series:
    return pd.Series([build_block(list(found), n) for found, n in zip(leaves, heights)], dtype=object)


def build_trees(leaves: DataFrame, height: int = BLOCK_HEIGHT) -> tuple[list[DataFrame], DataFrame]:
    """Layers of stored blocks, lowest first, and the root of each tree (``tree``, ``digest``).

    ``leaves`` has ``tree``, ``place`` (from 0, without gaps), ``digest`` and any further
    columns, which the lowest blocks keep with their members. A tree's top block is only
    as high as it needs to be, and all others have ``height`` levels above their leaves.
    """
    layers, roots, full = [], [], ARITY**height
    block_of = F.pandas_udf(_blocks, "binary")
    levels = sum((F.col("size") > ARITY**k).cast("int") for k in range(height))
    while True:
        rest = [c for c in leaves.columns if c not in ("tree", "place")]
        placed = saved(leaves.withColumn("block", F.shiftright("place", 3 * height)), "placed")
        # Only a row for each block meets its tree's size, so that no task gets a whole tree's leaves.
        lasts = placed.groupBy("tree", "block").agg(F.max("place").alias("last"))
        sizes = lasts.groupBy("tree").agg((F.max("last") + 1).alias("size"))
        shapes = saved(lasts.join(sizes, "tree").select("tree", "block", (F.col("size") <= full).alias("top"), levels.alias("height")), "shapes")
        blocks = placed.groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("members")).join(shapes, ["tree", "block"])
        blocks = saved(blocks.withColumn("nodes", block_of("members.digest", "height")), "tree-blocks")
        layers.append(blocks)
        tops = blocks.select("tree", "top", F.col("block").alias("place"), F.substring("nodes", 1, _BYTES).alias("digest"))
        roots.append(tops.where("top").select("tree", "digest"))
        leaves = tops.where("not top").drop("top")
        if leaves.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return layers, found


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            places = [m["place"] for m in row["members"]]
            paths = leaf_paths(row["nodes"], row["height"], len(places), row["path"])
            columns = [pa.array([row["tree"]] * len(places), pa.string()), pa.array(places, pa.int64()), pa.array(paths, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "path"])


def _block_paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The path above each of the lowest blocks, from the paths above the trees' roots (``tree``, ``path``)."""
    paths = None
    for depth, blocks in reversed(list(enumerate(layers))):
        own = blocks.where("top").select("tree", "block").join(tops, "tree")
        paths = own if paths is None else own.unionByName(paths)
        if depth:
            paths = _handed_down(blocks, paths)
    return paths


def _handed_down(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    return blocks.join(paths, ["tree", "block"]).mapInArrow(_paths_below, "tree string, block long, path binary")


_PROOF = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _PROOF.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            members, root = row["members"], row["root"]
            paths = leaf_paths(row["nodes"], row["height"], len(members), row["path"])
            folded = [fold(m["claim"], path) for m, path in zip(members, paths)]
            columns = [
                pa.array([m["id"] for m in members], pa.int64()),
                [m["digest"].hex() for m in members],
                [row["subroot"].hex()] * len(members),
                [root.hex()] * len(members),
                [proof for _, proof in folded],
                [end.hex() for end, _ in folded],
                [end == root for end, _ in folded],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def prove_records(records: DataFrame, height: int = BLOCK_HEIGHT) -> DataFrame:
    """Builds the manifest of ``records`` and checks a claimed digest of each of them against its root.

    ``records`` has ``group`` (string), ``id`` (long), ``digest`` and ``claim`` (32 bytes).
    Leaves of a group are in order of ids, null first; rows of equal id are in order of
    their digests. A null group is one of its own and comes first. An empty table gives an
    empty result. A record alone in its group is itself the group's root.
    """
    prepare(records.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    stored = saved(records.select(tree.alias("tree"), "id", "digest", "claim"), "leaves")
    layers, subroots = build_trees(running_total(stored, ["tree"], "id", F.lit(1), "place", ("digest", "claim")), height)

    # One row for each group, so one task can number them.
    place = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    upper, top = build_trees(subroots.select(F.lit("").alias("tree"), place.alias("place"), "digest", F.col("tree").alias("group")), height)
    root = top.first()
    start = top.select("tree", F.lit(b"").alias("path"))
    groups = upper[0].select(F.explode("members").alias("m")).select("m.place", F.col("m.group").alias("tree"), F.col("m.digest").alias("subroot"))
    paths = _handed_down(upper[0], _block_paths(upper, start)).select(F.col("block").alias("place"), "path")
    groups = saved(groups.join(paths, "place").select("tree", "subroot", "path"), "groups")

    below = layers[0].join(_block_paths(layers, groups.select("tree", "path")), ["tree", "block"]).join(groups.select("tree", "subroot"), "tree")
    return below.withColumn("root", F.lit(root and bytes(root.digest)).cast("binary")).mapInArrow(_prove, _PROOF)


def manifest_query(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by language, checked against a copy in which a third of the texts lost its capitals."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "".join(map(chr, range(65, 91)))
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    both = docs.withColumn("copied", copied)
    records = both.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), record_digest(*fields).alias("digest"), record_digest(*fields[:-1], "copied").alias("claim"))
    return prove_records(records).withColumnRenamed("id", "doc_id")
