"""Exact top-k inner-product search with ball trees, branch and bound.

Vectors are dealt into shards, and each shard is a ball tree. For a query q and a ball with
centre c and radius r no vector scores above q·c + |q| r. Of two halves the one with the
greater bounds is visited first, and a ball whose bound is below the query's k-th best score
so far is skipped with all below it. The scores that each query reaches in one shard are
shared as the starting bar for all the others. Equal scores are kept, so ties are settled
exactly.
Scores are whole numbers and exact at any size of the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import prepare, saved

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
LEAF_ROWS = 128
TOP = 20
LEAST, GREATEST = -(2**63), 2**63 - 1


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. One that needs more than 64 bits is the nearest long."""
    reach = float(queries.shape[1]) * np.abs(queries.astype("float64")).max() * np.abs(vectors.astype("float64")).max()
    if reach < 2**53:
        return (queries.astype("float64") @ vectors.T.astype("float64")).astype("int64")
    if reach < 2**62:
        return queries @ vectors.T
    wide = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(wide, LEAST, GREATEST).astype("int64")


class BallTree:
    """Integer vectors halved along their widest direction until ``LEAF_ROWS`` are left."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.nodes = ids, vectors, []
        self.most = float(np.abs(vectors.astype("float64")).max())
        self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype("float64")
        centre = points.mean(axis=0)
        radius = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        at = len(self.nodes)
        self.nodes.append(None)
        children = ()
        if len(rows) > LEAF_ROWS:
            order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
            half = len(rows) // 2
            children = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        self.nodes[at] = (centre, radius, children, rows)
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(scores, ids) of up to ``k`` vectors for each query, none below its bar, its own id left out."""
        points = queries.astype("float64")
        norms = np.sqrt((points**2).sum(axis=1))
        bars = bars.copy()
        # Whole numbers this small have exact sums in floats, whose products are fast.
        reach = points.shape[1] * np.abs(points).max() * self.most
        kind = "float32" if reach < 2**24 else "float64" if reach < 2**53 else None
        asked, stored = (queries.astype(kind), self.vectors.astype(kind)) if kind else (queries, self.vectors)
        best = [(np.empty(0, "int64"), np.empty(0, "int64")) for _ in query_ids]

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            rounding = 1e-9 * norms[who] * (np.sqrt(centre @ centre) + radius) + 1e-6
            return points[who] @ centre + norms[who] * radius + rounding

        def visit(node: int, who: np.ndarray, limits: np.ndarray) -> None:
            who = who[(limits >= bars[who]) | (bars[who] == LEAST)]
            if not len(who):
                return
            children, rows = self.nodes[node][2:]
            if children:
                # All queries stay together, for few large products; most of them see their nearer half first.
                both = [(c, bound(c, who)) for c in children]
                for child, limits in both if (both[0][1] >= both[1][1]).mean() >= 0.5 else both[::-1]:
                    visit(child, who, limits)
                return
            scores = asked[who] @ stored[rows].T if kind else exact_products(asked[who], stored[rows])
            reached = (scores >= bars[who, None]).any(axis=1)
            for i, row in zip(who[reached], scores[reached].astype("int64")):
                hit = np.flatnonzero((row >= bars[i]) & (self.ids[rows] != query_ids[i]))
                if len(hit):
                    found = np.concatenate([best[i][0], row[hit]])
                    ids = np.concatenate([best[i][1], self.ids[rows[hit]]])
                    order = np.lexsort((ids, ~found))[:k]
                    best[i] = found[order], ids[order]
                    if len(order) == k:
                        bars[i] = max(bars[i], found[order[-1]])

        every = np.arange(len(query_ids))
        visit(0, every, bound(0, every))
        return best


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _filled(vector: Column, width: int) -> Column:
    vector = vector.cast("array<bigint>")
    return F.when(F.size(vector) < width, F.concat(vector, F.array_repeat(F.lit(0).cast("bigint"), width - F.size(vector)))).otherwise(vector)


def meetings(sent: DataFrame, shards: DataFrame, parts: int) -> DataFrame:
    """Blocks of queries (``shard``, ``q_ids``, ``q_vectors``, ``bars``) beside the vectors of their shard.

    Blocks are sent to every shard, so together they outgrow both tables and are never
    broadcast. Shards are dealt over ``parts`` tasks, however few bytes they have.
    """
    met = sent.repartition(parts, "shard").join(shards.repartition(parts, "shard").hint("merge"), "shard")
    return met.select("shard", "ids", "vectors", "q_ids", "q_vectors", "bars")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors of greatest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` (long, not null) and ``vector`` (longs). Rows with a null
    vector take no part, and a query does not find its own id. Components that a shorter
    vector lacks count as 0, and an empty table gives no rows. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Queries meet the shards in blocks.
    """
    prepare(vectors.sparkSession)
    vectors, queries = (saved(t.where("vector is not null").select("vec_id", "vector"), "vectors") for t in (vectors, queries))
    longest = vectors.select("vector").unionByName(queries.select("vector")).agg(F.max(F.size("vector"))).first()[0]
    vectors, queries = (t.withColumn("vector", _filled(F.col("vector"), max(1, longest or 0))) for t in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(table: DataFrame, parts: int, name: str) -> DataFrame:
        return table.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    packed = dealt(vectors, shards, "shard").groupBy("shard").agg(F.collect_list("vec_id").alias("ids"), F.collect_list("vector").alias("vectors"))
    packed = saved(packed, "shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                if one["shard"][0].as_py() != shard:
                    shard = one["shard"][0].as_py()
                    tree = BallTree(one["ids"].values.to_numpy()[slice(*one["ids"].offsets.to_numpy())], _matrix(one["vectors"][0].values))
                asked = one["q_ids"][0].values.to_numpy()
                bars = np.array(one["bars"][0].as_py(), "int64")
                found = tree.search(asked, _matrix(one["q_vectors"][0].values), bars, k)
                columns = [np.repeat(asked, [len(f[0]) for f in found]), np.concatenate([f[1] for f in found]), np.concatenate([f[0] for f in found]).astype("int64")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def against(asked: DataFrame, where: Column) -> DataFrame:
        gathered = dealt(asked, blocks, "block").groupBy("block").agg(
            F.collect_list("vec_id").alias("q_ids"), F.collect_list("vector").alias("q_vectors"), F.collect_list("bar").alias("bars")
        )
        sent = gathered.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(where)
        return saved(meetings(sent, packed, 4 * shards).mapInArrow(search, "query_id long, vec_id long, score long"), "found")

    home = F.pmod(F.col("block"), F.lit(shards)) == F.col("shard")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = against(queries.withColumn("bar", F.lit(LEAST)), home)
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        barred = queries.join(reached, queries.vec_id == reached.query_id, "left").select("vec_id", "vector", F.coalesce("low", F.lit(LEAST)).alias("bar"))
        found = found.unionByName(against(barred, ~home))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(rows, rows.where(F.col("vec_id") % 20 == 0))
