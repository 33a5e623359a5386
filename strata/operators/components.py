"""Connected components of a graph given as node and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node ``id`` with ``label``, the least id of its component.

    ``edges`` has ``src`` and ``dst``. A round takes the least label among a node's
    neighbours and then follows that label to its own label, so long chains shrink
    by halves. Rounds go on until no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = saved(both.where("src != dst").distinct(), "edges")
    labels = nodes.select("id", F.col("id").alias("label")).distinct()
    while True:
        near = both.join(labels, both.src == labels.id).groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("near"))
        step = labels.join(near, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        roots = step.select(F.col("id").alias("label"), F.col("label").alias("root"))
        moved = saved(step.join(roots, "label").select("id", F.col("root").alias("label"), (F.col("root") != F.col("old")).alias("moved")), "labels")
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels
