"""A tree of clusters: points are split in two again and again, the loosest group first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as C
from ..sources.tables import scratch_path
from .clusters import dense_points

LEAVES = 8
TREE_SCHEMA = "node int, parent int, center array<double>, points long, wssse double"


@dataclass
class Node:
    """A group of points; ``path`` leads to it from the root."""

    path: list[int]
    center: list[float]
    points: int
    wssse: float
    members: Column

    def row(self) -> tuple:
        return self.path[-1], self.path[-2] if len(self.path) > 1 else None, self.center, self.points, self.wssse


def grow_tree(points: DataFrame, width: int, leaves: int = LEAVES, seed: int = 42) -> tuple[list[Node], list[Node]]:
    """All nodes and the leaves of a tree over persisted ``points`` with ``features``.

    The leaf with the greatest cost is split by k-means with two centers, until there
    are ``leaves`` or no leaf holds two distinct points.  Members of a node are told by
    a condition on the features, so that a split moves no rows.
    """
    mean = points.agg(F.count("*"), *(F.avg(F.col("features")[i]) for i in range(width))).first()
    if not mean[0]:
        return [], []
    center = [float(x) for x in mean[1:]]
    cost = C.assign(points, C.Centers([0], [center])).agg(F.sum("distance_sq")).first()[0]
    nodes = [Node([0], center, mean[0], cost, F.lit(True))]
    growing, whole = list(nodes), []
    while growing and len(growing) + len(whole) < leaves:
        node = max(growing, key=lambda n: n.wssse)
        growing.remove(node)
        members = points.where(node.members)
        if not node.wssse or members.select("features").distinct().limit(2).count() < 2:
            whole.append(node)
            continue
        centers = C.fit_kmeans(members, 2, max_iter=100, seed=seed, tol=1e-6)
        sides = C.cluster_stats(C.assign(members, centers), width)
        if len(sides) < 2:
            whole.append(node)
            continue
        nearest = C.nearest("features", centers)["cluster"]
        for side, (size, _, _, cost) in sorted(sides.items()):
            child = Node([*node.path, len(nodes)], centers.coords[side], size, cost, node.members & (nearest == side))
            nodes.append(child)
            growing.append(child)
    return nodes, growing + whole


def cluster_tree(spark: SparkSession, base_dir: str, leaves: int = LEAVES, paths_path: str | None = None) -> DataFrame:
    """Center, size and cost of every node of a tree of clusters.

    Each point's path from the root to its leaf is written to ``paths_path`` (by
    default a new folder of the checkpoint directory).
    """
    points, width = dense_points(spark, base_dir)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes, ends = grow_tree(points, width, leaves)
        path = F.lit(None).cast("array<int>")
        for leaf in ends:
            path = F.when(leaf.members, F.array(*map(F.lit, leaf.path))).otherwise(path)
        points.select("line_id", path.alias("path")).write.parquet(paths_path or scratch_path(spark, "cluster-paths"))
    finally:
        points.unpersist()
    return spark.createDataFrame([n.row() for n in nodes], TREE_SCHEMA)
