"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.staging import ParquetStager


def connected_components(edges: DataFrame, stage: ParquetStager) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two integer columns. Each iteration hooks every node to its smallest neighbour as
    its parent, shortcuts to that neighbour's parent, and rewires the remaining edges to their
    endpoints' parents (Liu and Tarjan, 2019). Path lengths halve each iteration until every
    component is a star. An iteration uses only aggregations and two joins, so no task ever holds
    a node's full adjacency list.
    """
    edge_cols = edges.columns
    edges = edges.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("root")
    )
    edges, changed = edges.filter("node != root"), True
    while changed:
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("hook")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "next"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("next", "root")
        rewired = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("upper"),
            F.least(src, dst).alias("lower"),
            ((src != F.col("node")) | (dst != F.col("root"))).alias("moved"),
        )
        deduplicated = rewired.groupBy("upper", "lower").agg(
            F.max("moved").alias("moved")
        )
        deduplicated, changed = stage.measuring(deduplicated, F.max("moved"))
        edges = deduplicated.selectExpr("upper AS node", "lower AS root")
    return edges
