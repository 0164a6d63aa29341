"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from fleetmart.llm.tasks import stage
from fleetmart.sources.workspace import release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Each iteration takes a node's smallest neighbour as its
    parent, redirects the parent edge to the grandparent (pointer jumping), and moves every other
    edge to the parents of its endpoints. The edge count never grows, path lengths halve, and each
    component converges to a star. Parents are materialized so that joins on them can split skewed keys.
    """
    current = stage(
        _orient_edges(edges.toDF("one", "other").withColumn("moved", lit(True)))
    )
    while not current.filter("moved").isEmpty():
        parents = stage(current.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        is_parent_edge = col("root") == col("parent")
        updated_edges = (
            current.join(parents, "node")
            .join(root_parents, "root", "left")
            .select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
                coalesce("above", "root").alias("other"),
                (~is_parent_edge | isnotnull("above")).alias("moved"),
            )
        )
        previous = current
        current = stage(_orient_edges(updated_edges))
        release_materialized(previous, parents)
    return current.drop("moved")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("one") != col("other"))
        .groupBy(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
        .agg(bool_or("moved").alias("moved"))
    )
