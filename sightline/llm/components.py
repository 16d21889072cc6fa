"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm.storage import store


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find within each batch: its links become stars around the least node of each group."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = parent[x]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        stars = [(x, r) for x in parent if (r := root(x)) != x]
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in stars], kind), pa.array([r for _, r in stars], kind)],
                                         names=["node", "root"])


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the two columns of ``links`` but the roots themselves.

    ``root`` is the least node of the component. Batches of links are first contracted by union-find;
    then every node hands its neighbours over to the least of them, by turns to those above it and to
    those below it, until nothing changes. No step gathers a component in one place: the least
    neighbour is a pre-aggregated minimum, and joins with it can be split where one node has many links.
    """
    kind = links.schema[0].dataType.simpleString()
    edges = store(spark, links.mapInArrow(_contract, f"node {kind}, root {kind}").distinct(), "components-links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = store(spark, both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "components-least")
        edges = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        edges = store(spark, edges, "components-large")
        least = store(spark, edges.groupBy("node").agg(F.min("root").alias("least")), "components-least")
        handed = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = store(spark, least.select("node", F.col("least").alias("root")).union(handed).distinct(), "components-small")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if now == state:
            return edges
        state = now
