"""Distributed connected components for graphs of any size and topology."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from ladderlake.llm.kernels import forest
from ladderlake.llm.steps import Store
from ladderlake.operators.joins import lookup_join

LINK_SCHEMA = "node long, parent long"


def connected_components(
    store: Store, edges: DataFrame, edges_per_task: int = 2**20
) -> DataFrame:
    """Map each `node` in `edges` to the minimum node of its component as `parent`. Those root nodes have no row.

    In each iteration, tasks contract `edges_per_task` edges at a time, which fully resolves a graph within that limit.
    Each node then takes its minimum parent, jumps to that node's parent, and relinks its other parents to it. This
    pointer jumping halves path lengths, and no single task receives all edges of a high-degree node.
    """
    contract = partial(forest.contract, most_links=edges_per_task)
    while True:
        edges = store(edges)
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        edges = store(edges.coalesce(n_tasks).mapInArrow(contract, LINK_SCHEMA))
        if n_tasks == 1:
            return edges
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("least")))
        grandparents = min_parents.selectExpr("node AS parent", "least AS above")
        updates = lookup_join(edges, grandparents, ["parent"], ["node"], "left").join(
            min_parents, "node"
        )
        updates = store(
            updates.select("node", "parent", least("least", "above").alias("target"))
        )
        relinked_edges = updates.filter("parent != target").selectExpr(
            "parent AS node", "target AS parent"
        )
        if relinked_edges.isEmpty():
            return min_parents.withColumnRenamed("least", "parent")
        edges = (
            updates.selectExpr("node", "target AS parent")
            .union(relinked_edges)
            .distinct()
        )
