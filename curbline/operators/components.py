"""Connected components by iterative graph contraction.

Edges are range-partitioned evenly, and each task contracts its local components to one root each.
Most components lie within a single partition and are resolved in the first pass. A node assigned
several roots links those roots, which yields a much smaller graph that is processed recursively.
Roots are chosen by hash, so even a long chain takes a logarithmic number of passes.
"""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from curbline.session import register_module_by_value
from curbline.workspace import materialize, materialize_with_metrics

register_module_by_value(__name__)

# A task contracts this many Arrow batches at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 100
# Contraction is ineffective on small partitions, so use fewer tasks as the graph shrinks.
EDGES_PER_TASK = 100_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in the component of each node from 0 to ``n_nodes - 1``."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        endpoint_roots = np.stack([root[left], root[right]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = edges.melt("scope", ["a", "b"], value_name="node")[
            ["scope", "node"]
        ]
        endpoints.insert(
            0, "priority", pd.util.hash_pandas_object(endpoints["node"], index=False)
        )
        ranks = endpoints.groupby(list(endpoints.columns)).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(ranks, return_index=True)[1]].drop(
            columns="priority"
        )
        roots = find_component_roots(len(nodes), *np.split(ranks, 2))
        yield nodes.assign(root=nodes["node"].to_numpy()[roots])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of non-null ``(scope, a, b)`` edges as ``(scope, node, component)``.

    Each scope is an independent graph, and each component is identified by one of its nodes.
    """
    return _label_components(
        _range_partition_edges(materialize(edges.select("scope", "a", "b").distinct()))
    )


def _range_partition_edges(edges: DataFrame) -> DataFrame:
    return edges.repartitionByRange("scope", "a", "b")


def _label_components(edges: DataFrame) -> DataFrame:
    local_roots = materialize(
        edges.mapInPandas(_contract_edges, edges.toDF("scope", "node", "root").schema)
    )
    labels = local_roots.groupBy("scope", "node").agg(F.min("root").alias("component"))
    conflicts = local_roots.join(labels, ["scope", "node"]).where(
        col("root") != col("component")
    )
    root_edges = (
        conflicts.select("scope", "component", "root").distinct().toDF(*edges.columns)
    )
    contracted, metrics = materialize_with_metrics(root_edges, n_edges=count("*"))
    if not metrics["n_edges"]:
        return labels
    n_tasks = ceil(metrics["n_edges"] / EDGES_PER_TASK)
    merged = _label_components(
        _range_partition_edges(contracted).coalesce(n_tasks)
    ).toDF("scope", "component", "merged")
    return materialize(
        labels.join(merged, ["scope", "component"], "left").select(
            "scope", "node", coalesce("merged", "component").alias("component")
        )
    )
