"""Connected components and root finding in O(log n) iterations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import (
    checkpoint,
    checkpoint_iteration,
    checkpoint_with_metrics,
)
from matchflow.operators.joins import LookupJoin, lookup_join, estimate_size_in_bytes

EDGES_PER_TASK = 500_000
_MIN_EDGES_PER_TASK = 5000


def index_nodes(
    input_edges: DataFrame, **aggregates: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the names in `node` and `other` with numeric IDs, which are cheaper to shuffle in a loop.

    Every name must appear in the `node` column. Returns the nodes (`name`, the `aggregates` over each
    node's edges, and its ID as `node`) and the indexed edges.
    """
    input_edges = checkpoint(input_edges)
    nodes = input_edges.groupBy(*named(name="node")).agg(*named(**aggregates))
    nodes = nodes.select("*", *named(node="monotonically_increasing_id()"))
    nodes, metrics = checkpoint_with_metrics(nodes, size=estimate_size_in_bytes(nodes))
    indexed_edges = input_edges
    for endpoint in ("node", "other"):
        join = LookupJoin.choose(input_edges.select(endpoint), metrics["size"])
        indexed_edges = join(
            indexed_edges,
            nodes.selectExpr(f"name AS {endpoint}", "node AS number"),
            [endpoint],
        )
        indexed_edges = indexed_edges.drop(endpoint).withColumnRenamed(
            "number", endpoint
        )
    return nodes, indexed_edges


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` of an undirected two-column edge list with a `label` that identifies its component.

    A self-loop only declares the node. Uses randomised contraction (Boegeholz, Brand and Todor, 2020):
    every node merges into the neighbour with the smallest hash, which shrinks any graph, including long
    chains, by a constant factor per iteration. To avoid many tiny jobs in the final iterations, the graph
    is processed in a single task once at most `edges_per_task` edges remain. The label is one of the
    component's nodes.
    """
    symmetric_edges = input_edges.toDF("a", "b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    all_edges, metrics = checkpoint_iteration(
        symmetric_edges.toDF("node", "other").distinct(),
        edges="count_if(node <> other)",
    )
    edges = all_edges.filter("node <> other")

    # One (node-to-label mapping, size in bytes) pair per iteration, starting with the identity mapping.
    mappings = [(all_edges.selectExpr("node", "node AS label").distinct(), 0)]
    while metrics["edges"]:
        if len(mappings) > 1 and metrics["edges"] <= edges_per_task:
            mapping = _label_small_graph(edges)
            mapping, mapping_metrics = checkpoint_iteration(
                mapping, size=estimate_size_in_bytes(mapping)
            )
            mappings.append((mapping, mapping_metrics["size"]))
            break
        node_hash, neighbour_hash = (
            f"xxhash64({endpoint}, {len(mappings)})" for endpoint in ("node", "other")
        )
        representative = f"if(min({neighbour_hash}) < {node_hash}, min_by(other, {neighbour_hash}), node)"
        num_partitions = metrics["edges"] // _MIN_EDGES_PER_TASK + 1
        mapping = (
            edges.groupBy("node")
            .agg(*named(label=representative))
            .coalesce(num_partitions)
        )
        mapping, mapping_metrics = checkpoint_iteration(
            mapping, size=estimate_size_in_bytes(mapping)
        )
        mappings.append((mapping, mapping_metrics["size"]))

        join = LookupJoin.choose(edges.select("node"), mapping_metrics["size"])
        partly_relabelled = join(edges, mapping, ["node"]).selectExpr(
            "other AS node", "label AS other"
        )
        relabelled = join(partly_relabelled, mapping, ["node"]).selectExpr(
            "label AS node", "other"
        )
        edges, metrics = checkpoint_iteration(
            relabelled.filter("node <> other").distinct().coalesce(num_partitions),
            edges="count(*)",
        )

    # Compose the mappings in reverse order, so each join is only as large as the graph at that iteration.
    labels, size = mappings.pop()
    for previous_mapping, previous_size in reversed(mappings):
        join = LookupJoin.choose(previous_mapping.select("label"), size)
        composed = join(
            previous_mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = composed.selectExpr("node", "coalesce(final, label) AS label")
        size = previous_size
    return labels


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Compute each `node`'s component `label` in a single task. `edges` must include both directions."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = pa.Table.from_batches(batches)
        nodes = pc.unique(graph["node"])
        src, dst = (
            pc.index_in(graph[endpoint], nodes).to_numpy()
            for endpoint in ("node", "other")
        )
        labels = np.arange(len(nodes))
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, labels[src], labels[dst])
            while (labels[labels] != labels).any():
                labels = labels[labels]
        yield pa.record_batch({"node": nodes, "label": nodes.take(labels)})

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "label").schema.toNullable()
    )


def add_group_stats(members: DataFrame, member_col: str, keys: list[str]) -> DataFrame:
    """Add the minimum member (`least`) and the `size` of each row's group. Rows with a null key are singletons."""
    members = checkpoint(members)
    groups = (
        members.groupBy(*keys)
        .agg(*named(least=f"min({member_col})", size="count(*)"))
        .filter("size > 1")
    )
    return lookup_join(members, groups, keys, "left").select(
        *members.columns,
        *named(least=f"coalesce(least, {member_col})", size="coalesce(size, 1)"),
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` pointers from each unique `node` and return the `node`, its `root` and its `depth`.

    A node whose parent is null or unknown is a root. Root and depth are null for nodes that are in a
    cycle or lead into one. Uses pointer jumping, which doubles the distance covered each iteration.
    Once an iteration resolves no new nodes, none of the remaining ones can reach a root.
    """
    edges = checkpoint(edges)
    flagged_edges = lookup_join(
        edges,
        edges.selectExpr("node AS parent", "true AS has_parent"),
        ["parent"],
        "left",
    )
    paths = flagged_edges.select(
        "node",
        *named(
            reached="if(has_parent, parent, node)",
            depth="if(has_parent, 1L, 0L)",
            at_root="has_parent IS NULL",
        ),
    )
    metric_exprs = {
        "walking": "count_if(NOT at_root)",
        "size": estimate_size_in_bytes(paths),
    }
    paths, metrics = checkpoint_iteration(paths, **metric_exprs)

    previous_unresolved = None
    while metrics["walking"] not in (0, previous_unresolved):
        previous_unresolved = metrics["walking"]
        # A root points to itself at depth 0, so the self-join leaves resolved paths unchanged.
        join = LookupJoin.choose(paths.select("reached"), metrics["size"])
        extended_paths = join(
            paths, paths.toDF("reached", "onward", "further", "ends"), ["reached"]
        ).selectExpr(
            "node", "onward AS reached", "depth + further AS depth", "ends AS at_root"
        )
        paths, metrics = checkpoint_iteration(extended_paths, **metric_exprs)
    return paths.select(
        "node",
        *named(root="if(at_root, reached, NULL)", depth="if(at_root, depth, NULL)"),
    )
