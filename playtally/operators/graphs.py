"""Iterative graph algorithms implemented with DataFrame joins.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits recomputation after an
executor loss to part of one iteration. Checkpoints are discarded as soon as they are superseded.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from playtally.functions.measures import sum_or_zero, sum_where
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import discard, materialize

_WALK_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `neighbour`) edges, label each connected `node` with a representative node as its `component`.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours, then contracts the
    graph. On average the graph shrinks by a constant factor regardless of shape, so long chains and large hubs take
    a logarithmic number of iterations (Bögeholz, Brand and Todor: In-database connected component analysis).
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        contracted = edges
        for endpoint in ("node", "neighbour"):
            renamed = representatives.withColumnRenamed("node", endpoint)
            contracted = (
                lookup_join(contracted, renamed, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = _replace_checkpoint(_normalize_edges(contracted), edges)
    labels = mappings.pop()
    for representatives in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = lookup_join(representatives, final_labels, ["component"], "left")
        merged = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        labels = _replace_checkpoint(merged, labels, representatives)
    return labels


def _replace_checkpoint(df: DataFrame, *old_checkpoints: DataFrame) -> DataFrame:
    checkpoint = materialize(df)
    discard(*old_checkpoints)
    return checkpoint


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(
        hash_node("node") <= hash_node("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    candidates = edges.select(
        min_hash_node.alias("offer"),
        explode(array("node", "neighbour")).alias("member"),
    )
    representative = min_by("offer", hash_node("offer")).alias("component")
    return candidates.groupBy(col("member").alias("node")).agg(representative)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Given unique (`node`, `parent`) rows, return each node's `root` and `depth`, or nulls if its path has a cycle.

    A node is a root if its parent is null or not in `nodes`. Each iteration doubles the distance that pointers
    span (pointer jumping).
    """
    known_nodes = nodes.select(col("node").alias("parent"), lit(True).alias("is_known"))
    has_parent = isnotnull("is_known")
    pointers = materialize(
        lookup_join(nodes, known_nodes, ["parent"], "left").select(
            "node",
            when(has_parent, col("parent")).otherwise(col("node")).alias("target"),
            has_parent.cast("bigint").alias("steps"),
            (~has_parent).alias("arrived"),
        )
    )
    is_resolved = col("arrived")
    prev_unresolved = None
    num_unresolved = pointers.filter(~is_resolved).count()
    # A path to a root has a node at every depth, so if an iteration resolves no nodes, the rest cannot reach a root.
    while num_unresolved not in (0, prev_unresolved):
        next_hops = pointers.select(
            col("node").alias("target"),
            struct("target", "steps", "arrived").alias("hop"),
        )
        advanced_pointers = lookup_join(
            pointers.filter(~is_resolved), next_hops, ["target"]
        ).select(
            "node",
            "hop.target",
            (col("steps") + col("hop.steps")).alias("steps"),
            "hop.arrived",
        )
        pointers = _replace_checkpoint(
            pointers.filter(is_resolved).unionByName(advanced_pointers), pointers
        )
        prev_unresolved = num_unresolved
        num_unresolved = pointers.filter(~is_resolved).count()
    return pointers.select(
        "node",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("steps")).cast("int").alias("depth"),
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Given unique (`node`, `parent`) rows, return one row per `node` and `ancestor`, including the node itself.

    A parent that is not in `nodes` ends the path, and each ancestor in a cycle is listed once.
    """
    self_paths = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("steps")
    )
    parents = nodes.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("steps")
    )
    known_nodes = nodes.select(col("node").alias("ancestor"))
    paths = candidate_paths = self_paths.unionByName(
        lookup_join(parents, known_nodes, ["ancestor"], "left_semi")
    )
    for iteration in count():
        paths = _replace_checkpoint(
            candidate_paths.groupBy("node", "ancestor").agg(
                F.min("steps").alias("steps")
            ),
            paths,
        )
        frontier = paths.filter(col("steps") == 2**iteration).select(
            "node", col("ancestor").alias("via")
        )
        if frontier.isEmpty():
            return paths.drop("steps")
        extensions = paths.withColumnRenamed("node", "via").withColumn(
            "steps", col("steps") + 2**iteration
        )
        candidate_paths = paths.unionByName(
            frontier.join(extensions, "via").drop("via")
        )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of each `node` as `share`, over weighted edges (`source`, `node`, `chance`).

    With probability `damping`, the random walk follows an edge using `chance` as the transition probability.
    Otherwise, and from dangling nodes, it teleports to a random node. Iteration stops once the relative error of
    every share is provably within `tolerance`.
    """
    edges = materialize(edges)
    source_nodes = edges.select(
        col("source").alias("node"), lit(True).alias("has_exit")
    ).distinct()
    nodes = materialize(
        nodes.join(source_nodes, "node", "left").select(
            "node", isnull("has_exit").alias("is_dead_end")
        )
    )

    def propagate(
        weights: DataFrame, targets: DataFrame, teleport_weight: float
    ) -> DataFrame:
        source_weights = weights.select(col("node").alias("source"), "weight")
        contribution = (col("weight") * col("chance")).alias("flow")
        contributions = lookup_join(edges, source_weights, ["source"]).select(
            "node", contribution
        )
        passthrough_cols = [
            F.max(column).alias(column)
            for column in targets.columns
            if column != "node"
        ]
        grouped = targets.unionByName(contributions, allowMissingColumns=True).groupBy(
            "node"
        )
        return grouped.agg(
            *passthrough_cols,
            (teleport_weight + damping * sum_or_zero("flow")).alias("weight")
        )

    # Each outer iteration starts with weights normalized to a mean of 1.
    weights, teleport_weight, checkpoints = (
        nodes.withColumn("weight", lit(1.0)),
        1 - damping,
        [],
    )
    while True:
        for _ in range(_WALK_STEPS_PER_PASS - 1):
            weights = propagate(weights, nodes, teleport_weight)
        weights = _replace_checkpoint(weights, *checkpoints)
        weights = _replace_checkpoint(
            propagate(
                weights, weights.withColumnRenamed("weight", "before"), teleport_weight
            ),
            weights,
        )
        checkpoints = [weights]
        max_delta, total_weight, dangling_weight, node_count = weights.agg(
            F.max(F.abs(col("weight") - col("before"))),
            F.sum("weight"),
            sum_where(col("is_dead_end"), "weight"),
            F.count("*"),
        ).first()
        # The same non-negative linear map takes the teleport weights to the exact weights and the last deltas to the
        # error. So the ratio of max delta to teleport weight bounds the relative error of every weight and their sum.
        if not node_count or max_delta <= tolerance / 3 * teleport_weight:
            return weights.select("node", (col("weight") / total_weight).alias("share"))
        weights = weights.withColumn(
            "weight", col("weight") * node_count / total_weight
        )
        teleport_weight = 1 - damping + damping * dangling_weight / total_weight
