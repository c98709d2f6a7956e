"""Find all 64-bit fingerprints within a Hamming radius of each other using sharded BK-trees.

If two fingerprints differ in at most `radius` bits, they differ in at most `radius` blocks however the bits are split.
Each fingerprint is therefore assigned to one bucket (a *cell*) per combination of blocks that could match, and each
cell is indexed by one BK-tree (Burkhard and Keller, 1973). A search visits only the trees that can contain a match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playtally.llm.arrays import (
    to_record_batch,
    to_single_row_batch,
    expand_ranges,
    iter_rows,
    run_start_indices,
    run_starts,
)
from playtally.operators.joins import (
    fits_broadcast,
    lookup_join,
    repartition_for_fanout,
)
from playtally.sources.scratch import discard, materialize

BITS = 64
_DISTANCES = BITS + 1
_MAX_MATCHING_BLOCKS = 3
_VISITS_PER_STEP = 1 << 16
_PARTITION_KEYS = ("shard", "part", "parts")
_FOREST_SCHEMA = "cells array<bigint>, values array<bigint>, edges array<bigint>, children array<int>"

# Takes paired probe and node indices and returns a boolean mask of the pairs that still need to be visited.
_VisitFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Forest:
    """One BK-tree per cell, stored in flat arrays.

    Nodes are sorted by cell, and a cell's first node is its root. `edges` holds `parent * 65 + distance` in
    ascending order, and `children` holds the child node of each edge.
    """

    cells: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, cells: np.ndarray, values: np.ndarray) -> "Forest":
        """Build all trees at once, level by level. The first node at each distance from a parent becomes its child."""
        order = np.lexsort((values, cells))
        cells, values = cells[order], values[order]
        is_root = run_starts(cells)
        pending = np.flatnonzero(~is_root)
        parents = run_start_indices(is_root)[~is_root]
        incoming_edges = np.full(len(values), -1)
        while len(pending):
            edges = parents * _DISTANCES + _distance(values[pending], values[parents])
            order = np.argsort(edges, kind="stable")
            pending, edges = pending[order], edges[order]
            is_child = run_starts(edges)
            incoming_edges[pending[is_child]] = edges[is_child]
            pending, parents = (
                pending[~is_child],
                pending[run_start_indices(is_child)][~is_child],
            )
        children = np.argsort(incoming_edges)[is_root.sum() :]
        return cls(cells, values, incoming_edges[children], children.astype(np.int32))

    @cached_property
    def _parents(self) -> np.ndarray:
        """The parent index of each node. A root is its own parent."""
        parents = np.arange(len(self.values))
        parents[self.children] = self.edges // _DISTANCES
        return parents

    def has_others_below(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have a descendant with a different label."""
        is_mixed = np.zeros(len(labels), bool)
        ancestors = self._parents[labels != labels[self._parents]]
        while len(ancestors := ancestors[~is_mixed[ancestors]]):
            is_mixed[ancestors] = True
            ancestors = self._parents[ancestors]
        return is_mixed

    def search(
        self,
        cells: np.ndarray,
        values: np.ndarray,
        radius: int,
        should_visit: _VisitFilter | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, node) index pairs that share a cell and are within the radius.

        If `should_visit` rejects a pair, the node and its subtree are pruned for that probe.
        """
        roots = np.searchsorted(self.cells, cells).clip(max=len(self.cells) - 1)
        probes = np.flatnonzero(self.cells[roots] == cells)
        stack = [(probes, roots[probes])]
        while stack:
            probes, nodes = stack.pop()
            if should_visit:
                visit_mask = should_visit(probes, nodes)
                probes = probes[visit_mask]
                nodes = nodes[visit_mask]
            distance = _distance(values[probes], self.values[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]
            # By the triangle inequality, only edges within the radius of this distance can lead to a match.
            start = np.searchsorted(
                self.edges, nodes * _DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                nodes * _DISTANCES + np.minimum(distance + radius, BITS),
                "right",
            )
            probes = np.repeat(probes, end - start)
            nodes = self.children[expand_ranges(start, end - start)]
            for offset in range(0, len(probes), _VISITS_PER_STEP):
                chunk = slice(offset, offset + _VISITS_PER_STEP)
                stack.append((probes[chunk], nodes[chunk].astype(np.int64)))


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 16_384
) -> DataFrame:
    """Return edges (`node`, `neighbour`) that connect distinct `fingerprint`s within the Hamming radius.

    Cells are hashed into shards, and a shard with more than `shard_size` fingerprints is split into parts with their
    own trees. The trees are joined to the probes with a broadcast join if their stored size is within the session's
    broadcast threshold, and with a shuffle join otherwise. Each search returns a spanning forest of its matches
    rather than all pairs, which gives the same connected components.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}")
    members = _assign_cells(fingerprints, radius, shard_size)
    groups = members.groupBy(*_PARTITION_KEYS).agg(
        collect_list(struct("cell", "fingerprint")).alias("members")
    )
    groups = groups.select(*_PARTITION_KEYS, "members.cell", "members.fingerprint")
    trees = materialize(
        groups.mapInArrow(
            _build_forests, f"shard bigint, part bigint, parts bigint, {_FOREST_SCHEMA}"
        )
    )
    # Edges are undirected, so each part only needs to probe itself and earlier parts.
    probes = trees.select(
        "shard",
        explode(sequence(lit(0), "part")).alias("part"),
        col("part").alias("probe_part"),
        col("cells").alias("probe_cells"),
        col("values").alias("probe_values"),
    )
    pair_keys = ["shard", "part", "probe_part"]
    if fits_broadcast(trees):
        joined = repartition_for_fanout(probes, *pair_keys).join(
            broadcast(trees), ["shard", "part"]
        )
    else:
        replicated_trees = trees.withColumn(
            "probe_part", explode(sequence("part", col("parts") - 1))
        )
        joined = repartition_for_fanout(probes, *pair_keys).join(
            replicated_trees, pair_keys
        )
    edges = materialize(
        joined.mapInArrow(
            partial(_search_forests, radius), "node bigint, neighbour bigint"
        )
    )
    discard(trees)
    return edges


def block_masks(radius: int, count: int, tree_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius are equal under at least one.

    Larger inputs use more and wider masks to keep trees near `tree_size`. This does not change the matches found.
    """
    num_matching = 1
    while num_matching < min(_MAX_MATCHING_BLOCKS, BITS - radius):
        if count <= tree_size << (BITS * num_matching // (radius + num_matching)):
            break
        num_matching += 1
    blocks = [
        sum(1 << bit for bit in range(i, BITS, radius + num_matching))
        for i in range(radius + num_matching)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_cells(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Explode each `fingerprint` into one row per `cell`, with the cell's `shard` and a `part` within that shard."""
    count = fingerprints.count()
    masks = block_masks(radius, count, tree_size=math.isqrt(shard_size) * 4)
    num_shards = 2 * count * len(masks) // shard_size + 1
    cells = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    assignments = fingerprints.select(
        "fingerprint", explode(array(cells)).alias("cell")
    )
    assignments = assignments.withColumn("shard", pmod("cell", lit(num_shards)))
    part_counts = assignments.groupBy("shard").agg(
        ceil(F.count("*") / shard_size).alias("parts")
    )
    with_parts = lookup_join(
        assignments,
        materialize(part_counts.filter(col("parts") > 1)),
        ["shard"],
        "left",
    )
    return with_parts.fillna(1, "parts").withColumn(
        "part", pmod(xxhash64("fingerprint"), "parts")
    )


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        forest = Forest.grow(row["cell"], row["fingerprint"])
        yield to_single_row_batch(
            **{name: np.int64(row[name]) for name in _PARTITION_KEYS}, **vars(forest)
        )


def _search_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        forest = Forest(*(row[field.name] for field in fields(Forest)))
        yield find_spanning_edges(
            forest, row["probe_cells"], row["probe_values"], radius
        )


def find_spanning_edges(
    forest: Forest, cells: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return edges (`node`, `neighbour`) spanning the connected components of the probes' matches in their cells.

    A probe skips any subtree that is already entirely in its component, which avoids pairwise comparisons within
    a dense cluster of near-duplicates.
    """
    values, inverse = np.unique(
        np.concatenate([probes, forest.values]), return_inverse=True
    )
    probe_indices, node_indices = np.split(inverse, [len(probes)])
    roots = np.arange(len(values))

    def may_connect(probe: np.ndarray, node: np.ndarray) -> np.ndarray:
        labels = roots[node_indices]
        return (roots[probe_indices[probe]] != labels[node]) | forest.has_others_below(
            labels
        )[node]

    for probe, node in forest.search(cells, probes, radius, may_connect):
        _union_sets(roots, probe_indices[probe], node_indices[node])
    is_non_root = roots != np.arange(len(values))
    return to_record_batch(
        node=values[is_non_root], neighbour=values[roots[is_non_root]]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to the smallest one in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
