"""Approximate nearest neighbour search by Euclidean distance, calibrated to a target recall.

Vectors are assigned to the leaves of a k-means tree and stored in blocks of bounded size. Queries traverse the tree
and are joined to the blocks of their nearest leaves. The number of leaves to probe is calibrated against a
brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    exists,
    flatten,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from playtally.llm.arrays import (
    to_record_batch,
    to_single_row_batch,
    iter_rows,
    run_start_indices,
    run_starts,
)
from playtally.llm.kmeans_tree import KMeansTree, squared_distances
from playtally.llm.samples import sample_by_hash
from playtally.operators.joins import repartition_for_fanout
from playtally.sources.frames import create_empty_df, create_small_df
from playtally.sources.scratch import discard, materialize

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double, leaf_visits int, measured_recall double"
_MIN_SAMPLES_PER_LEAF = 8
_QUERIES_PER_BLOCK = 512
_PAIRS_PER_CHUNK = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building, calibrating and searching the index.

    The tree is fitted on at most `sample_rows` vectors and `sample_values` total elements, but every row is indexed.
    `leaf_rows` is the target maximum leaf size. Leaves of any size are processed in blocks of about `block_rows`.
    `recall` must be met on a sample of at most `calibration_queries` queries, with a margin of two standard errors.
    """

    neighbours: int = 10
    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 256
    block_rows: int = 1024
    sample_rows: int = 65_536
    sample_values: int = 1 << 23
    calibration_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class TreeIndex:
    """A broadcast k-means tree and materialized `blocks` of rows (`ids`, `vectors`), keyed by `leaf` and `part`."""

    tree: Broadcast
    blocks: DataFrame
    parts: dict[int, int]
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, count: int, dimension: int, settings: SearchSettings
    ) -> "TreeIndex":
        """Build an index over `count` valid vectors of the same dimension."""
        spark = vectors.sparkSession
        _, sample = _sample_vectors(
            vectors,
            count,
            min(settings.sample_rows, settings.sample_values // dimension),
            settings.seed,
        )
        leaf_size = max(settings.leaf_rows * len(sample) / count, _MIN_SAMPLES_PER_LEAF)
        # Safe to broadcast: the tree has fewer nodes than the sample has vectors.
        tree = spark.sparkContext.broadcast(
            KMeansTree.fit(sample, settings.branching, leaf_size, settings.seed)
        )

        @arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(embeddings)))

        assigned = materialize(vectors.withColumn("leaf", assign_leaf("embedding")))
        parts = {
            leaf: math.ceil(size / settings.block_rows)
            for leaf, size in assigned.groupBy("leaf").count().collect()
        }
        with_parts = assigned.join(
            broadcast(create_small_df(spark, parts.items(), "leaf int, parts int")),
            "leaf",
        )
        grouped = with_parts.groupBy(
            "leaf", pmod(xxhash64("vec_id"), "parts").cast("int").alias("part")
        )
        members = grouped.agg(collect_set(struct("vec_id", "embedding")).alias("rows"))
        block_columns = col("rows.vec_id").alias("ids"), flatten(
            "rows.embedding"
        ).alias("vectors")
        blocks = materialize(members.select("leaf", "part", *block_columns))
        discard(assigned)
        return cls(tree, blocks, parts, settings)

    def calibrate(self, queries: DataFrame, count: int) -> tuple[int, float]:
        """Return the number of leaves to probe for the target recall, and the recall achieved.

        Recall is measured on a sample of the `count` queries. Probed leaves are searched exhaustively, so a true
        neighbour is found if and only if its leaf is probed.
        """
        ids, vectors = _sample_vectors(
            queries, count, self.settings.calibration_queries, self.settings.seed
        )
        scan = partial(
            _search_blocks,
            self.settings.neighbours,
            {"query_ids": ids, "query_vectors": vectors},
        )
        ground_truth = _top_k_hits(
            self.blocks.mapInArrow(scan, _HIT_SCHEMA), self.settings.neighbours
        ).collect()
        if not ground_truth:
            return 1, 1.0
        tree, true_leaves = self.tree.value, {}
        for hit in ground_truth:
            true_leaves.setdefault(hit.query_id, []).append(hit.leaf)
        required_visits = []
        for query_id, vector in zip(ids.tolist(), vectors, strict=True):
            if query_id in true_leaves:
                leaf_ranks = {
                    leaf: rank for rank, leaf in enumerate(tree.leaves_near(vector), 1)
                }
                required_visits.append(
                    np.array([leaf_ranks[leaf] for leaf in true_leaves[query_id]])
                )
        visits = 1
        while True:
            recalls = np.array([(ranks <= visits).mean() for ranks in required_visits])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                self.settings.recall, 1
            ):
                return visits, float(recalls.mean())
            visits = min(math.ceil(1.1 * visits), tree.leaf_count)

    def search(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return the nearest rows in each query's first `visits` leaves as `query_id`, `rank`, `vec_id` and `score`."""
        probe_schema = (
            "leaf int, part int, query_ids array<bigint>, query_vectors array<double>"
        )
        probes = queries.mapInArrow(
            partial(_route_queries, self.tree, self.parts, visits), probe_schema
        )
        # Force a sort-merge join: Spark estimates the probes to be as small as the queries and would broadcast them.
        joined = repartition_for_fanout(probes, "leaf", "part").join(
            self.blocks.hint("merge"), ["leaf", "part"]
        )
        hits = joined.mapInArrow(
            partial(_search_blocks, self.settings.neighbours, {}), _HIT_SCHEMA
        )
        return _top_k_hits(hits, self.settings.neighbours).select(
            "query_id", "rank", "vec_id", "score"
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings | None = None
) -> DataFrame:
    """Find each query's nearest vectors, excluding those with its own id. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact distance as `score`, with ties broken by smaller id.
    `leaf_visits` and `measured_recall` report the calibration. Rows are dropped if their id is null, or their vector
    is null, is zero, contains a null or non-finite value, or does not have the most common dimension in `vectors`.
    Duplicate rows count once, and queries that share an id are deduplicated to their minimum vector. Other columns
    are ignored. The result is empty if either input is empty.
    """
    settings = settings or SearchSettings()
    empty_result = create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)
    vectors = _filter_valid_vectors(vectors)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    if not (
        most_common := dimension_counts.orderBy(desc("count"), "dimension").first()
    ):
        return empty_result
    dimension, count = most_common
    dim_matches = F.size("embedding") == dimension
    queries = materialize(
        _filter_valid_vectors(queries)
        .filter(dim_matches)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    if not (query_count := queries.count()):
        return empty_result
    index = TreeIndex.build(vectors.filter(dim_matches), count, dimension, settings)
    visits, recall = index.calibrate(queries, query_count)
    return index.search(queries, visits).withColumns(
        {"leaf_visits": lit(visits), "measured_recall": lit(recall)}
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _sample_vectors(
    df: DataFrame, count: int, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic sample of at most `max_rows` of the `count` rows."""
    sample = sample_by_hash(df, xxhash64(lit(seed), "vec_id"), count, max_rows)
    return sample["vec_id"].to_numpy(), _to_matrix(sample["embedding"].combine_chunks())


def _route_queries(
    tree: Broadcast,
    parts: dict[int, int],
    visits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block of queries, yield one row per index block that any of them probes."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            block = batch[start : start + _QUERIES_PER_BLOCK]
            ids = block["vec_id"].to_numpy()
            vectors = _to_matrix(block["embedding"])
            rows_by_leaf = {}
            for row, vector in enumerate(vectors):
                for leaf in islice(tree.value.leaves_near(vector), visits):
                    rows_by_leaf.setdefault(leaf, []).append(row)
            for leaf, rows in rows_by_leaf.items():
                leaf_queries = {"query_ids": ids[rows], "query_vectors": vectors[rows]}
                for part in range(parts.get(leaf, 0)):
                    yield to_single_row_batch(
                        leaf=np.int32(leaf), part=np.int32(part), **leaf_queries
                    )


def _search_blocks(
    neighbours: int, fixed_queries: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest rows per block, shortlisted by a matrix product and reranked by exact distance."""
    for row in iter_rows(batches):
        block = row | fixed_queries
        ids, query_ids = block["ids"], block["query_ids"]
        vectors = block["vectors"].reshape(len(ids), -1)
        queries = block["query_vectors"].reshape(len(query_ids), -1)
        is_not_self = query_ids[:, None] != ids
        approx = np.where(is_not_self, squared_distances(queries, vectors), np.inf)
        kth = min(neighbours, len(ids)) - 1
        tolerance = _ROUNDING_TOLERANCE * (
            np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        query_idx, vec_idx = np.nonzero(
            is_not_self
            & (approx <= (np.partition(approx, kth)[:, kth] + tolerance)[:, None])
        )
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            scores[chunk] = np.sqrt(
                np.square(queries[query_idx[chunk]] - vectors[vec_idx[chunk]]).sum(
                    axis=1
                )
            )
        order = np.lexsort((ids[vec_idx], scores, query_idx))
        top_k = order[
            np.arange(len(order)) - run_start_indices(run_starts(query_idx[order]))
            < neighbours
        ]
        leaves = np.full(len(top_k), block["leaf"], np.int32)
        yield to_record_batch(
            query_id=query_ids[query_idx[top_k]],
            vec_id=ids[vec_idx[top_k]],
            score=scores[top_k],
            leaf=leaves,
        )


def _top_k_hits(hits: DataFrame, neighbours: int) -> DataFrame:
    # Spark also applies a row_number limit within each task, before the shuffle.
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).filter(col("rank") <= neighbours)
