import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from playtally.llm import bk_trees
from playtally.llm.bk_trees import (
    Forest,
    block_masks,
    find_hamming_edges,
    find_spanning_edges,
)
from playtally.llm.queries import near_duplicates, read_table
from playtally.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from playtally.sources.frames import create_small_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import get_data_dir, get_physical_plan

MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def groups(values, edges) -> dict:
    """Map each value to the set of values in its connected component."""
    components = {value: {value} for value in values}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) & MASK).bit_count() <= radius
    ]


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = groups(fingerprints, brute_force_pairs(set(fingerprints), 4))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed fingerprints: about a third in one dense cluster, the rest chained or isolated."""
    rng = random.Random(seed)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    values = [
        0,
        MASK,
        *(flip_random_bits(centre, rng.randint(0, 5)) for _ in range(300)),
    ]
    for _ in range(120):
        values.append(rng.getrandbits(64))
        for _ in range(4):
            values.append(flip_random_bits(values[-1], rng.randint(3, 6)))
    return np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()


def test_short_text_fingerprint_equals_single_shingle_hash(spark):
    row = (
        spark.range(1)
        .select(simhash(lit(" Two\tWORDS\n")), xxhash64(lit("two words")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array(make_clustered_fingerprints(1))
    cells = values % 2
    forest = Forest.grow(cells, values)
    actual_pairs = {
        (int(a), int(b))
        for probes, nodes in forest.search(cells, values, radius)
        for a, b in zip(values[probes], forest.values[nodes])
    }
    same_cell_pairs = {
        (a, b) for a, b in brute_force_pairs(values.tolist(), radius) if a % 2 == b % 2
    }
    assert {(a, b) for a, b in actual_pairs if a < b} == same_cell_pairs


def test_children_are_keyed_by_hamming_distance_to_parent():
    values = np.array(make_clustered_fingerprints(2))
    forest = Forest.grow(np.zeros_like(values), values)
    parents, distances = np.divmod(forest.edges, 65)
    assert len(set(forest.edges)) == len(values) - 1
    assert (
        np.bitwise_count(
            (forest.values[parents] ^ forest.values[forest.children]).view("u8")
        )
        == distances
    ).all()


@pytest.mark.parametrize("radius", [2, 4, 6])
def test_pruning_connected_subtrees_preserves_components(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_VISITS_PER_STEP", 64)
    values = make_clustered_fingerprints(radius)
    nodes = np.array(values[::2] + values[1::6])
    probes = np.array(values[1::2])
    edges = find_spanning_edges(
        Forest.grow(np.zeros_like(nodes), nodes), np.zeros_like(probes), probes, radius
    )
    matches = [
        (a, b)
        for a in probes.tolist()
        for b in nodes.tolist()
        if ((a ^ b) & MASK).bit_count() <= radius
    ]
    assert groups(values, zip(*edges.to_pydict().values())) == groups(values, matches)


def test_dense_cluster_is_connected_without_all_pairs_comparison(monkeypatch):
    values = np.arange(1 << 14)
    forest = Forest.grow(np.zeros_like(values), values)
    comparison_counts = []
    original_distance = bk_trees._distance

    def distance_spy(left, right):
        comparison_counts.append(len(left))
        return original_distance(left, right)

    monkeypatch.setattr(bk_trees, "_distance", distance_spy)
    assert (
        len(find_spanning_edges(forest, forest.cells, forest.values, 4))
        == len(values) - 1
    )
    assert sum(comparison_counts) < len(values) ** 2 / 20


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_any_four_bit_flips_leave_at_least_one_block_unchanged(count):
    masks = block_masks(4, count, tree_size=512)
    rng = random.Random(count)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize("path", ["broadcast", "no_broadcast"])
def test_components_match_brute_force_when_shards_are_split(spark, request, path):
    if path == "no_broadcast":
        request.getfixturevalue(path)
    values = make_clustered_fingerprints(3)
    edges = find_hamming_edges(
        create_small_df(spark, zip(values), "fingerprint bigint"), 4, shard_size=64
    ).collect()
    assert groups(values, edges) == groups(values, brute_force_pairs(values, 4))


@pytest.fixture(scope="module")
def corpus():
    base_words = random_words(600, 1)
    edited_texts = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 600, 30)
    ]
    duplicates = [random_text(50, 2)] * 25 + [random_text(50, 2).upper()]
    return [
        *enumerate(
            [
                *edited_texts,
                *duplicates,
                *(random_text(80, seed) for seed in range(10, 30)),
            ]
        ),
        (None, edited_texts[0]),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, corpus, no_broadcast):
    rows = corpus + make_edge_case_documents()
    result = near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint & MASK, row.component_id) for row in result
    ) == reference_components(rows)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows = corpus + make_edge_case_documents()
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs).cache()
    representatives = {
        (doc_id, value)
        for doc_id, value, component_id in reference_components(rows)
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == Counter(representatives)
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_preserved(deduplicated_df)


def test_document_text_is_shuffled_once(spark, no_broadcast):
    plan = get_physical_plan(
        drop_near_duplicates(read_table(spark, get_data_dir("sf0.001"), "documents"))
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    expected = reference_components(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, near_duplicates(spark, data_dir).collect())) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
