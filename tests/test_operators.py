"""Tests comparing distributed operators with brute-force Python implementations on random, skewed input."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import col, expr

from playtally.functions.columns import floor_to_multiple
from playtally.operators import graphs, ordered
from playtally.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    greedy_cover,
    nearest_items,
)
from playtally.operators.batches import split_by_arrival
from playtally.operators.duplicates import latest_per_key, repeat_rows
from playtally.operators.joins import hot_key_join, lookup_join
from playtally.operators.near_matches import find_one_edit_pairs
from playtally.session import temporary_settings
from playtally.sources.frames import create_small_df
from tests.support import assert_same_rows, solve_exact_pagerank, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, hot_key_join])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, join, how):
    skewed_df = spark.range(60, numPartitions=5).selectExpr(
        "nullif(least(id, 9), 0) AS key", "id"
    )
    lookup_df = create_small_df(
        spark,
        [(9, "a"), (9, "b"), (1, "c"), (None, "d"), (77, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        join(skewed_df, lookup_df, ["key"], how), skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize(
    ("threshold", "adaptive"), [("10m", "true"), ("-1", "true"), ("-1", "false")]
)
def test_lookup_join_matches_hot_and_regular_keys_with_every_strategy(
    spark, key_type, threshold, adaptive
):
    skewed_df = spark.range(30_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr(f"{key_type}(id) AS id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.adaptive.enabled": adaptive,
    }
    with temporary_settings(spark, settings):
        joined_df = lookup_join(skewed_df, lookup_df, {"key": "id"}, "left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, expr("key = id"), "left"))


def test_latest_per_key_keeps_whole_rows_and_null_keys(spark):
    rows = [
        (None, 1, 1, "a"),
        (None, 1, 2, None),
        ("k", None, 9, "b"),
        ("k", 0, 3, "c"),
    ]
    df = create_small_df(spark, rows, "key string, time int, id int, value string")
    assert_same_rows(latest_per_key(df, ["key"], ["time", "id"]), [rows[1], rows[3]])


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    repeated_df = repeat_rows(spark.range(-1, 9), col("id"), copies_per_step=3)
    assert_same_rows(
        repeated_df, [(number,) for number in range(9) for _ in range(number)]
    )


@pytest.mark.parametrize(
    "arrival", ["id", "id * 0", "least(id, 33)", "greatest(id, 66)"]
)
def test_split_by_arrival_assigns_each_row_to_one_batch(spark, arrival):
    batches = split_by_arrival(spark.range(100), expr(arrival), 4)
    assert len(batches) == 4 and all(batch.count() > 10 for batch in batches)
    assert_same_rows(
        [row for batch in batches for row in collect_sorted_rows(batch)],
        spark.range(100),
    )


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(1)
    return {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in {"hot": 150, None: 20, "one": 1}.items()
    }


@pytest.mark.parametrize("block_width", [1, 10, 1000])
def test_lag_lead_and_running_totals_span_block_boundaries(
    spark, sequences, block_width
):
    df = create_small_df(
        spark,
        [(key, n) for key, numbers in sequences.items() for n in numbers],
        "key string, n bigint",
    )
    block = floor_to_multiple("n", block_width)
    expected_lag_lead, expected_totals = [], []
    for key, numbers in sequences.items():
        expected_lag_lead += [
            (key, *triple)
            for triple in zip([None, *numbers], numbers, [*numbers[1:], None])
        ]
        expected_totals += [
            (key, *pair, sum(numbers)) for pair in zip(numbers, accumulate(numbers))
        ]
    lag_lead_df = ordered.with_lag_and_lead(df, ["key"], ["n"], block, ["n"])
    assert_same_rows(
        lag_lead_df.select("key", "previous.n", "n", "next.n").collect(),
        expected_lag_lead,
    )
    assert_same_rows(
        ordered.with_running_total(df, ["key"], ["n"], block, "n"), expected_totals
    )


@pytest.mark.parametrize("block_width", [1, 8, 1000])
def test_merged_ranges_equal_union_of_input_ranges(spark, block_width):
    rng = random.Random(2)
    starts = [(rng.choice("aab"), rng.randint(-200, 200)) for _ in range(120)]
    ranges = [
        (key, start, start + rng.choice([1, 1, 2, 3, 20])) for key, start in starts
    ]
    covered = {
        (key, position) for key, start, end in ranges for position in range(start, end)
    }
    first_positions = sorted(
        (key, position)
        for key, position in covered
        if (key, position - 1) not in covered
    )
    last_positions = sorted(
        (key, position)
        for key, position in covered
        if (key, position + 1) not in covered
    )
    expected = [
        (key, first, last + 1)
        for (key, first), (_, last) in zip(first_positions, last_positions)
    ]
    df = create_small_df(spark, ranges * 2, "key string, start bigint, end bigint")
    assert_same_rows(ordered.merge_ranges_by_block(df, ["key"], block_width), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(2001, 2500)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-9, -9),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        graphs.connected_components(
            create_small_df(spark, edges, "node long, neighbour long")
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2, -3},
        set(range(2000, 2500)),
        set(chain),
    ]


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent map with a deep chain, an orphan, a self-loop, and a cycle with a node leading into it."""
    return {
        **{n: n - 1 for n in range(1, 70)},
        0: None,
        100: 999,
        200: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 300,
    }


def path_from(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots_handles_deep_chains_and_returns_null_for_cycles(spark, parents):
    paths = [path_from(node, parents) for node in parents]
    expected = [
        (p[0], None, None) if parents[p[-1]] in parents else (p[0], p[-1], len(p) - 1)
        for p in paths
    ]
    assert_same_rows(
        graphs.find_roots(
            create_small_df(spark, parents.items(), "node int, parent int")
        ),
        expected,
    )


def test_find_ancestors_returns_no_duplicates_for_cycles(spark, parents):
    expected = [
        (node, ancestor) for node in parents for ancestor in path_from(node, parents)
    ]
    assert_same_rows(
        graphs.find_ancestors(
            create_small_df(spark, parents.items(), "node int, parent int")
        ),
        expected,
    )


def test_pagerank_is_within_tolerance_with_rank_sink_and_dangling_nodes(spark):
    transition_counts = Counter(
        {(0, 1): 9, (0, 2): 1, (1, 3): 1, (3, 4): 1, (4, 3): 1, (5, 0): 1}
    )
    transition_probs = [
        (
            a,
            b,
            n / sum(m for (source, _), m in transition_counts.items() if source == a),
        )
        for (a, b), n in transition_counts.items()
    ]
    edges_df = create_small_df(
        spark, transition_probs, "source bigint, node bigint, chance double"
    )
    ranks = dict(graphs.pagerank(spark.range(7).toDF("node"), edges_df).collect())
    assert ranks == pytest.approx(
        solve_exact_pagerank(range(7), transition_counts), rel=1e-3
    )


def test_finds_all_pairs_at_edit_distance_one(spark):
    short_texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a🎬", repeat=length)
    ]
    base = "abcdefghij" * 5
    edits = [("", 1), ("#", 0), ("#", 1)]
    long_texts = [
        base,
        *(
            base[:n] + inserted + base[n + num_deleted :]
            for n in range(51)
            for inserted, num_deleted in edits
        ),
    ]
    texts = sorted({*short_texts, *long_texts})

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    df = create_small_df(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        find_one_edit_pairs(df, df),
        [pair for pair in product(texts, texts) if is_one_edit_apart(*pair)],
    )


def random_baskets(seed):
    """Generate skewed baskets: mostly small, a third identical, some wide, and up to two containing every item."""
    rng = random.Random(seed)
    weights = [1 / (item + 1) for item in range(40)]
    sizes = [rng.choice([1, 2, 3, 3, 5, 8, 25]) for _ in range(150)]
    sampled_baskets = [set(rng.choices(range(40), weights, k=size)) for size in sizes]
    return sampled_baskets + [{1, 7, 30}] * 75 + [set(range(50))] * (seed % 3)


def memberships(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_small_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize(
    ("seed", "narrow_width"), [(1, 100), (1, 30), (2, 5), (3, 3), (4, 0)]
)
def test_nearest_items_are_exact_for_any_width_threshold(spark, seed, narrow_width):
    baskets = random_baskets(seed)
    basket_ids_by_item = {
        item: {n for n, basket in enumerate(baskets) if item in basket}
        for item in set.union(*baskets)
    }
    expected = []
    for item, ids in basket_ids_by_item.items():
        overlaps = [
            (other, len(ids & other_ids), len(ids & other_ids) / len(ids | other_ids))
            for other, other_ids in basket_ids_by_item.items()
        ]
        top_matches = sorted(
            (o for o in overlaps if o[0] != item and o[1]), key=lambda o: (-o[2], o[0])
        )[:3]
        expected += [
            (item, rank, *overlap) for rank, overlap in enumerate(top_matches, start=1)
        ]
    assert_same_rows(
        nearest_items(memberships(spark, baskets), 3, narrow_width), expected
    )


@pytest.mark.parametrize(("seed", "narrow_width"), [(1, 100), (2, 5), (4, 0)])
def test_frequent_itemsets_are_exact_for_any_width_threshold(spark, seed, narrow_width):
    baskets = random_baskets(seed)
    results = find_frequent_itemsets(
        Baskets.split(memberships(spark, baskets), narrow_width), support=4
    )
    for size, itemsets_df in zip((2, 3), results):
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        assert_same_rows(
            itemsets_df,
            [(*itemset, count) for itemset, count in counts.items() if count >= 4],
        )


@pytest.mark.parametrize(("seed", "narrow_width"), [(1, 100), (2, 3)])
def test_greedy_cover_is_exact_for_any_width_threshold(spark, seed, narrow_width):
    baskets = random_baskets(seed)
    uncovered, expected = baskets, []
    for _ in range(4):
        counts = Counter(item for basket in uncovered for item in basket)
        best_item = min(counts, key=lambda item: (-counts[item], item))
        expected.append((best_item, counts[best_item]))
        uncovered = [basket for basket in uncovered if best_item not in basket]
    assert (
        list(
            greedy_cover(
                Baskets.split(memberships(spark, baskets), narrow_width), 4
            ).items()
        )
        == expected
    )
