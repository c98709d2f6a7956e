import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, xxhash64

from playtally.llm.mixing import (
    MixtureLevel,
    MixtureSpec,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from playtally.llm.queries import DOMAIN_WEIGHTS, source_mixture
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_physical_plan

SCHEMA = "doc_id bigint, text string, domain string, lang string, source string"
UNIFORM_RECIPE = [MixtureLevel("domain"), MixtureLevel("lang"), MixtureLevel("source")]


def compute_budgets(spark, tokens: dict[str, int], spec: MixtureSpec) -> dict[str, int]:
    leaves = make_documents(
        spark,
        [(list(path), n) for path, n in tokens.items()],
        "path array<string>, tokens bigint",
    )
    return {
        "".join(row.path): row.budget
        for row in allocate_leaf_budgets(leaves, spec).collect()
    }


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param([900, 900, 900, 900], [100, 100, 200, 400], id="no shortage"),
        pytest.param(
            [40, 900, 900, 900], [40, 160, 200, 400], id="a sibling makes up for it"
        ),
        pytest.param(
            [40, 60, 900, 900], [40, 60, 300, 400], id="then the parent's sibling"
        ),
        pytest.param([40, 60, 50, 900], [40, 60, 50, 650], id="then the other domain"),
        pytest.param([40, 60, 50, 0], [40, 60, 50, 0], id="all there is"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, tokens, expected):
    paths = ["Ax1", "Ax2", "Ay1", "Bx1"]
    assert compute_budgets(
        spark, dict(zip(paths, tokens)), MixtureSpec(UNIFORM_RECIPE, 800, max_epochs=1)
    ) == dict(zip(paths, expected))


def test_name_and_path_weights_yield_integer_budgets_summing_to_total(spark):
    levels = [
        MixtureLevel("domain", {"A": 2, "C": 0}),
        MixtureLevel("lang", {"x": 3, ("B", "x"): 1}),
        MixtureLevel("source"),
    ]
    tokens = dict.fromkeys(["Ax1", "Ay1", "Bx1", "By1", "Cx1"], 300)
    budgets = compute_budgets(spark, tokens, MixtureSpec(levels, 1000, max_epochs=2))
    assert budgets == {"Ax1": 500, "Ay1": 167, "Bx1": 167, "By1": 166, "Cx1": 0}


def test_word_count_covers_full_text(spark):
    rows = (
        make_documents(spark, make_edge_case_documents())
        .select("text", word_count())
        .collect()
    )
    assert all(count == len((text or "").split()) for text, count in rows)


@pytest.mark.parametrize(
    ("path", "hot_rows"), [("broadcast", 70_000), ("no_broadcast", 9000)]
)
def test_samples_each_leaf_in_epoch_and_hash_order_up_to_budget(
    spark, request, path, hot_rows
):
    if path == "no_broadcast":
        request.getfixturevalue(path)
    rng = random.Random(0)
    leaves = (
        [("A", "x", "hot")] * hot_rows
        + [("A", "x", "cold")] * 900
        + [("A", None, None)] * 1500
    )
    leaves += [("B", "x", "1")] * 9
    docs = make_documents(
        spark,
        [(n, "w " * rng.randint(0, 30), *leaf) for n, leaf in enumerate(leaves)],
        SCHEMA,
    )
    spec = MixtureSpec(UNIFORM_RECIPE, 100_000, max_epochs=3, seed=5)
    epoch_hashes = array(
        *(xxhash64(lit(5), lit(epoch).cast("bigint"), "doc_id") for epoch in range(3))
    )
    doc_sizes = docs.select(
        spec.path().alias("path"), "doc_id", word_count().alias("tokens"), epoch_hashes
    )
    candidates = defaultdict(list)
    for leaf, doc_id, tokens, hashes in doc_sizes.collect():
        candidates[tuple(leaf)] += [
            (epoch, sort_key, doc_id, tokens) for epoch, sort_key in enumerate(hashes)
        ]
    expected = set()
    for leaf in allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")), spec
    ).collect():
        remaining_budget = leaf.budget
        for epoch, _, doc_id, tokens in sorted(candidates[tuple(leaf.path)]):
            if epoch >= leaf.budget // leaf.tokens and (
                remaining_budget <= 0 or 2 * remaining_budget < tokens
            ):
                break
            expected.add((doc_id, epoch))
            remaining_budget -= tokens
    assert Counter(
        map(tuple, sample_mixture(docs, spec).select("doc_id", "epoch").collect())
    ) == Counter(expected)


def test_budget_exceeding_corpus_samples_all_edge_case_rows_in_every_epoch(
    spark, no_broadcast
):
    rows = [(*row, None, None, None) for row in make_edge_case_documents()]
    docs = with_clashing_columns(make_documents(spark, rows, SCHEMA))
    mixture = sample_mixture(
        docs, MixtureSpec(UNIFORM_RECIPE, 10**12, max_epochs=2), epoch_column=None
    ).cache()
    assert Counter(tuple(row[:5]) for row in mixture.collect()) == Counter(rows * 2)
    assert mixture.columns == docs.columns
    assert_clashing_columns_preserved(mixture)


def test_empty_input_returns_empty_mixture(spark):
    assert sample_mixture(
        make_documents(spark, [], SCHEMA), MixtureSpec(UNIFORM_RECIPE)
    ).isEmpty()


def test_source_mixture_matches_weights_without_python_udfs_or_shuffle(spark):
    mixture = source_mixture(spark, get_data_dir("sf0.1"))
    assert not any(
        node in get_physical_plan(mixture)
        for node in ("Python", "Arrow", "Exchange hash")
    )
    tokens = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    assert {
        name: count / sum(tokens.values()) for name, count in tokens.items()
    } == pytest.approx(DOMAIN_WEIGHTS, 0.02)
