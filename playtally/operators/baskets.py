"""Exact item co-occurrence counts for baskets of any size.

The input has one row per distinct `basket` and `item`. Enumerating a basket's pairs is quadratic in its width, so
it is done only for narrow baskets, where the cost is bounded, and only once for identical baskets. Wide baskets
stay as rows and are joined only against the candidate pairs and triples that survive pruning.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from playtally.functions.measures import zero_if_null
from playtally.operators.joins import lookup_join, repartition_for_fanout
from playtally.sources.scratch import materialize

_MAX_SKIPPED = 64
_PAIRING_SLICES = 32
_PAIR_COLUMNS = ["first", "second"]
_TRIPLE_COLUMNS = ["first", "second", "third"]


@dataclass(frozen=True)
class Baskets:
    """Basket-item memberships, split into narrow and wide baskets.

    `items` holds each item's `size`, the number of baskets containing it. `count` is the total number of baskets.
    """

    memberships: DataFrame
    wide_widths: DataFrame
    items: DataFrame
    count: int
    has_wide: bool

    @classmethod
    def split(cls, memberships: DataFrame, max_narrow_width: int) -> "Baskets":
        memberships = materialize(memberships)
        widths = materialize(
            memberships.groupBy("basket").agg(F.count("*").alias("width"))
        )
        num_baskets, max_width = widths.agg(
            F.count("*"), zero_if_null(F.max("width"))
        ).first()
        wide_widths = widths.filter(col("width") > max_narrow_width)
        has_wide = max_width > max_narrow_width
        items = materialize(memberships.groupBy("item").agg(F.count("*").alias("size")))
        return cls(
            memberships,
            materialize(wide_widths) if has_wide else wide_widths,
            items,
            num_baskets,
            has_wide,
        )

    @cached_property
    def narrow(self) -> DataFrame:
        """Distinct narrow baskets as sorted `items` arrays, with the number of identical baskets as `weight`."""
        df = self.memberships
        if self.has_wide:
            df = lookup_join(df, self.wide_widths, ["basket"], "left_anti")
        basket_items = df.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("items")
        )
        return basket_items.groupBy("items").agg(F.count("*").alias("weight"))

    @cached_property
    def wide(self) -> DataFrame:
        """One row per wide `basket` and `item`, with the basket's `width`."""
        return materialize(lookup_join(self.memberships, self.wide_widths, ["basket"]))

    def without_rare_items(self, min_support: int) -> "Baskets":
        items = materialize(self.items.filter(col("size") >= min_support))
        return replace(
            self,
            items=items,
            memberships=lookup_join(self.memberships, items, ["item"], "left_semi"),
        )


def _extend_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
    """Explode the sorted `items` array into each new column, keeping only the subsequent elements in `items`."""
    for item_col in item_cols:
        itemsets = itemsets.select("*", posexplode("items").alias("position", item_col))
        itemsets = itemsets.withColumn(
            "items", F.slice("items", col("position") + 2, size("items"))
        ).drop("position")
    return itemsets


def _count_support(itemsets: DataFrame, item_cols: list[str]) -> DataFrame:
    return itemsets.groupBy(*item_cols).agg(F.sum("weight").alias("together"))


def _find_cooccurring_items(probes: DataFrame, wide: DataFrame) -> DataFrame:
    """Pair each probe (`basket`, `item`) with every `other` item in its basket, salting baskets across tasks."""
    salts = sequence(lit(0), lit(_PAIRING_SLICES - 1))
    salted_probes = probes.select(
        "basket", "item", pmod(F.hash("item"), lit(_PAIRING_SLICES)).alias("slice")
    )
    replicated_items = wide.select(
        "basket", col("item").alias("other"), explode(salts).alias("slice")
    )
    return (
        repartition_for_fanout(salted_probes, "basket", "slice")
        .join(replicated_items, ["basket", "slice"])
        .filter(col("item") != col("other"))
    )


def _with_size(df: DataFrame, sizes: DataFrame, item_col: str) -> DataFrame:
    return lookup_join(df, sizes.toDF(item_col, f"{item_col}_size"), [item_col])


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (
        col("item_size") + col("other_size") - intersection_size
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return each item's top `k` pairs by Jaccard similarity. Spark applies the limit per task before the shuffle."""
    scored = pairs.withColumn("jaccard", _jaccard(col("together")))
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("jaccard"), "other")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def nearest_items(
    memberships: DataFrame, k: int, max_narrow_width: int = 128
) -> DataFrame:
    """Return the top `k` `other` items for each `item` by Jaccard similarity, with `rank` and `together`.

    Ties are broken by ascending item. Items that share no basket are never neighbours.
    """
    baskets = Baskets.split(memberships, max_narrow_width)
    symmetric_pairs = stack(lit(2), "first", "second", "second", "first").alias(
        "item", "other"
    )
    multi_item_baskets = repartition_for_fanout(
        baskets.narrow.filter(size("items") > 1), "items"
    )
    pairs = _count_support(
        _extend_itemsets(multi_item_baskets, *_PAIR_COLUMNS), _PAIR_COLUMNS
    ).select(symmetric_pairs, "together")
    if baskets.has_wide:
        pairs = _add_wide_baskets(materialize(pairs), baskets, k)
    return _top_k_pairs(_with_pair_sizes(pairs, baskets), k).select(
        "item", "rank", "other", "together", "jaccard"
    )


def _with_pair_sizes(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    return _with_size(_with_size(pairs, baskets.items, "item"), baskets.items, "other")


def _add_wide_baskets(narrow_pairs: DataFrame, baskets: Baskets, k: int) -> DataFrame:
    """Return exact co-occurrence counts over all baskets for every pair that could be in an item's top `k`.

    The narrow baskets give a lower bound (`floor`) on each item's top-k similarity. To reach it, another item must
    share at least floor * size baskets. Candidate generation can therefore skip one fewer than that many baskets,
    widest first (prefix filtering), and use them only to verify candidates. The widest basket is always skipped:
    of the items that co-occur only there, only the least frequent can rank in the top `k`.
    """
    kth_neighbours = _top_k_pairs(_with_pair_sizes(narrow_pairs, baskets), k).filter(
        col("rank") == k
    )
    num_skippable = ceil(col("jaccard") * col("item_size") - 1e-6) - 1
    lower_bounds = materialize(
        kth_neighbours.select(
            "item", col("jaccard").alias("floor"), num_skippable.alias("spare")
        )
    )

    width_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("width"), "basket")
    )
    widest = baskets.wide.withColumn("place", width_rank).filter(
        col("place") <= _MAX_SKIPPED
    )
    skipped = widest.join(lower_bounds, "item", "left").filter(
        col("place") <= greatest("spare", lit(1))
    )
    skipped = materialize(skipped.select("basket", "item"))

    wide_items = baskets.wide.select("basket", col("item").alias("other"))
    size_rank = row_number().over(
        Window.partitionBy("basket").orderBy("other_size", "other")
    )
    ranked_items = _with_size(wide_items, baskets.items, "other").withColumn(
        "place", size_rank
    )
    rarest_items = ranked_items.filter(col("place") <= k + 1)
    prefix_pairs = _find_cooccurring_items(
        baskets.wide.join(skipped, ["basket", "item"], "left_anti"), baskets.wide
    )
    rare_item_pairs = lookup_join(skipped, rarest_items, ["basket"]).filter(
        col("item") != col("other")
    )
    candidates = (
        narrow_pairs.unionByName(
            prefix_pairs.select("item", "other", lit(1).alias("together"))
        )
        .unionByName(rare_item_pairs.select("item", "other", lit(0).alias("together")))
        .groupBy("item", "other")
        .agg(F.sum("together").alias("together"))
    )

    skipped_by_item = (
        skipped.groupBy("item")
        .agg(collect_list("basket").alias("unasked"))
        .join(lower_bounds, "item", "full")
    )
    max_overlap = least(
        col("together") + zero_if_null(array_size("unasked")), "item_size", "other_size"
    )
    viable_candidates = materialize(
        lookup_join(
            _with_pair_sizes(candidates, baskets),
            materialize(skipped_by_item),
            ["item"],
            "left",
        )
        .filter(_jaccard(max_overlap) >= zero_if_null("floor"))
        .select("item", "other", "together", "unasked")
    )
    probes = viable_candidates.select(
        "item", "other", explode("unasked").alias("basket")
    )
    matches = lookup_join(probes, wide_items, ["basket", "other"], "left_semi")
    return (
        viable_candidates.drop("unasked")
        .unionByName(matches.select("item", "other", lit(1).alias("together")))
        .groupBy("item", "other")
        .agg(F.sum("together").alias("together"))
    )


def find_frequent_itemsets(
    baskets: Baskets, support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs and triples that occur in at least `support` baskets, with their counts as `together`.

    Items are in ascending order across `first`, `second` and, for triples, `third`.
    Only frequent items are paired, and only frequent pairs are extended (Agrawal and Srikant's Apriori).
    """
    baskets = baskets.without_rare_items(support)
    exploded_pairs = _extend_itemsets(
        repartition_for_fanout(
            materialize(baskets.narrow.filter(size("items") > 1)), "items"
        ),
        *_PAIR_COLUMNS,
    )

    def count_narrow_triples(frequent_pairs: DataFrame) -> DataFrame:
        return _count_support(
            _extend_itemsets(
                lookup_join(exploded_pairs, frequent_pairs, _PAIR_COLUMNS, "left_semi"),
                "third",
            ),
            _TRIPLE_COLUMNS,
        )

    if not baskets.has_wide:
        is_frequent = col("together") >= support
        pairs = materialize(
            _count_support(exploded_pairs, _PAIR_COLUMNS).filter(is_frequent)
        )
        return pairs, count_narrow_triples(pairs).filter(is_frequent)

    wide_sizes = materialize(baskets.wide.groupBy("item").count())
    # An itemset found in no narrow basket can be frequent only if all its items are frequent in the wide baskets alone.
    frequent_wide_items = wide_sizes.filter(col("count") >= support).select("item")
    frequent_memberships = lookup_join(
        baskets.wide, frequent_wide_items, ["item"], "left_semi"
    )
    wide_candidates = (
        _find_cooccurring_items(frequent_memberships, frequent_memberships)
        .filter(col("item") < col("other"))
        .select("item", "other", lit(0))
    )
    pairs = (
        _count_support(exploded_pairs, _PAIR_COLUMNS)
        .union(wide_candidates)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
    pairs = materialize(
        _filter_by_total_support(
            pairs, _PAIR_COLUMNS, baskets.wide, wide_sizes, support
        )
    )
    wide_item_pairs = pairs
    for item_col in _PAIR_COLUMNS:
        wide_item_pairs = lookup_join(
            wide_item_pairs, frequent_wide_items.toDF(item_col), [item_col], "left_semi"
        )
    triples = count_narrow_triples(pairs).union(
        _find_triangles(wide_item_pairs, baskets.items).withColumn("together", lit(0))
    )
    triples = triples.groupBy(*_TRIPLE_COLUMNS).agg(F.sum("together").alias("together"))
    return pairs, _filter_by_total_support(
        triples, _TRIPLE_COLUMNS, baskets.wide, wide_sizes, support
    )


def _find_triangles(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the sorted triples whose three pairs all appear in `pairs`.

    Edges are directed from the less frequent item to the more frequent one, so paths do not fan out from hub items.
    """
    sized_pairs = _with_size(_with_size(pairs, sizes, "first"), sizes, "second")
    is_ordered = col("first_size") <= col("second_size")
    endpoints = when(is_ordered, array("first", "second")).otherwise(
        array("second", "first")
    )
    edges = materialize(
        sized_pairs.select(endpoints[0].alias("low"), endpoints[1].alias("middle"))
    )
    paths = lookup_join(
        repartition_for_fanout(edges, "low", "middle"),
        edges.toDF("middle", "high"),
        ["middle"],
    )
    triangles = lookup_join(
        paths, edges.toDF("low", "high"), ["low", "high"], "left_semi"
    )
    items = sort_array(array("low", "middle", "high"))
    return triangles.select(
        items[0].alias("first"), items[1].alias("second"), items[2].alias("third")
    )


def _filter_by_total_support(
    candidates: DataFrame,
    item_cols: list[str],
    wide: DataFrame,
    wide_sizes: DataFrame,
    support: int,
) -> DataFrame:
    """Add wide-basket counts to each candidate's narrow-basket count and keep the candidates that reach `support`.

    Only wide baskets containing the candidate's rarest item are checked. Candidates that could not reach `support`
    even with all of those baskets are pruned first.
    """
    for item_col in item_cols:
        candidates = lookup_join(
            candidates,
            wide_sizes.toDF(item_col, f"{item_col}_wide"),
            [item_col],
            "left",
        )
    item_counts = [
        struct(
            zero_if_null(f"{item_col}_wide").alias("baskets"),
            col(item_col).alias("item"),
        )
        for item_col in item_cols
    ]
    rarest_first = col("rarest_first")
    viable_candidates = materialize(
        candidates.select(
            *item_cols,
            "together",
            sort_array(array(*item_counts)).alias("rarest_first"),
        ).filter(col("together") + rarest_first[0]["baskets"] >= support)
    )
    memberships = wide.select("basket", "item")
    matches = lookup_join(
        viable_candidates.withColumn("item", rarest_first[0]["item"]),
        memberships,
        ["item"],
    )
    for position in range(1, len(item_cols)):
        probes = matches.withColumn("item", rarest_first[position]["item"])
        matches = lookup_join(probes, memberships, ["basket", "item"], "left_semi")
    return (
        viable_candidates.select(*item_cols, "together")
        .union(matches.select(*item_cols, lit(1)))
        .groupBy(*item_cols)
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= support)
    )


def greedy_cover(baskets: Baskets, max_items: int) -> dict[object, int]:
    """Greedily select items for maximum basket coverage, mapping each to the number of baskets it newly covers.

    Ties are broken by ascending item. Each iteration scans the narrow baskets once and shuffles only partial counts.
    """
    uncovered = materialize(baskets.narrow)
    selected = {}
    while len(selected) < max_items and sum(selected.values()) < baskets.count:
        candidates = uncovered.select(explode("items").alias("item"), "weight")
        if baskets.has_wide:
            covered = (
                baskets.wide.filter(col("item").isin(list(selected)))
                .select("basket")
                .distinct()
            )
            candidates = candidates.union(
                lookup_join(baskets.wide, covered, ["basket"], "left_anti").select(
                    "item", lit(1)
                )
            )
        gains = candidates.groupBy("item").agg(F.sum("weight").alias("added"))
        item, gain = gains.orderBy(desc("added"), "item").first()
        selected[item] = gain
        uncovered = uncovered.filter(~array_contains("items", lit(item)))
    return selected
