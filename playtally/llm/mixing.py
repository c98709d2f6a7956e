"""Sample a corpus to target weights by allocating token budgets down a hierarchy such as domain, language and source.

Uses only built-in DataFrame functions. Budgets are computed on one row per node, and document text is never shuffled
unless there are too many leaves to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from playtally.functions.columns import (
    ColumnLike,
    as_column,
    unique_column_name,
    integer_divide,
)
from playtally.functions.measures import zero_if_null
from playtally.llm.columns import text_or_empty
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import discard, materialize

_BUCKET_BITS = 8


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that assigns rows to nodes, and the relative weights of sibling nodes.

    Weights are looked up by the node's full path (a tuple from the top level down), then by its name. All other
    nodes, including the null node, use the default. Weights need not sum to 1, and 0 excludes a subtree.
    """

    name: ColumnLike
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("Weights cannot be negative")

    def weight(self, path: Column) -> Column:
        entries = self.weights.items()
        by_path = [
            (path == lit(list(key)), value)
            for key, value in entries
            if isinstance(key, tuple)
        ]
        by_name = [
            (element_at(path, -1) == key, value)
            for key, value in entries
            if isinstance(key, str)
        ]
        return coalesce(
            *(when(*case) for case in by_path + by_name), lit(self.default)
        ).cast("double")


@dataclass(frozen=True)
class MixtureSpec:
    """A mixture with a budget of `tokens` (default: the corpus size). A document appears at most `max_epochs` times."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def path(self) -> Column:
        return array(*(as_column(level.name).cast("string") for level in self.levels))


def word_count(text: ColumnLike = "text") -> Column:
    """Count whitespace-delimited tokens. Null text counts as 0."""
    return F.size(array_remove(split(text_or_empty(text), r"\s"), "")).cast("bigint")


def allocate_leaf_budgets(leaves: DataFrame, spec: MixtureSpec) -> DataFrame:
    """Add a token `budget` to each leaf, given one row per leaf (`path`, `tokens`).

    Each node's budget is split among its children by weight. A child is capped at its available supply, and the
    shortfall is redistributed to its siblings. A node's supply is the sum of its children's, so a shortfall propagates
    up a level only when all siblings are exhausted. Child budgets sum exactly to the parent's budget.
    """
    path, tokens = col("path"), col("tokens")
    weights = [
        level.weight(F.slice(path, 1, depth))
        for depth, level in enumerate(spec.levels, 1)
    ]
    is_included = array_min(array(weights)) > 0
    supplies = leaves.withColumn(
        "supply", when(is_included, tokens * spec.max_epochs).otherwise(0)
    )
    total_budget = (
        spec.tokens
        if spec.tokens is not None
        else leaves.agg(F.sum(tokens)).first()[0] or 0
    )
    budgets = None
    for depth, level in enumerate(spec.levels, 1):
        nodes = supplies.groupBy(F.slice(path, 1, depth).alias("path"))
        nodes = nodes.agg(
            F.sum("supply").alias("supply"), F.sum(tokens).alias("tokens")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice(path, 1, depth - 1), "weight": level.weight(path)}
        )
        if budgets is None:
            nodes = nodes.withColumn("pool", lit(total_budget))
        else:
            nodes = nodes.join(
                budgets.select(path.alias("parent"), col("budget").alias("pool")),
                "parent",
            )
        budgets = _allocate_sibling_budgets(nodes).select("path", "tokens", "budget")
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each sibling gets `weight` times a common rate, capped at its `supply`."""
    supply, weight = col("supply"), col("weight")
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(try_divide(supply, weight), "path")
    preceding = by_ratio_asc.rowsBetween(Window.unboundedPreceding, -1)
    # Use a running sum in reverse order, since Spark recomputes a frame that starts at the current row for every row.
    by_ratio_desc = siblings.orderBy(try_divide(supply, weight).desc(), desc("path"))
    # Candidate rate if only the preceding siblings (lower supply/weight) are exhausted. The true rate is the maximum.
    rate = try_divide(
        col("pool") - zero_if_null(F.sum(supply).over(preceding)),
        F.sum(weight).over(by_ratio_desc),
    )
    share = least(supply, zero_if_null(F.max("rate").over(siblings)) * weight)
    shares = (
        nodes.withColumn("rate", rate)
        .withColumn("share", share)
        .withColumn("whole", floor("share"))
    )
    # Distribute the tokens lost by rounding down using the largest remainder method.
    leftover = least(col("pool"), F.sum(supply).over(siblings)) - F.sum("whole").over(
        siblings
    )
    rank = row_number().over(
        siblings.orderBy(col("whole") >= supply, col("whole") - col("share"), "path")
    )
    return shares.withColumn("budget", col("whole") + (rank <= leftover).cast("bigint"))


def sample_mixture(
    docs: DataFrame,
    spec: MixtureSpec,
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Sample the mixture, returning one row per sampled document and epoch, numbered from 0 in `epoch_column`.

    An epoch is one pass over a leaf's documents in a pseudorandom order set by the seed and the epoch number. Each
    leaf is sampled in that order until its budget is filled, ending with the last document of which at least half fits.
    `tokens` is a document's size and defaults to its word count. Null and negative sizes count as 0; such documents
    keep their position but use no budget. The order is keyed on `doc_id`, or on `text` if `doc_id` is null, so rows
    with the same key are all counted and are sampled together. Null level values form their own nodes.
    If the corpus cannot fill the budget, all of it is repeated `max_epochs` times. Leaves with no tokens and empty
    input produce no rows. Text is never truncated, and other columns are preserved regardless of their names.
    """
    size = greatest((word_count() if tokens is None else tokens).cast("bigint"), lit(0))
    doc_key = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))

    def sort_key(epoch: Column, document: Column) -> Column:
        return xxhash64(lit(spec.seed), epoch, document)

    sizes = materialize(
        docs.select(
            spec.path().alias("path"), doc_key.alias("document"), size.alias("tokens")
        )
    )
    leaves = materialize(
        sizes.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("rows")
        )
    )
    (max_leaf_rows,) = leaves.agg(zero_if_null(F.max("rows"))).first()
    quotas = materialize(
        allocate_leaf_budgets(leaves, spec)
        .filter(col("budget") > 0)
        .select(
            "path",
            integer_divide("budget", col("tokens")).alias("epochs"),
            pmod("budget", "tokens").alias("rest"),
        )
    )
    keyed_docs = lookup_join(sizes, quotas, ["path"]).withColumn(
        "ticket", sort_key(col("epochs"), col("document"))
    )
    plans = materialize(
        quotas.join(_find_sampling_cutoffs(keyed_docs, max_leaf_rows), "path", "left")
    )
    discard(sizes, leaves, quotas)

    path_col, plan_col, tmp_epoch_col = (
        unique_column_name(prefix, docs) for prefix in ("path", "plan", "epoch")
    )
    plans = plans.select(
        col("path").alias(path_col), struct("epochs", "last_ticket").alias(plan_col)
    )
    full_epochs = col(plan_col)["epochs"]
    in_partial_epoch = sort_key(full_epochs, doc_key) <= col(plan_col)["last_ticket"]
    num_copies = (full_epochs + when(in_partial_epoch, 1).otherwise(0)).cast("int")
    sampled = lookup_join(
        docs.withColumn(path_col, spec.path()), plans, [path_col]
    ).filter(num_copies > 0)
    exploded = sampled.withColumn(
        epoch_column or tmp_epoch_col, explode(sequence(lit(0), num_copies - 1))
    )
    return exploded.drop(path_col, plan_col, tmp_epoch_col)


def _find_sampling_cutoffs(keyed_docs: DataFrame, max_leaf_rows: int) -> DataFrame:
    """Find the sort key cutoff (`last_ticket`) that fills each leaf's remaining budget (`rest`); no row if that is 0.

    Uses radix selection to avoid sorting a whole leaf. Tokens are summed in buckets by sort key prefix, and only the
    bucket containing the cutoff is refined, until it holds few documents even for a leaf with `max_leaf_rows` rows.
    """
    tokens, rest = col("tokens"), col("rest")

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Find the `order_col` value that exhausts the budget, with its tokens and the budget remaining before it."""
        preceding = (
            Window.partitionBy("path")
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = df.groupBy("path", "rest", order_col).agg(F.sum(tokens).alias("tokens"))
        return sums.withColumn(
            "rest", rest - zero_if_null(F.sum(tokens).over(preceding))
        ).filter(rest.between(1, tokens))

    candidates = keyed_docs = keyed_docs.filter(rest > 0)
    for prefix_bits in range(_BUCKET_BITS, max_leaf_rows.bit_length(), _BUCKET_BITS):
        bucket = shiftright("ticket", 64 - prefix_bits)
        cutoffs = materialize(
            find_cutoff(candidates.withColumn("stretch", bucket), "stretch").drop(
                "tokens"
            )
        )
        candidates = lookup_join(
            keyed_docs.drop("rest").withColumn("stretch", bucket),
            cutoffs,
            ["path", "stretch"],
        )
    cutoff_key = when(2 * rest >= tokens, col("ticket")).otherwise(
        try_subtract("ticket", lit(1))
    )
    return find_cutoff(candidates, "ticket").select(
        "path", cutoff_key.alias("last_ticket")
    )
