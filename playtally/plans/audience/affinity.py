"""Series affinity: audience similarity, association rules and reach maximisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    get,
    monotonically_increasing_id,
    struct,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import month_id
from playtally.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    greedy_cover,
    nearest_items,
)
from playtally.operators.catalog import (
    series_audiences,
    get_videos,
    with_video_metadata,
)
from playtally.operators.joins import lookup_join, small_tasks
from playtally.sources.frames import create_small_df
from playtally.sources.scratch import materialize

_REACH_PLAN_SCHEMA = (
    "pick_nbr int, series string, added bigint, reach bigint, reach_share double"
)


class _SeriesEncoder:
    """Encodes series names as order-preserving integer ids, which are far cheaper to pair, hash and shuffle."""

    def __init__(self, content: DataFrame):
        self._entries = get_videos(content).filter(all_not_null("series"))
        names = (
            content.select(col("video_series_nm").alias("series"))
            .distinct()
            .orderBy("series")
        )
        self._numbers = materialize(
            names.withColumn("item", monotonically_increasing_id())
        )

    def viewing(self, detail: DataFrame) -> DataFrame:
        """Return the rows that have a visitor and a series, with the encoded series id as `item`."""
        encoded_df = lookup_join(self._entries, self._numbers, ["series"])
        return with_video_metadata(
            detail.filter(all_not_null("visitor_id")),
            materialize(encoded_df.select("video_guid", "item")),
            "item",
        )

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the series ids in `columns` back to series names."""
        decoded_df = df
        for column in columns:
            joined_df = lookup_join(
                decoded_df, self._numbers.toDF("name", column), [column], "left"
            )
            decoded_df = joined_df.drop(column).withColumnRenamed("name", column)
        return decoded_df.select(*df.columns)


def find_similar_series(
    detail: DataFrame, content: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` most similar series for each series, by exact Jaccard similarity of their audiences."""
    encoder = _SeriesEncoder(content)
    audiences = (
        encoder.viewing(detail)
        .select("item", col("visitor_id").alias("basket"))
        .distinct()
    )
    neighbours = encoder.named(nearest_items(audiences, top_k), "item", "other")
    return neighbours.toDF(
        "series", "neighbour_rank", "other_series", "shared", "jaccard"
    )


def mine_association_rules(
    detail: DataFrame,
    content: DataFrame,
    min_support_count: int = 5,
    support_divisor: int = 50_000,
    min_confidence: float = 0.2,
    narrow_width: int = 32,
) -> DataFrame:
    """Mine association rules between series watched in the same month, with one or two series as the antecedent.

    A basket is the set of series a visitor watched in one month. A rule's series must occur together in at least
    `min_support_count` baskets and in at least 1 / `support_divisor` of all baskets.
    """
    basket = struct("visitor_id", month_id("day_dt").alias("month_id")).alias("basket")
    with small_tasks(detail):
        encoder = _SeriesEncoder(content)
        views = encoder.viewing(detail.filter(all_not_null("day_dt")))
        baskets = Baskets.split(views.select(basket, "item").distinct(), narrow_width)
        pairs, triples = find_frequent_itemsets(
            baskets, max(min_support_count, -(-baskets.count // support_divisor))
        )
        triples = materialize(triples)

    def generate_candidate_rules(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        antecedent = array_remove(array(*item_cols), col("then_series"))
        return itemsets.withColumn("then_series", explode(array(*item_cols))).select(
            get(antecedent, 0).alias("if_series_1"),
            get(antecedent, 1).alias("if_series_2"),
            "then_series",
            col("together").alias("baskets"),
        )

    pair_rules = lookup_join(
        generate_candidate_rules(pairs, "first", "second"),
        baskets.items.toDF("if_series_1", "premised"),
        ["if_series_1"],
    )
    triple_rules = lookup_join(
        generate_candidate_rules(triples, "first", "second", "third"),
        pairs.toDF("if_series_1", "if_series_2", "premised"),
        ["if_series_1", "if_series_2"],
    )
    confidence = col("baskets") / col("premised")
    strong_rules = pair_rules.unionByName(triple_rules).filter(
        confidence >= min_confidence
    )
    rules = lookup_join(
        strong_rules, baskets.items.toDF("then_series", "concluded"), ["then_series"]
    ).select(
        "if_series_1",
        "if_series_2",
        "then_series",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (col("concluded") / baskets.count)).alias("lift"),
    )
    return encoder.named(rules, "if_series_1", "if_series_2", "then_series")


def build_reach_plan(
    detail: DataFrame,
    content: DataFrame,
    max_series: int = 10,
    narrow_width: int = 1024,
) -> DataFrame:
    """Iteratively select the series with the highest incremental reach (greedy maximum coverage)."""
    visitors = Baskets.split(
        series_audiences(detail, content).toDF("item", "basket"), narrow_width
    )
    reach, plan_rows = 0, []
    for rank, (series, incremental_reach) in enumerate(
        greedy_cover(visitors, max_series).items(), start=1
    ):
        reach += incremental_reach
        plan_rows.append(
            (rank, series, incremental_reach, reach, reach / visitors.count)
        )
    plan_df = create_small_df(detail.sparkSession, plan_rows, _REACH_PLAN_SCHEMA)
    joined_df = plan_df.join(visitors.items.toDF("series", "audience"), "series")
    return joined_df.select(
        "pick_nbr", "series", "audience", "added", "reach", "reach_share"
    )
